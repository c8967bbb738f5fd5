"""Recommend items to users by what others hold together with the user's own items."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchlytics.operators.baskets import shared_baskets
from branchlytics.operators.sequence import dense_sequence
from branchlytics.sources.sinks import kept


def _best(candidates: DataFrame, taken: DataFrame, k: int) -> DataFrame:
    """The best candidates (user, missing, item, score) that fill each user's list up to ``k`` places."""
    order = Window.partitionBy("user").orderBy(F.desc("score"), "item")
    return (candidates.join(taken, ["user", "item"], "left_anti").withColumn("number", F.row_number().over(order))
            .where("number <= missing").select("user", "item", (F.lit(k) - F.col("missing") + F.col("number")).alias("place")))


def recommend(held: DataFrame, user_col: str, item_col: str, k: int = 10, partners: int = 20) -> DataFrame:
    """The ``k`` best new items of each user, numbered by ``place`` from 1; fewer only if no more exist.

    An item's partners are the ``partners`` items that most users hold together with it.
    A candidate scores the number of users who link it to any item of the user.  Lists
    that are still short take the partners of what is already on them, and then the most
    held items.  So a user sees items from outside the own circle of taste only when that
    has little left.  Ties go to the smaller item; rows without user or item don't count.
    """
    taken = kept(held.select(F.col(user_col).alias("user"), F.col(item_col).alias("item")).dropna().distinct(), "held-items")
    popular = taken.groupBy("item").agg(F.count("*").alias("holders"))
    pairs = kept(shared_baskets(taken.withColumnRenamed("item", "_item"), ["user"]), "item-pairs")
    both = pairs.unionByName(pairs.select(F.col("item_b").alias("item_a"), F.col("item_a").alias("item_b"), "pair_count"))
    nearest = Window.partitionBy("item_a").orderBy(F.desc("pair_count"), "item_b")
    near = kept(both.withColumn("number", F.row_number().over(nearest)).where(F.col("number") <= partners)
                .select(F.col("item_a").alias("item"), "item_b", "pair_count"), "partners")

    missing = taken.select("user").distinct().withColumn("missing", F.lit(k))
    lists = []
    for _ in range(2):
        linked = (taken.join(missing, "user").join(near, "item").groupBy("user", "missing", F.col("item_b").alias("item"))
                  .agg(F.sum("pair_count").alias("score")))
        lists.append(kept(_best(linked, taken, k), "recommended"))
        taken = taken.unionByName(lists[-1].select("user", "item"))
        filled = lists[-1].groupBy("user").agg(F.count("*").cast("int").alias("filled"))
        missing = kept(missing.join(filled, "user", "left").select("user", (F.col("missing") - F.coalesce("filled", F.lit(0))).alias("missing"))
                       .where("missing > 0"), "short-lists")

    # among the first n + m of the most held items are m that a user with n items lacks
    places = (taken.join(missing, "user").groupBy("user", "missing").agg(F.count("*").alias("n"))
              .select("user", "missing", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n") + F.col("missing"))).alias("at")))
    ranked = dense_sequence(popular, [F.desc("holders"), "item"], "at")
    most_held = places.join(ranked, "at").select("user", "missing", "item", (-F.col("at")).alias("score"))
    lists.append(_best(most_held, taken, k))
    return lists[0].unionByName(lists[1]).unionByName(lists[2]).select(
        F.col("user").alias(user_col), F.col("item").alias(item_col), "place")
