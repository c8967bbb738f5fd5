"""Market-basket pairs: support, confidence and lift of items seen together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shared_baskets(held: DataFrame, keys: Sequence[str], chunk_items: int = 1000) -> DataFrame:
    """Number of baskets that hold both items, for all pairs ``item_a`` < ``item_b`` that share one.

    ``held`` has the ``keys`` of a basket and an ``_item`` in it, each once.
    """
    # Only baskets above the bound get a chunk count: at most one row per
    # chunk_items held lines, so the lookup is small and Spark can broadcast it
    # instead of shuffling a huge basket's lines to one task.
    big = (held.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size"))
           .where(F.col("_size") > chunk_items)
           .select(*keys, F.ceil(F.col("_size") / F.lit(chunk_items)).cast("int")
                   .alias("_chunks")))
    salted = (held.join(big, keys, "left")
              .withColumn("_chunks", F.coalesce(F.col("_chunks"), F.lit(1))))
    left = salted.select(*keys, F.pmod(F.xxhash64("_item"), F.col("_chunks")).cast("int")
                         .alias("_chunk"), F.col("_item").alias("item_a"))
    right = salted.select(*keys, F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1))
                          .alias("_chunk"), F.col("_item").alias("item_b"))
    return (left.join(right, [*keys, "_chunk"]).where(F.col("item_a") < F.col("item_b"))
            .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("pair_count")))


def basket_pairs(lines: DataFrame, basket_cols: Sequence[str], item_col: str,
                 min_count: int = 3, chunk_items: int = 1000) -> DataFrame:
    """All item pairs a < b held together by at least ``min_count`` baskets.

    Output: ``item_a, item_b, pair_count, support, confidence_a_to_b,
    confidence_b_to_a, lift``, with N the number of baskets, n_a the baskets
    holding a and n_ab the baskets holding both.

    Every basket counts, whatever its size.  Two exact cuts keep the pair
    join small: a basket holds each item once, and an item held by fewer than
    ``min_count`` baskets cannot be in a qualifying pair, so it is dropped
    before the self-join.  A basket with more than ``chunk_items`` remaining
    items is salted: its left-hand items are split into chunks by item hash
    and its right-hand items are repeated once per chunk, so one huge basket
    is joined by many tasks instead of one.  Pair counts stay exact because
    each left item meets every right item exactly once.
    """
    keys = list(basket_cols)
    held = (lines.select(*keys, F.col(item_col).alias("_item"))
            .where(F.col("_item").isNotNull()).distinct())
    n_baskets = held.select(*keys).distinct().agg(F.count(F.lit(1)).alias("_n"))
    item_counts = held.groupBy("_item").agg(F.count(F.lit(1)).alias("_n_item"))
    frequent = item_counts.where(F.col("_n_item") >= min_count).select("_item")
    kept = held.join(frequent, "_item", "left_semi")
    pairs = shared_baskets(kept, keys, chunk_items).where(F.col("pair_count") >= min_count)
    na = item_counts.select(F.col("_item").alias("item_a"), F.col("_n_item").alias("_na"))
    nb = item_counts.select(F.col("_item").alias("item_b"), F.col("_n_item").alias("_nb"))
    n_ab = F.col("pair_count").cast("double")
    n_all = F.col("_n").cast("double")
    # n_baskets is a single row
    return (pairs.join(na, "item_a").join(nb, "item_b")
            .join(F.broadcast(n_baskets), how="inner")
            .select("item_a", "item_b", "pair_count",
                    (n_ab / n_all).alias("support"),
                    (n_ab / F.col("_na")).alias("confidence_a_to_b"),
                    (n_ab / F.col("_nb")).alias("confidence_b_to_a"),
                    (n_ab * n_all / (F.col("_na").cast("double") * F.col("_nb")))
                    .alias("lift")))
