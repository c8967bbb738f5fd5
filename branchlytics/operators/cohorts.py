"""Cohort retention: the share of a sign-up cohort active in later months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchlytics.functions.expressions import month_start, pct


def _month_index(c):
    return F.year(c) * 12 + F.month(c)


def cohort_retention(actors: DataFrame, actor_col: str, joined_col: str,
                     events: DataFrame, event_actor_col: str, event_ts_col: str,
                     horizon: int = 3) -> DataFrame:
    """Per cohort month: size, actors active in months 1..horizon, and shares.

    An actor is retained in month k when it has an event in the k-th calendar
    month after its cohort month.  Events are first cut to distinct
    (actor, month) pairs, which bounds the join by actors times active months
    whatever the event volume; after that each actor has at most one row per
    k, so plain conditional counts give distinct actors.
    """
    cohort = actors.select(F.col(actor_col).alias("_actor"),
                           month_start(joined_col).alias("cohort_month"))
    active = (events.select(F.col(event_actor_col).alias("_actor"),
                            month_start(event_ts_col).alias("_active_month"))
              .where(F.col("_actor").isNotNull()).distinct())
    offsets = (active.join(cohort, "_actor")
               .withColumn("_k", _month_index(F.col("_active_month"))
                           - _month_index(F.col("cohort_month")))
               .where(F.col("_k").between(1, horizon)))
    retained = offsets.groupBy("cohort_month").agg(
        *[F.count_if(F.col("_k") == k).alias(f"retained_m{k}") for k in range(1, horizon + 1)])
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    out = sizes.join(retained, "cohort_month", "left")
    cols = ["cohort_month", "cohort_size"]
    for k in range(1, horizon + 1):
        out = out.withColumn(f"retained_m{k}",
                             F.coalesce(F.col(f"retained_m{k}"), F.lit(0)).cast("bigint"))
        cols.append(f"retained_m{k}")
    for k in range(1, horizon + 1):
        out = out.withColumn(f"retention_m{k}_pct", pct(f"retained_m{k}", "cohort_size"))
        cols.append(f"retention_m{k}_pct")
    return out.select(*cols)
