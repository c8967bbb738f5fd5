"""Rankings that keep ties, top-k selections and best-of filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(by: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).desc() if isinstance(c, str) else c for c in by]


def top_dense_ranks(df: DataFrame, by: Sequence[Column | str], k: int,
                    rank_col: str = "rank",
                    partition_by: Sequence[str] = ()) -> DataFrame:
    """Rows whose dense rank is 1..k; ties share a rank and are all kept.

    ``by`` lists the ranking columns, descending when given by name.  Apply it
    to aggregated rows: Spark turns the rank filter into a per-partition group
    limit before the exchange, so a global ranking sends only the candidate
    rows of each partition to the final task.
    """
    w = Window.orderBy(*_order(by))
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(*_order(by))
    ranked = df.withColumn(rank_col, F.dense_rank().over(w))
    return ranked.where(F.col(rank_col) <= k)


def keep_best(df: DataFrame, by: Sequence[Column | str],
              partition_by: Sequence[str] = ()) -> DataFrame:
    """All rows tied for the best value of ``by`` (within each partition)."""
    ranked = top_dense_ranks(df, by, 1, "_best_rank", partition_by)
    return ranked.drop("_best_rank")


def top_k_keys(df: DataFrame, key: str, by: Sequence[Column | str], k: int) -> DataFrame:
    """The ``k`` keys with the largest ``by``, ties cut by the smaller key.

    Sort plus limit runs as a per-partition top-k and a final merge, so at most
    ``k`` rows per partition move; the result has at most ``k`` rows, which
    makes it safe to broadcast into a later join.
    """
    return df.orderBy(*_order(by), F.col(key).asc()).limit(k).select(key)
