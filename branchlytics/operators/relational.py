"""Relational pieces with SQL semantics that Spark's DataFrame joins do not spell out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_in_subquery(df: DataFrame, col: str, other: DataFrame, other_col: str) -> DataFrame:
    """Rows of ``df`` whose ``col`` is ``NOT IN (SELECT other_col FROM other)``.

    SQL's three-valued logic: one NULL in the list makes the predicate unknown
    for every row, so nothing survives; a NULL ``col`` never survives either.
    The list is reduced to distinct values and a one-row NULL check, so the
    anti join shuffles no more than the distinct keys.
    """
    keys = other.select(F.col(other_col).alias(col))
    has_null = keys.agg(F.count_if(F.col(col).isNull()).alias("_nulls"))
    survivors = (df.where(F.col(col).isNotNull())
                 .join(keys.where(F.col(col).isNotNull()).distinct(), col, "left_anti"))
    return (survivors.join(F.broadcast(has_null), how="inner")
            .where(F.col("_nulls") == 0).drop("_nulls"))
