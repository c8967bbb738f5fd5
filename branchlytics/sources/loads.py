"""Loads that extend stored tables.

Each load writes partitions of its own (``load=<number>``) and counts once its entry
in the log is written, so a load that stopped part way leaves nothing behind but
files that the next one overwrites.  The next load reads the log to find the stored
rows that it starts from.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from branchlytics.sources.sinks import stored

LOG = T.StructType([T.StructField("first_month", T.DateType()), T.StructField("load", T.LongType())])
Loads = list[tuple[int, dt.date]]


def finished_loads(spark: SparkSession, log: str) -> Loads:
    """Number and earliest month of every finished load, oldest load first."""
    return sorted((r.load, r.first_month) for r in stored(spark, log, LOG).collect())


def finish_load(spark: SparkSession, log: str, number: int, first_month: dt.date) -> None:
    (spark.range(1).select(F.lit(first_month).alias("first_month")).coalesce(1)
     .write.mode("overwrite").parquet(f"{log}/load={number}"))


def next_number(loads: Loads) -> int:
    return loads[-1][0] + 1 if loads else 1


def in_force(loads: Loads, month: str = "month") -> Column:
    """Rows that count where a load replaces all months from its earliest one on."""
    found, until = F.lit(False), None
    for number, first in reversed(loads):
        rows = F.col("load") == number
        found = found | (rows if until is None else rows & (F.col(month) < F.lit(until)))
        until = first if until is None else min(first, until)
    return found


def unseen(rows: DataFrame, seen: DataFrame, key: str, time: str, month: str) -> DataFrame:
    """Rows whose key is not stored yet, looking only at the stored months that they span."""
    low, high = rows.agg(F.min(time), F.max(time)).first()
    if low is None:
        return rows
    months = F.col(month).between(F.trunc(F.lit(low), "month"), F.trunc(F.lit(high), "month"))
    return rows.join(seen.where(months).select(key), key, "left_anti")
