"""Writers: Parquet tables (plain or month-partitioned) and CSV reports.

A job never overwrites the folder it reads from; maintenance jobs write the new
version of a table to a fresh folder and return it read back, which also cuts
the lineage of long plans.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from branchlytics.session import fresh_dir


def _clustered(df: DataFrame, partition_by: Sequence[str], sort_within: Sequence[str]) -> DataFrame:
    """Lay rows out for a partitioned write without putting a whole partition in one task.

    Range partitioning on the partition columns followed by the sort columns
    keeps each output partition together yet splits a large one (a month of
    trips) into many balanced, contiguous slices; Spark samples the keys, so
    a busy month gets more tasks.  Each slice is then sorted, which gives
    Parquet tight min/max statistics for skipping.  Without sort columns the
    rows are written where they are, one file set per task.
    """
    if not sort_within:
        return df
    keys = [*partition_by, *sort_within]
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                sort_within: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet; with ``partition_by`` one folder per value.

    Overwriting replaces the whole table, also partitions that ``df`` lacks,
    whatever the session's overwrite mode.  See :func:`_clustered` for how rows
    are laid out before a partitioned write.
    """
    out = _clustered(df, partition_by, sort_within) if partition_by else df
    writer = out.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partition(df: DataFrame, path: str, column: str, value: str,
                      sort_within: Sequence[str]) -> str:
    """Make ``df`` the whole content of one partition, also if it has no rows; return its folder."""
    folder = f"{path}/{column}={value}"
    (df.repartitionByRange(*sort_within).sortWithinPartitions(*sort_within)
     .write.mode("overwrite").parquet(folder))
    return folder


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str], sort_within: Sequence[str],
                       clustered: bool = False) -> None:
    """Replace the partitions that ``df`` has rows for, all in one write; others stay.

    Rows of one partition that already lie together (``clustered``) are sorted without another shuffle.
    """
    laid_out = df.sortWithinPartitions(*partition_by, *sort_within) if clustered else _clustered(df, partition_by, sort_within)
    (laid_out.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path))


def interleaved(df: DataFrame, columns: Mapping[str, Column], bits: int = 5) -> Column:
    """A sort key in which rows near each other are near in every one of the columns.

    Each column is cut at its quantiles into ``2 ** bits`` ranges of about equal size, and
    the bits of the range numbers take turns.
    """
    ranges = 1 << bits
    values = df.select(*[c.cast("double").alias(name) for name, c in columns.items()])
    cuts = values.approxQuantile(list(columns), [i / ranges for i in range(1, ranges)], 0.2 / ranges)
    key = F.lit(0)
    for place, (value, limits) in enumerate(zip(columns.values(), cuts)):
        number = sum((F.coalesce(value > limit, F.lit(False)).cast("int") for limit in sorted(set(limits))), F.lit(0))
        for bit in range(bits):
            key = key + F.shiftleft(F.shiftright(number, bit).bitwiseAND(F.lit(1)), bit * len(columns) + place)
    return key


def write_for_lookups(df: DataFrame, path: str, columns: Mapping[str, Column], exact: Sequence[str], files: int) -> None:
    """Write a table in which a filter on any one of ``columns`` skips most files.

    Rows are laid out by :func:`interleaved`, so every file covers a narrow range of each
    column.  For the columns in ``exact``, which are looked up by value, Bloom filters
    also tell the files within range that lack the value.
    """
    writer = df.repartitionByRange(files, interleaved(df, columns)).sortWithinPartitions(*columns).write.mode("overwrite")
    for name in exact:
        writer = writer.option(f"parquet.bloom.filter.enabled#{name}", "true")
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a stored table; with ``schema``, just its columns, also if no row was ever written."""
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, without rows if nothing has been written yet."""
    try:
        return read_table(spark, path, schema)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back, for results used several times."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return read_table(df.sparkSession, path, df.schema)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a report as CSV files with a header line into a new folder."""
    df.write.mode("errorifexists").option("header", True).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.option("header", True).schema(schema).csv(path)


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to an existing Parquet table (``INSERT INTO ... SELECT``)."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
