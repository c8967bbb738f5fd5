"""Gap-free sequence numbers and pages over a total order, without one-task windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchlytics.session import checkpoint_root

ColumnOrName = Column | str


def _cols(order: Sequence[ColumnOrName]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def dense_sequence(df: DataFrame, order: Sequence[ColumnOrName], seq_col: str = "seq",
                   start: int = 1, partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start + 1, ...`` in ``order`` with no gaps.

    ``order`` must be a total order (end it with a unique column).  A global
    ``row_number()`` would pull every row into one task; instead the rows are
    range-partitioned on the order (Spark samples the keys, so partitions stay
    balanced even when many rows share a day), sorted inside each partition
    and numbered locally.  Partition sizes are counted into a table of at
    most ``partitions`` rows whose running totals give each partition's
    offset; that small table is broadcast back.  The numbered partitions are
    checkpointed once, so sizes and positions agree even when the input comes
    from a shuffle whose row order varies between evaluations.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = _cols(order)
    local = (df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
             .withColumn("_pid", F.spark_partition_id())
             .withColumn("_mid", F.monotonically_increasing_id()))
    # monotonically_increasing_id is (partition index << 33) + row index.
    local = local.withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    # Sizes and positions must come from one evaluation: a second evaluation could
    # sample other range bounds.  A reliable checkpoint in the shared checkpoint
    # folder fixes the numbered partitions once and survives executor loss.
    checkpoint_root(spark)
    local = local.checkpoint(eager=True)
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    running = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = sizes.select("_pid", (F.sum("_size").over(running) - F.col("_size"))
                           .alias("_offset"))
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(seq_col, (F.col("_offset") + F.col("_pos") + F.lit(start)).cast("bigint"))
            .drop("_pid", "_mid", "_pos", "_offset"))


def page(df: DataFrame, order: Sequence[ColumnOrName], first: int, last: int,
         position_col: str = "position", top_k_limit: int = 100_000) -> DataFrame:
    """Rows at 1-based positions ``first..last`` of ``order``, with their position.

    For shallow pages, sort plus offset and limit keeps at most ``last`` rows
    per partition and merges them in one task, far cheaper than numbering
    every row.  Beyond ``top_k_limit`` that merge would grow with the page
    depth, so deep pages number all rows with :func:`dense_sequence` (spread
    over range partitions) and keep the wanted positions.
    """
    cols = _cols(order)
    if last > top_k_limit:
        numbered = dense_sequence(df, order, position_col)
        return numbered.where(F.col(position_col).between(first, last))
    size = last - first + 1
    rows = df.orderBy(*cols).offset(first - 1).limit(size)
    w = Window.orderBy(*cols)
    return rows.withColumn(position_col, (F.row_number().over(w) + F.lit(first - 1))
                           .cast("bigint"))
