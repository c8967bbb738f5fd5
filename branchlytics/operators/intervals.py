"""Distinct items seen in a trailing time window, without pairwise joins or per-key sorts.

For each query time t the operator counts distinct items with an event in
``[t - W, t)`` for the same key.  A self-join would pair every query with every
event of its key in the window, which grows with the square of a busy key's
activity, and a per-key sort would put a busy key in one task.  Instead:

1. Events are collapsed per (key, item, slice), with slices much shorter than
   W: all events of an item inside one slice are closer than W to each other,
   so together they cover exactly ``(first, last + W]``.  This is a
   map-side-combined aggregate, so a key holding a third of all rows is
   reduced before anything is shuffled.
2. The few slice intervals of each (key, item) are merged into disjoint
   coverage segments (an item covers t exactly when one of its events lies in
   ``[t - W, t)``).
3. Segment starts (+1) and ends (-1), summed per instant, become a step
   function per key: the number of covering segments, i.e. distinct items,
   on each interval between consecutive edges.
4. Each query meets the steps of its own slice (steps are copied to every
   slice they span) and keeps the one whose bounds hold it; a query covered
   by no step counts 0.

Raw rows only pass through an aggregate and an equi-join; the sorted windows
run over per-slice summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchlytics.functions.expressions import ntz_micros

_MICROS_PER_HOUR = 3_600_000_000


def distinct_items_in_window(events: DataFrame, queries: DataFrame, key_col: str,
                             item_col: str, event_ts_col: str, query_ts_col: str,
                             hours: int = 24, count_col: str = "distinct_items") -> DataFrame:
    """Add ``count_col`` to ``queries``: distinct items of the key in ``[t - W, t)``.

    ``events`` holds (key, item, time); null items are ignored.  ``queries``
    holds the key, the query time and any other columns, which are kept; each
    query row comes out once.
    """
    width = hours * _MICROS_PER_HOUR
    slice_width = min(width, _MICROS_PER_HOUR)

    def slice_of(c):
        return F.floor(c / F.lit(slice_width)).cast("long")

    ev = (events.select(F.col(key_col).alias("_key"), F.col(item_col).alias("_item"),
                        ntz_micros(event_ts_col).alias("_t"))
          .where(F.col("_item").isNotNull() & F.col("_key").isNotNull()))
    slices = (ev.groupBy("_key", "_item", slice_of(F.col("_t")).alias("_slice"))
              .agg(F.min("_t").alias("_lo"), F.max("_t").alias("_hi")))

    w_item = Window.partitionBy("_key", "_item").orderBy("_slice")
    prev_end = F.lag("_hi").over(w_item) + F.lit(width)
    segments = (slices.withColumn("_new", F.when(prev_end.isNull() | (F.col("_lo") > prev_end), 1)
                                  .otherwise(0))
                .withColumn("_seg", F.sum("_new").over(
                    w_item.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
                .groupBy("_key", "_item", "_seg")
                .agg(F.min("_lo").alias("_start"), (F.max("_hi") + F.lit(width)).alias("_end")))

    edges = (segments.select("_key", F.explode(F.array(
        F.struct(F.col("_start").alias("_time"), F.lit(1).alias("_delta")),
        F.struct(F.col("_end").alias("_time"), F.lit(-1).alias("_delta")))).alias("_e"))
        .groupBy("_key", F.col("_e._time").alias("_time"))
        .agg(F.sum("_e._delta").alias("_delta")))
    w_key = Window.partitionBy("_key").orderBy("_time")
    # A query at t sees every edge strictly before t: on (time_i, time_i+1] the
    # count is the running sum up to and including time_i.
    steps = (edges.withColumn("_count", F.sum("_delta").over(
        w_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("_next", F.lead("_time").over(w_key))
        .where(F.col("_next").isNotNull() & (F.col("_count") > 0))
        .select("_key", F.col("_time").alias("_from"), F.col("_next").alias("_to"), "_count"))
    step_slices = steps.withColumn("_slice", F.explode(F.sequence(
        slice_of(F.col("_from")), slice_of(F.col("_to")))))

    q_cols = queries.columns
    q = queries.select("*", F.col(key_col).alias("_qkey"),
                       ntz_micros(query_ts_col).alias("_qt"))
    q = q.withColumn("_qslice", slice_of(F.col("_qt")))
    hit = ((F.col("_qkey") == F.col("_key")) & (F.col("_qslice") == F.col("_slice"))
           & (F.col("_from") < F.col("_qt")) & (F.col("_qt") <= F.col("_to")))
    return (q.join(step_slices, hit, "left")
            .select(*q_cols, F.coalesce(F.col("_count"), F.lit(0)).cast("bigint")
                    .alias(count_col)))
