"""What can be reached in time: earliest arrivals over timed links, from known starts.

Each round follows only the links of nodes whose time has just become earlier, so a
round costs what it changes.  There are as many rounds as the longest chain has links.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchlytics.sources.sinks import kept


def earliest_arrivals(starts: DataFrame, links: DataFrame) -> DataFrame:
    """Earliest time ``at`` at which each ``node`` is reached.

    ``starts`` hold node and at; ``links`` lead from ``source`` to ``target`` at a moment
    ``at`` and can be taken by what was at the source strictly before.
    """
    reached = kept(starts.groupBy("node").agg(F.min("at").alias("at")), "reached")
    changed = reached
    while True:
        begin = changed.select(F.col("node").alias("source"), F.col("at").alias("since"))
        offers = links.join(begin, "source").where("at > since").groupBy(F.col("target").alias("node")).agg(F.min("at").alias("offer"))
        changed = kept(offers.join(reached, "node", "left").where("at IS NULL OR offer < at").select("node", F.col("offer").alias("at")), "arrivals")
        if changed.isEmpty():
            return reached
        reached = kept(reached.join(changed, "node", "left_anti").unionByName(changed), "reached")


def with_depth(parents: DataFrame) -> DataFrame:
    """Add ``steps``, the number of parents up to the top, to rows of ``node`` and ``parent`` (null at the top).

    Every round doubles the length of the jumps, so long chains take few rounds.
    """
    jumps = kept(parents.select("node", F.col("parent").alias("up"), F.col("parent").isNotNull().cast("int").alias("steps")), "jumps")
    open_ = jumps.where("up IS NOT NULL").count()
    for _ in range(math.ceil(math.log2(open_ + 1)) + 1 if open_ else 0):
        above = jumps.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"))
        jumps = kept(jumps.join(above, "up", "left").select(
            "node", F.col("next").alias("up"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps")), "jumps")
        if jumps.where("up IS NOT NULL").isEmpty():
            break
    return parents.join(jumps.select("node", "steps"), "node")
