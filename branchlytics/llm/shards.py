"""Deal documents into shards of near equal size without parting equal texts.

The order of the texts is that of their hash.  The smallest capacity with which
a greedy walk over that order needs no more than the given shards is found by
binary search, and the order is cut within that capacity.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window, functions as F

from branchlytics.llm.common import saved

ATOMS = 1 << 16  # hash ranges that are dealt whole; only their sums reach the driver
CELLS = 1 << 10  # parts in which the rows of a shard are numbered


def cut(weights: list[int], shards: int) -> list[int]:
    """Positions at which ``weights`` is cut into ``shards`` runs with the least possible largest sum.

    Among the cuts within that capacity, each is the one nearest to an even split.
    """
    ends = [0, *accumulate(weights)]

    def reach(start: int, capacity: int) -> int:
        return bisect_right(ends, ends[start] + capacity) - 1

    def fits(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = reach(at, capacity)
        return at == len(weights)

    low, high = max([0, *weights]), ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    earliest = [len(weights)]  # from the back: the first position from which the rest still fits
    for _ in range(shards - 1):
        earliest.append(bisect_left(ends, ends[earliest[-1]] - low))
    cuts = [0]
    for k in range(1, shards):
        even = bisect_left(ends, ends[-1] * k // shards)
        if even and ends[-1] * k // shards - ends[even - 1] < ends[even] - ends[-1] * k // shards:
            even -= 1
        cuts.append(min(max(even, earliest[shards - k], cuts[-1]), reach(cuts[-1], low)))
    return cuts[1:]


def balanced_shards(docs: DataFrame, shards: int = 8, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Give every row a shard and a gapless place in it.

    Returns ``id_column``, ``size`` (UTF-8 bytes plus one), ``text_crc32``,
    ``shard`` and ``slot``.  Rows with equal texts share a shard; null counts as
    empty.  A text whose copies outweigh an even share gets a shard of its own
    and the others are balanced over the rest.  Repeated rows keep a slot each;
    an empty table gives an empty result; other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = saved(docs.select(
        F.col(id_column),
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(ATOMS)).cast("int").alias("atom"),
        F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(CELLS)).cast("int").alias("cell"),
    ), "shard-sizes")
    weight = {r.atom: r.size for r in rows.groupBy("atom").agg(F.sum("size").alias("size")).collect()}

    alone: list[int] = []  # heavier than an even share of what is left
    for atom in sorted(weight, key=lambda a: (-weight[a], a))[:shards - 1]:
        left = sum(weight.values()) - sum(weight[a] for a in alone)
        if weight[atom] * (shards - len(alone)) <= left:
            break
        alone.append(atom)
    order = sorted(weight.keys() - set(alone))
    cuts = cut([weight[a] for a in order], shards - len(alone))
    shard = F.lit(len(alone))
    for at in cuts:
        shard = shard + (F.col("atom") >= (order[at] if at < len(order) else ATOMS)).cast("int")
    for number, atom in enumerate(alone):
        shard = F.when(F.col("atom") == atom, number).otherwise(shard)

    placed = rows.withColumn("shard", shard.cast("int"))
    before = (placed.groupBy("shard", "cell").count()
              .withColumn("before", F.sum("count").over(Window.partitionBy("shard").orderBy("cell")) - F.col("count"))
              .drop("count"))
    inside = F.row_number().over(Window.partitionBy("shard", "cell").orderBy(id_column, "text_crc32")) - 1
    # at most shards * CELLS rows, so they are sent to every task
    return (placed.withColumn("inside", inside).join(F.broadcast(before), ["shard", "cell"])
            .select(id_column, "size", "text_crc32", "shard", (F.col("before") + F.col("inside")).alias("slot")))
