"""Mine hard negatives: rows of other labels that score just below an anchor's positives.

The scores of an anchor's positives are upper limits.  They cut the scores of all
other rows into disjoint slots, and every task keeps only the best few rows of each
slot.  As the slots are in order, the best rows below a limit are the first ones of
its slot and those after it, so one pass answers all overlapping windows.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from branchlytics.llm.common import saved

BLOCK_ANCHORS = 1024  # anchors that a task holds; rows stream past them
LANE_ROWS = 8192  # a task reads at least about so many rows, if there are
LONGEST_LANE = 1 << 20  # and no more than these
TILE_ROWS = 2048  # rows scored at once
NONE = np.iinfo(np.int64).min
FOUND = "anchor_id long, slot int, row_id long, score long"


def best(score: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Line and column of the ``k`` highest allowed scores of each line; equal scores go to the first column."""
    lines, width = score.shape
    if np.abs(score).max(initial=0) < 2 ** 62 // width:
        rank = np.where(allowed, score * width + np.arange(width)[::-1], NONE)
        columns = np.argpartition(rank, -k, axis=1)[:, -k:] if width > k else np.tile(np.arange(width), (lines, 1))
    else:
        columns = np.lexsort((-score, ~allowed), axis=1)[:, :k]
    at, of = np.repeat(np.arange(lines), columns.shape[1]), columns.ravel()
    taken = allowed[at, of]
    return at[taken], of[taken]


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    return batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1)


class Block:
    """Some anchors and the best rows that went past them so far, by slot."""

    def __init__(self, cell: int, k: int, least_percent: int):
        self.cell, self.k, self.least_percent, self.parts = cell, k, least_percent, []
        self.found = np.zeros((4, 0), np.int64)  # anchor, slot, row id, score

    def _open(self) -> None:
        self.ids, self.labels = (np.concatenate([p[c].to_numpy() for p in self.parts]) for c in ("id", "label"))
        self.vectors = np.vstack([_vectors(p) for p in self.parts])
        limits = [x or [] for p in self.parts for x in p["limits"].to_pylist()]
        # one column more than slots: below the last limit there is none
        self.limits = np.full((len(limits), max(map(len, limits)) + 1), NONE)
        for at, values in enumerate(limits):
            self.limits[at, :len(values)] = values
        self.parts = []

    def read(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Score rows, in order of their ids, with all anchors."""
        if self.parts:
            self._open()
        largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(self.vectors).max(initial=0)) * vectors.shape[1]
        kind = float if largest < 2 ** 53 else np.int64  # floats are exact up to there, and much faster
        score = (self.vectors.astype(kind) @ vectors.astype(kind).T).astype(np.int64)
        same = self.labels[:, None] == labels
        if self.limits.shape[1] == 1:
            self._keep(0, score, same & (self.ids[:, None] != ids), ids)
        for slot in range(self.limits.shape[1] - 1):
            limit, after = self.limits[:, slot, None], self.limits[:, slot + 1, None]
            self._keep(slot, score, ~same & (score <= limit) & (score > after) & (100 * score >= self.least_percent * limit), ids)

    def _keep(self, slot: int, score: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        lines = np.flatnonzero(allowed.any(axis=1))
        if not len(lines):
            return
        at, of = best(score[lines], allowed[lines], self.k)
        new = np.array([lines[at], np.full(len(at), slot), ids[of], score[lines[at], of]])
        found = np.concatenate([self.found, new], axis=1)
        found = found[:, np.lexsort((found[2], -found[3], found[1], found[0]))]
        opens = np.flatnonzero(np.append(True, (found[:2, 1:] != found[:2, :-1]).any(axis=0)))
        place = np.arange(found.shape[1]) - np.repeat(opens, np.diff(np.append(opens, found.shape[1])))
        self.found = found[:, place < self.k]

    def result(self) -> pa.RecordBatch:
        anchor, slot, row, score = self.found
        ids = self.ids[anchor] if len(anchor) else anchor
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (ids, slot.astype(np.int32), row, score)],
                                          names=["anchor_id", "slot", "row_id", "score"])


def _score(k: int, least_percent: int):
    """Stream the rows of each cell past its anchors, which come first."""
    def run(batches):
        block = None
        for batch in batches:
            cell, asks = batch["cell"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)
            turns = np.flatnonzero((cell[1:] != cell[:-1]) | (asks[1:] != asks[:-1])) + 1
            for first, last in zip([0, *turns], [*turns, len(cell)]):
                part = batch.slice(first, last - first)
                if not part.num_rows:
                    continue
                if block is None or block.cell != cell[first]:
                    if block is not None:
                        yield block.result()
                    block = Block(cell[first], k, least_percent)
                if asks[first]:
                    block.parts.append(part)
                elif block.parts or hasattr(block, "ids"):
                    for at in range(0, part.num_rows, TILE_ROWS):
                        tile = part.slice(at, TILE_ROWS)
                        block.read(tile["id"].to_numpy(), tile["label"].to_numpy(), _vectors(tile))
        if block is not None:
            yield block.result()

    return run


def _scored(rows: DataFrame, anchors: DataFrame, blocks: int, lanes: int, k: int, least_percent: int = 0) -> DataFrame:
    """The ``k`` best rows of every slot of each anchor, from all lanes of rows."""
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    cell = ((F.col("dims") * blocks + F.col("block")) * lanes + F.col("lane")).cast("long").alias("cell")
    asking = anchors.withColumn("lane", each(lanes)).select(cell, F.lit(True).alias("asks"), "id", "label", "vector", "limits")
    passing = rows.withColumn("block", each(blocks)).withColumn("lane", F.pmod(F.xxhash64("id", F.lit("lane")), F.lit(lanes))).select(
        cell, F.lit(False).alias("asks"), "id", "label", "vector", F.lit(None).cast("array<long>").alias("limits"))
    found = (asking.unionByName(passing).repartition(blocks * lanes, "cell").sortWithinPartitions("cell", F.desc("asks"), "id")
             .mapInArrow(_score(k, least_percent), FOUND))
    place = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "row_id"))
    return found.withColumn("place", place).where(F.col("place") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, k: int = 5, scale: int = 256, least_percent: int = 80,
                        id_column: str = "vec_id", label_column: str = "label", vector_column: str = "embedding") -> DataFrame:
    """For each anchor and each of its best ``positives`` rows of the same label, up to ``k`` hard negatives.

    Components are turned into ``floor(scale * x)`` and scores are integer inner
    products, which must stay below 2**56.  A hard negative has another label and scores at
    most as much as the positive and at least ``least_percent`` of that.  Higher scores
    come first, ties by smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows with a null label, or a vector that
    is null, empty or holds null or non-finite components, take no part; vectors of
    different lengths are not compared.  Rows with the anchor's own id are no positives
    of it.  Repeated rows each count as found rows, but an id asks once, with its least
    label and vector.  Other columns are ignored, and an empty table gives no rows.
    """
    value = F.col(vector_column)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = saved(vectors.where(F.col(label_column).isNotNull() & value.isNotNull() & (F.size(value) > 0) & finite).select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"), F.size(value).alias("dims"),
        F.transform(value, lambda x: F.floor(x.cast("double") * scale)).alias("vector"), is_anchor.alias("asks")), "labelled-vectors")
    asking = rows.where("asks").groupBy("id").agg(F.min(F.struct("label", "dims", "vector")).alias("row")).select("id", "row.*")
    total, asked = rows.count(), asking.count()
    blocks = math.ceil(max(asked, 1) / BLOCK_ANCHORS)
    # enough lanes to keep all cores busy; more would only leave more to merge
    wanted = math.ceil(4 * vectors.sparkSession.sparkContext.defaultParallelism / blocks)
    lanes = max(1, math.ceil(total / LONGEST_LANE), min(wanted, math.ceil(total / LANE_ROWS)))
    anchors = saved(asking.withColumn("block", F.pmod(F.xxhash64("id", F.lit("block")), F.lit(blocks))), "anchors")

    near = saved(_scored(rows, anchors.withColumn("limits", F.lit(None).cast("array<long>")), blocks, lanes, positives)
                 .select("anchor_id", F.col("place").alias("window"), F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    limits = near.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list("positive_score"), asc=False).alias("limits"))
    below = (_scored(rows, anchors.join(limits, "id"), blocks, lanes, k, least_percent)
             .groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("slot", "place", "row_id", "score"))).alias("below")))
    first = F.slice(F.filter("below", lambda n: n["slot"] >= F.col("window") - 1), 1, k)
    hard = F.filter(first, lambda n: n["score"] * 100 >= F.col("positive_score") * least_percent)
    return (near.join(below, "anchor_id").select("anchor_id", "positive_id", "positive_score", F.posexplode(hard).alias("rank", "negative"))
            .select("anchor_id", "positive_id", (F.col("rank") + 1).cast("int").alias("rank"), F.col("negative.row_id").alias("negative_id"),
                    "positive_score", F.col("negative.score").alias("negative_score")))
