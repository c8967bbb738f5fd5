"""Exact nearest vectors by inner product, with a KD-tree per shard.

A tree splits its vectors at the median of the widest dimension and keeps the
tight box of each node.  A query visits nodes in the order of the largest inner
product that their box allows, and stops where that falls below its k-th best.
One shard is searched first; the scores found there prune all other shards.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from branchlytics.llm.common import saved

SHARD_ROWS = 8192
BLOCK_QUERIES = 2048
LEAF = 256
FOUND = "query_id long, vec_id long, score long"


class KDTree:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors, self.nodes = ids, vectors, []
        self._grow(np.arange(len(ids)))

    def _grow(self, rows: np.ndarray) -> int:
        part = self.vectors[rows]
        low, high = part.min(axis=0), part.max(axis=0)
        number = len(self.nodes)
        self.nodes.append(None)
        wide = int(np.argmax(high - low))
        if len(rows) <= LEAF or high[wide] == low[wide]:
            self.nodes[number] = (low, high, self.ids[rows], part)
        else:
            order = np.argpartition(part[:, wide], len(rows) // 2)
            self.nodes[number] = (low, high, self._grow(rows[order[:len(rows) // 2]]), self._grow(rows[order[len(rows) // 2:]]))
        return number

    def search(self, query: np.ndarray, own: int, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """The k best (score, smaller id first) that score at least ``least``, without id ``own``."""
        up, down = np.maximum(query, 0), np.minimum(query, 0)
        bound = lambda n: float(up @ self.nodes[n][1] + down @ self.nodes[n][0])
        queue = [(-bound(0), 0)]
        ids, scores = np.zeros(0, np.int64), np.zeros(0, self.vectors.dtype)
        while queue and -queue[0][0] >= least:
            _, number = heapq.heappop(queue)
            _, _, left, right = self.nodes[number]
            if isinstance(left, int):
                for child in (left, right):
                    heapq.heappush(queue, (-bound(child), child))
                continue
            score = right @ query
            good = (score >= least) & (left != own)
            ids, scores = np.concatenate([ids, left[good]]), np.concatenate([scores, score[good]])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            if len(ids) == k:
                least = max(least, float(scores[-1]))
        return ids, scores


def _search(k: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if vectors.num_rows and queries.num_rows:
            data, asked = (np.array(t["vector"].to_pylist(), np.int64) for t in (vectors, queries))
            # floats are exact up to 2**53; beyond that Python's integers take over
            size = float(np.abs(data.astype(float)).max()) * float(np.abs(asked.astype(float)).max()) * data.shape[1]
            data, asked = (x.astype(float if size < 2 ** 53 else object) for x in (data, asked))
            tree = KDTree(vectors["id"].to_numpy(), data)
            least = queries["least"].to_pylist()
            for row, query in enumerate(queries["id"].to_pylist()):
                ids, scores = tree.search(asked[row], query, k, -math.inf if least[row] is None else least[row])
                out += [(query, int(i), int(s)) for i, s in zip(ids, scores)]
        columns = list(zip(*out)) or [()] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    return run


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024,
                       id_column: str = "vec_id", vector_column: str = "embedding",
                       shard_rows: int = SHARD_ROWS) -> DataFrame:
    """For each query row, the ``k`` other rows with the highest inner product.

    Components are turned into ``floor(scale * x)`` and compared as integers.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller id.  Vectors that are null, empty or hold null or non-finite components
    take no part; vectors of different lengths are not compared; rows with the
    query's own id are left out.  Other columns are ignored.
    """
    value = F.col(vector_column)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = saved(vectors.where(value.isNotNull() & (F.size(value) > 0) & finite).select(
        F.col(id_column).cast("long").alias("id"),
        F.transform(value, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
        F.size(value).alias("dims"), is_query.alias("asks")), "vectors")
    total, asked = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = max(1, math.ceil(total / shard_rows)), max(1, math.ceil(asked / BLOCK_QUERIES))
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))
    queries = saved(rows.where("asks").select(
        "id", "vector", "dims", F.pmod(F.xxhash64("id", F.lit(0)), F.lit(blocks)).cast("int").alias("block")), "queries")
    # each block of queries meets each shard once
    spread = rows.select("id", "vector", "dims", "shard", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def search(part: DataFrame, asking: DataFrame) -> DataFrame:
        return (part.groupBy("dims", "shard", "block").cogroup(asking.groupBy("dims", "shard", "block"))
                .applyInArrow(_search(k), FOUND))

    first = saved(search(spread.where("shard = 0"), queries.withColumns({"shard": F.lit(0).cast("long"), "least": F.lit(None).cast("long")})),
                  "first-shard")
    bounds = first.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
    found = first
    if shards > 1:
        others = queries.join(bounds, "id", "left").withColumn(
            "shard", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(shards - 1).cast("long"))))
        found = first.unionByName(search(spread.where("shard > 0"), others))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
