"""A Merkle manifest: one digest for a whole dataset, and for every row the proof that it belongs to it.

Rows are the leaves of one tree per group; the trees' roots are the leaves of the
dataset's tree.  Digests move by time-forward processing: nodes are labelled so
that parents come after their children, each digest is a message queued under its
parent's label, and the node whose label is next takes its messages off the queue.
A second sweep in reverse order hands every node the siblings on its way to the
root.  Between stretches of the tree Spark's sorted shuffle is the queue; within a
stretch of bounded size a heap is.
"""

from __future__ import annotations

import hashlib
import heapq
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DataType

from branchlytics.llm.common import saved
from branchlytics.operators.sequence import dense_sequence

FANOUT = 8
DEPTH = 4  # levels of a stretch, so one holds at most FANOUT ** DEPTH leaves
PROOF = "array<struct<before string, after string>>"
NODE = "tree long, place long, size long, digest string"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 over the values: each as its UTF-8 byte count, a colon and itself, null as a dash."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof in one text, level by level and left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def _hash(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def climb(digests: list[str], levels: int) -> tuple[str, dict[tuple[int, int], list[str]]]:
    """Digest of the node ``levels`` above the leaves, and by label the children of every node."""
    queue = [((1, place // FANOUT), place, digest) for place, digest in enumerate(digests)]
    children: dict[tuple[int, int], list[str]] = {}
    while levels and queue:
        label = queue[0][0]
        received = []
        while queue and queue[0][0] == label:
            received.append(heapq.heappop(queue)[2])
        children[label] = received
        level, place = label
        if level == levels:
            return _hash(received), children
        heapq.heappush(queue, ((level + 1, place // FANOUT), place, _hash(received)))
    return digests[0], children


def descend(count: int, children: dict[tuple[int, int], list[str]], proof: list[tuple[str, str]]) -> list[list[tuple[str, str]]]:
    """The proof of every leaf, given the proof of the stretch's top node."""
    if not children:
        return [proof]
    proofs: list[list[tuple[str, str]]] = [[]] * count
    queue = [((-level, -place), proof) for level, place in [max(children)]]
    while queue:
        (level, place), above = heapq.heappop(queue)
        digests = children[-level, -place]
        for i in range(len(digests)):
            step = [("".join(digests[:i]), "".join(digests[i + 1:])), *above]
            child = -place * FANOUT + i
            if level == -1:
                proofs[child] = step
            else:
                heapq.heappush(queue, ((level + 1, -child), step))
    return proofs


def _levels(size: int) -> int:
    """Levels from the leaves of a tree to its root, but no more than a stretch has."""
    levels = 0
    while levels < DEPTH and size > 1:
        size, levels = -(-size // FANOUT), levels + 1
    return levels


def _up(stretch: pa.Table) -> pa.Table:
    """Replace a stretch by its top node."""
    stretch = stretch.sort_by("place")
    size, levels = stretch["size"][0].as_py(), _levels(stretch["size"][0].as_py())
    top, _ = climb(stretch["digest"].to_pylist(), levels)
    width = FANOUT ** levels
    return pa.table({"tree": stretch["tree"][:1], "place": pa.array([stretch["place"][0].as_py() // width], pa.int64()),
                     "size": pa.array([-(-size // width)], pa.int64()), "digest": pa.array([top])})


def _down(stretch: pa.Table, above: pa.Table) -> pa.Table:
    """Give every node of a stretch its proof, and the roots that came with that of the stretch's top node."""
    stretch = stretch.sort_by("place")
    _, children = climb(stretch["digest"].to_pylist(), _levels(stretch["size"][0].as_py()))
    proofs = descend(stretch.num_rows, children, [(step["before"], step["after"]) for step in above["proof"][0].as_py()])
    steps = [step for proof in proofs for step in proof]
    ends = [0, *accumulate(map(len, proofs))]
    pairs = pa.StructArray.from_arrays([pa.array([s[i] for s in steps], pa.string()) for i in (0, 1)], ["before", "after"])
    out = stretch.drop_columns(["size", "stretch"])
    for name in ("subroot", "root"):
        out = out.append_column(name, pa.array([above[name][0].as_py()] * stretch.num_rows, pa.string()))
    return out.append_column("proof", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs))


def _stretches(nodes: DataFrame) -> DataFrame:
    return nodes.where("size > 1").withColumn("stretch", F.floor(F.col("place") / FANOUT ** DEPTH))


def _grown(leaves: DataFrame) -> list[DataFrame]:
    """The leaves and, stretch by stretch, the nodes above them; a tree ends where its ``size`` is 1."""
    levels = [leaves]
    while not levels[-1].where("size > 1").isEmpty():
        nodes = _stretches(levels[-1]).select("tree", "place", "size", "digest", "stretch")
        levels.append(saved(nodes.groupBy("tree", "stretch").applyInArrow(_up, NODE), "manifest-nodes"))
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [nodes.where("size = 1").select("tree", "digest") for nodes in levels])


def _proven(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with ``proof``, ``subroot`` and ``root``, handed down from those of each tree's root."""
    found = None
    for nodes in reversed(levels):
        ends = nodes.where("size = 1").drop("size").join(above, "tree")
        if found is not None:
            sent = found.select("tree", F.col("place").alias("stretch"), "subroot", "root", "proof")
            out = nodes.drop("size").schema.add("subroot", "string").add("root", "string").add("proof", DataType.fromDDL(PROOF))
            ends = ends.unionByName(_stretches(nodes).groupBy("tree", "stretch").cogroup(sent.groupBy("tree", "stretch"))
                                    .applyInArrow(_down, out))
        found = ends
    return found


def merkle_manifest(docs: DataFrame, columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"),
                    presented: dict[str, Column] | None = None, id_column: str = "doc_id", group_column: str = "lang") -> DataFrame:
    """Digest, roots and proof of every row.

    Returns ``id_column``, ``leaf`` (digest over ``columns``), ``presented``, ``subroot``
    of the row's group, ``root`` of the dataset and ``proof``: on each level up to the
    root, the siblings before and after.  ``presented`` is the digest of the row as
    somebody else holds it: expressions by name that stand in for columns of the row.
    A row belongs to the dataset if :func:`folded` leads from it to the root.

    Leaves lie by ``id_column`` within their group, groups by name in order of their
    UTF-8 bytes, null first.  Rows with the same id lie by digest, and repeated rows are
    leaves of their own.  An empty table has no rows and no root.  Other columns are
    ignored.
    """
    changed = presented or {}
    rows = docs.select(F.col(id_column).alias("id"), F.col(group_column).cast("string").alias("family"),
                       leaf_digest(*map(F.col, columns)).alias("digest"),
                       leaf_digest(*[changed.get(c, F.col(c)) for c in columns]).alias("presented"))
    # the place of a group's first row names its tree, so trees are in order of their groups
    rows = dense_sequence(rows, ["family", "id", "digest"], "label", start=0)
    groups = rows.groupBy(F.col("family").alias("name")).agg(F.min("label").alias("tree"), F.count("*").alias("size"))
    levels = _grown(saved(rows.join(groups, F.col("family").eqNullSafe(F.col("name"))).select(
        "tree", (F.col("label") - F.col("tree")).alias("place"), "size", "digest", "id", "presented"), "manifest-leaves"))

    roots = dense_sequence(_roots(levels), ["tree"], "place", start=0).withColumnRenamed("tree", "group")
    tops = _grown(saved(roots.withColumns({"tree": F.lit(0).cast("long"), "size": F.lit(roots.count())}), "manifest-groups"))
    whole = _roots(tops).select("tree", F.col("digest").alias("subroot"), F.col("digest").alias("root"), F.array().cast(PROOF).alias("proof"))
    above = saved(_proven(tops, whole).select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", "proof"), "manifest-roots")
    return _proven(levels, above).select(F.col("id").alias(id_column), F.col("digest").alias("leaf"), "presented", "subroot", "root", "proof")
