"""Hard negatives against all scores of vectors made up for the test."""

import math
import random

import pytest
from pyspark.sql import functions as F

from branchlytics.llm import negatives

VECTORS = "vec_id long, embedding array<double>, label int, rank string, score string"


def plain(rows, positives=3, k=4, least=80, every=5):
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
            if label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for i in {i for i, *_ in rows if i % every == 0}:
        label, vector = min((label, v) for n, label, v in rows if n == i)
        scored = sorted((-sum(a * b for a, b in zip(v, vector)), n, other) for n, other, v in rows if len(v) == len(vector))
        for p, positive, _ in [s for s in scored if s[2] == label and s[1] != i][:positives]:
            below = [(n, -s) for s, n, other in scored if other != label and least * -p <= 100 * -s <= 100 * -p][:k]
            found += [(i, positive, rank, n, -p, s) for rank, (n, s) in enumerate(below, 1)]
    return sorted(found)


@pytest.mark.parametrize("blocks,lanes,size", [(1000, 8192, 1.0), (4, 30, 1.0), (4, 30, 3e5)])
def test_equals_a_comparison_of_all_rows(spark, monkeypatch, blocks, lanes, size):
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", blocks)
    monkeypatch.setattr(negatives, "LANE_ROWS", lanes)
    chance = random.Random(5)
    rows = [(i, [size * chance.uniform(-0.2, 1) for _ in range(4)], chance.randrange(3)) for i in range(150)]
    rows += [(150 + i, [size * 0.5] * 4, i % 2) for i in range(40)]  # many equal vectors
    rows += [(200, None, 1), (205, [], 1), (210, [1.0, None, 1.0, 1.0], 1), (215, [math.nan] * 4, 1), (220, [math.inf] * 4, 2), (225, [1.0] * 4, None),
             (230, [size] * 3, 1), (231, [size] * 3, 1), (232, [size * 0.9] * 3, 2), (235, [-size] * 4, 0), rows[7], rows[10]]
    table = spark.createDataFrame([(*r, "mine", "mine") for r in rows], VECTORS).repartition(3)
    found = negatives.mine_hard_negatives(table, F.col("vec_id") % 5 == 0, positives=3, k=4)
    assert sorted(tuple(r) for r in found.collect()) == plain(rows)


def test_without_rows(spark):
    assert negatives.mine_hard_negatives(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0
    one = spark.createDataFrame([(1, [1.0], 1, "", "")], VECTORS)
    assert negatives.mine_hard_negatives(one, F.lit(True)).count() == 0 == negatives.mine_hard_negatives(one, F.lit(False)).count()
