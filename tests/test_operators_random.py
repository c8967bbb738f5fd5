import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from branchlytics.operators.current import latest_per_key
from branchlytics.operators.ranking import keep_best, top_dense_ranks

BASE = dt.datetime(2026, 1, 1)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 6), st.integers(0, 5), st.integers(0, 3)),
                min_size=1, max_size=60),
       st.integers(0, 10**6))
def test_latest_version_wins_whatever_the_arrival_order(spark, versions, seed):
    rows = [(k, BASE + dt.timedelta(hours=v), f"v{k}-{v}", BASE + dt.timedelta(days=late))
            for k, v, late in versions]
    rows += rows[: len(rows) // 3]  # exact repeats
    random.Random(seed).shuffle(rows)
    df = spark.createDataFrame(rows, "k long, updated_at timestamp_ntz, payload string, "
                                     "ingested_at timestamp_ntz")
    got = {r.k: r.updated_at for r in latest_per_key(df, ["k"], "updated_at").collect()}
    want = {}
    for k, t, _, _ in rows:
        want[k] = max(want.get(k, t), t)
    assert got == want


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 8)), min_size=1, max_size=50),
       st.integers(1, 4))
def test_dense_ranks_keep_ties(spark, rows, k):
    data = [(i, g, v) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, g long, v long")
    got = {r.id: r.rk for r in top_dense_ranks(df, ["v"], k, "rk").collect()}
    distinct = sorted({v for _, _, v in data}, reverse=True)
    want = {i: distinct.index(v) + 1 for i, _, v in data if distinct.index(v) + 1 <= k}
    assert got == want
    got_p = {r.id: r.rk for r in top_dense_ranks(df, ["v"], k, "rk", ["g"]).collect()}
    want_p = {}
    for g in {g for _, g, _ in data}:
        vals = sorted({v for _, gg, v in data if gg == g}, reverse=True)
        want_p.update({i: vals.index(v) + 1 for i, gg, v in data
                       if gg == g and vals.index(v) + 1 <= k})
    assert got_p == want_p
    best = {r.id for r in keep_best(df, ["v"]).collect()}
    assert best == {i for i, _, v in data if v == distinct[0]}
