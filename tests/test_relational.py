import datetime as dt

from branchlytics.functions.expressions import clamp, document_number
from branchlytics.operators.relational import not_in_subquery
from branchlytics.operators.trends import flag_spikes


def test_not_in_follows_three_valued_logic(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    clean = spark.createDataFrame([(2,), (2,)], "k int")
    with_null = spark.createDataFrame([(2,), (None,)], "k int")
    assert [r.k for r in not_in_subquery(df, "k", clean, "k").collect()] == [1]
    assert not_in_subquery(df, "k", with_null, "k").count() == 0
    empty = spark.createDataFrame([], "k int")
    assert sorted(r.k for r in not_in_subquery(df, "k", empty, "k").collect()) == [1, 2]


def test_clamp_and_document_number(spark):
    df = spark.createDataFrame([(1.5, dt.datetime(2026, 3, 1, 9), 42),
                                (-0.2, dt.datetime(2026, 12, 31, 23), 1234567),
                                (None, None, 7)], "x double, ts timestamp_ntz, n long")
    rows = df.select(clamp("x", 0.0, 1.0).alias("c"),
                     document_number("ORD-", "ts", "n").alias("d")).collect()
    assert [r.c for r in rows] == [1.0, 0.0, None]
    assert [r.d for r in rows] == ["ORD-20260301-000042", "ORD-20261231-1234567", None]


def test_flag_spikes_needs_three_full_months(spark):
    rows = [("z", dt.date(2026, m, 1), v) for m, v in
            [(1, 0.1), (2, 0.1), (3, 0.1), (4, 0.2), (6, 0.5), (7, 0.1), (8, 0.1), (9, 0.9)]]
    df = spark.createDataFrame(rows, "zone string, month date, rate double")
    got = {r.month.month: round(r.prev_mean, 4) for r in
           flag_spikes(df, "zone", "month", "rate").collect()}
    # April: 0.2 > 1.5 * 0.1; June lacks May; September's window (6, 7, 8) is complete
    assert got == {4: 0.1, 9: round((0.5 + 0.1 + 0.1) / 3, 4)}
