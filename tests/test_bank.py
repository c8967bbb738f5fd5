import datetime as dt

import pytest
from pyspark.sql import functions as F

from branchlytics.operators.intervals import distinct_items_in_window
from branchlytics.plans import bank as B
from compare import assert_same
from test_rides import schema_of

CASES = [
    (B.txn_amount_anomalies, B.TXN_AMOUNT_ANOMALIES_SQL,
     "txn_id bigint, customer_id bigint, amount decimal(20,2), mean_amount double, "
     "sd_amount double"),
    (B.device_switching, B.DEVICE_SWITCHING_SQL,
     "txn_id bigint, customer_id bigint, txn_at timestamp_ntz, devices_24h bigint"),
    (B.branch_fraud_risk_ranking, B.BRANCH_FRAUD_RISK_RANKING_SQL,
     "branch_id int, customer_id bigint, anomaly_count bigint, switch_count bigint, "
     "high_alert_count bigint, risk_rank int"),
    (B.transfer_legs, B.TRANSFER_LEGS_SQL,
     "txn_id bigint, leg string, account_id bigint, amount decimal(20,2), "
     "txn_at timestamp_ntz"),
    (B.branch_month_volume, B.BRANCH_MONTH_VOLUME_SQL,
     "branch_id int, month date, txn_count bigint, total_amount decimal(30,2), "
     "growth_pct decimal(18,2)"),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("fn,sql,schema", CASES, ids=IDS)
def test_bank_job_matches_sql(spark, sf_small, fn, sql, schema):
    df = fn(spark, sf_small)
    assert schema_of(df) == schema
    assert assert_same(df, sql, sf_small) > 0


@pytest.mark.parametrize("fn,sql,schema", CASES, ids=IDS)
def test_bank_job_on_odd_rows(spark, odd_dir, fn, sql, schema):
    assert_same(fn(spark, odd_dir), sql, odd_dir)


def test_transfer_legs_net_to_zero(spark, sf_small):
    legs = B.transfer_legs(spark, sf_small)
    bad = legs.groupBy("txn_id").agg(F.sum("amount").alias("s"), F.count("*").alias("n"))
    assert bad.where("s <> 0 OR n <> 2").count() == 0


def _t(h, m=0):
    return dt.datetime(2026, 1, 1) + dt.timedelta(hours=h, minutes=m)


def test_window_edges_are_half_open(spark):
    # device "a" at exactly t-24h counts, device "b" at exactly t does not,
    # and a use just over 24h earlier does not.
    events = spark.createDataFrame(
        [(1, "a", _t(0)), (1, "b", _t(24)), (1, "c", _t(-1)), (1, "d", _t(20)),
         (1, None, _t(23)), (2, "a", _t(23)), (2, "a", _t(23, 30))],
        "cust long, dev string, ts timestamp_ntz")
    queries = spark.createDataFrame(
        [(10, 1, _t(24)), (11, 1, _t(48)), (12, 2, _t(24)), (13, 3, _t(24))],
        "qid long, cust long, ts timestamp_ntz")
    out = distinct_items_in_window(events, queries, "cust", "dev", "ts", "ts", 24, "n")
    got = {r.qid: r.n for r in out.collect()}
    assert got == {10: 2, 11: 1, 12: 1, 13: 0}


def test_window_merges_long_runs_across_buckets(spark):
    # one device used every 5 hours for four days stays one device throughout
    rows = [(1, "x", _t(5 * i)) for i in range(20)] + [(1, "y", _t(60))]
    events = spark.createDataFrame(rows, "cust long, dev string, ts timestamp_ntz")
    queries = spark.createDataFrame([(1, 1, _t(61)), (2, 1, _t(85)), (3, 1, _t(84))],
                                    "qid long, cust long, ts timestamp_ntz")
    out = distinct_items_in_window(events, queries, "cust", "dev", "ts", "ts", 24, "n")
    assert {r.qid: r.n for r in out.collect()} == {1: 2, 2: 1, 3: 2}


def test_window_counts_match_brute_force_on_random_activity(spark):
    import random
    rng = random.Random(7)
    base = dt.datetime(2026, 1, 1)
    # times on a 30-minute grid so many gaps land exactly on the 24-hour edge
    events = [(rng.randrange(3), rng.choice(["a", "b", "c", "d", None]),
               base + dt.timedelta(minutes=30 * rng.randrange(300))) for _ in range(400)]
    queries = [(i, rng.randrange(3), base + dt.timedelta(minutes=30 * rng.randrange(320)))
               for i in range(300)]
    ev_df = spark.createDataFrame(events, "cust long, dev string, ts timestamp_ntz")
    q_df = spark.createDataFrame(queries, "qid long, cust long, ts timestamp_ntz")
    got = {r.qid: r.n for r in
           distinct_items_in_window(ev_df, q_df, "cust", "dev", "ts", "ts", 24, "n").collect()}
    day = dt.timedelta(hours=24)
    want = {qid: len({d for c, d, t in events if c == cust and d is not None and q - day <= t < q})
            for qid, cust, q in queries}
    assert got == want
