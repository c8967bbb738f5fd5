import os

import pytest
from pyspark.sql import functions as F

from branchlytics.plans import ingest as I
from branchlytics.plans import rides
from compare import assert_same
from test_rides import TRIP16, schema_of

CASES = [
    (I.trip_feed_ingest, I.TRIP_FEED_INGEST_SQL, TRIP16),
    (I.trip_month_rewrite, I.TRIP_MONTH_REWRITE_SQL, TRIP16),
    (I.library_load, I.LIBRARY_LOAD_SQL, "table_name string, row_count bigint"),
    (I.bank_txn_ingest, I.BANK_TXN_INGEST_SQL,
     "txn_id bigint, account_id bigint, customer_id bigint, branch_id int, txn_type string, "
     "channel string, device_id string, counterparty_account_id bigint, "
     "txn_at timestamp_ntz, amount decimal(20,2), status string, alert_level string, "
     "note string"),
    (I.loan_branch_month_purge, I.LOAN_BRANCH_MONTH_PURGE_SQL,
     "loan_id bigint, loan_at timestamp_ntz, copy_id bigint, member_id bigint, "
     "staff_id int, returned_at timestamp_ntz, status string"),
    (I.report_csv_export, rides.MONTHLY_COMPLETION_SQL,
     "month date, total_order bigint, completed_orders bigint, "
     "completion_rate_pct decimal(5,2)"),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("fn,sql,schema", CASES, ids=IDS)
def test_ingest_matches_sql(spark, sf_small, fn, sql, schema):
    df = fn(spark, sf_small)
    assert schema_of(df) == schema
    assert_same(df, sql, sf_small)


@pytest.mark.parametrize("fn,sql,schema", CASES, ids=IDS)
def test_ingest_on_odd_rows(spark, odd_dir, fn, sql, schema):
    assert_same(fn(spark, odd_dir), sql, odd_dir)


def test_feed_ingest_rerun_gives_same_table(spark, sf_small, tmp_path):
    out = str(tmp_path / "feed")
    first = sorted(map(tuple, I.trip_feed_ingest(spark, sf_small, out).collect()))
    second = sorted(map(tuple, I.trip_feed_ingest(spark, sf_small, out).collect()))
    assert first == second
    quarantine = spark.read.parquet(os.path.join(out, "trips_quarantine"))
    assert set(r.rule for r in quarantine.select("rule").distinct().collect()) <= {
        "status_not_allowed", "pickup_before_order", "fare_mismatch", "negative_distance"}
    months = os.listdir(os.path.join(out, "trips_current"))
    assert any(m.startswith("order_month=") for m in months)


def test_month_rewrite_touches_only_its_month(spark, sf_small, tmp_path):
    table = str(tmp_path / "current")
    I.trip_feed_ingest(spark, sf_small, str(tmp_path / "feed"))
    spark.read.parquet(str(tmp_path / "feed" / "trips_current")).write.partitionBy(
        "order_month").parquet(table)
    before = spark.read.parquet(table).where("order_month <> DATE'2026-03-01'")
    before_rows = sorted(map(tuple, before.collect()))
    once = I.trip_month_rewrite(spark, sf_small, table).count()
    twice = I.trip_month_rewrite(spark, sf_small, table).count()
    assert once == twice > 0
    after = spark.read.parquet(table)
    assert after.where("order_month = DATE'2026-03-01'").count() == once
    assert sorted(map(tuple, after.where("order_month <> DATE'2026-03-01'").collect())) == before_rows


def test_purge_drops_payments_of_deleted_loans(spark, sf_small, tmp_path):
    out = str(tmp_path / "purge")
    kept = I.loan_branch_month_purge(spark, sf_small, out)
    fines = spark.read.parquet(os.path.join(out, "fine_payments"))
    loans = spark.read.parquet(os.path.join(sf_small, "loans.parquet"))
    deleted = loans.join(kept, "loan_id", "left_anti").select("loan_id")
    assert deleted.count() > 0
    assert fines.join(deleted, "loan_id").count() == 0
    original = spark.read.parquet(os.path.join(sf_small, "fine_payments.parquet"))
    assert original.join(deleted, "loan_id", "left_anti").count() == fines.count()


def test_bank_rejects_written_with_rule(spark, odd_dir, tmp_path):
    out = str(tmp_path / "bank")
    accepted = I.bank_txn_ingest(spark, odd_dir, out)
    rejected = spark.read.parquet(os.path.join(out, "bank_txns_rejected"))
    assert "rule" in rejected.columns
    assert accepted.join(rejected.select("txn_id"), "txn_id").count() == 0
    assert accepted.where(F.col("amount") <= 0).count() == 0


def test_csv_export_never_replaces_a_folder(spark, sf_tiny, tmp_path):
    out = str(tmp_path / "csv")
    I.report_csv_export(spark, sf_tiny, out)
    with open([os.path.join(out, f) for f in os.listdir(out) if f.endswith(".csv")][0]) as fh:
        assert fh.readline().strip() == "month,total_order,completed_orders,completion_rate_pct"
    with pytest.raises(Exception):
        I.report_csv_export(spark, sf_tiny, out)
