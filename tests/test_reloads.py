"""Reloads of stored tables on changed input; all rows are made up for the test."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from branchlytics.functions.expressions import document_number
from branchlytics.plans import bank, ingest, quality
from branchlytics.sources.tables import SCHEMAS, load


def trip(number, day, promo=None, rider=1, discount=0, updated=0):
    at = dt.datetime(2026, *day, 8)
    return (number, rider, 1, promo, 1, 1, at, at, Decimal(3), Decimal(10), Decimal(discount), Decimal(10 - discount),
            "selesai", None, at + dt.timedelta(hours=1 + updated), at + dt.timedelta(hours=1 + updated))


def feed(spark, folder, trips):
    """A folder of tables with one rider, driver, promo and zone beside the trips."""
    day = dt.date(2026, 1, 1)
    rows = {"trips": trips, "riders": [(1, "A", None, None, 1, day)], "drivers": [(1, "B", "aktif", False, "motor", 1, day)],
            "promos": [(1, "P", "persen", None, day, day)], "zones": [(1, "Z", 1, "R", "P", False)]}
    for name, values in rows.items():
        spark.createDataFrame(values, SCHEMAS[name]).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return str(folder)


def test_a_trip_that_changes_month_appears_once(spark, tmp_path):
    out = str(tmp_path / "out")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        ingest.trip_feed_ingest(spark, feed(spark, tmp_path / "a", [trip(1, (3, 5)), trip(2, (4, 2))]), out)
        moved = ingest.trip_feed_ingest(spark, feed(spark, tmp_path / "b", [trip(1, (4, 5)), trip(2, (4, 2))]), out).collect()
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert sorted((r.trip_id, r.ordered_at.month) for r in moved) == [(1, 4), (2, 4)]


def test_rule_counts_follow_the_corrected_feed(spark, tmp_path):
    out = str(tmp_path / "out")
    bad = [trip(1, (3, 5), promo=9), trip(2, (3, 6), rider=7), trip(2, (3, 6), rider=7), trip(3, (3, 7), promo=1), trip(4, (3, 7))]
    counts = {r.rule: r.violating_rows for r in quality.trip_quality_report(spark, feed(spark, tmp_path / "a", bad), out).collect()}
    assert {k: v for k, v in counts.items() if v} == {"unknown_promo": 1, "unknown_rider": 2, "repeated_row": 1}
    clean = quality.trip_quality_report(spark, feed(spark, tmp_path / "b", [trip(1, (3, 5))]), out).collect()
    assert len(clean) == 10 and not any(r.violating_rows for r in clean)


def test_an_emptied_month_is_empty(spark, tmp_path):
    table = str(tmp_path / "table")
    first = ingest.trip_month_rewrite(spark, feed(spark, tmp_path / "a", [trip(1, (3, 5)), trip(2, (4, 5))]), table)
    assert [r.trip_id for r in first.collect()] == [1]
    ingest.trip_month_rewrite(spark, str(tmp_path / "a"), table, "2026-04")
    assert ingest.trip_month_rewrite(spark, feed(spark, tmp_path / "b", [trip(1, (4, 5))]), table).count() == 0
    assert spark.read.parquet(table).select("trip_id").collect()[0][0] == 2


@pytest.mark.parametrize("change", [lambda t: t.drop("discount"), lambda t: t.withColumnRenamed("discount", "rebate"),
                                    lambda t: t.withColumn("discount", t.discount.cast("double"))])
def test_another_schema_is_refused(spark, tmp_path, change):
    change(spark.createDataFrame([trip(1, (3, 5))], SCHEMAS["trips"])).write.parquet(str(tmp_path / "trips.parquet"))
    with pytest.raises(ValueError, match="trips.discount"):
        load(spark, str(tmp_path), "trips")


def test_long_document_numbers_stay_apart(spark):
    rows = spark.range(1_234_560, 1_234_570).selectExpr("id", "timestamp_ntz'2026-03-01 00:00:00' AS t")
    assert rows.select(document_number("PO-", "t", "id")).distinct().count() == 10


def test_a_busy_customer_is_spread_over_tasks(spark, tmp_path):
    """A third of all transactions belong to customer 1; the join must not gather them in one task."""
    from pyspark.sql import functions as F
    rows = spark.range(120_000).select(
        F.col("id").alias("txn_id"), F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id") % 900 + 2).cast("long").alias("customer_id"),
        F.lit(1).alias("branch_id"), F.when(F.col("id") == 0, 1e6).otherwise(F.col("id") % 50 + 10).cast("decimal(20,2)").alias("amount"),
        F.lit("2026-08-01 00:00:00").cast("timestamp_ntz").alias("txn_at"), F.lit("BERHASIL").alias("status"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k"}
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        found = bank.amount_anomalies_with_branch(rows.repartition(12))
        assert [r.txn_id for r in found.collect()] == [0]
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
