"""Loads and table maintenance: feeds into current-state tables, rewrites, purges, exports.

Every job writes with replace semantics into folders it is given (or fresh
ones under the session's checkpoint root), so a rerun on the same input, or a
rerun after a stop part way, leaves the same tables.  Spark's file commit
protocol publishes a folder only when every task has finished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from branchlytics.functions.expressions import TXN_STATUSES, month_start, shift_months, ts_literal
from branchlytics.operators.current import current_trips
from branchlytics.operators.maintenance import delete_matching
from branchlytics.operators.quality import not_in, split_by_rules
from branchlytics.plans.quality import key_findings, reference_findings, row_counts, trip_version_rules
from branchlytics.plans.rides import CURRENT_TRIPS_CTE, monthly_completion
from branchlytics.session import fresh_dir
from branchlytics.sources.sinks import (
    read_csv, read_table, replace_partition, write_csv, write_table)
from branchlytics.sources.tables import LIBRARY_TABLES, SCHEMAS, load

PARTITION_COL = "order_month"


# Trip feed -> current-state table ------------------------------------------------------------
def validate_trip_versions(versions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid versions, invalid versions tagged with ``rule``)."""
    return split_by_rules(versions, trip_version_rules())


def merge_trip_versions(valid: DataFrame) -> DataFrame:
    """Latest valid version per trip; an older version arriving late never wins.

    Only ``updated_at`` decides, never arrival time, so the order in which
    versions arrive does not matter and exact repeats collapse.
    """
    return current_trips(valid)


def trip_feed_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the raw trip feed into a current-state table partitioned by order month.

    Writes ``trips_current`` (partitioned by ``order_month``, sorted by order
    time inside each month) and ``trips_quarantine`` (invalid versions with the
    rule they break) under ``out_dir``, replacing earlier loads, and returns the
    current-state table as written.
    """
    out = out_dir or fresh_dir(spark, "trip-feed")
    valid, invalid = validate_trip_versions(load(spark, data_dir, "trips"))
    write_table(invalid, f"{out}/trips_quarantine")
    current = merge_trip_versions(valid).withColumn(PARTITION_COL, month_start("ordered_at"))
    write_table(current, f"{out}/trips_current", [PARTITION_COL], ["ordered_at", "trip_id"])
    return read_table(spark, f"{out}/trips_current", SCHEMAS["trips"])


TRIP_FEED_INGEST_SQL = """WITH valid AS (
  SELECT * FROM trips
  WHERE status IN ('selesai', 'dibatalkan', 'dalam_perjalanan')
    AND NOT coalesce(picked_up_at < ordered_at, false)
    AND NOT coalesce(fare_final <> fare_normal - discount, false)
    AND NOT coalesce(distance_km < 0, false)
)
SELECT * FROM valid
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY updated_at DESC, ingested_at DESC) = 1
ORDER BY trip_id"""


def trip_month_rewrite(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                       month: str = "2026-03") -> DataFrame:
    """Replace one order month of the current trips table from the feed.

    Only trips with a version ordered in the month are resolved (a semi-join
    on their ids), the month's folder alone is overwritten, also if no trip is
    left in it, with rows sorted by order time, and other months stay untouched.  Rerunning leaves the same month content.  Returns the month's
    rows as written.
    """
    table = table_dir or fresh_dir(spark, "trips-current")
    lo = ts_literal(f"{month}-01 00:00:00")
    hi = ts_literal(shift_months(f"{month}-01 00:00:00", 1))
    in_month = (F.col("ordered_at") >= lo) & (F.col("ordered_at") < hi)
    feed = load(spark, data_dir, "trips")
    touched = feed.where(in_month).select("trip_id").distinct()
    current = current_trips(feed.join(touched, "trip_id", "left_semi")).where(in_month)
    folder = replace_partition(current, table, PARTITION_COL, f"{month}-01",
                               ["ordered_at", "trip_id"])
    return read_table(spark, folder, SCHEMAS["trips"]).orderBy("ordered_at", "trip_id")


TRIP_MONTH_REWRITE_SQL = CURRENT_TRIPS_CTE + """
SELECT * FROM current_trips
WHERE ordered_at >= TIMESTAMP '2026-03-01 00:00:00' AND ordered_at < TIMESTAMP '2026-04-01 00:00:00'
ORDER BY ordered_at, trip_id"""


# Library load ---------------------------------------------------------------------------------
def library_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the five library tables with declared schemas, check them, report row counts.

    Each table is written under ``out_dir`` (replacing an earlier load); the
    reference and key findings are written beside them and never stop the
    load.  Counts are taken from the tables as written.
    """
    out = out_dir or fresh_dir(spark, "library")
    for name in LIBRARY_TABLES:
        write_table(load(spark, data_dir, name), f"{out}/{name}")
    loaded = {n: read_table(spark, f"{out}/{n}", SCHEMAS[n]) for n in LIBRARY_TABLES}
    write_table(reference_findings(loaded), f"{out}/findings_references")
    write_table(key_findings(loaded), f"{out}/findings_keys")
    return row_counts(loaded)


LIBRARY_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in LIBRARY_TABLES)


# Bank transactions ------------------------------------------------------------------------------
def bank_txn_rules() -> dict:
    return {
        "amount_not_positive": F.col("amount") <= 0,
        "status_not_allowed": not_in(F.col("status"), TXN_STATUSES),
        "transfer_without_counterparty": (F.col("txn_type") == "transfer")
        & F.col("counterparty_account_id").isNull(),
        "repeated_txn_id": F.col("_id_rows") > 1,
    }


def bank_txn_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load bank transactions into a month-partitioned table, rejecting rule breakers.

    Rejected rows go to ``bank_txns_rejected`` with the rule; every row of a
    repeated txn_id is rejected (counted with a window over the id, one
    shuffle).  Accepted rows go to ``bank_txns`` partitioned by ``txn_month``.
    """
    out = out_dir or fresh_dir(spark, "bank-txns")
    txns = load(spark, data_dir, "bank_txns")
    cols = txns.columns
    counted = txns.withColumn("_id_rows", F.count(F.lit(1)).over(Window.partitionBy("txn_id")))
    accepted, rejected = split_by_rules(counted, bank_txn_rules())
    write_table(rejected.drop("_id_rows"), f"{out}/bank_txns_rejected")
    write_table(accepted.select(*cols).withColumn("txn_month", month_start("txn_at")),
                f"{out}/bank_txns", ["txn_month"], ["txn_at", "txn_id"])
    return read_table(spark, f"{out}/bank_txns", SCHEMAS["bank_txns"])


BANK_TXN_INGEST_SQL = """
SELECT * FROM bank_txns
WHERE NOT coalesce(amount <= 0, false)
  AND status IN ('BERHASIL', 'GAGAL', 'PENDING')
  AND NOT (txn_type = 'transfer' AND counterparty_account_id IS NULL)
  AND txn_id IN (SELECT txn_id FROM bank_txns GROUP BY txn_id HAVING count(*) = 1)
ORDER BY txn_id"""


# Loan purge -------------------------------------------------------------------------------------
PURGE_TARGETS = ((1, "2026-02"), (2, "2026-05"))


def loan_branch_month_purge(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            targets=PURGE_TARGETS) -> DataFrame:
    """Delete the loans of given (branch, month) pairs and their fine payments.

    A loan goes when its copy is at a listed branch and its loan time is in
    that branch's month; loans with an unknown copy stay.  New ``loans`` and
    ``fine_payments`` tables are written under ``out_dir``; returns the new
    loans table.
    """
    out = out_dir or fresh_dir(spark, "loan-purge")
    pairs = spark.createDataFrame(
        [(b, f"{m}-01") for b, m in targets],
        T.StructType([T.StructField("branch_id", T.IntegerType()),
                      T.StructField("_month", T.StringType())]))
    pairs = pairs.select("branch_id", F.col("_month").cast("date").alias("_month"))
    loans = load(spark, data_dir, "loans")
    copies = load(spark, data_dir, "copies").select("copy_id", "branch_id")
    # The (branch, month) list is the caller's literal parameter, a handful of rows.
    doomed = (loans.select("loan_id", "copy_id", month_start("loan_at").alias("_month"))
              .join(copies, "copy_id").join(F.broadcast(pairs), ["branch_id", "_month"])
              .select("loan_id"))
    write_table(delete_matching(loans, doomed, ["loan_id"]), f"{out}/loans")
    write_table(delete_matching(load(spark, data_dir, "fine_payments"), doomed, ["loan_id"]),
                f"{out}/fine_payments")
    return read_table(spark, f"{out}/loans", SCHEMAS["loans"])


LOAN_BRANCH_MONTH_PURGE_SQL = """
SELECT l.* FROM loans l
WHERE l.loan_id NOT IN (
  SELECT l2.loan_id FROM loans l2 JOIN copies c ON c.copy_id = l2.copy_id
  WHERE (c.branch_id = 1 AND date_trunc('month', l2.loan_at) = DATE '2026-02-01')
     OR (c.branch_id = 2 AND date_trunc('month', l2.loan_at) = DATE '2026-05-01'))
ORDER BY l.loan_id"""


# CSV export ---------------------------------------------------------------------------------------
MONTHLY_COMPLETION_SCHEMA = T.StructType([
    T.StructField("month", T.DateType()), T.StructField("total_order", T.LongType()),
    T.StructField("completed_orders", T.LongType()),
    T.StructField("completion_rate_pct", T.DecimalType(5, 2)),
])


def report_csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the monthly completion report as CSV with a header; return it read back.

    The report goes to a new folder (writing fails rather than replace an
    existing one) and is read back with its declared types.
    """
    out = out_dir or fresh_dir(spark, "report-csv")
    # One row per month: small enough for a single file.
    write_csv(monthly_completion(spark, data_dir).coalesce(1), out)
    return read_csv(spark, out, MONTHLY_COMPLETION_SCHEMA).orderBy("month")
