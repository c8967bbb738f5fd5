"""Data-quality reports over the operational tables.

Each report counts rows that break a declared rule; the trip report also writes
the violating rows, tagged with the rule, for follow-up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from branchlytics.functions.expressions import LOAN_RETURNED, LOAN_STATUSES, TRIP_STATUSES
from branchlytics.operators.current import TRIP_COLUMNS
from branchlytics.operators.quality import (
    counts_per_rule, missing_flag, not_in, orphan_count, repeated_key_values, tag_violations,
    text_length_summary)
from branchlytics.session import fresh_dir
from branchlytics.sources.sinks import read_table, write_table
from branchlytics.sources.tables import ALL_TABLES, LIBRARY_TABLES, SCHEMAS, load


def trip_version_rules() -> dict[str, Column]:
    """Rules a trip version must meet to enter the current-state table."""
    return {
        "status_not_allowed": not_in(F.col("status"), TRIP_STATUSES),
        "pickup_before_order": F.col("picked_up_at") < F.col("ordered_at"),
        "fare_mismatch": F.col("fare_final") != F.col("fare_normal") - F.col("discount"),
        "negative_distance": F.col("distance_km") < 0,
    }


TRIP_QUALITY_RULES = (
    "status_not_allowed", "pickup_before_order", "fare_mismatch", "negative_distance",
    "missing_distance", "unknown_rider", "unknown_driver", "unknown_promo", "unknown_zone",
    "repeated_row")


def trip_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored trip row that breaks a rule, once per broken rule, tagged ``rule``.

    Reference rules flag rows against the small set of unknown ids found from
    distinct keys; a repeated row is any copy after the first of an exact repeat.
    """
    t = load(spark, data_dir, "trips")
    t = missing_flag(t, load(spark, data_dir, "riders"), "rider_id", "rider_id", "_no_rider", "trip_id")
    t = missing_flag(t, load(spark, data_dir, "drivers"), "driver_id", "driver_id", "_no_driver", "trip_id")
    t = missing_flag(t, load(spark, data_dir, "promos"), "promo_id", "promo_id", "_no_promo", "trip_id")
    zones = load(spark, data_dir, "zones")
    t = missing_flag(t, zones, "pickup_zone_id", "zone_id", "_no_pick", "trip_id")
    t = missing_flag(t, zones, "dropoff_zone_id", "zone_id", "_no_drop", "trip_id")
    copy_no = F.row_number().over(Window.partitionBy(*TRIP_COLUMNS).orderBy(F.lit(1)))
    t = t.withColumn("_copy_no", copy_no)
    rules = dict(trip_version_rules())
    rules.update({
        "missing_distance": F.col("distance_km").isNull(),
        "unknown_rider": F.col("_no_rider"),
        "unknown_driver": F.col("_no_driver"),
        "unknown_promo": F.col("_no_promo"),
        "unknown_zone": F.col("_no_pick") | F.col("_no_drop"),
        "repeated_row": F.col("_copy_no") > 1,
    })
    return tag_violations(t, rules).select(*TRIP_COLUMNS, "rule")


def trip_quality_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows breaking each trip rule (0 when none); violating rows are written under ``out_dir``."""
    out = out_dir or fresh_dir(spark, "trip-quality")
    write_table(trip_violations(spark, data_dir), f"{out}/trip_violations", ["rule"])
    stored = T.StructType([*SCHEMAS["trips"], T.StructField("rule", T.StringType())])
    written = read_table(spark, f"{out}/trip_violations", stored)
    return counts_per_rule(spark, written, TRIP_QUALITY_RULES)


TRIP_QUALITY_REPORT_SQL = """WITH t AS (
  SELECT *, row_number() OVER (PARTITION BY trip_id, rider_id, driver_id, promo_id, pickup_zone_id,
      dropoff_zone_id, ordered_at, picked_up_at, distance_km, fare_normal, discount, fare_final, status,
      cancel_reason, updated_at, ingested_at) AS copy_no
  FROM trips
), counts AS (
  SELECT 'status_not_allowed' AS rule, count(*) FILTER (WHERE status IS NULL OR status NOT IN ('selesai', 'dibatalkan', 'dalam_perjalanan')) AS n FROM t
  UNION ALL SELECT 'pickup_before_order', count(*) FILTER (WHERE picked_up_at < ordered_at) FROM t
  UNION ALL SELECT 'fare_mismatch', count(*) FILTER (WHERE fare_final <> fare_normal - discount) FROM t
  UNION ALL SELECT 'negative_distance', count(*) FILTER (WHERE distance_km < 0) FROM t
  UNION ALL SELECT 'missing_distance', count(*) FILTER (WHERE distance_km IS NULL) FROM t
  UNION ALL SELECT 'unknown_rider', count(*) FILTER (WHERE rider_id IS NOT NULL AND rider_id NOT IN (SELECT rider_id FROM riders WHERE rider_id IS NOT NULL)) FROM t
  UNION ALL SELECT 'unknown_driver', count(*) FILTER (WHERE driver_id IS NOT NULL AND driver_id NOT IN (SELECT driver_id FROM drivers WHERE driver_id IS NOT NULL)) FROM t
  UNION ALL SELECT 'unknown_promo', count(*) FILTER (WHERE promo_id IS NOT NULL AND promo_id NOT IN (SELECT promo_id FROM promos WHERE promo_id IS NOT NULL)) FROM t
  UNION ALL SELECT 'unknown_zone', count(*) FILTER (WHERE pickup_zone_id NOT IN (SELECT zone_id FROM zones WHERE zone_id IS NOT NULL) OR dropoff_zone_id NOT IN (SELECT zone_id FROM zones WHERE zone_id IS NOT NULL)) FROM t
  UNION ALL SELECT 'repeated_row', count(*) FILTER (WHERE copy_no > 1) FROM t
)
SELECT rule, n AS violating_rows FROM counts"""


# Library references and keys ---------------------------------------------------------------
LIBRARY_RELATIONS = (
    ("copies", "book_id", "books", "book_id"),
    ("loans", "copy_id", "copies", "copy_id"),
    ("loans", "member_id", "members", "member_id"),
    ("fine_payments", "loan_id", "loans", "loan_id"),
    ("fine_payments", "member_id", "members", "member_id"),
)


def reference_findings(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan rows per library relation ``child.column``; a NULL reference passes."""
    parts = []
    for child, col, parent, pcol in LIBRARY_RELATIONS:
        orphans = orphan_count(tables[child], col, tables[parent], pcol)
        parts.append(orphans.select(F.lit(f"{child}.{col}").alias("relation"), "orphan_rows"))
    return reduce(DataFrame.unionByName, parts)


def library_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Library rows whose reference points to no row, counted per relation."""
    return reference_findings({n: load(spark, data_dir, n) for n in LIBRARY_TABLES})


LIBRARY_REFERENCE_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}.{col}' AS relation, count(*) AS orphan_rows FROM {c} "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)"
    for c, col, p, pc in LIBRARY_RELATIONS)


TABLE_KEYS = (
    ("trips", ("trip_id", "updated_at")), ("riders", ("rider_id",)),
    ("drivers", ("driver_id",)), ("zones", ("zone_id",)), ("promos", ("promo_id",)),
    ("driver_incentives", ("incentive_id",)), ("books", ("book_id",)),
    ("copies", ("copy_id",)), ("members", ("member_id",)), ("loans", ("loan_id",)),
    ("fine_payments", ("payment_id",)), ("fine_payments", ("loan_id",)),
    ("bank_txns", ("txn_id",)),
)


def key_findings(tables: dict[str, DataFrame], keys=TABLE_KEYS) -> DataFrame:
    """Per declared key ``table(columns)``: distinct key values held by more than one row."""
    parts = []
    for table, cols in keys:
        if table not in tables:
            continue
        repeated = repeated_key_values(tables[table], cols)
        parts.append(repeated.agg(F.count(F.lit(1)).alias("repeated_values"))
                     .select(F.lit(f"{table}({','.join(cols)})").alias("key_name"),
                             "repeated_values"))
    return reduce(DataFrame.unionByName, parts)


def key_uniqueness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated key values for every table key."""
    return key_findings({n: load(spark, data_dir, n) for n in ALL_TABLES})


KEY_UNIQUENESS_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}({','.join(cols)})' AS key_name, count(*) AS repeated_values FROM ("
    f"SELECT {', '.join(cols)} FROM {t} WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in cols)
    + f" GROUP BY {', '.join(cols)} HAVING count(*) > 1)"
    for t, cols in TABLE_KEYS)


# Loan rules ------------------------------------------------------------------------------------
def loan_rules() -> dict[str, Column]:
    return {
        "returned_before_loan": F.col("returned_at") < F.col("loan_at"),
        "status_not_allowed": not_in(F.col("status"), LOAN_STATUSES),
        "returned_without_time": (F.col("status") == LOAN_RETURNED) & F.col("returned_at").isNull(),
    }


def loan_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans that break a loan rule, one row per loan and broken rule."""
    loans = load(spark, data_dir, "loans").select("loan_id", "loan_at", "returned_at", "status")
    return tag_violations(loans, loan_rules()).select("loan_id", "rule").orderBy("loan_id", "rule")


LOAN_RULE_CHECK_SQL = """
SELECT loan_id, 'returned_before_loan' AS rule FROM loans WHERE returned_at < loan_at
UNION ALL
SELECT loan_id, 'status_not_allowed' FROM loans
WHERE status IS NULL OR status NOT IN ('dipinjam', 'dikembalikan', 'hilang')
UNION ALL
SELECT loan_id, 'returned_without_time' FROM loans WHERE status = 'dikembalikan' AND returned_at IS NULL"""


# Text lengths -------------------------------------------------------------------------------------
TEXT_LIMITS = (
    ("trips", "cancel_reason", 255), ("riders", "full_name", 100),
    ("drivers", "full_name", 100), ("books", "title", 255), ("promos", "promo_code", 30),
    ("bank_txns", "note", 255),
)


def text_length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text values longer than their declared limit (in code points), per column."""
    parts = [text_length_summary(load(spark, data_dir, t).select(c), c, limit)
             .select(F.lit(f"{t}.{c}").alias("column_name"), "too_long_rows", "max_length")
             for t, c, limit in TEXT_LIMITS]
    return reduce(DataFrame.unionByName, parts)


TEXT_LENGTH_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}.{c}' AS column_name, count(*) FILTER (WHERE length({c}) > {n}) AS too_long_rows, "
    f"CAST(max(length({c})) AS INTEGER) AS max_length FROM {t}"
    for t, c, n in TEXT_LIMITS)


# Row counts -----------------------------------------------------------------------------------------
def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table as stored, repeats and versions included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows of every operational table."""
    return row_counts({n: load(spark, data_dir, n) for n in ALL_TABLES})


TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in ALL_TABLES)


# Required columns and bounds -----------------------------------------------------------------
def required_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and missing values of every column of every table, each table read once.

    Empty text, empty lists and 0 are values; a list counts as one column.
    """
    parts = []
    for name, schema in SCHEMAS.items():
        counts = load(spark, data_dir, name).agg(
            F.count(F.lit(1)).alias("_all"), *[F.count(c).alias(c) for c in schema.names])
        entries = F.array(*[F.struct(F.lit(f"{name}.{c}").alias("column_name"), F.col("_all").alias("row_count"),
                                     (F.col("_all") - F.col(c)).alias("null_rows")) for c in schema.names])
        parts.append(counts.select(F.inline(entries)))
    return reduce(DataFrame.unionByName, parts)


REQUIRED_COLUMN_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}.{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_rows FROM {t}"
    for t, schema in SCHEMAS.items() for c in schema.names)

ABOVE_ZERO = ("fine_payments.amount", "bank_txns.amount", "bank_loans.principal", "bank_loans.payments.amount",
              "production_orders.bills.quantity", "production_orders.target_qty", "purchase_orders.quantity",
              "purchase_orders.unit_price")
NOT_NEGATIVE = ("bank_loans.monthly_rate", "production_orders.good_qty", "production_orders.defect_qty",
                "production_orders.usage.planned_qty", "production_orders.usage.actual_qty",
                "purchase_orders.deliveries.received_qty")
SUBTOTAL_LIMIT = 10 ** 16  # a subtotal has at most 16 digits before the point


def decimal_bounds_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts, quantities and scores outside their declared bounds, per column; nulls pass.

    A name of three parts is a field of list entries, each counted as a row.
    """
    damaged = lambda e: (e["damaged_qty"] < 0) | (e["damaged_qty"] > e["received_qty"])
    product = F.col("quantity").cast("decimal(19,2)") * F.col("unit_price").cast("decimal(19,2)")
    rules = {name: (lambda v: v <= 0) for name in ABOVE_ZERO} | {name: (lambda v: v < 0) for name in NOT_NEGATIVE}
    broken: dict[str, dict[str, Column]] = {}
    for name, bad in rules.items():
        table, column, *field = name.split(".")
        broken.setdefault(table, {})[name] = (
            F.size(F.filter(column, lambda e: bad(e[field[0]]))) if field else bad(F.col(column)).cast("int"))
    broken["purchase_orders"] |= {
        "purchase_orders.deliveries.damaged_qty": F.size(F.filter("deliveries", damaged)),
        "purchase_orders.subtotal": (F.abs(F.round(product, 2)) >= SUBTOTAL_LIMIT).cast("int")}
    broken["course_scores"] = {"course_scores.score": (~F.col("score").between(0, 100)).cast("int")}
    parts = []
    for table, columns in broken.items():
        # the size of a null list is null or -1, by the session's settings
        sums = load(spark, data_dir, table).agg(
            *[F.coalesce(F.sum(F.greatest(c, F.lit(0))), F.lit(0)).alias(n.replace(".", "_")) for n, c in columns.items()])
        parts.append(sums.select(F.inline(F.array(*[
            F.struct(F.lit(n).alias("column_name"), F.col(n.replace(".", "_")).alias("violating_rows")) for n in columns]))))
    return reduce(DataFrame.unionByName, parts)


def _bound_sql(name: str, broken: str) -> str:
    table, column, *field = name.split(".")
    source = f"(SELECT unnest({column}) AS e FROM {table})" if field else table
    value = f"e.{field[0]}" if field else column
    return f"SELECT '{name}' AS column_name, count(*) FILTER (WHERE {value} {broken}) AS violating_rows FROM {source}"


DECIMAL_BOUNDS_CHECK_SQL = "\nUNION ALL\n".join([
    *(_bound_sql(n, "<= 0") for n in ABOVE_ZERO), *(_bound_sql(n, "< 0") for n in NOT_NEGATIVE),
    _bound_sql("purchase_orders.deliveries.damaged_qty", "< 0 OR e.damaged_qty > e.received_qty"),
    _bound_sql("course_scores.score", "NOT BETWEEN 0 AND 100"),
    """SELECT 'purchase_orders.subtotal', count(*) FILTER (
  WHERE abs(round(CAST(quantity AS DECIMAL(19,2)) * CAST(unit_price AS DECIMAL(19,2)), 2)) >= 10000000000000000)
FROM purchase_orders"""])
