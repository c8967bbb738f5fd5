"""Declared schemas of the operational tables and a schema-enforcing reader.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``.  The reader
compares its schema with the declared one and fails on a missing column or
another type, which would otherwise load as nulls and change reports silently.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _S, _B = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType()
_TS, _D = T.TimestampNTZType(), T.DateType()


def _money(precision: int = 18) -> T.DecimalType:
    return T.DecimalType(precision, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def _entries(*fields: tuple[str, T.DataType]) -> T.ArrayType:
    return T.ArrayType(_schema(*fields), True)


SCHEMAS: dict[str, T.StructType] = {
    # ride hailing
    "trips": _schema(
        ("trip_id", _L), ("rider_id", _L), ("driver_id", _L), ("promo_id", _L),
        ("pickup_zone_id", _I), ("dropoff_zone_id", _I), ("ordered_at", _TS),
        ("picked_up_at", _TS), ("distance_km", _money()), ("fare_normal", _money()),
        ("discount", _money()), ("fare_final", _money()), ("status", _S),
        ("cancel_reason", _S), ("updated_at", _TS), ("ingested_at", _TS)),
    "riders": _schema(
        ("rider_id", _L), ("full_name", _S), ("email", _S), ("tier", _S),
        ("home_zone_id", _I), ("signup_date", _D)),
    "drivers": _schema(
        ("driver_id", _L), ("full_name", _S), ("status", _S),
        ("is_premium_partner", _B), ("vehicle_type", _S), ("zone_id", _I),
        ("joined_on", _D)),
    "zones": _schema(
        ("zone_id", _I), ("zone_name", _S), ("region_id", _I), ("region_name", _S),
        ("province", _S), ("is_premium", _B)),
    "promos": _schema(
        ("promo_id", _L), ("promo_code", _S), ("promo_type", _S), ("quota", _I),
        ("valid_from", _D), ("valid_to", _D)),
    "driver_incentives": _schema(
        ("incentive_id", _L), ("driver_id", _L), ("incentive_type", _S),
        ("amount", _money()), ("paid_at", _TS)),
    # library network
    "books": _schema(
        ("book_id", _L), ("title", _S), ("isbn", _S), ("year_published", _I),
        ("category", _S), ("language", _S), ("active", _B)),
    "copies": _schema(
        ("copy_id", _L), ("copy_code", _S), ("book_id", _L), ("branch_id", _I),
        ("shelf_code", _S), ("acquired_on", _D), ("status", _S)),
    "members": _schema(
        ("member_id", _L), ("member_number", _S), ("branch_id", _I),
        ("full_name", _S), ("email", _S), ("signup_date", _D), ("active", _B)),
    "loans": _schema(
        ("loan_id", _L), ("loan_at", _TS), ("copy_id", _L), ("member_id", _L),
        ("staff_id", _I), ("returned_at", _TS), ("status", _S)),
    "fine_payments": _schema(
        ("payment_id", _L), ("loan_id", _L), ("member_id", _L),
        ("amount", _money(12)), ("paid_at", _TS), ("method", _S), ("status", _S)),
    # digital bank
    "bank_txns": _schema(
        ("txn_id", _L), ("account_id", _L), ("customer_id", _L), ("branch_id", _I),
        ("txn_type", _S), ("channel", _S), ("device_id", _S),
        ("counterparty_account_id", _L), ("txn_at", _TS), ("amount", _money(20)),
        ("status", _S), ("alert_level", _S), ("note", _S)),
    "bank_loans": _schema(
        ("loan_id", _L), ("customer_id", _L), ("principal", _money(20)), ("tenor_months", _I),
        ("monthly_rate", T.DecimalType(8, 4)), ("start_date", _D), ("status", _S),
        ("payments", _entries(("payment_id", _L), ("paid_at", _TS), ("amount", _money(20)),
                              ("status", _S)))),
    # manufacturing
    "production_orders": _schema(
        ("production_id", _L), ("product_id", _L), ("plant_id", _I), ("started_at", _TS),
        ("finished_at", _TS), ("target_qty", _money(14)), ("good_qty", _money(14)),
        ("defect_qty", _money(14)), ("status", _S),
        ("bills", _entries(("bom_id", _L), ("active", _B), ("material_id", _L),
                           ("quantity", T.DecimalType(14, 4)))),
        ("usage", _entries(("material_id", _L), ("planned_qty", T.DecimalType(16, 4)),
                           ("actual_qty", T.DecimalType(16, 4))))),
    "purchase_orders": _schema(
        ("po_line_id", _L), ("po_id", _L), ("supplier_id", _L), ("supplier_country", _S),
        ("material_id", _L), ("ordered_at", _TS), ("promised_on", _D), ("quantity", _money(14)),
        ("unit_price", _money(16)), ("status", _S),
        ("deliveries", _entries(("delivery_id", _L), ("received_at", _TS),
                                ("received_qty", _money(14)), ("damaged_qty", _money(14)),
                                ("status", _S)))),
    # university
    "course_scores": _schema(
        ("score_id", _L), ("student_id", _L), ("intake_year", _I), ("semester", _I),
        ("course_id", _L), ("credits", _I), ("prerequisite_id", _L),
        ("min_score", T.DecimalType(5, 2)), ("score", T.DecimalType(5, 2))),
}

RIDE_TABLES = ("trips", "riders", "drivers", "zones", "promos", "driver_incentives")
LIBRARY_TABLES = ("books", "copies", "members", "loans", "fine_payments")
BANK_TABLES = ("bank_txns",)
ALL_TABLES = RIDE_TABLES + LIBRARY_TABLES + BANK_TABLES


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; raise if a declared column is missing or has another type."""
    table = spark.read.parquet(table_path(data_dir, name))
    found = {f.name: f.dataType.simpleString() for f in table.schema}
    for field in SCHEMAS[name]:
        want = field.dataType.simpleString()
        if found.get(field.name) != want:
            raise ValueError(f"{name}.{field.name}: expected {want}, found {found.get(field.name, 'no such column')}")
    return table.select(*SCHEMAS[name].names)
