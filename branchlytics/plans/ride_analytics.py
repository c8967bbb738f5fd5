"""Ride-hailing analytics beyond the listings: drivers, zones, cohorts and upkeep.

All jobs work on current trips (latest version per trip).  Jobs that maintain
a table write the new version to a fresh folder under the session's
checkpoint root (or a folder the caller names) and return it read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchlytics.functions.expressions import (
    CANCELLED, COMPLETED, UNDER_WAY, hour_start, month_start, pct, round_ratio, sql_pct, sql_round_ratio, ts_literal)
from branchlytics.functions.text import canonical
from branchlytics.operators.cohorts import cohort_retention
from branchlytics.operators.current import current_trips
from branchlytics.operators.maintenance import insert_if_absent, update_from_aggregate
from branchlytics.operators.ranking import top_dense_ranks
from branchlytics.operators.sequence import dense_sequence, page
from branchlytics.operators.transforms import first_match
from branchlytics.operators.trends import flag_spikes
from branchlytics.plans.library import retention_sql
from branchlytics.plans.rides import CURRENT_TRIPS_CTE, trips_now
from branchlytics.session import fresh_dir
from branchlytics.sources.sinks import read_table, write_table
from branchlytics.sources.tables import SCHEMAS, load

PREMIUM_FACTOR = "1.25"
UNKNOWN_PROMO_TYPE = "tidak_dikenal"  # promo type given to placeholder promos


def _completed_with_driver(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    t = trips_now(spark, data_dir, ["status", "driver_id", *cols])
    return t.where((F.col("status") == COMPLETED) & F.col("driver_id").isNotNull())


# Driver revenue -----------------------------------------------------------------------
def driver_revenue_ranking(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Drivers in the top ``k`` dense ranks by completed-trip revenue."""
    t = _completed_with_driver(spark, data_dir, "fare_final")
    revenue = (t.groupBy("driver_id")
               .agg(F.sum("fare_final").cast("decimal(28,2)").alias("revenue")))
    return (top_dense_ranks(revenue, ["revenue"], k, "revenue_rank")
            .orderBy("revenue_rank", "driver_id"))


DRIVER_REVENUE_RANKING_SQL = CURRENT_TRIPS_CTE + """,
rev AS (SELECT driver_id, sum(fare_final) AS revenue FROM current_trips
        WHERE status = 'selesai' AND driver_id IS NOT NULL GROUP BY 1),
r AS (SELECT *, dense_rank() OVER (ORDER BY revenue DESC) AS revenue_rank FROM rev)
SELECT driver_id, revenue, CAST(revenue_rank AS INTEGER) AS revenue_rank FROM r
WHERE revenue_rank <= 5 ORDER BY revenue_rank, driver_id"""


def zone_month_top_drivers(spark: SparkSession, data_dir: str, p: float = 0.9,
                           min_drivers: int = 5) -> DataFrame:
    """Driver cells above their zone-month's exact ``p`` quantile of driver revenue.

    Cells are (pickup zone, month, driver) revenue sums.  They are numbered in
    order of zone, month and revenue over many tasks; the quantile lies between
    two known positions of its zone-month, so no task holds a whole zone-month.
    """
    t = (_completed_with_driver(spark, data_dir, "pickup_zone_id", "ordered_at", "fare_final")
         .withColumn("month", month_start("ordered_at")))
    cells = (t.groupBy("pickup_zone_id", "month", "driver_id")
             .agg(F.sum("fare_final").cast("decimal(28,2)").alias("revenue")))
    keys = ["pickup_zone_id", "month"]
    numbered = dense_sequence(cells, [*keys, "revenue", "driver_id"], "_at")
    sizes = numbered.groupBy(*keys).agg(F.count(F.lit(1)).alias("_drivers"), F.min("_at").alias("_first"))
    place = (F.col("_drivers") - 1) * F.lit(p)
    edges = sizes.where(F.col("_drivers") >= min_drivers).select(
        *keys, (place - F.floor(place)).alias("_share"),
        F.explode(F.array_distinct(F.array(F.col("_first") + F.floor(place), F.col("_first") + F.ceil(place)))).alias("_at"))
    value = F.col("revenue").cast("double")
    limits = (numbered.join(edges, [*keys, "_at"]).groupBy(*keys, "_share")
              .agg(F.min(value).alias("_low"), F.max(value).alias("_high"))
              .select(*keys, ((1 - F.col("_share")) * F.col("_low") + F.col("_share") * F.col("_high")).alias("p90_revenue")))
    return (numbered.join(limits, keys).where(value > F.col("p90_revenue"))
            .select(*keys, "driver_id", "revenue", "p90_revenue")
            .orderBy(*keys, "driver_id"))


_TOP_CELLS_CTE = CURRENT_TRIPS_CTE + """,
cells AS (
  SELECT pickup_zone_id, CAST(date_trunc('month', ordered_at) AS DATE) AS month, driver_id,
         sum(fare_final) AS revenue
  FROM current_trips WHERE status = 'selesai' AND driver_id IS NOT NULL GROUP BY 1, 2, 3
),
q AS (SELECT pickup_zone_id, month, count(*) AS n,
             quantile_cont(CAST(revenue AS DOUBLE), 0.9) AS p90 FROM cells GROUP BY 1, 2),
top_cells AS (
  SELECT c.pickup_zone_id, c.month, c.driver_id, c.revenue, q.p90 AS p90_revenue
  FROM cells c JOIN q USING (pickup_zone_id, month)
  WHERE q.n >= 5 AND CAST(c.revenue AS DOUBLE) > q.p90
)"""

ZONE_MONTH_TOP_DRIVERS_SQL = _TOP_CELLS_CTE + """
SELECT * FROM top_cells ORDER BY pickup_zone_id, month, driver_id"""


def consistent_top_drivers(spark: SparkSession, data_dir: str, min_months: int = 3) -> DataFrame:
    """Zone and driver pairs above the zone-month 90th percentile in ``min_months``+ months."""
    cells = zone_month_top_drivers(spark, data_dir)
    return (cells.groupBy("pickup_zone_id", "driver_id")
            .agg(F.count(F.lit(1)).alias("months_above"))
            .where(F.col("months_above") >= min_months)
            .orderBy("pickup_zone_id", "driver_id"))


CONSISTENT_TOP_DRIVERS_SQL = _TOP_CELLS_CTE + """
SELECT pickup_zone_id, driver_id, count(*) AS months_above FROM top_cells
GROUP BY 1, 2 HAVING count(*) >= 3 ORDER BY 1, 2"""


# Riders ---------------------------------------------------------------------------------
def rider_cohort_retention(spark: SparkSession, data_dir: str, horizon: int = 3) -> DataFrame:
    """Share of each rider sign-up cohort riding in months 1..horizon after signing up."""
    riders = load(spark, data_dir, "riders").select("rider_id", "signup_date")
    trips = trips_now(spark, data_dir, ["rider_id", "ordered_at"])
    return (cohort_retention(riders, "rider_id", "signup_date", trips, "rider_id",
                             "ordered_at", horizon).orderBy("cohort_month"))


RIDER_COHORT_RETENTION_SQL = CURRENT_TRIPS_CTE + ",\n" + retention_sql(
    "riders", "rider_id", "signup_date", "current_trips", "ordered_at")


def rider_first_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rider's earliest current trip, ties by smaller trip id.

    A minimum over a (time, id, ...) struct is an ordinary aggregate, combined
    map-side, so a corporate account with a tenth of all trips never lands
    whole in one task the way a per-rider window would.
    """
    t = trips_now(spark, data_dir, ["trip_id", "rider_id", "ordered_at", "pickup_zone_id",
                                    "status"])
    first = t.groupBy("rider_id").agg(
        F.min(F.struct("ordered_at", "trip_id", "pickup_zone_id", "status")).alias("_f"))
    return (first.select("rider_id", "_f.trip_id", "_f.ordered_at", "_f.pickup_zone_id",
                         "_f.status").orderBy("rider_id"))


RIDER_FIRST_TRIP_SQL = CURRENT_TRIPS_CTE + """
SELECT rider_id, trip_id, ordered_at, pickup_zone_id, status FROM current_trips
QUALIFY row_number() OVER (PARTITION BY rider_id ORDER BY ordered_at, trip_id) = 1
ORDER BY rider_id"""


# Zones ------------------------------------------------------------------------------------
def _zone_month_cancel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = (trips_now(spark, data_dir, ["pickup_zone_id", "ordered_at", "status"])
         .withColumn("month", month_start("ordered_at")))
    agg = (t.groupBy("pickup_zone_id", "month")
           .agg(F.count_if(F.col("status") == COMPLETED).alias("completed"),
                F.count_if(F.col("status") == CANCELLED).alias("cancelled")))
    decided = F.col("completed") + F.col("cancelled")
    return agg.withColumn("cancel_rate", F.when(decided > 0, F.col("cancelled") / decided))


def zone_cancellation_flags(spark: SparkSession, data_dir: str, limit: float = 0.10) -> DataFrame:
    """Zone-months whose cancellation rate exceeds ``limit``, flagged."""
    rates = _zone_month_cancel_rates(spark, data_dir)
    return (rates.withColumn("flagged", F.coalesce(F.col("cancel_rate") > limit, F.lit(False)))
            .select("pickup_zone_id", "month", "completed", "cancelled", "cancel_rate",
                    "flagged")
            .orderBy("pickup_zone_id", "month"))


_ZONE_RATES_CTE = CURRENT_TRIPS_CTE + """,
zr AS (
  SELECT pickup_zone_id, CAST(date_trunc('month', ordered_at) AS DATE) AS month,
         count(*) FILTER (WHERE status = 'selesai') AS completed,
         count(*) FILTER (WHERE status = 'dibatalkan') AS cancelled
  FROM current_trips GROUP BY 1, 2
),
rates AS (SELECT *, CASE WHEN completed + cancelled > 0
                         THEN cancelled / (completed + cancelled) END AS cancel_rate FROM zr)"""

ZONE_CANCELLATION_FLAGS_SQL = _ZONE_RATES_CTE + """
SELECT pickup_zone_id, month, completed, cancelled, cancel_rate,
       coalesce(cancel_rate > 0.10, false) AS flagged
FROM rates ORDER BY 1, 2"""


def zone_cancellation_spikes(spark: SparkSession, data_dir: str, factor: float = 1.5,
                             months: int = 3) -> DataFrame:
    """Zone-months whose rate exceeds ``factor`` times the mean of the previous months.

    The previous ``months`` are calendar months: a range frame over a month
    index, defined only when each of them has a rate.
    """
    rates = _zone_month_cancel_rates(spark, data_dir)
    return (flag_spikes(rates, "pickup_zone_id", "month", "cancel_rate", factor, months,
                        "prev3_mean")
            .select("pickup_zone_id", "month", "cancel_rate", "prev3_mean")
            .orderBy("pickup_zone_id", "month"))


ZONE_CANCELLATION_SPIKES_SQL = _ZONE_RATES_CTE + """,
w AS (SELECT *, count(cancel_rate) OVER win AS n, avg(cancel_rate) OVER win AS m FROM
        (SELECT *, year(month) * 12 + month(month) AS idx FROM rates)
      WINDOW win AS (PARTITION BY pickup_zone_id ORDER BY idx RANGE BETWEEN 3 PRECEDING AND 1 PRECEDING))
SELECT pickup_zone_id, month, cancel_rate, m AS prev3_mean FROM w
WHERE n = 3 AND cancel_rate > 1.5 * m ORDER BY 1, 2"""


# Driver earnings --------------------------------------------------------------------------
def driver_earnings_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ledger of completed-trip fares and incentive payments per driver."""
    fares = (_completed_with_driver(spark, data_dir, "trip_id", "fare_final", "updated_at")
             .select("driver_id", F.lit("fare").alias("entry_type"),
                     F.col("trip_id").alias("source_id"), F.col("fare_final").alias("amount"),
                     F.col("updated_at").alias("entry_at")))
    incentives = (load(spark, data_dir, "driver_incentives")
                  .select("driver_id", F.lit("incentive").alias("entry_type"),
                          F.col("incentive_id").alias("source_id"), "amount",
                          F.col("paid_at").alias("entry_at")))
    return fares.unionByName(incentives).orderBy("driver_id", "entry_at", "entry_type",
                                                 "source_id")


DRIVER_EARNINGS_LEDGER_SQL = CURRENT_TRIPS_CTE + """
SELECT driver_id, 'fare' AS entry_type, trip_id AS source_id, fare_final AS amount,
       updated_at AS entry_at
FROM current_trips WHERE status = 'selesai' AND driver_id IS NOT NULL
UNION ALL
SELECT driver_id, 'incentive', incentive_id, amount, paid_at FROM driver_incentives"""


def driver_monthly_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver and month: completed trips, fare revenue, incentives and total.

    Trips and incentives become tagged rows of one union and one aggregate,
    instead of two aggregates and a full outer join.
    """
    zero = F.lit(0).cast("decimal(18,2)")
    fares = (_completed_with_driver(spark, data_dir, "ordered_at", "fare_final")
             .select("driver_id", month_start("ordered_at").alias("month"),
                     F.lit(1).alias("_trip"), F.col("fare_final").alias("_fare"),
                     zero.alias("_incentive")))
    incentives = (load(spark, data_dir, "driver_incentives")
                  .select("driver_id", month_start("paid_at").alias("month"),
                          F.lit(0).alias("_trip"), zero.alias("_fare"),
                          F.col("amount").alias("_incentive")))
    agg = (fares.unionByName(incentives).groupBy("driver_id", "month")
           .agg(F.sum("_trip").cast("bigint").alias("completed_trips"),
                F.sum("_fare").cast("decimal(28,2)").alias("fare_revenue"),
                F.sum("_incentive").cast("decimal(28,2)").alias("incentives")))
    return (agg.withColumn("total", (F.col("fare_revenue") + F.col("incentives"))
                           .cast("decimal(29,2)"))
            .orderBy("driver_id", "month"))


DRIVER_MONTHLY_EARNINGS_SQL = CURRENT_TRIPS_CTE + """,
u AS (
  SELECT driver_id, CAST(date_trunc('month', ordered_at) AS DATE) AS month, 1 AS trip,
         fare_final AS fare, 0 AS inc
  FROM current_trips WHERE status = 'selesai' AND driver_id IS NOT NULL
  UNION ALL
  SELECT driver_id, CAST(date_trunc('month', paid_at) AS DATE), 0, 0, amount FROM driver_incentives
)
SELECT driver_id, month, sum(trip) AS completed_trips, sum(fare) AS fare_revenue,
       sum(inc) AS incentives, sum(fare) + sum(inc) AS total
FROM u GROUP BY 1, 2 ORDER BY 1, 2"""


# Dashboard ---------------------------------------------------------------------------------
def monthly_ride_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly operating summary: volumes by status, revenue, active riders and drivers."""
    t = (trips_now(spark, data_dir, ["ordered_at", "status", "fare_final", "rider_id",
                                     "driver_id"])
         .withColumn("month", month_start("ordered_at")))
    done = F.col("status") == COMPLETED
    agg = t.groupBy("month").agg(
        F.count(F.lit(1)).alias("total_order"),
        F.count_if(done).alias("completed_orders"),
        F.count_if(F.col("status") == CANCELLED).alias("cancelled_orders"),
        F.count_if(F.col("status") == UNDER_WAY).alias("in_progress_orders"),
        F.coalesce(F.sum(F.when(done, F.col("fare_final"))), F.lit(0))
        .cast("decimal(28,2)").alias("gross_revenue"),
        F.count_distinct("rider_id").alias("active_riders"),
        F.count_distinct(F.when(done, F.col("driver_id"))).alias("active_drivers"))
    return (agg.withColumn("completion_rate_pct", pct("completed_orders", "total_order"))
            .withColumn("cancellation_rate_pct", pct("cancelled_orders", "total_order"))
            .orderBy("month"))


MONTHLY_RIDE_DASHBOARD_SQL = CURRENT_TRIPS_CTE + f"""
SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS month, count(*) AS total_order,
       count(*) FILTER (WHERE status = 'selesai') AS completed_orders,
       count(*) FILTER (WHERE status = 'dibatalkan') AS cancelled_orders,
       count(*) FILTER (WHERE status = 'dalam_perjalanan') AS in_progress_orders,
       coalesce(sum(fare_final) FILTER (WHERE status = 'selesai'), 0) AS gross_revenue,
       count(DISTINCT rider_id) AS active_riders,
       count(DISTINCT driver_id) FILTER (WHERE status = 'selesai') AS active_drivers,
       {sql_pct("count(*) FILTER (WHERE status = 'selesai')", "count(*)")} AS completion_rate_pct,
       {sql_pct("count(*) FILTER (WHERE status = 'dibatalkan')", "count(*)")} AS cancellation_rate_pct
FROM current_trips GROUP BY 1 ORDER BY 1"""


# Sequences and pages ------------------------------------------------------------------------
def trip_sequence_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """A gap-free sequence over current trips in order time, ties by trip id."""
    t = trips_now(spark, data_dir, ["trip_id", "ordered_at"])
    return dense_sequence(t, ["ordered_at", "trip_id"], "seq").select("trip_id", "seq")


TRIP_SEQUENCE_NUMBERS_SQL = CURRENT_TRIPS_CTE + """
SELECT trip_id, row_number() OVER (ORDER BY ordered_at, trip_id) AS seq FROM current_trips"""


def trip_page(spark: SparkSession, data_dir: str, first: int = 1001, last: int = 1100) -> DataFrame:
    """Current trips at positions ``first..last`` in order time (ties by trip id)."""
    t = trips_now(spark, data_dir, ["trip_id", "ordered_at", "status"])
    return (page(t, ["ordered_at", "trip_id"], first, last)
            .select("position", "trip_id", "ordered_at", "status").orderBy("position"))


TRIP_PAGE_SQL = CURRENT_TRIPS_CTE + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY ordered_at, trip_id) AS position, trip_id, ordered_at, status
  FROM current_trips
) WHERE position BETWEEN 1001 AND 1100 ORDER BY position"""


# Cancellation reasons ------------------------------------------------------------------------
def cancel_reasons(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Dimension of distinct cleaned cancellation reasons, and each trip's cleaned reason.

    Reasons are cleaned (Unicode NFC, trimmed, inner white space collapsed,
    lower case) so case and padding never make two rows; ids run from 1 in
    code-point order of the text.  Reason texts repeat across trips, so the
    Python cleaning runs once per distinct raw text (found with a map-side
    distinct) and the result is joined back to the trips.
    """
    cancelled = (current_trips(trips, ["trip_id", "status", "cancel_reason"])
                 .where((F.col("status") == CANCELLED) & F.col("cancel_reason").isNotNull())
                 .select("trip_id", "cancel_reason"))
    cleaned = (cancelled.select("cancel_reason").distinct()
               .withColumn("reason_text", canonical("cancel_reason"))
               .where(F.col("reason_text").isNotNull()))
    texts = cleaned.select("reason_text").distinct()
    dimension = dense_sequence(texts, ["reason_text"], "reason_id").select("reason_id",
                                                                           "reason_text")
    return dimension, cancelled.join(cleaned, "cancel_reason").select("trip_id", "reason_text")


def cancel_reason_dimension(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Build and write the cancellation-reason dimension and the trip-to-reason links.

    Writes ``cancel_reasons`` and, beside it, ``trip_cancel_reasons`` (trip_id,
    reason_id) under ``out_dir`` (a fresh folder by default) and returns the
    dimension as written.  The links join the written dimension, so both
    tables carry the same ids.
    """
    out = out_dir or fresh_dir(spark, "cancel-reasons")
    dimension, cancelled = cancel_reasons(load(spark, data_dir, "trips"))
    write_table(dimension, f"{out}/cancel_reasons")
    written = read_table(spark, f"{out}/cancel_reasons")
    write_table(cancelled.join(written, "reason_text").select("trip_id", "reason_id"),
                f"{out}/trip_cancel_reasons")
    return written.orderBy("reason_id")


CANCEL_REASON_DIMENSION_SQL = CURRENT_TRIPS_CTE + """,
r AS (SELECT DISTINCT lower(regexp_replace(trim(nfc_normalize(cancel_reason)), '\\s+', ' ', 'g')) AS reason_text
      FROM current_trips WHERE status = 'dibatalkan')
SELECT row_number() OVER (ORDER BY reason_text) AS reason_id, reason_text
FROM r WHERE reason_text IS NOT NULL AND reason_text <> '' ORDER BY reason_id"""


# Promo upkeep ------------------------------------------------------------------------------------
def promo_usage(promos: DataFrame, trips: DataFrame) -> DataFrame:
    """Promos with ``used_count`` = current completed trips using them (NULL when none)."""
    done = (current_trips(trips, ["promo_id", "status"])
            .where((F.col("status") == COMPLETED) & F.col("promo_id").isNotNull()))
    return update_from_aggregate(promos, done, ["promo_id"], "used_count",
                                 F.count(F.lit(1)))


def promo_usage_refresh(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Write the promos table with refreshed used counts; return it as written."""
    out = out_dir or fresh_dir(spark, "promos-usage")
    refreshed = promo_usage(load(spark, data_dir, "promos"), load(spark, data_dir, "trips"))
    write_table(refreshed, f"{out}/promos")
    return read_table(spark, f"{out}/promos").orderBy("promo_id")


PROMO_USAGE_REFRESH_SQL = CURRENT_TRIPS_CTE + """
SELECT p.*, u.used_count FROM promos p LEFT JOIN (
  SELECT promo_id, count(*) AS used_count FROM current_trips
  WHERE status = 'selesai' AND promo_id IS NOT NULL GROUP BY 1
) u USING (promo_id) ORDER BY promo_id"""


def promo_placeholders(promos: DataFrame, trips: DataFrame) -> DataFrame:
    """Promos plus a placeholder row for every used promo id the table lacks.

    A placeholder has no code or quota, the unknown type, and is valid on the
    date of the earliest order that used it.  Stored rows always win.
    """
    used = (trips.select("promo_id", "ordered_at").where(F.col("promo_id").isNotNull())
            .groupBy("promo_id").agg(F.to_date(F.min("ordered_at")).alias("_first_use")))
    new_rows = used.select(
        "promo_id", F.lit(None).cast("string").alias("promo_code"),
        F.lit(UNKNOWN_PROMO_TYPE).alias("promo_type"), F.lit(None).cast("int").alias("quota"),
        F.col("_first_use").alias("valid_from"), F.col("_first_use").alias("valid_to"))
    return insert_if_absent(promos, new_rows, ["promo_id"])


def promo_placeholder_insert(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Write the promos table with placeholders for unknown used ids; return it as written."""
    out = out_dir or fresh_dir(spark, "promos-placeholders")
    table = promo_placeholders(load(spark, data_dir, "promos"), load(spark, data_dir, "trips"))
    write_table(table, f"{out}/promos")
    return read_table(spark, f"{out}/promos", SCHEMAS["promos"]).orderBy("promo_id")


PROMO_PLACEHOLDER_INSERT_SQL = """
SELECT * FROM promos
UNION ALL
SELECT promo_id, NULL, 'tidak_dikenal', NULL, CAST(min(ordered_at) AS DATE), CAST(min(ordered_at) AS DATE)
FROM trips WHERE promo_id IS NOT NULL AND promo_id NOT IN (SELECT promo_id FROM promos)
GROUP BY promo_id ORDER BY 1"""


# Fares -----------------------------------------------------------------------------------------
def premium_fare_adjustment(spark: SparkSession, data_dir: str,
                            factor: str = PREMIUM_FACTOR) -> DataFrame:
    """Normal fare times ``factor`` for current trips picked up in premium zones."""
    t = trips_now(spark, data_dir, ["trip_id", "pickup_zone_id", "fare_normal"])
    premium = load(spark, data_dir, "zones").where("is_premium").select(F.col("zone_id").alias("pickup_zone_id"))
    adjusted = F.round(F.col("fare_normal") * F.lit(factor).cast("decimal(6,4)"), 2)
    return (t.join(premium, "pickup_zone_id", "left_semi")
            .select("trip_id", "fare_normal", adjusted.cast("decimal(18,2)").alias("adjusted_fare"))
            .orderBy("trip_id"))


PREMIUM_FARE_ADJUSTMENT_SQL = CURRENT_TRIPS_CTE + """
SELECT t.trip_id, t.fare_normal, CAST(round(t.fare_normal * 1.25, 2) AS DECIMAL(18,2)) AS adjusted_fare
FROM current_trips t WHERE t.pickup_zone_id IN (SELECT zone_id FROM zones WHERE is_premium)
ORDER BY trip_id"""


# Approximate summaries ---------------------------------------------------------------------------
def approx_zone_month_riders(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Distinct riders per pickup zone and month, estimated with HLL sketches.

    Each group builds a DataSketches HLL sketch with 2^``lg_k`` buckets in one
    map-side-combined aggregate.  Small groups stay in the sketch's exact
    coupon mode; large ones have a relative standard error of about
    1.04 / sqrt(2^lg_k) (0.8% at the default), far inside a 5% tolerance.  The
    sketches are mergeable, so partial results can be combined later.
    """
    t = (trips_now(spark, data_dir, ["pickup_zone_id", "ordered_at", "rider_id"])
         .withColumn("month", month_start("ordered_at")))
    sketch = F.hll_sketch_agg("rider_id", lg_k)
    return (t.groupBy("pickup_zone_id", "month")
            .agg(F.hll_sketch_estimate(sketch).cast("bigint").alias("approx_riders"))
            .orderBy("pickup_zone_id", "month"))


def approx_zone_fare_quantiles(spark: SparkSession, data_dir: str,
                               accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of completed fares per zone and month.

    Each result is an actual fare whose rank is within ``1 / accuracy`` of the
    group size of the exact rank.
    """
    t = (trips_now(spark, data_dir, ["pickup_zone_id", "ordered_at", "status", "fare_final"])
         .where(F.col("status") == COMPLETED)
         .withColumn("month", month_start("ordered_at")))
    q = F.percentile_approx("fare_final", [0.5, 0.9], accuracy)
    return (t.groupBy("pickup_zone_id", "month").agg(q.alias("_q"))
            .select("pickup_zone_id", "month",
                    F.col("_q")[0].cast("decimal(18,2)").alias("fare_p50"),
                    F.col("_q")[1].cast("decimal(18,2)").alias("fare_p90"))
            .orderBy("pickup_zone_id", "month"))


# Promo validity and route demand -----------------------------------------------------------------
def promo_used_outside_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current trips whose promo was applied on a day outside the promo's validity window.

    Both ends of ``valid_from .. valid_to`` are inclusive and compared with the
    calendar date of the order.  Trips whose promo is unknown are left to the
    quality report.
    """
    t = trips_now(spark, data_dir, ["trip_id", "promo_id", "ordered_at", "status"])
    promos = load(spark, data_dir, "promos").select("promo_id", "promo_code", "valid_from",
                                                    "valid_to")
    day = F.to_date("ordered_at")
    return (t.where(F.col("promo_id").isNotNull()).join(promos, "promo_id")
            .where((day < F.col("valid_from")) | (day > F.col("valid_to")))
            .select("trip_id", "promo_id", "promo_code", "ordered_at", "valid_from",
                    "valid_to", "status")
            .orderBy("trip_id"))


PROMO_USED_OUTSIDE_VALIDITY_SQL = CURRENT_TRIPS_CTE + """
SELECT t.trip_id, t.promo_id, p.promo_code, t.ordered_at, p.valid_from, p.valid_to, t.status
FROM current_trips t JOIN promos p ON p.promo_id = t.promo_id
WHERE CAST(t.ordered_at AS DATE) < p.valid_from OR CAST(t.ordered_at AS DATE) > p.valid_to
ORDER BY t.trip_id"""


def zone_route_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly origin-destination demand: trips, completed trips and completed revenue."""
    t = (trips_now(spark, data_dir, ["pickup_zone_id", "dropoff_zone_id", "ordered_at",
                                     "status", "fare_final"])
         .withColumn("month", month_start("ordered_at")))
    done = F.col("status") == COMPLETED
    return (t.groupBy("month", "pickup_zone_id", "dropoff_zone_id")
            .agg(F.count(F.lit(1)).alias("total_order"),
                 F.count_if(done).alias("completed_orders"),
                 F.coalesce(F.sum(F.when(done, F.col("fare_final"))), F.lit(0))
                 .cast("decimal(28,2)").alias("gross_revenue"))
            .withColumn("completion_rate_pct", pct("completed_orders", "total_order"))
            .orderBy("month", "pickup_zone_id", "dropoff_zone_id"))


ZONE_ROUTE_DEMAND_SQL = CURRENT_TRIPS_CTE + f"""
SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS month, pickup_zone_id, dropoff_zone_id,
       count(*) AS total_order, count(*) FILTER (WHERE status = 'selesai') AS completed_orders,
       coalesce(sum(fare_final) FILTER (WHERE status = 'selesai'), 0) AS gross_revenue,
       {sql_pct("count(*) FILTER (WHERE status = 'selesai')", "count(*)")} AS completion_rate_pct
FROM current_trips GROUP BY 1, 2, 3 ORDER BY 1, 2, 3"""


# Rider tiers and zone supply ---------------------------------------------------------------
def rider_tier_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed trips and fare revenue per rider tier and month.

    Trips are summed per rider and month before the riders join, so the join
    sees one row per rider-month: a corporate account with a tenth of all
    trips contributes a handful of rows, not millions.  Trips of riders
    missing from riders fall under a NULL tier.
    """
    t = (trips_now(spark, data_dir, ["rider_id", "ordered_at", "status", "fare_final"])
         .where(F.col("status") == COMPLETED)
         .withColumn("month", month_start("ordered_at")))
    per_rider = (t.groupBy("rider_id", "month")
                 .agg(F.count(F.lit(1)).alias("_trips"), F.sum("fare_final").alias("_fare")))
    riders = load(spark, data_dir, "riders").select("rider_id", "tier")
    return (per_rider.join(riders, "rider_id", "left")
            .groupBy("tier", "month")
            .agg(F.count_distinct("rider_id").alias("riders"),
                 F.sum("_trips").cast("bigint").alias("completed_trips"),
                 F.sum("_fare").cast("decimal(28,2)").alias("fare_revenue"))
            .orderBy(F.col("tier").asc_nulls_last(), "month"))


RIDER_TIER_REVENUE_SQL = CURRENT_TRIPS_CTE + """
SELECT r.tier, CAST(date_trunc('month', t.ordered_at) AS DATE) AS month,
       count(DISTINCT t.rider_id) AS riders, count(*) AS completed_trips,
       sum(t.fare_final) AS fare_revenue
FROM current_trips t LEFT JOIN riders r ON r.rider_id = t.rider_id
WHERE t.status = 'selesai' GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2"""


def zone_supply_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone and month: trips, active drivers and trips per active driver.

    Active drivers are distinct drivers with a completed trip picked up in the
    zone that month; trips counts every current trip ordered there.
    """
    t = (trips_now(spark, data_dir, ["pickup_zone_id", "ordered_at", "status", "driver_id"])
         .withColumn("month", month_start("ordered_at")))
    done = (F.col("status") == COMPLETED) & F.col("driver_id").isNotNull()
    agg = (t.groupBy("pickup_zone_id", "month")
           .agg(F.count(F.lit(1)).alias("total_order"),
                F.count_distinct(F.when(done, F.col("driver_id"))).alias("active_drivers")))
    return (agg.withColumn("trips_per_driver", round_ratio("total_order", "active_drivers", 2, 18))
            .orderBy("pickup_zone_id", "month"))


ZONE_SUPPLY_DEMAND_SQL = CURRENT_TRIPS_CTE + f""",
z AS (
  SELECT pickup_zone_id, CAST(date_trunc('month', ordered_at) AS DATE) AS month,
         count(*) AS total_order,
         count(DISTINCT driver_id) FILTER (WHERE status = 'selesai') AS active_drivers
  FROM current_trips GROUP BY 1, 2
)
SELECT *, {sql_round_ratio("total_order", "active_drivers")} AS trips_per_driver
FROM z ORDER BY 1, 2"""


def rider_service_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every rider a service zone: the home zone, or that of the first trip where the home zone is unknown."""
    zones = load(spark, data_dir, "zones").select("zone_id", "zone_name", "region_name")
    riders = load(spark, data_dir, "riders").select("rider_id", "home_zone_id")
    trips = trips_now(spark, data_dir, ["trip_id", "rider_id", "ordered_at", "pickup_zone_id"])
    known = trips.join(zones, trips.pickup_zone_id == zones.zone_id, "left_semi")
    first = first_match(known, ["rider_id"], ["ordered_at", "trip_id"], ["pickup_zone_id"])
    homes = zones.select(F.col("zone_id").alias("home_zone_id"), F.col("zone_id").alias("_home"))
    found = riders.join(homes, "home_zone_id", "left").join(first, "rider_id", "left")
    source = F.when(F.col("_home").isNotNull(), "home").when(F.col("pickup_zone_id").isNotNull(), "first_trip").otherwise("none")
    return (found.select("rider_id", F.coalesce("_home", "pickup_zone_id").alias("zone_id"), source.alias("zone_source"))
            .join(zones, "zone_id", "left").select("rider_id", "zone_id", "zone_name", "region_name", "zone_source"))


RIDER_SERVICE_ZONE_SQL = CURRENT_TRIPS_CTE + """,
first AS (SELECT rider_id, arg_min(pickup_zone_id, (ordered_at, trip_id)) AS zone FROM current_trips
          WHERE pickup_zone_id IN (SELECT zone_id FROM zones) GROUP BY 1),
r AS (SELECT rider_id, CASE WHEN home_zone_id IN (SELECT zone_id FROM zones) THEN home_zone_id ELSE zone END AS zone_id,
  CASE WHEN home_zone_id IN (SELECT zone_id FROM zones) THEN 'home' WHEN zone IS NOT NULL THEN 'first_trip' ELSE 'none' END AS zone_source
  FROM riders LEFT JOIN first USING (rider_id))
SELECT rider_id, r.zone_id, zone_name, region_name, zone_source FROM r LEFT JOIN zones z ON z.zone_id = r.zone_id"""


# Demand forecast ------------------------------------------------------------------------------
FORECAST_DAYS, LEARNED_DAYS = 7, 28
TRUST_DAYS = (0, 7, 28, 112, 448)  # how many days of its own a zone's hour needs to outweigh the general pattern


def _hourly_pattern(trips: DataFrame, zones: DataFrame, until: str) -> DataFrame:
    """Per zone and hour of day the trips in the days before ``until``, and those that the general pattern expects.

    The general pattern spreads a zone's trips over the day as all zones together do.
    """
    end = F.lit(until).cast("date")
    day = F.to_date("ordered_at")
    counts = (trips.where((day < end) & (day >= F.date_sub(end, LEARNED_DAYS)))
              .groupBy(F.col("pickup_zone_id").alias("zone_id"), F.hour("ordered_at").alias("hour")).agg(F.count("*").alias("trips")))
    hours = zones.select("zone_id", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    cells = hours.join(counts, ["zone_id", "hour"], "left").withColumn("trips", F.coalesce("trips", F.lit(0)))
    by_zone, by_hour = Window.partitionBy("zone_id"), Window.partitionBy("hour")
    total = cells.agg(F.sum("trips").alias("all_trips"))
    return cells.withColumns({"in_zone": F.sum("trips").over(by_zone), "in_hour": F.sum("trips").over(by_hour)}).crossJoin(total).select(
        "zone_id", "hour", "trips", F.coalesce(F.try_divide(F.col("in_zone") * F.col("in_hour"), F.col("all_trips")), F.lit(0.0)).alias("expected"))


def _per_day(trust: int) -> Column:
    """Trips a day: what the zone's own hours show, and the general pattern as if seen for ``trust`` days."""
    return (F.col("trips") + F.col("expected") * (trust / LEARNED_DAYS)) / (LEARNED_DAYS + trust)


def zone_hour_demand_forecast(spark: SparkSession, data_dir: str, start: str = "2026-09-24") -> DataFrame:
    """Forecast the trips per pickup zone and hour for the week from ``start``, and set them against what happened.

    Only rows that had arrived before the week are learned from.  How much a zone's own
    hours count against the general pattern is what would have forecast the last week best.
    """
    begin = F.lit(start).cast("date")
    feed = load(spark, data_dir, "trips")
    zones = load(spark, data_dir, "zones").select("zone_id")
    columns = ["trip_id", "pickup_zone_id", "ordered_at"]
    known = current_trips(feed.where(F.col("ingested_at") < ts_literal(f"{start} 00:00:00")), columns)
    by_hour = lambda trips, first: (
        trips.where((F.to_date("ordered_at") >= first) & (F.to_date("ordered_at") < F.date_add(first, FORECAST_DAYS)))
        .groupBy(F.col("pickup_zone_id").alias("zone_id"), hour_start("ordered_at").alias("hour_start")).agg(F.count("*").alias("actual_trips")))
    week = lambda first: zones.select("zone_id", F.explode(F.sequence(F.lit(0), F.lit(FORECAST_DAYS - 1))).alias("day")).select(
        "zone_id", F.date_add(first, F.col("day")).alias("day"), F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")).withColumn(
        "hour_start", F.make_timestamp_ntz(F.year("day"), F.month("day"), F.dayofmonth("day"), F.col("hour"), F.lit(0), F.lit(0)))

    def compared(trips: DataFrame, learned: DataFrame, first: str) -> DataFrame:
        day = F.lit(first).cast("date")
        return (week(day).join(_hourly_pattern(learned, zones, first), ["zone_id", "hour"])
                .join(by_hour(trips, day), ["zone_id", "hour_start"], "left").withColumn("actual_trips", F.coalesce("actual_trips", F.lit(0))))

    last_week = str(dt.date.fromisoformat(start) - dt.timedelta(days=FORECAST_DAYS))
    errors = compared(known, known, last_week).agg(*[F.sum((_per_day(t) - F.col("actual_trips")) ** 2) for t in TRUST_DAYS]).first()
    trust = min(zip([e or 0 for e in errors], TRUST_DAYS))[1]
    return compared(current_trips(feed, columns), known, start).select(
        "zone_id", "hour_start", _per_day(trust).alias("forecast_trips"), "actual_trips")
