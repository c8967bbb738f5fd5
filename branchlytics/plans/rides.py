"""The ride-hailing reports: listings, counts, revenue and rates over trips.

Every trip report reads the raw change feed and first reduces it to current
trips (the latest version of each trip).  Each report also carries the DuckDB
statement that states the same result; the test suite runs both and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchlytics.functions.expressions import (
    CANCELLED, COMPLETED, UNDER_WAY, exact_mean, iso_weekday, month_start, pct,
    sql_exact_mean, sql_pct)
from branchlytics.operators.current import current_trips
from branchlytics.sources.tables import load

# Current trips, for the SQL statements below.
CURRENT_TRIPS_CTE = """WITH current_trips AS (
  SELECT * FROM trips
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY updated_at DESC, ingested_at DESC) = 1
)
"""


def trips_now(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """Current trips of the feed in ``data_dir``, narrowed to ``columns``."""
    return current_trips(load(spark, data_dir, "trips"), columns)


def _zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "zones")


# 1 -------------------------------------------------------------------------
def first_orders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` current trips with the smallest trip_id, all columns.

    Every trip id has exactly one current version, so the smallest current ids
    are the smallest ids in the feed.  Those at most ``k`` ids are found from
    the id column alone (a map-side distinct and a top-k), and only their
    versions are resolved, instead of shuffling the whole feed.
    """
    trips = load(spark, data_dir, "trips")
    first_ids = (trips.select("trip_id").where(F.col("trip_id").isNotNull()).distinct()
                 .orderBy("trip_id").limit(k))
    versions = trips.join(F.broadcast(first_ids), "trip_id", "left_semi")
    return current_trips(versions).orderBy("trip_id").limit(k)


FIRST_ORDERS_SQL = CURRENT_TRIPS_CTE + """
SELECT * FROM current_trips ORDER BY trip_id LIMIT 10"""


# 2-4: listings by status --------------------------------------------------------
def completed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed trips by trip_id."""
    cols = ["trip_id", "rider_id", "driver_id", "ordered_at", "fare_final", "status"]
    t = trips_now(spark, data_dir, cols)
    return t.where(F.col("status") == COMPLETED).orderBy("trip_id")


COMPLETED_TRIPS_SQL = CURRENT_TRIPS_CTE + """
SELECT trip_id, rider_id, driver_id, ordered_at, fare_final, status
FROM current_trips WHERE status = 'selesai' ORDER BY trip_id"""


def cancelled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled trips with their reason as stored, by order time."""
    cols = ["trip_id", "rider_id", "driver_id", "ordered_at", "cancel_reason", "status"]
    t = trips_now(spark, data_dir, cols)
    return t.where(F.col("status") == CANCELLED).orderBy("ordered_at", "trip_id")


CANCELLED_TRIPS_SQL = CURRENT_TRIPS_CTE + """
SELECT trip_id, rider_id, driver_id, ordered_at, cancel_reason, status
FROM current_trips WHERE status = 'dibatalkan' ORDER BY ordered_at, trip_id"""


def trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips under way with pickup time, by order time."""
    cols = ["trip_id", "rider_id", "driver_id", "ordered_at", "picked_up_at",
            "distance_km", "fare_final"]
    t = trips_now(spark, data_dir, cols + ["status"])
    return (t.where(F.col("status") == UNDER_WAY).select(*cols)
            .orderBy("ordered_at", "trip_id"))


TRIPS_UNDER_WAY_SQL = CURRENT_TRIPS_CTE + """
SELECT trip_id, rider_id, driver_id, ordered_at, picked_up_at, distance_km, fare_final
FROM current_trips WHERE status = 'dalam_perjalanan' ORDER BY ordered_at, trip_id"""


# 5-6: top 10 -----------------------------------------------------------------
def longest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 longest current trips of any status; trip_id breaks ties."""
    cols = ["trip_id", "rider_id", "driver_id", "distance_km", "fare_final", "status"]
    t = trips_now(spark, data_dir, cols)
    return (t.where(F.col("distance_km").isNotNull())
            .orderBy(F.col("distance_km").desc(), "trip_id").limit(10))


LONGEST_TRIPS_SQL = CURRENT_TRIPS_CTE + """
SELECT trip_id, rider_id, driver_id, distance_km, fare_final, status
FROM current_trips WHERE distance_km IS NOT NULL
ORDER BY distance_km DESC, trip_id LIMIT 10"""


def highest_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 current trips with the highest final fare; trip_id breaks ties."""
    cols = ["trip_id", "rider_id", "driver_id", "fare_normal", "discount",
            "fare_final", "status"]
    t = trips_now(spark, data_dir, cols)
    return t.orderBy(F.col("fare_final").desc_nulls_last(), "trip_id").limit(10)


HIGHEST_FARES_SQL = CURRENT_TRIPS_CTE + """
SELECT trip_id, rider_id, driver_id, fare_normal, discount, fare_final, status
FROM current_trips ORDER BY fare_final DESC NULLS LAST, trip_id LIMIT 10"""


# 7-8: promo use ----------------------------------------------------------------
_PROMO_COLS = ["trip_id", "rider_id", "promo_id", "fare_normal", "discount",
               "fare_final", "status"]


def trips_with_promo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current trips that carry a promo id, known to promos or not."""
    t = trips_now(spark, data_dir, _PROMO_COLS)
    return t.where(F.col("promo_id").isNotNull()).orderBy("trip_id")


TRIPS_WITH_PROMO_SQL = CURRENT_TRIPS_CTE + """
SELECT trip_id, rider_id, promo_id, fare_normal, discount, fare_final, status
FROM current_trips WHERE promo_id IS NOT NULL ORDER BY trip_id"""


def trips_without_promo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current trips with no promo."""
    t = trips_now(spark, data_dir, _PROMO_COLS)
    return t.where(F.col("promo_id").isNull()).orderBy("trip_id")


TRIPS_WITHOUT_PROMO_SQL = CURRENT_TRIPS_CTE + """
SELECT trip_id, rider_id, promo_id, fare_normal, discount, fare_final, status
FROM current_trips WHERE promo_id IS NULL ORDER BY trip_id"""


# 9-14: counts and sums ---------------------------------------------------------
def order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of trips (distinct trip ids)."""
    trips = load(spark, data_dir, "trips").select("trip_id")
    return trips.agg(F.count_distinct("trip_id").cast("bigint").alias("total_order"))


ORDER_COUNT_SQL = "SELECT count(DISTINCT trip_id) AS total_order FROM trips"


def orders_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current trips per status as stored, largest first."""
    t = trips_now(spark, data_dir, ["status"])
    return (t.groupBy("status").agg(F.count(F.lit(1)).alias("total_order"))
            .orderBy(F.col("total_order").desc(), "status"))


ORDERS_BY_STATUS_SQL = CURRENT_TRIPS_CTE + """
SELECT status, count(*) AS total_order FROM current_trips
GROUP BY status ORDER BY total_order DESC, status"""


def gross_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of final fares of completed trips; 0 when there is none."""
    t = trips_now(spark, data_dir, ["status", "fare_final"])
    total = F.sum(F.when(F.col("status") == COMPLETED, F.col("fare_final")))
    return t.agg(F.coalesce(total, F.lit(0)).cast("decimal(28,2)").alias("gross_revenue"))


GROSS_REVENUE_SQL = CURRENT_TRIPS_CTE + """
SELECT coalesce(sum(fare_final) FILTER (WHERE status = 'selesai'), 0) AS gross_revenue
FROM current_trips"""


def average_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean final fare of completed trips, rounded to 2 places."""
    t = trips_now(spark, data_dir, ["status", "fare_final"])
    done = F.col("status") == COMPLETED
    total = F.sum(F.when(done, F.col("fare_final")))
    n = F.count(F.when(done, F.col("fare_final")))
    return t.agg(exact_mean(total, n).alias("avg_fare_final"))


AVERAGE_FARE_SQL = CURRENT_TRIPS_CTE + f"""
SELECT {sql_exact_mean("sum(fare_final) FILTER (WHERE status = 'selesai')",
                       "count(fare_final) FILTER (WHERE status = 'selesai')")} AS avg_fare_final
FROM current_trips"""


def distance_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortest and longest known distance over current trips."""
    t = trips_now(spark, data_dir, ["distance_km"])
    return t.agg(F.min("distance_km").alias("min_distance_km"),
                 F.max("distance_km").alias("max_distance_km"))


DISTANCE_RANGE_SQL = CURRENT_TRIPS_CTE + """
SELECT min(distance_km) AS min_distance_km, max(distance_km) AS max_distance_km
FROM current_trips"""


def fare_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, mean, minimum and maximum final fare over every current trip."""
    t = trips_now(spark, data_dir, ["fare_final"])
    # The mean divides the exact decimal sum once, so it does not depend on the
    # order in which partial double sums happen to merge.
    return t.agg(
        F.sum("fare_final").cast("decimal(28,2)").alias("total_revenue"),
        F.try_divide(F.sum("fare_final").cast("double"), F.count("fare_final"))
        .alias("avg_fare_final"),
        F.min("fare_final").alias("min_fare_final"),
        F.max("fare_final").alias("max_fare_final"))


FARE_SUMMARY_SQL = CURRENT_TRIPS_CTE + """
SELECT sum(fare_final) AS total_revenue, avg(CAST(fare_final AS DOUBLE)) AS avg_fare_final,
       min(fare_final) AS min_fare_final, max(fare_final) AS max_fare_final
FROM current_trips"""


# 15-20: dimension counts ---------------------------------------------------------
def riders_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Riders per tier; a null tier is its own row."""
    r = load(spark, data_dir, "riders").select("tier")
    return (r.groupBy("tier").agg(F.count(F.lit(1)).alias("rider_count"))
            .orderBy(F.col("rider_count").desc(), F.col("tier").asc_nulls_last()))


RIDERS_BY_TIER_SQL = """
SELECT tier, count(*) AS rider_count FROM riders GROUP BY tier
ORDER BY rider_count DESC, tier NULLS LAST"""


def assigned_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current trips that have a driver, per status (trips, not drivers)."""
    t = trips_now(spark, data_dir, ["status", "driver_id"])
    return (t.groupBy("status").agg(F.count("driver_id").alias("driver_count"))
            .orderBy(F.col("driver_count").desc(), "status"))


ASSIGNED_BY_STATUS_SQL = CURRENT_TRIPS_CTE + """
SELECT status, count(driver_id) AS driver_count FROM current_trips
GROUP BY status ORDER BY driver_count DESC, status"""


def drivers_by_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers per premium-partner flag, true first."""
    d = load(spark, data_dir, "drivers").select("is_premium_partner")
    return (d.groupBy("is_premium_partner").agg(F.count(F.lit(1)).alias("driver_count"))
            .orderBy(F.col("is_premium_partner").desc_nulls_last()))


DRIVERS_BY_PREMIUM_SQL = """
SELECT is_premium_partner, count(*) AS driver_count FROM drivers
GROUP BY is_premium_partner ORDER BY is_premium_partner DESC NULLS LAST"""


def zones_by_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones per premium flag, true first."""
    z = load(spark, data_dir, "zones").select("is_premium")
    return (z.groupBy("is_premium").agg(F.count(F.lit(1)).alias("zone_count"))
            .orderBy(F.col("is_premium").desc_nulls_last()))


ZONES_BY_PREMIUM_SQL = """
SELECT is_premium, count(*) AS zone_count FROM zones
GROUP BY is_premium ORDER BY is_premium DESC NULLS LAST"""


def promos_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promos per type, largest first."""
    p = load(spark, data_dir, "promos").select("promo_type")
    return (p.groupBy("promo_type").agg(F.count(F.lit(1)).alias("promo_count"))
            .orderBy(F.col("promo_count").desc(), "promo_type"))


PROMOS_BY_TYPE_SQL = """
SELECT promo_type, count(*) AS promo_count FROM promos
GROUP BY promo_type ORDER BY promo_count DESC, promo_type"""


def incentives_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and total of driver incentives per type, reversals included."""
    i = load(spark, data_dir, "driver_incentives").select("incentive_type", "amount")
    return (i.groupBy("incentive_type")
            .agg(F.count(F.lit(1)).alias("incentive_count"),
                 F.sum("amount").cast("decimal(28,2)").alias("total_amount"))
            .orderBy(F.col("incentive_count").desc(), "incentive_type"))


INCENTIVES_BY_TYPE_SQL = """
SELECT incentive_type, count(*) AS incentive_count, sum(amount) AS total_amount
FROM driver_incentives GROUP BY incentive_type
ORDER BY incentive_count DESC, incentive_type"""


# 21-28: listings with joined names ----------------------------------------------
def zone_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones with region and province."""
    z = load(spark, data_dir, "zones")
    return z.select("zone_id", "zone_name", "region_name", "province",
                    "is_premium").orderBy("zone_id")


ZONE_REGIONS_SQL = """
SELECT zone_id, zone_name, region_name, province, is_premium FROM zones ORDER BY zone_id"""


def driver_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers with vehicle type."""
    d = load(spark, data_dir, "drivers")
    return d.select("driver_id", F.col("full_name").alias("driver_name"), "vehicle_type",
                    "status", "is_premium_partner").orderBy("driver_id")


DRIVER_VEHICLES_SQL = """
SELECT driver_id, full_name AS driver_name, vehicle_type, status, is_premium_partner
FROM drivers ORDER BY driver_id"""


def _drivers_in_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    d = load(spark, data_dir, "drivers")
    z = _zones(spark, data_dir).select("zone_id", "zone_name")
    return d.join(z, "zone_id")


def driver_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers whose zone exists, with the zone name."""
    return (_drivers_in_zones(spark, data_dir)
            .select("driver_id", F.col("full_name").alias("driver_name"), "zone_name",
                    "status").orderBy("driver_id"))


DRIVER_ZONES_SQL = """
SELECT d.driver_id, d.full_name AS driver_name, z.zone_name, d.status
FROM drivers d JOIN zones z ON z.zone_id = d.zone_id ORDER BY d.driver_id"""


def driver_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers whose zone exists, with zone name and vehicle type."""
    return (_drivers_in_zones(spark, data_dir)
            .select("driver_id", F.col("full_name").alias("driver_name"), "zone_name",
                    "vehicle_type", "status").orderBy("driver_id"))


DRIVER_PROFILES_SQL = """
SELECT d.driver_id, d.full_name AS driver_name, z.zone_name, d.vehicle_type, d.status
FROM drivers d JOIN zones z ON z.zone_id = d.zone_id ORDER BY d.driver_id"""


def rider_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Riders whose home zone exists, with the zone name."""
    r = load(spark, data_dir, "riders")
    z = _zones(spark, data_dir).select(F.col("zone_id").alias("home_zone_id"), "zone_name")
    return (r.join(z, "home_zone_id")
            .select("rider_id", F.col("full_name").alias("rider_name"), "tier",
                    "zone_name", "signup_date").orderBy("rider_id"))


RIDER_ZONES_SQL = """
SELECT r.rider_id, r.full_name AS rider_name, r.tier, z.zone_name, r.signup_date
FROM riders r JOIN zones z ON z.zone_id = r.home_zone_id ORDER BY r.rider_id"""


def order_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current trips with rider and driver names; unmatched trips drop out."""
    t = trips_now(spark, data_dir, ["trip_id", "rider_id", "driver_id", "ordered_at",
                                    "fare_final", "status"])
    r = load(spark, data_dir, "riders").select(
        "rider_id", F.col("full_name").alias("rider_name"))
    d = load(spark, data_dir, "drivers").select(
        "driver_id", F.col("full_name").alias("driver_name"))
    return (t.where(F.col("driver_id").isNotNull()).join(r, "rider_id").join(d, "driver_id")
            .select("trip_id", "rider_name", "driver_name", "ordered_at", "fare_final",
                    "status").orderBy("trip_id"))


ORDER_PARTIES_SQL = CURRENT_TRIPS_CTE + """
SELECT t.trip_id, r.full_name AS rider_name, d.full_name AS driver_name, t.ordered_at,
       t.fare_final, t.status
FROM current_trips t JOIN riders r ON r.rider_id = t.rider_id
JOIN drivers d ON d.driver_id = t.driver_id ORDER BY t.trip_id"""


def order_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current trips with pickup and drop-off zone names (one dimension, two roles)."""
    t = trips_now(spark, data_dir, ["trip_id", "pickup_zone_id", "dropoff_zone_id",
                                    "distance_km", "fare_final", "status"])
    z = _zones(spark, data_dir).select("zone_id", "zone_name")
    pick = z.select(F.col("zone_id").alias("pickup_zone_id"),
                    F.col("zone_name").alias("pickup_zone"))
    drop = z.select(F.col("zone_id").alias("dropoff_zone_id"),
                    F.col("zone_name").alias("dropoff_zone"))
    return (t.join(pick, "pickup_zone_id").join(drop, "dropoff_zone_id")
            .select("trip_id", "pickup_zone", "dropoff_zone", "distance_km", "fare_final",
                    "status").orderBy("trip_id"))


ORDER_ROUTES_SQL = CURRENT_TRIPS_CTE + """
SELECT t.trip_id, p.zone_name AS pickup_zone, d.zone_name AS dropoff_zone, t.distance_km,
       t.fare_final, t.status
FROM current_trips t JOIN zones p ON p.zone_id = t.pickup_zone_id
JOIN zones d ON d.zone_id = t.dropoff_zone_id ORDER BY t.trip_id"""


def order_promos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current trips whose promo exists, with promo code and type."""
    t = trips_now(spark, data_dir, ["trip_id", "promo_id", "fare_normal", "discount",
                                    "fare_final", "status"])
    p = load(spark, data_dir, "promos").select("promo_id", "promo_code", "promo_type")
    return (t.where(F.col("promo_id").isNotNull()).join(p, "promo_id")
            .select("trip_id", "promo_code", "promo_type", "fare_normal", "discount",
                    "fare_final", "status").orderBy("trip_id"))


ORDER_PROMOS_SQL = CURRENT_TRIPS_CTE + """
SELECT t.trip_id, p.promo_code, p.promo_type, t.fare_normal, t.discount, t.fare_final,
       t.status
FROM current_trips t JOIN promos p ON p.promo_id = t.promo_id ORDER BY t.trip_id"""


# 29-33: calendar buckets ---------------------------------------------------------
def _monthly(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    t = trips_now(spark, data_dir, ["ordered_at", *cols])
    return t.withColumn("month", month_start("ordered_at"))


def monthly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current trips per calendar month of order time; empty months absent."""
    t = _monthly(spark, data_dir)
    return (t.groupBy("month").agg(F.count(F.lit(1)).alias("total_order"))
            .orderBy("month"))


MONTHLY_ORDERS_SQL = CURRENT_TRIPS_CTE + """
SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS month, count(*) AS total_order
FROM current_trips GROUP BY 1 ORDER BY 1"""


def monthly_completed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed trips per month with any trip (0 kept)."""
    t = _monthly(spark, data_dir, "status")
    return (t.groupBy("month")
            .agg(F.count_if(F.col("status") == COMPLETED).alias("total_order"))
            .orderBy("month"))


MONTHLY_COMPLETED_SQL = CURRENT_TRIPS_CTE + """
SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS month,
       count(*) FILTER (WHERE status = 'selesai') AS total_order
FROM current_trips GROUP BY 1 ORDER BY 1"""


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed fare revenue per month with any trip (0 kept)."""
    t = _monthly(spark, data_dir, "status", "fare_final")
    total = F.sum(F.when(F.col("status") == COMPLETED, F.col("fare_final")))
    return (t.groupBy("month")
            .agg(F.coalesce(total, F.lit(0)).cast("decimal(28,2)").alias("gross_revenue"))
            .orderBy("month"))


MONTHLY_REVENUE_SQL = CURRENT_TRIPS_CTE + """
SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS month,
       coalesce(sum(fare_final) FILTER (WHERE status = 'selesai'), 0) AS gross_revenue
FROM current_trips GROUP BY 1 ORDER BY 1"""


def orders_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current trips per hour of day of order time."""
    t = trips_now(spark, data_dir, ["ordered_at"])
    return (t.groupBy(F.hour("ordered_at").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("total_order")).orderBy("hour"))


ORDERS_BY_HOUR_SQL = CURRENT_TRIPS_CTE + """
SELECT CAST(hour(ordered_at) AS INTEGER) AS hour, count(*) AS total_order
FROM current_trips GROUP BY 1 ORDER BY 1"""


def orders_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current trips per ISO weekday (Monday 1 to Sunday 7)."""
    t = trips_now(spark, data_dir, ["ordered_at"])
    return (t.groupBy(iso_weekday("ordered_at").alias("iso_weekday"))
            .agg(F.count(F.lit(1)).alias("total_order")).orderBy("iso_weekday"))


ORDERS_BY_WEEKDAY_SQL = CURRENT_TRIPS_CTE + """
SELECT CAST(isodow(ordered_at) AS INTEGER) AS iso_weekday, count(*) AS total_order
FROM current_trips GROUP BY 1 ORDER BY 1"""


# 34-38: status pivot and rates ---------------------------------------------------
def _status_counts() -> dict[str, F.Column]:
    return {
        "completed_orders": F.count_if(F.col("status") == COMPLETED),
        "cancelled_orders": F.count_if(F.col("status") == CANCELLED),
        "in_progress_orders": F.count_if(F.col("status") == UNDER_WAY),
    }


def status_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three status counts in one row."""
    t = trips_now(spark, data_dir, ["status"])
    return t.agg(*[c.alias(n) for n, c in _status_counts().items()])


STATUS_PIVOT_SQL = CURRENT_TRIPS_CTE + """
SELECT count(*) FILTER (WHERE status = 'selesai') AS completed_orders,
       count(*) FILTER (WHERE status = 'dibatalkan') AS cancelled_orders,
       count(*) FILTER (WHERE status = 'dalam_perjalanan') AS in_progress_orders
FROM current_trips"""


def _rate(t: DataFrame, keys: list[str], count_name: str, status: str,
          rate_name: str) -> DataFrame:
    agg = (t.groupBy(*keys) if keys else t.groupBy()).agg(
        F.count(F.lit(1)).alias("total_order"),
        F.count_if(F.col("status") == status).alias(count_name))
    return agg.withColumn(rate_name, pct(count_name, "total_order"))


def completion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total trips, completed trips and completion percentage."""
    t = trips_now(spark, data_dir, ["status"])
    return _rate(t, [], "completed_orders", COMPLETED, "completion_rate_pct")


COMPLETION_RATE_SQL = CURRENT_TRIPS_CTE + f"""
SELECT count(*) AS total_order, count(*) FILTER (WHERE status = 'selesai') AS completed_orders,
       {sql_pct("count(*) FILTER (WHERE status = 'selesai')", "count(*)")} AS completion_rate_pct
FROM current_trips"""


def cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total trips, cancelled trips and cancellation percentage."""
    t = trips_now(spark, data_dir, ["status"])
    return _rate(t, [], "cancelled_orders", CANCELLED, "cancellation_rate_pct")


CANCELLATION_RATE_SQL = CURRENT_TRIPS_CTE + f"""
SELECT count(*) AS total_order, count(*) FILTER (WHERE status = 'dibatalkan') AS cancelled_orders,
       {sql_pct("count(*) FILTER (WHERE status = 'dibatalkan')", "count(*)")} AS cancellation_rate_pct
FROM current_trips"""


def monthly_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completion percentage per month with any trip."""
    t = _monthly(spark, data_dir, "status")
    return (_rate(t, ["month"], "completed_orders", COMPLETED, "completion_rate_pct")
            .orderBy("month"))


MONTHLY_COMPLETION_SQL = CURRENT_TRIPS_CTE + f"""
SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS month, count(*) AS total_order,
       count(*) FILTER (WHERE status = 'selesai') AS completed_orders,
       {sql_pct("count(*) FILTER (WHERE status = 'selesai')", "count(*)")} AS completion_rate_pct
FROM current_trips GROUP BY 1 ORDER BY 1"""


def monthly_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation percentage per month with any trip."""
    t = _monthly(spark, data_dir, "status")
    return (_rate(t, ["month"], "cancelled_orders", CANCELLED, "cancellation_rate_pct")
            .orderBy("month"))


MONTHLY_CANCELLATION_SQL = CURRENT_TRIPS_CTE + f"""
SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS month, count(*) AS total_order,
       count(*) FILTER (WHERE status = 'dibatalkan') AS cancelled_orders,
       {sql_pct("count(*) FILTER (WHERE status = 'dibatalkan')", "count(*)")} AS cancellation_rate_pct
FROM current_trips GROUP BY 1 ORDER BY 1"""


# 39-40: anti join and zero-filled counts -------------------------------------------
def unused_promos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promos whose id appears on no trip row of any version."""
    p = load(spark, data_dir, "promos").select("promo_id", "promo_code", "promo_type", "quota")
    # Distinct ids are combined map-side, so the anti join shuffles one row per
    # promo and partition rather than one per trip.
    used = (load(spark, data_dir, "trips").select("promo_id")
            .where(F.col("promo_id").isNotNull()).distinct())
    return p.join(used, "promo_id", "left_anti").orderBy("promo_id")


UNUSED_PROMOS_SQL = """
SELECT p.promo_id, p.promo_code, p.promo_type, p.quota FROM promos p
WHERE NOT EXISTS (SELECT 1 FROM trips t WHERE t.promo_id = p.promo_id)
ORDER BY p.promo_id"""


def orders_per_rider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current trips per rider in riders, zeros included.

    Trips are counted per rider before the join, so the join sees one row per
    rider on each side however many trips a busy account holds.
    """
    t = trips_now(spark, data_dir, ["rider_id"])
    counts = t.groupBy("rider_id").agg(F.count(F.lit(1)).alias("trip_count"))
    r = load(spark, data_dir, "riders").select("rider_id", "full_name", "tier")
    return (r.join(counts, "rider_id", "left")
            .select("rider_id", "full_name", "tier",
                    F.coalesce("trip_count", F.lit(0)).cast("bigint").alias("trip_count"))
            .orderBy("rider_id"))


ORDERS_PER_RIDER_SQL = CURRENT_TRIPS_CTE + """
SELECT r.rider_id, r.full_name, r.tier, coalesce(c.n, 0) AS trip_count
FROM riders r LEFT JOIN (SELECT rider_id, count(*) AS n FROM current_trips GROUP BY rider_id) c
  ON c.rider_id = r.rider_id
ORDER BY r.rider_id"""

