import pytest

from branchlytics.plans import rides as R
from compare import assert_same

TRIP16 = ("trip_id bigint, rider_id bigint, driver_id bigint, promo_id bigint, "
          "pickup_zone_id int, dropoff_zone_id int, ordered_at timestamp_ntz, "
          "picked_up_at timestamp_ntz, distance_km decimal(18,2), fare_normal decimal(18,2), "
          "discount decimal(18,2), fare_final decimal(18,2), status string, "
          "cancel_reason string, updated_at timestamp_ntz, ingested_at timestamp_ntz")

CASES = [
    (R.first_orders, R.FIRST_ORDERS_SQL, TRIP16),
    (R.completed_trips, R.COMPLETED_TRIPS_SQL,
     "trip_id bigint, rider_id bigint, driver_id bigint, ordered_at timestamp_ntz, "
     "fare_final decimal(18,2), status string"),
    (R.cancelled_trips, R.CANCELLED_TRIPS_SQL,
     "trip_id bigint, rider_id bigint, driver_id bigint, ordered_at timestamp_ntz, "
     "cancel_reason string, status string"),
    (R.trips_under_way, R.TRIPS_UNDER_WAY_SQL,
     "trip_id bigint, rider_id bigint, driver_id bigint, ordered_at timestamp_ntz, "
     "picked_up_at timestamp_ntz, distance_km decimal(18,2), fare_final decimal(18,2)"),
    (R.longest_trips, R.LONGEST_TRIPS_SQL,
     "trip_id bigint, rider_id bigint, driver_id bigint, distance_km decimal(18,2), "
     "fare_final decimal(18,2), status string"),
    (R.highest_fares, R.HIGHEST_FARES_SQL,
     "trip_id bigint, rider_id bigint, driver_id bigint, fare_normal decimal(18,2), "
     "discount decimal(18,2), fare_final decimal(18,2), status string"),
    (R.trips_with_promo, R.TRIPS_WITH_PROMO_SQL,
     "trip_id bigint, rider_id bigint, promo_id bigint, fare_normal decimal(18,2), "
     "discount decimal(18,2), fare_final decimal(18,2), status string"),
    (R.trips_without_promo, R.TRIPS_WITHOUT_PROMO_SQL,
     "trip_id bigint, rider_id bigint, promo_id bigint, fare_normal decimal(18,2), "
     "discount decimal(18,2), fare_final decimal(18,2), status string"),
    (R.order_count, R.ORDER_COUNT_SQL, "total_order bigint"),
    (R.orders_by_status, R.ORDERS_BY_STATUS_SQL, "status string, total_order bigint"),
    (R.gross_revenue, R.GROSS_REVENUE_SQL, "gross_revenue decimal(28,2)"),
    (R.average_fare, R.AVERAGE_FARE_SQL, "avg_fare_final decimal(18,2)"),
    (R.distance_range, R.DISTANCE_RANGE_SQL,
     "min_distance_km decimal(18,2), max_distance_km decimal(18,2)"),
    (R.fare_summary, R.FARE_SUMMARY_SQL,
     "total_revenue decimal(28,2), avg_fare_final double, min_fare_final decimal(18,2), "
     "max_fare_final decimal(18,2)"),
    (R.riders_by_tier, R.RIDERS_BY_TIER_SQL, "tier string, rider_count bigint"),
    (R.assigned_by_status, R.ASSIGNED_BY_STATUS_SQL, "status string, driver_count bigint"),
    (R.drivers_by_premium, R.DRIVERS_BY_PREMIUM_SQL,
     "is_premium_partner boolean, driver_count bigint"),
    (R.zones_by_premium, R.ZONES_BY_PREMIUM_SQL, "is_premium boolean, zone_count bigint"),
    (R.promos_by_type, R.PROMOS_BY_TYPE_SQL, "promo_type string, promo_count bigint"),
    (R.incentives_by_type, R.INCENTIVES_BY_TYPE_SQL,
     "incentive_type string, incentive_count bigint, total_amount decimal(28,2)"),
    (R.zone_regions, R.ZONE_REGIONS_SQL,
     "zone_id int, zone_name string, region_name string, province string, is_premium boolean"),
    (R.driver_vehicles, R.DRIVER_VEHICLES_SQL,
     "driver_id bigint, driver_name string, vehicle_type string, status string, "
     "is_premium_partner boolean"),
    (R.driver_zones, R.DRIVER_ZONES_SQL,
     "driver_id bigint, driver_name string, zone_name string, status string"),
    (R.driver_profiles, R.DRIVER_PROFILES_SQL,
     "driver_id bigint, driver_name string, zone_name string, vehicle_type string, "
     "status string"),
    (R.rider_zones, R.RIDER_ZONES_SQL,
     "rider_id bigint, rider_name string, tier string, zone_name string, signup_date date"),
    (R.order_parties, R.ORDER_PARTIES_SQL,
     "trip_id bigint, rider_name string, driver_name string, ordered_at timestamp_ntz, "
     "fare_final decimal(18,2), status string"),
    (R.order_routes, R.ORDER_ROUTES_SQL,
     "trip_id bigint, pickup_zone string, dropoff_zone string, distance_km decimal(18,2), "
     "fare_final decimal(18,2), status string"),
    (R.order_promos, R.ORDER_PROMOS_SQL,
     "trip_id bigint, promo_code string, promo_type string, fare_normal decimal(18,2), "
     "discount decimal(18,2), fare_final decimal(18,2), status string"),
    (R.monthly_orders, R.MONTHLY_ORDERS_SQL, "month date, total_order bigint"),
    (R.monthly_completed, R.MONTHLY_COMPLETED_SQL, "month date, total_order bigint"),
    (R.monthly_revenue, R.MONTHLY_REVENUE_SQL, "month date, gross_revenue decimal(28,2)"),
    (R.orders_by_hour, R.ORDERS_BY_HOUR_SQL, "hour int, total_order bigint"),
    (R.orders_by_weekday, R.ORDERS_BY_WEEKDAY_SQL, "iso_weekday int, total_order bigint"),
    (R.status_pivot, R.STATUS_PIVOT_SQL,
     "completed_orders bigint, cancelled_orders bigint, in_progress_orders bigint"),
    (R.completion_rate, R.COMPLETION_RATE_SQL,
     "total_order bigint, completed_orders bigint, completion_rate_pct decimal(5,2)"),
    (R.cancellation_rate, R.CANCELLATION_RATE_SQL,
     "total_order bigint, cancelled_orders bigint, cancellation_rate_pct decimal(5,2)"),
    (R.monthly_completion, R.MONTHLY_COMPLETION_SQL,
     "month date, total_order bigint, completed_orders bigint, "
     "completion_rate_pct decimal(5,2)"),
    (R.monthly_cancellation, R.MONTHLY_CANCELLATION_SQL,
     "month date, total_order bigint, cancelled_orders bigint, "
     "cancellation_rate_pct decimal(5,2)"),
    (R.unused_promos, R.UNUSED_PROMOS_SQL,
     "promo_id bigint, promo_code string, promo_type string, quota int"),
    (R.orders_per_rider, R.ORDERS_PER_RIDER_SQL,
     "rider_id bigint, full_name string, tier string, trip_count bigint"),
]


def schema_of(df) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


@pytest.mark.parametrize("fn,sql,schema", CASES, ids=[c[0].__name__ for c in CASES])
def test_ride_report_matches_sql(spark, sf_small, fn, sql, schema):
    df = fn(spark, sf_small)
    assert schema_of(df) == schema
    assert_same(df, sql, sf_small)


@pytest.mark.parametrize("fn,sql,schema", CASES, ids=[c[0].__name__ for c in CASES])
def test_ride_report_on_odd_rows(spark, odd_dir, fn, sql, schema):
    assert_same(fn(spark, odd_dir), sql, odd_dir)


def test_summaries_on_an_empty_feed(spark, tmp_path):
    from branchlytics.sources.tables import SCHEMAS
    folder = str(tmp_path)
    spark.createDataFrame([], SCHEMAS["trips"]).write.parquet(f"{folder}/trips.parquet")
    assert tuple(R.fare_summary(spark, folder).first()) == (None, None, None, None)
    assert tuple(R.order_count(spark, folder).first()) == (0,)
    assert tuple(R.gross_revenue(spark, folder).first())[0] == 0
    assert tuple(R.average_fare(spark, folder).first()) == (None,)
    assert tuple(R.completion_rate(spark, folder).first()) == (0, 0, None)
