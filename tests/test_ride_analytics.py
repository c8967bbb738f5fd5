import math
import os

import pytest
from pyspark.sql import functions as F

from branchlytics.plans import ride_analytics as A
from branchlytics.plans.rides import CURRENT_TRIPS_CTE as CURRENT
from compare import assert_same, duckdb_rows
from test_rides import schema_of

CASES = [
    (A.driver_revenue_ranking, A.DRIVER_REVENUE_RANKING_SQL,
     "driver_id bigint, revenue decimal(28,2), revenue_rank int"),
    (A.zone_month_top_drivers, A.ZONE_MONTH_TOP_DRIVERS_SQL,
     "pickup_zone_id int, month date, driver_id bigint, revenue decimal(28,2), "
     "p90_revenue double"),
    (A.consistent_top_drivers, A.CONSISTENT_TOP_DRIVERS_SQL,
     "pickup_zone_id int, driver_id bigint, months_above bigint"),
    (A.rider_cohort_retention, A.RIDER_COHORT_RETENTION_SQL,
     "cohort_month date, cohort_size bigint, retained_m1 bigint, retained_m2 bigint, "
     "retained_m3 bigint, retention_m1_pct decimal(5,2), retention_m2_pct decimal(5,2), "
     "retention_m3_pct decimal(5,2)"),
    (A.rider_first_trip, A.RIDER_FIRST_TRIP_SQL,
     "rider_id bigint, trip_id bigint, ordered_at timestamp_ntz, pickup_zone_id int, "
     "status string"),
    (A.zone_cancellation_flags, A.ZONE_CANCELLATION_FLAGS_SQL,
     "pickup_zone_id int, month date, completed bigint, cancelled bigint, "
     "cancel_rate double, flagged boolean"),
    (A.zone_cancellation_spikes, A.ZONE_CANCELLATION_SPIKES_SQL,
     "pickup_zone_id int, month date, cancel_rate double, prev3_mean double"),
    (A.driver_earnings_ledger, A.DRIVER_EARNINGS_LEDGER_SQL,
     "driver_id bigint, entry_type string, source_id bigint, amount decimal(18,2), "
     "entry_at timestamp_ntz"),
    (A.driver_monthly_earnings, A.DRIVER_MONTHLY_EARNINGS_SQL,
     "driver_id bigint, month date, completed_trips bigint, fare_revenue decimal(28,2), "
     "incentives decimal(28,2), total decimal(29,2)"),
    (A.monthly_ride_dashboard, A.MONTHLY_RIDE_DASHBOARD_SQL,
     "month date, total_order bigint, completed_orders bigint, cancelled_orders bigint, "
     "in_progress_orders bigint, gross_revenue decimal(28,2), active_riders bigint, "
     "active_drivers bigint, completion_rate_pct decimal(5,2), "
     "cancellation_rate_pct decimal(5,2)"),
    (A.trip_sequence_numbers, A.TRIP_SEQUENCE_NUMBERS_SQL, "trip_id bigint, seq bigint"),
    (A.trip_page, A.TRIP_PAGE_SQL,
     "position bigint, trip_id bigint, ordered_at timestamp_ntz, status string"),
    (A.cancel_reason_dimension, A.CANCEL_REASON_DIMENSION_SQL,
     "reason_id bigint, reason_text string"),
    (A.promo_usage_refresh, A.PROMO_USAGE_REFRESH_SQL,
     "promo_id bigint, promo_code string, promo_type string, quota int, valid_from date, "
     "valid_to date, used_count bigint"),
    (A.promo_placeholder_insert, A.PROMO_PLACEHOLDER_INSERT_SQL,
     "promo_id bigint, promo_code string, promo_type string, quota int, valid_from date, "
     "valid_to date"),
    (A.premium_fare_adjustment, A.PREMIUM_FARE_ADJUSTMENT_SQL,
     "trip_id bigint, fare_normal decimal(18,2), adjusted_fare decimal(18,2)"),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("fn,sql,schema", CASES, ids=IDS)
def test_ride_analytics_matches_sql(spark, sf_small, fn, sql, schema):
    df = fn(spark, sf_small)
    assert schema_of(df) == schema
    assert_same(df, sql, sf_small)


@pytest.mark.parametrize("fn,sql,schema", CASES, ids=IDS)
def test_ride_analytics_on_odd_rows(spark, odd_dir, fn, sql, schema):
    assert_same(fn(spark, odd_dir), sql, odd_dir)


def test_sequence_is_gap_free_over_many_partitions(spark, sf_small):
    from branchlytics.operators.sequence import dense_sequence
    from branchlytics.plans.rides import trips_now
    t = trips_now(spark, sf_small, ["trip_id", "ordered_at"])
    seq = dense_sequence(t, ["ordered_at", "trip_id"], "seq", partitions=13)
    stats = seq.agg(F.min("seq"), F.max("seq"), F.count_distinct("seq"), F.count("*")).first()
    assert stats[0] == 1 and stats[1] == stats[2] == stats[3]


def test_approx_riders_within_five_percent(spark, sf_small):
    approx = {(r[0], r[1]): r[2] for r in A.approx_zone_month_riders(spark, sf_small).collect()}
    _, exact = duckdb_rows(CURRENT + """
        SELECT pickup_zone_id, CAST(date_trunc('month', ordered_at) AS DATE), count(DISTINCT rider_id)
        FROM current_trips GROUP BY 1, 2""", sf_small)
    assert len(exact) == len(approx)
    for zone, month, n in exact:
        assert abs(approx[(zone, month)] - n) <= 0.05 * n


def test_approx_fare_quantiles_within_one_percent_of_rank(spark, sf_small):
    got = {(r[0], r[1]): (r[2], r[3]) for r in
           A.approx_zone_fare_quantiles(spark, sf_small).collect()}
    _, rows = duckdb_rows(CURRENT + """
        SELECT pickup_zone_id, CAST(date_trunc('month', ordered_at) AS DATE),
               list(fare_final ORDER BY fare_final)
        FROM current_trips WHERE status = 'selesai' GROUP BY 1, 2""", sf_small)
    assert len(rows) == len(got)
    for zone, month, fares in rows:
        n = len(fares)
        for q, value in zip((0.5, 0.9), got[(zone, month)]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, f in enumerate(fares) if f == value]
            assert ranks, (zone, month, value)
            assert min(abs(r - target) for r in ranks) <= max(0.01 * n, 0), (zone, month, q)


def test_placeholder_insert_is_idempotent(spark, sf_small):
    from branchlytics.operators.maintenance import insert_if_absent
    from branchlytics.sources.tables import load
    promos, trips = load(spark, sf_small, "promos"), load(spark, sf_small, "trips")
    once = A.promo_placeholders(promos, trips)
    twice = A.promo_placeholders(once, trips)
    assert once.count() == twice.count()
    assert insert_if_absent(once, once, ["promo_id"]).count() == once.count()


def test_cancel_reason_links_written(spark, sf_small, tmp_path):
    out = str(tmp_path / "reasons")
    dim = A.cancel_reason_dimension(spark, sf_small, out)
    links = spark.read.parquet(os.path.join(out, "trip_cancel_reasons"))
    assert links.join(dim, "reason_id", "left_anti").count() == 0
    assert links.count() > 0
    texts = [r.reason_text for r in dim.collect()]
    assert texts == sorted(texts) and all(t == t.strip().lower() for t in texts)


def test_deep_pages_use_the_distributed_sequence(spark, sf_small):
    from branchlytics.operators.sequence import page
    from branchlytics.plans.rides import trips_now
    t = trips_now(spark, sf_small, ["trip_id", "ordered_at"])
    shallow = page(t, ["ordered_at", "trip_id"], 1001, 1100)
    deep = page(t, ["ordered_at", "trip_id"], 1001, 1100, top_k_limit=10)
    cols = ["position", "trip_id", "ordered_at"]
    assert sorted(map(tuple, shallow.select(cols).collect())) == \
        sorted(map(tuple, deep.select(cols).collect()))


def test_forecast_learns_only_from_what_had_arrived(spark, tmp_path):
    """Trips made up for the test: two an hour at one zone in the mornings, and a busy day that arrives too late."""
    import datetime as dt
    from branchlytics.sources.tables import SCHEMAS
    day, rows = dt.datetime(2026, 8, 1), []

    def trip(zone, at, arrived):
        rows.append((len(rows), 1, None, None, zone, 1, at, None, None, None, None, None, "selesai", None, at, arrived))

    for number in range(61):
        for hour in (8, 9):
            at = day + dt.timedelta(days=number, hours=hour)
            trip(1, at, at)
            trip(1, at, at)
    late = dt.datetime(2026, 9, 20, 15)
    for _ in range(500):
        trip(2, late, dt.datetime(2026, 9, 25))
    spark.createDataFrame(rows, SCHEMAS["trips"]).write.parquet(f"{tmp_path}/trips.parquet")
    zones = [(z, "z", 1, "r", "p", False) for z in (1, 2)]
    spark.createDataFrame(zones, SCHEMAS["zones"]).write.parquet(f"{tmp_path}/zones.parquet")
    found = A.zone_hour_demand_forecast(spark, str(tmp_path)).collect()
    assert len(found) == 2 * 168 and all(r.forecast_trips == 0 for r in found if r.zone_id == 2)
    mornings = [r for r in found if r.zone_id == 1 and r.hour_start.hour in (8, 9)]
    assert all(abs(r.forecast_trips - 2) < 1e-9 for r in mornings) and sum(r.actual_trips for r in mornings) == 2 * 2 * 7
