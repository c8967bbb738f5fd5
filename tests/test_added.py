import pytest

from branchlytics.plans import bank, library, ride_analytics
from compare import assert_same
from test_rides import schema_of

CASES = [
    (ride_analytics.promo_used_outside_validity, ride_analytics.PROMO_USED_OUTSIDE_VALIDITY_SQL,
     "trip_id bigint, promo_id bigint, promo_code string, ordered_at timestamp_ntz, "
     "valid_from date, valid_to date, status string"),
    (ride_analytics.zone_route_demand, ride_analytics.ZONE_ROUTE_DEMAND_SQL,
     "month date, pickup_zone_id int, dropoff_zone_id int, total_order bigint, "
     "completed_orders bigint, gross_revenue decimal(28,2), completion_rate_pct decimal(5,2)"),
    (library.overdue_loans, library.OVERDUE_LOANS_SQL,
     "loan_id bigint, member_id bigint, branch_id int, due_at timestamp_ntz, days_overdue int"),
    (bank.channel_mix, bank.CHANNEL_MIX_SQL,
     "branch_id int, channel string, txn_count bigint, total_amount decimal(30,2), "
     "share_pct decimal(5,2)"),
    (ride_analytics.rider_tier_revenue, ride_analytics.RIDER_TIER_REVENUE_SQL,
     "tier string, month date, riders bigint, completed_trips bigint, "
     "fare_revenue decimal(28,2)"),
    (ride_analytics.zone_supply_demand, ride_analytics.ZONE_SUPPLY_DEMAND_SQL,
     "pickup_zone_id int, month date, total_order bigint, active_drivers bigint, "
     "trips_per_driver decimal(18,2)"),
    (bank.customer_monthly_flows, bank.CUSTOMER_MONTHLY_FLOWS_SQL,
     "customer_id bigint, month date, txn_count bigint, setor decimal(30,2), "
     "tarik decimal(30,2), transfer decimal(30,2), pembayaran decimal(30,2), "
     "belanja_kartu decimal(30,2)"),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("fn,sql,schema", CASES, ids=IDS)
def test_added_query_matches_sql(spark, sf_small, fn, sql, schema):
    df = fn(spark, sf_small)
    assert schema_of(df) == schema
    assert assert_same(df, sql, sf_small) > 0


@pytest.mark.parametrize("fn,sql,schema", CASES, ids=IDS)
def test_added_query_on_odd_rows(spark, odd_dir, fn, sql, schema):
    assert_same(fn(spark, odd_dir), sql, odd_dir)
