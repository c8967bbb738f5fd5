"""Physical-plan checks: no Cartesian products, no row-at-a-time Python."""

import pytest

import test_added
import test_bank
import test_library
import test_quality
import test_ride_analytics
import test_rides

CASES = [fn for mod in (test_rides, test_library, test_bank, test_ride_analytics, test_quality,
                                 test_added)
         for fn, _, _ in mod.CASES]
# The cancellation-reason job is the one place Python runs, as an Arrow-batched UDF.
ARROW_ALLOWED = {"cancel_reason_dimension"}


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", CASES, ids=[f.__name__ for f in CASES])
def test_plan_has_no_pairwise_or_python_operators(spark, sf_tiny, fn):
    plan = executed_plan(fn(spark, sf_tiny))
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan
    if fn.__name__ not in ARROW_ALLOWED:
        assert "ArrowEvalPython" not in plan


def test_filters_reach_the_scan(spark, sf_tiny):
    from branchlytics.plans import bank, library
    for df, column in ((library.top_books(spark, sf_tiny), "loan_at"),
                       (bank.txn_amount_anomalies(spark, sf_tiny), "txn_at")):
        plan = executed_plan(df)
        scans = [line for line in plan.splitlines() if "FileScan parquet" in line
                 and f"{column}#" in line]
        assert scans and all("PushedFilters: [" in s and f"GreaterThanOrEqual({column}" in s
                             for s in scans)


def test_scan_reads_only_needed_columns(spark, sf_tiny):
    from branchlytics.plans import rides
    plan = executed_plan(rides.orders_by_status(spark, sf_tiny))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "fare_final" not in scan and "cancel_reason" not in scan
