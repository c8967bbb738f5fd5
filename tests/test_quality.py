import pytest

from branchlytics.plans import quality as Q
from compare import assert_same
from test_rides import schema_of

CASES = [
    (Q.trip_quality_report, Q.TRIP_QUALITY_REPORT_SQL, "rule string, violating_rows bigint"),
    (Q.library_reference_check, Q.LIBRARY_REFERENCE_CHECK_SQL,
     "relation string, orphan_rows bigint"),
    (Q.key_uniqueness_check, Q.KEY_UNIQUENESS_CHECK_SQL,
     "key_name string, repeated_values bigint"),
    (Q.loan_rule_check, Q.LOAN_RULE_CHECK_SQL, "loan_id bigint, rule string"),
    (Q.text_length_check, Q.TEXT_LENGTH_CHECK_SQL,
     "column_name string, too_long_rows bigint, max_length int"),
    (Q.table_row_counts, Q.TABLE_ROW_COUNTS_SQL, "table_name string, row_count bigint"),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("fn,sql,schema", CASES, ids=IDS)
def test_quality_matches_sql(spark, sf_small, fn, sql, schema):
    df = fn(spark, sf_small)
    assert schema_of(df) == schema
    assert_same(df, sql, sf_small)


@pytest.mark.parametrize("fn,sql,schema", CASES, ids=IDS)
def test_quality_on_odd_rows(spark, odd_dir, fn, sql, schema):
    assert_same(fn(spark, odd_dir), sql, odd_dir)


def test_trip_report_finds_planted_problems(spark, sf_small):
    counts = {r.rule: r.violating_rows for r in Q.trip_quality_report(spark, sf_small).collect()}
    assert len(counts) == 10
    # the feed promises exact repeats, null distances and unknown promos
    assert counts["repeated_row"] > 0
    assert counts["missing_distance"] > 0
