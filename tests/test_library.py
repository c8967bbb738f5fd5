import pytest

from branchlytics.plans import library as L
from compare import assert_same
from test_rides import schema_of

CASES = [
    (L.top_books, L.TOP_BOOKS_SQL,
     "book_id bigint, title string, total_borrowings bigint, borrowing_rank int"),
    (L.most_active_branch, L.MOST_ACTIVE_BRANCH_SQL,
     "branch_id int, total_members bigint, active_members bigint, "
     "active_percentage decimal(5,2)"),
    (L.top_fine_book, L.TOP_FINE_BOOK_SQL,
     "book_id bigint, title string, total_fine_revenue decimal(22,2)"),
    (L.top_book_small_branches, L.TOP_BOOK_SMALL_BRANCHES_SQL,
     "book_id bigint, title string, total_borrowings decimal(38,0)"),
    (L.loan_due_status, L.LOAN_DUE_STATUS_SQL,
     "loan_id bigint, due_at timestamp_ntz, returned_at timestamp_ntz, is_late boolean"),
    (L.late_fees, L.LATE_FEES_SQL,
     "loan_id bigint, member_id bigint, days_late int, fee decimal(12,2), fee_due_date date"),
    (L.branch_month_loans, L.BRANCH_MONTH_LOANS_SQL,
     "branch_id int, month date, loan_count bigint"),
    (L.branch_loan_growth, L.BRANCH_LOAN_GROWTH_SQL,
     "branch_id int, month date, loan_count bigint, prev_count bigint, "
     "growth_pct decimal(18,2)"),
    (L.branch_loan_moving_average, L.BRANCH_LOAN_MOVING_AVERAGE_SQL,
     "branch_id int, month date, loan_count bigint, moving_avg decimal(18,2)"),
    (L.branch_month_report, L.BRANCH_MONTH_REPORT_SQL,
     "branch_id int, month date, loan_count bigint, borrowers bigint, late_returns bigint, "
     "fines_paid decimal(22,2)"),
    (L.member_cohort_retention, L.MEMBER_COHORT_RETENTION_SQL,
     "cohort_month date, cohort_size bigint, retained_m1 bigint, retained_m2 bigint, "
     "retained_m3 bigint, retention_m1_pct decimal(5,2), retention_m2_pct decimal(5,2), "
     "retention_m3_pct decimal(5,2)"),
    (L.books_never_borrowed_by_top_members, L.BOOKS_NEVER_BORROWED_BY_TOP_MEMBERS_SQL,
     "book_id bigint, title string, fine_revenue decimal(22,2), fine_rank int"),
    (L.books_only_outside_top_branches, L.BOOKS_ONLY_OUTSIDE_TOP_BRANCHES_SQL,
     "book_id bigint, title string, total_borrowings bigint, borrowing_rank int"),
    (L.branch_distinct_borrower_ranking, L.BRANCH_DISTINCT_BORROWER_RANKING_SQL,
     "branch_id int, distinct_members bigint, borrower_rank int"),
    (L.book_pairs_borrowed_together, L.BOOK_PAIRS_BORROWED_TOGETHER_SQL,
     "book_a bigint, book_b bigint, pair_count bigint, support double, "
     "confidence_a_to_b double, confidence_b_to_a double, lift double"),
    (L.copy_condition_share, L.COPY_CONDITION_SHARE_SQL,
     "branch_id int, total_copies bigint, unusable_copies bigint, unusable_pct decimal(5,2)"),
]

IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("fn,sql,schema", CASES, ids=IDS)
def test_library_report_matches_sql(spark, sf_small, fn, sql, schema):
    df = fn(spark, sf_small)
    assert schema_of(df) == schema
    assert_same(df, sql, sf_small)


@pytest.mark.parametrize("fn,sql,schema", CASES, ids=IDS)
def test_library_report_on_odd_rows(spark, odd_dir, fn, sql, schema):
    assert_same(fn(spark, odd_dir), sql, odd_dir)


def test_spine_has_every_branch_month(spark, sf_small):
    df = L.branch_month_loans(spark, sf_small)
    branches = df.select("branch_id").distinct().count()
    months = df.select("month").distinct().count()
    assert df.count() == branches * months
    # the two highest-numbered branches each have a month with no loan
    assert df.where("loan_count = 0").count() >= 2
