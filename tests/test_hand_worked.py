"""Reports over a tiny business made up for the test, with results worked out by hand."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from branchlytics.plans import library, ride_analytics
from branchlytics.sources.tables import SCHEMAS


def at(month, day):
    return dt.datetime(2026, month, day, 9)


@pytest.fixture(scope="module")
def business(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("business"))
    day = dt.date(2025, 1, 1)
    trip = lambda number, when, fare, status, updated: (
        number, 1, 1, None, 1, 1, when, when, Decimal(1), Decimal(fare), Decimal(0), Decimal(fare), status, None, updated, updated)
    tables = {
        "books": [(i, t, "x", 2000, "c", "id", True) for i, t in enumerate("ABCD", 1)],
        # book A has a copy in branches 1 and 2, B in 1, C in 2, D in 3
        "copies": [(c, "x", c // 10, b, "s", day, "tersedia") for c, b in ((11, 1), (12, 2), (21, 1), (31, 2), (41, 3))],
        "members": [(i, "m", 1, "n", None, dt.date(2026, m, 5), True) for i, m in ((1, 1), (2, 1), (3, 2))],
        "loans": [(n, when, copy, member, 1, None, "dipinjam") for n, when, copy, member in (
            (1, at(2, 3), 11, 1), (2, at(3, 4), 21, 1), (3, at(3, 5), 11, 1), (4, at(2, 10), 31, 2), (5, at(4, 1), 12, 2), (6, at(3, 15), 41, 3))],
        "fine_payments": [(n, n, 1, Decimal(amount), at(5, 1), "tunai", status) for n, amount, status in (
            (1, 100, "berhasil"), (2, 5, "berhasil"), (4, 30, "berhasil"), (5, 40, "tertunda"), (6, 30, "berhasil"))],
        "trips": [trip(1, at(3, 1), 10, "dalam_perjalanan", at(3, 1)), trip(1, at(3, 1), 12, "selesai", at(3, 2)),
                  trip(2, at(3, 9), 50, "dibatalkan", at(3, 9))],
        "driver_incentives": [(1, 1, "referral", Decimal(5), at(4, 2)), (2, 1, "referral", Decimal(-2), at(3, 7))],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_top_fine_book_leaves_out_the_top_members_loans(spark, business):
    # member 1 borrows most; the rest paid 30 on C, 40 on A (status doesn't matter) and 30 on D
    assert rows(library.top_fine_book(spark, business, k=1)) == [(1, "A", 40)]


def test_books_never_borrowed_by_the_top_member(spark, business):
    # member 1 had A and B; C and D tie
    got = rows(library.books_never_borrowed_by_top_members(spark, business, members=1))
    assert sorted(got) == [(3, "C", 30, 1), (4, "D", 30, 1)]


def test_top_book_outside_the_branch_with_the_highest_sum(spark, business):
    # loan ids add up to 6, 9 and 6 by branch; outside branch 2, A has 1 + 3, B 2 and D 6
    assert rows(library.top_book_small_branches(spark, business, k=1)) == [(4, "D", 6)]


def test_books_without_a_copy_in_the_busiest_branch(spark, business):
    # branch 1 has 3 loans; C and D have no copy there and one loan each
    assert sorted(rows(library.books_only_outside_top_branches(spark, business, branches=1))) == [(3, "C", 1, 1), (4, "D", 1, 1)]


def test_member_cohorts(spark, business):
    # January: both borrow in February, member 1 in March, member 2 in April
    assert sorted(rows(library.member_cohort_retention(spark, business))) == [
        (dt.date(2026, 1, 1), 2, 2, 1, 1, 100, 50, 50), (dt.date(2026, 2, 1), 1, 1, 0, 0, 100, 0, 0)]


def test_branch_months_are_filled(spark, business):
    got = {(r.branch_id, r.month.month): r.loan_count for r in library.branch_month_loans(spark, business).collect()}
    assert got == {(1, 2): 1, (1, 3): 2, (1, 4): 0, (2, 2): 1, (2, 3): 0, (2, 4): 1, (3, 2): 0, (3, 3): 1, (3, 4): 0}


def test_driver_earnings(spark, business):
    # the final version of trip 1 counts; a reversal lowers March
    assert sorted(rows(ride_analytics.driver_monthly_earnings(spark, business))) == [
        (1, dt.date(2026, 3, 1), 1, 12, -2, 10), (1, dt.date(2026, 4, 1), 0, 0, 5, 5)]
