"""Grades, material, loan and lookup jobs over rows made up for the test, with results worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from branchlytics.plans import bank, library, university
from branchlytics.sources.tables import SCHEMAS


def at(day, hour=9):
    return dt.datetime(2026, 3, day, hour)


@pytest.fixture
def store(spark, tmp_path):
    def write(**tables):
        for name, rows in tables.items():
            spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write


def found(df):
    return sorted(map(tuple, df.collect()))


def test_transcript_counts_the_best_attempt_once(spark, store):
    score = lambda n, semester, course, credits, value: (n, 1, 2025, semester, course, credits, None, None, None if value is None else D(value))
    folder = store(course_scores=[
        score(1, 1, 10, 3, 45), score(2, 1, 11, 2, 80), score(3, 1, 12, 4, None),
        score(4, 2, 10, 3, 72), score(5, 2, 11, 2, 60),  # 10 is passed now; 11 was better before
        score(6, 3, 10, 5, 72), score(7, 3, 10, 3, 85)])  # twice in one semester
    assert found(university.student_transcript(spark, folder)) == [
        (1, 1, 5, D("1.40"), 5, D("1.40")), (1, 2, 5, D("2.30"), 5, D("2.90")), (1, 3, 3, D("4.00"), 5, D("3.80"))]


def test_payments_settle_the_oldest_instalments(spark, store, tmp_path):
    pay = lambda n, day, amount, status="BERHASIL": (n, at(day), D(amount), status)
    loan = lambda n, tenor, payments: (n, 1, D(300), tenor, D("0.1"), dt.date(2026, 1, 31), "AKTIF", payments)
    folder = store(bank_loans=[  # three instalments of 130
        loan(1, 3, [pay(2, 5, 200), pay(1, 1, 100), pay(1, 2, 40), pay(9, 3, 999, "GAGAL"), pay(3, 9, 90), pay(4, 1, -30)]),
        loan(2, 3, [pay(5, 1, 500)]), loan(3, 0, [pay(6, 1, 50)]), loan(4, 3, [pay(7, 1, 10), pay(8, 2, -10)]), loan(5, 3, [])])
    got = bank.loan_payment_allocation(spark, folder, f"{tmp_path}/out")
    february, march, april = dt.date(2026, 2, 28), dt.date(2026, 3, 31), dt.date(2026, 4, 30)
    assert found(got) == [
        (1, 1, 1, february, at(1), 130), (1, 2, 1, march, at(1), 10), (1, 2, 2, march, at(5), 120), (1, 3, 2, april, at(5), 80),
        (1, 3, 3, april, at(9), 50), (2, 1, 5, february, at(1), 130), (2, 2, 5, march, at(1), 130), (2, 3, 5, april, at(1), 130)]
    left = spark.read.parquet(f"{tmp_path}/out/money_left_over")
    assert sorted((r.loan_id, r.payment_id, r.amount) for r in left.collect()) == [(1, 3, 10), (2, 5, 110), (3, 6, 50)]


def test_new_months_join_the_stored_borrowers(spark, tmp_path):
    rows = [(1, dt.datetime(2026, month, day), member) for month, day, member in (
        (1, 1, 5), (1, 2, 5), (1, 3, 40_000), (2, 1, 5), (4, 1, 6), (4, 2, 40_000), (4, 3, 7))]
    for months in ((1, 2), (4,), (4,)):  # the last one is stored again
        part = spark.createDataFrame([r for r in rows if r[1].month in months], "branch_id int, loan_at timestamp_ntz, member_id long")
        library.store_month_borrowers(part, f"{tmp_path}/months")
    stored = spark.read.schema(library.MONTH_BORROWERS).parquet(f"{tmp_path}/months")
    got = {(r.first_month.month, r.last_month.month): r.borrowers for r in library.period_borrowers(stored).collect()}
    assert got == {(1, 1): 2, (1, 2): 2, (1, 4): 4, (2, 2): 1, (2, 4): 4, (4, 4): 3}


def rows_read(df):
    """Rows that the scan had to decode."""
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan()
    df.collect()
    return plan.collectLeaves().apply(0).metrics().apply("numOutputRows").value()


def test_lookups_read_a_small_share(spark, sf_small, tmp_path):
    loans = library.loan_lookup_table(spark, sf_small, str(tmp_path))
    total, one = loans.count(), loans.where("loan_id % 1000 = 3").first()
    for lookup, same in (({"day": str(one.loan_at.date())}, F.to_date("loan_at") == F.lit(one.loan_at.date())),
                         ({"member_id": one.member_id}, F.col("member_id") == one.member_id), ({"copy_id": one.copy_id}, F.col("copy_id") == one.copy_id)):
        got = library.find_loans(spark, f"{tmp_path}/loans", **lookup)
        assert sorted(map(str, got.collect())) == sorted(map(str, loans.where(same).collect()))
        assert 0 < rows_read(got) <= 0.3 * total
