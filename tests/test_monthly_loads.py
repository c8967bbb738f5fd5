"""Loads that continue from stored state, over transactions made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest

from branchlytics.plans import bank
from branchlytics.sources.tables import SCHEMAS


def txn(number, month, account, kind, amount, device=None, other=None, status="BERHASIL"):
    return (number, account, 1, 1, kind, "mobile", device, other, dt.datetime(2026, month, 1 + number % 28), Decimal(amount), status, None, None)


JANUARY = [txn(1, 1, 1, "setor", 100, "b"), txn(2, 1, 1, "transfer", 30, "c", other=2), txn(3, 1, 3, "setor", 7, "c"), txn(4, 1, 3, "setor", 9, status="GAGAL")]
FEBRUARY = [txn(5, 2, 1, "tarik", 20, "a"), txn(6, 2, 2, "setor", 5, "b")]
LATE = [txn(7, 1, 2, "setor", 1, "0")]
MARCH = [txn(8, 3, 1, "setor", 2, "d"), txn(9, 3, 3, "belanja_kartu", 8, "d")]


@pytest.fixture
def loaded(spark, tmp_path):
    """Run a job over each batch of rows in turn, with one output folder."""
    def run(job, *batches, name="out"):
        for number, rows in enumerate(batches):
            folder = f"{tmp_path}/{name}-{number}"
            spark.createDataFrame(rows, SCHEMAS["bank_txns"]).write.parquet(f"{folder}/bank_txns.parquet")
            found = job(spark, folder, f"{tmp_path}/{name}")
        return sorted(map(tuple, found.collect()))
    return run


def test_statements_carry_on_from_the_stored_month(loaded):
    job = bank.account_monthly_statement
    expected = loaded(job, JANUARY + FEBRUARY + MARCH, name="whole")
    assert loaded(job, JANUARY, FEBRUARY, MARCH) == expected
    assert [(r[0], r[2], r[5]) for r in expected if r[1].month == 2] == [(1, 70, 50), (2, 30, 35)]  # opening and closing


def test_late_rows_pass_through_later_balances(loaded):
    job = bank.account_monthly_statement
    expected = loaded(job, JANUARY + FEBRUARY + LATE + MARCH, name="whole")
    assert loaded(job, JANUARY, FEBRUARY, LATE, FEBRUARY, JANUARY + LATE, MARCH) == expected


def test_known_devices_keep_their_keys(loaded, spark, tmp_path):
    job, january, february, march = bank.bank_device_dimension, dt.date(2026, 1, 1), dt.date(2026, 2, 1), dt.date(2026, 3, 1)
    expected = [(1, "b", january), (2, "c", january), (3, "a", february), (4, "d", march)]
    assert loaded(job, JANUARY + FEBRUARY + MARCH, name="whole") == expected
    assert loaded(job, JANUARY, FEBRUARY, FEBRUARY, MARCH, name="by month") == expected
    late = loaded(job, JANUARY, FEBRUARY, LATE, JANUARY + LATE, name="late")
    assert late == [*expected[:3], (4, "0", january)]
    keys = {r.txn_id: r.device_key for r in spark.read.parquet(f"{tmp_path}/late/txn_devices").collect()}
    assert keys == {1: 1, 2: 2, 3: 2, 5: 3, 6: 1, 7: 4}


def test_a_load_that_stopped_part_way_doesnt_count(loaded, monkeypatch):
    monkeypatch.setattr(bank, "finish_load", lambda *_: 1 / 0)
    for job in (bank.account_monthly_statement, bank.bank_device_dimension):
        with pytest.raises(ZeroDivisionError):
            loaded(job, FEBRUARY + JANUARY, name=job.__name__)
    monkeypatch.undo()
    for job in (bank.account_monthly_statement, bank.bank_device_dimension):
        again = lambda name: loaded(lambda spark, folder, out: job(spark, folder, out.removesuffix("+")), JANUARY, name=name)
        assert again(job.__name__ + "+") == loaded(job, JANUARY, name=f"{job.__name__} clean")
