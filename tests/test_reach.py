"""Money trails over transfers made up for the test."""

import datetime as dt
from decimal import Decimal

from branchlytics.plans import bank
from branchlytics.sources.tables import SCHEMAS


def txn(number, hour, account, other=None, alert=None, kind="transfer", status="BERHASIL"):
    at = dt.datetime(2026, 1, 1) + dt.timedelta(hours=hour)
    return (number, account, 1, 1, kind, "mobile", None, other, at, Decimal(5), status, alert, None)


def test_trails_follow_time(spark, tmp_path):
    rows = [txn(1, 5, 1, 90, alert="TINGGI", status="GAGAL"),  # an alert, but no money moved
            txn(2, 5, 1, 91), txn(3, 4, 1, 92),  # at or before the alert
            txn(5, 6, 1, 2), txn(4, 6, 1, 2), txn(6, 7, 2, 3), txn(7, 7, 3, 93),  # 3 is reached at 7, not before
            txn(8, 9, 3, 4), txn(9, 10, 4, 2), txn(10, 8, 1, 5, alert="RENDAH"), txn(11, 8, 5, alert="TINGGI", kind="setor"),
            txn(12, 20, 4, 6), txn(13, 12, 6, 94)]
    rows += [txn(100 + i, 30 + i, 6 if i == 0 else 1000 + i, 1001 + i) for i in range(9)]  # a long chain
    spark.createDataFrame(rows, SCHEMAS["bank_txns"]).write.parquet(f"{tmp_path}/bank_txns.parquet")
    got = {r.account_id: (r.reached_at.hour + 24 * (r.reached_at.day - 1), r.via_txn_id, r.steps)
           for r in bank.fraud_money_trail(spark, str(tmp_path)).collect()}
    chain = {1001 + i: (30 + i, 100 + i, 5 + i) for i in range(9)}
    assert got == {1: (5, None, 0), 2: (6, 4, 1), 3: (7, 6, 2), 4: (9, 8, 3), 5: (8, None, 0), 6: (20, 12, 4)} | chain


def test_without_alerts(spark, tmp_path):
    spark.createDataFrame([txn(1, 1, 1, 2)], SCHEMAS["bank_txns"]).write.parquet(f"{tmp_path}/bank_txns.parquet")
    assert bank.fraud_money_trail(spark, str(tmp_path)).count() == 0
