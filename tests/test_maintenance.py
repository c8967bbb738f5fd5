from decimal import Decimal

from pyspark.sql import functions as F

from branchlytics.operators.maintenance import (
    delete_matching, get_or_create_keys, insert_if_absent, update_from_aggregate)
from branchlytics.operators.quality import decimal_overflow_rows, null_counts, repeated_key_values
from branchlytics.sources.sinks import append_table, read_table, write_table


def test_get_or_create_keys_continues_ids_and_is_idempotent(spark):
    dim = spark.createDataFrame([(1, "A-1", "x"), (5, "B-2", "y")],
                                "program_id long, code string, note string")
    wanted = spark.createDataFrame([("B-2",), ("C-3",), ("A-0",), ("C-3",)], "code string")
    new_dim, looked_up = get_or_create_keys(dim, wanted, ["code"], "program_id")
    ids = {r.code: r.program_id for r in new_dim.collect()}
    assert ids == {"A-1": 1, "B-2": 5, "A-0": 6, "C-3": 7}
    assert sorted(r.program_id for r in looked_up.collect()) == [5, 6, 7, 7]
    again, _ = get_or_create_keys(new_dim, wanted, ["code"], "program_id")
    assert again.count() == 4


def test_insert_if_absent_keeps_stored_then_first_new(spark):
    target = spark.createDataFrame([(1, "stored")], "k int, v string")
    new = spark.createDataFrame([(1, "new"), (2, "second"), (2, "first")], "k int, v string")
    out = insert_if_absent(target, new, ["k"], [F.col("v").asc()])
    assert {r.k: r.v for r in out.collect()} == {1: "stored", 2: "first"}


def test_update_from_aggregate_nulls_unmatched(spark):
    target = spark.createDataFrame([(1, 9), (2, 9)], "k int, total int")
    source = spark.createDataFrame([(1, 3), (1, 4)], "k int, x int")
    out = update_from_aggregate(target, source, ["k"], "total", F.sum("x"))
    assert {r.k: r.total for r in out.collect()} == {1: 7, 2: None}


def test_delete_matching_and_append_round_trip(spark, tmp_path):
    rows = spark.createDataFrame([(i, i % 3) for i in range(10)], "id int, g int")
    doomed = spark.createDataFrame([(3,), (4,), (4,)], "id int")
    kept = delete_matching(rows, doomed, ["id"])
    path = str(tmp_path / "t")
    write_table(kept, path)
    append_table(spark.createDataFrame([(100, 1)], "id int, g int"), path)
    back = read_table(spark, path)
    assert sorted(r.id for r in back.collect()) == [0, 1, 2, 5, 6, 7, 8, 9, 100]


def test_null_counts_and_keys(spark):
    df = spark.createDataFrame([(1, None), (1, "a"), (None, None)], "k int, v string")
    assert {r.column_name: r.null_rows for r in null_counts(df, ["k", "v"]).collect()} == \
        {"k": 1, "v": 2}
    assert repeated_key_values(df, ["k"]).count() == 1
    assert repeated_key_values(df, ["k", "v"]).count() == 0


def test_decimal_overflow_rows(spark):
    df = spark.createDataFrame([(Decimal("123.45"),), (Decimal("12345.6"),), (Decimal("1.005"),),
                                (None,)], "x decimal(10,3)")
    assert df.agg(decimal_overflow_rows("x", 5, 2).alias("n")).first().n == 2


def test_partitioned_write_spreads_one_month_over_tasks(spark, tmp_path):
    import datetime as dt
    import os
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        rows = [(i, dt.date(2026, 3, 1)) for i in range(20000)] + [(-1, dt.date(2026, 4, 1))]
        df = spark.createDataFrame(rows, "id long, month date")
        path = str(tmp_path / "t")
        write_table(df, path, ["month"], ["id"])
    finally:
        spark.conf.set(key, before)
    march = os.path.join(path, "month=2026-03-01")
    files = [f for f in os.listdir(march) if f.endswith(".parquet")]
    assert len(files) > 1
    back = read_table(spark, path)
    assert back.count() == 20001
    # every file holds one contiguous, sorted range of ids
    ranges = sorted((r[0], r[1]) for r in
                    spark.read.parquet(march).groupBy(F.input_file_name())
                    .agg(F.min("id"), F.max("id")).select("min(id)", "max(id)").collect())
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
