from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from branchlytics.functions.expressions import iso_weekday, round_ratio, shift_months

INTS = st.integers(min_value=-10**15, max_value=10**15)
DENS = st.integers(min_value=-10**9, max_value=10**9)


def expected(num: int, den: int, scale: int = 2):
    if den == 0:
        return None
    q = Decimal(num) / Decimal(den)
    # ROUND_HALF_UP in decimal rounds halves away from zero, for both signs
    return (Decimal(abs(num)) / Decimal(abs(den))).quantize(
        Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP).copy_sign(q) if q else Decimal("0.00")


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(INTS, DENS), min_size=1, max_size=40))
def test_round_ratio_is_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.r for r in df.select(round_ratio("n", "d", 2, 38).alias("r")).collect()]
    want = [expected(n, d) for n, d in pairs]
    assert [None if g is None else Decimal(g) for g in got] == want


def test_round_ratio_near_half(spark):
    # quotients a hair below and exactly at .xx5 are where rounding twice goes wrong
    cases = [(1234499999, 10**8), (1234500000, 10**8), (-1234500000, 10**8),
             (2, 3), (-2, 3), (1, 0), (0, 7), (4999999, 2 * 10**8)]
    df = spark.createDataFrame(cases, "n long, d long")
    got = [r.r for r in df.select(round_ratio("n", "d", 2, 38).alias("r")).collect()]
    assert got == [expected(n, d) for n, d in cases]


def test_iso_weekday_monday_is_one(spark):
    df = spark.createDataFrame([("2026-03-02 10:00:00",), ("2026-03-08 23:59:59",)], "t string")
    got = [r.w for r in df.select(iso_weekday(F.col("t").cast("timestamp_ntz")).alias("w")).collect()]
    assert got == [1, 7]


def test_shift_months_clamps_day():
    assert shift_months("2026-03-31 00:00:00", -1) == "2026-02-28 00:00:00"
    assert shift_months("2024-03-31", -1) == "2024-02-29"
    assert shift_months("2026-10-01 00:00:00", -12) == "2025-10-01 00:00:00"


def test_ntz_helpers_ignore_the_session_zone(spark):
    from branchlytics.functions.expressions import hour_start, ntz_micros
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on this date does not exist in New York; as a wall time it still does
        df = spark.sql("SELECT timestamp_ntz'2026-03-08 02:30:00.123456' AS t, "
                       "timestamp_ntz'2026-03-08 03:30:00' AS u")
        r = df.select(ntz_micros("t").alias("a"), ntz_micros("u").alias("b"),
                      hour_start("t").alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert r.b - r.a == 3_600_000_000 - 123_456
    assert r.a == (20520 * 86_400 + 2 * 3600 + 30 * 60) * 1_000_000 + 123_456
    assert str(r.h) == "2026-03-08 02:00:00"
