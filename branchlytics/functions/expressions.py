"""Column expressions shared by the jobs: calendar buckets and exact rounding.

Money is decimal throughout.  Spark divides decimals to a fixed number of
places and would then round a second time, which can move a result that lies
just under a half by one cent.  ``round_ratio`` therefore works on whole numbers
and rounds the exact quotient once, half away from zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Trip statuses as the source systems write them.
COMPLETED = "selesai"
CANCELLED = "dibatalkan"
UNDER_WAY = "dalam_perjalanan"
TRIP_STATUSES = (COMPLETED, CANCELLED, UNDER_WAY)

# Bank transaction statuses and the successful one.
TXN_SUCCESS = "BERHASIL"
TXN_STATUSES = ("BERHASIL", "GAGAL", "PENDING")

# Library loan statuses: out, returned, lost.
LOAN_STATUSES = ("dipinjam", "dikembalikan", "hilang")
LOAN_RETURNED = "dikembalikan"

# Fine payment status counted as paid.
PAYMENT_SUCCESS = "berhasil"


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(ts: ColumnOrName) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(col(ts), "month")


def iso_weekday(ts: ColumnOrName) -> Column:
    """ISO weekday: Monday 1 to Sunday 7."""
    return (F.weekday(col(ts)) + 1).cast("int")


def round_ratio(num: ColumnOrName, den: ColumnOrName, scale: int = 2,
                precision: int = 18) -> Column:
    """``round(num / den, scale)`` half away from zero, computed exactly.

    Both inputs must hold whole numbers (counts, or amounts already scaled to
    whole cents).  The quotient is floored with ``pmod`` on decimal(38, 0), so
    no intermediate value is rounded.  NULL when ``den`` is 0 or NULL.
    """
    n = col(num).cast("decimal(38,0)")
    d = col(den).cast("decimal(38,0)")
    a_n, a_d = F.abs(n), F.abs(d)
    x = a_n * F.lit(2 * 10 ** scale) + a_d
    y = a_d * F.lit(2)
    units = ((x - F.pmod(x, y)) / y).cast("decimal(38,0)")
    signed = F.when((n < 0) != (d < 0), -units).otherwise(units)
    step = F.lit(Decimal(1).scaleb(-scale))
    value = (signed * step).cast(f"decimal({precision},{scale})")
    return F.when(d != 0, value)


def pct(part: ColumnOrName, total: ColumnOrName, precision: int = 5) -> Column:
    """``part * 100 / total`` rounded half away from zero to 2 places."""
    return round_ratio(col(part) * F.lit(100), total, 2, precision)


def exact_mean(total: ColumnOrName, count: ColumnOrName, total_scale: int = 2,
               precision: int = 18) -> Column:
    """Exact mean of a decimal sum over a count, rounded to 2 places."""
    factor = F.lit(10 ** total_scale)
    return round_ratio(col(total) * factor, col(count) * factor, 2, precision)


def zero_if_null(c: ColumnOrName) -> Column:
    return F.coalesce(col(c), F.lit(0))


# DuckDB spellings of the same rules, for the SQL that states each report.

def sql_round_ratio(num: str, den: str, scale: int = 2, precision: int = 18) -> str:
    n = f"CAST(({num}) AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT)"
    units = f"((2 * {10 ** scale} * abs({n}) + abs({d})) // (2 * abs({d})))"
    step = "0." + "0" * (scale - 1) + "1"
    return (f"CASE WHEN ({d}) <> 0 THEN CAST(CAST(sign({n}) * sign({d}) * {units} "
            f"AS DECIMAL(38,0)) * {step} AS DECIMAL({precision},{scale})) END")


def sql_pct(part: str, total: str, precision: int = 5) -> str:
    return sql_round_ratio(f"({part}) * 100", total, 2, precision)


def sql_exact_mean(total: str, count: str, precision: int = 18) -> str:
    return sql_round_ratio(f"({total}) * 100", f"({count}) * 100", 2, precision)


def ts_literal(text: str) -> Column:
    """A timestamp_ntz literal, e.g. ``'2026-10-01 00:00:00'`` (no zone)."""
    return F.lit(text).cast("timestamp_ntz")


def shift_months(text: str, months: int) -> str:
    """Move a ``YYYY-MM-DD[ HH:MM:SS]`` text by whole months (day kept, clamped)."""
    date_part, _, time_part = text.partition(" ")
    y, m, d = (int(x) for x in date_part.split("-"))
    index = y * 12 + (m - 1) + months
    y, m = divmod(index, 12)
    m += 1
    days_in_month = [31, 29 if (y % 4 == 0 and (y % 100 != 0 or y % 400 == 0)) else 28,
                     31, 30, 31, 30, 31, 31, 30, 31, 30, 31][m - 1]
    shifted = f"{y:04d}-{m:02d}-{min(d, days_in_month):02d}"
    return f"{shifted} {time_part}" if time_part else shifted


def clamp(c: ColumnOrName, lo, hi) -> Column:
    """Keep a value within ``[lo, hi]``; NULL bounds are ignored, a NULL value stays NULL."""
    value = col(c)
    return F.when(value.isNotNull(), F.least(F.greatest(value, F.lit(lo)), F.lit(hi)))


def document_number(prefix: str, ts: ColumnOrName, seq: ColumnOrName, width: int = 6) -> Column:
    """``<prefix><yyyyMMdd of ts>-<seq zero-padded to width>``, e.g. ORD-20260301-000042.

    NULL when the date or the number is NULL; a number longer than ``width``
    keeps all its digits, so numbers never repeat.
    """
    digits = col(seq).cast("string")
    return F.concat(F.lit(prefix), F.date_format(col(ts), "yyyyMMdd"), F.lit("-"),
                    F.when(F.length(digits) < width, F.lpad(digits, width, "0")).otherwise(digits))


def ntz_micros(ts: ColumnOrName) -> Column:
    """Microseconds since 1970-01-01 00:00 of a timestamp_ntz, whatever the session zone.

    Casting timestamp_ntz to a zoned timestamp (or ``timestamp_diff``) goes
    through the session time zone, where a daylight-saving gap maps two wall
    times to one instant.  Field extraction does not, so the count is built
    from the date and the time-of-day fields.
    """
    c = col(ts)
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long")
    whole = (F.hour(c) * 3600 + F.minute(c) * 60).cast("long")
    seconds = (F.extract(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("long")
    return days * F.lit(86_400_000_000) + whole * F.lit(1_000_000) + seconds


def hour_start(ts: ColumnOrName) -> Column:
    """A timestamp_ntz truncated to the hour, without passing through a time zone."""
    c = col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c),
                                F.lit(0), F.lit(0))
