"""Gap-filled monthly series: spine, period growth and trailing means."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchlytics.functions.expressions import round_ratio


def month_bounds(df: DataFrame, month_col: str) -> DataFrame:
    """One row with the first and last month present in ``month_col``."""
    return df.agg(F.min(month_col).alias("_first_month"), F.max(month_col).alias("_last_month"))


def month_spine(entities: DataFrame, entity_col: str, bounds: DataFrame) -> DataFrame:
    """Every entity times every month between the bounds, as (entity, month).

    ``bounds`` is the single row made by :func:`month_bounds`.  Joining a
    one-row table adds the two bounds to each entity and ``explode`` unrolls
    the months, so the work is linear in the size of the spine itself.
    """
    ents = entities.select(entity_col).where(F.col(entity_col).isNotNull()).distinct()
    months = F.sequence(F.col("_first_month"), F.col("_last_month"), F.expr("INTERVAL 1 MONTH"))
    return (ents.join(F.broadcast(bounds), how="inner")
            .where(F.col("_first_month").isNotNull())
            .select(entity_col, F.explode(months).alias("month")))


def fill_spine(spine: DataFrame, facts: DataFrame, keys: list[str],
               zero_cols: dict[str, str]) -> DataFrame:
    """Left-join aggregated facts onto the spine; absent measures become 0.

    ``zero_cols`` maps each measure to the type it keeps once filled.
    """
    out = spine.join(facts, keys, "left")
    for name, dtype in zero_cols.items():
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast(dtype))
    return out


def with_growth(df: DataFrame, entity_col: str, period_col: str, value_col: str,
                prev_col: str = "prev_value", growth_col: str = "growth_pct") -> DataFrame:
    """Add the previous period's value and the exact growth percentage.

    growth = (value - prev) * 100 / prev, half away from zero to 2 places; NULL
    when there is no previous period or it is 0.  Each entity's series is one
    window partition, so the work spreads over entities.
    """
    w = Window.partitionBy(entity_col).orderBy(period_col)
    out = df.withColumn(prev_col, F.lag(value_col).over(w))
    cur, prev = F.col(value_col), F.col(prev_col)
    return out.withColumn(growth_col, round_ratio((cur - prev) * F.lit(100), prev, 2, 18))


def with_growth_scaled(df: DataFrame, entity_col: str, period_col: str, value_col: str,
                       scale: int, prev_col: str = "prev_value",
                       growth_col: str = "growth_pct") -> DataFrame:
    """:func:`with_growth` for a decimal measure with ``scale`` places."""
    w = Window.partitionBy(entity_col).orderBy(period_col)
    out = df.withColumn(prev_col, F.lag(value_col).over(w))
    factor = F.lit(10 ** scale)
    cur, prev = F.col(value_col) * factor, F.col(prev_col) * factor
    return out.withColumn(growth_col, round_ratio((cur - prev) * F.lit(100), prev, 2, 18))


def with_trailing_mean(df: DataFrame, entity_col: str, period_col: str, value_col: str,
                       periods: int = 3, mean_col: str = "moving_avg") -> DataFrame:
    """Exact mean of this and the ``periods - 1`` previous rows of the entity."""
    w = (Window.partitionBy(entity_col).orderBy(period_col)
         .rowsBetween(1 - periods, Window.currentRow))
    total, n = F.sum(value_col).over(w), F.count(value_col).over(w)
    return df.withColumn(mean_col, round_ratio(total, n, 2, 18))


def flag_spikes(df: DataFrame, entity_col: str, month_col: str, value_col: str,
                factor: float = 1.5, months: int = 3, mean_col: str = "prev_mean") -> DataFrame:
    """Rows whose value exceeds ``factor`` times the mean of the previous calendar months.

    The window is a range frame over a month index, so missing months count as
    missing rather than shifting the frame; the mean is defined only when all
    ``months`` previous months have a value.  Each entity is one partition.
    """
    idx = F.year(month_col) * 12 + F.month(month_col)
    w = Window.partitionBy(entity_col).orderBy("_idx").rangeBetween(-months, -1)
    return (df.withColumn("_idx", idx)
            .withColumn(mean_col, F.when(F.count(value_col).over(w) == months,
                                         F.avg(value_col).over(w)))
            .where(F.col(value_col) > F.lit(factor) * F.col(mean_col))
            .drop("_idx"))
