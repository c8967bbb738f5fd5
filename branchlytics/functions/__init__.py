"""Column expressions: calendar buckets, exact rates and text cleaning."""

from branchlytics.functions.expressions import (
    CANCELLED, COMPLETED, UNDER_WAY, exact_mean, iso_weekday, month_start, pct,
    round_ratio, zero_if_null)

__all__ = ["CANCELLED", "COMPLETED", "UNDER_WAY", "exact_mean", "iso_weekday",
           "month_start", "pct", "round_ratio", "zero_if_null"]
