"""Current state of a change feed: the latest version of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str,
                   tie_breaks: Sequence[str] = (),
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Keep, per key, the row with the greatest ``version_col``.

    Exact repeats collapse to one row because only one row per key survives.
    One hash shuffle on the key plus a sort inside each partition; a key holds
    only its own versions, so no partition grows with a busy customer.
    ``columns`` narrows the rows before the shuffle so the scan reads only what
    the caller needs.
    """
    keys = list(keys)
    if columns is not None:
        needed = list(dict.fromkeys([*keys, version_col, *tie_breaks, *columns]))
        df = df.select(*needed)
    order = [F.col(version_col).desc()] + [F.col(c).desc() for c in tie_breaks]
    w = Window.partitionBy(*keys).orderBy(*order)
    out = df.withColumn("_version_rank", F.row_number().over(w))
    out = out.where(F.col("_version_rank") == 1).drop("_version_rank")
    if columns is not None:
        out = out.select(*dict.fromkeys(columns))
    return out


TRIP_COLUMNS = (
    "trip_id", "rider_id", "driver_id", "promo_id", "pickup_zone_id",
    "dropoff_zone_id", "ordered_at", "picked_up_at", "distance_km", "fare_normal",
    "discount", "fare_final", "status", "cancel_reason", "updated_at", "ingested_at")


def current_trips(trips: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current trips: per trip_id the version with the latest ``updated_at``.

    Versions with the same trip_id and updated_at are copies of one another,
    so which copy survives does not matter; ``ingested_at`` only makes the pick
    repeatable.
    """
    return latest_per_key(trips, ["trip_id"], "updated_at", ["ingested_at"],
                          columns=columns)
