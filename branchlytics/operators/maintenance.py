"""Set-based table maintenance: update, delete and insert-if-absent.

Parquet files are immutable, so each operator returns the new version of the
table as a DataFrame; the caller writes it to a new location.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchlytics.operators.sequence import dense_sequence


def update_from_aggregate(target: DataFrame, source: DataFrame, keys: Sequence[str],
                          value_col: str, agg: Column) -> DataFrame:
    """Set ``value_col`` on each target row from an aggregate of matching source rows.

    The source is aggregated per key first, so the join is one-to-one; rows with
    no match get NULL, as a correlated ``UPDATE ... SET c = (SELECT ...)`` does.
    """
    values = source.groupBy(*keys).agg(agg.alias(value_col))
    base = target.drop(value_col) if value_col in target.columns else target
    return base.join(values, list(keys), "left")


def delete_matching(target: DataFrame, doomed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``target`` whose key is not among ``doomed`` (``DELETE ... USING``)."""
    return target.join(doomed.select(*keys).distinct(), list(keys), "left_anti")


def insert_if_absent(target: DataFrame, new_rows: DataFrame, keys: Sequence[str],
                     order: Sequence[Column | str] = ()) -> DataFrame:
    """``INSERT ... ON CONFLICT (keys) DO NOTHING``.

    Stored rows always win; among new rows with the same key the first in
    ``order`` wins.  Running it again with the same input adds nothing.
    """
    keys = list(keys)
    fresh = new_rows.join(target.select(*keys), keys, "left_anti")
    if order:
        w = Window.partitionBy(*keys).orderBy(*order)
        fresh = (fresh.withColumn("_pick", F.row_number().over(w))
                 .where(F.col("_pick") == 1).drop("_pick"))
    else:
        fresh = fresh.dropDuplicates(keys)
    return target.unionByName(fresh.select(*target.columns))


def assign_ids(new_rows: DataFrame, order: Sequence[Column | str], id_col: str,
               start: int) -> DataFrame:
    """Give new rows ids ``start, start + 1, ...`` in ``order`` (gap-free, repeatable)."""
    return dense_sequence(new_rows, order, id_col, start=start)


def new_keys(dimension: DataFrame, candidates: DataFrame, natural_keys: Sequence[str], id_col: str,
             order: Sequence[Column | str] = ()) -> DataFrame:
    """Candidates that the dimension lacks, with ids that continue after its largest one.

    Candidates hold each natural key once; ids follow ``order`` (default: the keys).
    """
    keys = list(natural_keys)
    missing = candidates.join(dimension.select(*keys), keys, "left_anti")
    top = dimension.agg(F.max(id_col)).first()[0]
    return assign_ids(missing, order or keys, id_col, (top or 0) + 1)


def get_or_create_keys(dimension: DataFrame, wanted: DataFrame, natural_keys: Sequence[str],
                       id_col: str) -> tuple[DataFrame, DataFrame]:
    """Look up the id of each wanted natural key, creating ids for missing keys.

    Returns ``(new dimension, wanted rows with id_col)``.  New keys get ids that
    continue after the largest existing id, in natural-key order; keys already
    present keep theirs, so a rerun creates nothing.
    """
    keys = list(natural_keys)
    created = new_keys(dimension, wanted.select(*keys).distinct(), keys, id_col)
    extra = [c for c in dimension.columns if c not in keys and c != id_col]
    for c in extra:
        created = created.withColumn(c, F.lit(None).cast(dimension.schema[c].dataType))
    new_dimension = dimension.unionByName(created.select(*dimension.columns))
    return new_dimension, wanted.join(new_dimension.select(*keys, id_col), keys, "left")
