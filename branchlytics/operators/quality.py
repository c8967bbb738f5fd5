"""Data-quality rules as DataFrames: violations per row and counts per rule.

A relational database rejects a bad row on write.  Parquet accepts anything,
so these operators find the rows that break a declared rule and return them,
leaving the decision to the caller.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def broken(predicate: Column) -> Column:
    """TRUE when a rule is broken; a NULL outcome (a field the rule cannot judge) passes."""
    return F.coalesce(predicate, F.lit(False))


def not_in(col: Column, allowed: Sequence[str]) -> Column:
    """TRUE unless ``col`` is exactly one of ``allowed`` (NULL is not allowed)."""
    return F.coalesce(~col.isin(*allowed), F.lit(True))


def tag_violations(df: DataFrame, rules: Mapping[str, Column], rule_col: str = "rule") -> DataFrame:
    """One row per input row and broken rule, with the rule name in ``rule_col``.

    All rules are judged in one pass; rows breaking none produce nothing.
    """
    names = F.array(*[F.when(broken(pred), F.lit(name)) for name, pred in rules.items()])
    return (df.withColumn(rule_col, F.explode(F.filter(names, lambda x: x.isNotNull()))))


def split_by_rules(df: DataFrame, rules: Mapping[str, Column],
                   rule_col: str = "rule") -> tuple[DataFrame, DataFrame]:
    """(rows breaking no rule, one row per broken rule with its name)."""
    any_broken = F.lit(False)
    for pred in rules.values():
        any_broken = any_broken | broken(pred)
    return df.where(~any_broken), tag_violations(df, rules, rule_col)


def counts_per_rule(spark: SparkSession, violations: DataFrame, rule_names: Sequence[str],
                    rule_col: str = "rule", count_col: str = "violating_rows") -> DataFrame:
    """Violations per rule, with 0 for rules nobody broke, in the given rule order."""
    order = spark.createDataFrame([(n, i) for i, n in enumerate(rule_names)],
                                  T.StructType([T.StructField(rule_col, T.StringType()),
                                                T.StructField("_order", T.IntegerType())]))
    counts = violations.groupBy(rule_col).agg(F.count(F.lit(1)).alias(count_col))
    return (F.broadcast(order).join(counts, rule_col, "left")
            .select(rule_col, F.coalesce(F.col(count_col), F.lit(0)).cast("bigint")
                    .alias(count_col), "_order")
            .orderBy("_order").drop("_order"))


def missing_flag(df: DataFrame, lookup: DataFrame, df_col: str, lookup_col: str,
                 flag: str, row_key: str) -> DataFrame:
    """Add boolean ``flag``: is ``df_col`` absent from ``lookup_col``?  NULL keys give NULL.

    Only the distinct referenced ids meet the lookup (an anti join), which
    yields the unknown ids.  These meet just two columns of ``df``, its
    ``row_key`` and the reference, without nulls.  Whole rows are then joined on
    both columns, so neither a null nor a busy id gathers them in one task.
    """
    ids = df.select(F.col(df_col).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    known = lookup.select(F.col(lookup_col).alias("_k")).where(F.col("_k").isNotNull())
    unknown = ids.join(known, "_k", "left_anti")
    rows = df.select(F.col(row_key).alias("_row"), F.col(df_col).alias("_k")).where(F.col("_k").isNotNull())
    unknown = rows.join(unknown, "_k", "left_semi").distinct().withColumn("_unknown", F.lit(True))
    out = (df.join(unknown, (F.col(row_key) == F.col("_row")) & (F.col(df_col) == F.col("_k")), "left")
           .drop("_k", "_row"))
    return (out.withColumn(flag, F.when(F.col(df_col).isNotNull(),
                                        F.coalesce(F.col("_unknown"), F.lit(False))))
            .drop("_unknown"))


def orphan_rows(child: DataFrame, child_col: str, parent: DataFrame,
                parent_col: str) -> DataFrame:
    """Child rows whose non-null reference matches no parent row (NULL passes)."""
    parents = parent.select(F.col(parent_col).alias(child_col)).where(
        F.col(child_col).isNotNull()).distinct()
    return (child.where(F.col(child_col).isNotNull())
            .join(parents, child_col, "left_anti"))


def orphan_count(child: DataFrame, child_col: str, parent: DataFrame,
                 parent_col: str) -> DataFrame:
    """One row, ``orphan_rows``: child rows whose non-null reference has no parent.

    Child rows are first counted per referenced id (combined map-side), so the
    anti join meets distinct ids rather than every child row.
    """
    per_id = (child.select(child_col).where(F.col(child_col).isNotNull())
              .groupBy(child_col).agg(F.count(F.lit(1)).alias("_rows")))
    parents = parent.select(F.col(parent_col).alias(child_col)).where(
        F.col(child_col).isNotNull()).distinct()
    return (per_id.join(parents, child_col, "left_anti")
            .agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("orphan_rows")))


def repeated_key_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Key values held by more than one row; rows with a NULL key part never collide."""
    keyed = df.select(*cols)
    for c in cols:
        keyed = keyed.where(F.col(c).isNotNull())
    return keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")


def text_length_summary(df: DataFrame, col: str, limit: int) -> DataFrame:
    """One row: values longer than ``limit`` code points, and the longest length."""
    n = F.char_length(F.col(col))
    return df.agg(F.count_if(n > limit).alias("too_long_rows"),
                  F.max(n).cast("int").alias("max_length"))


def null_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per required column with the number of NULLs, from a single pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                           F.col(c).alias("null_rows")) for c in cols]))
    return counts.select(stacked.alias("_s")).select("_s.column_name", "_s.null_rows")


def decimal_overflow_rows(col: str, precision: int, scale: int) -> Column:
    """Aggregate column: values that do not fit decimal(precision, scale) exactly.

    A value fails when it is too large for the precision or would lose digits
    at the scale; NULL passes.
    """
    value = F.col(col)
    narrowed = value.try_cast(f"decimal({precision},{scale})")
    return F.count_if(value.isNotNull() & ~F.coalesce(narrowed == value, F.lit(False)))
