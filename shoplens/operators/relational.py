"""General table operators used by the jobs and offered to callers.

Each is a composition of built-in DataFrame operations with semantics that a
single built-in call does not give (optional filters, duplicate-keeping set
difference, two-phase sums for skewed keys, upserts into snapshot tables).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import col_of
from shoplens.sources.results import write_run


def optional_between(c, lo, hi) -> Column:
    """Inclusive range test that passes every row when either bound is absent (None)."""
    if lo is None or hi is None:
        return F.lit(True)
    return F.coalesce(col_of(c).between(lo, hi), F.lit(False))


def optional_any_in(c, values, array: bool = False) -> Column:
    """Membership test that passes every row when ``values`` is None.

    For an array column (``array=True``) any element may match.  Matching is
    exact: case and spaces count, and a null value fails.
    """
    if values is None:
        return F.lit(True)
    if array:
        vals = F.array(*[F.lit(v) for v in values])
        return F.coalesce(F.arrays_overlap(col_of(c), vals), F.lit(False))
    return F.coalesce(col_of(c).isin(list(values)), F.lit(False))


def optional_equal(c, value) -> Column:
    """Equality that passes every row when value is None."""
    if value is None:
        return F.lit(True)
    return F.coalesce(col_of(c) == F.lit(value), F.lit(False))


def flat_map_values(df: DataFrame, key: str, value: str) -> DataFrame:
    """(k, v) -> (k, 1) ... (k, v); nothing when v < 1."""
    seq = F.when(F.col(value) >= 1, F.sequence(F.lit(1).cast("bigint"), F.col(value).cast("bigint")))
    return df.select(key, F.explode(seq).alias(value))


def clean_lines(df: DataFrame, col: str = "line", squeeze: bool = False) -> DataFrame:
    """Drop blank lines and '#' comment lines; optionally collapse runs of whitespace."""
    out = df.where(~F.col(col).rlike(r"^\s*$") & ~F.ltrim(F.col(col)).startswith("#"))
    if squeeze:
        out = out.withColumn(col, F.trim(F.regexp_replace(col, r"\s+", " ")))
    return out


def validate_rows(df: DataFrame, rules: list[tuple[str, Column]],
                  first_only: bool = False) -> DataFrame:
    """Add ``errors``: the names of failed rules in order (or only the first failure).

    A rule is (name, condition that holds for a valid row); a null condition fails.
    """
    failed = [F.when(~F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]
    if first_only:
        return df.withColumn("error", F.coalesce(*failed))
    return df.withColumn("errors", F.array_compact(F.array(*failed)))


def set_subtract(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` with no equal row in ``b`` (nulls equal), duplicates of ``a`` kept."""
    other = b.select(*(F.col(c).alias(f"_other_{c}") for c in a.columns))
    cond = reduce(lambda x, y: x & y, [F.col(c).eqNullSafe(F.col(f"_other_{c}")) for c in a.columns])
    return a.join(other, cond, "left_anti")


def fold(df: DataFrame, col: str, zero) -> DataFrame:
    """One row: zero + the sum of ``col`` (the seed is applied once)."""
    return df.agg((F.lit(zero) + F.coalesce(F.sum(col), F.lit(0))).alias("folded"))


def mean_by_key(df: DataFrame, keys: list[str], col: str) -> DataFrame:
    """(keys, total, n, mean_truncated, mean): integer-division mean beside the exact one."""
    return df.groupBy(*keys).agg(F.sum(col).alias("total"), F.count(col).alias("n"),
                                 (F.sum(col).cast("bigint") / F.count(col)).cast("bigint")
                                 .alias("mean_truncated"), F.avg(col).alias("mean"))


def salted_sum(df: DataFrame, key: str, value: str, salts: int = 10) -> DataFrame:
    """Sum per key in two phases: by (key, salt), then by key.

    Spreads one hot key over ``salts`` shuffle partitions, equal rows too: the
    salt is drawn per row, and the total does not depend on it.
    """
    salt = F.floor(F.rand(seed=0) * salts)
    part = df.withColumn("_salt", salt).groupBy(key, "_salt").agg(F.sum(value).alias("_s"))
    return part.groupBy(key).agg(F.sum("_s").alias(value))


def upsert_replace(target: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """New snapshot: target rows whose key is not updated, plus the updates."""
    return target.join(updates.select(*keys), keys, "left_anti").unionByName(updates)


def upsert_add(target: DataFrame, deltas: DataFrame, keys: list[str], value: str) -> DataFrame:
    """New snapshot: existing keys get the delta added, new keys are inserted."""
    return (target.unionByName(deltas).groupBy(*keys).agg(F.sum(value).alias(value)))


def write_replace_groups(rows: DataFrame, path: str, group_cols: list[str]) -> None:
    """Replace every group present in ``rows`` for readers of ``read_newest(spark, path, *group_cols)``."""
    write_run(rows, path, tuple(group_cols))
