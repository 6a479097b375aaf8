"""Ordered-sequence operators as window functions.

Each takes a non-empty partition key and a total order, so the work stays
distributed (one sort per group) and deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _w(partition, order):
    return Window.partitionBy(*partition).orderBy(*order)


def suffix_sum(df: DataFrame, partition, order, col: str) -> DataFrame:
    """Sum of the value and every later value in the group (a right-to-left scan)."""
    back = _w(partition, [F.desc("_pos")]).rowsBetween(Window.unboundedPreceding, 0)
    return (df.withColumn("_pos", F.row_number().over(_w(partition, order)))
            .withColumn("suffix_sum", F.sum(col).over(back)).drop("_pos"))


def take_while(df: DataFrame, partition, order, cond, through: bool = False) -> DataFrame:
    """Rows before the first row failing ``cond`` (``through``: that row too)."""
    w = _w(partition, order).rowsBetween(Window.unboundedPreceding, 0)
    fails = F.sum(F.when(F.coalesce(cond, F.lit(False)), 0).otherwise(1)).over(w)
    t = df.withColumn("_f", fails)
    if through:
        prev = F.coalesce(F.lag("_f").over(_w(partition, order)), F.lit(0))
        return t.withColumn("_p", prev).where(F.col("_p") == 0).drop("_f", "_p")
    return t.where(F.col("_f") == 0).drop("_f")


def drop_while(df: DataFrame, partition, order, cond) -> DataFrame:
    """Rows from the first row failing ``cond`` onward."""
    w = _w(partition, order).rowsBetween(Window.unboundedPreceding, 0)
    fails = F.sum(F.when(F.coalesce(cond, F.lit(False)), 0).otherwise(1)).over(w)
    return df.withColumn("_f", fails).where(F.col("_f") > 0).drop("_f")


def previous_row(df: DataFrame, partition, order, col: str) -> DataFrame:
    """Add ``previous``: the previous row's value, null for the first row."""
    return df.withColumn("previous", F.lag(col).over(_w(partition, order)))


def is_ordered(df: DataFrame, partition, order, col: str) -> DataFrame:
    """Per group: are the values non-decreasing along the order?"""
    prev = F.lag(col).over(_w(partition, order))
    step = F.coalesce(prev <= F.col(col), F.lit(True))
    return df.withColumn("_ok", step).groupBy(*partition).agg(F.bool_and("_ok").alias("is_ordered"))
