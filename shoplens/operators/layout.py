"""Files laid out by a rule of the caller."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def length_group(steps: str) -> Column:
    """Group of a session by its number of steps: 0 for four or more, 1 for two or three, else 2."""
    return F.when(F.col(steps) >= 4, 0).when(F.col(steps) >= 2, 1).otherwise(2)


def write_grouped(df: DataFrame, path: str, group: str, groups: int, files_per_group: int | None = None) -> DataFrame:
    """Write ``df`` so that no file mixes groups, and return the stored rows.

    ``group`` holds numbers from 0 to ``groups - 1``.  Each group has partitions
    of its own, by default an even part of all shuffle partitions, and its rows
    are dealt out among them by their contents.
    """
    spark = df.sparkSession
    files = files_per_group or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // groups)
    own = F.pmod(F.xxhash64(*df.columns), F.lit(files))
    df.repartitionById(groups * files, (F.col(group) * files + own).cast("int")).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
