"""Random samples of an exact size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import work_dir

_HISTOGRAM_BITS = 16


def sample_exact(df: DataFrame, n: int, seed: int) -> DataFrame:
    """``n`` rows drawn without replacement, or all if there are fewer.

    Every row has a number that follows from the seed and its contents, repeated
    rows one for each copy; the ``n`` lowest numbers win.  So the sample depends
    neither on partitions nor on the order of rows.  A histogram of the numbers
    shows where the n-th lies, and only rows in that one bar are sorted.
    """
    nulls = F.array(*(F.col(c).isNull() for c in df.columns))
    hashed = df.withColumns({f"_hash{i}": F.xxhash64(F.lit(i), nulls, *df.columns) for i in (0, 1)})
    row = ["_hash0", "_hash1"]
    path = work_dir(df.sparkSession, "sample", fresh=True)
    hashed.groupBy(*row).agg(F.count("*").alias("copies")).write.parquet(path)

    # Copies are numbered in two steps, so that no array grows with them.
    step = 1 << 16
    numbered = (df.sparkSession.read.parquet(path)
                .withColumn("first", F.explode(F.expr(f"sequence(0, copies - 1, {step})")))
                .select(*row, F.explode(F.expr(f"sequence(first, least(first + {step}, copies) - 1)")).alias("copy")))
    draws = numbered.withColumn("draw", F.xxhash64(F.lit(seed), *row, "copy")).withColumn(
        "bar", F.shiftrightunsigned("draw", 64 - _HISTOGRAM_BITS))
    sizes = np.zeros(1 << _HISTOGRAM_BITS, np.int64)
    for bar, size in draws.groupBy("bar").count().collect():
        sizes[bar] = size
    ends = np.cumsum(sizes)
    last = int(np.searchsorted(ends, n))
    below = int(ends[last - 1]) if last else 0
    in_last = draws.where(F.col("bar") == last).orderBy("draw", *row, "copy").limit(max(n - below, 0))
    chosen = (draws.where(F.col("bar") < last).unionByName(in_last)
              .groupBy(*row).agg(F.count("*").alias("_taken")))
    # Equal rows are alike, so one of them stands for all that were drawn.
    return (hashed.join(chosen, row).dropDuplicates(row)
            .withColumn("_copy", F.explode(F.expr("sequence(1, _taken)"))).select(*df.columns))
