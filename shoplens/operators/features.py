"""Feature transforms over array<double> feature columns.

Fitting a transform needs a handful of per-feature statistics (one
aggregation pass, a few numbers per feature, brought to the driver as a
model's parameters); applying it is a native projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import work_dir


def feature_stats(df: DataFrame, n: int, col: str = "features") -> dict[str, list]:
    """min, max and sample standard deviation of every feature, in one pass."""
    fns = {"min": F.min, "max": F.max, "sd": F.stddev_samp}
    row = df.agg(*[fn(F.col(col)[j]).alias(f"{k}{j}") for k, fn in fns.items()
                   for j in range(n)]).first()
    return {k: [row[f"{k}{j}"] for j in range(n)] for k in fns}


def standard_scale(df: DataFrame, n: int, col: str = "features") -> DataFrame:
    """x_j / s_j with s_j the sample standard deviation; 0 where s_j is 0. No centring."""
    sd = feature_stats(df, n, col)["sd"]
    scaled = F.array(*[(F.col(col)[j] / F.lit(s)) if s else F.lit(0.0) for j, s in enumerate(sd)])
    return df.withColumn("scaled", scaled)


def minmax_scale(df: DataFrame, n: int, col: str = "features") -> DataFrame:
    """(x_j - min_j) / (max_j - min_j); 0.5 where a feature is constant."""
    st = feature_stats(df, n, col)
    lo, hi = st["min"], st["max"]
    parts = [((F.col(col)[j] - F.lit(a)) / F.lit(b - a)) if b != a else F.lit(0.5)
             for j, (a, b) in enumerate(zip(lo, hi))]
    return df.withColumn("scaled", F.array(*parts))


def categorical_features(df: DataFrame, n: int, max_categories: int = 4,
                         col: str = "features") -> dict[int, list[float]]:
    """0-based feature index -> sorted distinct values, for features with few values.

    A sketch of fixed size counts the values of each feature first; it never
    counts more than a value too many where there are so few.  Only the values of
    features that may be categorical are then shuffled.
    """
    sizes = df.agg(*(F.approx_count_distinct(F.col(col)[j]) for j in range(n))).first()
    few = [j for j, size in enumerate(sizes) if size <= max_categories + 1]
    if not few:
        return {}
    pairs = df.select(F.inline(F.array(*(F.struct(F.lit(j).alias("j"), F.col(col)[j].alias("v")) for j in few)))).distinct()
    small = (pairs.groupBy("j").agg(F.count(F.lit(1)).alias("k"))
             .where(F.col("k") <= max_categories))
    rows = (pairs.join(small, "j", "left_semi").groupBy("j")
            .agg(F.array_sort(F.collect_list("v")).alias("vals")).collect())
    return {r["j"]: list(r["vals"]) for r in rows}


def vector_index(df: DataFrame, n: int, max_categories: int = 4,
                 col: str = "features") -> DataFrame:
    """Replace categorical feature values by their 0-based rank among distinct values."""
    cats = categorical_features(df, n, max_categories, col)
    parts = []
    for j in range(n):
        if j in cats:
            m = F.create_map(*[x for i, v in enumerate(cats[j]) for x in (F.lit(v), F.lit(float(i)))])
            parts.append(m[F.col(col)[j]])
        else:
            parts.append(F.col(col)[j])
    listed = F.array(*[F.lit(j + 1) for j in sorted(cats)]) if cats else F.array().cast("array<int>")
    return df.withColumn("indexed", F.array(*parts)).withColumn("categorical", listed)


def string_index(df: DataFrame, col: str) -> DataFrame:
    """(value, frequency, label_index): 0 for the most frequent value, ties by value.

    The values are stored in ranges of that order.  Each range is numbered by
    itself, from the number of values in the ranges before it.
    """
    order = [F.desc("frequency"), F.asc(col)]
    path = work_dir(df.sparkSession, "string_index", fresh=True)
    (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("frequency"))
     .repartitionByRange(*order).withColumn("range", F.spark_partition_id()).write.parquet(path))
    values = df.sparkSession.read.parquet(path)
    starts = values.groupBy("range").count().select(  # one row a range
        "range", (F.sum("count").over(Window.orderBy("range")) - F.col("count")).alias("start"))
    place = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return values.withColumn("place", place).join(starts, "range").select(
        col, "frequency", (F.col("start") + F.col("place") - 1).alias("label_index"))


def one_hot(c, size: int) -> F.Column:
    """Vector of length ``size`` with 1 at position v; all zeros for v == size."""
    c = F.col(c) if isinstance(c, str) else c
    if size <= 0:
        return F.array().cast("array<double>")
    return F.transform(F.sequence(F.lit(0), F.lit(size - 1)),
                       lambda i: F.when(i == c, 1.0).otherwise(0.0))
