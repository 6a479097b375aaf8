"""Model fitting helpers: load-or-fit persistence and evaluation metrics.

Metrics are plain aggregations over (label, prediction) columns, so they run
distributed and can be checked against SQL independently of any model.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.running import running_totals

log = logging.getLogger(__name__)


def load_or_fit(spark: SparkSession, estimator, model_cls, data: DataFrame, path: str,
                refit: bool = False):
    """Load the model saved at ``path`` unless ``refit``; otherwise fit, save and return it.

    ``path`` should name the data that the model was fitted to.  A model saved
    there earlier stays.
    """
    if not refit:
        try:
            return model_cls.load(path)
        except Exception as error:
            if "does not exist" not in str(error):
                raise
    model = estimator.fit(data)
    try:
        model.save(path)
    except Exception as error:
        if "already exists" not in str(error):
            raise
        log.warning("kept what %s holds; the new model is not saved", path)
    return model


def regression_metrics(pred: DataFrame, *by: str) -> DataFrame:
    """Errors of (label, prediction), overall or per group: n_test, mse, rmse, r2, explained_variance, accuracy.

    r2 is null where all labels are equal.
    """
    error = F.col("prediction") - F.col("label")
    mse = F.avg(error * error)
    return pred.groupBy(*by).agg(
        F.count("*").alias("n_test"), mse.alias("mse"), F.sqrt(mse).alias("rmse"),
        (1 - F.try_divide(mse, F.var_pop("label"))).alias("r2"),
        (F.var_pop("prediction") + (F.avg("prediction") - F.avg("label")) ** 2).alias("explained_variance"),
        F.avg((error == 0).cast("double")).alias("accuracy"))


def accuracy(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: share of rows whose prediction equals the label, and the row count."""
    return pred.agg(F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"),
                    F.count(F.lit(1)).alias("n"))


def roc_curve(scored: DataFrame) -> DataFrame:
    """One row per distinct score of (score, label), as the threshold from which rows count as positive.

    Rows with equal scores are counted first; the counts are then summed from the
    highest score down, over ranges of scores at once.
    """
    counts = scored.groupBy(F.col("score").alias("threshold")).agg(
        F.count_if(F.col("label") == 1).alias("positives"), F.count_if(F.col("label") == 0).alias("negatives"))
    curve = running_totals(counts, [F.desc("threshold")],
                           {"true_positives": "positives", "false_positives": "negatives"})
    positives, negatives = counts.agg(F.sum("positives"), F.sum("negatives")).first()
    tp, fp = F.col("true_positives"), F.col("false_positives")
    return curve.select(
        "threshold", tp, fp, F.try_divide(tp, F.lit(positives)).alias("tpr"), F.try_divide(fp, F.lit(negatives)).alias("fpr"),
        F.try_divide(2 * tp, tp + fp + F.lit(positives)).alias("f1"))


def cluster_silhouettes(assigned: DataFrame, features: int) -> DataFrame:
    """``cluster, row_count, silhouette``: how well rows of (cluster, features) fit where they are, on average.

    The mean squared distance from a row to a cluster follows from the cluster's
    size, sum and squared length, so no two rows are ever compared.  A row alone
    in its cluster has 0, as have all rows if there is one cluster only.
    """
    def total(values):
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    length = total(F.transform("features", lambda x: x * x))
    clusters = assigned.groupBy("cluster").agg(
        F.count("*").alias("n"), F.sum(length).alias("squares"),
        F.array(*(F.sum(F.col("features")[i]) for i in range(features))).alias("sums")).collect()

    def distance(c, others: int):
        dot = total(F.zip_with("features", F.array(*map(F.lit, c.sums)), lambda x, y: x * y))
        return F.greatest(c.n * F.col("length") - 2 * dot + c.squares, F.lit(0.0)) / max(c.n - others, 1)

    own = F.coalesce(*(F.when(F.col("cluster") == c.cluster, distance(c, 1)) for c in clusters), F.lit(0.0))
    nearest = F.array_min(F.array(*(F.when(F.col("cluster") != c.cluster, distance(c, 0)) for c in clusters), F.lit(None)))
    alone = F.col("cluster").isin([c.cluster for c in clusters if c.n == 1])
    return (assigned.withColumn("length", length).withColumns({"own": own, "nearest": nearest})
            .withColumn("silhouette", F.when(alone, 0.0).otherwise(F.coalesce(F.try_divide(
                F.col("nearest") - F.col("own"), F.greatest("nearest", "own")), F.lit(0.0))))
            .groupBy("cluster").agg(F.count("*").alias("row_count"), F.avg("silhouette").alias("silhouette")))


@contextmanager
def training_input(df: DataFrame) -> Iterator[DataFrame]:
    """The training set, kept (in memory or on disk) while an estimator scans it again and again."""
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield kept
    finally:
        kept.unpersist()
