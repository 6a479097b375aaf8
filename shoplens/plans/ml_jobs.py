"""Feature-engineering and model jobs over labelled feature lines.

Models come from ``pyspark.ml``; their inputs are built with native column
expressions and splits are deterministic md5 thresholds on the line number,
so a split does not change with the partitioning of the input.
"""

from __future__ import annotations

import logging
import time
from functools import reduce

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import md5_unit
from shoplens.operators import features as FE
from shoplens.operators.activity import EARLY_FEATURES, session_openings
from shoplens.operators.models import (accuracy, cluster_silhouettes, regression_metrics, roc_curve,
                                       training_input)
from shoplens.session import work_dir
from shoplens.sources.lines import NUM_FEATURES, parse_libsvm, parse_regression
from shoplens.sources.tables import Tables

log = logging.getLogger(__name__)


def _libsvm(spark: SparkSession, root: str) -> DataFrame:
    return parse_libsvm(Tables(spark, root).libsvm_lines)


def _regression(spark: SparkSession, root: str) -> DataFrame:
    return parse_regression(Tables(spark, root).regression_lines)


def split(df: DataFrame, test_share: float, seed: int, key: str = "line_no"):
    """(train, test): a row is a test row when md5('<seed>:<key>') < test_share."""
    u = md5_unit(seed, F.col(key))
    t = df.withColumn("_u", u)
    return t.where(F.col("_u") >= test_share).drop("_u"), t.where(F.col("_u") < test_share).drop("_u")


def libsvm_parse(spark: SparkSession, root: str) -> DataFrame:
    """Labels and dense 16-feature vectors of the well-formed LIBSVM lines."""
    return _libsvm(spark, root)


def regression_parse(spark: SparkSession, root: str) -> DataFrame:
    """Label and eight features of the well-formed regression lines."""
    return _regression(spark, root)


def feature_standard_scale(spark: SparkSession, root: str) -> DataFrame:
    """Features divided by their sample standard deviation."""
    return FE.standard_scale(_libsvm(spark, root), NUM_FEATURES).select("line_no", "scaled")


def feature_minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    """Features rescaled to [0, 1]."""
    return FE.minmax_scale(_libsvm(spark, root), NUM_FEATURES).select("line_no", "scaled")


def feature_vector_index(spark: SparkSession, root: str) -> DataFrame:
    """Low-cardinality features replaced by category indices."""
    return FE.vector_index(_libsvm(spark, root), NUM_FEATURES, 4).select(
        "line_no", "indexed", "categorical")


def feature_string_index(spark: SparkSession, root: str) -> DataFrame:
    """Profession strings indexed by descending frequency."""
    return FE.string_index(Tables(spark, root).user_info, "professional").select(
        "professional", "frequency", "label_index")


def feature_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """One-hot vectors of feature 4 and the label, last category dropped."""
    df = _libsvm(spark, root).select("line_no", F.col("features")[3].alias("f4"), "label")

    def nonneg_int(c):
        return (F.col(c) >= 0) & (F.col(c) == F.floor(F.col(c)))

    ok = df.where(nonneg_int("f4") & nonneg_int("label"))
    top = ok.agg(F.max("f4").alias("a"), F.max("label").alias("b")).first()
    k4 = int(top["a"]) + 1 if top["a"] is not None else 0
    kl = int(top["b"]) + 1 if top["b"] is not None else 0
    return ok.select("line_no", FE.one_hot(F.col("f4").cast("int"), k4 - 1).alias("f4_vec"),
                     FE.one_hot(F.col("label").cast("int"), kl - 1).alias("label_vec"))


def _isotonic(spark: SparkSession, root: str):
    """(points, model) of the non-decreasing fit of the label on feature 1."""
    from pyspark.ml.regression import IsotonicRegression
    pts = _regression(spark, root).select("line_no", F.col("features")[0].alias("x"), "label")
    return pts, IsotonicRegression(isotonic=True, featuresCol="x", labelCol="label",
                                   predictionCol="fitted").fit(pts)


def isotonic_regression(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares non-decreasing fit of the label on feature 1."""
    pts, model = _isotonic(spark, root)
    return model.transform(pts).select("line_no", "x", "label", "fitted")


def isotonic_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """Both ends of every level stretch of the fitted function, enough to predict any new point.

    The model itself consists of such points; neighbours whose values differ by
    rounding only are one stretch.
    """
    _, model = _isotonic(spark, root)
    x, first = np.unique(model.boundaries.toArray(), return_index=True)
    fitted = model.predictions.toArray()[first]
    starts = np.append(True, ~np.isclose(fitted[1:], fitted[:-1], rtol=1e-9, atol=0))
    ends = np.append(starts[1:], True)
    rows = zip(x[starts | ends].tolist(), fitted[starts | ends].tolist())
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows, 1)],
                                 "boundary_no long, boundary double, fitted double")


def _vec(df: DataFrame, col: str = "features", out: str = "vec") -> DataFrame:
    return df.withColumn(out, array_to_vector(col))


def _classifiers() -> dict:
    """The classifiers by name: ``vec`` holds plain features, ``ivec`` indexed and ``svec`` scaled ones."""
    from pyspark.ml.classification import (GBTClassifier, LinearSVC, LogisticRegression,
                                           MultilayerPerceptronClassifier, NaiveBayes)
    return {
        "logistic_regression": LogisticRegression(maxIter=10, regParam=0.3, elasticNetParam=0.8, featuresCol="vec"),
        "gbt_classifier": GBTClassifier(maxIter=10, featuresCol="ivec", seed=12345),
        "mlp_classifier": MultilayerPerceptronClassifier(layers=[NUM_FEATURES, 5, 4, 2], blockSize=128,
                                                         maxIter=100, seed=1234, featuresCol="vec"),
        "naive_bayes": NaiveBayes(smoothing=1.0, modelType="multinomial", featuresCol="vec"),
        "linear_svm": LinearSVC(maxIter=100, featuresCol="svec"),
    }


def classifier_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Errors of the five classifiers, trained on the same lines, on the same held-out lines."""
    data = _vec(_vec(FE.minmax_scale(_libsvm(spark, root), NUM_FEATURES)), "scaled", "svec")
    data = _categorical_meta(data).transform(data).where("label in (0, 1)")
    train, test = split(data, 0.3, 1234)
    with training_input(train) as tr:
        models = {name: classifier.fit(tr) for name, classifier in _classifiers().items()}
    predictions = [model.transform(test).select(F.lit(name).alias("model"), "label", "prediction")
                   for name, model in models.items()]
    return regression_metrics(reduce(DataFrame.unionAll, predictions), "model")


def naive_bayes(spark: SparkSession, root: str) -> DataFrame:
    """Multinomial naive Bayes trained on 70 percent of lines; predictions for the rest."""
    train, test = split(_vec(_libsvm(spark, root)), 0.3, 1234)
    with training_input(train) as tr:
        model = _classifiers()["naive_bayes"].fit(tr)
    pred = model.transform(test).select("line_no", "label", "prediction")
    acc = accuracy(pred).first()
    log.info("naive Bayes test accuracy %s on %s rows", acc["accuracy"], acc["n"])
    return pred


def linear_regression_model(spark: SparkSession, root: str):
    from pyspark.ml.regression import LinearRegression
    with training_input(_vec(_regression(spark, root))) as data:
        return LinearRegression(maxIter=100, regParam=0.3, elasticNetParam=0.8,
                                featuresCol="vec", labelCol="label",
                                standardization=True).fit(data)


def linear_regression(spark: SparkSession, root: str) -> DataFrame:
    """Elastic-net linear regression: intercept, coefficients, training rmse and r2."""
    model = linear_regression_model(spark, root)
    s = model.summary
    log.info("objective history %s", s.objectiveHistory)
    row = [(float(model.intercept), [float(c) for c in model.coefficients],
            float(s.rootMeanSquaredError), float(s.r2), int(s.totalIterations))]
    return spark.createDataFrame(
        row, "intercept double, coefficients array<double>, rmse double, r2 double, iterations int")


def linear_regression_residuals(spark: SparkSession, root: str) -> DataFrame:
    """Training residuals of the elastic-net fit."""
    return linear_regression_model(spark, root).summary.residuals


def _categorical_meta(df: DataFrame, col: str = "vec"):
    """Attach categorical-feature metadata (from the indexing) to a vector column."""
    from pyspark.ml.feature import VectorIndexer
    return VectorIndexer(maxCategories=4, inputCol=col, outputCol="ivec").fit(df)


def decision_tree_regression(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Regression tree on indexed features; test rmse, depth and size."""
    from pyspark.ml.regression import DecisionTreeRegressor
    data = _vec(_libsvm(spark, root))
    indexer = _categorical_meta(data)
    train, test = split(indexer.transform(data), 0.3, 7)
    with training_input(train) as tr:
        model = DecisionTreeRegressor(maxDepth=5, maxBins=32, impurity="variance",
                                      featuresCol="ivec", labelCol="label").fit(tr)
    log.info("fitted tree:\n%s", model.toDebugString)
    pred = model.transform(test)
    out = out or work_dir(spark, "decision_tree_predictions", fresh=True)
    pred.select("line_no", "label", "prediction").write.json(out)
    return regression_metrics(pred).select(
                    F.col("rmse").alias("test_rmse"), F.lit(model.depth).alias("depth"),
                    F.lit(model.numNodes).alias("num_nodes"), "n_test")


def logistic_regression(spark: SparkSession, root: str) -> DataFrame:
    """Binary elastic-net logistic regression with ROC area and the best-F1 threshold."""
    with training_input(_vec(_libsvm(spark, root))) as data:
        model = _classifiers()["logistic_regression"].fit(data)
        s = model.summary
        log.info("objective history %s", s.objectiveHistory)
        best = (s.fMeasureByThreshold.orderBy(F.desc("F-Measure"), "threshold").first())
        threshold = float(best["threshold"]) if best is not None else 0.5
        model.setThreshold(threshold)
        acc = accuracy(model.transform(data)).first()["accuracy"]
        auc = float(s.areaUnderROC)
    row = [(float(model.intercept), [float(c) for c in model.coefficients],
            auc, threshold, float(acc))]
    return spark.createDataFrame(row, "intercept double, coefficients array<double>, auc double, "
                                      "best_threshold double, accuracy double")


def roc_points(spark: SparkSession, root: str) -> DataFrame:
    """The points of the logistic regression's ROC curve, with the F1 value at each threshold."""
    with training_input(_vec(_libsvm(spark, root))) as data:
        model = _classifiers()["logistic_regression"].fit(data)
        return roc_curve(model.transform(data).select(vector_to_array("probability")[1].alias("score"), "label"))


def purchase_prediction(spark: SparkSession, root: str) -> DataFrame:
    """The chance that a session still pays, from its first minute, for the 30 percent of sessions held out."""
    from pyspark.ml.classification import LogisticRegression
    openings = session_openings(Tables(spark, root).user_visit_action).withColumn("label", F.col("paid").cast("double"))
    train, test = split(_vec(openings.withColumn("features", F.array(*EARLY_FEATURES))), 0.3, 1234, "session_id")
    with training_input(train) as tr:
        model = LogisticRegression(maxIter=50, regParam=0.001, featuresCol="vec").fit(tr)
    return model.transform(test).select("session_id", "paid", vector_to_array("probability")[1].alias("score"))


def gbt_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Gradient-boosted trees on indexed features; test accuracy on 10 percent."""
    data = _vec(_libsvm(spark, root))
    indexer = _categorical_meta(data)
    train, test = split(indexer.transform(data), 0.1, 12345)
    t0 = time.time()
    with training_input(train) as tr:
        model = _classifiers()["gbt_classifier"].fit(tr)
    log.info("boosted trees trained in %.2f s", time.time() - t0)
    acc = accuracy(model.transform(test))
    return acc.select(F.col("accuracy").alias("test_accuracy"), F.col("n").alias("n_test"))


def mlp_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Feed-forward network 16-5-4-2; test accuracy on 40 percent."""
    train, test = split(_vec(_libsvm(spark, root)), 0.4, 1234)
    with training_input(train) as tr:
        model = _classifiers()["mlp_classifier"].fit(tr)
    acc = accuracy(model.transform(test))
    return acc.select(F.col("accuracy").alias("test_accuracy"), F.col("n").alias("n_test"))


def linear_svm(spark: SparkSession, root: str) -> DataFrame:
    """Linear SVM on min-max scaled features; test accuracy on 40 percent."""
    scaled = FE.minmax_scale(_libsvm(spark, root), NUM_FEATURES)
    train, test = split(_vec(scaled, "scaled", "svec"), 0.4, 11)
    with training_input(train) as tr:
        model = _classifiers()["linear_svm"].fit(tr)
    acc = accuracy(model.transform(test))
    return acc.select(F.col("accuracy").alias("test_accuracy"), F.col("n").alias("n_test"))


def _nearest(centers: list[list[float]], col: str = "features") -> F.Column:
    """Index of the nearest centre by squared distance, ties to the lower index."""
    def dist(c):
        return sum(((F.col(col)[j] - F.lit(float(x))) ** 2 for j, x in enumerate(c)), F.lit(0.0))
    d = [dist(c) for c in centers]
    best = F.lit(0)
    best_d = d[0]
    for i in range(1, len(d)):
        best = F.when(d[i] < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, d[i])
    return best


def kmeans_model(spark: SparkSession, root: str, k: int = 2, seed: int = 1):
    """K-means assignments and centres, refined until assignments are stable.

    Spark's k-means stops at a tolerance; Lloyd steps (one aggregation per
    step, k centres on the driver) then run to a fixed point, so every row
    ends in the cluster of its nearest centre.  A step that moves no row to
    another cluster is the last.
    """
    from pyspark.ml.clustering import KMeans
    data = _libsvm(spark, root)
    with training_input(_vec(data)) as tr:
        km = KMeans(k=k, seed=seed, featuresCol="vec", predictionCol="cluster").fit(tr)
        centers, before, moving = [list(map(float, c)) for c in km.clusterCenters()], None, True
        while moving:
            moved = F.lit(True) if before is None else _nearest(before) != _nearest(centers)
            means = (tr.groupBy(_nearest(centers).alias("cluster"))
                     .agg(F.count_if(moved).alias("moved"),
                          F.array(*(F.avg(F.col("features")[j]) for j in range(NUM_FEATURES))).alias("mean"))
                     .collect())
            found = {r["cluster"]: r["mean"] for r in means}
            moving = any(r["moved"] for r in means)
            before, centers = centers, [found.get(i, centers[i]) for i in range(k)]
    return data.select("line_no", "features", _nearest(centers).alias("cluster")), centers


def kmeans(spark: SparkSession, root: str) -> DataFrame:
    """Two-cluster k-means assignment of every parsed line."""
    from pyspark.ml.evaluation import ClusteringEvaluator
    assigned, centers = kmeans_model(spark, root)
    sil = ClusteringEvaluator(featuresCol="vec", predictionCol="cluster",
                              distanceMeasure="squaredEuclidean").evaluate(
        _vec(assigned).withColumn("cluster", F.col("cluster").cast("int")))
    log.info("k-means centres %s; silhouette %s", centers, sil)
    return assigned.select("line_no", F.col("cluster").cast("int").alias("cluster"))


def kmeans_silhouette(spark: SparkSession, root: str) -> DataFrame:
    """The mean silhouette of each k-means cluster."""
    return cluster_silhouettes(kmeans_model(spark, root)[0], NUM_FEATURES)


def lda_model(spark: SparkSession, root: str, seed: int = 1):
    from pyspark.ml.clustering import LDA
    docs = _vec(_libsvm(spark, root))
    with training_input(docs) as tr:
        model = LDA(k=8, maxIter=50, docConcentration=[10.0], topicConcentration=10.0,
                    seed=seed, featuresCol="vec").fit(tr)
    return docs, model


def lda_topics(spark: SparkSession, root: str) -> DataFrame:
    """Eight topics over 16 term counts with their three heaviest terms."""
    docs, model = lda_model(spark, root)
    log.info("log-likelihood %s, perplexity %s", model.logLikelihood(docs),
             model.logPerplexity(docs))
    t = model.describeTopics(3)
    return t.select(F.col("topic").cast("int").alias("topic"),
                    F.transform("termIndices", lambda i: (i + 1).cast("int")).alias("term_indices"),
                    F.transform("termWeights", lambda w: w.cast("double")).alias("term_weights"))


def lda_document_mixtures(spark: SparkSession, root: str) -> DataFrame:
    """Topic mixture of every document."""
    docs, model = lda_model(spark, root)
    return model.transform(docs).select("line_no", vector_to_array("topicDistribution")
                                        .alias("mixture"))


def kmeans_centres(spark: SparkSession, root: str) -> DataFrame:
    """The two k-means centres of the parsed feature vectors."""
    _, centers = kmeans_model(spark, root)
    return spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(centers)],
                                 "cluster int, centre array<double>")
