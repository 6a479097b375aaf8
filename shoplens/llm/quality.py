"""Quality scores from document statistics.

Every text is reduced to a few statistics of its characters, words and lines.
Random Fourier features approximate a Gaussian kernel over them, so a linear
ridge regression on the features acts as a kernel regression.  Its normal
equations are sums over rows: each partition adds up its own part, Spark adds
the parts, and only the fixed-size total reaches the driver.  The parts are
kept per fold, so each labelled row also gets a score from a fit that has not
seen it; isotonic regression on those scores turns the ridge output into a
probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.shared import documents, stored

N_STATISTICS = 14
_UPPER = bytes(range(65, 91))
_LETTERS = _UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
_DIGITS = bytes(range(48, 58))
_COMMON_MARKS = b" \n.,;:'\"?-()"
_SENTENCE_ENDS = (b".", b"!", b"?")
_BINS = 2048


def statistics(data: bytes | None) -> list[float]:
    """Statistics of a UTF-8 text; null counts as empty, and an empty text has zeros."""
    if not data:
        return [0.0] * N_STATISTICS
    size = len(data)

    def share(chars: bytes) -> float:
        return (size - len(data.translate(None, chars))) / size

    words, lines = data.split(), data.split(b"\n")
    n = max(len(words), 1)
    counts = Counter(words)
    letters = share(_LETTERS)
    return [
        np.log1p(len(words)),
        np.log1p(size / n),
        share(_UPPER) / max(letters, 1 / size),
        letters,
        share(_DIGITS),
        share(_COMMON_MARKS),
        1 - letters - share(_DIGITS) - share(_COMMON_MARKS),
        share(b"!"),
        len(counts) / n,
        max(counts.values(), default=0) / n,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        len(set(lines)) / len(lines),
        np.log1p(size / len(lines)),
        sum(w.endswith(_SENTENCE_ENDS) for w in counts) / n,
    ]


@dataclass(frozen=True)
class QualityModel:
    """Scaling, random features, ridge weights per fold (the last one for all rows) and calibration."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: tuple[np.ndarray, np.ndarray] = (np.array([0.0]), np.array([0.5]))

    def features(self, stats: np.ndarray) -> np.ndarray:
        scaled = np.clip((stats - self.mean) / self.scale, -5, 5)
        waves = np.cos(scaled @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(stats), 1))])

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Probability that a text is good."""
        return np.interp(self.features(stats) @ self.weights[-1], *self.knots)


def isotonic_knots(scores: np.ndarray, good: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing rates over ascending scores, as points to interpolate between."""
    blocks: list[list[float]] = []  # weighted score, good rows, rows
    for score, positive, count in zip(scores, good, total):
        blocks.append([score * count, positive, count])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    x, y, n = np.array(blocks).T
    return x / n, y / n


def with_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, stats``: the statistics of every text."""
    id_type = docs.schema[id_column].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [statistics(x.as_py()) for x in batch["_text"]]
            yield pa.RecordBatch.from_arrays([batch["_id"], pa.array(rows, pa.list_(pa.float64()))],
                                             ["_id", "stats"])

    return (docs.select(F.col(id_column).alias("_id"), F.col(text_column).cast("binary").alias("_text"))
            .mapInArrow(measure, f"_id {id_type}, stats array<double>")
            .withColumnRenamed("_id", id_column))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["stats"].flatten().to_numpy().reshape(-1, N_STATISTICS)


def fit_quality(labelled: DataFrame, n_features: int = 160, ridge: float = 1e-3, folds: int = 5,
                seed: int = 7) -> QualityModel:
    """Fit a model to rows of ``stats`` and ``label`` (0 or 1); rows with nulls are left out.

    All rows take part, and only sums of fixed size reach the driver.  Without
    rows, every score is 0.5.
    """
    labelled = stored(labelled.select("stats", F.col("label").cast("int").alias("label")).dropna()
                      .withColumn("fold", F.pmod(F.xxhash64("stats"), F.lit(folds)).cast("int")))
    moments = labelled.select(F.posexplode("stats").alias("i", "x")).groupBy("i").agg(
        F.mean("x").alias("mean"), F.stddev_pop("x").alias("scale")).orderBy("i").collect()
    random = np.random.default_rng(seed)
    frequencies = random.normal(0, 1 / np.sqrt(N_STATISTICS), (N_STATISTICS, n_features))
    phases = random.uniform(0, 2 * np.pi, n_features)
    size = n_features + 1
    empty = QualityModel(np.zeros(N_STATISTICS), np.ones(N_STATISTICS), frequencies, phases,
                         np.zeros((folds + 1, size)))
    if not moments:
        return empty
    base = QualityModel(np.array([m.mean for m in moments]),
                        np.array([m.scale or 1.0 for m in moments]), frequencies, phases, empty.weights)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((folds, size, size + 1))
        for batch in batches:
            x, y = base.features(_matrix(batch)), batch["label"].to_numpy()
            fold = batch["fold"].to_numpy()
            for k in range(folds):
                mine = x[fold == k]
                total[k] += mine.T @ np.column_stack([mine, y[fold == k]])
        yield pa.RecordBatch.from_pydict({
            "fold": np.repeat(np.arange(folds), size), "i": np.tile(np.arange(size), folds),
            "row": pa.array(list(total.reshape(-1, size + 1)), pa.list_(pa.float64()))})

    sums = np.zeros((folds, size, size + 1))
    parts = labelled.mapInArrow(add_up, "fold long, i long, row array<double>")
    for fold, i, j, value in (parts.select("fold", "i", F.posexplode("row").alias("j", "x"))
                              .groupBy("fold", "i", "j").agg(F.sum("x")).toPandas()
                              .itertuples(index=False)):
        sums[fold, i, j] = value
    everything = sums.sum(axis=0)

    def solve(part: np.ndarray) -> np.ndarray:
        rows = max(part[-1, size - 1], 1.0)  # the constant feature counts them
        return np.linalg.solve(part[:, :size] + ridge * rows * np.eye(size), part[:, size])

    weights = np.array([*(solve(everything - sums[k]) for k in range(folds)), solve(everything)])

    def unseen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.einsum("ij,ij->i", base.features(_matrix(batch)), weights[batch["fold"].to_numpy()])
            bins = np.clip(np.floor((scores + 0.5) * _BINS / 2), 0, _BINS - 1).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"bin": bins, "score": scores, "label": batch["label"]})

    bins = (labelled.mapInArrow(unseen, "bin long, score double, label int").groupBy("bin")
            .agg(F.mean("score").alias("score"), F.sum("label").alias("good"), F.count("*").alias("n"))
            .orderBy("bin").toPandas())
    knots = isotonic_knots(bins["score"].to_numpy(), bins["good"].to_numpy(float), bins["n"].to_numpy(float))
    return QualityModel(base.mean, base.scale, frequencies, phases, weights, knots)


def score_statistics(stats: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` to a table with ``stats``."""
    shared = stats.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(T.DoubleType())
    def score(column):
        return type(column)(shared.value.score(np.stack(column)) if len(column) else [], dtype=float)

    return stats.withColumn("score", score("stats"))


def score_text(spark, model: QualityModel, text: Column) -> Column:
    """The score of a text column, for filters that should not move the text."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(T.DoubleType())
    def score(column):
        rows = np.array([statistics(x) for x in column]).reshape(-1, N_STATISTICS)
        return type(column)(shared.value.score(rows), dtype=float)

    return score(text.cast("binary"))


def learnable(labels: DataFrame, modulus: int = 3, held_out: int = 1) -> DataFrame:
    """Labels whose id is not held out for evaluation."""
    return labels.where(~is_held_out(F.col("doc_id"), modulus, held_out))


def is_held_out(doc_id: Column, modulus: int = 3, held_out: int = 1) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % modulus == held_out, F.lit(False))


def quality_scores(spark, root: str) -> DataFrame:
    """Quality score of every document, learned from the labels that are not held out."""
    stats = stored(with_statistics(documents(spark, root)))
    labels = learnable(documents(spark, root, "labels")).select("doc_id", F.col("quality").alias("label"))
    model = fit_quality(stats.join(labels, "doc_id"))
    return score_statistics(stats, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_poor(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score at least 0.5 after fitting to ``labels(doc_id, quality)``."""
    labels = labels.select("doc_id", F.col("quality").alias("label"))
    model = fit_quality(with_statistics(docs).join(labels, "doc_id"))
    return docs.where(score_text(docs.sparkSession, model, F.col("text")) >= 0.5)
