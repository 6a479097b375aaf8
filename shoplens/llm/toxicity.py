"""Toxicity from two Kneser-Ney language models, one of toxic and one of ordinary texts.

Both are bigram models with absolute discounting.  A bigram counts once for every
different word before it, so copied texts and repeated passages add nothing.
What the discount takes from a bigram goes to the word's continuation count, the number of different words
it follows in that class; what it takes from that goes to a backoff that both
classes share: in how many texts of the whole corpus the word occurs.  The
discount covers a few counts and several times what the other class shows, so
rare expressions, and those common to both classes, are left to the shared
counts and tell nothing.  A text's score is the difference of its two
log-likelihoods per word, which isotonic regression turns into a probability,
learned from labelled texts that the models have not seen.

The shared counts cover every text.  Words are told apart by their spelling, so
none loses weight to another.  A word that neither class model weighs is as
likely in one class as in the other up to a constant, whatever its shared count;
so the models keep, and the tasks look up, only the words and pairs that tell.
The class models learn from at most ``per_class`` labelled texts of each class, so
their size is bounded and they can be broadcast; within that bound, no labelled
text is left out.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.quality import is_held_out, isotonic_knots, learnable
from shoplens.llm.shared import documents, stored, words_of

# Counts that the discount takes, and how many times those of the other class.
DISCOUNT = 4
OTHER_CLASS = 8
PER_CLASS = 10_000


def word_numbers(words: Collection[bytes], numbers: dict[bytes, int]) -> np.ndarray:
    """The numbers of ``words``; 0 for a word that has none."""
    return np.fromiter(map(numbers.get, words, repeat(0)), np.int64, len(words))


@dataclass(frozen=True)
class ClassModels:
    """Probabilities of the ordinary (row 0) and the toxic class (row 1)."""

    numbers: dict[bytes, int]  # of the words that tell, from 1
    words: np.ndarray       # of a word, from continuation and shared counts
    backoff: np.ndarray     # what a context leaves to ``words``
    pairs: np.ndarray       # keys of telling bigrams, ascending
    pair_share: np.ndarray  # their own probabilities

    def difference(self, data: bytes | None) -> float:
        """Toxic minus ordinary log-likelihood per word; 0 for a text without words."""
        words = word_numbers(words_of(data), self.numbers)
        if not len(words):
            return 0.0
        likelihood = self.words[:, words]
        likelihood[:, 1:] *= self.backoff[:, words[:-1]]
        if len(self.pairs):
            # Only contexts that have telling bigrams give any probability away.
            at = np.flatnonzero((self.backoff[:, words[:-1]] < 1).any(axis=0))
            keys = words[at] * self.words.shape[1] + words[at + 1]
            found = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            hit = self.pairs[found] == keys
            likelihood[:, at[hit] + 1] += self.pair_share[:, found[hit]]
        ordinary, toxic = np.log(likelihood).sum(axis=1)
        return float(toxic - ordinary) / len(words)


def _texts_with_word(texts: DataFrame, numbers: dict[bytes, int]) -> np.ndarray:
    """In how many texts each numbered word occurs; at 0, the sum of that over all words there are."""
    shared = texts.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(shared.value) + 1, np.int64)
        for batch in batches:
            for text in batch["_text"]:
                words = set(words_of(text.as_py()))
                found = word_numbers(words, shared.value)
                counts[found[found > 0]] += 1
                counts[0] += len(words)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"w": seen.astype(np.int32), "n": counts[seen]})

    occurring = (texts.select("_text").mapInArrow(count, "w int, n long").groupBy("w")
                 .agg(F.sum("n").alias("n")).toPandas())
    total = np.zeros(len(numbers) + 1)
    total[occurring["w"]] = occurring["n"]
    return total


def _triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of three words with their class; a text's first pair follows an empty word."""
    for batch in batches:
        for text, toxic in zip(batch["_text"], batch["_toxic"]):
            words = pa.array([b"", *words_of(text.as_py())], pa.binary())
            n = len(words) - 2
            if n > 0:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, toxic.as_py(), np.int32)), words[:n], words[1:n + 1], words[2:]],
                    ["toxic", "before", "first", "second"])


def discounted(own: Column, other: Column, ratio: float) -> Column:
    """What is left of a class's counts; ``ratio`` is its size over that of the other class."""
    return F.greatest(own - DISCOUNT * max(1.0, ratio) - OTHER_CLASS * ratio * other, F.lit(0.0))


def _telling(counts: DataFrame, sizes: list[float]) -> DataFrame:
    """Rows whose counts ``n0`` and ``n1`` leave something to a class: ``kept0`` and ``kept1``."""
    n0, n1 = F.col("n0"), F.col("n1")
    return counts.withColumns({"kept0": discounted(n0, n1, sizes[0] / sizes[1]),
                               "kept1": discounted(n1, n0, sizes[1] / sizes[0])}).where("kept0 > 0 or kept1 > 0")


def fit_classes(texts: DataFrame, labels: DataFrame) -> ClassModels:
    """Models from ``texts(_id, _text)`` and the few ``labels(_labelled, _toxic)`` to learn from."""
    # n0 and n1: how many different words precede a pair in the ordinary and in the toxic texts.
    counted = stored(
        texts.join(F.broadcast(labels), F.col("_id") == F.col("_labelled")).select("_text", "_toxic")
        .mapInArrow(_triples, "toxic int, before binary, first binary, second binary").distinct()
        .groupBy("first", "second")
        .agg(F.count_if(F.col("toxic") == 0).alias("n0"), F.count_if(F.col("toxic") == 1).alias("n1")))
    different = F.count_if(F.col("n0") > 0).alias("n0"), F.count_if(F.col("n1") > 0).alias("n1")
    *sizes, tokens0, tokens1 = (float(n or 1) for n in counted.agg(*different, F.sum("n0"), F.sum("n1")).first())
    following = _telling(counted.groupBy("second").agg(*different), sizes).toPandas()
    totals = counted.groupBy("first").agg(F.sum("n0").alias("all0"), F.sum("n1").alias("all1"))
    telling = _telling(counted, [tokens0, tokens1]).join(totals, "first").toPandas()

    continued, first, second = ([bytes(w) for w in column] for column in (
        following["second"], telling["first"], telling["second"]))
    numbers = {w: i for i, w in enumerate(sorted({*continued, *first, *second}), 1)}
    size = len(numbers) + 1
    shared = _texts_with_word(texts, numbers)
    shared /= max(shared[0], 1.0)  # makes it 1 for words without a number, where it cancels out

    continued, first, second = (word_numbers(w, numbers) for w in (continued, first, second))
    words, backoff, share = np.empty((2, size)), np.ones((2, size)), np.zeros((2, len(first)))
    for c in (0, 1):
        kept = np.zeros(size)
        kept[continued] = following[f"kept{c}"]
        words[c] = kept / sizes[c] + (1 - kept.sum() / sizes[c]) * shared
        share[c] = telling[f"kept{c}"] / np.maximum(telling[f"all{c}"], 1)
        np.subtract.at(backoff[c], first, share[c])
    pairs = first * size + second
    order = np.argsort(pairs)
    return ClassModels(numbers, words.astype(np.float32), backoff.astype(np.float32), pairs[order],
                       share[:, order].astype(np.float32))


def score_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "toxic", per_class: int = PER_CLASS) -> DataFrame:
    """``id, difference, score`` of every row: log-likelihood difference per word, and toxic probability.

    ``labels`` holds ids and 0 or 1; rows with nulls are left out.  If a class
    has no labelled text, every score is the share of toxic labels, or 0.5
    without labels.  Null texts count as empty.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("_id"), F.col(text_column).cast("binary").alias("_text"))
    known = labels.select(F.col(id_column).alias("_labelled"), F.col(label_column).cast("int").alias("_toxic")).dropna()
    totals = {r["_toxic"]: r["count"] for r in known.groupBy("_toxic").count().collect()}
    if len(totals) < 2:
        rate = float(next(iter(totals), 0.5))
        return texts.select(F.col("_id").alias(id_column), F.lit(0.0).alias("difference"), F.lit(rate).alias("score"))
    order = F.xxhash64(F.lit("sample"), "_labelled")
    learned = stored(known.where("_toxic = 0").orderBy(order).limit(per_class)
                     .union(known.where("_toxic = 1").orderBy(order).limit(per_class)))
    # A fifth of the sample is kept from the models to calibrate them, if it has both classes.
    apart = F.pmod(F.xxhash64(F.lit("apart"), "_labelled"), F.lit(5)) == 0
    unseen, seen = learned.where(apart), learned.where(~apart)
    if min(part.select("_toxic").distinct().count() for part in (unseen, seen)) < 2:
        unseen = seen = learned
    models = docs.sparkSession.sparkContext.broadcast(fit_classes(texts, seen))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [models.value.difference(x.as_py()) for x in batch["_text"]]
            yield pa.RecordBatch.from_arrays([batch["_id"], pa.array(values, pa.float64())], ["_id", "difference"])

    compared = stored(texts.mapInArrow(compare, f"_id {id_type}, difference double"))
    sample = (compared.join(F.broadcast(unseen), F.col("_id") == F.col("_labelled"))
              .select("difference", "_toxic").toPandas().sort_values("difference"))
    toxic = sample["_toxic"].to_numpy(float)
    # These rows stand for all labelled rows of their class.
    weight = np.where(toxic == 1, totals[1] / max(toxic.sum(), 1), totals[0] / max((1 - toxic).sum(), 1))
    knots = isotonic_knots(sample["difference"].to_numpy(), toxic * weight, weight)

    @F.pandas_udf(T.DoubleType())
    def probability(column):
        return type(column)(np.interp(column, *knots), dtype=float)

    return compared.select(F.col("_id").alias(id_column), "difference", probability("difference").alias("score"))


def toxicity_scores(spark, root: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels that are not held out."""
    labels = learnable(documents(spark, root, "labels"), modulus=5, held_out=0)
    return score_toxicity(documents(spark, root), labels).select(
        "doc_id", is_held_out(F.col("doc_id"), modulus=5, held_out=0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "difference")
