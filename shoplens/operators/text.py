"""Text analytics over a corpus of documents (path, text).

Tokens are kept in long form, one row per occurrence, so every statistic is a
grouped aggregation that combines map-side: term counts, document
frequencies, TF-IDF weights, rankings.  The rare-token rule joins with a
vocabulary table instead of a driver-side set.

TF-IDF counts the terms of each document before they meet the vocabulary.
Documents are dealt out in parts of a fixed size (``document_parts``), and the
vocabulary is the hashed side of the join, so a task's memory does not grow
with the corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import whitespace_tokens

# Stop words removed by the cleaning stage (28 words).
STOP_WORDS = ["the", "a", "an", "of", "or", "in", "for", "by", "on", "but", "is", "not",
              "with", "as", "was", "if", "they", "are", "this", "and", "it", "have", "from",
              "at", "my", "be", "that", "to"]

# A raw token is a run of ASCII letters, digits and underscore.
NON_WORD = r"[^A-Za-z0-9_]+"


def news_group(path) -> F.Column:
    """The path segment before the last one: corpus/<group>/<number> -> <group>."""
    return F.element_at(F.split(F.col(path) if isinstance(path, str) else path, "/"), -2)


def raw_tokens(docs: DataFrame) -> DataFrame:
    """(path, raw_pos, token): split on non-word runs, lower-cased, empty dropped."""
    return (docs.select("path", F.posexplode(F.split("text", NON_WORD)).alias("raw_pos", "token"))
            .where(F.col("token") != "")
            .withColumn("token", F.lower("token")))


def _removable(token: F.Column) -> F.Column:
    return (token.rlike("[0-9]") | token.isin(STOP_WORDS) | (F.length(token) < 2))


def kept_occurrences(docs: DataFrame) -> DataFrame:
    """(path, raw_pos, token) of tokens that survive cleaning.

    Removed: tokens with a digit, stop words, tokens shorter than two
    characters, and tokens that occur exactly once in the corpus.  Removal by
    value does not change the count of any surviving value, so counts are taken
    after the cheap filters.
    """
    cand = raw_tokens(docs).where(~_removable(F.col("token")))
    once = (cand.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") == 1).select("token"))
    return cand.join(once.hint("shuffle_hash"), "token", "left_anti")


def kept_tokens(docs: DataFrame) -> DataFrame:
    """(path, pos, token) with pos the 0-based position among the kept tokens."""
    w = Window.partitionBy("path").orderBy("raw_pos")
    return (kept_occurrences(docs).withColumn("pos", (F.row_number().over(w) - 1).cast("int"))
            .select("path", "pos", "token"))


def document_parts(docs: DataFrame, chars: int = 4_000_000) -> int:
    """Number of parts of about ``chars`` characters in a corpus, at least one for each task slot."""
    total = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    return max(docs.sparkSession.sparkContext.defaultParallelism, math.ceil(total / chars))


def term_frequencies(docs: DataFrame, parts: int) -> DataFrame:
    """(path, term, tf) of all tokens but those removable by their value, in ``parts`` parts by path."""
    tokens = raw_tokens(docs.repartition(parts, "path")).where(~_removable(F.col("token")))
    return tokens.groupBy("path", F.col("token").alias("term")).agg(F.count(F.lit(1)).alias("tf"))


def document_frequencies(tf: DataFrame) -> DataFrame:
    """(term, df, occurrences): number of documents holding each term, and how often it occurs in all."""
    return tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("occurrences"))


def tfidf(tf: DataFrame, dfs: DataFrame, n_docs: int, unseen: bool = True) -> DataFrame:
    """(path, term, tf, weight) with weight = tf * ln((N + 1) / (df + 1)).

    Terms that occur exactly once in the fit corpus, the one that ``dfs`` comes
    from, are left out.  Those that it lacks have df = 0, or are left out too
    unless ``unseen``.
    """
    known = tf.join(dfs.hint("shuffle_hash"), "term", "left" if unseen else "inner")
    return (known.where(F.col("occurrences").isNull() | (F.col("occurrences") > 1))
            .select("path", "term", "tf",
                    (F.col("tf") * F.log((F.lit(n_docs) + 1)
                                         / (F.coalesce(F.col("df"), F.lit(0)) + 1))).alias("weight")))


def top_terms(weights: DataFrame, parts: int, n: int = 10) -> DataFrame:
    """(path, rank, term, weight): the n heaviest terms per document, ties by term; sorted in ``parts`` parts."""
    w = Window.partitionBy("path").orderBy(F.desc("weight"), "term")
    return (weights.repartition(parts, "path").withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n).select("path", "rank", "term", "weight"))


def term_counts(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy(F.col("token").alias("term")).agg(
        F.count(F.lit(1)).alias("term_count"))


def ranked_terms(counts: DataFrame, label: str, n: int = 20, top: bool = True) -> DataFrame:
    """The n most (or least) frequent terms with their rank, ties by ascending term."""
    order = [F.desc("term_count") if top else F.asc("term_count"), F.asc("term")]
    picked = counts.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return picked.select(F.lit(label).alias("list"), F.row_number().over(w).cast("int").alias("rank"),
                         "term", "term_count")


def vocabulary_stages(docs: DataFrame) -> DataFrame:
    """Distinct terms after each cleaning stage: whitespace, nonword, no_digits, filtered."""
    ws = docs.select(F.explode(whitespace_tokens("text")).alias("t")).agg(
        F.count_distinct("t").alias("n")).select(F.lit("whitespace").alias("stage"), "n")
    raw = raw_tokens(docs).groupBy("token").agg(F.count(F.lit(1)).alias("c"))
    stages = raw.agg(
        F.count(F.lit(1)).alias("nonword"),
        F.count_if(~F.col("token").rlike("[0-9]")).alias("no_digits"),
        F.count_if(~_removable(F.col("token")) & (F.col("c") > 1)).alias("filtered"))
    rest = stages.selectExpr(
        "stack(3, 'nonword', nonword, 'no_digits', no_digits, 'filtered', filtered) as (stage, n)")
    return ws.unionByName(rest).select("stage", F.col("n").cast("bigint").alias("distinct_terms"))


def pair_cosines(weights: DataFrame, pairs: DataFrame) -> DataFrame:
    """Cosine of TF-IDF vectors for given (path_a, path_b) pairs.

    Only shared terms of each pair are joined; norms come from a separate
    per-document aggregate.  A pair without shared terms gets 0, and null
    when either norm is 0.  The terms of the documents at ``path_a`` are hashed
    and all others stream past them, so the side with fewer documents goes there.
    """
    norms = weights.groupBy("path").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    wa = (weights.select(F.col("path").alias("path_a"), "term", F.col("weight").alias("wa"))
          .join(pairs.select("path_a").distinct().hint("shuffle_hash"), "path_a", "left_semi"))
    wb = weights.select(F.col("path").alias("path_b"), "term", F.col("weight").alias("wb"))
    dots = (wb.join(pairs.hint("shuffle_hash"), "path_b").join(wa.hint("shuffle_hash"), ["path_a", "term"])
            .groupBy("path_a", "path_b").agg(F.sum(F.col("wa") * F.col("wb")).alias("dot")))
    na = norms.select(F.col("path").alias("path_a"), F.col("norm").alias("na"))
    nb = norms.select(F.col("path").alias("path_b"), F.col("norm").alias("nb"))
    out = (pairs.join(dots, ["path_a", "path_b"], "left").join(na, "path_a", "left")
           .join(nb, "path_b", "left"))
    denom = F.col("na") * F.col("nb")
    return out.select("path_a", "path_b",
                      F.when(denom > 0, F.coalesce(F.col("dot"), F.lit(0.0)) / denom).alias("cosine"))


def classify_by_terms(train: DataFrame, train_groups: DataFrame, new: DataFrame, new_posts: DataFrame) -> DataFrame:
    """``path, predicted_group``: multinomial naive Bayes with smoothing 1 over (path, term, weight) rows.

    ``train_groups`` has the (path, group) of every training post and
    ``new_posts`` the path of every post to classify, also those without terms.
    A term that a group lacks adds nothing to its score but the group's total,
    so posts meet only the terms that they share with a group.  What is left are
    a few numbers a group, which go into the query as constants.  Groups within
    1e-9 of the best tie, and the first by name wins.
    """
    by_term = (train.join(train_groups.hint("shuffle_hash"), "path")
               .groupBy("group", "term").agg(F.sum("weight").alias("group_weight")))
    totals = {r["group"]: r["total"] for r in by_term.groupBy("group").agg(F.sum("group_weight").alias("total")).collect()}
    posts = {r["group"]: r["count"] for r in train_groups.groupBy("group").count().collect()}
    terms, n, groups = train.select("term").distinct().count(), sum(posts.values()), sorted(posts)

    # One column a group, so that a post is one row wherever some of its terms are summed.
    shares = by_term.groupBy("term").agg(
        *(F.sum(F.when(F.col("group") == g, F.log1p("group_weight"))).alias(f"share_{i}") for i, g in enumerate(groups)))
    sums = (new.join(shares.hint("shuffle_hash"), "term", "left").groupBy("path")
            .agg(F.sum("weight").alias("weight"),
                 *(F.sum(F.col("weight") * F.col(f"share_{i}")).alias(f"shared_{i}") for i in range(len(groups)))))
    scores = F.array(*(F.struct(F.lit(g).alias("group"), (
        F.lit(math.log((posts[g] + 1) / (n + len(posts)))) + F.coalesce(f"shared_{i}", F.lit(0.0))
        - F.coalesce("weight", F.lit(0.0)) * F.lit(math.log(totals.get(g, 0.0) + terms) if terms else 0.0)).alias("score"))
        for i, g in enumerate(groups)))
    best = F.array_max("scores.score")
    return new_posts.select("path").distinct().join(sums, "path", "left").select("path", scores.alias("scores")).select(
        "path", F.array_min(F.transform(F.filter("scores", lambda s: s["score"] >= best - 1e-9 * F.abs(best)),
                                        lambda s: s["group"])).alias("predicted_group"))


def hashed_term_counts(occurrences: DataFrame, buckets: int = 1 << 18) -> DataFrame:
    """(path, bucket, term_count): token occurrences of each document summed per hash bucket."""
    from pyspark.ml.feature import HashingTF
    docs = occurrences.groupBy("path").agg(F.collect_list("token").alias("tokens"))
    hashed = HashingTF(numFeatures=buckets, inputCol="tokens", outputCol="v").transform(docs)
    # JSON is the public way from a sparse vector to its non-zero entries.
    entries = F.from_json(F.to_json(F.struct("v")),
                          "v struct<indices: array<int>, `values`: array<double>>")["v"]
    return (hashed.select("path", entries.alias("e"))
            .select("path", F.inline(F.arrays_zip("e.indices", "e.values")).alias("bucket", "n"))
            .select("path", "bucket", F.col("n").cast("bigint").alias("term_count")))
