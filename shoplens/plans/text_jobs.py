"""Text jobs over the post corpus: tokens, TF-IDF and the reports built on them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import text as X
from shoplens.operators.recommend import split_by_hash
from shoplens.session import work_dir
from shoplens.sources.results import write_run
from shoplens.sources.tables import Tables
from shoplens.sources.text import read_whole_documents

log = logging.getLogger(__name__)


def _posts(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).posts


def _tfidf(posts: DataFrame) -> DataFrame:
    parts = X.document_parts(posts)
    tf = X.term_frequencies(posts, parts)
    return X.tfidf(tf, X.document_frequencies(tf), posts.count())


def corpus_group_counts(spark: SparkSession, root: str) -> DataFrame:
    """Posts per news group, cross-posted copies included."""
    return (_posts(spark, root).groupBy(X.news_group("path").alias("news_group"))
            .agg(F.count(F.lit(1)).alias("doc_count")))


def post_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned lower-case tokens of every post with their position."""
    return X.kept_tokens(_posts(spark, root))


def post_tfidf(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF weight of every cleaned term of every post (no length normalisation)."""
    return _tfidf(_posts(spark, root))


def text_vocabulary_stages(spark: SparkSession, root: str) -> DataFrame:
    """Distinct terms after each cleaning stage."""
    return X.vocabulary_stages(_posts(spark, root))


def text_term_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Twenty most and least frequent terms before and after cleaning."""
    posts = _posts(spark, root)
    raw = X.term_counts(X.raw_tokens(posts))
    clean = X.term_counts(X.kept_occurrences(posts))
    parts = [X.ranked_terms(raw, "top_raw"), X.ranked_terms(raw, "bottom_raw", top=False),
             X.ranked_terms(clean, "top_clean"), X.ranked_terms(clean, "bottom_clean", top=False)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def text_tfidf_range(spark: SparkSession, root: str) -> DataFrame:
    """Smallest and largest TF-IDF weight in the corpus."""
    return post_tfidf(spark, root).agg(F.min("weight").alias("min_weight"),
                                       F.max("weight").alias("max_weight"))


def text_tfidf_score_new(spark: SparkSession, root: str, group: str | None = None) -> DataFrame:
    """Weigh one group's posts with document frequencies fitted on all other posts."""
    posts = _posts(spark, root).withColumn("_g", X.news_group("path"))
    if group is None:
        group = posts.agg(F.min("_g")).first()[0]
    fit = posts.where(F.col("_g") != group).drop("_g")
    new = posts.where(F.col("_g") == group).drop("_g")
    parts = X.document_parts(posts)
    return X.tfidf(X.term_frequencies(new, parts), X.document_frequencies(X.term_frequencies(fit, parts)),
                   fit.count())


def post_group_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Learn from the terms of 70 percent of the posts which group they belong to, and classify the others."""
    train, test = split_by_hash(_posts(spark, root), F.col("path"), 1234, 0.3)
    parts = X.document_parts(train)
    terms = X.term_frequencies(train, parts)
    frequencies, n = X.document_frequencies(terms), train.count()
    group = X.news_group("path").alias("group")
    # Stored, as the classifier reads the weights it learns from several times.
    weights = write_run(X.tfidf(terms, frequencies, n), work_dir(spark, "post_group_terms", fresh=True))
    predicted = X.classify_by_terms(
        weights, train.select("path", group),
        X.tfidf(X.term_frequencies(test, parts), frequencies, n, unseen=False), test.select("path"))
    found = write_run(test.select("path", group.alias("actual_group")).join(predicted, "path"),
                      work_dir(spark, "post_groups", fresh=True))
    log.info("share of held-out posts classified rightly: %s",
             found.agg(F.avg((F.col("actual_group") == F.col("predicted_group")).cast("int"))).first()[0])
    return found


def text_cosine_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Cosine of every post with the first post (smallest path) of its group."""
    posts = _posts(spark, root)
    g = posts.select("path", X.news_group("path").alias("g"))
    first = g.groupBy("g").agg(F.min("path").alias("path_a"))
    pairs = (g.join(first, "g").where(F.col("path") != F.col("path_a"))
             .select("path_a", F.col("path").alias("path_b")))
    # Stored, as both sides of each pair and the norms read the weights.
    weights = write_run(_tfidf(posts), work_dir(spark, "cosines", fresh=True))
    return X.pair_cosines(weights, pairs)


def text_keywords(spark: SparkSession, root: str) -> DataFrame:
    """The ten heaviest TF-IDF terms of each post."""
    return X.top_terms(post_tfidf(spark, root), X.document_parts(_posts(spark, root)), 10)


def text_hashing_tf(spark: SparkSession, root: str) -> DataFrame:
    """Term frequencies of each post hashed into 2^18 buckets."""
    return X.hashed_term_counts(X.kept_occurrences(_posts(spark, root)))


def text_word2vec(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Three-dimensional word vectors; each post is the mean of its tokens' vectors."""
    from pyspark.ml.feature import Word2Vec
    from pyspark.ml.functions import vector_to_array
    posts = _posts(spark, root)
    toks = X.kept_tokens(posts)
    seqs = (toks.groupBy("path").agg(F.array_sort(F.collect_list(F.struct("pos", "token")))
                                     .alias("s"))
            .select("path", F.transform("s", lambda x: x["token"]).alias("tokens")))
    docs = posts.select("path").join(seqs, "path", "left").select(
        "path", F.coalesce(F.col("tokens"), F.array().cast("array<string>")).alias("tokens"))
    model = Word2Vec(vectorSize=3, minCount=0, seed=seed, inputCol="tokens", outputCol="vec",
                     numPartitions=spark.sparkContext.defaultParallelism).fit(docs)
    return model.transform(docs).select("path", vector_to_array("vec").alias("vector"))


def whole_text_tfidf(spark: SparkSession, pattern: str) -> DataFrame:
    """TF-IDF over a folder tree of text files, one document per file."""
    return _tfidf(read_whole_documents(spark, pattern))

