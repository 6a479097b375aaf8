"""Text hashing and vectors, item similarities and CF on hand-made ratings, basket mining."""

import math

import pytest
from pyspark.sql import functions as F
from shoplens.operators import text as X
from shoplens.plans import text_jobs
from shoplens.sources.schemas import POSTS, RATINGS
from tests.fixtures import write_tables


def test_hashed_counts_use_the_buckets_of_hashing_tf(spark):
    from pyspark.ml.feature import HashingTF
    terms = ["a", "ab", "abc", "abcd", "abcde", "spark", "héllo", "日本語", "x" * 37]
    rows = [("p", t) for t in terms] + [("p", "ab"), ("q", "spark")]
    want, tf = {}, HashingTF(numFeatures=1 << 18)
    for path, term in rows:
        key = path, tf.indexOf(term)
        want[key] = want.get(key, 0) + 1
    got = X.hashed_term_counts(spark.createDataFrame(rows, "path string, token string")).collect()
    assert {(r["path"], r["bucket"]): r["term_count"] for r in got} == want and len(got) == len(want)
    few = X.hashed_term_counts(spark.createDataFrame(rows, "path string, token string"), 2)
    assert sum(r["term_count"] for r in few.collect()) == len(rows)


def test_hashed_counts_sum_to_kept_tokens(spark, sf001):
    hashed = text_jobs.text_hashing_tf(spark, sf001).groupBy("path").agg(F.sum("term_count").alias("n"))
    kept = text_jobs.post_tokens(spark, sf001).groupBy("path").agg(F.count("*").alias("n"))
    assert hashed.exceptAll(kept).count() == 0 and kept.exceptAll(hashed).count() == 0


def test_tokens_split_on_ascii_word_characters(spark):
    docs = spark.createDataFrame(
        [("g/1", "Café CAFÉ naïve x1 ab ab the zz_top zz_top a1b2"), ("g/2", "ab zz_top once")], POSTS)
    kept = {(r["path"], r["pos"], r["token"]) for r in X.kept_tokens(docs).collect()}
    assert kept == {("g/1", 0, "caf"), ("g/1", 1, "caf"), ("g/1", 2, "ab"), ("g/1", 3, "ab"),
                    ("g/1", 4, "zz_top"), ("g/1", 5, "zz_top"), ("g/2", 0, "ab"),
                    ("g/2", 1, "zz_top")}


def test_word2vec_bounds(spark, sf001):
    vecs = text_jobs.text_word2vec(spark, sf001).collect()
    assert len(vecs) == spark.read.parquet(f"{sf001}/posts.parquet").count()
    assert all(len(r["vector"]) == 3 and all(math.isfinite(x) for x in r["vector"]) for r in vecs)


def _fixture_ratings(spark):
    rows = [(1, 1, 5.0), (1, 2, 3.0), (2, 1, 4.0), (2, 2, 1.0), (2, 3, 2.0), (3, 2, 2.0),
            (3, 3, 5.0), (3, 3, 1.0), (1, None, 4.0), (2, 3, None)]
    return spark.createDataFrame([(u, i, r, None) for u, i, r in rows], RATINGS)


def test_fp_growth_on_small_baskets(spark):
    from pyspark.ml.fpm import FPGrowth
    baskets = spark.createDataFrame([("a", [1, 2, 5]), ("b", [1, 2, 3, 5]), ("c", [1, 2])],
                                    "session_id string, items array<bigint>")
    model = FPGrowth(itemsCol="items", minSupport=0.5, minConfidence=0.6).fit(baskets)
    sets = {tuple(sorted(r["items"])): r["freq"] for r in model.freqItemsets.collect()}
    assert sets == {(1,): 3, (2,): 3, (1, 2): 3, (5,): 2, (1, 5): 2, (2, 5): 2, (1, 2, 5): 2}
    assert model.associationRules.count() == 9


def _many_posts(spark, tmp_path):
    """Made-up posts of two groups, one of them with a word that nobody else uses."""
    rows = [(f"c/{'ab'[i % 2]}/{i}", f"word{'xy'[i % 2]} shared shared term{'abcde'[i % 5]}") for i in range(40)]
    return write_tables(tmp_path, posts=spark.createDataFrame(
        [(p, t.replace("word", "kind")) for p, t in rows] + [("c/a/99", "lonely shared")], POSTS))


@pytest.mark.parametrize("job", ["post_tfidf", "text_tfidf_range", "text_tfidf_score_new"])
def test_weighing_terms_sorts_no_occurrences(spark, tmp_path, capsys, job):
    getattr(text_jobs, job)(spark, _many_posts(spark, tmp_path)).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_parts_of_a_corpus_grow_with_its_text(spark):
    docs = spark.range(50).selectExpr("string(id) as path", "repeat('ab ', 100) as text")
    assert X.document_parts(docs, 100) == 150
    assert X.document_parts(docs) == spark.sparkContext.defaultParallelism


def test_keywords_are_ranked_in_parts_of_the_corpus(spark, tmp_path, capsys):
    root = _many_posts(spark, tmp_path)
    top = text_jobs.text_keywords(spark, root)
    top.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" not in plan and plan.count("REPARTITION_BY_NUM") >= 2
    assert {r["term"] for r in top.where("path = 'c/a/99'").collect()} == {"shared"}


def test_classifier_sums_each_post_in_one_row(spark, capsys):
    rows = [("a/1", "x", 2.0), ("a/2", "x", 1.0), ("b/1", "y", 3.0)]
    train = spark.createDataFrame(rows, "path string, term string, weight double")
    groups = spark.createDataFrame([("a/1", "a"), ("a/2", "a"), ("b/1", "b")], "path string, group string")
    new = spark.createDataFrame([("n/1", "y", 1.0), ("n/2", "x", 1.0)], "path string, term string, weight double")
    posts = spark.createDataFrame([("n/1",), ("n/2",), ("n/3",)], "path string")
    found = X.classify_by_terms(train, groups, new, posts)
    found.explain()
    assert "collect_list" not in capsys.readouterr().out
    assert {tuple(r) for r in found.collect()} == {("n/1", "b"), ("n/2", "a"), ("n/3", "a")}


def test_cosines_hash_the_first_posts(spark, tmp_path, capsys):
    cosines = text_jobs.text_cosine_similarity(spark, _many_posts(spark, tmp_path))
    cosines.explain()
    assert capsys.readouterr().out.count("ShuffledHashJoin") >= 3
    got = {r["path_b"]: r["cosine"] for r in cosines.collect()}
    assert len(got) == 39 and got.pop("c/a/99") is None  # its one kept word is in every post
    assert all(0 <= c <= 1 + 1e-9 for c in got.values())
