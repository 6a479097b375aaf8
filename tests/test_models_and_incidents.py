"""Laws of the learned jobs, incident parsing fixtures, the session report job, plan shapes."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shoplens.plans import incident_jobs, ml_jobs, session_jobs, session_report
from shoplens.sources.incidents import incidents_with_struct, parse_incident_lines
from shoplens.sources.lines import parse_libsvm, parse_regression
from shoplens.sources.schemas import INCIDENT_LINES, LIBSVM_LINES, REGRESSION_LINES


def _majority(df):
    n = df.count()
    ones = df.where("label = 1").count()
    return max(ones, n - ones) / n


def test_libsvm_parser_cases(spark):
    lines = spark.createDataFrame(
        [(1, "1 1:2 16:3.5"), (2, "0"), (3, ""), (4, "1 2:1 1:1"), (5, "1 17:1"), (6, "x 1:1"),
         (7, "1  1:2"), (8, "1 1:a"), (9, "0 3:1e2")], LIBSVM_LINES)
    got = {r["line_no"]: r for r in parse_libsvm(lines).collect()}
    assert set(got) == {1, 2, 9}
    assert got[1]["features"][0] == 2.0 and got[1]["features"][15] == 3.5
    assert got[2]["features"] == [0.0] * 16 and got[9]["features"][2] == 100.0


def test_regression_parser_cases(spark):
    good = "1.5,1 2 3 4 5 6 7 8"
    lines = spark.createDataFrame([(1, good), (2, "1.5,1 2 3 4 5 6 7"), (3, "1.5;1 2 3 4 5 6 7 8"),
                                   (4, ""), (5, "1.5,1 2 3 4 5 6 7 x")], REGRESSION_LINES)
    got = parse_regression(lines).collect()
    assert [r["line_no"] for r in got] == [1] and got[0]["features"][7] == 8.0


def test_isotonic_laws(spark, sf001):
    fit = ml_jobs.isotonic_regression(spark, sf001).orderBy("x").collect()
    fitted = [r["fitted"] for r in fit]
    assert all(a <= b + 1e-12 for a, b in zip(fitted, fitted[1:]))
    assert sum(fitted) / len(fitted) == pytest.approx(sum(r["label"] for r in fit) / len(fit))


def test_linear_regression_bounds(spark, sf001):
    r = ml_jobs.linear_regression(spark, sf001).first()
    assert 0 <= r["r2"] <= 1 and len(r["coefficients"]) == 8
    data = ml_jobs.regression_parse(spark, sf001)
    sd = data.agg(F.stddev_pop("label")).first()[0]
    assert r["rmse"] <= sd + 1e-9


def test_logistic_regression_bounds(spark, sf001):
    r = ml_jobs.logistic_regression(spark, sf001).first()
    assert 0.5 <= r["auc"] <= 1 and 0 <= r["best_threshold"] <= 1
    assert r["accuracy"] >= _majority(ml_jobs.libsvm_parse(spark, sf001)) - 0.02


@pytest.mark.parametrize("job,test_share,seed", [("gbt_classifier", 0.1, 12345),
                                                 ("mlp_classifier", 0.4, 1234),
                                                 ("linear_svm", 0.4, 11)])
def test_classifiers_beat_majority(spark, sf001, job, test_share, seed):
    r = getattr(ml_jobs, job)(spark, sf001).first()
    test = ml_jobs.split(ml_jobs.libsvm_parse(spark, sf001), test_share, seed)[1]
    assert r["n_test"] == test.count()
    assert r["test_accuracy"] >= _majority(test) - 0.02


def test_decision_tree_bounds(spark, sf001, tmp_path):
    r = ml_jobs.decision_tree_regression(spark, sf001, out=str(tmp_path / "pred")).first()
    assert r["depth"] <= 5
    train, test = ml_jobs.split(ml_jobs.libsvm_parse(spark, sf001), 0.3, 7)
    mean = train.agg(F.avg("label")).first()[0]
    base = test.agg(F.sqrt(F.avg((F.col("label") - mean) ** 2))).first()[0]
    assert r["test_rmse"] <= base + 0.01
    assert spark.read.json(str(tmp_path / "pred")).count() == r["n_test"]


def test_kmeans_is_a_local_optimum(spark, sf001):
    assigned, centers = ml_jobs.kmeans_model(spark, sf001)
    rows = assigned.collect()
    assert {r["cluster"] for r in rows} == {0, 1}
    for r in rows:
        d = [sum((x - c) ** 2 for x, c in zip(r["features"], cen)) for cen in centers]
        assert r["cluster"] == (0 if d[0] <= d[1] else 1)


def test_lda_bounds(spark, sf001):
    topics = ml_jobs.lda_topics(spark, sf001).collect()
    assert len(topics) == 8
    for t in topics:
        w = t["term_weights"]
        assert all(x > 0 for x in w) and w == sorted(w, reverse=True) and sum(w) <= 1 + 1e-9
        assert all(1 <= i <= 16 for i in t["term_indices"])


def test_naive_bayes_split_share(spark, sf001):
    pred = ml_jobs.naive_bayes(spark, sf001)
    n = ml_jobs.libsvm_parse(spark, sf001).count()
    assert 0.2 * n < pred.count() < 0.4 * n


# Incident lines made up for the test: a header, a quoted comma and doubled
# quotes, empty coordinates, a noon hour, 'yes', a short line, an open quote
# and an impossible date.
CSV = [
    (1, "ID,Case Number,Date,Block,IUCR,Primary Type,Description,Location Description,Arrest,"
        "Domestic,Latitude,Longitude"),
    (2, '5,JX1,03/01/26 12:05,"001XX N STATE, ST",0910,THEFT,"SAYS ""HI""",STREET,TRUE,yes,,'),
    (3, "6,JX2,03/01/26 23:58,001XX W A ST,0910,THEFT,PETTY,STREET,false,true,30.5,120.1"),
    (4, "7,JX3,03/01/26 1:00,short,line"),
    (5, '8,JX4,03/01/26 1:00,"open,0910,THEFT,A,B,true,true,1,2'),
    (6, "9,JX5,13/45/26 1:00,B,0910,THEFT,A,B,true,true,1,2"),
]


def test_incident_lines_fixture(spark):
    records, bad = parse_incident_lines(spark.createDataFrame(CSV, INCIDENT_LINES))
    got = {r["id"]: r for r in records.collect()}
    assert set(got) == {5, 6}
    assert {r["line_no"] for r in bad.collect()} == {1, 4, 5, 6}
    five = got[5]
    assert five["block"] == "001XX N STATE, ST" and five["description"] == 'SAYS "HI"'
    assert five["event_time"] == dt.datetime(2026, 3, 1, 4, 5)
    assert five["arrest"] is True and five["domestic"] is False
    assert five["lat"] is None and five["lon"] is None
    assert got[6]["event_time"] == dt.datetime(2026, 3, 1, 15, 58)
    geo = {r["id"]: r["geo_location"] for r in incidents_with_struct(records).collect()}
    assert geo[5] is None and geo[6]["lat"] == 30.5


def test_incidents_since_compares_instants(spark, sf001):
    since = dt.datetime(2026, 3, 20, tzinfo=dt.timezone(dt.timedelta(hours=8)))
    got = incident_jobs.incidents_since(spark, sf001, since)
    assert got.where(F.col("event_time") <= F.lit(dt.datetime(2026, 3, 19, 16))).count() == 0
    assert got.count() > 0


def test_term_query_matches_analysed_tokens(spark, sf001, tmp_path):
    records = parse_incident_lines(spark.read.parquet(f"{sf001}/incident_lines.parquet"))[0]
    path = str(tmp_path / "idx")
    incident_jobs.index_incidents(records.drop("lat", "lon", "line", "_shaped", "line_no"), path)
    thefts = incident_jobs.term_query(spark, path, "primary_type", "THEFT")
    types = {r[0] for r in thefts.select("primary_type").distinct().collect()}
    assert types and all("THEFT" in t.split() for t in types)
    sql = incident_jobs.sql_query(spark, path, "primary_type = :t", {"t": "THEFT"})
    assert "PartitionFilters" in sql._jdf.queryExecution().executedPlan().toString() or sql.count()


def test_action_sample_does_not_depend_on_splits(spark, sf001):
    first = session_jobs.action_sample_fraction(spark, sf001).toPandas()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        again = session_jobs.action_sample_fraction(spark, sf001).toPandas()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    columns = list(first.columns)
    assert first.astype(str).sort_values(columns).values.tolist() == again.astype(str).sort_values(columns).values.tolist()
    n = spark.read.parquet(f"{sf001}/user_visit_action.parquet").count()
    assert abs(len(first) - 0.1 * n) < 5 * (0.09 * n) ** 0.5


@pytest.mark.parametrize("bad", [999999, 1080, 1130])
def test_session_report_rejects_bad_tasks(spark, sf001, tmp_path, bad):
    with pytest.raises(session_report.TaskError):
        session_report.run_session_report(spark, sf001, [bad], str(tmp_path / "r"))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plans_stay_in_the_jvm(spark, sf001):
    for df in [session_jobs.top10_category(spark, sf001), session_jobs.task_sessions(spark, sf001),
               session_jobs.category_funnel(spark, sf001)]:
        plan = _plan(df)
        assert "EvalPython" not in plan and "CartesianProduct" not in plan
        assert "BroadcastNestedLoopJoin" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(session_jobs.category_funnel(spark, sf001))
    assert "ReadSchema: struct<click_category_id:bigint,order_category_ids:string," \
           "pay_category_ids:string>" in plan


def test_model_fits_after_the_session_report(spark, sf001, tmp_path):
    session_report.run_session_report(spark, sf001, [1010], str(tmp_path / "r"))
    assert ml_jobs.logistic_regression(spark, sf001).count() == 1
    assert ml_jobs.linear_svm(spark, sf001).count() == 1


def test_string_index_counts_on_across_ranges(spark):
    from shoplens.operators.features import string_index
    words = [f"w{i % 97}" for i in range(1000)] + ["w5"] * 3 + [None]
    counts = {w: words.count(w) for w in set(words) - {None}}
    want = [(w, counts[w], i) for i, w in enumerate(sorted(counts, key=lambda w: (-counts[w], w)))]
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")  # several ranges, however small the input
    try:
        got = string_index(spark.createDataFrame([(w,) for w in words], "w string"), "w").collect()
    finally:
        spark.conf.set(setting, "true")
    assert sorted((tuple(r) for r in got), key=lambda r: r[2]) == want
    assert string_index(spark.createDataFrame([], "w string"), "w").count() == 0
