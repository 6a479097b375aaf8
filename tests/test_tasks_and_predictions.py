"""Waiting tasks of every type, predictions from session openings, repaired tables, and quarantined rows."""

import datetime as dt
import math

from pyspark.sql import functions as F

from shoplens.operators.activity import session_openings
from shoplens.plans import ml_jobs, session_jobs, session_report
from shoplens.sources.actions import repair_actions
from shoplens.sources.tables import Tables


def test_openings_do_not_see_what_comes_later(spark):
    start = dt.datetime(2026, 3, 1, 9)

    def log(*rows):
        return spark.createDataFrame([(s, start + dt.timedelta(seconds=t), page, None, word, None, pay) for s, t, page, word, pay in rows],
                                     "session_id string, action_time timestamp, page_id long, click_category_id long, "
                                     "search_keyword string, order_category_ids string, pay_category_ids string")

    opening = [("a", 0, 1, "x", None), ("a", 60, 2, None, None), ("b", 0, 1, None, "7"), ("c", 5, 1, None, None)]
    early = {r.session_id: r for r in session_openings(log(*opening)).collect()}
    late = {r.session_id: r for r in session_openings(log(*opening, ("a", 61, 3, "y", "8"), ("c", 70, 9, None, None))).collect()}
    assert set(early) == set(late) == {"a", "c"}
    assert late["a"].paid and not early["a"].paid and not late["c"].paid
    assert all(early[s][2:] == late[s][2:] for s in early) and early["a"].steps == 2 and early["a"].searches == 1


def test_predictions_are_no_worse_than_the_share_of_payers(spark, sf001):
    rows = ml_jobs.purchase_prediction(spark, sf001).collect()
    openings = session_openings(Tables(spark, sf001).user_visit_action)
    train = ml_jobs.split(openings, 0.3, 1234, "session_id")[0]
    share = train.agg(F.avg(F.col("paid").cast("int"))).first()[0]

    def loss(score, paid):
        return -math.log(min(max(score if paid else 1 - score, 0.001), 0.999))

    assert len(rows) > 500 and all(0 <= r.score <= 1 for r in rows)
    assert sum(loss(r.score, r.paid) - loss(share, r.paid) for r in rows) / len(rows) <= 0.02


def test_a_repaired_table_needs_no_repair(spark, odd):
    once = repair_actions(Tables(spark, odd).user_visit_action)
    again = repair_actions(once.drop("deliveries", "delivered"))
    assert again.count() == once.count()
    assert again.where("deliveries > 1 or delivered > date").count() == 0


def test_model_details_agree_with_the_models(spark, sf001):
    fit = ml_jobs.linear_regression(spark, sf001).first()
    errors = [r[0] for r in ml_jobs.linear_regression_residuals(spark, sf001).collect()]
    assert abs(math.sqrt(sum(e * e for e in errors) / len(errors)) - fit.rmse) < 1e-6 * fit.rmse
    rows = spark.createDataFrame(ml_jobs.kmeans(spark, sf001).collect()).join(ml_jobs.libsvm_parse(spark, sf001), "line_no")
    means = {tuple(round(x, 6) for x in r.m) for r in rows.groupBy("cluster").agg(
        F.array(*(F.avg(F.col("features")[i]) for i in range(ml_jobs.NUM_FEATURES))).alias("m")).collect()}
    assert means == {tuple(round(x, 6) for x in r.centre) for r in ml_jobs.kmeans_centres(spark, sf001).collect()}
    mixtures = ml_jobs.lda_document_mixtures(spark, sf001).collect()
    assert all(len(r.mixture) == 8 and abs(sum(r.mixture) - 1) < 1e-6 for r in mixtures)


def test_rate_strings_hold_every_step(spark, sf001):
    rates = {}
    for r in session_jobs.page_split_convert_rate(spark, sf001).orderBy("task_id", "step").collect():
        rate = "null" if r.rate is None else f"{r.rate:.4f}"
        rates.setdefault(r.task_id, []).append(f"{r.from_page}_{r.to_page}={rate}")
    got = {r.task_id: r.convert_rate for r in session_jobs.page_convert_rate_strings(spark, sf001).collect()}
    assert got == {task: "|".join(steps) for task, steps in rates.items()}
