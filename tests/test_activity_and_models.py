"""Retention, conversion and attribution on small logs; chunked similarities; compared models."""

import datetime as dt

import numpy as np
import pytest

from shoplens.operators import activity
from shoplens.plans import ml_jobs

START = dt.datetime(2026, 3, 1, 23, 0)
ACTIONS = ("user_id long, session_id string, action_time timestamp, search_keyword string, "
           "click_category_id long, order_category_ids string, pay_category_ids string")


def log(spark, *rows):
    """Rows of (user, session, hours after START, keyword, click, order, pay)."""
    return spark.createDataFrame(
        [(u, s, None if h is None else START + dt.timedelta(hours=h), *rest) for u, s, h, *rest in rows], ACTIONS)


def test_retention_counts_days_of_activity(spark):
    rows = [(1, "a", 0), (1, "a", 0), (1, "b", 2), (2, "c", 0), (3, "d", 30), (None, "e", 0), (4, "f", None)]
    got = activity.retention(log(spark, *((*r, None, None, None, None) for r in rows))).collect()
    day = START.date()
    assert sorted(map(tuple, got)) == [
        (day, 0, 2, 2, 1.0), (day, 1, 2, 1, 0.5), (day + dt.timedelta(days=2), 0, 1, 1, 1.0)]


def test_conversion_counts_steps_from_the_first_search_on(spark):
    actions = log(
        spark,
        (1, "a", 0, None, 5, None, None), (1, "a", 1, "lamp", None, None, None),
        (1, "a", 1, None, None, None, "7"), (2, "b", 1, "lamp", None, None, None),
        (2, "b", 2, "lamp ", None, None, None), (2, "b", 2, None, 5, None, None),
        (3, None, 1, "lamp", None, None, None), (3, "c", 1, "", None, None, None))
    got = {tuple(r) for r in activity.search_conversion(actions).collect()}
    assert got == {("lamp", 2, 1, 0, 1, 0.5), ("lamp ", 1, 1, 0, 0, 0.0)}


def test_payments_go_to_the_ad_clicked_last(spark):
    hours = [(1, 0, 1, 10), (1, 0, 2, 11), (1, 60, 3, 12), (2, 5, 4, 10), (3, 0, 5, 13)]
    clicks = spark.createDataFrame(
        [(u, START + dt.timedelta(hours=h), o, ad) for u, h, o, ad in hours],
        "user_id long, click_time timestamp, log_offset long, ad_id long")
    # Same instant, three days later without and with a newer click, repeated rows, before any click, no clicks.
    paid = [(1, 0), (1, 50), (1, 70), (1, 70), (2, 4), (2, 6), (9, 1)]
    actions = log(spark, *((u, "s", h, None, None, None, "7") for u, h in paid))
    got = {tuple(r) for r in activity.ad_attribution(clicks, actions).collect()}
    assert got == {(10, 2, 1, 1), (11, 1, 2, 1), (12, 1, 2, 1), (13, 1, 0, 0)}


def test_boundaries_give_back_the_isotonic_fit(spark, sf001):
    ends = ml_jobs.isotonic_boundaries(spark, sf001).orderBy("boundary_no").toPandas()
    fit = ml_jobs.isotonic_regression(spark, sf001).toPandas()
    assert (np.diff(ends["boundary"]) > 0).all() and (np.diff(ends["fitted"]) >= 0).all()
    assert ends["boundary"].iloc[[0, -1]].tolist() == [fit["x"].min(), fit["x"].max()]
    assert ends["fitted"].nunique() > 1 and ends["fitted"].value_counts().max() <= 2
    assert np.allclose(np.interp(fit["x"], ends["boundary"], ends["fitted"]), fit["fitted"])


def test_compared_classifiers(spark, sf001):
    rows = {r["model"]: r for r in ml_jobs.classifier_comparison(spark, sf001).collect()}
    bayes = ml_jobs.naive_bayes(spark, sf001).toPandas()
    assert len(rows) == 5 and {r["n_test"] for r in rows.values()} == {len(bayes)}
    label, prediction = bayes["label"], bayes["prediction"]
    assert rows["naive_bayes"]["accuracy"] == pytest.approx((label == prediction).mean())
    assert rows["naive_bayes"]["explained_variance"] == pytest.approx(((prediction - label.mean()) ** 2).mean())
    share = max(label.mean(), 1 - label.mean())
    for r in rows.values():
        assert r["accuracy"] == pytest.approx(1 - r["mse"]) and r["accuracy"] >= share - 0.05
        assert r["r2"] == pytest.approx(1 - r["mse"] / label.var(ddof=0))
