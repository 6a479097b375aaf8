"""Running totals over many ranges, exact samples, flow walks, file layout, ROC and silhouettes."""

import datetime as dt
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from shoplens.operators import activity, layout, models, reports, sampling
from shoplens.plans import ml_jobs, session_jobs
from shoplens.sources.tables import Tables


def test_exact_sample(spark):
    rows = [(i % 300 if i % 3 else 7, None if i % 5 else i) for i in range(3000)] + [(1, None), (None, 1)] * 40
    table = spark.createDataFrame(rows, "a int, b int")
    held = Counter(rows)
    for n in (0, 1, 250, 3079, 5000):
        got = Counter(map(tuple, sampling.sample_exact(table.repartition(3), n, 1).collect()))
        assert got.total() == min(n, len(rows)) and not got - held
    first, again, other = (Counter(map(tuple, sampling.sample_exact(t, 600, seed).collect()))
                           for t, seed in ((table.repartition(5), 1), (table.orderBy("b"), 1), (table, 2)))
    assert first == again != other
    sevens = sum(n for (a, _), n in first.items() if a == 7)
    share = sum(n for (a, _), n in held.items() if a == 7) / len(rows)
    assert abs(sevens / 600 - share) < 5 * (share * (1 - share) / 600) ** 0.5


def test_walks_along_a_flow(spark):
    flows = {1: [1, 2, 1, 3], 2: [4, 4]}
    sessions = {"whole": [9, 1, 2, 1, 3], "restart": [1, 2, 1, 2, 1, 3], "detour": [1, 9, 2], "twice": [1, 1, 2],
                "none": [2, 3], "late": [2, 1], "fours": [4, 4, 4], "long": [1, 2, 1] * 200}
    rows = [(t, s, dt.datetime(2026, 3, 1) + dt.timedelta(seconds=i), page)
            for t in flows for s, pages in sessions.items() for i, page in enumerate(pages)]
    got = reports.flow_depths(
        spark.createDataFrame(rows, "task_id long, session_id string, action_time timestamp, page_id long"),
        spark.createDataFrame(list(flows.items()), "task_id long, target_page_flow array<long>"))
    want = set()
    for t, flow in flows.items():
        for s, pages in sessions.items():
            depth = max(n for n in range(len(flow) + 1) for i in range(len(pages)) if pages[i:i + n] == flow[:n])
            want |= {(t, s, depth, depth == len(flow))} if depth else set()
    assert {tuple(r) for r in got.collect()} == want


def test_no_file_mixes_groups(spark, tmp_path):
    table = spark.range(1000).withColumn("steps", (F.col("id") % 7).cast("int")).withColumn("group_no", layout.length_group("steps"))
    stored = layout.write_grouped(table, f"{tmp_path}/t", "group_no", 3, files_per_group=2)
    files = [{tuple(r) for r in spark.read.parquet(f"{tmp_path}/t/{f}").select("group_no").distinct().collect()}
             for f in os.listdir(tmp_path / "t") if f.endswith(".parquet")]
    assert len(files) >= 6 and all(len(groups) <= 1 for groups in files) and stored.count() == 1000
    assert {(r.steps, r.group_no) for r in stored.collect()} == {(0, 2), (1, 2), (2, 1), (3, 1), (4, 0), (5, 0), (6, 0)}


def test_histograms_merge_into_any_range_of_days(spark, sf001):
    actions = Tables(spark, sf001).user_visit_action
    daily = activity.daily_category_clicks(actions)
    got = {r.user_id: r.clicks for r in activity.clicks_between(daily, "2026-03-05", "2026-03-19").collect()}
    want = {}
    for r in actions.where("date between '2026-03-05' and '2026-03-19' and user_id is not null and "
                           "click_category_id is not null").select("user_id", "click_category_id").collect():
        want.setdefault(r.user_id, Counter())[r.click_category_id] += 1
    assert got == want


def test_roc_points_enclose_the_reported_area(spark, sf001):
    points = sorted(ml_jobs.roc_points(spark, sf001).collect(), key=lambda r: -r.threshold)
    assert all(a.true_positives <= b.true_positives and a.false_positives <= b.false_positives
               for a, b in zip(points, points[1:]))
    assert points[-1].tpr == points[-1].fpr == 1.0
    area = np.trapezoid([0, *(p.tpr for p in points)], [0, *(p.fpr for p in points)])
    assert area == pytest.approx(ml_jobs.logistic_regression(spark, sf001).first().auc, abs=1e-3)


def test_roc_counts_of_tied_scores_and_one_class(spark):
    scored = spark.createDataFrame([(0.9, 1), (0.9, 0), (0.5, 1), (0.1, 0), (0.1, 0)], "score double, label int")
    got = {r.threshold: (r.true_positives, r.false_positives, r.f1) for r in models.roc_curve(scored).collect()}
    assert got == {0.9: (1, 1, 0.5), 0.5: (2, 1, 0.8), 0.1: (2, 3, pytest.approx(4 / 7))}
    assert {r.fpr for r in models.roc_curve(scored.where("label = 1")).collect()} == {None}


def test_silhouettes_equal_all_pairs_and_the_evaluator(spark):
    draw = np.random.default_rng(3)
    points = np.concatenate([draw.normal(0, 1, (30, 2)), draw.normal(4, 1, (20, 2)), [[50.0, 50.0]]])
    cluster = [0] * 30 + [1] * 20 + [2]
    table = spark.createDataFrame([(p.tolist(), c) for p, c in zip(points, cluster)], "features array<double>, cluster int")
    far = ((points[:, None] - points[None]) ** 2).sum(2)
    means = {}
    for i, c in enumerate(cluster):
        to = [far[i][[j for j, d in enumerate(cluster) if d == k and j != i]] for k in range(3)]
        a, b = (to[c].mean() if len(to[c]) else 0), min(t.mean() for k, t in enumerate(to) if k != c)
        means.setdefault(c, []).append((b - a) / max(a, b) if len(to[c]) else 0.0)
    got = {r.cluster: (r.row_count, r.silhouette) for r in models.cluster_silhouettes(table, 2).collect()}
    assert got == {c: (len(v), pytest.approx(np.mean(v))) for c, v in means.items()}
    whole = ClusteringEvaluator(featuresCol="v", predictionCol="cluster").evaluate(table.withColumn("v", array_to_vector("features")))
    assert sum(n * s for n, s in got.values()) / len(points) == pytest.approx(whole)
    assert models.cluster_silhouettes(table.where("cluster = 0"), 2).first().silhouette == 0


def test_dates_do_not_follow_the_session_zone(spark, sf001):
    def hours():
        return sorted(map(tuple, session_jobs.session_hourly_counts(spark, sf001).collect()))

    want = hours()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert hours() == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
