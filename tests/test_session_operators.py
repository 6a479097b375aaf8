"""Session operators on hand-built actions: bucket edges, sets, rounding, ties."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.functions.columns import half_up_ratio
from shoplens.operators import sessions as S
from tests.fixtures import action, actions_df, tasks_df, users_df, write_tables

PARAM = '{"startDate": ["2026-03-01"], "endDate": ["2026-03-03"]}'


def _lengths(spark, visit_lengths):
    rows = []
    for i, v in enumerate(visit_lengths):
        rows += [action(f"s{i}", seconds=0), action(f"s{i}", seconds=v)]
    return S.aggregate_sessions(actions_df(spark, rows))


def test_visit_bucket_edges(spark):
    sessions = _lengths(spark, [0, 1, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61, 180, 181, 600, 601,
                                1800, 1801, 5])
    hist = {(r["kind"], r["bucket"]): r["session_count"]
            for r in S.length_histogram(sessions).collect()}
    assert hist[("visit", "1s_3s")] == 2
    assert hist[("visit", "4s_6s")] == 3
    for b in ["7s_9s", "10s_30s", "30s_60s", "1m_3m", "3m_10m", "10m_30m"]:
        assert hist[("visit", b)] == 2
    assert hist[("visit", "30m")] == 1
    assert sum(v for (k, _), v in hist.items() if k == "visit") == 18
    assert len(hist) == 15


def test_step_bucket_edges(spark):
    rows = []
    for i, n in enumerate([1, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61]):
        rows += [action(f"s{i}", seconds=k) for k in range(n)]
    hist = {r["bucket"]: r["session_count"]
            for r in S.length_histogram(S.aggregate_sessions(actions_df(spark, rows)))
            .where("kind = 'step'").collect()}
    assert hist == {"1_3": 2, "4_6": 2, "7_9": 2, "10_30": 2, "30_60": 2, "60": 1}


def test_sets_are_exact_and_sorted(spark):
    rows = [action("s", click=12), action("s", click=1, seconds=5), action("s", keyword="hotpot"),
            action("s", keyword="pot"), action("s", keyword=""), action("s", keyword="pot "),
            action("s", user=None), action("t", user=None)]
    got = {r["session_id"]: r for r in S.aggregate_sessions(actions_df(spark, rows)).collect()}
    assert got["s"]["click_category_ids"] == [1, 12]
    assert got["s"]["search_keywords"] == ["hotpot", "pot", "pot "]
    assert got["s"]["user_id"] == 1 and got["s"]["step_length"] == 7
    assert got["s"]["visit_length"] == 5
    assert got["t"]["user_id"] is None and got["t"]["search_keywords"] == []


def test_half_up_on_exact_fraction(spark):
    df = spark.createDataFrame([(29, 200), (1, 3), (2, 3), (0, 7), (5, 0)], "c long, n long")
    got = [r[0] for r in df.select(half_up_ratio("c", "n")).collect()]
    assert got == [0.15, 0.33, 0.67, 0.0, None]


def test_funnel_counts_repeats_and_missing_as_zero(spark):
    rows = [action("s", orders="3,3,7", order_products="1,1,2"), action("s", pays=" 9 , ",
                                                                           pay_products="4,"),
            action("s", click=3), action("s", orders="3, 3")]
    got = {r["category_id"]: (r["click_count"], r["order_count"], r["pay_count"])
           for r in S.category_funnel(actions_df(spark, rows)).collect()}
    assert got == {3: (1, 4, 0), 7: (0, 1, 0), 9: (0, 0, 1)}


def test_top_categories_ties_by_id(spark):
    rows = [action("s", click=c) for c in range(20, 9, -1)]
    funnel = S.category_funnel(actions_df(spark, rows).withColumn("task_id", F.lit(1)),
                               ["task_id"])
    top = [r["category_id"] for r in S.top_categories(funnel, 10).orderBy("category_id").collect()]
    assert top == list(range(10, 20))


def test_session_leading_two_categories_detail_once(spark, tmp_path):
    from shoplens.plans import session_jobs
    rows = [action("s", click=1), action("s", click=2, seconds=1), action("s", click=2, seconds=1),
            action("u", click=1)]
    root = write_tables(
        tmp_path, user_visit_action=actions_df(spark, rows),
        user_info=users_df(spark, [(1, "u1", "n", 30, "p", "c", "male")]),
        analysis_task=tasks_df(spark, [(7, "session", PARAM)]))
    assert session_jobs.top10_session(spark, root).where("session_id = 's'").count() == 2
    detail = session_jobs.top10_session_detail(spark, root)
    assert detail.where("session_id = 's'").count() == 3
    assert detail.count() == 4


@pytest.mark.parametrize("total", [100, 1000])
def test_random_extract_meets_quotas(spark, sf001, total):
    from shoplens.plans.session_jobs import SessionTaskRun
    run = SessionTaskRun(spark, sf001)
    passing = run.passing.cache()
    picked = S.random_extract(passing, total=total, seed=3)
    assert picked.count() == picked.select("task_id", "session_id").distinct().count()
    hours = (passing.groupBy("task_id", F.to_date("start_time").alias("d"),
                             F.hour("start_time").alias("h")).count())
    pd_hours = hours.toPandas()
    per = picked.groupBy(
        "task_id", F.to_date("start_time").alias("d"), F.hour("start_time").alias("h")).count()
    got = {(r[0], r[1], r[2]): r[3] for r in per.collect()}
    for task, g in pd_hours.groupby("task_id"):
        days = g["d"].nunique()
        per_day = total // days
        n_day = g.groupby("d")["count"].sum()
        for _, r in g.iterrows():
            quota = min(r["count"], int(r["count"] / n_day[r["d"]] * per_day))
            assert got.get((task, r["d"], r["h"]), 0) == quota
    passing.unpersist()


@pytest.mark.parametrize("chunk_seconds", [1, 7, 20, 3600])
def test_page_transitions_across_chunks(spark, chunk_seconds):
    import random

    from shoplens.operators.reports import page_transitions
    rng = random.Random(chunk_seconds)
    # One long session and a few short ones, with repeated times and rows.
    rows = [action("big", seconds=rng.randint(0, 50), page=rng.randint(1, 4)) for _ in range(300)]
    rows += [action(f"s{i}", seconds=k, page=rng.randint(1, 4)) for i in range(5) for k in range(3)]
    rows += rows[:20]
    acts = actions_df(spark, rows).withColumn("task_id", F.lit(1))
    got = sorted(tuple(r) for r in page_transitions(acts, chunk_seconds).collect())
    by_session = {}
    for r in rows:
        by_session.setdefault(r[2], []).append((r[4], r[3]))
    want = []
    for sess, seq in by_session.items():
        seq.sort()
        want += [(1, sess, a[1], b[1]) for a, b in zip(seq, seq[1:])]
    assert got == sorted(want)


def test_sessions_are_not_shuffled_once_for_every_task(spark, tmp_path, capsys):
    """Sessions of several days and users meet overlapping tasks without a shuffle by task."""
    from shoplens.plans.session_jobs import SessionTaskRun
    first, second = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
    users = [(u, f"u{u}", f"n{u}", 20 + u, "engineer", "Rome", "male") for u in (1, 2)]
    root = write_tables(
        tmp_path, user_info=users_df(spark, users),
        analysis_task=tasks_df(spark, [
            (1, "session", '{"startDate": ["2026-03-02"], "endDate": ["2026-03-03"]}'),
            (2, "session", '{"startDate": ["2026-03-03"], "endDate": ["2026-03-03"]}')]),
        user_visit_action=actions_df(spark, [
            action("a", user=1, day=first, click=5), action("a", user=2, day=second, click=6),
            action("b", user=9, day=second, click=6)]))
    run = SessionTaskRun(spark, root)
    assert {(r["task_id"], r["session_id"], r["user_id"], r["age"], r["step_length"]) for r in run.passing.collect()} == {
        (1, "a", 1, 21, 2), (2, "a", 2, 22, 1)}
    assert {(r["task_id"], r["category_id"], r["c"]) for r in run.passing_counts().collect()} == {
        (1, 5, 1), (1, 6, 1), (2, 6, 1)}
    run.passing_counts().explain()
    assert "hashpartitioning(task_id" not in capsys.readouterr().out


def test_sessions_of_hours_without_quota_are_not_ranked(spark, capsys):
    """The quotas meet the sessions before these are shuffled; sessions without a time or a quota are never chosen."""
    passing = spark.sql("""select 1L as task_id, concat('s', id) as session_id, array('pot', cast(null as string)) as search_keywords,
        array(id) as click_category_ids, if(id = 0, null, timestamp'2026-03-02 10:00:00' + make_interval(0, 0, 0, 0, int(id > 8))) as start_time
        from range(10)""")
    picked = S.random_extract(passing, total=4)
    assert [(r["start_time"].hour, r["search_keywords"]) for r in picked.collect()] == [(10, "pot")] * 3
    assert S.random_extract(passing, total=0).count() == S.random_extract(passing.limit(0)).count() == 0
    picked.explain()
    plan = capsys.readouterr().out
    assert 0 < plan.index("WindowGroupLimit") < plan.index("BroadcastHashJoin")
