"""The session report job: five result tables per session task.

``run_session_report`` is the entry point a scheduler calls with task ids.
It validates the tasks before any action is read, computes the passing
sessions once and writes them as a table (cutting the lineage, so a lost
executor recomputes from that table, not from the raw log), then writes the
five results by task.  Readers take each task's newest run, so a re-run
replaces exactly the results of the tasks it ran.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import logging

from shoplens.plans.session_jobs import SessionTaskRun
from shoplens.session import work_dir
from shoplens.sources.results import read_tasks, write_task_run
from shoplens.sources.tables import Tables
from shoplens.sources.tasks import parse_task_params

log = logging.getLogger(__name__)

REPORT_TABLES = ["session_aggr_stat", "session_random_extract", "top10_category", "top10_session"]


class TaskError(ValueError):
    """An unknown task id, a task of another type, or invalid parameters."""


def check_tasks(spark: SparkSession, root: str, task_ids) -> list[int]:
    """Validate the requested session tasks (a handful of rows read from the task table)."""
    ids = [int(i) for i in task_ids]
    params = parse_task_params(Tables(spark, root).analysis_task).where(F.col("task_id").isin(ids))
    found = {r["task_id"]: r for r in params.select("task_id", "task_type", "valid").collect()}
    for i in ids:
        if i not in found:
            raise TaskError(f"unknown task id {i}")
        if found[i]["task_type"] != "session":
            raise TaskError(f"task {i} is a {found[i]['task_type']} task, not a session task")
        if not found[i]["valid"]:
            raise TaskError(f"task {i} has invalid parameters")
    return ids


def write_session_report(spark: SparkSession, root: str, out: str, task_ids=None,
                         sample_total: int = 100, seed: int = 0) -> dict[str, str]:
    """Compute and write the five tables for the given (or all valid) session tasks."""
    run = SessionTaskRun(spark, root, task_ids).materialize(spark)
    log.info("session report counters %s", run.counters())

    paths = {name: f"{out.rstrip('/')}/{name}" for name in REPORT_TABLES + ["session_detail"]}
    tasks = run.params.select("task_id")
    write_task_run(run.aggr_stat(), paths["session_aggr_stat"], tasks)
    sample = write_task_run(run.random_extract(total=sample_total, seed=seed),
                            paths["session_random_extract"], tasks)
    top_cats = write_task_run(run.top10_category(), paths["top10_category"], tasks)
    tops = write_task_run(run.top10_session(top_cats), paths["top10_session"], tasks)
    picked = tops.select("task_id", "session_id").unionByName(sample.select("task_id", "session_id"))
    write_task_run(run.detail(picked), paths["session_detail"], tasks)
    return paths


def report_row_counts(spark: SparkSession, paths: dict[str, str], task_ids=None) -> DataFrame:
    """(task_id, table_name, row_count) for the four summary tables, tasks without rows as 0."""
    stat = read_tasks(spark, paths["session_aggr_stat"]).select("task_id").distinct()
    if task_ids is not None:
        stat = stat.where(F.col("task_id").isin(list(task_ids)))
    counts = None
    for name in REPORT_TABLES:
        c = (read_tasks(spark, paths[name]).groupBy("task_id").count()
             .withColumn("table_name", F.lit(name)))
        counts = c if counts is None else counts.unionByName(c)
    grid = stat.select("task_id", F.explode(F.array(*[F.lit(n) for n in REPORT_TABLES]))
                       .alias("table_name"))
    return (grid.join(counts, ["task_id", "table_name"], "left")
            .select("task_id", "table_name",
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("row_count")))


def run_session_report(spark: SparkSession, root: str, task_ids, out: str) -> DataFrame:
    """Scheduler entry: validate ``task_ids``, write their tables, return row counts."""
    ids = check_tasks(spark, root, task_ids)
    paths = write_session_report(spark, root, out, ids)
    return report_row_counts(spark, paths, ids)


def session_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the report for every valid session task and return rows per task and table."""
    out = out or work_dir(spark, "session_report", fresh=True)
    paths = write_session_report(spark, root, out)
    return report_row_counts(spark, paths)
