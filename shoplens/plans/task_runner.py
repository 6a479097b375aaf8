"""Run the analysis tasks that are waiting, whatever their type, and record how each ended."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans.session_jobs import area_top3_product, page_split_convert_rate
from shoplens.plans.session_report import report_row_counts, write_session_report
from shoplens.session import work_dir
from shoplens.sources.results import read_newest, write_run
from shoplens.sources.tables import Tables
from shoplens.sources.tasks import parse_task_params

log = logging.getLogger(__name__)

WAITING = "created"
STATUS_SCHEMA = "task_id long, task_status string, start_time string, finish_time string"


def _session_rows(spark: SparkSession, root: str, out: str, ids: list[int]) -> DataFrame:
    counts = report_row_counts(spark, write_session_report(spark, root, f"{out}/session", ids), ids)
    return counts.groupBy("task_id").agg(F.sum("row_count").alias("n"))


def _page_rows(spark: SparkSession, root: str, out: str, ids: list[int]) -> DataFrame:
    return page_split_convert_rate(spark, root, f"{out}/page", ids).groupBy("task_id").agg(F.count("*").alias("n"))


def _area_rows(spark: SparkSession, root: str, out: str, ids: list[int]) -> DataFrame:
    return area_top3_product(spark, root, f"{out}/area", ids).groupBy("task_id").agg(F.count("*").alias("n"))


REPORTS: dict[str, Callable[[SparkSession, str, str, list[int]], DataFrame]] = {
    "session": _session_rows, "page": _page_rows, "area": _area_rows}


def waiting_tasks(spark: SparkSession, root: str, out: str) -> DataFrame:
    """``task_id, task_type, runnable`` of tasks that wait and that no earlier run under ``out`` has done."""
    # An empty run makes sure that there is a table to read.
    write_run(spark.createDataFrame([], STATUS_SCHEMA), f"{out}/task_status")
    done = read_newest(spark, f"{out}/task_status", "task_id").select("task_id")
    tasks = Tables(spark, root).analysis_task
    runnable = (F.col("valid") & F.col("task_type").isin(list(REPORTS))
                & ((F.col("task_type") != "page") | F.coalesce(F.size("target_page_flow") >= 2, F.lit(False))))
    return (parse_task_params(tasks.where(F.col("task_status") == WAITING)).join(done, "task_id", "left_anti")
            .select("task_id", "task_type", F.coalesce(runnable, F.lit(False)).alias("runnable")))


def _report(spark: SparkSession, root: str, out: str, kind: str, ids: list[int]) -> dict[int, int]:
    """Rows of each task's report; tasks that fail are missing.  One that fails in company runs again alone."""
    try:
        found = {r["task_id"]: r["n"] for r in REPORTS[kind](spark, root, out, ids).collect()}
        return {i: found.get(i, 0) for i in ids}
    except Exception:
        log.exception("%s tasks %s failed", kind, ids)
        return {} if len(ids) == 1 else {k: n for i in ids for k, n in _report(spark, root, out, kind, [i]).items()}


def run_waiting_tasks(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Run all waiting tasks and return ``task_id, task_type, outcome, result_rows``.

    Tasks of a type share their passes over the log.  Results and the new status
    of every task are added to the tables under ``out``; the task table itself
    stays as it is, and the next run with the same ``out`` leaves these tasks out.
    """
    tasks = waiting_tasks(spark, root, out).collect()
    outcomes, statuses = [], []
    for kind in sorted({t["task_type"] for t in tasks}):
        started = time.strftime("%Y-%m-%d %H:%M:%S", time.gmtime())
        own = [t for t in tasks if t["task_type"] == kind]
        ids = [t["task_id"] for t in own if t["runnable"]]
        rows = _report(spark, root, out, kind, ids) if ids else {}
        finished = time.strftime("%Y-%m-%d %H:%M:%S", time.gmtime())
        for task in (t["task_id"] for t in own):
            outcome = "finished" if task in rows else "failed"
            outcomes.append((task, kind, outcome, rows.get(task, 0)))
            statuses.append((task, outcome, started, finished))
    write_run(spark.createDataFrame(statuses, STATUS_SCHEMA), f"{out}/task_status")
    return spark.createDataFrame(outcomes, "task_id long, task_type string, outcome string, result_rows long")


def pending_task_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run every analysis task that is still waiting and report how it ended."""
    return run_waiting_tasks(spark, root, out or work_dir(spark, "task_runs", fresh=True))
