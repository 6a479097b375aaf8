"""Session analysis jobs over the action log, user table and analysis tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators import sessions as S
from shoplens.operators.layout import length_group, write_grouped
from shoplens.operators.sampling import sample_exact
from shoplens.session import work_dir
from shoplens.sources.actions import ACTION_COLUMNS, repair_actions, validate_actions, write_action_table
from shoplens.sources.results import read_tasks, write_run, write_task_run
from shoplens.sources.tables import Tables
from shoplens.sources.tasks import parse_task_params, task_dates, valid_tasks

TASK_SESSION_COLUMNS = ["task_id", "session_id", "user_id", "search_keywords",
                        "click_category_ids", "start_time", "visit_length", "step_length",
                        "age", "professional", "city", "sex"]


class SessionTaskRun:
    """The shared inputs of the session reports for a set of session tasks.

    Sessions are summarised per (session, day) once, joined with users, fanned
    out to the tasks whose date range holds the day (an equi-join on ``date``
    with the task-day table) and filtered; those of several days are merged
    per (task, session) in between.  Category counts are likewise summed per (session, day,
    category) before they meet the tasks.  Sessions are dealt out before they
    are fanned out, so no shuffle holds a session once for every task.  Raw
    actions are read again only for the few sessions whose details are written.
    """

    def __init__(self, spark: SparkSession, root: str, task_ids=None):
        t = Tables(spark, root)
        params = valid_tasks(t.analysis_task, "session")
        if task_ids is not None:
            params = params.where(F.col("task_id").isin(list(task_ids)))
        self.params = params
        self.dates = task_dates(params)
        self.raw_actions = t.user_visit_action
        days = S.day_sessions(self.raw_actions).repartition("session_id")
        enriched = S.sessions_by_task(days, self.dates, S.session_users(self.raw_actions, t.user_info))
        self.passing = S.filter_sessions(enriched, params).select(*TASK_SESSION_COLUMNS)
        self.day_counts = S.day_category_counts(self.raw_actions)

        self._counts = None

    def with_passing(self, passing: DataFrame) -> "SessionTaskRun":
        self.passing = passing
        self._counts = None
        return self

    def materialize(self, spark: SparkSession) -> "SessionTaskRun":
        """Write the passing sessions and their category counts once and read them back.

        Jobs with several outputs reuse both; the written tables also cut the
        lineage, so a lost executor recomputes from them, not from the log.
        """
        scratch = work_dir(spark, "session_tasks", fresh=True)
        self.passing.write.parquet(f"{scratch}/passing")
        self.with_passing(spark.read.parquet(f"{scratch}/passing"))
        self.passing_counts().write.parquet(f"{scratch}/counts")
        self._counts = spark.read.parquet(f"{scratch}/counts")
        return self

    def counters(self) -> dict:
        """Monitoring counters of the passing sessions: total, zero-length, over 60 steps."""
        row = self.passing.agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(F.col("visit_length") == 0).alias("zero_length_sessions"),
            F.count_if(F.col("step_length") > 60).alias("long_sessions")).first()
        return row.asDict()

    def passing_counts(self) -> DataFrame:
        """(task_id, session_id, category_id, c, o, p) over the task days of passing sessions."""
        if self._counts is not None:
            return self._counts
        tasks = self.passing.groupBy("session_id").agg(F.collect_set("task_id").alias("tasks"))
        return (self.day_counts.join(tasks, "session_id").withColumn("task_id", F.explode("tasks")).drop("tasks")
                .join(F.broadcast(self.dates), ["task_id", "date"]))

    def aggr_stat(self) -> DataFrame:
        return S.aggr_stat(self.params, self.passing)

    def random_extract(self, total: int = 100, seed: int = 0) -> DataFrame:
        return S.random_extract(self.passing, total=total, seed=seed)

    def top10_category(self) -> DataFrame:
        funnel = (self.passing_counts().groupBy("task_id", "category_id")
                  .agg(F.sum("c").cast("bigint").alias("click_count"),
                       F.sum("o").cast("bigint").alias("order_count"),
                       F.sum("p").cast("bigint").alias("pay_count")))
        return S.top_categories(funnel, 10).select(
            "task_id", "category_id", "click_count", "order_count", "pay_count")

    def top10_session(self, top_cats: DataFrame | None = None) -> DataFrame:
        cats = top_cats if top_cats is not None else self.top10_category()
        clicks = (self.passing_counts().where(F.col("c") > 0)
                  .join(F.broadcast(cats.select("task_id", "category_id")),
                        ["task_id", "category_id"], "left_semi")
                  .groupBy("task_id", "category_id", "session_id")
                  .agg(F.sum("c").cast("bigint").alias("click_count")))
        w = Window.partitionBy("task_id", "category_id").orderBy(F.desc("click_count"),
                                                                  "session_id")
        return (clicks.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= 10)
                .select("task_id", "category_id", "session_id", "click_count"))

    def detail(self, session_keys: DataFrame) -> DataFrame:
        """Every task-day action of the given (task_id, session_id) keys, each action once.

        Actions pick up the task ids of their session's keys in one join, then
        keep the days of each task's range.  The keys are few, so they go to the
        actions.
        """
        keys = session_keys.select("task_id", "session_id").distinct()
        acts = (self.raw_actions.join(F.broadcast(keys), "session_id")
                .join(self.dates, ["task_id", "date"], "left_semi"))
        return acts.select("task_id", *S.DETAIL_COLUMNS)


def session_aggregate(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per session over the whole action log."""
    return S.aggregate_sessions(Tables(spark, root).user_visit_action)


def task_params(spark: SparkSession, root: str) -> DataFrame:
    """Typed parameters and validity flag of every analysis task."""
    return parse_task_params(Tables(spark, root).analysis_task)


def task_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Per valid session task: its passing sessions with user attributes."""
    return SessionTaskRun(spark, root).passing


def session_aggr_stat(spark: SparkSession, root: str) -> DataFrame:
    """Per valid session task: session count and length-bucket ratios."""
    return SessionTaskRun(spark, root).aggr_stat()


def session_random_extract(spark: SparkSession, root: str) -> DataFrame:
    """Per valid session task: about 100 sessions sampled in proportion to each hour."""
    return SessionTaskRun(spark, root).random_extract(total=100)


def top10_category(spark: SparkSession, root: str) -> DataFrame:
    """Per valid session task: the ten categories with most clicks, orders, payments."""
    return SessionTaskRun(spark, root).top10_category()


def top10_session(spark: SparkSession, root: str) -> DataFrame:
    """Per valid session task and top category: the ten sessions clicking it most."""
    return SessionTaskRun(spark, root).materialize(spark).top10_session()


def top10_session_detail(spark: SparkSession, root: str) -> DataFrame:
    """Per valid session task: the actions of its top sessions, each session once."""
    run = SessionTaskRun(spark, root).materialize(spark)
    return run.detail(run.top10_session()).select("task_id", *S.DETAIL_COLUMNS)


def category_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Clicks, orders and payments per category over the whole action log."""
    return S.category_funnel(Tables(spark, root).user_visit_action)


def session_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per visit-length and step-length bucket over the whole log."""
    return S.length_histogram(S.aggregate_sessions(Tables(spark, root).user_visit_action))


def session_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sessions starting in each UTC hour of each day."""
    sessions = S.aggregate_sessions(Tables(spark, root).user_visit_action)
    return S.hourly_counts(sessions).select("date", "hour", "session_count")


def action_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate and type the action log, write it partitioned by date, read it back.

    Quarantined rows (with their reason) go to ``<out>/quarantine``.
    """
    out = out or work_dir(spark, "action_ingest", fresh=True)
    valid, quarantine = validate_actions(Tables(spark, root).user_visit_action)
    write_run(quarantine, f"{out}/quarantine")
    return write_action_table(valid, f"{out}/actions").select(*ACTION_COLUMNS)


def action_table_repair(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild the action table by the day of each action, without repeated deliveries, and report what changed.

    The repaired table, ``<out>/actions``, is partitioned by ``date``, now the
    day of the action; ``deliveries`` and ``delivered`` tell how often and on
    which date first it came.
    """
    out = out or work_dir(spark, "action_repair", fresh=True)
    repaired = write_run(repair_actions(Tables(spark, root).user_visit_action).hint("rebalance", "date"),
                         f"{out}/actions", ("date",))
    return repaired.groupBy(F.col("date").alias("day")).agg(
        F.count("*").alias("actions"), F.sum(F.col("deliveries") - 1).alias("removed_rows"),
        F.count_if(F.col("delivered") > F.col("date")).alias("late_actions"))


def action_sample_fraction(spark: SparkSession, root: str, fraction: float = 0.1,
                           seed: int = 42) -> DataFrame:
    """Seeded Bernoulli sample of the action rows (each row kept with ``fraction``).

    A row is drawn by its file and its place in it, so repeated rows are drawn
    separately and the sample does not depend on how the input is split.
    """
    place = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    draw = F.shiftrightunsigned(place, 11) / F.lit(float(1 << 53))
    return Tables(spark, root).user_visit_action.where(draw < fraction)


def action_sample_exact(spark: SparkSession, root: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """A seeded random sample of exactly ``n`` action rows, or of all if there are fewer."""
    return sample_exact(Tables(spark, root).user_visit_action, n, seed)


def session_export_by_length(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write session summaries in three groups by number of steps, and report what each group holds."""
    out = out or work_dir(spark, "session_export", fresh=True)
    sessions = session_aggregate(spark, root)
    stored = write_grouped(sessions.withColumn("group_no", length_group("step_length")), f"{out}/sessions", "group_no", 3)
    found = stored.groupBy("group_no").agg(
        F.count("*").alias("session_count"), F.min("step_length").alias("min_steps"), F.max("step_length").alias("max_steps"))
    groups = spark.range(3).select(F.col("id").cast("int").alias("group_no"))
    return groups.join(found, "group_no", "left").na.fill(0, ["session_count"])


def chosen_tasks(tasks: DataFrame, task_type: str, task_ids: list[int] | None) -> DataFrame:
    """Parameters of the valid tasks of a type: all, or those with the given ids."""
    params = valid_tasks(tasks, task_type)
    return params if task_ids is None else params.where(F.col("task_id").isin(task_ids))


def page_split_convert_rate(spark: SparkSession, root: str, out: str | None = None,
                            task_ids: list[int] | None = None) -> DataFrame:
    """Per page task and flow step: direct transitions, views of the first page, rate.

    Writes the steps to ``<out>/page_steps`` and one row a task, with every
    rate in a string, to ``<out>/page_split_convert_rate``.
    """
    from shoplens.operators.reports import conversion_rate_strings, flow_steps, page_conversion
    out = out or work_dir(spark, "page_rates", fresh=True)
    t = Tables(spark, root)
    params = chosen_tasks(t.analysis_task, "page", task_ids)
    steps = flow_steps(params)
    acts = (t.user_visit_action
            .where(F.col("session_id").isNotNull() & F.col("action_time").isNotNull())
            .join(task_dates(params.join(steps.select("task_id"), "task_id", "left_semi")), "date"))
    rates = write_task_run(page_conversion(acts, steps), f"{out}/page_steps", params)
    write_task_run(conversion_rate_strings(rates), f"{out}/page_split_convert_rate", params)
    return rates


def page_flow_depth(spark: SparkSession, root: str) -> DataFrame:
    """Per page task: how far each session gets along the target flow without a detour."""
    from shoplens.operators.reports import flow_depths
    t = Tables(spark, root)
    params = valid_tasks(t.analysis_task, "page").where(F.size("target_page_flow") >= 2)
    acts = t.user_visit_action.where("session_id is not null and action_time is not null")
    return flow_depths(acts.join(task_dates(params), "date"), params)


def area_top3_product(spark: SparkSession, root: str, out: str | None = None,
                      task_ids: list[int] | None = None) -> DataFrame:
    """Per area task: the three most clicked products of each area, also written to ``<out>/area_top3_product``."""
    from shoplens.operators.reports import area_top_products
    out = out or work_dir(spark, "area_products", fresh=True)
    t = Tables(spark, root)
    params = chosen_tasks(t.analysis_task, "area", task_ids)
    clicks = t.user_visit_action.join(task_dates(params), "date")
    return write_task_run(area_top_products(clicks, t.city_info, t.product_info, 3),
                          f"{out}/area_top3_product", params)


def session_detail(spark: SparkSession, root: str) -> DataFrame:
    """Per valid session task: every action of its sampled and its top sessions, each once."""
    run = SessionTaskRun(spark, root).materialize(spark)
    keys = (run.random_extract(total=100).select("task_id", "session_id")
            .unionByName(run.top10_session().select("task_id", "session_id")))
    return run.detail(keys)


def action_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Raw action rows rejected by ingest, with the reason."""
    return validate_actions(Tables(spark, root).user_visit_action)[1]


def page_convert_rate_strings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per page task: every step's rate in one string, read from the rate table."""
    out = out or work_dir(spark, "page_rates", fresh=True)
    page_split_convert_rate(spark, root, out)
    return read_tasks(spark, f"{out}/page_split_convert_rate").select("task_id", "convert_rate")
