"""Session analytics over the user action log.

A session is the set of actions sharing a supplied ``session_id``.  Every
operator here is declarative: sessions are one grouped aggregation, task
filters are a single predicate column, and per-group rankings use window
limits that Spark applies before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import half_up_ratio, md5_unit, parse_id_list, utc_date, utc_hour

SESSION_COLUMNS = ["session_id", "user_id", "search_keywords", "click_category_ids",
                   "start_time", "visit_length", "step_length"]

# Visit-length buckets in whole seconds, inclusive bounds; 0 s is in none.
VISIT_BUCKETS = [("1s_3s", 1, 3), ("4s_6s", 4, 6), ("7s_9s", 7, 9), ("10s_30s", 10, 30),
                 ("30s_60s", 31, 60), ("1m_3m", 61, 180), ("3m_10m", 181, 600),
                 ("10m_30m", 601, 1800), ("30m", 1801, None)]
# Step-length buckets (actions per session), inclusive bounds.
STEP_BUCKETS = [("1_3", 1, 3), ("4_6", 4, 6), ("7_9", 7, 9), ("10_30", 10, 30),
                ("30_60", 31, 60), ("60", 61, None)]

DETAIL_COLUMNS = ["user_id", "session_id", "page_id", "action_time", "search_keyword",
                  "click_category_id", "click_product_id", "order_category_ids",
                  "order_product_ids", "pay_category_ids", "pay_product_ids"]


def _in_bucket(c, lo, hi):
    return (c >= lo) if hi is None else c.between(lo, hi)


def aggregate_sessions(actions: DataFrame, keys=("session_id",)) -> DataFrame:
    """One summary row per session (per ``keys``, e.g. task and session).

    user_id is the smallest non-null user; keywords and clicked categories are
    exact distinct sets in ascending order; visit_length is whole seconds from
    first to last action time; step_length counts every row.  All of these
    combine map-side, so a very long session never sits whole in one task.
    """
    keys = list(keys)
    kw = F.when(F.col("search_keyword") != "", F.col("search_keyword"))
    return (actions.where(F.col("session_id").isNotNull())
            .groupBy(*keys)
            .agg(F.min("user_id").alias("user_id"),
                 F.array_sort(F.collect_set(kw)).alias("search_keywords"),
                 F.array_sort(F.collect_set("click_category_id")).alias("click_category_ids"),
                 F.min("action_time").alias("start_time"),
                 (F.unix_seconds(F.max("action_time")) - F.unix_seconds(F.min("action_time")))
                 .alias("visit_length"),
                 F.count(F.lit(1)).alias("step_length"))
            .select(*keys, *[c for c in SESSION_COLUMNS if c not in keys]))


def day_sessions(actions: DataFrame) -> DataFrame:
    """Partial session summaries per (session_id, date): the unit that tasks select.

    Task date ranges select whole days, so summarising each session's day
    once and fanning the (much smaller) day summaries out to the tasks gives
    the same sessions as tagging every action with every task.
    """
    kw = F.when(F.col("search_keyword") != "", F.col("search_keyword"))
    return (actions.where(F.col("session_id").isNotNull())
            .groupBy("session_id", "date")
            .agg(F.min("user_id").alias("user_id"), F.collect_set(kw).alias("kw"),
                 F.collect_set("click_category_id").alias("cats"),
                 F.min("action_time").alias("t0"), F.max("action_time").alias("t1"),
                 F.count(F.lit(1)).alias("n")))


def merge_day_sessions(days: DataFrame, keys=("task_id", "session_id")) -> DataFrame:
    """Combine day summaries into one session row per ``keys`` (same columns as aggregate_sessions)."""
    keys = list(keys)
    return (days.groupBy(*keys)
            .agg(F.min("user_id").alias("user_id"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("kw"))))
                 .alias("search_keywords"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("cats"))))
                 .alias("click_category_ids"),
                 F.min("t0").alias("start_time"),
                 (F.unix_seconds(F.max("t1")) - F.unix_seconds(F.min("t0"))).alias("visit_length"),
                 F.sum("n").cast("bigint").alias("step_length"))
            .select(*keys, *[c for c in SESSION_COLUMNS if c not in keys]))


def day_category_counts(actions: DataFrame) -> DataFrame:
    """(session_id, date, category_id, clicks, orders, pays) summed once over the log."""
    return (category_events(actions.where(F.col("session_id").isNotNull()),
                            ["session_id", "date"])
            .groupBy("session_id", "date", "category_id")
            .agg(F.sum("c").cast("bigint").alias("c"), F.sum("o").cast("bigint").alias("o"),
                 F.sum("p").cast("bigint").alias("p")))


def enrich_with_users(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Inner join with user attributes; sessions of unknown users are dropped."""
    attrs = users.select("user_id", "age", "professional", "city", "sex")
    return sessions.join(attrs, "user_id")


def session_users(actions: DataFrame, users: DataFrame) -> DataFrame:
    """(session_id, users): the known users of each session's actions with their attributes."""
    pairs = actions.where(F.col("session_id").isNotNull()).select("session_id", "user_id").distinct()
    known = enrich_with_users(pairs, users)
    return known.groupBy("session_id").agg(
        F.collect_list(F.struct(*(c for c in known.columns if c != "session_id"))).alias("users"))


def with_own_user(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """What ``enrich_with_users`` gives, from ``session_users``: joined by session, so sessions stay in their partitions."""
    own = F.filter("users", lambda u: u["user_id"] == F.col("user_id"))
    return (sessions.join(users, "session_id")
            .select(*(c for c in sessions.columns if c != "user_id"), F.inline(own)))


def sessions_by_task(days: DataFrame, dates: DataFrame, users: DataFrame) -> DataFrame:
    """One row per task and session with its user's attributes, from ``day_sessions``, ``task_dates`` and ``session_users``.

    A session of one day is the same for every task that holds the day, so it
    is complete before it is fanned out to the tasks.  Only longer sessions are
    merged for each task, which sorts a row for every task and day.
    """
    days = days.withColumn("days", F.count("*").over(Window.partitionBy("session_id")))
    short = days.where("days = 1").select(
        "session_id", "date", "user_id", F.array_sort("kw").alias("search_keywords"),
        F.array_sort("cats").alias("click_category_ids"), F.col("t0").alias("start_time"),
        (F.unix_seconds("t1") - F.unix_seconds("t0")).alias("visit_length"), F.col("n").alias("step_length"))
    long = merge_day_sessions(days.where("days > 1").join(F.broadcast(dates), "date"))
    return (with_own_user(short, users).join(F.broadcast(dates), "date").drop("date")
            .unionByName(with_own_user(long, users)))


def session_filter_predicate(prefix: str = "") -> Column:
    """The task filter as one column over sessions joined with task parameters.

    Each clause passes every row when its parameter is absent; a null session
    attribute fails a given parameter.  Ages apply only when both bounds exist.
    """
    def p(name):
        return F.col(prefix + name)

    age = F.when(p("start_age").isNull() | p("end_age").isNull(), True).otherwise(
        F.coalesce(F.col("age").between(p("start_age"), p("end_age")), F.lit(False)))
    prof = F.when(p("professionals").isNull(), True).otherwise(
        F.coalesce(F.array_contains(p("professionals"), F.col("professional")), F.lit(False)))
    city = F.when(p("cities").isNull(), True).otherwise(
        F.coalesce(F.array_contains(p("cities"), F.col("city")), F.lit(False)))
    sex = F.when(p("sex").isNull(), True).otherwise(
        F.coalesce(F.col("sex") == p("sex"), F.lit(False)))
    kws = F.when(p("keywords").isNull(), True).otherwise(
        F.coalesce(F.arrays_overlap(F.col("search_keywords"), p("keywords")), F.lit(False)))
    cats = F.when(p("category_ids").isNull(), True).otherwise(
        F.coalesce(F.arrays_overlap(F.col("click_category_ids"), p("category_ids")), F.lit(False)))
    return age & prof & city & sex & kws & cats


def filter_sessions(sessions: DataFrame, params: DataFrame) -> DataFrame:
    """Keep sessions (keyed by task_id) that pass their task's parameters."""
    cols = ["task_id", "start_age", "end_age", "professionals", "cities", "sex", "keywords",
            "category_ids"]
    p = params.select(*cols)
    for c in cols[1:]:
        p = p.withColumnRenamed(c, "p_" + c)
    joined = sessions.join(p, "task_id")
    return joined.where(session_filter_predicate("p_")).drop(*["p_" + c for c in cols[1:]])


def length_bucket_counts(sessions: DataFrame, group_keys=()) -> DataFrame:
    """Per group: session count and one count column per visit and step bucket."""
    aggs = [F.count(F.lit(1)).alias("session_count")]
    aggs += [F.count_if(_in_bucket(F.col("visit_length"), lo, hi)).alias(f"visit_{name}")
             for name, lo, hi in VISIT_BUCKETS]
    aggs += [F.count_if(_in_bucket(F.col("step_length"), lo, hi)).alias(f"step_{name}")
             for name, lo, hi in STEP_BUCKETS]
    return sessions.groupBy(*group_keys).agg(*aggs)


def length_histogram(sessions: DataFrame) -> DataFrame:
    """(kind, bucket, session_count) for all 15 buckets, empty buckets as 0."""
    counts = length_bucket_counts(sessions)
    pairs = [("visit", n) for n, _, _ in VISIT_BUCKETS] + [("step", n) for n, _, _ in STEP_BUCKETS]
    stack = ", ".join(f"'{k}', '{n}', `{k}_{n}`" for k, n in pairs)
    return counts.selectExpr(f"stack({len(pairs)}, {stack}) as (kind, bucket, session_count)")


def aggr_stat(tasks: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per task: session count and half-up ratios of each length bucket.

    ``tasks`` lists every task to report, so a task no session passes still
    gets a row, with count 0 and null ratios.
    """
    counts = length_bucket_counts(sessions, ["task_id"])
    joined = tasks.select("task_id").join(counts, "task_id", "left")
    n = F.coalesce(F.col("session_count"), F.lit(0))
    cols = [F.col("task_id"), n.alias("session_count")]
    cols += [half_up_ratio(F.col(f"visit_{name}"), n).alias(f"visit_length_{name}_ratio")
             for name, _, _ in VISIT_BUCKETS]
    cols += [half_up_ratio(F.col(f"step_{name}"), n).alias(f"step_length_{name}_ratio")
             for name, _, _ in STEP_BUCKETS]
    return joined.select(*cols)


def hourly_counts(sessions: DataFrame, group_keys=()) -> DataFrame:
    """Sessions per UTC date and hour of their first action."""
    return (sessions.where(F.col("start_time").isNotNull())
            .groupBy(*group_keys, utc_date("start_time").alias("date"),
                     utc_hour("start_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("session_count")))


def random_extract(sessions: DataFrame, total: int = 100, seed: int = 0) -> DataFrame:
    """Stratified sample of sessions per task, proportional to sessions per hour.

    per_day = total div (days with sessions); an hour holding n_hour of its
    day's n_day sessions gets quota = min(n_hour, floor(n_hour / n_day * per_day)).
    Exactly quota sessions are chosen per hour by a seeded hash rank.  A task
    has at most ``total`` hours with a quota, so these go to the sessions, and
    those of other hours are never shuffled.  Since a quota never exceeds
    ``total``, the rank is first cut at ``total`` with a window limit that Spark
    applies before the shuffle, so a crowded hour never has to be sorted whole.
    """
    s = sessions.where(F.col("start_time").isNotNull()).select(
        "task_id", "session_id", "start_time", "search_keywords", "click_category_ids",
        utc_date("start_time").alias("date"), utc_hour("start_time").alias("hour"))
    hours = s.groupBy("task_id", "date", "hour").agg(F.count(F.lit(1)).alias("n_hour"))
    w_day = Window.partitionBy("task_id", "date")
    w_task = Window.partitionBy("task_id")
    quotas = (hours.withColumn("n_day", F.sum("n_hour").over(w_day))
              .withColumn("days", F.size(F.collect_set("date").over(w_task)))
              .withColumn("per_day", F.floor(F.lit(total) / F.col("days")))
              .withColumn("quota", F.least(F.col("n_hour"), F.floor(
                  F.col("n_hour").cast("double") / F.col("n_day") * F.col("per_day"))))
              .where(F.col("quota") > 0).select("task_id", "date", "hour", "quota"))
    rank_w = Window.partitionBy("task_id", "date", "hour").orderBy("_r", "session_id")
    picked = (s.join(F.broadcast(quotas), ["task_id", "date", "hour"])
              .withColumn("_r", md5_unit(seed, F.col("session_id")))
              .withColumn("_rank", F.row_number().over(rank_w))
              .where(F.col("_rank") <= total).where(F.col("_rank") <= F.col("quota")))
    return picked.select(
        "task_id", "session_id", "start_time",
        F.array_join("search_keywords", ",").alias("search_keywords"),
        F.array_join(F.transform("click_category_ids", lambda x: x.cast("string")), ",")
        .alias("click_category_ids"))


def category_events(actions: DataFrame, keys=()) -> DataFrame:
    """One row per category hit: (keys..., category_id, clicks, orders, pays).

    A click contributes its category; every element of the order and pay
    lists contributes one order or payment, repeats included.
    """
    clicks = F.when(F.col("click_category_id").isNotNull(), F.array(F.struct(
        F.col("click_category_id").alias("category_id"), F.lit(1).alias("c"),
        F.lit(0).alias("o"), F.lit(0).alias("p")))).otherwise(F.array())

    def listed(col, o, p):
        ids = F.filter(parse_id_list(col), lambda x: x.isNotNull())
        return F.coalesce(F.transform(ids, lambda x: F.struct(
            x.alias("category_id"), F.lit(0).alias("c"), F.lit(o).alias("o"),
            F.lit(p).alias("p"))), F.array())

    hits = F.concat(clicks, listed("order_category_ids", 1, 0), listed("pay_category_ids", 0, 1))
    return actions.select(*keys, F.inline(hits))


def category_funnel(actions: DataFrame, keys=()) -> DataFrame:
    """Clicks, orders and payments per category (per ``keys``); missing counts are 0."""
    return (category_events(actions, keys)
            .groupBy(*keys, "category_id")
            .agg(F.sum("c").cast("bigint").alias("click_count"),
                 F.sum("o").cast("bigint").alias("order_count"),
                 F.sum("p").cast("bigint").alias("pay_count")))


def top_categories(funnel: DataFrame, n: int = 10, keys=("task_id",)) -> DataFrame:
    """The n categories per group with most clicks, then orders, then payments."""
    w = Window.partitionBy(*keys).orderBy(F.desc("click_count"), F.desc("order_count"),
                                           F.desc("pay_count"), F.asc("category_id"))
    return funnel.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")
