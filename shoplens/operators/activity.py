"""What users do over time: retention, searches that lead to payments, ads that do."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import parse_id_list, utc_date, utc_hour
from shoplens.operators.relational import set_subtract, validate_rows
from shoplens.operators.running import running_totals, with_position
from shoplens.operators.sequences import previous_row, suffix_sum


def retention(actions: DataFrame) -> DataFrame:
    """Per day of first activity and days since: how many of its users are active, and their share.

    A user's active days are gathered in one row, which the calendar bounds.
    """
    users = (actions.where("user_id is not null and action_time is not null")
             .groupBy("user_id").agg(F.collect_set(utc_date("action_time")).alias("days"))
             .select(F.array_min("days").alias("cohort_date"), F.explode("days").alias("day")))
    active = (users.groupBy("cohort_date", F.date_diff("day", "cohort_date").alias("days_after"))
              .agg(F.count("*").alias("active_users")))
    # Every user of a cohort is active on its first day.
    size = F.max("active_users").over(Window.partitionBy("cohort_date"))
    return (active.withColumn("cohort_size", size)
            .select("cohort_date", "days_after", "cohort_size", "active_users",
                    (F.col("active_users") / F.col("cohort_size")).alias("retention")))


def visit_gaps(actions: DataFrame) -> DataFrame:
    """How many days users stay away: per gap between two active days, the returns and the users who made them.

    Only one row per user and day is put in order, which the calendar bounds.
    """
    days = (actions.where("user_id is not null and action_time is not null")
            .select("user_id", utc_date("action_time").alias("day")).distinct())
    returns = previous_row(days, ["user_id"], ["day"], "day").where("previous is not null")
    return (returns.groupBy("user_id", F.date_diff("day", "previous").alias("gap_days")).agg(F.count("*").alias("n"))
            .groupBy("gap_days").agg(F.sum("n").alias("returns"), F.count("*").alias("users")))


def session_survival(actions: DataFrame) -> DataFrame:
    """Per day and number of actions: sessions begun that day that end there, and the share that gets so far.

    Sessions are counted by length first, so only the different lengths of a day are put in order.
    """
    sessions = (actions.where("session_id is not null and action_time is not null").groupBy("session_id")
                .agg(utc_date(F.min("action_time")).alias("date"), F.count("*").alias("actions")))
    lengths = sessions.groupBy("date", "actions").agg(F.count("*").alias("ended"))
    reached = suffix_sum(lengths, ["date"], ["actions"], "ended").withColumnRenamed("suffix_sum", "reached")
    everyone = F.max("reached").over(Window.partitionBy("date"))
    return reached.withColumn("share", F.col("reached") / everyone).select("date", "actions", "ended", "reached", "share")


def steps_to_payment(actions: DataFrame) -> DataFrame:
    """Per number of actions before a session's first payment: the sessions, those that searched, and their mean time.

    Actions in the same second as the payment are not before it.  The first
    payments are joined back, so that no session has to be put in order.
    """
    known = actions.where("session_id is not null and action_time is not null")
    paid = (known.where("pay_category_ids is not null").groupBy("session_id")
            .agg(F.min("action_time").alias("paid_at")))
    before = F.col("action_time") < F.col("paid_at")
    sessions = known.join(paid, "session_id").groupBy("session_id").agg(
        F.count_if(before).alias("steps"), F.bool_or(before & (F.col("search_keyword") != "")).alias("searched"),
        (F.unix_seconds(F.min("paid_at")) - F.unix_seconds(F.min("action_time"))).alias("seconds"))
    return sessions.groupBy("steps").agg(
        F.count("*").alias("sessions"), F.count_if("searched").alias("searching_sessions"),
        F.avg("seconds").alias("mean_seconds"))


def unpaid_orders(actions: DataFrame) -> DataFrame:
    """Per product: how often it was ordered, and how many of these orders are by users who never paid for it."""
    def products(column: str) -> DataFrame:
        return (actions.where(F.col("user_id").isNotNull() & F.col(column).isNotNull())
                .select("user_id", F.explode(parse_id_list(column)).alias("product_id")).where("product_id is not null"))

    ordered = products("order_product_ids")
    left = (set_subtract(ordered, products("pay_product_ids")).groupBy("product_id", "user_id")
            .agg(F.count("*").alias("n")).groupBy("product_id")
            .agg(F.sum("n").alias("unpaid_orders"), F.count("*").alias("users_without_payment")))
    return (ordered.groupBy("product_id").agg(F.count("*").alias("orders")).join(left, "product_id", "left")
            .na.fill(0, ["unpaid_orders", "users_without_payment"]))


def user_faults(users: DataFrame, cities: DataFrame) -> DataFrame:
    """User rows that break a rule of the user table, with the names of all the rules that they break."""
    known = cities.select(F.col("city_name").alias("city"), F.lit(True).alias("_known")).distinct()
    repeats = (users.where("user_id is not null").groupBy("user_id").agg(F.count("*").alias("_rows")).where("_rows > 1"))
    rules = [("no id", F.col("user_id").isNotNull()), ("repeated id", F.col("_rows").isNull()),
             ("age", F.col("age").between(1, 120)),
             ("profession", F.col("professional").rlike("^[a-z]+( [a-z]+)*$")),
             ("city", F.col("_known")), ("sex", F.col("sex").isin("male", "female"))]
    checked = validate_rows(users.join(known, "city", "left").join(repeats, "user_id", "left"), rules)
    return checked.where(F.size("errors") > 0).select("user_id", "username", F.array_join("errors", ", ").alias("faults"))


def search_conversion(actions: DataFrame) -> DataFrame:
    """Per search keyword: sessions that searched it, and those that clicked, ordered or paid from then on.

    A session did so after its first search if its last click, order or payment
    is not earlier, so one row per session and one per search are enough.
    """
    known = actions.where("session_id is not null and action_time is not null")
    searches = (known.where("search_keyword <> ''").groupBy("session_id", "search_keyword")
                .agg(F.min("action_time").alias("searched")))
    steps = {"click": "click_category_id", "order": "order_category_ids", "pay": "pay_category_ids"}
    last = (known.where(" or ".join(f"{c} is not null" for c in steps.values())).groupBy("session_id")
            .agg(*(F.max(F.when(F.col(c).isNotNull(), F.col("action_time"))).alias(step)
                   for step, c in steps.items())))
    return (searches.join(last, "session_id", "left").groupBy("search_keyword")
            .agg(F.count("*").alias("search_sessions"),
                 *(F.count_if(F.col(step) >= F.col("searched")).alias(f"{step}_sessions") for step in steps))
            .withColumn("pay_rate", F.col("pay_sessions") / F.col("search_sessions")))


def ad_attribution(clicks: DataFrame, actions: DataFrame) -> DataFrame:
    """Per ad: its clicks, and the payments of users who clicked it last before paying.

    Payments look for the last click within their day; only those without one
    take the last click of the days before, from one row per user and day.  So a
    very active user's history is spread over as many tasks as it has days.
    """
    seen = clicks.select("user_id", F.col("click_time").alias("time"), "log_offset", "ad_id",
                         F.lit(0).alias("payments"))
    paid = (actions.where("user_id is not null and action_time is not null and pay_category_ids is not null")
            .groupBy("user_id", F.col("action_time").alias("time")).agg(F.count("*").alias("payments"))
            .select("user_id", "time", F.lit(None).cast("long").alias("log_offset"),
                    F.lit(None).cast("long").alias("ad_id"), "payments"))
    events = seen.unionByName(paid).withColumn("day", utc_date("time"))
    # Clicks of the same instant come before the payment.
    within = Window.partitionBy("user_id", "day").orderBy("time", F.col("log_offset").asc_nulls_last())
    daily = (events.withColumn("ad", F.last("ad_id", ignorenulls=True).over(within))
             .groupBy("user_id", "day", "ad").agg(F.sum("payments").alias("payments")).where("payments > 0"))
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = (events.groupBy("user_id", "day")
              .agg(F.max_by("ad_id", F.when(F.col("ad_id").isNotNull(), F.struct("time", "log_offset"))).alias("ad"))
              .select("user_id", "day", F.last("ad", ignorenulls=True).over(earlier).alias("earlier_ad")))
    credited = (daily.join(before, ["user_id", "day"])
                .groupBy(F.coalesce("ad", "earlier_ad").alias("ad_id"), "user_id")
                .agg(F.sum("payments").alias("payments"))
                .groupBy("ad_id").agg(F.sum("payments").alias("pay_count"), F.count("*").alias("paying_users")))
    return (clicks.groupBy("ad_id").agg(F.count("*").alias("click_count"))
            .join(credited, "ad_id", "left").na.fill(0, ["pay_count", "paying_users"]))


def running_traffic(actions: DataFrame) -> DataFrame:
    """Clicks and visitors up to every moment with activity, and the visitors seen first at that moment."""
    known = actions.where("action_time is not null")
    moments = known.groupBy("action_time").agg(F.count("click_category_id").alias("clicks"))
    newcomers = (known.where("user_id is not null").groupBy("user_id").agg(F.min("action_time").alias("action_time"))
                 .groupBy("action_time").agg(F.count("*").alias("new_visitors")))
    counted = moments.join(newcomers, "action_time", "left").na.fill(0, ["new_visitors"])
    return running_totals(counted, ["action_time"], {"clicks_so_far": "clicks", "visitors_so_far": "new_visitors"}).select(
        "action_time", "clicks_so_far", "new_visitors", "visitors_so_far")


def search_payment_pairs(actions: DataFrame) -> DataFrame:
    """Each user's first search beside the first payment, the second beside the second, as far as both go."""
    known = actions.where("user_id is not null and action_time is not null")
    searches = known.where("search_keyword <> ''").select(
        "user_id", F.col("action_time").alias("search_time"), "search_keyword")
    payments = known.where("pay_category_ids is not null").select(
        "user_id", F.col("action_time").alias("pay_time"), "pay_category_ids")
    return (with_position(searches, ["search_time", "search_keyword"], ("user_id",))
            .join(with_position(payments, ["pay_time", "pay_category_ids"], ("user_id",)), ["user_id", "position"])
            .select("user_id", "position", "search_time", "search_keyword", "pay_time", "pay_category_ids"))


def daily_category_clicks(actions: DataFrame) -> DataFrame:
    """``user_id, date, day_clicks``: clicks per category as a map, for every user and day with clicks."""
    return (actions.where("user_id is not null and click_category_id is not null")
            .groupBy("user_id", "date", "click_category_id").agg(F.count("*").alias("clicks"))
            .groupBy("user_id", "date")
            .agg(F.map_from_entries(F.collect_list(F.struct("click_category_id", "clicks"))).alias("day_clicks")))


def merged_counts(maps: Column) -> Column:
    """One map with the sums per key of an array of maps from ids to counts."""
    return F.aggregate(
        maps, F.create_map().cast("map<bigint,bigint>"), lambda total, new: F.map_zip_with(
            total, new, lambda _, a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))))


def clicks_of_last_days(daily: DataFrame, days: int = 7) -> DataFrame:
    """Add ``week_clicks``: the daily maps of the last ``days`` calendar days merged, the row's own included."""
    recent = Window.partitionBy("user_id").orderBy(F.unix_date("date")).rangeBetween(1 - days, 0)
    return daily.withColumn("week_clicks", merged_counts(F.collect_list("day_clicks").over(recent)))


def clicks_between(daily: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """``user_id, clicks``: the daily maps of a range of days merged for each user; only those days are read."""
    return (daily.where(F.col("date").between(first_day, last_day)).groupBy("user_id")
            .agg(merged_counts(F.collect_list("day_clicks")).alias("clicks")))


EARLY_FEATURES = ["steps", "pages", "clicks", "searches", "orders", "seconds", "hour"]


def session_openings(actions: DataFrame, seconds: int = 60) -> DataFrame:
    """What each session did in its first ``seconds``, as numbers, and ``paid``: whether a later action is a payment.

    Sessions that pay within that time are left out.
    """
    known = actions.where("session_id is not null and action_time is not null")
    starts = known.groupBy("session_id").agg(F.min("action_time").alias("started"))
    passed = (F.unix_micros("action_time") - F.unix_micros("started")) / 1e6
    rows = known.join(starts, "session_id").withColumn("passed", passed).withColumn("early", passed <= seconds)

    def early(column: str) -> Column:
        return F.count_if(F.col("early") & F.col(column).isNotNull()).cast("double").alias(column)

    pays = F.col("pay_category_ids").isNotNull()
    return (rows.groupBy("session_id", "started").agg(
        F.count_if("early").cast("double").alias("steps"),
        F.size(F.collect_set(F.when(F.col("early"), F.col("page_id")))).cast("double").alias("pages"),
        *(early(c) for c in ("click_category_id", "search_keyword", "order_category_ids")),
        F.max(F.when(F.col("early"), F.col("passed"))).alias("seconds"),
        F.bool_or(F.col("early") & pays).alias("paid_early"), F.bool_or(~F.col("early") & pays).alias("paid"))
        .where(~F.col("paid_early")).withColumn("hour", utc_hour("started").cast("double"))
        .withColumnsRenamed({"click_category_id": "clicks", "search_keyword": "searches", "order_category_ids": "orders"})
        .select("session_id", "paid", *EARLY_FEATURES))
