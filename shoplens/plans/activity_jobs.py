"""Jobs on what users do over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import activity
from shoplens.plans.ad_jobs import counted_clicks
from shoplens.session import work_dir
from shoplens.sources.results import write_run
from shoplens.sources.tables import Tables


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the users first seen on a day, the share that is active again on each later day."""
    return activity.retention(Tables(spark, root).user_visit_action)


def visit_gaps(spark: SparkSession, root: str) -> DataFrame:
    """How many days users stay away before they return."""
    return activity.visit_gaps(Tables(spark, root).user_visit_action)


def session_survival(spark: SparkSession, root: str) -> DataFrame:
    """Per day, how many sessions reach each number of actions."""
    return activity.session_survival(Tables(spark, root).user_visit_action)


def steps_to_payment(spark: SparkSession, root: str) -> DataFrame:
    """How many actions, and how much time, sessions take until they first pay."""
    return activity.steps_to_payment(Tables(spark, root).user_visit_action)


def unpaid_orders(spark: SparkSession, root: str) -> DataFrame:
    """Per product, the orders of users who never paid for it."""
    return activity.unpaid_orders(Tables(spark, root).user_visit_action)


def user_faults(spark: SparkSession, root: str) -> DataFrame:
    """User rows with missing, impossible or misspelt values, or a repeated id."""
    tables = Tables(spark, root)
    return activity.user_faults(tables.user_info, tables.city_info)


def search_conversion(spark: SparkSession, root: str) -> DataFrame:
    """For every search keyword, how many sessions searched it and went on to click, order and pay."""
    return activity.search_conversion(Tables(spark, root).user_visit_action)


def ad_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Per ad: its counted clicks, and the payments credited to it as the ad clicked last."""
    return activity.ad_attribution(counted_clicks(spark, root), Tables(spark, root).user_visit_action)


def traffic_running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Clicks and visitors so far, and first-time visitors, at every moment with activity."""
    return activity.running_traffic(Tables(spark, root).user_visit_action)


def search_payment_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each user's searches lined up with their payments by position."""
    return activity.search_payment_pairs(Tables(spark, root).user_visit_action)


def user_category_profile(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each user's clicks per category by day and over the last seven days.

    The daily maps are written to ``<out>/daily_category_clicks`` by date; the
    weeks, like any other range of days, come from them alone.
    """
    out = out or work_dir(spark, "category_profile", fresh=True)
    daily = activity.daily_category_clicks(Tables(spark, root).user_visit_action).hint("rebalance", "date")
    stored = write_run(daily, f"{out}/daily_category_clicks", ("date",))
    return activity.clicks_of_last_days(stored)
