"""Ingest of the raw action log: validate, type the id lists, partition by date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import id_list_is_valid, parse_id_list, utc_date
from shoplens.sources.results import write_run

LIST_COLUMNS = ["order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids"]
ACTION_COLUMNS = ["date", "user_id", "session_id", "page_id", "action_time", "search_keyword",
                  "click_category_id", "click_product_id", *LIST_COLUMNS, "city_id"]


def _reason() -> F.Column:
    checks = [(F.col("session_id").isNull(), "null session_id"),
              (F.col("action_time").isNull(), "null action_time")]
    checks += [(~id_list_is_valid(c), f"bad {c}") for c in LIST_COLUMNS]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(msg)) for cond, msg in checks]))
    return F.when(F.size(reasons) > 0, F.array_join(reasons, "; "))


def validate_actions(actions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw actions into (typed valid rows, quarantined rows with a reason).

    Valid rows keep every column, with the four id lists as array<bigint>;
    ``date`` is the arrival partition, never re-derived from action_time.
    """
    tagged = actions.withColumn("_reason", _reason())
    valid = (tagged.where(F.col("_reason").isNull())
             .select(*[parse_id_list(c).alias(c) if c in LIST_COLUMNS else F.col(c)
                       for c in ACTION_COLUMNS]))
    quarantine = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return valid, quarantine


def write_action_table(valid: DataFrame, path: str) -> DataFrame:
    """Add typed actions to a Parquet table by ``date`` and return them as stored.

    ``read_newest(spark, path, "date")`` gives the newest ingest of each day.
    Rows are only sorted by date within each task (no shuffle), so a busy day
    is written by many tasks.
    """
    return write_run(valid.sortWithinPartitions("date"), path, ("date",))


def repair_actions(actions: DataFrame) -> DataFrame:
    """Each action once, with ``date`` the UTC day it happened on, or without a time the date it first came.

    Rows that agree in all but ``date`` are deliveries of one action; their
    number and first date become ``deliveries`` and ``delivered``.
    """
    content = [c for c in ACTION_COLUMNS if c != "date"]
    return (actions.groupBy(*content).agg(F.count("*").alias("deliveries"), F.min("date").alias("delivered"))
            .withColumn("date", F.coalesce(utc_date("action_time"), "delivered"))
            .select(*ACTION_COLUMNS, "deliveries", "delivered"))
