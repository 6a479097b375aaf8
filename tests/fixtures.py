"""Small hand-built inputs for the operator tests."""

from __future__ import annotations

import datetime as dt

from shoplens.sources.schemas import ANALYSIS_TASK, USER_INFO, USER_VISIT_ACTION

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def action(session, user=1, seconds=0, day=dt.date(2026, 3, 2), page=1, keyword=None, click=None,
           product=None, orders=None, order_products=None, pays=None, pay_products=None, city=1):
    return (day, user, session, page, T0 + dt.timedelta(seconds=seconds), keyword, click, product,
            orders, order_products, pays, pay_products, city)


def actions_df(spark, rows):
    return spark.createDataFrame(rows, USER_VISIT_ACTION)


def users_df(spark, rows):
    return spark.createDataFrame(rows, USER_INFO)


def tasks_df(spark, rows):
    """rows: (task_id, task_type, task_param)."""
    full = [(tid, f"task {tid}", "2026-03-01 00:00:00", None, None, ttype, "new", param)
            for tid, ttype, param in rows]
    return spark.createDataFrame(full, ANALYSIS_TASK)


def write_tables(tmp_path, **tables) -> str:
    """Write DataFrames as <name>.parquet under a folder and return the folder."""
    root = str(tmp_path)
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root
