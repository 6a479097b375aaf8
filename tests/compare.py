"""Order-insensitive comparison of Spark results with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["user_visit_action", "user_info", "analysis_task", "product_info", "city_info",
          "ad_click_log", "ratings", "incident_lines", "posts", "stream_lines", "libsvm_lines",
          "regression_lines"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every input table of ``root`` as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v, digits: int = 9):
    """A hashable, engine-neutral form of a value: floats to ``digits`` significant digits."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return norm(v.asDict(), digits)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def rows_of_spark(df, digits: int = 9):
    return sorted((tuple(norm(x, digits) for x in r) for r in df.collect()), key=repr)


def rows_of_sql(con, sql: str, digits: int = 9):
    return sorted((tuple(norm(x, digits) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def diff(a, b, limit: int = 5) -> str:
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"spark {len(a)} rows, sql {len(b)} rows\nonly spark: {only_a}\nonly sql: {only_b}"
