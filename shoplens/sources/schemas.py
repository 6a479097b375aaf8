"""Declared schemas of the raw inputs.

Inputs are always read against these schemas: nothing is inferred, so a
changed file fails at the scan instead of silently changing a column type.
"""

from pyspark.sql import types as T

L, S, D, TS, I, DBL = T.LongType(), T.StringType(), T.DateType(), T.TimestampType(), T.IntegerType(), T.DoubleType()


def _schema(*fields):
    return T.StructType([T.StructField(name, typ, True) for name, typ in fields])


USER_VISIT_ACTION = _schema(
    ("date", D), ("user_id", L), ("session_id", S), ("page_id", L), ("action_time", TS),
    ("search_keyword", S), ("click_category_id", L), ("click_product_id", L),
    ("order_category_ids", S), ("order_product_ids", S), ("pay_category_ids", S),
    ("pay_product_ids", S), ("city_id", L))

USER_INFO = _schema(("user_id", L), ("username", S), ("name", S), ("age", I),
                    ("professional", S), ("city", S), ("sex", S))

ANALYSIS_TASK = _schema(("task_id", L), ("task_name", S), ("create_time", S), ("start_time", S),
                        ("finish_time", S), ("task_type", S), ("task_status", S), ("task_param", S))

PRODUCT_INFO = _schema(("product_id", L), ("product_name", S), ("extend_info", S))

CITY_INFO = _schema(("city_id", L), ("city_name", S), ("area", S))

AD_CLICK_LOG = _schema(("log_offset", L), ("arrival_time", TS), ("value", S))

RATINGS = _schema(("user_id", L), ("item_id", L), ("rating", DBL), ("rated_at", TS))

INCIDENT_LINES = _schema(("line_no", L), ("line", S))

POSTS = _schema(("path", S), ("text", S))

STREAM_LINES = _schema(("line_id", L), ("arrival_time", TS), ("line", S))

LIBSVM_LINES = _schema(("line_no", L), ("line", S))

REGRESSION_LINES = _schema(("line_no", L), ("line", S))

TABLES = {
    "user_visit_action": USER_VISIT_ACTION,
    "user_info": USER_INFO,
    "analysis_task": ANALYSIS_TASK,
    "product_info": PRODUCT_INFO,
    "city_info": CITY_INFO,
    "ad_click_log": AD_CLICK_LOG,
    "ratings": RATINGS,
    "incident_lines": INCIDENT_LINES,
    "posts": POSTS,
    "stream_lines": STREAM_LINES,
    "libsvm_lines": LIBSVM_LINES,
    "regression_lines": REGRESSION_LINES,
}
