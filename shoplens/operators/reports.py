"""Page-flow conversion and regional product reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.running import with_position

# Display level of each sales area in the regional report.
AREA_LEVELS = {"East": "A", "North": "A", "South": "A", "Central": "B",
               "Northeast": "B", "Southwest": "C", "Northwest": "C"}


def flow_steps(params: DataFrame) -> DataFrame:
    """(task_id, step, from_page, to_page) for consecutive pages of each target flow."""
    flows = params.where(F.size("target_page_flow") >= 2).select("task_id", "target_page_flow")
    return flows.select(
        "task_id",
        F.posexplode(F.arrays_zip(
            F.slice("target_page_flow", 1, F.size("target_page_flow") - 1).alias("from_page"),
            F.slice("target_page_flow", 2, F.size("target_page_flow")).alias("to_page"))
        ).alias("pos", "pair")
    ).select("task_id", (F.col("pos") + 1).alias("step"),
             F.col("pair.from_page").alias("from_page"), F.col("pair.to_page").alias("to_page"))


def page_transitions(actions: DataFrame, chunk_seconds: int = 3600) -> DataFrame:
    """(task_id, session_id, page_id, next_page) for directly consecutive actions.

    Actions are ordered within a session by time, then page.  The clock cuts
    sessions into chunks: successors are taken inside each chunk, and its last
    action meets the first of the session's next chunk through one row per
    chunk.  So a session of many hours is spread over as many tasks.
    """
    session = ["task_id", "session_id"]
    chunk = F.floor(F.unix_seconds("action_time") / chunk_seconds)
    inside = Window.partitionBy(*session, "chunk").orderBy("action_time", "page_id")
    moves = (actions.select(*session, "action_time", "page_id", chunk.alias("chunk"))
             .withColumn("next_page", F.lead("page_id").over(inside))
             .withColumn("first_page", F.first("page_id").over(inside))
             .withColumn("is_last", F.lead("action_time").over(inside).isNull()))
    across = moves.where("is_last").withColumn(
        "next_page", F.lead("first_page").over(Window.partitionBy(*session).orderBy("chunk")))
    return (moves.where("not is_last").unionByName(across).where("next_page is not null")
            .select(*session, "page_id", "next_page"))


def page_conversion(actions: DataFrame, steps: DataFrame) -> DataFrame:
    """Direct page-to-page transitions per flow step, relative to views of the first page.

    ``actions`` carry task_id.  Within a session, actions are ordered by time
    and then page; a transition is a pair of directly consecutive actions
    (see ``page_transitions``).  Only transitions and views that some step
    asks for are counted.
    """
    moves = page_transitions(actions)
    transitions = (moves.join(steps.withColumnRenamed("from_page", "page_id")
                              .withColumnRenamed("to_page", "next_page"),
                              ["task_id", "page_id", "next_page"])
                   .groupBy("task_id", "step").agg(F.count(F.lit(1)).alias("transitions")))
    views = (actions.join(steps.select("task_id", F.col("from_page").alias("page_id")), ["task_id", "page_id"], "left_semi")
             .groupBy("task_id", F.col("page_id").alias("from_page"))
             .agg(F.count(F.lit(1)).alias("from_views")))
    out = (steps.join(transitions, ["task_id", "step"], "left")
           .join(views, ["task_id", "from_page"], "left"))
    tr = F.coalesce(F.col("transitions"), F.lit(0))
    fv = F.coalesce(F.col("from_views"), F.lit(0))
    return out.select("task_id", F.col("step").cast("int").alias("step"), "from_page", "to_page",
                      tr.alias("transitions"), fv.alias("from_views"),
                      F.when(fv > 0, tr / fv).alias("rate"))


def flow_depths(actions: DataFrame, params: DataFrame) -> DataFrame:
    """``task_id, session_id, depth, completed``: how far each session walks along its task's target flow.

    ``actions`` carry task_id.  An action at place x on the flow's page j belongs
    to the walk that began at x - j + 1.  The pages that a walk has show how
    deep it went, so no session is ever held whole.
    """
    flows = params.where(F.size("target_page_flow") >= 2).select("task_id", "target_page_flow")
    pages = flows.select("task_id", F.size("target_page_flow").alias("flow_length"),
                         F.posexplode("target_page_flow").alias("reached", "page_id"))
    placed = with_position(actions.select("task_id", "session_id", "action_time", "page_id"),
                           ["action_time", "page_id"], ("task_id", "session_id"), "place")
    walks = (placed.join(pages, ["task_id", "page_id"])
             .groupBy("task_id", "session_id", "flow_length", (F.col("place") - F.col("reached")).alias("start"))
             .agg(F.array_sort(F.collect_set("reached")).alias("reached")))
    # Sorted, the pages from the first on without a gap are those that stand at their own index.
    depth = F.size(F.filter("reached", lambda page, i: page == i))
    return (walks.withColumn("depth", depth).groupBy("task_id", "session_id", "flow_length")
            .agg(F.max("depth").alias("depth")).where("depth > 0")
            .select("task_id", "session_id", "depth", (F.col("depth") == F.col("flow_length")).alias("completed")))


def conversion_rate_strings(rates: DataFrame) -> DataFrame:
    """(task_id, convert_rate): every step's rate in one string, 'from_to=rate|...'."""
    item = F.concat_ws("=", F.concat_ws("_", "from_page", "to_page"),
                       F.coalesce(F.format_number("rate", 4), F.lit("null")))
    return (rates.groupBy("task_id")
            .agg(F.array_sort(F.collect_list(F.struct("step", item.alias("s")))).alias("parts"))
            .select("task_id", F.array_join(F.transform("parts", lambda p: p["s"]), "|")
                    .alias("convert_rate")))


def area_top_products(clicks: DataFrame, cities: DataFrame, products: DataFrame,
                      n: int = 3) -> DataFrame:
    """Per task and area: the n most clicked products, their cities and details.

    ``clicks`` carry task_id.  Product details are joined only to the few winning rows.
    """
    c = (clicks.where(F.col("click_product_id").isNotNull())
         .join(cities.select("city_id", "city_name", "area"), "city_id"))
    per = (c.groupBy("task_id", "area", F.col("click_product_id").alias("product_id"))
           .agg(F.count(F.lit(1)).alias("click_count"),
                F.array_join(F.array_sort(F.collect_set("city_name")), ",").alias("city_infos")))
    w = Window.partitionBy("task_id", "area").orderBy(F.desc("click_count"), "product_id")
    top = per.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")
    details = products.select(
        "product_id", "product_name",
        F.try_variant_get(F.try_parse_json("extend_info"), "$.product_status", "int")
        .alias("product_status"))
    level_map = F.create_map(*[F.lit(x) for kv in AREA_LEVELS.items() for x in kv])
    return (top.join(details, "product_id", "left")
            .select("task_id", "area",
                    F.coalesce(level_map[F.col("area")], F.lit("C")).alias("area_level"),
                    "product_id", "city_infos", "click_count", "product_name", "product_status"))
