"""Shards that each hold the corpus's mixture of sources, by proportional stratified interleaving.

The rows of every source are shuffled by a seeded hash and ranked; a row's
fractional rank is its rank over the number of rows of its source.  Sorted by
it, any stretch of the corpus holds each source in proportion, so equal cuts
give shards with the same mixture and sizes at most one row apart.

A source may hold a large part of all rows, so no source is ranked in one
place: both sorts first deal rows into many ranges, count the ranges, and then
number the rows within each range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from shoplens.llm.shared import documents, stored

RANGES = 1 << 14


def _numbered(rows: DataFrame, group: list[str], order: Column, ties: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 by ``order``, a number from 0 to below 1."""
    ranged = rows.withColumn("_range", F.floor(order * RANGES).cast("int"))
    counts = ranged.groupBy(*group, "_range").count()
    before = W.partitionBy(*group).orderBy("_range").rowsBetween(W.unboundedPreceding, -1)
    offsets = counts.select(*(F.col(c).alias(f"_{c}_key") for c in group), F.col("_range").alias("_range_key"),
                            F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    same = F.col("_range") == F.col("_range_key")
    for column in group:
        same &= F.col(column).eqNullSafe(F.col(f"_{column}_key"))
    within = F.row_number().over(W.partitionBy(*group, "_range").orderBy(order, *ties)) - 1
    return (ranged.withColumn(name, within.cast("long")).join(offsets, same)
            .withColumn(name, F.col(name) + F.col("_offset"))
            .drop("_range", "_range_key", "_offset", *(f"_{c}_key" for c in group)))


def assign_shards(docs: DataFrame, shards: int = 16, seed: int = 11, id_column: str = "doc_id",
                  source_column: str = "source", text_column: str = "text") -> DataFrame:
    """One row per input row: id, source, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's bytes plus 1, and a null text has none.  Rows without
    a source form a source of their own.  Repeated rows keep a place each.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = stored(docs.select(
        F.col(id_column).alias("_id"), F.col(source_column).alias("_source"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
        .withColumn("_shuffle", F.xxhash64(F.lit(seed), "_id", "text_crc32")))
    unit = (F.shiftrightunsigned("_shuffle", 11) / F.lit(float(1 << 53)))
    ranked = _numbered(rows, ["_source"], unit, ["_shuffle", "_id", "text_crc32", "size"], "_rank")
    totals = rows.groupBy(F.col("_source").alias("_of")).agg(F.count("*").alias("_rows"))
    # Every source starts at its own phase, or small ones would all meet in the middle.
    phase = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_source"), 11) / F.lit(float(1 << 53))
    spread = (ranked.join(totals, F.col("_source").eqNullSafe(F.col("_of"))).drop("_of")
              .withColumn("_place", F.least((F.col("_rank") + phase) / F.col("_rows"),
                                            F.lit(1 - 2.0 ** -53))))
    placed = _numbered(stored(spread).withColumn("_all", F.lit(0)), ["_all"], F.col("_place"),
                       ["_shuffle", "_source", "_id", "text_crc32", "size"], "_position")
    total = max(rows.count(), 1)
    return (placed.withColumn("shard", F.expr(f"_position * {shards} div {total}").cast("int"))
            .withColumn("slot", F.expr(f"_position - (shard * {total}L + {shards - 1}) div {shards}"))
            .select(F.col("_id").alias(id_column), F.col("_source").alias(source_column),
                    "size", "text_crc32", "shard", "slot"))


def write_shards(docs: DataFrame, assigned: DataFrame, path: str, id_column: str = "doc_id") -> None:
    """Write documents with unique ids to one folder per shard, in slot order over its files."""
    places = assigned.select(id_column, "shard", "slot")
    (docs.join(places, id_column).repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def sharded_documents(spark, root: str) -> DataFrame:
    """Shard and place of every document in 16 shards of equal mixture."""
    return assign_shards(documents(spark, root)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")
