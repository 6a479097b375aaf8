"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

Texts are equal when they are identical after lower-casing A-Z; a null text
counts as empty.  The first read groups texts by length and by a hash of their
first characters, both cheap.  The groups that hold more than one text go into
a bitmap of fixed size, small enough to broadcast whatever the corpus holds.
The second read tests each text against it and hashes the full content only
where the bit is set, so a text without a possible copy is never hashed whole,
and no text is ever shuffled: only ids and digests are.  Two groups that share
a bit cost an unneeded hash, never a wrong result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.shared import ascii_lower, documents, stored, without

# 2^27 bits are 4,096 bitmaps of 4 KB: at most 16 MB to broadcast.
FILTER_BITS = 1 << 27


def normal_text(text: Column) -> Column:
    """The form in which texts are compared."""
    return ascii_lower(F.coalesce(text, F.lit("")))


def _bit_is_set(bitmap: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, (position / 8).cast("int") + 1, F.lit(1))), 16, 10)
    return F.coalesce(F.getbit(byte.cast("int"), position % 8) == 1, F.lit(False))


def find_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                carry: tuple[str, ...] = (), prefix_chars: int = 512) -> DataFrame:
    """One row per input row: ``id, *carry, keep_id, group_size, keep_rows, kept``.

    ``keep_id`` is the largest id among equal texts (null if none has an id),
    ``group_size`` their number.  ``kept`` marks the row with that id.  If a
    table repeats that row, each repeat is marked and ``keep_rows`` tells how
    many there are.  Other columns of ``docs`` may have any name.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    group = F.xxhash64(F.octet_length(text), normal_text(F.substring(text, 1, prefix_chars)))
    slot = F.pmod("_group", F.lit(FILTER_BITS))

    crowded = (docs.select(group.alias("_group")).groupBy("_group").count()
               .where("count > 1").select(slot.alias("_slot"))
               .groupBy(F.bitmap_bucket_number("_slot").alias("_bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_slot")).alias("_bitmap")))

    probed = (docs.select(F.col(id_column).alias("_id"), *carry, text.alias("_text"),
                          group.alias("_group"))
              .withColumn("_slot", slot)
              .withColumn("_bucket", F.bitmap_bucket_number("_slot"))
              .join(F.broadcast(crowded), "_bucket", "left"))
    maybe = _bit_is_set(F.col("_bitmap"), F.bitmap_bit_position("_slot"))
    # A text alone in its group is identified by the group itself.
    digest = F.when(maybe, F.sha2(normal_text(F.col("_text")), 256)).otherwise(F.hex("_group"))
    keyed = stored(probed.select("_id", *carry, digest.alias("_digest")))

    # Stored, so that the join below deals both sides anew and can split a hot group.
    groups = stored(keyed.groupBy("_digest", "_id").count()
                    .groupBy("_digest").agg(
                        F.max("_id").alias("keep_id"), F.sum("count").alias("group_size"),
                        F.coalesce(F.max_by("count", "_id"), F.sum("count")).alias("keep_rows")))
    return keyed.join(groups, "_digest").select(
        F.col("_id").alias(id_column), *carry, "keep_id", "group_size", "keep_rows",
        F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"))


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, one for each different text, with all their columns.

    Of equal texts the row with the largest id stays; a row without an id stays
    only if no equal text has one.  Of rows that tie, as repeated rows do, any
    one stays.
    """
    row = F.xxhash64(text_column)
    found = stored(find_copies(docs.withColumn("_text_hash", row), id_column, text_column,
                               carry=("_text_hash",)))
    left = without(docs, found.where("not kept"), id_column, row)
    tied = found.where("kept and keep_rows > 1").select(id_column, "_text_hash").distinct()
    if tied.isEmpty():
        return left
    one_each = (left.join(tied.select(F.col("_text_hash").alias("_tied")).distinct(),
                          row == F.col("_tied"), "left_semi")
                .withColumn("_digest", F.sha2(normal_text(F.col(text_column)), 256))
                .dropDuplicates(["_digest"]).drop("_digest"))
    return without(left, tied, id_column, row).unionByName(one_each)


def exact_copies(spark, root: str) -> DataFrame:
    """For every document the one that stays in its group of equal texts, with the text's SHA-256."""
    docs = documents(spark, root).withColumn(
        "text_sha256", F.sha2(normal_text(F.col("text")), 256))
    return find_copies(docs, carry=("text_sha256",)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")
