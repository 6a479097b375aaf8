"""Column expressions, tokenisers and table helpers that several corpus operators use."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import work_dir
from shoplens.sources.tables import table_path

# Lower-cases A-Z and turns every other ASCII character that is not a letter
# or digit into a space; bytes of non-ASCII characters stay.
_WORD_BYTES = bytes(
    b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(256))


def words_of(data: bytes | None) -> list[bytes]:
    """Lower-case words of a UTF-8 text: runs of letters, digits and non-ASCII characters."""
    return data.translate(_WORD_BYTES).split() if data else []


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only.  Pure ASCII texts take the fast built-in, which then does the same."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def in_slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts take at most ``max_bytes``; a longer text comes alone."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def documents(spark: SparkSession, root: str, name: str = "documents") -> DataFrame:
    """One of the corpus tables in folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def stored(df: DataFrame) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    Cuts the lineage: what follows neither recomputes ``df`` nor depends on an
    executor that may be lost.
    """
    path = work_dir(df.sparkSession, "llm", fresh=True) + "/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(docs: DataFrame, dropped: DataFrame, id_column: str = "doc_id",
            text_hash: Column | None = None) -> DataFrame:
    """Rows of ``docs`` that ``dropped`` does not name by id, or by id and text hash.

    With ``text_hash``, an expression over ``docs``, the dropped rows carry it as
    ``_text_hash``; that tells apart rows that share an id.
    """
    keys = [F.col(id_column).alias("_gone_id")]
    same = docs[id_column].eqNullSafe(F.col("_gone_id"))
    if text_hash is not None:
        keys.append(F.col("_text_hash").alias("_gone_hash"))
        same &= text_hash == F.col("_gone_hash")
    return docs.join(stored(dropped.select(*keys)), same, "left_anti")
