"""Word counts over text lines, as a batch job and as three streaming jobs.

All four share one tokenizer: runs of whitespace separate tokens, empty
tokens are dropped and case is kept.  The streaming jobs keep their counts in
Spark's state store, which is checkpointed, so a restarted query resumes
without recounting.  Current counts are read from that state itself; each
micro-batch also adds the counts that it changed to a table of updates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import whitespace_tokens
from shoplens.session import work_dir
from shoplens.sources.schemas import STREAM_LINES
from shoplens.sources.tables import table_path
from shoplens.sources.results import read_newest, write_run
from shoplens.streaming.files import read_file_stream, read_totals


def tokens(lines: DataFrame, *keep: str) -> DataFrame:
    """One row per token occurrence: (keep..., word)."""
    return lines.select(*keep, F.explode(whitespace_tokens("line")).alias("word"))


def word_counts(lines: DataFrame) -> DataFrame:
    """(word, word_count) over all lines."""
    return tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))


def window_counts(lines: DataFrame, length: str, slide: str | None = None) -> DataFrame:
    """(window_start, window_end, word, word_count) over arrival-time windows."""
    win = F.window("arrival_time", length, slide) if slide else F.window("arrival_time", length)
    return (tokens(lines, "arrival_time").groupBy(win.alias("w"), "word")
            .agg(F.count(F.lit(1)).alias("word_count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "word", "word_count"))


def read_line_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Stream the line files of ``source`` (a Parquet file or folder of them)."""
    return read_file_stream(spark, STREAM_LINES, source, max_files)


def stream_counts(spark: SparkSession, source: str, out: str, kind: str,
                  watermark: str | None = None, max_files: int | None = None) -> DataFrame:
    """Run one of the streaming word counts over all files of ``source`` and return its current counts.

    ``kind`` is 'batch' (5-second tumbling windows), 'sliding' (60-second
    windows every 10 seconds) or 'running' (all-time totals).  The checkpoint and
    the table ``updates`` lie under ``out``; the same call again resumes from the
    checkpoint and only processes new files.  No watermark is set by default, so
    no line is ever dropped as late.  ``watermark`` bounds window state for
    long-running streams at the price of dropping lines later than it; counts of
    windows that have left the state then come from ``updates``.
    """
    lines = read_line_stream(spark, source, max_files)
    windows = {"batch": ("5 seconds",), "sliding": ("60 seconds", "10 seconds")}
    if kind != "running" and kind not in windows:
        raise ValueError(f"unknown stream kind {kind!r}")
    if kind == "running":
        counts, columns = word_counts(lines), ["word"]
    else:
        lines = lines.withWatermark("arrival_time", watermark) if watermark else lines
        counts, columns = window_counts(lines, *windows[kind]), ["window_start", "window_end", "word"]

    def emit(updated: DataFrame, _: int) -> None:
        write_run(updated, f"{out}/updates")

    (counts.writeStream.outputMode("update").option("checkpointLocation", f"{out}/checkpoint").foreachBatch(emit)
     .trigger(availableNow=True).start().awaitTermination())
    if watermark and kind != "running":
        return read_newest(spark, f"{out}/updates", *columns)
    state = read_totals(spark, f"{out}/checkpoint", "word_count")
    if kind != "running":
        window = F.col(state.columns[0])
        state = state.withColumns({"window_start": window["start"], "window_end": window["end"]})
    return state.select(*columns, "word_count")


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Batch word count over every line of the line table."""
    return word_counts(spark.read.schema(STREAM_LINES).parquet(table_path(root, "stream_lines")))


def _stream(spark, root, kind, cols):
    out = work_dir(spark, f"stream_{kind}_counts", fresh=True)
    return stream_counts(spark, table_path(root, "stream_lines"), out, kind).select(*cols)


WINDOW_COLUMNS = ["window_start", "window_end", "word", "word_count"]


def stream_batch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word counts per 5-second arrival window, computed as a stream."""
    return _stream(spark, root, "batch", WINDOW_COLUMNS)


def stream_sliding_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word counts over 60-second windows sliding by 10 seconds, computed as a stream."""
    return _stream(spark, root, "sliding", WINDOW_COLUMNS)


def stream_running_counts(spark: SparkSession, root: str) -> DataFrame:
    """All-time word counts kept by a stateful stream."""
    return _stream(spark, root, "running", ["word", "word_count"])
