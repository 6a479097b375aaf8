"""Text sources: line files and whole-file documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path``: (line)."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_whole_documents(spark: SparkSession, pattern: str) -> DataFrame:
    """One row per file: (path, text), each file read whole."""
    return (spark.read.option("wholetext", True).option("recursiveFileLookup", True)
            .text(pattern)
            .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("text")))
