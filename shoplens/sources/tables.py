"""Read the raw input tables of a table folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in folder ``root`` (one Parquet file or folder each)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one input table against its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor: ``Tables(spark, root).user_visit_action`` is a DataFrame."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            if name not in self._frames:
                self._frames[name] = read_table(self.spark, self.root, name)
            return self._frames[name]
        raise AttributeError(name)
