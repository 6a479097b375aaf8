"""Incident jobs: parsing, SQL selection and a searchable record layout.

The search layout is a Parquet table partitioned by primary type and sorted
by event time inside each file: a term query on the type prunes partitions,
and range predicates on time or coordinates are pushed to row-group
statistics.  ``write_search_index`` can instead index into an external search
cluster when its Spark connector is on the class path.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import work_dir
from shoplens.sources.incidents import (incidents_with_map, incidents_with_struct,
                                        parse_incident_lines)
from shoplens.sources.tables import Tables

# Default moment for the "since" query: 2026-03-15 00:00 at UTC+08:00.
DEFAULT_SINCE = datetime(2026, 3, 15, tzinfo=timezone(timedelta(hours=8)))


def _records(spark: SparkSession, root: str) -> DataFrame:
    return parse_incident_lines(Tables(spark, root).incident_lines)[0]


def incident_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed incidents with a coordinate map; quarantine and search layout are written."""
    records, quarantine = parse_incident_lines(Tables(spark, root).incident_lines)
    out = out or work_dir(spark, "incident_ingest", fresh=True)
    quarantine.write.parquet(f"{out}/quarantine")
    index_incidents(incidents_with_map(records), f"{out}/index")
    return incidents_with_map(records)


def incident_struct(spark: SparkSession, root: str) -> DataFrame:
    """Typed incidents with a nested latitude/longitude struct."""
    return incidents_with_struct(_records(spark, root))


def incidents_since(spark: SparkSession, root: str, since: datetime = DEFAULT_SINCE) -> DataFrame:
    """Incidents strictly after ``since``, selected with SQL over the parsed records."""
    incidents = incidents_with_map(_records(spark, root))
    return spark.sql(
        "SELECT id, event_time, primary_type FROM {incidents} WHERE event_time > :since",
        args={"since": since.astimezone(timezone.utc).replace(tzinfo=None)},
        incidents=incidents)


def index_incidents(records: DataFrame, path: str) -> None:
    """Write records to a new folder in the search layout (partitioned by type, sorted by time)."""
    (records.repartition("primary_type", "event_time").sortWithinPartitions("event_time")
     .write.partitionBy("primary_type").parquet(path))


def term_query(spark: SparkSession, path: str, field: str, term: str) -> DataFrame:
    """Records whose ``field``, split into lower-case word tokens, holds ``term``.

    This is the matching rule of a term query on an analysed text field:
    'theft' matches 'THEFT' and 'MOTOR VEHICLE THEFT'.
    """
    idx = spark.read.parquet(path)
    tokens = F.split(F.lower(F.col(field)), "[^a-z0-9]+")
    return idx.where(F.array_contains(tokens, term.lower()))


def sql_query(spark: SparkSession, path: str, where: str, args: dict | None = None) -> DataFrame:
    """Records of the search layout selected by a SQL predicate (pushed to the scan)."""
    return spark.sql(f"SELECT * FROM {{idx}} WHERE {where}", args=args or {},
                     idx=spark.read.parquet(path))


def incident_index_query(spark: SparkSession, root: str) -> DataFrame:
    """Index the incidents, then run a term query for thefts over the index."""
    out = work_dir(spark, "incident_index", fresh=True)
    index_incidents(incidents_with_map(_records(spark, root)), out)
    return term_query(spark, out, "primary_type", "theft").select(
        "id", "case_number", "event_time", "primary_type", "arrest", "domestic")


def write_search_index(records: DataFrame, index: str, options: dict[str, str]) -> None:
    """Index records into an external search cluster through its Spark connector.

    ``options`` carries the connector settings (nodes, port, credentials);
    the index is created on first write.
    """
    (records.write.format("org.elasticsearch.spark.sql").options(**options)
     .mode("append").save(index))


def incident_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Incident lines that are not valid records, with line number and reason."""
    return parse_incident_lines(Tables(spark, root).incident_lines)[1]
