"""Incident records from RFC 4180 CSV lines.

A line is checked against the RFC 4180 grammar for exactly twelve fields
(quoted fields may hold commas and doubled quotes) and then split by Spark's
native ``from_csv``; no Python runs per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One RFC 4180 field: a quoted string with doubled quotes inside, or a run
# without commas and quotes.  Possessive repeats match fields of any length.
FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
TWELVE_FIELDS = rf"^{FIELD}(?:,{FIELD}){{11}}$"

RAW_FIELDS = ["f_id", "case_number", "f_date", "block", "iucr", "primary_type", "description",
              "location_description", "f_arrest", "f_domestic", "f_lat", "f_lon"]
RAW_SCHEMA = ", ".join(f"{n} string" for n in RAW_FIELDS)
TEXT_FIELDS = [n for n in RAW_FIELDS if not n.startswith("f_")]
TIME_FORMAT = "MM/dd/yy H:mm"
SOURCE_ZONE = "+08:00"

INCIDENT_COLUMNS = ["id", "case_number", "event_time", "block", "iucr", "primary_type",
                    "description", "location_description", "arrest", "domestic", "location"]


def _flag(c) -> F.Column:
    return F.coalesce(F.lower(F.col(c)) == "true", F.lit(False))


def parse_incident_lines(lines: DataFrame, zone: str = SOURCE_ZONE) -> tuple[DataFrame, DataFrame]:
    """(typed records, quarantined lines with a reason) from (line_no, line).

    event_time is the record's local time at ``zone`` as an instant; arrest
    and domestic are true only for 'true' in any case; coordinates become
    null when empty or not numeric.
    """
    shaped = F.coalesce(F.col("line").rlike(TWELVE_FIELDS), F.lit(False))
    raw = F.from_csv(F.col("line"), RAW_SCHEMA, {"quote": '"', "escape": '"', "mode": "PERMISSIVE"})
    staged = lines.select("line_no", "line", shaped.alias("_shaped"),
                          F.when(shaped, raw).alias("r")).select("line_no", "line", "_shaped", "r.*")
    # The CSV reader gives null for an empty field.
    staged = staged.withColumns({c: F.when(F.col("_shaped"), F.coalesce(c, F.lit("")))
                                 for c in TEXT_FIELDS})
    local = F.try_to_timestamp(F.col("f_date"), F.lit(TIME_FORMAT))
    typed = staged.select(
        "line_no", "line", "_shaped",
        F.col("f_id").try_cast("bigint").alias("id"), "case_number",
        F.to_utc_timestamp(local, zone).alias("event_time"),
        "block", "iucr", "primary_type", "description", "location_description",
        _flag("f_arrest").alias("arrest"), _flag("f_domestic").alias("domestic"),
        F.col("f_lat").try_cast("double").alias("lat"), F.col("f_lon").try_cast("double").alias("lon"))
    ok = F.col("_shaped") & F.col("id").isNotNull() & F.col("event_time").isNotNull()
    records = typed.where(ok)
    reason = (F.when(~F.col("_shaped"), F.lit("not twelve RFC 4180 fields"))
              .when(F.col("id").isNull(), F.lit("id is not an integer"))
              .otherwise(F.lit("bad date-time")))
    quarantine = typed.where(~ok).select("line_no", "line", reason.alias("reason"))
    return records, quarantine


def incidents_with_map(records: DataFrame) -> DataFrame:
    """Records with coordinates as a map {'lat': .., 'lon': ..}."""
    loc = F.create_map(F.lit("lat"), F.col("lat"), F.lit("lon"), F.col("lon"))
    return records.select(*INCIDENT_COLUMNS[:-1], loc.alias("location"))


def incidents_with_struct(records: DataFrame) -> DataFrame:
    """Records with a nested geo_location struct, null when either coordinate is."""
    geo = F.when(F.col("lat").isNotNull() & F.col("lon").isNotNull(),
                 F.struct(F.col("lat").alias("lat"), F.col("lon").alias("lon")))
    return records.select("id", "case_number", "event_time", "primary_type", "arrest", "domestic",
                          geo.alias("geo_location"))
