"""Typed records from delimited text lines, against a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
           T.DecimalType)


def typed_records(lines: DataFrame, schema: T.StructType, col: str = "line",
                  sep: str = ",") -> DataFrame:
    """Split each line on ``sep`` and cast field i to schema field i.

    Numeric fields are trimmed before the cast; strings keep their spaces.  A
    field that does not cast becomes null, and ``_complete`` tells whether
    the line had exactly as many fields as the schema and every field cast.
    """
    parts = F.split(F.col(col), sep)
    cols, oks = [], []
    for i, f in enumerate(schema.fields):
        raw = F.get(parts, i)
        if isinstance(f.dataType, NUMERIC):
            val = F.trim(raw).try_cast(f.dataType)
        elif isinstance(f.dataType, T.StringType):
            val = raw
        else:
            val = raw.try_cast(f.dataType)
        cols.append(val.alias(f.name))
        oks.append(raw.isNull() | val.isNotNull())
    complete = (F.size(parts) == len(schema.fields))
    for ok in oks:
        complete = complete & ok
    return lines.select(*cols, complete.alias("_complete"))
