"""Parsers for labelled feature lines (LIBSVM and 'label,f1 ... f8' forms).

Validation and parsing are native column expressions: a malformed line is
left out by a filter, never by a Python exception.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.
NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
NUM_FEATURES = 16


def parse_libsvm(lines: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """(line_no, label, features array<double>) from 'label index:value ...' lines.

    Valid: single spaces, a numeric label, integer indices from 1 to
    ``num_features`` in strictly ascending order, numeric values.  A line
    holding only a label is all zeros.  The shape is one pattern over the
    whole line; indices and values are each pulled out by one pattern scan,
    and the dense vector is filled by a single fold over the (index, value)
    pairs, so no scan is repeated per feature.
    """
    shape = rf"^{NUMBER}(?: [0-9]+:{NUMBER})*+$"
    line = F.coalesce(F.col("line"), F.lit(""))
    idx = F.transform(F.regexp_extract_all(line, F.lit(r" ([0-9]+):"), 1),
                      lambda x: x.try_cast("int"))
    vals = F.transform(F.regexp_extract_all(line, F.lit(rf":({NUMBER})"), 1),
                       lambda x: x.try_cast("double"))
    order_ok = F.aggregate(
        idx, F.struct(F.lit(0).alias("prev"), F.lit(True).alias("ok")),
        lambda acc, i: F.struct(F.coalesce(i, F.lit(0)).alias("prev"),
                                (acc["ok"] & i.isNotNull() & (i > acc["prev"])
                                 & (i <= num_features)).alias("ok")))["ok"]
    label = F.split(line, " ", 2)[0].try_cast("double")
    zeros = F.array_repeat(F.lit(0.0), num_features)
    dense = F.aggregate(
        F.arrays_zip(idx.alias("i"), vals.alias("v")), zeros,
        lambda acc, z: F.transform(acc, lambda x, k: F.when(k + 1 == z["i"], z["v"]).otherwise(x)))
    return (lines.where(line.rlike(shape) & order_ok & label.isNotNull())
            .select("line_no", label.alias("label"), dense.alias("features")))


def parse_regression(lines: DataFrame, num_features: int = 8) -> DataFrame:
    """(line_no, label, features) from 'label,f1 f2 ... f8' lines; others left out."""
    shape = f"^{NUMBER},{NUMBER}(?: {NUMBER}){{{num_features - 1}}}$"
    ok = lines.where(F.col("line").rlike(shape))
    head = F.split(F.col("line"), ",")
    return ok.select(
        "line_no", head[0].try_cast("double").alias("label"),
        F.transform(F.split(head[1], " "), lambda x: x.try_cast("double")).alias("features"))
