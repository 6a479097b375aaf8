"""Turn raw documents into training tokens.

Each stage takes the session, the documents that the stage before it kept and
the folder of the input tables, and returns what it keeps.  The last stage adds
the token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.llm import decontamination, exact_copies, pieces, quality, simhash_groups
from shoplens.llm.shared import documents, stored


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    return quality.drop_poor(docs, quality.learnable(documents(spark, root, "labels")))


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return exact_copies.drop_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one of each group whose fingerprints of three-word shingles are linked by two bits or fewer."""
    return simhash_groups.drop_near_copies(docs, shingle_words=3, radius=2)


def keep_clean(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that benchmark passages contaminate."""
    return decontamination.drop_contaminated(docs, documents(spark, root, "benchmark"))


def add_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add ``ids``, the text's piece ids, and ``round_trip``, whether they decode to the text."""
    return pieces.encode_texts(docs, pieces.read_model(), carry=tuple(docs.columns))


STAGES = [
    ("quality", keep_good),
    ("exact_copies", keep_one_copy),
    ("near_copies", keep_one_near_copy),
    ("decontamination", keep_clean),
    ("pieces", add_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents in folder ``root``; each stage's result is written and read back."""
    docs = documents(spark, root)
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root))
    return STAGES[-1][1](spark, docs, root)
