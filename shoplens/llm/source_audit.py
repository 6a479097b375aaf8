"""Compare the sources of a corpus by the words that they use, within each language.

One translation table lowers the letters of a text and blanks everything that
separates words; a split and a counter then give its word frequencies, all in
the C code of the standard library.  Only the words that a document has are
passed on, so the counts stay sparse until they are summed for each source.

Words that too few documents of a language hold are left out.  A source's share
of a word is smoothed, so every source gives every kept word a share, also one
that it never uses.  Shares are whole billionths, and all sums are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.shared import documents, in_slices, stored

# Lower-cases A-Z and turns all other ASCII characters but letters into spaces;
# bytes of non-ASCII characters stay.
_TERM_BYTES = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(256))

SMOOTHING = 5


def terms_of(data: bytes | None) -> Counter[bytes]:
    """Lower-case terms of a UTF-8 text, runs of letters and non-ASCII characters, with their counts."""
    return Counter((data or b"").translate(_TERM_BYTES).split())


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The terms of each source in every few megabytes of text, and a null term, which keeps sources that have none."""
    for batch in in_slices(batches, "_text", max_bytes=16 << 20):
        groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["_text"]):
            found = terms_of(text.as_py())
            occurrences, holders = groups.setdefault((lang, source), (Counter({None: 0}), Counter({None: 0})))
            occurrences.update(found)
            holders.update(found.keys())
        for (lang, source), (occurrences, holders) in groups.items():
            size = len(occurrences)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, size), pa.repeat(source, size), pa.array(occurrences, pa.string()),
                 pa.array(occurrences.values(), pa.int64()), pa.array(holders.values(), pa.int64())],
                ["lang", "source", "term", "n", "docs"])


def term_counts(docs: DataFrame, text_column: str = "text", lang_column: str = "lang",
                source_column: str = "source") -> DataFrame:
    """``lang, source, term, n, docs``: occurrences and documents of every term, and a null term for each source.

    Null texts, languages and sources count as empty.
    """
    return (docs.select(F.coalesce(lang_column, F.lit("")).alias("lang"),
                        F.coalesce(source_column, F.lit("")).alias("source"),
                        F.col(text_column).cast("binary").alias("_text"))
            .mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def _share(count: str, total: str) -> str:
    """SQL for the smoothed share of a term in billionths, from 1; decimals hold products of any counts."""
    return (f"1 + (1000000000BD * (coalesce({count}, 0) + {SMOOTHING})) div "
            f"cast({total} + {SMOOTHING} * kept_terms as decimal(20, 0))")


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summed differences of shares for all pairs of sources of a language, one table of numbers a task."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        column = batch["lang"].dictionary_encode()
        for code, lang in enumerate(column.dictionary.to_pylist()):
            shares = batch["shares"].filter(pa.array(column.indices.to_numpy() == code))
            table = shares.flatten().to_numpy().reshape(len(shares), -1)
            total = totals.setdefault(lang, np.zeros((table.shape[1],) * 2, np.int64))
            for i in range(len(total)):
                total[i] += np.abs(table - table[:, i:i + 1]).sum(0)
    for lang, total in totals.items():
        a, b = np.indices(total.shape, np.int32)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * total.size, pa.string()), "a": a.ravel(),
                                          "b": b.ravel(), "value": total.ravel()})


def compare_sources(docs: DataFrame, min_docs: int = 30, top: int = 50, **columns: str) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    Part ``pair`` ranks all other sources of the language by their distance, the
    summed difference of shares over all kept terms, 0 if none is kept.  Part
    ``term`` ranks the ``top`` terms whose share exceeds that in the language as
    a whole by most.  Ties go by the item's bytes.  Repeated rows count each time.
    The sources of one language are held in one row, as the result has a row for
    each pair of them.
    """
    counts = stored(term_counts(docs, **columns))
    kept = stored(counts.where("term is not null").groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"),
        F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("by_source"))
        .where(F.col("docs") >= min_docs).drop("docs"))
    used = (kept.select("lang", F.explode("by_source").alias("source", "n"))
            .groupBy("lang", "source").agg(F.sum("n").alias("total")))
    sources = (counts.where("term is null").select("lang", "source").join(used, ["lang", "source"], "left")
               .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct(
                   "source", F.coalesce("total", F.lit(0)).alias("total")))).alias("sources")))
    sizes = kept.groupBy("lang").agg(F.count("*").alias("kept_terms"), F.sum("n").alias("lang_total"))
    languages = stored(sources.join(sizes, "lang", "left"))

    shares = stored(kept.join(languages, "lang").select(
        "lang", "term", "by_source", "sources", F.expr(_share("n", "lang_total")).alias("usual"),
        F.expr(f"transform(sources, s -> {_share('by_source[s.source]', 's.total')})").alias("shares")))

    distance = (shares.select("lang", "shares").mapInArrow(_distances, "lang string, a int, b int, value long")
                .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    pairs = (languages.select("lang", "sources", F.posexplode("sources.source").alias("a", "source"))
             .select("lang", "a", "source", F.posexplode("sources.source").alias("b", "item")).where("a <> b")
             .join(distance, ["lang", "a", "b"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))
    typical = (shares.select("lang", "term", "usual", "by_source",
                             F.inline(F.arrays_zip(F.col("sources.source").alias("source"), F.col("shares").alias("share"))))
               .where("share > usual and by_source[source] > 0")
               .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                       (F.col("share") - F.col("usual")).alias("value")))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return (pairs.withColumn("rank", rank)
            .unionByName(typical.withColumn("rank", rank).where(F.col("rank") <= top)))


def source_divergences(spark, root: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that are typical of each."""
    return compare_sources(documents(spark, root))
