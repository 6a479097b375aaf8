"""Find benchmark passages in a corpus by a prefix-filtered set join.

A window is ``size`` consecutive words of a benchmark item; a shorter item is
one window.  A text contains a window only if it has every word of it, so one
necessary word, the rarest over the whole corpus, serves as the window's
prefix.  A text's words are joined with the prefixes; a match gives the place
where the window would have to start, which length and position bounds check
before the words are compared one by one.

The benchmark is the query set: it is read in blocks of bounded size, each
small enough to broadcast, and every block is held against the whole corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.shared import documents, stored, words_of, without

BLOCK_BYTES = 4 << 20

_SPANS = "array<struct<start:long,stop:long>>"


class Window(NamedTuple):
    offset: int              # of the prefix word within the window
    words: list[bytes]
    items: list[str]


def windows_of(text: bytes | None, size: int) -> set[tuple[bytes, ...]]:
    words = words_of(text)
    if not words:
        return set()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))}


def index_windows(items: list[tuple[str | None, bytes | None]], rarity: dict[bytes, int],
                  size: int) -> dict[bytes, list[Window]]:
    """Windows by their rarest word; equal windows are kept once, with all their items."""
    owners: dict[tuple[bytes, ...], set[str]] = {}
    for item, text in items:
        for window in windows_of(text, size):
            owners.setdefault(window, set()).update([] if item is None else [item])
    index: dict[bytes, list[Window]] = {}
    for window, names in owners.items():
        offset = min(range(len(window)), key=lambda i: (rarity.get(window[i], 0), window[i]))
        index.setdefault(window[offset], []).append(Window(offset, list(window), sorted(names)))
    return index


def match(words: list[bytes], index: dict[bytes, list[Window]]) -> tuple[list[tuple[int, int]], set[str]]:
    """Word ranges ``[start, stop)`` of all occurrences of windows, and the items they belong to."""
    found, items = [], set()
    present = index.keys() & set(words)
    if present:
        for i, word in enumerate(words):
            if word not in present:
                continue
            for offset, window, names in index[word]:
                start, stop = i - offset, i - offset + len(window)
                if start >= 0 and stop <= len(words) and words[start:stop] == window:
                    found.append((start, stop))
                    items.update(names)
    return found, items


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same positions as disjoint ranges in order."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def _word_counts(docs: DataFrame, vocabulary) -> DataFrame:
    """How often each word of a broadcast vocabulary occurs in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = vocabulary.value, Counter()
        for batch in batches:
            for text in batch["_text"]:
                counts.update(filter(known.__contains__, words_of(text.as_py())))
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(counts), pa.binary()),
                                          "n": pa.array(list(counts.values()), pa.int64())})
    return docs.select("_text").mapInArrow(count, "word binary, n long").groupBy("word").agg(
        F.sum("n").alias("n"))


def find_passages(docs: DataFrame, benchmark: DataFrame, size: int = 13,
                  id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id", item_text_column: str = "text",
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per input row: id, ``n_words``, ``spans`` and ``items``.

    ``spans`` are the disjoint word ranges covered by benchmark windows, in
    order; ``items`` the ids, as strings in order, of the items they come from.
    Null and wordless texts have no words and no spans; such items match
    nothing.  An item without an id marks words but is not listed.  Other
    columns may have any name.
    """
    sc = docs.sparkSession.sparkContext
    id_type = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("_id"), F.col(text_column).cast("binary").alias("_text"))
    queries = benchmark.select(F.col(item_column).cast("string").alias("item"),
                               F.col(item_text_column).cast("binary").alias("text"))
    total = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1

    result = texts.withColumns({"n_words": F.lit(0).cast("long"), "spans": F.array().cast(_SPANS),
                                "items": F.array().cast("array<string>")})
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        items = [(r.item, None if r.text is None else bytes(r.text)) for r in part.collect()]
        vocabulary = sc.broadcast({w for _, text in items for w in words_of(text)})
        rarity = {bytes(r.word): r.n for r in _word_counts(texts, vocabulary).collect()}
        index = sc.broadcast(index_windows(items, rarity, size))
        last = block == blocks - 1

        def search(batches: Iterator[pa.RecordBatch], index=index, last=last) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts, spans, items = [], [], []
                for text, old_spans, old_items in zip(batch["_text"], batch["spans"], batch["items"]):
                    words = words_of(text.as_py())
                    found, names = match(words, index.value)
                    counts.append(len(words))
                    if len(old_spans):
                        found += [(s["start"], s["stop"]) for s in old_spans.as_py()]
                        names.update(old_items.as_py())
                    spans.append([{"start": a, "stop": b} for a, b in merged(found)])
                    items.append(sorted(names))
                span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
                yield pa.RecordBatch.from_arrays(
                    [batch["_id"], *([] if last else [batch["_text"]]), pa.array(counts, pa.int64()),
                     pa.array(spans, pa.list_(span)), pa.array(items, pa.list_(pa.string()))],
                    ["_id", *([] if last else ["_text"]), "n_words", "spans", "items"])

        text = "" if last else "_text binary, "
        result = result.mapInArrow(search, f"_id {id_type}, {text}n_words long, spans {_SPANS}, "
                                           "items array<string>")
        if not last:
            result = stored(result)
    return result.withColumnRenamed("_id", id_column)


def judged(passages: DataFrame, share: int = 20) -> DataFrame:
    """Add ``n_hit``, the words in spans, and ``contaminated``: at least one word in ``share`` is hit."""
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return passages.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated; each row is judged by its own text."""
    hashed = docs.withColumn("_text_hash", F.xxhash64("text"))
    keyed = hashed.select(F.struct("doc_id", "_text_hash").alias("key"), "text")
    bad = judged(find_passages(keyed, benchmark, id_column="key")).where("contaminated")
    return without(docs, bad.select("key.*"), text_hash=F.xxhash64("text"))


def benchmark_passages(spark, root: str) -> DataFrame:
    """How much of every document is benchmark text, and whether that contaminates it."""
    found = judged(find_passages(documents(spark, root), documents(spark, root, "benchmark")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "spans")
