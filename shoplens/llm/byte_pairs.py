"""Encode texts with a byte-level BPE vocabulary, and decode them, by SQL inside each partition.

A pattern splits a text into words, each of which is merged by itself.  The
words that a task has not met yet go to DuckDB as rows of word, position and
token, one for each byte.  A recursive query joins neighbouring tokens with the
merge table and contracts each word's leftmost pair of the lowest rank, again
and again until no pair is left.  Where the same pair stands in several places
of a word, all of them are contracted in one step, from the left; a new token
only ever takes part in merges of higher rank, so the result is the same, and a
run of thousands of equal characters takes few steps.  This holds for every
vocabulary whose tokens encode to themselves, as those made by training do.

Decoding joins the tokens with the vocabulary and strings their bytes together
in order.  Both queries see a bounded number of words or tokens at a time, so
only a text's ids and its own bytes are ever held whole.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.shared import documents, in_slices

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
# How texts are split into words before merging: English endings, then letters,
# numbers and other marks with a space before them, then the remaining white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_BLOCK_WORDS = 500_000
_BLOCK_BYTES = 1 << 20

MERGE_WORDS = """
WITH RECURSIVE steps AS (
    SELECT word, pos, token, 0 AS step FROM letters
  UNION ALL (
    WITH pairs AS (
        SELECT word, pos, next_pos, place, merged
        FROM (SELECT *, lead(pos) OVER neighbours AS next_pos, lead(token) OVER neighbours AS next_token,
                     lead(word) OVER neighbours AS next_word, row_number() OVER neighbours AS place
              FROM steps WINDOW neighbours AS (ORDER BY pos))
        JOIN merges ON first = token AND second = next_token
        WHERE next_word = word),
    lowest AS (
        SELECT *, place - row_number() OVER (ORDER BY place) AS run
        FROM pairs JOIN (SELECT word, min(merged) AS merged FROM pairs GROUP BY word) USING (word, merged)),
    chosen AS (  -- of pairs that overlap, every other one
        SELECT word, pos, next_pos, merged FROM lowest
        QUALIFY row_number() OVER (PARTITION BY run ORDER BY place) % 2 = 1)
    SELECT s.word, s.pos, coalesce(c.merged, s.token), s.step + 1
    FROM steps s LEFT JOIN chosen c ON s.pos = c.pos
    WHERE s.word IN (SELECT word FROM chosen) AND s.pos NOT IN (SELECT next_pos FROM chosen)))
SELECT word, token
FROM steps JOIN (SELECT word, max(step) AS step FROM steps GROUP BY word) USING (word, step)
ORDER BY pos
"""

JOIN_BYTES = """
SELECT text, unhex(string_agg(hex(bytes), '' ORDER BY pos)) AS bytes
FROM tokens JOIN vocabulary USING (token) GROUP BY text
"""


class BytePairCoder:
    """Encoder and decoder for a vocabulary file of lines with a base64 token and its rank."""

    def __init__(self, vocabulary: bytes, pattern: str = SPLIT_PATTERN, remembered: int = 400_000):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.pattern = regex.compile(pattern)
        self.byte_tokens = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        merges = [(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items()
                  for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        self.sql = duckdb.connect(config={"threads": 1})
        self._query("CREATE TABLE merges AS FROM given", given=pa.table(
            [pa.array(column, pa.int32()) for column in zip(*merges)] or [pa.array([], pa.int32())] * 3,
            ["first", "second", "merged"]))
        self._query("CREATE TABLE vocabulary AS FROM given", given=pa.table(
            {"token": pa.array(ranks.values(), pa.int32()), "bytes": pa.array(ranks, pa.binary())}))
        # Ids of words met before, packed.
        self.words: dict[str, bytes] = {}
        self.remembered = remembered

    def _query(self, query: str, **tables: pa.Table) -> pa.Table | None:
        for name, table in tables.items():
            self.sql.register(name, table)
        result = self.sql.sql(query)
        found = result.to_arrow_table() if result is not None else None
        for name in tables:
            self.sql.unregister(name)
        return found

    def _merge(self, words: list[str]) -> None:
        data = [w.encode() for w in words]
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        letters = np.frombuffer(b"".join(data), np.uint8)
        merged = self._query(MERGE_WORDS, letters=pa.table({
            "word": np.repeat(np.arange(len(data), dtype=np.int32), sizes),
            "pos": np.arange(len(letters)), "token": self.byte_tokens[letters]}))
        ids = merged["token"].to_numpy().astype("<u4").tobytes()
        ends = (4 * np.searchsorted(merged["word"].to_numpy(), np.arange(1, len(data) + 1))).tolist()
        self.words.update(zip(words, (ids[a:b] for a, b in zip([0, *ends], ends))))

    def _learn(self, words: set[str]) -> None:
        """Merge words that are new, about a megabyte at a time."""
        if len(self.words) > self.remembered:
            self.words.clear()
        part, size = [], 0
        for word in words.difference(self.words):
            part.append(word)
            size += len(word)
            if size >= _BLOCK_BYTES:
                self._merge(part)
                part, size = [], 0
        if part:
            self._merge(part)

    def _split(self, text: str) -> Iterator[list[str]]:
        if len(text) <= _BLOCK_WORDS:
            yield self.pattern.findall(text)
        else:
            yield from map(list, batched((m[0] for m in self.pattern.finditer(text)), _BLOCK_WORDS))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, packed as little-endian 32-bit numbers."""
        ids: list[list[bytes]] = [[] for _ in texts]
        held: list[tuple[int, list[str]]] = []

        def release():
            self._learn({w for _, words in held for w in words})
            for i, words in held:
                ids[i].append(b"".join(map(self.words.__getitem__, words)))
            held.clear()

        count = 0
        for i, text in enumerate(texts):
            for words in self._split(text):
                held.append((i, words))
                count += len(words)
                if count >= _BLOCK_WORDS:
                    release()
                    count = 0
        release()
        return [b"".join(parts) for parts in ids]

    def decode(self, texts: list[bytes]) -> list[bytes]:
        """The bytes that each text's packed ids stand for."""
        step = 4 * _BLOCK_WORDS
        blocks = [(i, ids[at:at + step]) for i, ids in enumerate(texts) for at in range(0, len(ids), step)]
        found: list[list[bytes]] = [[] for _ in texts]
        while blocks:
            taken, size = 0, 0
            while taken < len(blocks) and size < step:
                size += len(blocks[taken][1])
                taken += 1
            part, blocks = blocks[:taken], blocks[taken:]
            tokens = np.frombuffer(b"".join(ids for _, ids in part), "<u4").astype(np.int32)
            block = np.repeat(np.arange(taken, dtype=np.int32), [len(ids) // 4 for _, ids in part])
            joined = self._query(JOIN_BYTES, tokens=pa.table({
                "text": block, "pos": np.arange(len(tokens)), "token": tokens})).to_pydict()
            for number, data in sorted(zip(joined["text"], joined["bytes"])):
                found[part[number][0]].append(data)
        return [b"".join(parts) for parts in found]


@lru_cache(maxsize=1)
def _coder(vocabulary: bytes) -> BytePairCoder:
    return BytePairCoder(vocabulary)


def read_vocabulary(path: str | None = None) -> bytes:
    """A vocabulary file; by default the multilingual one in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as file:
        return file.read()


def _coded(docs: DataFrame, vocabulary: bytes, column: str, carry: tuple[str, ...], results: tuple[str, ...],
           code) -> DataFrame:
    """``carry`` columns with the binary columns ``results`` that ``code(coder, values)`` gives."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kept = [f"_{i}" for i in range(len(carry))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for batch in in_slices(batches, "_value"):
            columns = code(coder, batch["_value"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*(batch[k] for k in kept), *(pa.array(c, pa.binary()) for c in columns)], [*kept, *results])

    types = [docs.schema[c].dataType.simpleString() for c in carry]
    schema = ", ".join([*(f"{k} {t}" for k, t in zip(kept, types)), *(f"{r} binary" for r in results)])
    out = docs.select(*(F.col(c).alias(k) for c, k in zip(carry, kept)), F.col(column).alias("_value")).mapInArrow(
        run, schema)
    return out.select(*(F.col(k).alias(c) for c, k in zip(carry, kept)), *results)


def encode_texts(docs: DataFrame, vocabulary: bytes, text_column: str = "text",
                 carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``carry`` columns with ``ids``, packed as little-endian 32-bit numbers, and ``decoded``, what they stand for.

    Null texts count as empty and have no ids.  Repeated rows stay, and other
    columns of ``docs`` may have any name.
    """
    def code(coder: BytePairCoder, texts: list[str | None]):
        ids = coder.encode([t or "" for t in texts])
        return ids, coder.decode(ids)

    return _coded(docs, vocabulary, text_column, carry, ("ids", "decoded"), code)


def decode_ids(encoded: DataFrame, vocabulary: bytes, ids_column: str = "ids",
               carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``carry`` columns with ``decoded``, the bytes that packed ids stand for; null ids stand for none."""
    return _coded(encoded, vocabulary, ids_column, carry, ("decoded",),
                  lambda coder, ids: (coder.decode([i or b"" for i in ids]),))


def byte_pair_ids(spark, root: str) -> DataFrame:
    """Number and digest of every document's ids, and the digest of the text that they decode to."""
    return encode_texts(documents(spark, root), read_vocabulary()).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
