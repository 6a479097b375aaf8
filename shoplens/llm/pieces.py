"""Encode texts with a SentencePiece vocabulary by streaming Viterbi, and decode them exactly.

The ids of a text are the segmentation into pieces with the highest total
score.  The search moves over the text and keeps only what is still undecided:
a piece has a maximum length, so only that many positions ahead can be reached,
and as soon as the best paths to all of them share a boundary, the ids up to it
are final and leave the window.

In vocabularies whose pieces hold spaces only at their start, the paths always
meet between words.  A long text is then cut between words into parts of
bounded size, which are encoded and decoded one after the other, so only the
text itself and its ids grow with its length.  Short words are searched many at
once, and their ids are remembered; longer ones pass through the window.  Characters outside the vocabulary
become UTF-8 byte pieces, which makes decoding exact.

Models of the merge type store ranks instead of log-probabilities.  A rank is
turned into one by Zipf's law.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.shared import documents

MODEL_FILE = "piece_bpe_32k.model"
_SPACE = "▁"
_UNKNOWN_PENALTY = 10.0
_LONG_WORD = 48
_CHUNK_CHARS = 2_000_000
# The first of the spaces between two words, unless nothing follows.
_BREAK = re.compile(r"(?<! ) (?=.)", re.DOTALL)


class PieceCoder:
    """Encoder and decoder for one model file, given as bytes."""

    def __init__(self, model: bytes, remembered: int = 800_000):
        import sentencepiece
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.text_of: list[bytes] = []
        self.byte_ids = [source.unk_id()] * 256
        scores: dict[str, tuple[int, float]] = {}
        for i in range(source.get_piece_size()):
            piece = source.id_to_piece(i)
            if source.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_ids[value] = i
                self.text_of.append(bytes([value]))
            elif source.is_control(i) or source.is_unknown(i) or source.is_unused(i):
                self.text_of.append(b"")
            else:
                piece = piece.replace(_SPACE, " ")
                self.text_of.append(piece.encode())
                scores[piece] = (i, source.get_score(i))
        if all(score.is_integer() for _, score in scores.values()):
            share = math.log(math.log(len(scores)))
            scores = {p: (i, -math.log(2 - score) - share) for p, (i, score) in scores.items()}
        # Byte pieces of ASCII characters; others take several.
        self.single_ids = np.array([*self.byte_ids[:128], -1], np.int32)
        self.unknown_score = min(score for _, score in scores.values()) - _UNKNOWN_PENALTY
        self.longest = max(map(len, scores))
        self.words_part = not any(" " in p.lstrip(" ") for p in scores)
        # Every beginning of a piece, with the id and score of those that are pieces.
        self.beginnings: dict[str, tuple[int, float] | None] = {
            p[:end]: None for p in scores for end in range(1, len(p))} | scores
        self.table = _HashedStrings(self.beginnings)
        # Packed ids of words, which leave out the space before them.
        self.words: dict[str, bytes] = {}
        self.remembered = remembered

    def stream(self, text: str) -> Iterator[list[int]]:
        """Ids of ``text`` in runs, each as soon as no later character can change it."""
        done, size, longest = 0, len(text), self.longest
        # For every open position from ``done`` on: the best path's score, its
        # last piece, and where that piece starts.
        scores: list[float | None] = [0.0]
        pieces, starts = [0], [0]
        for start in range(size):
            missing = start - done + longest + 1 - len(scores)
            scores += [None] * missing
            pieces += [0] * missing
            starts += [0] * missing
            score = scores[start - done]
            if score is None:
                continue
            for end in range(start + 1, min(start + longest, size) + 1):
                found = self.beginnings.get(text[start:end], ())
                piece, gain = found or (-1, self.unknown_score)
                if found or end == start + 1:
                    at, total = end - done, score + gain
                    if scores[at] is None or total > scores[at]:
                        scores[at], pieces[at], starts[at] = total, piece, start
                if found == ():
                    break
            if start - done >= 2 * longest:
                meet = self._meeting_point(scores, starts, done, start)
                if meet > done:
                    yield self._path(text, pieces, starts, done, meet)
                    scores, pieces, starts = (x[meet - done:] for x in (scores, pieces, starts))
                    done = meet
        if done < size:
            yield self._path(text, pieces, starts, done, size)

    @staticmethod
    def _meeting_point(scores: list, starts: list, done: int, start: int) -> int:
        """The last boundary that the best paths to all positions after ``start`` share."""
        ends = {p for p in range(start + 1, done + len(scores)) if scores[p - done] is not None}
        while len(ends) > 1:
            last = max(ends)
            ends.remove(last)
            ends.add(starts[last - done])
        return ends.pop()

    def _path(self, text: str, pieces: list, starts: list, done: int, end: int) -> list[int]:
        ids: list[int] = []
        while end > done:
            piece, before = pieces[end - done], starts[end - done]
            if piece < 0:
                ids.extend(self.byte_ids[b] for b in reversed(text[before:end].encode()))
            else:
                ids.append(piece)
            end = before
        return ids[::-1]

    def packed(self, text: str) -> bytes:
        return b"".join(array("i", run).tobytes() for run in self.stream(text))

    def _learn(self, words: list[str]) -> None:
        """Add the ids of short words, all searched in step, to the remembered ones."""
        by_length: dict[int, list[str]] = {}
        for word in words:
            by_length.setdefault(len(word), []).append(word)
        for length, group in by_length.items():
            size, n = length + 1, len(group)
            chars = np.empty((n, size), np.uint64)
            chars[:, 0] = ord(" ")
            chars[:, 1:] = np.frombuffer("".join(group).encode("utf-32-le"), np.uint32).reshape(n, length)
            scores = np.full((size + 1, n), -np.inf)
            scores[0] = 0.0
            pieces = np.zeros((size + 1, n), np.int32)
            starts = np.zeros((size + 1, n), np.int32)
            for start in range(size):
                rows, hashes = np.arange(n), np.zeros(n, np.uint64)
                for end in range(start + 1, min(start + self.longest, size) + 1):
                    hashes = self.table.extended(hashes, chars[rows, end - 1])
                    known, piece, gain = self.table.look_up(hashes)
                    if end == start + 1:
                        single = self.single_ids[np.minimum(chars[rows, start], 128).astype(np.intp)]
                        piece = np.where(piece >= 0, piece, single)
                        gain = np.maximum(gain, self.unknown_score)
                    total = scores[start, rows] + gain
                    better = total > scores[end, rows]
                    at = rows[better]
                    scores[end, at], pieces[end, at], starts[end, at] = total[better], piece[better], start
                    rows, hashes = rows[known], hashes[known]
                    if not len(rows):
                        break
            ids = np.zeros((n, size), np.int32)
            counts, open_rows = np.zeros(n, np.int64), np.arange(n)
            position = np.full(n, size)
            while len(open_rows):
                counts[open_rows] += 1
                ids[open_rows, size - counts[open_rows]] = pieces[position, open_rows]
                position = starts[position, open_rows]
                open_rows, position = open_rows[position > 0], position[position > 0]
            flat, unknown = ids.tobytes(), (ids < 0).any(axis=1)
            for i, (word, count) in enumerate(zip(group, counts.tolist())):
                stop = 4 * size * (i + 1)
                self.words[word] = self.packed(" " + word) if unknown[i] else flat[stop - 4 * count:stop]

    def parts(self, text: str, size: int) -> Iterator[str]:
        """``text`` cut at the first break between words after every ``size`` characters.

        The ids of the parts, one after the other, are those of the text; the space at a cut belongs to no part.
        """
        start = 0
        while self.words_part and len(text) - start > size and (cut := _BREAK.search(text, start + size)):
            yield text[start:cut.start()]
            start = cut.end()
        yield text[start:]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; an empty text has none."""
        if not self.words_part:
            return [np.frombuffer(self.packed(" " + t) if t else b"", np.int32) for t in texts]
        # Of several spaces, all but the first belong to the next word.
        split = [t.split(" ") if "  " not in t and t[:1] != " " and t[-1:] != " "
                 else [w[1:] for w in re.findall(r" +[^ ]*", " " + t)] for t in texts]
        if len(self.words) > self.remembered:
            self.words.clear()
        new = {w for words in split for w in words if w not in self.words}
        self._learn([w for w in new if len(w) <= _LONG_WORD])
        rare = {w: self.packed(" " + w) for w in new if len(w) > _LONG_WORD}
        known = self.words if not rare else _Either(self.words, rare)
        return [np.frombuffer(b"".join(map(known.__getitem__, words)) if text else b"", np.int32)
                for text, words in zip(texts, split)]

    def decode(self, ids) -> str:
        """The text of a sequence of ids."""
        text = b"".join(map(self.text_of.__getitem__, ids))
        return (text[1:] if text[:1] == b" " else text).decode("utf-8", "replace")


class _Either:
    def __init__(self, first: dict, second: dict):
        self.first, self.second = first, second

    def __getitem__(self, key):
        return self.first[key] if key in self.first else self.second[key]


class _HashedStrings:
    """Piece beginnings by a hash of their characters, for look-ups of whole arrays."""

    FACTOR = np.uint64(0x9E3779B97F4A7C15)
    BITS = 18
    MASK = np.uint64((1 << BITS) - 1)

    def __init__(self, beginnings: dict[str, tuple[int, float] | None]):
        by_length: dict[int, list[str]] = {}
        for text in beginnings:
            by_length.setdefault(len(text), []).append(text)
        left = {}
        for length, texts in by_length.items():
            chars = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).reshape(-1, length)
            hashes = np.zeros(len(texts), np.uint64)
            for column in chars.T:
                hashes = self.extended(hashes, column.astype(np.uint64))
            left.update((h, beginnings[t] or (-1, -np.inf)) for h, t in zip(hashes.tolist(), texts))
        # What collides in one table goes to the next, which uses other bits.
        self.tables = []
        while left:
            shift, again = np.uint64(64 - self.BITS * (len(self.tables) + 1)), {}
            keys = np.zeros(1 << self.BITS, np.uint64)
            ids, scores = np.full(len(keys), -1, np.int32), np.full(len(keys), -np.inf)
            for value, found in left.items():
                slot = (value >> int(shift)) & int(self.MASK)
                if keys[slot]:
                    again[value] = found
                else:
                    keys[slot], ids[slot], scores[slot] = value, *found
            self.tables.append((shift, keys, ids, scores))
            left = again

    @classmethod
    def extended(cls, hashes: np.ndarray, chars: np.ndarray) -> np.ndarray:
        return ((hashes ^ (hashes >> np.uint64(29))) + chars + np.uint64(1)) * cls.FACTOR

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each hash is a beginning, and the id (else -1) and score of its piece."""
        shift, keys, ids, scores = self.tables[0]
        slots = hashes >> shift & self.MASK
        known, piece, gain = keys[slots] == hashes, ids[slots], scores[slots]
        piece, gain = np.where(known, piece, -1), np.where(known, gain, -np.inf)
        for shift, keys, ids, scores in self.tables[1:]:
            rest = np.flatnonzero(~known)
            slots = hashes[rest] >> shift & self.MASK
            hit = keys[slots] == hashes[rest]
            rest, slots = rest[hit], slots[hit]
            known[rest], piece[rest], gain[rest] = True, ids[slots], scores[slots]
        return known, piece, gain


@lru_cache(maxsize=2)
def _coder(model: bytes) -> PieceCoder:
    return PieceCoder(model)


def read_model(path: str | None = None) -> bytes:
    """A model file; by default the one in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def _chunks(coder: PieceCoder, texts: pa.Array, size: int) -> Iterator[list[tuple[int, str | None]]]:
    """Rows and parts of their texts, in lists of about ``size`` characters at most."""
    chunk, chars = [], 0
    for row, item in enumerate(texts):
        text = item.as_py()
        for part in [None] if text is None else coder.parts(text, size):
            chunk.append((row, part))
            chars += len(part or "")
            if chars > size:
                yield chunk
                chunk, chars = [], 0
    if chunk:
        yield chunk


def encode_texts(docs: DataFrame, model: bytes, text_column: str = "text",
                 carry: tuple[str, ...] = ("doc_id",), chunk_chars: int = _CHUNK_CHARS) -> DataFrame:
    """``carry`` columns with ``ids`` and ``round_trip``, whether decoding gives the text again.

    A null text has null for both; an empty one has no ids.  About ``chunk_chars``
    characters are encoded at a time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = {c: docs.schema[c].dataType.simpleString() for c in carry}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for batch in batches:
            offsets, values, same, at = [], [], [], 0
            for parts in _chunks(coder, batch["_text"], chunk_chars):
                found = iter(coder.encode([part for _, part in parts if part is not None]))
                for row, part in parts:
                    if row == len(offsets):
                        offsets.append(None if part is None else at)
                        same.append(None if part is None else True)
                    if part is not None:
                        ids = next(found)
                        values.append(ids)
                        at += len(ids)
                        same[row] = same[row] and coder.decode(ids.tolist()) == part
            flat = np.concatenate(values) if values else np.empty(0, np.int32)
            lists = pa.ListArray.from_arrays(pa.array([*offsets, at], pa.int32()), pa.array(flat))
            yield pa.RecordBatch.from_arrays([*(batch[f"_{i}"] for i in range(len(carry))), lists,
                                              pa.array(same, pa.bool_())],
                                             [*(f"_{i}" for i in range(len(carry))), "ids", "round_trip"])

    columns = [F.col(c).alias(f"_{i}") for i, c in enumerate(carry)]
    schema = ", ".join([*(f"_{i} {t}" for i, t in enumerate(fields.values())),
                        "ids array<int>", "round_trip boolean"])
    out = docs.select(*columns, F.col(text_column).alias("_text")).mapInArrow(encode, schema)
    return out.select(*(F.col(f"_{i}").alias(c) for i, c in enumerate(carry)), "ids", "round_trip")


def piece_ids(spark, root: str) -> DataFrame:
    """Piece ids of every document, their number, and whether they decode to the document."""
    return encode_texts(documents(spark, root), read_model()).select(
        "doc_id", F.size("ids").cast("long").alias("n_ids"), "ids", "round_trip")
