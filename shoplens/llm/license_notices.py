"""Fuzzy search for short license notices.

A notice may be found with a few edits.  If at most ``k`` edits hit a notice,
one of any ``k + 1`` parts of it is untouched (the pigeonhole principle), so
the parts serve as seeds: plain substring search finds them, and only around a
seed does the ``regex`` library match the whole notice with bounded errors.
Notices and texts are compared as lower-case words with one space between, so
punctuation and line breaks do not count as edits.  In the name of a license,
words of up to three letters have to be exact: one edit turns "mit" into "fit".
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.shared import documents, words_of

# Names of licenses and openings of their texts, with the label each stands for.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
NOTICES = PHRASES | {
    "academic free license": "afl",
    "artistic license": "artistic",
    "boost software license": "boost",
    "bsd license": "bsd",
    "common development and distribution license": "cddl",
    "eclipse public license": "epl",
    "european union public licence": "eupl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "gnu lesser general public license": "lgpl",
    "isc license": "isc",
    "microsoft public license": "ms-pl",
    "mozilla public license": "mpl",
    "open database license": "odbl",
    "python software foundation license": "psf",
    "sil open font license": "ofl",
    "zlib license": "zlib",
    "cc0": "cc0",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons zero": "cc0",
    "licensed under the apache license version 2 0": "apache",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "redistribution and use in source and binary forms": "bsd",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "all rights reserved": "reserved",
}
# A notice of up to so many words is a name.
_NAME_WORDS = 5


@dataclass(frozen=True)
class Place:
    """Where a notice was found: words ``[start, stop)`` of the text, and the number of edits."""

    notice: str
    start: int
    stop: int
    edits: int


@dataclass(frozen=True)
class Notice:
    text: str
    max_edits: int

    @classmethod
    def of(cls, text: str, chars_per_edit: int = 10) -> Notice:
        return cls(text, len(text) // chars_per_edit)

    @cached_property
    def seeds(self) -> list[tuple[int, bytes]]:
        """The parts, with their offsets; a notice that allows no edit is its own seed."""
        data = self.text.encode()
        cuts = [len(data) * i // (self.max_edits + 1) for i in range(self.max_edits + 2)]
        return [(a, data[a:b]) for a, b in zip(cuts, cuts[1:])]

    @cached_property
    def exact_words(self) -> list[bytes]:
        words = self.text.encode().split()
        return [w for w in words if len(w) <= 3] if len(words) <= _NAME_WORDS else []

    @cached_property
    def pattern(self) -> regex.Pattern:
        body = regex.escape(self.text.encode(), literal_spaces=True)
        return regex.compile(rb"(?b)(?<= )(?:%s){e<=%d}(?= )" % (body, self.max_edits))

    def spans(self, line: bytes) -> set[tuple[int, int, int]]:
        """Byte ranges and edits of the places in a line of words with a space on either side."""
        found = set()
        size = len(self.text.encode())
        for offset, seed in self.seeds:
            at = line.find(seed)
            while at >= 0:
                first = max(0, at - offset - self.max_edits - 1)
                match = self.pattern.search(line, first, at - offset + size + self.max_edits + 1)
                if match and all(w in match[0].split() for w in self.exact_words):
                    found.add((*match.span(), sum(match.fuzzy_counts)))
                at = line.find(seed, at + 1)
        return found


def find_places(data: bytes | None, notices: list[Notice]) -> tuple[int, list[Place]]:
    """Number of words of a UTF-8 text, and all places of notices in it, in order."""
    words = words_of(data)
    line = b" " + b" ".join(words) + b" "
    spans = sorted((start, stop, edits, notice.text)
                   for notice in notices for start, stop, edits in notice.spans(line))
    places, at, word = [], 0, -1
    for start, stop, edits, text in spans:
        word += line.count(b" ", at, start)
        at = start
        places.append(Place(text, word, word + 1 + line.count(b" ", start, stop), edits))
    return len(words), places


_PLACE = pa.struct([("notice", pa.string()), ("start", pa.int64()), ("stop", pa.int64()),
                    ("edits", pa.int64())])


def find_notices(docs: DataFrame, notices: dict[str, str] | None = None, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """One row per input row: id, ``n_words`` and ``places``.

    ``places`` lists every place of a notice as ``notice, start, stop, edits``,
    with word positions from 0.  Null and wordless texts have none.  Overlapping
    places, such as those of a notice that begins another, are all listed.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    wanted = [Notice.of(text) for text in (NOTICES if notices is None else notices)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [find_places(x.as_py(), wanted) for x in batch["_text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["_id"], pa.array([n for n, _ in rows], pa.int64()),
                 pa.array([[vars(p) for p in places] for _, places in rows], pa.list_(_PLACE))],
                ["_id", "n_words", "places"])

    return (docs.select(F.col(id_column).alias("_id"), F.col(text_column).cast("binary").alias("_text"))
            .mapInArrow(search, f"_id {id_type}, n_words long, places array<struct<notice:string, "
                                "start:long, stop:long, edits:long>>")
            .withColumnRenamed("_id", id_column))


def license_notices(spark, root: str) -> DataFrame:
    """License names in every document: the exact ones counted, and the labels of all notices.

    ``score`` is the similarity of the best place: 1 for an exact notice, 0 if there is none.
    """
    found = find_notices(documents(spark, root))
    label = F.create_map(*(F.lit(x) for pair in NOTICES.items() for x in pair))
    names = F.array(*map(F.lit, PHRASES))
    exact = F.filter("places", lambda p: (p["edits"] == 0) & F.array_contains(names, p["notice"]))
    starts = F.transform("exact", lambda p: p["start"])

    def labels(places):
        return F.array_join(F.array_sort(F.array_distinct(
            F.transform(places, lambda p: label[p["notice"]]))), ",")

    similarity = F.transform("places", lambda p: 1 - p["edits"] / F.char_length(p["notice"]))
    return found.withColumn("exact", exact).select(
        "doc_id", "n_words", F.size("exact").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels("exact").alias("base_labels"), labels("places").alias("labels"),
        F.coalesce(F.array_max(similarity), F.lit(0.0)).alias("score"), "places")
