"""Write web pages to WARC archives as chunked records, and read them back.

A payload larger than one chunk becomes a segmented record, as the WARC format
provides: a first record and continuation records.  Payloads are cut into rows of
page, chunk number and bytes before they leave the JVM.  What follows handles one
chunk at a time: a first pass carries each SHA-1 digest from chunk to chunk, a
second writes the records, and the reader digests what it finds in the same way.
Spark's text source writes and reads the files, so archives can lie in any store
that Spark reaches.

Pages with equal payloads are stored once: the page with the largest id has the
response record, the others have revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.shared import documents, stored
from shoplens.session import work_dir

CHUNK_BYTES = 1 << 20
_VERSION = b"WARC/1.1\r\n"
_RECORD_END = "\r\n\r\n"
# What separates two records in a file.  No payload can imitate it, as the writer cuts every mark in two.
_BOUNDARY = b"\r\n\r\n" + _VERSION
_MARK = _VERSION.rstrip()
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_digest(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def parts_of(chunk: bytes) -> Iterator[bytes]:
    """A chunk in parts that do not hold the mark of a new record; one empty part if it is empty."""
    start = 0
    while (mark := chunk.find(_MARK, start)) >= 0:
        stop = mark + len(_MARK) - 1
        yield chunk[start:stop]
        start = stop
    yield chunk[start:]


def _header(fields: dict[str, object]) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return _VERSION + lines.encode() + b"\r\n"


def _record_id(page: object) -> str:
    return f"<urn:page:{'' if page is None else page}>"


def record_of(page: str | None, url: str | None, size: int, digest: str, keeper: str | None,
              number: int, total: int, part: bytes) -> bytes:
    """One record without its end: a revisit, or part ``number`` of a payload, of which ``total`` bytes are then written."""
    http = _HTTP % size
    common = {"WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": "".join((url or "").split()) or None,
              "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response"}
    if page != keeper:
        return _header({"WARC-Type": "revisit", "WARC-Record-ID": _record_id(page),
                        "WARC-Refers-To": _record_id(keeper), "WARC-Profile": _PROFILE, **common,
                        "Content-Length": len(http)}) + http
    first, last = number == 1, total == size
    body = http + part if first else part
    return _header({"WARC-Type": "response" if first else "continuation",
                    "WARC-Record-ID": _record_id(page) if first else f"<urn:page:{page}:{number}>",
                    "WARC-Segment-Origin-ID": None if first else _record_id(page),
                    "WARC-Segment-Number": None if first and last else number,
                    "WARC-Segment-Total-Length": len(http) + size if last and not first else None,
                    **(common if first else {"WARC-Date": common["WARC-Date"]}),
                    "Content-Length": len(body)}) + body


def _chunked(rows: DataFrame, size: Column, chunk_bytes: int) -> DataFrame:
    """Replace ``_payload`` by rows of ``_chunk``, counted from 0, and ``_data``, for its first ``size`` bytes."""
    last = F.greatest(F.ceil(size / chunk_bytes) - 1, F.lit(0)).cast("int")
    others = [c for c in rows.columns if c != "_payload"]
    return rows.select("*", F.explode(F.sequence(F.lit(0), last)).alias("_chunk")).select(
        *others, "_chunk", F.when(size > 0, F.substring("_payload", F.col("_chunk") * chunk_bytes + 1, F.lit(chunk_bytes)))
        .otherwise(F.lit(b"")).alias("_data"))


def _digests(rows: DataFrame, chunk_bytes: int) -> DataFrame:
    """The key columns of every row and ``_digest``, carried over the chunks of its payload."""
    keys = ["_id", "_hash", "_size"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running = hashlib.sha1()
        for batch in batches:
            ends, found = [], []
            for i, (size, chunk, data) in enumerate(zip(*(batch[c] for c in ("_size", "_chunk", "_data")))):
                if chunk.as_py() == 0:
                    running = hashlib.sha1()
                running.update(data.as_buffer())
                if (chunk.as_py() + 1) * chunk_bytes >= size.as_py():
                    ends.append(i)
                    found.append(base32_digest(running.digest()))
            ended = batch.select(keys).take(pa.array(ends, pa.int64()))
            yield pa.RecordBatch.from_arrays([*ended.columns, pa.array(found, pa.string())], [*keys, "_digest"])

    id_type = rows.schema["_id"].dataType.simpleString()
    return _chunked(rows.select(*keys, "_payload"), F.col("_size"), chunk_bytes).mapInArrow(
        digest, f"_id {id_type}, _hash long, _size long, _digest string")


def write_archives(pages: DataFrame, path: str, chunk_bytes: int = CHUNK_BYTES, id_column: str = "page_id",
                   url_column: str = "url", payload_column: str = "html") -> None:
    """Write gzipped archives of all pages to a new folder; a null payload is empty.

    Rows that repeat the largest id of their group all get response records.
    """
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_column).alias("_id"), F.xxhash64(payload).alias("_hash"),
                        F.octet_length(payload).cast("long").alias("_size"),
                        F.col(url_column).alias("_url"), payload.alias("_payload"))
    # Repeated rows have one digest.
    digests = stored(_digests(rows, chunk_bytes).distinct())
    keepers = digests.groupBy("_digest").agg(F.max("_id").cast("string").alias("_keeper"))
    known = stored(digests.join(keepers, "_digest")).select(
        F.col("_id").alias("_of"), F.col("_hash").alias("_of_hash"), F.col("_size").alias("_of_size"), "_digest", "_keeper")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_bytes, number, total = [], 0, 0, 0
        for batch in batches:
            for *record, chunk, data in zip(*(batch[c] for c in (
                    "_page", "_url", "_size", "_digest", "_keeper", "_chunk", "_data"))):
                record = [value.as_py() for value in record]
                if chunk.as_py() == 0:
                    number = total = 0
                for part in parts_of(data.as_py()):
                    number += 1
                    total += len(part)
                    held.append(record_of(*record, number, total, part))
                    held_bytes += len(held[-1])
                if held_bytes >= chunk_bytes:
                    yield pa.RecordBatch.from_pydict({"value": pa.array(held, pa.binary())})
                    held, held_bytes = [], 0
        yield pa.RecordBatch.from_pydict({"value": pa.array(held, pa.binary())})

    matched = rows.join(known, rows["_id"].eqNullSafe(F.col("_of")) & (F.col("_hash") == F.col("_of_hash"))
                        & (F.col("_size") == F.col("_of_size"))).select(
        F.col("_id").cast("string").alias("_page"), "_url", "_size", "_digest", "_keeper", "_payload")
    # A revisit needs no payload.
    written = F.when(F.col("_page").eqNullSafe(F.col("_keeper")), F.col("_size")).otherwise(0)
    (_chunked(matched, written, chunk_bytes).mapInArrow(write, "value binary")
     .select(F.col("value").cast("string").alias("value"))
     .write.option("lineSep", _RECORD_END).option("compression", "gzip").text(path))


def _field(header: bytes, name: bytes) -> str | None:
    at = header.find(b"\r\n" + name + b": ")
    if at < 0:
        return None
    start = at + len(name) + 4
    return header[start:header.find(b"\r\n", start)].decode()


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per page: its record id, type, payload length and digest, and the record it refers to.

    The digest of a response is computed from the stored chunks, that of a
    revisit is the one in its header.
    """
    boundary = _BOUNDARY.decode()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_record = None
        names = ["record", "record_type", "payload_bytes", "payload_digest", "refers_to"]

        def closed(record) -> tuple:
            name, kind, size, digest, target = record
            return name, kind, size, digest if isinstance(digest, str) else base32_digest(digest.digest()), target

        for batch in batches:
            rows = []
            for item in batch["value"]:
                data = item.as_py()
                cut = data.find(b"\r\n\r\n")
                header, body = b"\r\n" + data[:cut + 2].removeprefix(_VERSION), memoryview(data)[cut + 4:]
                # The last record of a file keeps its end.
                body = body[:int(_field(header, b"Content-Length"))]
                kind = _field(header, b"WARC-Type")
                if kind != "continuation":
                    if open_record:
                        rows.append(closed(open_record))
                    start = bytes(body[:512]).find(b"\r\n\r\n") + 4
                    http = b"\r\n" + bytes(body[:start])
                    digest = hashlib.sha1() if kind == "response" else _field(
                        header, b"WARC-Payload-Digest").removeprefix("sha1:")
                    size = 0 if kind == "response" else int(_field(http, b"Content-Length"))
                    open_record = [_field(header, b"WARC-Record-ID"), kind, size, digest,
                                   _field(header, b"WARC-Refers-To")]
                    body = body[start:]
                if open_record[1] == "response":
                    open_record[2] += len(body)
                    open_record[3].update(body)
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)
        if open_record:
            yield pa.RecordBatch.from_pylist([dict(zip(names, closed(open_record)))], schema)

    schema = pa.schema([("record", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("refers_to", pa.string())])
    return (spark.read.option("lineSep", boundary).text(path).select(F.col("value").cast("binary"))
            .mapInArrow(read, "record string, record_type string, payload_bytes long, payload_digest string, "
                              "refers_to string"))


def archived_pages(spark, root: str) -> DataFrame:
    """Write all pages to archives, read them back, and report every page's record."""
    path = work_dir(spark, "llm", fresh=True) + "/archives"
    write_archives(documents(spark, root, "pages"), path)

    def page(record):
        return F.regexp_extract(record, "^<urn:page:(.*)>$", 1).try_cast("long")

    return read_archives(spark, path).select(
        page(F.col("record")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page(F.col("refers_to")).alias("refers_to"))
