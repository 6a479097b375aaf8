"""Near duplicates by SimHash, linked through BK-trees and grouped by connected components.

A fingerprint has 64 bits; two link when they differ in at most ``radius`` of
them.  Copies share a fingerprint, so only distinct fingerprints are compared.
Cut into ``radius + 2`` blocks, two linked fingerprints agree on at least two
blocks, so a shard for every pair of blocks and their values brings each linked
pair together while unrelated fingerprints rarely meet.  Each shard has a
BK-tree: the children of a node are keyed by their distance to it, and a search
follows only edges within the radius.  A tree is built in the task that holds
its shard; trees grow with the corpus, so none is broadcast.  A large shard is
cut into chunks, and a task for every two of them searches the tree of one with
the fingerprints of the other.  A task reports only the links that join two of
its groups, at most one per fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.shared import documents, stored, without

BITS = 64
CHUNK_SIZE = 20_000
_BLOCK_WORDS = 50_000


def fingerprint(data: bytes | None, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of a UTF-8 text as an unsigned integer; a text without words has 0.

    Words are lower-cased (A-Z) and separated by ASCII white space.  A bit is
    set if it is set in more than half of the shingles' XXH64 hashes.  Long
    texts are hashed block by block.
    """
    words = (data or b"").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    total = len(words) - width + 1
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, total, _BLOCK_WORDS):
        block = words[start:min(start + _BLOCK_WORDS, total) + width - 1]
        shingles = map(b" ".join, zip(*(block[i:] for i in range(width))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        # Sums of up to 255 rows fit a byte, which is much faster to add.
        for rows in np.array_split(bits, -(-len(bits) // 255)):
            ones += rows.sum(axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(ones * 2 > total, bitorder="little").tobytes(), "little")


class BKTree:
    """Integers under Hamming distance."""

    def __init__(self, root: int):
        self.root = (root, {})

    def add(self, value: int) -> None:
        node = self.root
        while True:
            distance = (node[0] ^ value).bit_count()
            if distance == 0:
                return
            child = node[1].get(distance)
            if child is None:
                node[1][distance] = (value, {})
                return
            node = child

    def search(self, value: int, radius: int) -> Iterator[int]:
        """Members within ``radius`` of ``value``."""
        pending = [self.root]
        while pending:
            member, children = pending.pop()
            distance = (member ^ value).bit_count()
            if distance <= radius:
                yield member
            pending.extend(child for d, child in children.items() if abs(d - distance) <= radius)


def _shard_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links that join groups within each cell; a cell's rows arrive one after another, those of its tree first."""
    cell = tree = None
    leader: dict[int, int] = {}

    def find(x: int) -> int:
        while leader[x] != x:
            leader[x] = leader[leader[x]]
            x = leader[x]
        return x

    for batch in batches:
        left, right = [], []
        for key, chunk, value in zip(zip(*(batch[c].to_pylist() for c in ("_pair", "_blocks", "_tree", "_search"))),
                                     batch["_chunk"].to_pylist(), batch["_fp"].to_pylist()):
            unsigned = value & (2 ** BITS - 1)
            if key != cell:
                cell, tree, leader = key, None, {}
            leader[unsigned] = unsigned
            *_, built, searching = key
            if tree and chunk == searching:
                for other in tree.search(unsigned, radius):
                    a, b = find(unsigned), find(other)
                    if a != b:
                        leader[a] = b
                        left.append(value)
                        right.append(other - 2 ** BITS if other >= 2 ** (BITS - 1) else other)
            if chunk == built:
                if tree:
                    tree.add(unsigned)
                else:
                    tree = BKTree(unsigned)
        yield pa.RecordBatch.from_pydict({"a": pa.array(left, pa.int64()),
                                          "b": pa.array(right, pa.int64())})


def near_links(fingerprints: DataFrame, radius: int, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct values of ``_fp`` within ``radius`` bits."""
    blocks = radius + 2
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    signed = [(x | y) - 2 ** BITS if (x | y) >= 2 ** (BITS - 1) else x | y
              for x, y in combinations(masks, 2)]
    shards = F.posexplode(F.array(*(F.col("_fp").bitwiseAND(F.lit(m)) for m in signed)))
    dealt = fingerprints.select("_fp").distinct().select("_fp", shards.alias("_pair", "_blocks"))
    large = stored(dealt.groupBy("_pair", "_blocks").agg(F.ceil(F.count("*") / chunk_size).alias("_chunks"))
                   .where("_chunks > 1"))
    # A row goes to the cells of its chunk and every other one of the shard.
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("_chunks", F.lit(1)) - 1))
    return (dealt.join(large, ["_pair", "_blocks"], "left")
            .withColumn("_chunk", F.pmod(F.xxhash64("_fp"), F.coalesce("_chunks", F.lit(1))))
            .withColumn("_other", others)
            .select("_fp", "_pair", "_blocks", "_chunk", F.least("_chunk", "_other").alias("_tree"),
                    F.greatest("_chunk", "_other").alias("_search"))
            .repartition("_pair", "_blocks", "_tree", "_search")
            .sortWithinPartitions("_pair", "_blocks", "_tree", "_search", "_chunk", "_fp")
            .mapInArrow(lambda batches: _shard_links(batches, radius), "a long, b long"))


def connected(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; the root is its component's least node.

    Alternates two steps until nothing changes: every larger neighbour of a
    node is linked to the node's least neighbour, then every smaller one is.
    All are joins and grouped minima, so neither a large component nor a node
    with very many links is ever held by one task.
    """
    def oriented(a, b):
        return F.greatest(a, b).alias("a"), F.least(a, b).alias("b")

    def state(df):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = stored(links.where("a <> b").select(*oriented("a", "b")).distinct())
    before = state(edges)
    while True:
        ends = edges.union(edges.select("b", "a"))
        least = (ends.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
                 .withColumn("m", F.least("n", "m")))
        larger = stored(edges.select(F.col("b").alias("n"), F.col("a").alias("v")).join(least, "n")
                        .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct())
        least = larger.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
        smaller = (larger.select(F.col("a").alias("n"), F.col("b").alias("v")).join(least, "n")
                   .select(F.when(F.col("v") == F.col("m"), F.col("n")).otherwise(F.col("v")).alias("a"),
                           F.col("m").alias("b")).distinct())
        edges = stored(smaller)
        after = state(edges)
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = after


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        marks = np.fromiter((fingerprint(x.as_py(), shingle_words) for x in batch["_text"]),
                            dtype=np.uint64, count=len(batch))
        yield pa.RecordBatch.from_arrays([batch["_id"], pa.array(marks.view(np.int64))], ["_id", "_fp"])


def find_near_copies(docs: DataFrame, shingle_words: int = 3, radius: int = 2,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: id, ``fingerprint`` (16 hex digits), ``component_id``.

    ``component_id`` is the least id that links reach, the row itself included;
    it is null if no row of the component has an id.  Null texts count as empty
    and link like any others.  Other columns of ``docs`` may have any name.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    marked = stored(
        docs.select(F.col(id_column).alias("_id"), F.col(text_column).cast("binary").alias("_text"))
        .mapInArrow(lambda batches: _fingerprint_batches(batches, shingle_words),
                    f"_id {id_type}, _fp long"))
    classes = stored(marked.groupBy("_fp").agg(F.min("_id").alias("_first")))
    roots = connected(near_links(classes, radius))
    classes = (classes.join(roots, classes["_fp"] == roots["node"], "left")
               .select("_fp", "_first", F.coalesce("root", "_fp").alias("_root")))
    lowest = classes.groupBy("_root").agg(F.min("_first").alias("component_id"))
    members = stored(classes.join(lowest, "_root").select("_fp", "component_id"))
    return marked.join(members, "_fp").select(
        F.col("_id").alias(id_column), F.lower(F.lpad(F.hex("_fp"), 16, "0")).alias("fingerprint"),
        "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """The rows of ``docs`` with the least ``doc_id`` of their component, and those without an id.

    Rows are told apart by id and text, so of different texts that share an id
    each is judged by itself.  Repeats of a row that stays stay too.
    """
    row = F.xxhash64("text")
    keyed = docs.select(F.struct("doc_id", row.alias("_text_hash")).alias("key"), "text")
    found = find_near_copies(keyed, shingle_words, radius, id_column="key")
    copies = found.where("key <> component_id and key.doc_id is not null")
    return without(docs, copies.select("key.*"), text_hash=row)


def near_copies(spark, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return find_near_copies(documents(spark, root))
