"""Corpus operators against short, slow versions of the same rules, on made-up texts."""

import hashlib
import random
import re

import xxhash

from shoplens.llm import decontamination, pieces, shards, simhash_groups

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_benchmark_passages_equal_a_plain_search(spark, tmp_path):
    draw = random.Random(4)

    def text(n):
        return draw.choice([" ", ", ", "\n"]).join(draw.choices(["a", "B", "é", "x1"], k=n))

    items = [(i, text(draw.choice([1, 4, 7, 13, 16, 30]))) for i in range(60)] + [(60, None), (61, "?!"), (3, "a a B")]
    docs = [(i, text(draw.randrange(60)), "x") for i in range(150)]
    for i in range(150, 250):  # passages between other words
        passage = draw.choice(items[:60])[1]
        docs.append((i, f"{text(5)} other {passage} {'more ' * draw.randrange(400)}", "x"))
    docs += [(250, None, "x"), (251, "", "x"), docs[150], (252, "word " * 100_000 + items[0][1], "x")]
    spark.createDataFrame(docs, "doc_id long, text string, spans string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    windows = {}
    for item, passage in items:
        found = words(passage)
        for i in range(max(1, len(found) - 12) if found else 0):
            windows.setdefault(tuple(found[i:i + 13]), set()).add(str(item))
    want = []
    for doc, body, _ in docs:
        found, hit, names = words(body), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(found) - size + 1):
                owners = windows.get(tuple(found[i:i + size]))
                if owners:
                    hit.update(range(i, i + size))
                    names |= owners
        want.append((doc, len(found), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(),
                     bool(hit) and 20 * len(hit) >= len(found)))
    rows = decontamination.benchmark_passages(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in rows) == sorted(want)
    assert {w[5] for w in want if w[2]} == {True, False}


def test_fingerprint_equals_a_count_by_bit():
    draw = random.Random(6)
    texts = [" ".join(draw.choices(["a", "Bc", "é", "x-1"], k=n)) for n in (1, 2, 3, 4, 9, 300, 2000)]
    for text in [*texts, "a\x1cb c\x85d e\x0bf g"]:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert simhash_groups.fingerprint(text.encode()) == want


def test_pieces_of_odd_tables(spark):
    texts = ["two words", "two words", "long text, " * 100_000, None]
    docs = spark.createDataFrame([(1, t, "x") for t in texts], "doc_id long, text string, ids string")
    rows = pieces.encode_texts(docs, pieces.read_model()).collect()
    assert [r.round_trip for r in rows].count(True) == 3 and len({tuple(r.ids) for r in rows if r.ids}) == 2
    assert pieces.encode_texts(docs.limit(0), pieces.read_model()).count() == 0


def test_shards_are_written_in_slot_order(spark, tmp_path):
    rows = [(i, f"s{i % 3}", "t" * (i % 5) if i else "long " * 200_000, i, "x") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int, _rank string")
    assigned = shards.assign_shards(docs, shards=4)
    assert {r.doc_id: r["size"] for r in assigned.collect()} == {r[0]: len(r[2]) + 1 for r in rows}
    shards.write_shards(docs, assigned, f"{tmp_path}/shards")
    written = spark.read.parquet(f"{tmp_path}/shards")
    assert written.groupBy("shard").count().where("count = 50").count() == 4
    place = {r.doc_id: (r.shard, r.slot) for r in assigned.collect()}
    for file in written.inputFiles():
        slots = [place[r.doc_id] for r in spark.read.parquet(file).collect()]
        assert slots == sorted(slots)
