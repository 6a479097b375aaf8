import hashlib
import random

import pytest

from shoplens.llm import decontamination, exact_copies, simhash_groups

TEXTS = [(1, "One text"), (2, "one TEXT"), (3, "É"), (4, "é"), (5, None), (6, ""), (7, "long " * 30_000),
         (8, "LONG " * 30_000), (9, "alone"), (None, "alone"), (None, "nameless"), (None, "nameless")]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, t, "x", 0) for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, keep_id string, count int").repartition(3)


def test_equal_texts_differ_only_in_ascii_case(texts):
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_copies.find_copies(texts).collect() if r.doc_id}
    assert got == {1: (2, 2, False), 2: (2, 2, True), 3: (3, 1, True), 4: (4, 1, True), 5: (6, 2, False),
                   6: (6, 2, True), 7: (8, 2, False), 8: (8, 2, True), 9: (9, 2, True)}


def test_one_row_of_each_text_stays_even_if_rows_tie(texts):
    left = exact_copies.drop_copies(texts.union(texts))
    assert left.columns == texts.columns
    assert sorted((r.doc_id or 0) for r in left.select("doc_id").collect()) == [0, 2, 3, 4, 6, 8, 9]


def test_empty_tables(texts):
    none = texts.limit(0)
    assert exact_copies.drop_copies(none).count() == 0
    assert simhash_groups.find_near_copies(none).count() == 0
    assert decontamination.find_passages(none, texts.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_fingerprint_does_not_depend_on_case_or_white_space():
    assert simhash_groups.fingerprint(None) == simhash_groups.fingerprint(b" \n") == 0
    assert simhash_groups.fingerprint(b"A b\tC  d") == simhash_groups.fingerprint(b"a b c d")
    assert simhash_groups.fingerprint(b"one two") == simhash_groups.fingerprint(b"one two", shingle_words=2)


def test_tree_search_equals_a_scan():
    draw = random.Random(3)
    values = [draw.getrandbits(12) for _ in range(300)]
    tree = simhash_groups.BKTree(values[0])
    for value in values[1:]:
        tree.add(value)
    for value in range(0, 4096, 97):
        assert sorted(tree.search(value, 2)) == sorted(v for v in set(values) if (v ^ value).bit_count() <= 2)


@pytest.mark.parametrize("chunk_size", [3, 20_000])
def test_links_connect_all_fingerprints_within_the_radius(spark, chunk_size):
    draw = random.Random(5)
    centres = [draw.getrandbits(64) for _ in range(40)]
    values = {0, 2 ** 64 - 1, *centres}
    for centre in centres:
        value = centre
        for _ in range(12):  # a chain, whose ends are far apart
            value ^= 1 << draw.randrange(64) | 1 << draw.randrange(64)
            values.add(value)
    groups = {v: v for v in values}

    def find(x):
        while groups[x] != x:
            x = groups[x]
        return x

    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= 2:
                groups[find(a)] = find(b)
    signed = {v: v - 2 ** 64 if v >= 2 ** 63 else v for v in values}
    table = spark.createDataFrame([(v,) for v in signed.values()], "_fp long")
    roots = {r.node: r.root for r in simhash_groups.connected(simhash_groups.near_links(table, 2, chunk_size)).collect()}
    for v in values:
        least = min(signed[w] for w in values if find(w) == find(v))
        assert roots.get(signed[v], signed[v]) == least


def test_near_copies_keep_the_least_id(spark, texts):
    found = {r.doc_id: r.component_id for r in simhash_groups.find_near_copies(texts).collect()}
    assert found[2] == 1 and found[8] == 7 and found[6] == 5
    assert {r.doc_id for r in simhash_groups.drop_near_copies(texts).collect()} >= {1, 5, 7, None}


def test_unrelated_texts_under_the_id_of_a_near_copy_stay(spark):
    long = " ".join(f"word{i}" for i in range(3000))
    rows = [(1, long), (2, long + " end"), (2, "quite another text"), (3, long), (3, "a third text"), (None, long)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert (simhash_groups.fingerprint(long.encode()) ^ simhash_groups.fingerprint(rows[1][1].encode())).bit_count() <= 2
    left = {(r.doc_id, r.text[-12:]) for r in simhash_groups.drop_near_copies(docs).collect()}
    assert left == {(2, "another text"), (3, "a third text"), (None, long[-12:])}
    left = simhash_groups.drop_near_copies(docs.where("doc_id is not null")).collect()
    assert {(r.doc_id, r.text[-12:]) for r in left} == {(1, long[-12:]), (2, "another text"), (3, "a third text")}


ITEM = " ".join(f"w{i}" for i in range(20))
ITEMS = [(1, ITEM), (2, "Short, item!"), (3, None), (4, "..."), (None, "secret words"), (10, "short item")]


def test_passages_are_found_whole_and_across_blocks(spark):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    docs = spark.createDataFrame([
        (1, "a b " + ITEM.upper().replace(" ", "; ") + " c"), (2, " ".join(ITEM.split()[:12])),
        (3, "a SHORT item " * 3), (4, None), (5, "secret\nwords"), (6, " ".join(ITEM.split()[3:16]))],
        "doc_id long, text string")
    want = {1: ([(2, 22)], ["1"]), 2: ([], []), 3: ([(1, 3), (4, 6), (7, 9)], ["10", "2"]), 4: ([], []),
            5: ([(0, 2)], []), 6: ([(0, 13)], ["1"])}
    for size in (1 << 20, 40):
        found = decontamination.find_passages(docs, items, block_bytes=size).collect()
        assert {r.doc_id: ([tuple(s) for s in r.spans], r["items"]) for r in found} == want
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()} == {2, 4}


def test_exact_copies_of_the_sample_tables(spark, odd):
    rows = exact_copies.exact_copies(spark, odd).collect()
    texts = {}
    for doc_id, text in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect():
        plain = "".join(c.lower() if c.isascii() else c for c in text or "")
        texts.setdefault(hashlib.sha256(plain.encode()).hexdigest(), []).append(doc_id)
    assert all((r.keep_id, r.group_size) == (max(texts[r.text_sha256]), len(texts[r.text_sha256])) for r in rows)
    assert sum(map(len, texts.values())) == len(rows)
