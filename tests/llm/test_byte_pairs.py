import base64
import hashlib
import random

import numpy as np
import pytest
import tiktoken

from shoplens.llm import byte_pairs


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pairs.read_vocabulary()


@pytest.fixture(scope="module")
def known(vocabulary):
    """An independent encoder for the same vocabulary."""
    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("same", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def coder(vocabulary):
    return byte_pairs.BytePairCoder(vocabulary)


def ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


ODD = ["", " ", "  two  spaces ", "it's we'll I'D", "tab\tand\r\n\n line \n", "梦里花落知多少" * 30, "a" * 7001, "=" * 500 + "-" * 501,
       "🎉é́   \x85\x1c\x1d|﻿", "ab" * 3000, " " * 4000 + "x", "x1234567890½²Ⅷ", "<|endoftext|>"]


def test_ids_are_those_of_an_independent_encoder(coder, known):
    draw = random.Random(4)
    texts = ODD + ["".join(draw.choice("the randing.é 梦ß\n'sx7") for _ in range(draw.randrange(200))) for _ in range(300)]
    packed = coder.encode(texts)
    assert [ids(p) for p in packed] == [known.encode_ordinary(t) for t in texts]
    assert coder.decode(packed) == [t.encode() for t in texts]


def test_every_character_is_split_alike(coder, known):
    texts = [f"a{chr(c)}{chr(c)} {chr(c)}1" for c in range(0x3100) if not 0xD800 <= c < 0xE000]
    assert [ids(p) for p in coder.encode(texts)] == [known.encode_ordinary(t) for t in texts]


def test_every_token_encodes_to_itself(coder, vocabulary):
    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, vocabulary.splitlines())}
    texts = {t.decode(): r for t, r in ranks.items() if t.decode("utf-8", "ignore").encode() == t}
    coder._learn(set(texts))
    assert all(ids(coder.words[t]) == [r] for t, r in texts.items())


def test_blocks_and_forgotten_words_change_nothing(vocabulary, monkeypatch):
    texts = ["one two three " * 50, "", "four five " * 9]
    whole = byte_pairs.BytePairCoder(vocabulary).encode(texts)
    monkeypatch.setattr(byte_pairs, "_BLOCK_WORDS", 7)
    monkeypatch.setattr(byte_pairs, "_BLOCK_BYTES", 5)
    small = byte_pairs.BytePairCoder(vocabulary, remembered=2)
    assert small.encode(texts) == whole
    assert small.decode(whole) == [t.encode() for t in texts]


def test_tables_with_nulls_repeats_and_clashing_names(spark, vocabulary, known):
    rows = [(1, None, "x"), (2, "", "y"), (3, "some words", "z"), (3, "some words", "z"), (None, "ü", None)]
    docs = spark.createDataFrame(rows, "_0 long, text string, ids string").repartition(2)
    found = byte_pairs.encode_texts(docs, vocabulary, carry=("_0",))
    got = sorted(((r["_0"] or 0, ids(r.ids), bytes(r.decoded)) for r in found.collect()))
    assert got == sorted((i or 0, known.encode_ordinary(t or ""), (t or "").encode()) for i, t, _ in rows)
    again = byte_pairs.decode_ids(found, vocabulary, carry=("_0",)).collect()
    assert sorted(bytes(r.decoded) for r in again) == sorted(d for *_, d in got)
    assert byte_pairs.encode_texts(docs.limit(0), vocabulary, carry=("_0",)).count() == 0


def test_digests_of_the_sample_table(spark, odd, known):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}
    rows = byte_pairs.byte_pair_ids(spark, odd).collect()
    assert len(rows) == spark.read.parquet(f"{odd}/documents.parquet").count()
    for r in rows[:200]:
        want = known.encode_ordinary(texts[r.doc_id])
        assert r.n_tokens == len(want)
        assert r.ids_sha256 == hashlib.sha256(np.array(want, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
