import random
import re
from collections import Counter

import pytest

from shoplens.llm import source_audit


def plain_audit(rows, min_docs, top):
    """The same comparison over Python lists."""
    docs, counts, groups = {}, {}, {}
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered))
        groups.setdefault(lang, set()).add(source)
        docs.setdefault(lang, Counter()).update(terms.keys())
        counts.setdefault((lang, source), Counter()).update(terms)
    result = set()
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(counter):
            total = sum(counter[t] for t in kept)
            return {t: 1 + 10 ** 9 * (counter[t] + 5) // (total + 5 * len(kept)) for t in kept}

        usual = shares(sum((counts[lang, s] for s in sources), Counter()))
        by_source = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum(abs(by_source[s][t] - by_source[o][t]) for t in kept), o.encode()) for o in sources - {s}]
            terms = [(usual[t] - by_source[s][t], t.encode()) for t in kept
                     if counts[lang, s][t] and by_source[s][t] > usual[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                result |= {(lang, s, part, item.decode(), -v, rank) for rank, (v, item) in enumerate(items, 1)}
    return result


@pytest.mark.parametrize("min_docs, top", [(1, 4), (6, 50), (1000, 5)])
def test_comparison_equals_a_plain_calculation(spark, min_docs, top):
    draw = random.Random(min_docs)
    words = ["the", "The", "end", "é", "É", "зима", "a1b", "x_y", "lone", "梦", "zz"]
    rows = [(" ".join(draw.choices(words, k=draw.randrange(12))), draw.choice(["en", "de"]), draw.choice(["s1", "s2", "s10"]))
            for _ in range(120)]
    rows += [(None, "en", "quiet"), ("", None, None), ("12 34", "fr", "only"), ("the " * 5000, "en", "s1"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, 1, "t") for r in rows], "text string, lang string, source string, n int, term string")
    got = source_audit.compare_sources(docs.repartition(4), min_docs, top).collect()
    assert {tuple(r) for r in got} == plain_audit(rows, min_docs, top)
    assert len(got) == len(set(got))


def test_no_documents(spark):
    none = spark.createDataFrame([], "text string, lang string, source string")
    assert source_audit.compare_sources(none).count() == 0


def test_shares_of_very_large_counts_are_exact(spark):
    n, total, kept = 7 * 10 ** 15, 10 ** 16 + 3, 1000
    table = spark.createDataFrame([(n, total, kept)], "n long, total long, kept_terms long")
    assert table.selectExpr(source_audit._share("n", "total")).first()[0] == 1 + 10 ** 9 * (n + 5) // (total + 5 * kept)


def test_sample_table_equals_a_plain_calculation(spark, odd):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("text", "lang", "source").collect()]
    assert {tuple(r) for r in source_audit.source_divergences(spark, odd).collect()} == plain_audit(rows, 30, 50)
