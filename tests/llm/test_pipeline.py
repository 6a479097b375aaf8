"""The whole corpus pipeline on small tables that hold every case its stages decide on."""

import pytest

import corpus_pipeline


def words(prefix, n):
    return " ".join(f"{prefix}{i}" for i in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    passage = words("exam", 13)
    good = [(i, f"A plain report about {words(f'topic{i}x', 40)}, with an end.", "en", "a", i) for i in range(60)]
    poor = [(100 + i, f"$$$ %% {i} !!! ### " * 12, "en", "b", 0) for i in range(60)]
    near = words("long", 3000)
    cases = [(200, good[1][1].upper(), "en", "a", 0), (300, near, "en", "a", 0), (301, near + " end", "en", "a", 0),
             (301, "A plain report that shares its number with a near copy.", "en", "a", 0),
             (400, f"Before {passage} after.", "en", "a", 0)]
    spark.createDataFrame(good + poor + cases, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{root}/documents.parquet")
    spark.createDataFrame([("item", passage)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    labels = [(r[0], int(r[0] < 100), 0) for r in good + poor]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_every_stage_takes_out_its_own_cases(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept[name] = stage(spark, docs, tables)
        assert kept[name].columns == docs.columns
    ids = {name: [r.doc_id for r in df.collect()] for name, df in kept.items()}
    assert not [i for i in ids["quality"] if 100 <= i < 160] and len(ids["quality"]) >= 60
    assert set(ids["exact_copies"]) == set(range(60)) - {1} | set(range(100, 160)) | {200, 300, 301, 400}
    assert ids["near_copies"].count(301) == 1 and 300 in ids["near_copies"]
    assert 400 not in ids["decontamination"] and len(ids["decontamination"]) == docs.count() - 1


def test_the_whole_run_encodes_what_all_stages_keep(spark, tables):
    rows = corpus_pipeline.run(spark, tables).collect()
    assert {r.doc_id for r in rows} >= set(range(60)) - {1} and not {r.doc_id for r in rows} & {1, 400}
    assert all(r.round_trip and len(r.ids) for r in rows)
