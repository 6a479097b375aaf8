"""Table and sequence operators against plain-Python versions on small made-up rows."""

import random
from collections import Counter

from pyspark.sql import functions as F

from shoplens.functions.columns import kv_get, kv_set, strict_true
from shoplens.operators import relational as RL
from shoplens.operators import sequences as SQ


def test_optional_filters(spark):
    df = spark.createDataFrame([(1, "a"), (5, "b"), (None, "c"), (9, None)], "x int, s string")
    assert df.where(RL.optional_between("x", 1, 5)).count() == 2
    assert df.where(RL.optional_between("x", None, 5)).count() == 4
    assert df.where(RL.optional_any_in("s", ["a", "c"])).count() == 2
    assert df.where(RL.optional_any_in("s", None)).count() == 4
    assert df.where(RL.optional_equal("s", "b")).count() == 1


def test_flat_map_values(spark):
    df = spark.createDataFrame([("a", 3), ("b", 0), ("c", -2), ("d", 1)], "k string, v int")
    got = sorted(tuple(r) for r in RL.flat_map_values(df, "k", "v").collect())
    assert got == [("a", 1), ("a", 2), ("a", 3), ("d", 1)]


def test_set_subtract_keeps_duplicates(spark):
    a = spark.createDataFrame([(1,), (1,), (3,), (3,), (None,)], "x int")
    b = spark.createDataFrame([(3,), (None,)], "x int")
    assert sorted(r[0] for r in RL.set_subtract(a, b).collect()) == [1, 1]
    assert sorted((r[0] for r in RL.set_subtract(a, a.where("x = 1")).collect()), key=str) == [3, 3, None]


def test_fold_and_mean_by_key(spark):
    df = spark.createDataFrame([(x,) for x in [5, 1, 7, 8, 3, 4]], "x int").repartition(2)
    assert RL.fold(df, "x", 1).first()[0] == 29
    scores = spark.createDataFrame([("c1", 89), ("c1", 69), ("c2", 76), ("c2", 90)],
                                   "k string, v int")
    got = {r["k"]: (r["total"], r["mean_truncated"]) for r in RL.mean_by_key(scores, ["k"], "v")
           .collect()}
    assert got == {"c1": (158, 79), "c2": (166, 83)}


def test_salted_sum_matches_plain_sum(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["hot"] * 8 + ["a", "b"]), rng.randint(1, 9)) for _ in range(500)]
    df = spark.createDataFrame(rows, "k string, v long")
    want = Counter()
    for k, v in rows:
        want[k] += v
    assert {r["k"]: r["v"] for r in RL.salted_sum(df, "k", "v").collect()} == dict(want)


def test_validate_rows(spark):
    df = spark.createDataFrame([("ab", 3), ("", -1), (None, 5)], "name string, age int")
    rules = [("name required", F.length("name") > 0), ("age positive", F.col("age") > 0)]
    got = [r["errors"] for r in RL.validate_rows(df, rules).orderBy("age").collect()]
    assert got == [["name required", "age positive"], [], ["name required"]]
    first = [r["error"] for r in RL.validate_rows(df, rules, first_only=True).orderBy("age").collect()]
    assert first == ["name required", None, "name required"]


def test_clean_lines(spark):
    df = spark.createDataFrame([("a  b",), ("   ",), ("# note",), ("  #x",), ("c\td",)], "line string")
    assert [r[0] for r in RL.clean_lines(df, squeeze=True).collect()] == ["a b", "c d"]


def test_upserts(spark):
    t = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long")
    u = spark.createDataFrame([("b", 5), ("c", 7)], "k string, v long")
    assert sorted(tuple(r) for r in RL.upsert_replace(t, u, ["k"]).collect()) == \
        [("a", 1), ("b", 5), ("c", 7)]
    assert sorted(tuple(r) for r in RL.upsert_add(t, u, ["k"], "v").collect()) == \
        [("a", 1), ("b", 7), ("c", 7)]


def _seq(spark, values):
    return spark.createDataFrame([("g", i, v) for i, v in enumerate(values)], "g string, i int, v int")


def test_sequence_windows(spark):
    vals = [3, 1, 4, 1, 5, 9, 2]
    df = _seq(spark, vals)
    ss = SQ.suffix_sum(df, ["g"], ["i"], "v").orderBy("i").collect()
    assert [r["suffix_sum"] for r in ss] == [sum(vals[k:]) for k in range(len(vals))]
    tw = SQ.take_while(df, ["g"], ["i"], F.col("v") < 5).orderBy("i").collect()
    assert [r["v"] for r in tw] == [3, 1, 4, 1]
    tt = SQ.take_while(df, ["g"], ["i"], F.col("v") < 5, through=True).orderBy("i").collect()
    assert [r["v"] for r in tt] == [3, 1, 4, 1, 5]
    dw = SQ.drop_while(df, ["g"], ["i"], F.col("v") < 5).orderBy("i").collect()
    assert [r["v"] for r in dw] == [5, 9, 2]
    prev = SQ.previous_row(df, ["g"], ["i"], "v").orderBy("i").collect()
    assert [r["previous"] for r in prev] == [None] + vals[:-1]
    assert SQ.is_ordered(df, ["g"], ["i"], "v").first()["is_ordered"] is False
    assert SQ.is_ordered(_seq(spark, [1, 1, 2]), ["g"], ["i"], "v").first()["is_ordered"] is True


def test_packed_fields(spark):
    df = spark.createDataFrame([("a=1|b=2|a=3",), ("k=|k=a=b|k=7",), ("x=1",)], "p string")
    assert [r[0] for r in df.select(kv_get("p", "a")).collect()] == ["1", None, None]
    assert [r[0] for r in df.select(kv_get("p", "k")).collect()] == [None, "7", None]
    assert [r[0] for r in df.select(kv_set("p", "b", 9)).collect()] == \
        ["a=1|b=9|a=3", "k=|k=a=b|k=7", "x=1"]
    flags = spark.createDataFrame([("true",), ("TRUE",), ("yes",), (None,)], "s string")
    assert [r[0] for r in flags.select(strict_true("s")).collect()] == [True, True, False, False]


def test_typed_records(spark):
    from pyspark.sql import types as T

    from shoplens.sources.records import typed_records
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()),
                           T.StructField("age", T.IntegerType())])
    lines = spark.createDataFrame([("1, ann , 30",), ("2,bob,x",), ("3,cy",)], "line string")
    got = [tuple(r) for r in typed_records(lines, schema).collect()]
    assert got == [(1, " ann ", 30, True), (2, "bob", None, False), (3, "cy", None, False)]
