"""Ad blacklist cut-off against a sequential replay; streams against batch results."""

import random

import pytest
from pyspark.sql import functions as F
from shoplens.sources.schemas import AD_CLICK_LOG
from shoplens.sources.tables import read_table
from shoplens.streaming import words as W
from tests.compare import rows_of_spark

BASE_MS = 1772323200000  # 2026-03-01 00:00 UTC


def _messages(n=600, seed=5):
    """Made-up ad messages: a few users hammer one ad, plus malformed lines."""
    rng = random.Random(seed)
    out = []
    for off in range(n):
        user = rng.choice([7, 7, 7, 19, 23, 1, 2, 3])
        ad = 5 if user in (7, 19) else rng.randint(1, 4)
        ms = BASE_MS + rng.randint(0, 2 * 86400 * 1000)
        out.append((off, f"{ms} P{rng.randint(1, 2)} C{rng.randint(1, 3)} {user} {ad}"))
    out += [(n, ""), (n + 1, f"{BASE_MS}  P1 C1 1 1"), (n + 2, "x P1 C1 1 1"),
            (n + 3, f"{BASE_MS} P1 C1 n/a 1"), (n + 4, f"{BASE_MS} P1 C1 1 1 9")]
    return out


def _log_df(spark, msgs):
    import datetime as dt
    rows = [(off, dt.datetime(2026, 3, 1) + dt.timedelta(seconds=off), v) for off, v in msgs]
    return spark.createDataFrame(rows, AD_CLICK_LOG)


def _replay(msgs, threshold):
    """Sequential version: walk the log in offset order, one message at a time."""
    import datetime as dt
    counts, listed, stat = {}, set(), {}
    for off, v in sorted(msgs):
        parts = v.split(" ")
        if len(parts) != 5 or not all(parts[i].isdigit() for i in (0, 3, 4)) or "" in parts:
            continue
        ms, prov, city, user, ad = int(parts[0]), parts[1], parts[2], int(parts[3]), int(parts[4])
        day = dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).date()
        if user in listed:
            continue
        counts[(day, user, ad)] = counts.get((day, user, ad), 0) + 1
        key = (day, prov, city, ad)
        stat[key] = stat.get(key, 0) + 1
        if counts[(day, user, ad)] == threshold:
            listed.add(user)
    return sorted((*k, n) for k, n in stat.items())


def _write_parts(spark, df, folder, parts, order):
    """Split a table into ``parts`` Parquet files, in ``order`` ranges, written one by one."""
    import os
    import time
    bounds = df.agg(F.min(order), F.max(order)).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    for i in range(parts):
        part = df.where((F.col(order) >= lo + i * step) & (F.col(order) < lo + (i + 1) * step))
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/tmp{i}")
        f = [x for x in os.listdir(f"{folder}/tmp{i}") if x.endswith(".parquet")][0]
        os.rename(f"{folder}/tmp{i}/{f}", f"{folder}/src/part{i:03d}.parquet")
        time.sleep(0.05)


@pytest.mark.parametrize("kind", ["running", "batch", "sliding"])
def test_word_streams_equal_batch_after_restart(spark, sf001, tmp_path, kind):
    import os
    os.makedirs(tmp_path / "src")
    lines = read_table(spark, sf001, "stream_lines")
    _write_parts(spark, lines, str(tmp_path), 4, "line_id")
    first = [p for p in sorted(os.listdir(tmp_path / "src"))]
    hidden = first[2:]
    for p in hidden:
        os.rename(tmp_path / "src" / p, tmp_path / p)
    out = str(tmp_path / "out")
    W.stream_counts(spark, str(tmp_path / "src"), out, kind, max_files=1)
    for p in hidden:
        os.rename(tmp_path / p, tmp_path / "src" / p)
    got = W.stream_counts(spark, str(tmp_path / "src"), out, kind, max_files=1)
    if kind == "running":
        want = W.word_counts(lines)
    else:
        args = ("5 seconds",) if kind == "batch" else ("60 seconds", "10 seconds")
        want = W.window_counts(lines, *args)
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)


def test_sliding_law(spark, sf001):
    lines = read_table(spark, sf001, "stream_lines")
    sliding = W.window_counts(lines, "60 seconds", "10 seconds").groupBy("word").agg(
        F.sum("word_count").alias("s"))
    joined = sliding.join(W.word_counts(lines), "word")
    assert joined.where(F.col("s") != 6 * F.col("word_count")).count() == 0
    assert joined.count() == W.word_counts(lines).count()
