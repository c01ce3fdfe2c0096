"""Skew-splitting operators give exactly what the plain single-window forms give.

Inputs are made up by hypothesis: few keys, many rows per key, equal times and repeats, and
pieces that leave gaps, so every stitching path between pieces is exercised.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickflow.functions.columns import floor_timestamp
from clickflow.operators.sequences import numbered_sessions, running_ordinal, with_next
from clickflow.operators.sketches import heavy_hitters

BASE = dt.datetime(2026, 3, 1, 0, 0, 0)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["s1", "s2", "s3", None]), st.integers(0, 3000), st.integers(1, 4)),
    min_size=1, max_size=60)


def _frame(spark, rows):
    data = [(s, (BASE + dt.timedelta(seconds=t)).strftime("%Y-%m-%d %H:%M:%S"), p) for s, t, p in rows]
    return spark.createDataFrame(data, "session_id string, action_time string, page_id bigint")


@SETTINGS
@given(rows=rows_strategy)
def test_with_next_split_equals_plain_window(spark, rows):
    df = _frame(spark, rows)
    args = (["session_id"], ["action_time", "page_id"], ["action_time", "page_id"])
    plain = with_next(df, *args).select("session_id", "action_time", "page_id", "next_page_id",
                                        "next_action_time", "has_next")
    split = with_next(df, *args, split=F.substring("action_time", 1, 16)).select(*plain.columns)
    assert sorted(map(tuple, plain.collect()), key=repr) == sorted(map(tuple, split.collect()), key=repr)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["u1", "u2"]), st.integers(0, 20000)), min_size=1, max_size=60))
def test_running_ordinal_equals_row_number(spark, rows):
    data = [(u, BASE + dt.timedelta(seconds=t), i) for i, (u, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "user_id string, ts timestamp, seq long")
    want = df.withColumn("ordinal", F.row_number().over(Window.partitionBy("user_id").orderBy("ts", "seq")))
    got = running_ordinal(df, ["user_id"], ["ts", "seq"], split=F.date_trunc("hour", "ts"))
    assert sorted(map(tuple, want.collect())) == sorted(map(tuple, got.select(*want.columns).collect()))


def _sessions_brute(rows, gap):
    out = {}
    for user in {u for u, _ in rows}:
        times = sorted(t for u, t in rows if u == user)
        start = prev = times[0]
        for t in times:
            if t - prev > gap:
                start = t
            out.setdefault((user, start), []).append(t)
            prev = t
    return sorted((u, s, max(ts), len(ts)) for (u, s), ts in out.items())


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from([1, 2]), st.integers(0, 4 * 3600)), min_size=1, max_size=60))
def test_gap_sessions_equal_brute_force(spark, rows):
    data = [(u, BASE + dt.timedelta(seconds=t)) for u, t in rows]
    df = spark.createDataFrame(data, "user_id long, ts timestamp")
    pieces = df.groupBy("user_id", floor_timestamp("ts", 1800).alias("piece")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count("*").alias("n"))
    sessions = numbered_sessions(pieces, "user_id", "first", "last", 1800).groupBy("user_id", "session").agg(
        F.min("first").alias("start"), F.max("last").alias("end"), F.sum("n").alias("n"))
    got = sorted((r.user_id, int((r.start - BASE).total_seconds()), int((r.end - BASE).total_seconds()), r.n)
                 for r in sessions.collect())
    assert got == _sessions_brute(rows, 1800)


@SETTINGS
@given(words=st.lists(st.sampled_from(["a", "b", "c", "d", "e", "f", "g", "h"]), min_size=1, max_size=200),
       capacity=st.integers(1, 6))
def test_heavy_hitters_error_bound(spark, words, capacity):
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(3)
    got = {r.word: r.approx_count for r in heavy_hitters(df, "word", capacity=capacity).collect()}
    n = len(words)
    for w in set(words):
        true = words.count(w)
        approx = got.get(w, 0)
        assert approx <= true
        assert true - approx <= n / (capacity + 1)
