"""Column helpers on made-up edge values."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickflow.functions.columns import (
    action_day,
    epoch_millis_to_day,
    floor_timestamp,
    is_strict_action_time,
    split_dropping_trailing,
)


def test_split_drops_only_trailing_empties(spark):
    cases = {"": [""], ",,,": [], ",1": ["", "1"], "1,,2,,": ["1", "", "2"], "1, 2": ["1", " 2"], None: None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.parts for r in df.select("s", split_dropping_trailing("s", ",").alias("parts")).collect()}
    assert got == cases


def test_split_on_tab_and_space(spark):
    df = spark.createDataFrame([("a\tb\t\t",), ("  x  y  ",)], "s string")
    rows = df.select(split_dropping_trailing("s", "\t").alias("t"), split_dropping_trailing("s", " ").alias("w")).collect()
    assert rows[0].t == ["a", "b"]
    assert rows[1].w == ["", "", "x", "", "y"]


def test_strict_action_time(spark):
    cases = {"2026-03-05 10:11:12": True, "2026-03-05T10:11:12": False, "2026/03/05 10:11:12": False,
             "": False, None: False, "2026-02-30 10:00:00": False, "2026-03-05 10:11:12\n": False,
             "2026-3-05 10:11:12": False, "2026-03-05 24:00:00": False}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.ok for r in df.select("t", is_strict_action_time("t").alias("ok")).collect()}
    assert got == cases


def test_day_and_bucket_arithmetic_ignore_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(1772323199999, "2026-02-28 23:59:59")], "ms long, t string")
        row = df.select(epoch_millis_to_day("ms").alias("d"), action_day("t").alias("a"),
                        F.unix_micros(floor_timestamp(F.timestamp_millis("ms"), 10)).alias("b")).first()
        assert row.d == dt.date(2026, 2, 28) and row.a == dt.date(2026, 2, 28)
        assert row.b == 1772323190000000
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def _java_split(s: str, sep: str) -> list[str]:
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.text(alphabet="a,b ", max_size=8), min_size=1, max_size=40))
def test_split_matches_java_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.p for r in df.select(split_dropping_trailing("s", ",").alias("p")).collect()]
    assert got == [_java_split(v, ",") for v in values]
