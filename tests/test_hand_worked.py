"""Small hand-worked cases for the edge semantics, built inline (all rows are made up)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clickflow.plans import actions as act
from clickflow.plans import ads, clickstream, files, navigation, text, traffic
from clickflow.sources.tables import AD_CLICK_FEED, USER_VISIT_ACTION
from clickflow.streaming import ads as sads
from clickflow.streaming.stores import compact, set_store

# Made-up actions: (session, page, time, click category, order list, pay list)
ACTIONS = [
    ("s1", 1, "2019-01-01 10:00:00", 1, None, None),
    ("s1", 2, "2019-01-01 10:00:10", 1, None, None),
    ("s1", 3, "2019-01-01 10:00:30", -1, "1,2", None),
    ("s1", 1, "2019-01-01 10:01:00", -1, None, "2"),
    ("s2", 1, "2019-01-01 11:00:00", 2, None, None),
    ("s2", 9, "2019-01-01 11:00:05", -1, None, None),
    ("s2", 2, "2019-01-01 11:00:06", 1, "3", None),
    ("s3", 1, "2019-01-01 12:00:00", -1, "3,3", "1"),
    ("s3", 2, "2019-01-01 12:00:01", 2, None, None),
    ("s4", 1, "2019-01-02 00:00:00", 4, None, None),
]


@pytest.fixture(scope="module")
def action_df(spark):
    rows = [(t[:10], 7, s, p, t, None, c, c, o, o, pay, pay, 1) for s, p, t, c, o, pay in ACTIONS]
    return spark.createDataFrame(rows, USER_VISIT_ACTION)


def test_category_top10_kinds_and_list_repeats(action_df):
    rows = clickstream.category_top10(action_df, task_id="t").collect()
    assert [(r.category_id, r.click_count, r.order_count, r.pay_count) for r in rows] == [
        ("1", 3, 1, 0), ("2", 2, 1, 1), ("4", 1, 0, 0), ("3", 0, 2, 0)]
    assert [r.rank for r in rows] == [1, 2, 3, 4]
    assert {r.task_id for r in rows} == {"t"}


def test_text_bound_excludes_the_end_day(action_df):
    rows = clickstream.category_top10(action_df, end="2019-01-02", task_id="t").collect()
    assert "4" not in {r.category_id for r in rows}
    assert clickstream.category_top10(action_df, start=" ", end="", task_id="t").count() == 4


def test_category_session_top10(action_df):
    rows = clickstream.category_session_top10(action_df, task_id="t").collect()
    assert sorted((r.category_id, r.session_id, r.click_count) for r in rows) == [
        ("1", "s1", 2), ("1", "s2", 1), ("2", "s2", 1), ("2", "s3", 1), ("4", "s4", 1)]


def test_page_conversion_detour_breaks_a_hop(action_df):
    rows = clickstream.page_conversion(action_df, flow=[1, 2, 3, 4]).collect()
    got = {(r.from_page, r.to_page): (r.hops, r.visits) for r in rows}
    assert got == {(1, 2): (2, 5), (2, 3): (1, 3)}


def test_page_avg_dwell_truncates(action_df):
    rows = clickstream.page_avg_dwell(action_df).collect()
    assert sorted((r.page_id, r.avg_dwell_ms) for r in rows) == [(1, 5333), (2, 20000), (3, 30000), (9, 1000)]


def test_hops_survive_splitting_sessions_into_minutes(spark):
    # Made-up session crossing many minutes, with equal times and repeats.
    times = [f"2019-01-01 10:{m:02d}:{s:02d}" for m in range(0, 10) for s in (0, 0, 30)]
    rows = [("2019-01-01", 1, "hot", (i * 7) % 5 + 1, t, None, -1, -1, None, None, None, None, 1)
            for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, USER_VISIT_ACTION)
    got = sorted(tuple(r) for r in clickstream.session_hops(df).collect())
    ordered = sorted(((t, p) for _, _, _, p, t, *_ in rows))
    want = sorted(("hot", a[0], a[1], b[1]) for a, b in zip(ordered, ordered[1:]))
    assert got == want


def test_gap_sessions_split_at_more_than_the_gap(spark):
    # Made-up user timeline: 30 minutes exactly stays together, 30:01 splits.
    base = dt.datetime(2019, 1, 1, 23, 0, 0)
    offsets = [0, 0, 1800, 3601, 3601 + 1800, 3601 + 3601 + 60]
    rows = [("2019-01-01", 5, "x", 1, (base + dt.timedelta(seconds=o)).strftime("%Y-%m-%d %H:%M:%S"),
             None, -1, -1, None, None, None, None, 1) for o in offsets]
    got = act.sessionize_by_gap(spark.createDataFrame(rows, USER_VISIT_ACTION)).orderBy("session_start").collect()
    assert [r.actions for r in got] == [3, 2, 1]


def test_java_split_rules(spark):
    # Made-up lines covering empty tokens, only-space lines and trailing spaces.
    df = spark.createDataFrame([("a b a",), ("a  b ",), ("",), ("   ",), ("A",)], "line string")
    got = sorted(tuple(r) for r in text.word_count(df).collect())
    assert got == [("", 2), ("A", 1), ("a", 3), ("b", 2)]


def test_casefold_words(spark):
    # Made-up line mixing composed and decomposed forms, case and edge punctuation.
    df = spark.createDataFrame([("Café, CAFÉ!\tstraße ¿Qué? don't",)], "line string")
    got = dict(tuple(r) for r in text.word_count_casefold(df).collect())
    assert got == {"café": 2, "strasse": 1, "qué": 1, "don't": 1}


def test_search_keywords_ignore_case_and_outer_space(spark):
    # Made-up keywords: padded, upper-case, decomposed, and blank.
    kws = ["  Phone ", "phone", "PHONE　", "Café", "café", "", "   ", None]
    rows = [("2019-01-01", 1, "s", 1, "2019-01-01 00:00:00", k, -1, -1, None, None, None, None, 1) for k in kws]
    got = [(r.keyword, r.searches) for r in act.search_keyword_top10(spark.createDataFrame(rows, USER_VISIT_ACTION)).collect()]
    assert got == [("phone", 3), ("café", 2)]


def test_phone_flow_lines(spark):
    # Made-up traffic lines: variable width, empty host, bad counts, short and empty lines.
    lines = ["1\tp1\tip\turl\t100\t200\t200", "2\tp1\tip\t10\t20\t200", "3\tp2\tip\t\t5\t7\t404",
             "4\tp3\tip\t-\t7\t404", "5\tp3\tip", "", "6\tp2\tip\th\t1\t1\t200\r", "7\tp2\tip\th\t1\t1\t200\t"]
    df = spark.createDataFrame([("f", l) for l in lines], "source_file string, line string")
    got = sorted(tuple(r) for r in traffic.phone_flow(df).collect())
    assert got == [("p1", 110, 220, 330), ("p2", 7, 9, 16)]
    assert traffic.rejected_flow_lines(df).count() == 3


def test_pack_and_unpack_round_trip(spark):
    # Made-up landing folder with hidden, marker, empty and binary files.
    when = dt.datetime(2019, 1, 1)
    rows = [("/d/a.txt", when, b"hi\n"), ("/d/b.bin", when, bytes([0, 255, 1])), ("/d/empty", when, b""),
            ("/d/_skip", when, b"x"), ("/d/.hidden", when, b"y"), ("/d/sub/c.csv", when, b"a,b\n")]
    df = spark.createDataFrame(rows, "path string, modification_time timestamp, content binary")
    from clickflow.session import scratch_dir
    from clickflow.sinks.files import read_sequence_file

    target = scratch_dir(spark, "pack-test")
    assert files.pack_small_files(df, target) == 1
    back = read_sequence_file(spark, target).collect()
    assert [(r.path, bytes(r.content)) for r in back] == [
        ("/d/a.txt", b"hi\n"), ("/d/b.bin", bytes([0, 255, 1])), ("/d/empty", b""), ("/d/sub/c.csv", b"a,b\n")]


# --- streaming: three made-up micro-batches of ad clicks ------------------------------------

BATCHES = [
    ["1546300801000 north a 1 1", "1546300802000 north a 1 1", "1546300809999 north b 1 1",
     "1546300810000 north b 1 1", "1546300811000 north a 2 2"],
    ["1546300821000 north a 1 3", "1546300822000 north b 2 2", "1546300823000 north b 3 4",
     "1546300824000 south c 3 1"],
    ["1546387200000 north a 2 2"],
]


@pytest.fixture()
def feed_dir(spark):
    folder = tempfile.mkdtemp(prefix="feed-")
    offset = 0
    for i, batch in enumerate(BATCHES):
        arrival = dt.datetime(2019, 1, 1, 0, 1, i)
        rows = []
        for value in batch:
            rows.append((0, offset, arrival, value))
            offset += 1
        path = os.path.join(folder, f"part-{i}")
        spark.createDataFrame(rows, AD_CLICK_FEED).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_000_000 + i * 100, 1_000_000 + i * 100))
    return folder


def _stream(spark, folder):
    src = (spark.readStream.schema(AD_CLICK_FEED).option("maxFilesPerTrigger", 1)
           .option("recursiveFileLookup", "true").parquet(folder))
    return sads.click_stream(src)


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def test_blacklist_feedback_and_counters(spark, feed_dir):
    root = tempfile.mkdtemp(prefix="bl-")
    counters = sads.counters_store(f"{root}/counters")
    blacklist = set_store(f"{root}/blacklist", "user_id")
    _run(sads.start_blacklist_with_counters(_stream(spark, feed_dir), counters, blacklist,
                                            f"{root}/cp", min_clicks=3, compact_every=1))
    assert [r.user_id for r in blacklist.read(spark).collect()] == ["1"]
    got = sorted((str(r.day), r.user_id, r.ad_id, r.clicks) for r in counters.read(spark).collect())
    assert got == [("2019-01-01", "1", "1", 4), ("2019-01-01", "2", "2", 2), ("2019-01-01", "3", "1", 1),
                   ("2019-01-01", "3", "4", 1), ("2019-01-02", "2", "2", 1)]
    # Replaying the last batch rewrites its folder instead of adding to the counters.
    replay = spark.createDataFrame([(dt.date(2019, 1, 2), "2", "2", 1)], counters.schema)
    last = counters.log(spark).agg(F.max("batch_id")).first()[0]
    counters.write_batch(replay, last)
    assert sorted(r.clicks for r in counters.read(spark).collect()) == [1, 1, 1, 2, 4]
    compact(spark, counters, last)
    assert sorted(r.clicks for r in counters.read(spark).collect()) == [1, 1, 1, 2, 4]


def test_stateful_blacklist(spark, feed_dir):
    root = tempfile.mkdtemp(prefix="bls-")
    blacklist = set_store(f"{root}/blacklist", "user_id")
    _run(sads.start_blacklist_stateful(_stream(spark, feed_dir), blacklist, f"{root}/cp", min_clicks=3))
    assert [r.user_id for r in blacklist.read(spark).collect()] == ["1"]


def test_totals_top3_and_trend(spark, feed_dir):
    root = tempfile.mkdtemp(prefix="tot-")
    totals, top = sads.totals_store(f"{root}/totals", by_day=True), sads.top_ads_store(f"{root}/top")
    _run(sads.start_area_top_ads(_stream(spark, feed_dir), totals, top, f"{root}/cp"))
    got = sorted((str(r.day), r.area, r.top_ads_json) for r in top.read(spark).collect())
    assert got == [("2019-01-01", "north", '{"1":4,"2":2,"3":1}'), ("2019-01-01", "south", '{"1":1}'),
                   ("2019-01-02", "north", '{"2":1}')]
    trend = sads.trend_store(f"{root}/trend")
    _run(sads.start_click_trend(_stream(spark, feed_dir), trend, f"{root}/cp-trend"))
    minute = sads.read_trend(spark, trend).where(F.col("window_end") == F.lit(dt.datetime(2019, 1, 1, 0, 1, 0)))
    got = sorted(((r.bucket.second, r.clicks) for r in minute.collect()), reverse=True)
    assert got == [(20, 4), (10, 2), (0, 3)]


def test_totals_resume_after_restart(spark, feed_dir):
    root = tempfile.mkdtemp(prefix="restart-")
    store = sads.totals_store(f"{root}/totals")
    first = sads.start_click_totals(_stream(spark, feed_dir), store, f"{root}/cp")
    _run(first)
    before = sorted(tuple(r) for r in store.read(spark).collect())
    _run(sads.start_click_totals(_stream(spark, feed_dir), store, f"{root}/cp"))
    assert sorted(tuple(r) for r in store.read(spark).collect()) == before
    assert sum(r[-1] for r in before) == 10


def test_out_of_range_event_time_is_quarantined(spark):
    # Made-up messages: one valid, one with an epoch value no timestamp can hold.
    rows = [(0, 1, dt.datetime(2019, 1, 1), "1546300801000 north a 1 1"),
            (0, 2, dt.datetime(2019, 1, 1), "999999999999999999 north a 1 1")]
    feed = spark.createDataFrame(rows, AD_CLICK_FEED)
    assert [r.kafka_offset for r in ads.valid_clicks(feed).collect()] == [1]
    assert [r.kafka_offset for r in ads.quarantined_messages(feed).collect()] == [2]


def test_very_wide_traffic_lines_are_totalled(spark):
    from clickflow.plans import traffic

    wide = "\t".join(["1", "13800000000", "10.0.0.1", *["x"] * 100_000, "5", "7", "200"])
    lines = spark.createDataFrame([("a", wide), ("a", "1\t13800000000\t10.0.0.1\t5\t7\t200\t\t"), ("a", "1\t2\t3\t4\t5"), ("a", "\t\t\t"), ("a", None),
                                   ("a", "1\t2\t3\tx\t5\t6")], "source_file string, line string")
    assert [tuple(r) for r in traffic.phone_flow(lines).collect()] == [("13800000000", 10, 14, 24)]
    assert sorted(r.reason for r in traffic.rejected_flow_lines(lines).collect()) == ["bad_byte_count", *["too_few_fields"] * 3]


def test_text_after_a_json_document_makes_the_channel_unknown(spark):
    from clickflow.plans.actions import product_channel

    texts = ['{"channel":"own"}', ' {"channel": "third_party"} ', '{"channel":"own"} junk', '{"channel":"own"} {}', '{"channel":1}', "[]", None]
    rows = spark.createDataFrame([(t,) for t in texts], "extend_info string").select(product_channel().alias("c")).collect()
    assert [r.c for r in rows] == ["own", "third_party", *["unknown"] * 5]


def test_area_names_lose_all_outer_white_space(spark):
    from clickflow.plans.clickstream import normalised_area

    rows = spark.createDataFrame([(" North\t",), (" east\n",)], "area string").select(normalised_area().alias("a")).collect()
    assert [r.a for r in rows] == ["north", "east"]


def test_repeated_rows_are_told_apart_by_nulls_and_column(spark, capsys):
    row = ("2026-03-01", 1, "s", 1, "2026-03-01 10:00:00", None, 5, None, "a", None, None, None, 1)  # made up
    rows = [row, row, row, (*row[:8], None, "a", *row[10:]), (*row[:7], 5, "a", *row[9:]), (*row[:6], None, 5, *row[8:])]
    report = act.action_quality_report(spark.createDataFrame(rows, USER_VISIT_ACTION))
    assert {r.check_name: r.bad_rows for r in report.collect()}["repeated_row"] == 2
    report.explain()
    assert "keys=[date" not in capsys.readouterr().out  # wide rows aren't kept in memory


def test_frequent_paths_cross_hours_and_reach_beyond_the_lists(spark):
    pages = [1, 2, 3, 1, 2, 3, 4, 5, 6, 7]
    visits = [("a", pages, 30), ("b", [9, *pages], 7), ("c", pages[2:9], 1), ("d", [8], 1)]  # made-up sessions: minutes between pages
    rows = [("2026-03-01", 1, s, p, f"2026-03-01 {i * gap // 60:02}:{i * gap % 60:02}:00", *[None] * 7, 1) for s, path, gap in visits for i, p in enumerate(path)]
    followers = {}
    for s, path, _ in visits:
        for i in range(len(path)):
            for j in range(i + 2, len(path) + 1):
                followers.setdefault(",".join(map(str, path[i:j])), set()).add(s)
    actions = spark.createDataFrame(rows + rows[:4], USER_VISIT_ACTION)
    for reach in (1, 3, 16):
        got = navigation.frequent_page_paths(actions, reach=reach).collect()
        assert {r.path: (r.pages, r.sessions, r.share) for r in got} == {p: (p.count(",") + 1, len(s), len(s) / 4) for p, s in followers.items() if len(s) > 1}
