"""Stop, restart and rerun behaviour of the loading and streaming jobs, on made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from clickflow.plans import actions as act
from clickflow.plans.reports import RunConditions
from clickflow.sources.tables import AD_CLICK_FEED, USER_VISIT_ACTION
from clickflow.streaming import actions as sact
from clickflow.streaming import ads as sads

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)


def _drop(spark, folder, name, rows, schema, mtime):
    path = os.path.join(folder, name)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (mtime, mtime))


def _feed_stream(spark, folder):
    src = (spark.readStream.schema(AD_CLICK_FEED).option("recursiveFileLookup", "true")
           .option("maxFilesPerTrigger", 1).parquet(folder))
    return src


def _wait(q):
    q.awaitTermination()
    assert q.exception() is None


def _click(offset, seconds, user="7", ad="1", arrival_delay=1):
    ts = T0 + dt.timedelta(seconds=seconds)
    ms = int(ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    return (0, offset, ts + dt.timedelta(seconds=arrival_delay), f"{ms} north a {user} {ad}")


def test_dedupe_by_text_survives_a_restart(spark):
    # Made-up feed: the same click text delivered twice, once in each drop, and a position copy.
    folder, root = tempfile.mkdtemp(prefix="f-"), tempfile.mkdtemp(prefix="d-")
    first = [_click(0, 0), _click(1, 5, ad="2"), _click(1, 5, ad="2")]
    _drop(spark, folder, "a", first, AD_CLICK_FEED, 1_000_000)
    store = sads.dedupe_store(f"{root}/store")
    _wait(sads.start_feed_dedupe(sads.click_stream(_feed_stream(spark, folder), keep_value=True), store, f"{root}/cp"))
    again = [(0, 2, T0 + dt.timedelta(seconds=30), first[0][3]), _click(3, 40, ad="3")]
    _drop(spark, folder, "b", again, AD_CLICK_FEED, 1_000_100)
    _wait(sads.start_feed_dedupe(sads.click_stream(_feed_stream(spark, folder), keep_value=True), store, f"{root}/cp"))
    rows = sads.read_deduplicated(spark, store).orderBy("kafka_offset").collect()
    assert [r.kafka_offset for r in rows] == [0, 1, 3]


def test_open_sessions_resume_after_a_restart(spark):
    # Made-up clicks of one user: 0 s and 200 s before the stop, 400 s and 1000 s after it.
    folder, root = tempfile.mkdtemp(prefix="f-"), tempfile.mkdtemp(prefix="s-")
    _drop(spark, folder, "a", [_click(0, 0), _click(1, 200, ad="2")], AD_CLICK_FEED, 1_000_000)
    store = sads.sessions_store(f"{root}/store")
    _wait(sads.start_user_sessions(sads.click_stream(_feed_stream(spark, folder)), store, f"{root}/cp"))
    _drop(spark, folder, "b", [_click(2, 400), _click(3, 1000)], AD_CLICK_FEED, 1_000_100)
    _wait(sads.start_user_sessions(sads.click_stream(_feed_stream(spark, folder)), store, f"{root}/cp"))
    rows = sads.read_user_sessions(spark, store).orderBy("first_click").collect()
    assert [(r.clicks, r.distinct_ads) for r in rows] == [(3, 2), (1, 1)]


def test_a_late_click_joins_two_sessions_in_one_changed_row(spark):
    # Made-up clicks of one user: 0 s and 500 s first, then the one at 250 s that lies between them.
    folder, root = tempfile.mkdtemp(prefix="f-"), tempfile.mkdtemp(prefix="s-")
    store = sads.sessions_store(f"{root}/store")
    found = []
    for name, clicks in (("a", [_click(0, 0), _click(1, 500), _click(2, 5000)]), ("b", [_click(3, 250, ad="2")])):
        _drop(spark, folder, name, clicks, AD_CLICK_FEED, 1_000_000 + len(found))
        _wait(sads.start_user_sessions(sads.click_stream(_feed_stream(spark, folder)), store, f"{root}/cp"))
        found.append([(r.clicks, r.distinct_ads) for r in sads.read_user_sessions(spark, store).orderBy("first_click").collect()])
    assert found == [[(1, 1), (1, 1), (1, 1)], [(3, 2), (1, 1)]]
    changed = store.log(spark).where("batch_id >= 0").groupBy("batch_id").count().orderBy("batch_id").collect()
    assert changed[-1]["count"] == 1


def _actions(day, n, session):
    return [(day, 1, session, 1, f"{day} 10:00:{i:02d}", None, 5, 5, None, None, None, None, 1) for i in range(n)]


def test_stream_ingest_loads_each_row_once_across_restarts(spark):
    # Made-up action drops, the second with a malformed time.
    folder, root = tempfile.mkdtemp(prefix="a-"), tempfile.mkdtemp(prefix="i-")
    _drop(spark, folder, "a", _actions("2026-03-01", 3, "s1"), USER_VISIT_ACTION, 1_000_000)
    src = lambda: spark.readStream.schema(USER_VISIT_ACTION).option("recursiveFileLookup", "true").parquet(folder)
    for q in sact.start_action_ingest(src(), f"{root}/t", f"{root}/q", f"{root}/cp"):
        _wait(q)
    bad = [("2026-03-02", 1, "s2", 1, "2026/03/02 10:00:00", None, -1, -1, None, None, None, None, 1)]
    _drop(spark, folder, "b", _actions("2026-03-02", 2, "s2") + bad, USER_VISIT_ACTION, 1_000_100)
    for _ in range(2):
        for q in sact.start_action_ingest(src(), f"{root}/t", f"{root}/q", f"{root}/cp"):
            _wait(q)
    table = spark.read.parquet(f"{root}/t")
    assert table.count() == 5
    assert sorted(str(r.action_day) for r in table.select("action_day").distinct().collect()) == ["2026-03-01", "2026-03-02"]
    assert spark.read.parquet(f"{root}/q").count() == 1


def test_batch_ingest_rerun_replaces_days(spark):
    root = tempfile.mkdtemp(prefix="b-")
    df = spark.createDataFrame(_actions("2026-03-01", 4, "s1") + _actions("2026-03-02", 2, "s2"), USER_VISIT_ACTION)
    for _ in range(2):
        act.ingest_actions(df, f"{root}/t", f"{root}/q")
    assert spark.read.parquet(f"{root}/t").count() == 6
    act.ingest_actions(df.where(F.col("date") == "2026-03-02"), f"{root}/t", f"{root}/q")
    assert spark.read.parquet(f"{root}/t").groupBy("action_day").count().count() == 2


def test_run_conditions_parse():
    c = RunConditions.from_json('{"startDate": "2026-03-01", "endDate": " ", "targetPageFlow": "3, 4,5"}')
    assert (c.start, c.end, list(c.flow)) == ("2026-03-01", " ", [3, 4, 5])
    assert list(RunConditions.from_json("").flow) == [1, 2, 3, 4, 5, 6, 7]


def test_messages_that_arrive_out_of_order_all_count_once(spark):
    # Made-up clicks: one file for each partition, days apart in arrival, one position delivered again a day later.
    folder, root = tempfile.mkdtemp(prefix="f-"), tempfile.mkdtemp(prefix="w-")
    _drop(spark, folder, "a", [_click(0, 3 * 86400), _click(1, 3 * 86400 + 5)], AD_CLICK_FEED, 1_000_000)
    _drop(spark, folder, "b", [_click(2, 0), _click(3, 86400)], AD_CLICK_FEED, 1_000_100)
    _drop(spark, folder, "c", [_click(0, 3 * 86400), _click(4, 10)], AD_CLICK_FEED, 1_000_200)
    store = sads.totals_store(f"{root}/store")
    feed = spark.readStream.schema(AD_CLICK_FEED).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)
    _wait(sads.start_click_totals(sads.click_stream(feed), store, f"{root}/cp"))
    assert store.read(spark).agg(F.sum("clicks")).first()[0] == 5


def test_sessions_join_at_the_gap_and_split_beyond_it(spark):
    # Made-up clicks: 300.000 s apart, then 300.001 s apart.
    root = tempfile.mkdtemp(prefix="w-")
    folder = tempfile.mkdtemp(prefix="f-")
    rows = [("u", t, "1") for t in (0.0, 300.0, 600.001)]
    clicks = spark.createDataFrame(rows, "user_id string, t double, ad_id string").select("user_id", F.timestamp_millis(F.round(F.col("t") * 1000).cast("long")).alias("event_ts"), "ad_id")
    clicks.write.mode("append").parquet(folder)
    store = sads.sessions_store(f"{root}/store")
    _wait(sads.start_user_sessions(spark.readStream.schema(clicks.schema).parquet(folder), store, f"{root}/cp"))
    assert [r.clicks for r in sads.read_user_sessions(spark, store).orderBy("first_click").collect()] == [2, 1]


def test_run_conditions_are_read_from_a_file(spark):
    from clickflow.plans.reports import read_conditions

    folder = tempfile.mkdtemp(prefix="cond-")
    path = os.path.join(folder, "conditions.json")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('{\n  "startDate": "2026-03-02",\n  "endDate": "2026-03-09",\n  "targetPageFlow": "2,3"\n}\n')
    c = read_conditions(spark, path)
    assert (c.start, c.end, list(c.flow)) == ("2026-03-02", "2026-03-09", [2, 3])
