"""What jobs leave behind: report tables, published lines, emitted windows and store snapshots."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from clickflow.plans import ads, clickstream, reports, text
from clickflow.sources.files import scan_text, scan_whole_files
from clickflow.sources.tables import read_stream_table
from clickflow.streaming import ads as sads
from clickflow.streaming import runner
from clickflow.streaming.stores import set_store
from tests.test_sinks import FileClient


@pytest.mark.parametrize("job, table", [(clickstream.category_top10_job, "category_top10"),
                                        (clickstream.category_session_top10_job, "category_session_top10"),
                                        (clickstream.page_conversion_job, "page_conversion")])
def test_reports_are_appended_once_per_run_id(spark, small_dir, job, table):
    root = tempfile.mkdtemp(prefix="reports-")
    first = job(spark, small_dir, task_id="run-1", tables_dir=root).count()
    job(spark, small_dir, task_id="run-2", tables_dir=root)
    with pytest.raises(AnalysisException):
        job(spark, small_dir, task_id="run-1", tables_dir=root)
    stored = {r.task_id: r["count"] for r in spark.read.parquet(f"{root}/{table}").groupBy("task_id").count().collect()}
    assert first > 0 and stored == {"run-1": first, "run-2": first}


def test_offline_reports_follow_the_conditions_file(spark, small_dir):
    root = tempfile.mkdtemp(prefix="offline-")
    with open(f"{root}/conditions.json", "w") as out:
        json.dump({"startDate": "2026-03-02", "endDate": "2026-03-04", "targetPageFlow": "3,4,5"}, out)
    actions = spark.read.parquet(f"{small_dir}/user_visit_action.parquet")
    conditions = reports.read_conditions(spark, f"{root}/conditions.json")
    rows = {r.report: r.rows for r in reports.run_offline_reports(actions, conditions, f"{root}/out", "one").collect()}
    expected = clickstream.page_conversion(actions, [3, 4, 5], "2026-03-02", "2026-03-04")
    assert rows["page_conversion"] == expected.count() <= 2 and rows["category_top10"] == 10
    assert reports.offline_report_entry_job(spark, small_dir, f"{root}/conditions.json").count() == 4


def test_published_lines_and_exported_keys(spark, small_dir):
    root = tempfile.mkdtemp(prefix="published-")
    lines = ads.publish_ad_clicks_job(spark, small_dir, f"{root}/lines")
    assert sorted(r.value for r in spark.read.text(f"{root}/lines").collect()) == sorted(r.value for r in lines.collect())
    os.mkdir(f"{root}/store")
    fields = ads.ad_state_key_export_job(spark, small_dir, lambda: FileClient(f"{root}/store"))
    written = [tuple(json.loads(line)) for path in glob.glob(f"{root}/store/*") for line in open(path, encoding="utf-8")]
    assert sorted(written) == sorted(tuple(r) for r in fields.collect())


def _clicks(spark, seconds):
    at = [dt.datetime(2026, 3, 1, 0, 0, s) for s in seconds]
    return spark.createDataFrame([(t,) for t in at], "event_ts timestamp")


def test_each_touched_window_is_emitted_whole_and_newest_first(spark):
    root = tempfile.mkdtemp(prefix="trend-")
    store = sads.trend_store(f"{root}/store")
    for seconds in ([1, 2], [35]):
        _clicks(spark, seconds).coalesce(1).write.mode("append").parquet(f"{root}/in")
        stream = spark.readStream.schema("event_ts timestamp").parquet(f"{root}/in")
        query = sads.start_click_trend(stream, store, f"{root}/cp", emitted=f"{root}/emitted")
        query.awaitTermination()
        assert query.exception() is None
    last = max(glob.glob(f"{root}/emitted/batch_id=*"), key=lambda p: int(p.rpartition("=")[2]))
    rows = [json.loads(line) for path in sorted(glob.glob(f"{last}/part-*")) for line in open(path)]
    seen = [(r["window_end"][14:19], r["bucket"][14:19], r["clicks"]) for r in rows]
    assert seen == sorted(seen, reverse=True)
    assert ("00:40", "00:00", 2) in seen and ("00:40", "00:30", 1) in seen


def test_late_batches_read_no_more_folders_than_early_ones(spark):
    store = set_store(tempfile.mkdtemp(prefix="store-") + "/s", "user_id")
    store.initialise(spark)
    folders = {}
    for batch in range(50):
        store.write_batch(spark.createDataFrame([(str(batch),)], store.schema).coalesce(1), batch)
        store.maybe_compact(spark, batch, 8)
        folders[batch] = len({os.path.dirname(f) for f in store.read(spark).inputFiles()})
    assert max(folders.values()) <= 9
    assert store.read(spark).count() == 50


def test_the_earliest_delivery_survives_compaction(spark):
    store = sads.dedupe_store(tempfile.mkdtemp(prefix="store-") + "/s")
    store.initialise(spark)
    at = lambda second: dt.datetime(2026, 3, 1, 0, 0, second)
    for batch, seconds in enumerate([9, 4, 7, 5]):  # made-up deliveries of one text
        row = ("text", at(seconds), 0, batch, at(0), at(0).date(), "north", "a", "7", "1")
        store.write_batch(spark.createDataFrame([row], store.schema).coalesce(1), batch)
        store.maybe_compact(spark, batch, 2)
    assert [r.kafka_offset for r in sads.read_deduplicated(spark, store).collect()] == [1]


def test_stream_jobs_run_every_five_seconds_until_stopped(spark, small_dir):
    root = tempfile.mkdtemp(prefix="realtime-")
    queries = runner.start_ad_jobs(lambda: read_stream_table(spark, small_dir, "ad_click_feed"), root, runner.EVERY_FIVE_SECONDS)
    for query in queries.values():
        query.processAllAvailable()
    runner.stop_all(queries)
    assert not any(q.isActive or q.exception() for q in queries.values())
    clicks = ads.valid_clicks(spark.read.parquet(f"{small_dir}/ad_click_feed.parquet"))
    assert runner.ad_stores(root)["totals"].read(spark).agg({"clicks": "sum"}).first()[0] == clicks.count()


def test_compaction_keeps_one_row_per_key(spark, small_dir):
    keys = ads.click_totals(ads.valid_clicks(spark.read.parquet(f"{small_dir}/ad_click_feed.parquet"))).count()
    assert {r.store: r.snapshot_rows for r in runner.compact_keyed_state_job(spark, small_dir).collect()} == {
        "totals": keys, "increments": keys}


def test_words_may_hold_line_breaks(spark):
    root = tempfile.mkdtemp(prefix="words-")
    spark.createDataFrame([("f", 1, "a\nb c")], "path string, line_no long, line string").write.parquet(f"{root}/word_lines.parquet")
    assert sorted(tuple(r) for r in text.word_count_job(spark, root).collect()) == [("a\nb", 1), ("c", 1)]


def test_file_sources(spark):
    root = tempfile.mkdtemp(prefix="files-")
    os.mkdir(f"{root}/inner")
    for name, content in (("one.txt", "x\ny\n"), ("inner/empty.txt", ""), ("inner/two.txt", "z")):
        with open(f"{root}/{name}", "w") as out:
            out.write(content)
    assert sorted(r.value for r in scan_text(spark, f"{root}/one.txt").collect()) == ["x", "y"]
    found = {os.path.basename(r.path): bytes(r.content) for r in scan_whole_files(spark, root).collect()}
    assert found == {"one.txt": b"x\ny\n", "empty.txt": b"", "two.txt": b"z"}


def test_only_one_stream_job_remembers_positions(spark, small_dir):
    root = tempfile.mkdtemp(prefix="realtime-")
    queries = runner.start_ad_jobs(lambda: read_stream_table(spark, small_dir, "ad_click_feed"), root)
    for query in queries.values():
        query.awaitTermination()
    deduplicating = {job for job, q in queries.items() for p in q.recentProgress for o in p["stateOperators"] if o["operatorName"] == "dedupe"}
    assert deduplicating == {"clicks"}
