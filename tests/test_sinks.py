"""Sinks: text layouts, quarantines and the key-value export."""

from __future__ import annotations

import glob
import json
import os
import tempfile

from clickflow.plans import ads, text, traffic
from clickflow.sinks.keyvalue import export_hash_fields
from clickflow.streaming import ads as sads


def _read_parts(folder: str) -> list[str]:
    lines = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            lines += fh.read().split("\n")[:-1]
    return lines


def test_word_count_text_is_sorted_tab_separated_and_unquoted(spark):
    # Made-up lines with quotes, commas, tabs and non-ASCII words.
    df = spark.createDataFrame([('say "hi", b\tc é',), ("b a",), ("",)], "line string")
    out = tempfile.mkdtemp(prefix="wc-")
    text.write_word_count(text.word_count(df), f"{out}/counts")
    lines = _read_parts(f"{out}/counts")
    words = [ln.rsplit("\t", 1)[0] for ln in lines]
    assert words == sorted(words, key=lambda w: w.encode("utf-8"))
    assert '"hi",\t1' in lines and "b\tc\t1" in lines and "\t1" in lines


def test_phone_flow_text(spark, small_dir):
    out = tempfile.mkdtemp(prefix="flow-")
    totals = traffic.phone_flow_job(spark, small_dir)
    traffic.write_phone_flow(totals, f"{out}/flow")
    lines = _read_parts(f"{out}/flow")
    assert len(lines) == totals.count()
    phones = [ln.split("\t")[0] for ln in lines]
    assert phones == sorted(phones)
    for ln in lines:
        _, up, down, total = ln.split("\t")
        assert int(up) + int(down) == int(total)


def test_feed_quarantine_keeps_raw_values(spark, odd_dir):
    feed = spark.read.parquet(f"{odd_dir}/ad_click_feed.parquet")
    bad = ads.quarantined_messages(feed)
    good = ads.valid_clicks(feed)
    positions = feed.select("kafka_partition", "kafka_offset").distinct().count()
    assert bad.count() + good.count() == positions
    reasons = {r.reason for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"null_value", "empty_value", "malformed_value"}


def test_stream_parse_writes_table_and_quarantine(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="parse-")
    from clickflow.sources.tables import read_stream_table

    q = sads.start_feed_parse(read_stream_table(spark, odd_dir, "ad_click_feed"), f"{root}/t", f"{root}/q", f"{root}/cp")
    q.awaitTermination()
    assert q.exception() is None
    batch_rows = ads.valid_clicks(spark.read.parquet(f"{odd_dir}/ad_click_feed.parquet")).count()
    assert spark.read.parquet(f"{root}/t").count() == batch_rows
    assert spark.read.parquet(f"{root}/q").where("value IS NULL OR value = ''").count() > 0


class FileClient:
    """A stand-in store client that appends each hset call to a file in ``folder``."""

    def __init__(self, folder: str):
        self.fh = open(os.path.join(folder, f"{os.getpid()}-{id(self)}.jsonl"), "a", encoding="utf-8")

    def hset(self, key, field, value):
        self.fh.write(json.dumps([key, field, value]) + "\n")

    def close(self):
        self.fh.close()


def test_key_value_export(spark):
    folder = tempfile.mkdtemp(prefix="kv-")
    rows = [("date:area:city:ads", f"2026-03-01_north_c{i}_1", str(i)) for i in range(50)]
    df = spark.createDataFrame(rows, "store_key string, field string, value string").repartition(4)
    export_hash_fields(df, lambda: FileClient(folder))
    written = []
    for path in glob.glob(os.path.join(folder, "*.jsonl")):
        with open(path, encoding="utf-8") as fh:
            written += [tuple(json.loads(ln)) for ln in fh]
    assert sorted(written) == sorted(rows)
