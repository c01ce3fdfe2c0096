"""Landing files, report runs and the search index on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clickflow.functions.text import _fold_words
from clickflow.plans import reports, text
from clickflow.plans.landing import HEADER, LandingTables, load_landing_files
from clickflow.sinks.files import append_report
from clickflow.sources.tables import SMALL_FILES, USER_VISIT_ACTION, WORD_LINES

T0 = dt.datetime(2026, 3, 1, 10)


def _files(spark, *files):
    return spark.createDataFrame([(f"/in/{name}", T0 + dt.timedelta(seconds=s), content) for name, s, content in files], SMALL_FILES)


def test_content_is_loaded_once_over_all_deliveries(spark):
    tables = LandingTables(tempfile.mkdtemp(prefix="landing-"))
    body = f"{HEADER}\n1,a,-5\n1,a,-5\nx,b,1\n2,,99999999999999999999\n3,c,4\r\n\n4,,7\n".encode()
    first = _files(spark, ("b.txt", 5, body), ("a.txt", 9, body), (".hidden", 0, body), ("wide.csv", 0, f"{HEADER},more\n1,2,3".encode()),
                   ("bytes", 0, b"\xff\xfe"), ("only header", 0, HEADER.encode()))
    second = _files(spark, ("c.txt", 0, body), ("new.txt", 1, f"{HEADER}\n9,z,9".encode()))
    records = lambda: sorted(tuple(r) for r in tables.records.read(spark).drop("load").collect())
    load_landing_files(first, tables, "monday")
    want = [("/in/b.txt", 2, 1, "a", -5), ("/in/b.txt", 3, 1, "a", -5), ("/in/b.txt", 8, 4, "", 7)]
    assert records() == want
    assert sorted((r.path, r.line_no) for r in tables.bad_lines.read(spark).collect()) == [("/in/b.txt", n) for n in (4, 5, 6, 7)]
    for load, files in (("tuesday", second), ("monday", first), ("tuesday", second)):
        load_landing_files(files, tables, load)
        assert records() == want + [("/in/new.txt", 2, 9, "z", 9)]
    assert {r.path: r.reason for r in tables.files.read(spark).where("load = 'monday'").collect()} == {
        "/in/b.txt": None, "/in/only header": None, "/in/a.txt": "same content as another file", "/in/wide.csv": "no header", "/in/bytes": "not UTF-8"}
    assert {r.path: r.reason for r in tables.files.read(spark).where("load = 'tuesday'").collect()} == {"/in/c.txt": "loaded before", "/in/new.txt": None}


def test_a_failed_report_can_be_written_again(spark):
    path = tempfile.mkdtemp(prefix="reports-") + "/table"
    rows = spark.range(3).select(F.lit("one").alias("task_id"), "id")
    with pytest.raises(Exception, match="made-up failure"):
        append_report(rows.withColumn("id", F.raise_error("made-up failure").cast("long")), path, "one")
    assert append_report(rows, path, "one").count() == 3
    assert spark.read.parquet(path).count() == 3


def test_repeated_weekly_runs_add_nothing(spark):
    root = tempfile.mkdtemp(prefix="weekly-")
    action = lambda day, category: (day, 1, "s", 1, f"{day} 10:00:00", None, category, 1, None, None, None, None, 1)
    actions = spark.createDataFrame([action("2026-03-02", 5), action("2026-03-08", 5), action("2026-03-03", 6), action("2026-03-20", 6)], USER_VISIT_ACTION)
    reports.store_weekly_conditions(actions, f"{root}/conditions")
    for _ in range(2):
        reports.run_stored_conditions(actions, f"{root}/conditions", root)
        found = sorted((str(r.week_start), r.category_id, r.rank, r.previous_rank, r.click_count) for r in reports.compared_categories(spark, f"{root}/conditions", root).collect())
        assert found == [("2026-03-02", "5", 1, None, 2), ("2026-03-02", "6", 2, None, 1), ("2026-03-16", "6", 1, 2, 1)]
        assert {r.task_id for r in spark.read.parquet(f"{root}/page_avg_dwell").select("task_id").distinct().collect()} <= {"week-2026-03-02", "week-2026-03-16"}


def test_the_index_counts_words_per_file(spark, small_dir):
    lines = spark.read.schema(WORD_LINES).parquet(f"{small_dir}/word_lines.parquet")
    rows = lines.collect() + [("empty", 1, " ")]
    lines = lines.unionByName(spark.createDataFrame(rows[-1:], WORD_LINES))
    want, held = Counter(), defaultdict(set)
    for path, _, line in rows:
        for word in _fold_words(line):
            want[word, path] += 1
            held[word].add(path)
    files = len({path for path, *_ in rows})
    path = tempfile.mkdtemp(prefix="index-") + "/index"
    text.write_search_index(text.search_index(lines), path)
    found = spark.read.parquet(path).collect()
    assert {(r.word, r.path): r.occurrences for r in found} == want
    assert all(r.files == len(held[r.word]) and abs(r.weight - r.occurrences * math.log(files / r.files)) < 1e-9 for r in found)
    word = max(held, key=lambda w: (len(w), w))
    hits = text.find_word(spark, path, f" {word.upper()}, ")
    assert {r.path for r in hits.collect()} == held[_fold_words(word.upper())[0]]
    plan = hits._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan and "PushedFilters: [IsNotNull(word), EqualTo(word" in plan
