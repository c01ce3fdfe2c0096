"""Physical plan properties the jobs rely on for scale."""

from __future__ import annotations

import os
import tempfile

import pytest

from clickflow.plans import clickstream, text, traffic
from clickflow.sources.files import scan_whole_files


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def actions(spark, sf_dir):
    return spark.read.parquet(f"{sf_dir}/user_visit_action.parquet")


def test_global_top10_is_a_take_ordered(actions):
    assert "TakeOrderedAndProject" in _plan(clickstream.category_top10(actions, task_id="t"))


def test_top_sessions_limit_groups_before_the_shuffle(actions):
    plan = _plan(clickstream.category_session_top10(actions, task_id="t"))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_bounds_are_pushed_into_the_scan(actions):
    plan = _plan(clickstream.category_top10(actions, "2026-03-02", "2026-03-09", task_id="t"))
    assert "PushedFilters: [IsNotNull(action_time), GreaterThanOrEqual(action_time,2026-03-02)" in plan


def test_scans_read_only_needed_columns(actions):
    plan = _plan(clickstream.category_top10(actions, task_id="t"))
    assert "ReadSchema: struct<click_category_id:bigint,order_category_ids:string,pay_category_ids:string>" in plan


@pytest.mark.parametrize("build", [
    lambda a, s, d: clickstream.category_top10(a, task_id="t"),
    lambda a, s, d: clickstream.category_session_top10(a, task_id="t"),
    lambda a, s, d: clickstream.page_conversion(a),
    lambda a, s, d: clickstream.page_avg_dwell(a),
    lambda a, s, d: text.word_count(s.read.parquet(f"{d}/word_lines.parquet")),
    lambda a, s, d: traffic.phone_flow(s.read.parquet(f"{d}/flow_log_lines.parquet")),
], ids=["category_top10", "category_session_top10", "page_conversion", "page_avg_dwell", "word_count", "phone_flow"])
def test_core_reports_stay_in_the_jvm(spark, sf_dir, actions, build):
    plan = _plan(build(actions, spark, sf_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_whole_file_scan_keeps_empty_files(spark):
    # Made-up landing folder: nested, empty, hidden and marker files.
    root = tempfile.mkdtemp(prefix="landing-")
    files = {"a.txt": b"hi\n", "sub/b.bin": bytes([0, 255, 1]), "empty": b"", "_skip": b"x", ".hidden": b"y"}
    for name, data in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(data)
    rows = {os.path.relpath(r.path.replace("file:", ""), root): bytes(r.content)
            for r in scan_whole_files(spark, root).collect()}
    assert rows == {"a.txt": b"hi\n", "sub/b.bin": bytes([0, 255, 1]), "empty": b""}
