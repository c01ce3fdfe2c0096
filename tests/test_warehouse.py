"""Loads into the layered tables, in any order, repeated, corrected or failed. All rows are made up."""

from __future__ import annotations

import random
import tempfile
from itertools import product

import pytest
from pyspark.sql import functions as F

from clickflow.plans.warehouse import Warehouse, clean_detail, daily_summary, shop_activity_cube
from clickflow.sources.tables import CITY_INFO, USER_INFO, USER_VISIT_ACTION


def _action(load, day, user, category, time="10:00:00"):
    return (load, user, f"s{user}", 1, f"{day} {time}", None, category, 5, None, None, None, None, user % 3)


@pytest.fixture(scope="module")
def cities(spark):
    return spark.createDataFrame([(1, "a", " North "), (2, "b", "south")], CITY_INFO)


def _rows(warehouse, spark):
    return sorted(tuple(r) for r in warehouse.summary.read(spark).collect())


def test_order_and_repetition_of_loads_do_not_matter(spark, cities):
    rng = random.Random(2)
    loads = ["2026-03-01", "2026-03-02", "2026-03-03"]
    rows = [_action(load, rng.choice(loads[:i + 1]), rng.randrange(5), rng.randrange(4)) for i, load in enumerate(loads) for _ in range(20)]
    rows += rows[:5] + [_action("2026-03-02", "bad day", 1, 1)]
    actions = spark.createDataFrame(rows, USER_VISIT_ACTION).coalesce(1)
    want = sorted(tuple(r) for r in daily_summary(clean_detail(actions, cities)).collect())
    warehouse = Warehouse(tempfile.mkdtemp(prefix="warehouse-"))
    for load in ["2026-03-03", "2026-03-01", "2026-03-02", "2026-03-01"]:
        warehouse.load(actions, cities, load)
    assert _rows(warehouse, spark) == want
    assert [(r.date, r.reason) for r in warehouse.rejected.read(spark).collect()] == [("2026-03-02", "bad_action_time")]


def test_a_corrected_load_replaces_its_days_and_a_failed_one_changes_nothing(spark, cities):
    warehouse = Warehouse(tempfile.mkdtemp(prefix="warehouse-"))
    first = [_action("2026-03-02", "2026-03-01", 1, 7), _action("2026-03-02", "2026-03-02", 2, 7), _action("2026-03-01", "2026-03-02", 4, 7)]
    for load in ("2026-03-01", "2026-03-02"):
        warehouse.load(spark.createDataFrame(first, USER_VISIT_ACTION), cities, load)
    before = _rows(warehouse, spark)
    assert [(str(r[0]), r[1], r[3]) for r in before] == [("2026-03-01", "north", 1), ("2026-03-02", "north", 1), ("2026-03-02", "south", 1)]
    broken = spark.createDataFrame(first, USER_VISIT_ACTION).withColumn("page_id", F.raise_error("made-up failure").cast("long"))
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.load(broken, cities, "2026-03-02")
    assert _rows(warehouse, spark) == before
    warehouse.load(spark.createDataFrame([_action("2026-03-02", "2026-03-02", 1, 8)], USER_VISIT_ACTION), cities, "2026-03-02")
    assert [(str(r[0]), r[2]) for r in _rows(warehouse, spark)] == [("2026-03-02", "7"), ("2026-03-02", "8")]


def test_a_day_is_read_from_its_own_folders(spark, cities):
    warehouse = Warehouse(tempfile.mkdtemp(prefix="warehouse-"))
    for day in ("2026-03-01", "2026-03-02"):
        warehouse.load(spark.createDataFrame([_action(day, day, 1, 7)], USER_VISIT_ACTION), cities, day)
    files = warehouse.detail.read(spark).where(F.col("day") == "2026-03-02").inputFiles()
    assert files
    plan = warehouse.detail.read(spark).where(F.col("day") == "2026-03-02")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "write" in plan.split("PartitionFilters")[1]


def test_the_cube_counts_each_user_once_at_every_level_without_copying_rows(spark, cities, capsys):
    rng = random.Random(5)
    rows = [_action("2026-03-01", "2026-03-01", rng.randrange(9), rng.randrange(4), f"10:{i:02}:00") for i in range(60)]
    people = [(u, f"u{u}", f"n{u}", age, "x", g) for u, age, g in [(0, 25, "m"), (1, 31, "f"), (2, 38, "f"), (3, None, "m"), (4, 25, "male"), (4, 25, "f"), (4, 25, "m")]]
    users = spark.createDataFrame(people, USER_INFO)
    cube = shop_activity_cube(spark.createDataFrame(rows, USER_VISIT_ACTION), users, cities)
    area, gender = {1: "north", 2: "south"}, {"m": "male", "male": "male", "f": "female"}
    want = {}
    for row in rows:
        found = [(gender[p[5]], str(p[3] // 10 * 10) if p[3] else "unknown") for p in people if p[0] == row[1]] or [("unknown", "unknown")]
        for sex, age in found:
            for kept in product((True, False), repeat=4):
                key = tuple(v if k else None for v, k in zip((area.get(row[12], "unknown"), sex, age, str(row[6])), kept))
                clicks, who = want.setdefault(key, [0, set()])
                want[key] = [clicks + 1, who | {row[1]}]
    assert {tuple(r[:4]): (r.click_count, r.users) for r in cube.collect()} == {k: (n, len(who)) for k, (n, who) in want.items()}
    cube.explain()
    assert "count(distinct" not in capsys.readouterr().out
