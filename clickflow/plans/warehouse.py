"""Layered clickstream tables, updated load by load, and reports that need clean detail.

Raw actions arrive in loads. A load sets malformed rows aside, stores clean detail by action day, and
works out the daily summary anew for the days that it touches. Loading again replaces what the same load
brought before, so neither the order nor the repetition of loads matters.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.functions.columns import action_day, is_strict_action_time
from clickflow.plans import reference_sql as _r
from clickflow.plans.actions import normalised_gender, rejected_actions
from clickflow.plans.clickstream import category_events, normalised_area
from clickflow.session import scratch_dir
from clickflow.sinks.versions import VersionedTable
from clickflow.sources.tables import USER_VISIT_ACTION, read_table

_DETAIL = T.StructType([*USER_VISIT_ACTION.fields, T.StructField("day", T.DateType()), T.StructField("area", T.StringType())])
_REJECTED = T.StructType([*USER_VISIT_ACTION.fields, T.StructField("reason", T.StringType())])
_SUMMARY = T.StructType([T.StructField("day", T.DateType()), T.StructField("area", T.StringType()), T.StructField("category_id", T.StringType()),
                         *[T.StructField(c, T.LongType()) for c in ("click_count", "order_count", "pay_count", "users", "sessions")]])


def clean_detail(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Well-timed actions, each once, with their ``day`` and sales ``area`` ('unknown' without a known city)."""
    rows = actions.where(is_strict_action_time("action_time")).distinct().withColumn("day", action_day("action_time"))
    areas = cities.select("city_id", normalised_area().alias("area"))
    return rows.join(areas, "city_id", "left").fillna("unknown", ["area"])


def _kind_totals():
    return [F.count_if(F.col("kind") == kind).alias(f"{kind}_count") for kind in ("click", "order", "pay")]


def daily_summary(detail: DataFrame) -> DataFrame:
    """Category ids of each kind per day, area and category, with the different users and sessions behind them."""
    events = category_events(detail, keep=("day", "area", "user_id", "session_id"))
    return events.groupBy("day", "area", "category_id").agg(
        *_kind_totals(), F.count_distinct("user_id").alias("users"), F.count_distinct("session_id").alias("sessions"))


@dataclass(frozen=True)
class Warehouse:
    """The tables below ``root``: ``rejected`` and ``detail`` by load date, ``summary`` by action day."""

    root: str

    @property
    def rejected(self) -> VersionedTable:
        return VersionedTable(f"{self.root}/rejected", _REJECTED, ("date",))

    @property
    def detail(self) -> VersionedTable:
        return VersionedTable(f"{self.root}/detail", _DETAIL, ("date", "day"))

    @property
    def summary(self) -> VersionedTable:
        return VersionedTable(f"{self.root}/summary", _SUMMARY, ("day",))

    def load(self, actions: DataFrame, cities: DataFrame, date: str) -> None:
        """Load the actions of one load ``date``. After a failure, load the date again.

        The days of the summary are worked out from all loads that hold rows of them; other days aren't read.
        """
        spark, rows = actions.sparkSession, actions.where(F.col("date") == date)
        self.rejected.replace(rejected_actions(rows), [date])
        # A corrected load may leave days that it had before, so these are worked out anew as well.
        days = self.detail.inner_values(spark, date)
        self.detail.replace(clean_detail(rows, cities), [date])
        days |= self.detail.inner_values(spark, date)
        if days:
            self.summary.replace(daily_summary(self.detail.read(spark).where(F.col("day").isin(sorted(days)))), days)


def shop_activity_cube(actions: DataFrame, users: DataFrame, cities: DataFrame) -> DataFrame:
    """Clicks, orders, payments and users at every level of area, gender, age group and category.

    Columns that a row sums over are null. A user counts once at every level. To see this without a copy of all rows for each
    level, one row of each user is marked for every set of values; the levels then add up marks of a small table.
    """
    decade = F.when(F.col("age").between(1, 119), (F.floor(F.col("age") / 10) * 10).cast("string")).otherwise("unknown")
    people = users.groupBy("user_id", normalised_gender().alias("gender"), decade.alias("age_group")).agg(F.count("*").alias("copies"))
    events = category_events(clean_detail(actions, cities), keep=("area", "user_id"))
    counts = events.groupBy("area", "category_id", "user_id").agg(*_kind_totals())
    rows = _mark_users(counts, "area", "category_id").join(_mark_users(people, "gender", "age_group"), "user_id", "left")
    rows = rows.fillna("unknown", ["gender", "age_group"]).fillna(1, ["copies"]).fillna(True)
    levels, kinds = ("area", "gender", "age_group", "category_id"), ("click_count", "order_count", "pay_count")
    users = []
    for level in range(16):  # as grouping_id() numbers them: its bits tell the columns that are summed over
        over = [c for i, c in enumerate(levels) if level >> (3 - i) & 1]
        marks = [F.col(_mark(c)) for c in ([c for c in pair if c in over] for pair in (("area", "category_id"), ("gender", "age_group"))) if c]
        users.append(F.count_if(reduce(Column.__and__, marks, F.col("user_id").isNotNull())).alias(f"users_{level}"))
    finest = rows.groupBy(*levels).agg(*[F.sum(F.col(c) * F.col("copies")).alias(c) for c in kinds], *users)
    cube = finest.cube(*levels).agg(F.grouping_id().cast("int").alias("level"), *[F.sum(c).alias(c) for c in kinds],
                                    F.array(*[F.sum(f"users_{level}") for level in range(16)]).alias("users"))
    return cube.select(*levels, *kinds, F.get("users", "level").alias("users")).where("users > 0")


def _mark(over: Sequence[str]) -> str:
    return "_".join(["first_over", *over])


def _mark_users(rows: DataFrame, a: str, b: str) -> DataFrame:
    """Mark one row of each user, of each user and ``a``, and of each user and ``b``; user, ``a`` and ``b`` together are unique."""
    for kept, over in (((), (a, b)), ((a,), (b,)), ((b,), (a,))):
        rows = rows.withColumn(_mark(over), F.row_number().over(Window.partitionBy("user_id", *kept).orderBy(*over)) == 1)
    return rows


def clickstream_warehouse_build_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Bring the action table into the warehouse at ``root``, one load date after another; return the daily summary."""
    actions, cities = read_table(spark, data_dir, "user_visit_action"), read_table(spark, data_dir, "city_info")
    warehouse = Warehouse(root or scratch_dir(spark, "warehouse"))
    for row in actions.select("date").distinct().orderBy("date").collect():
        warehouse.load(actions, cities, row.date)
    return warehouse.summary.read(spark)


def shop_activity_cube_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop_activity_cube(*[read_table(spark, data_dir, name) for name in ("user_visit_action", "user_info", "city_info")])


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# ---------------------------------------------------------------------------------------------

_CLEAN = f"""(SELECT a.*, CAST(substr(action_time, 1, 10) AS DATE) AS day, coalesce(lower(trim(c.area)), 'unknown') AS area
              FROM (SELECT DISTINCT * FROM user_visit_action WHERE {_r.strict_time('action_time')}) a LEFT JOIN city_info c ON a.city_id = c.city_id)"""

CLICKSTREAM_WAREHOUSE_BUILD_SQL = f"""
SELECT {_r.kind_counts('day, area, category_id')}, count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions
FROM {_r.category_events_from(_CLEAN, 'day, area, user_id, session_id')} GROUP BY day, area, category_id"""

SHOP_ACTIVITY_CUBE_SQL = f"""
SELECT {_r.kind_counts('area, gender, age_group, category_id')}, count(DISTINCT user_id) AS users
FROM (SELECT e.*, CASE WHEN lower(trim(u.gender)) IN ('m', 'male') THEN 'male' WHEN lower(trim(u.gender)) IN ('f', 'female') THEN 'female'
                       ELSE 'unknown' END AS gender,
             CASE WHEN u.age BETWEEN 1 AND 119 THEN CAST(u.age // 10 * 10 AS VARCHAR) ELSE 'unknown' END AS age_group
      FROM {_r.category_events_from(_CLEAN, 'area, user_id')} e LEFT JOIN user_info u ON e.user_id = u.user_id)
GROUP BY CUBE (area, gender, age_group, category_id) HAVING count(*) > 0"""
