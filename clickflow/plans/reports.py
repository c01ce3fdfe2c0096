"""The offline report run: one set of run conditions, four clickstream reports, one run id.

Run conditions (start and end bounds on the action time, the target page flow) come from a
small JSON document, for example ``{"startDate": "2026-03-01", "endDate": "2026-03-07",
"targetPageFlow": "1,2,3,4,5,6,7"}``; absent or blank bounds mean unbounded.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.functions.columns import action_day, is_strict_action_time
from clickflow.plans import clickstream
from clickflow.plans import reference_sql as _r
from clickflow.session import scratch_dir
from clickflow.sinks.files import append_report, has_report
from clickflow.sources.tables import read_table


@dataclass(frozen=True)
class RunConditions:
    start: str | None = None
    end: str | None = None
    flow: Sequence[int] = field(default_factory=lambda: list(clickstream.DEFAULT_FLOW))

    @classmethod
    def from_json(cls, text: str) -> RunConditions:
        doc = json.loads(text) if text and text.strip() else {}
        flow = doc.get("targetPageFlow") or ",".join(str(p) for p in clickstream.DEFAULT_FLOW)
        pages = [int(p) for p in str(flow).split(",") if p.strip()]
        return cls(doc.get("startDate") or None, doc.get("endDate") or None, pages)


def read_conditions(spark: SparkSession, path: str) -> RunConditions:
    """Read run conditions from a JSON document at ``path`` (any Hadoop file system)."""
    text = "\n".join(r.value for r in spark.read.text(path, wholetext=True).collect())
    return RunConditions.from_json(text)


def offline_reports(actions: DataFrame, conditions: RunConditions, run_id: str) -> dict[str, DataFrame]:
    """The four reports of a run by name."""
    start, end = conditions.start, conditions.end
    return {
        "category_top10": clickstream.category_top10(actions, start, end, run_id),
        "category_session_top10": clickstream.category_session_top10(actions, start, end, run_id),
        "page_conversion": clickstream.page_conversion(actions, conditions.flow, start, end),
        "page_avg_dwell": clickstream.page_avg_dwell(actions, start, end),
    }


def run_offline_reports(actions: DataFrame, conditions: RunConditions, output_dir: str,
                        task_id: str | None = None) -> DataFrame:
    """Append the four reports under one run id to ``<output_dir>/<report>``.

    Returns one row per report with the run id and the rows it appended, read back from the
    written tables. A run id is used once (see :func:`append_report`).
    """
    run_id = task_id or str(uuid.uuid4())
    summary = None
    for name, report in offline_reports(actions, conditions, run_id).items():
        written = (append_report(report, f"{output_dir}/{name}", run_id).agg(F.count("*").alias("rows"))
                   .select(F.lit(name).alias("report"), F.lit(run_id).alias("task_id"), "rows"))
        summary = written if summary is None else summary.unionByName(written)
    return summary


def store_weekly_conditions(actions: DataFrame, path: str, flow: Sequence[int] = clickstream.DEFAULT_FLOW) -> None:
    """Write one JSON document for each week, Monday to Sunday, that has actions: its run id, bounds and page flow."""
    monday = F.date_trunc("week", action_day("action_time")).cast("date")
    weeks = actions.where(is_strict_action_time("action_time")).select(monday.alias("monday")).distinct()
    bound = lambda day, time: F.concat(day.cast("string"), F.lit(f" {time}"))
    weeks.select(F.concat(F.lit("week-"), F.col("monday").cast("string")).alias("runId"), F.col("monday").cast("string").alias("weekStart"),
                 bound(F.col("monday"), "00:00:00").alias("startDate"), bound(F.date_add("monday", 6), "23:59:59").alias("endDate"),
                 F.lit(",".join(map(str, flow))).alias("targetPageFlow")).write.json(path)


def run_stored_conditions(actions: DataFrame, conditions_path: str, output_dir: str) -> None:
    """Make the reports of every stored run that the tables below ``output_dir`` don't hold yet.

    A run that is repeated, or taken up again after a failure, adds only what is missing.
    """
    spark = actions.sparkSession
    for row in spark.read.text(conditions_path).orderBy("value").collect():
        run_id = json.loads(row.value)["runId"]
        for name, report in offline_reports(actions, RunConditions.from_json(row.value), run_id).items():
            if not has_report(spark, f"{output_dir}/{name}", run_id):
                append_report(report, f"{output_dir}/{name}", run_id)


def compared_categories(spark: SparkSession, conditions_path: str, output_dir: str) -> DataFrame:
    """Top categories of every stored run with their rank in the run of the week before it that has one."""
    ranks = spark.read.parquet(f"{output_dir}/category_top10")
    runs = spark.read.schema("runId string, weekStart date").json(conditions_path)
    runs = runs.select(F.col("runId").alias("task_id"), F.col("weekStart").alias("week_start"), F.row_number().over(Window.orderBy("weekStart")).alias("run"))
    ranks = ranks.join(runs, "task_id").select("run", "week_start", "category_id", "rank", "click_count")
    before = ranks.select((F.col("run") + 1).alias("run"), "category_id", F.col("rank").alias("previous_rank"))
    return ranks.join(before, ["run", "category_id"], "left").select("week_start", "category_id", "rank", "previous_rank", "click_count")


def weekly_reports_compared_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store the conditions of all weeks below ``root``, make their reports, and compare the top categories."""
    root, actions = root or scratch_dir(spark, "weekly_reports"), read_table(spark, data_dir, "user_visit_action")
    store_weekly_conditions(actions, f"{root}/conditions")
    run_stored_conditions(actions, f"{root}/conditions", root)
    return compared_categories(spark, f"{root}/conditions", root)


def offline_report_entry_job(spark: SparkSession, data_dir: str, conditions_path: str | None = None) -> DataFrame:
    """Run the four reports on the action table under one fresh run id."""
    conditions = read_conditions(spark, conditions_path) if conditions_path else RunConditions()
    return run_offline_reports(read_table(spark, data_dir, "user_visit_action"), conditions,
                               scratch_dir(spark, "offline_reports"))


WEEKLY_REPORTS_COMPARED_SQL = f"""
WITH runs AS (SELECT week_start, lag(week_start) OVER (ORDER BY week_start) AS before
              FROM (SELECT DISTINCT CAST(date_trunc('week', CAST(substr(action_time, 1, 10) AS DATE)) AS DATE) AS week_start
                    FROM user_visit_action WHERE {_r.strict_time('action_time')})),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY {_r.RANK_ORDER}) AS rank
                FROM (SELECT {_r.kind_counts('week_start, category_id')}
                      FROM {_r.category_events_from(
                          "(SELECT a.*, week_start FROM user_visit_action a JOIN runs ON action_time >= strftime(week_start, '%Y-%m-%d 00:00:00') "
                          "AND action_time <= strftime(week_start + 6, '%Y-%m-%d 23:59:59'))", 'week_start')}
                      GROUP BY week_start, category_id) QUALIFY rank <= 10)
SELECT r.week_start, r.category_id, CAST(r.rank AS INTEGER) AS rank, CAST(p.rank AS INTEGER) AS previous_rank, r.click_count
FROM ranked r JOIN runs USING (week_start) LEFT JOIN ranked p ON p.week_start = before AND p.category_id = r.category_id"""
