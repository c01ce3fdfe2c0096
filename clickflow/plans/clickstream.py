"""Clickstream reports over ``user_visit_action``.

* category rankings: clicks, then orders, then payments per product category;
* top sessions and products inside the top categories;
* page-to-page hops, conversion rates and dwell times within sessions.

A row is a *click* when ``click_category_id`` is neither null nor -1, else an *order* when it
carries an order list, else a *pay* when it carries a pay list: one kind per row. Order and
pay lists are split on commas with trailing empty pieces dropped and each piece kept exactly
as written, so ``"1,1, 2"`` yields categories ``1``, ``1`` and `` 2``.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickflow.functions.columns import (
    action_day,
    is_strict_action_time,
    split_dropping_trailing,
)
from clickflow.functions.text import WHITE_SPACE
from clickflow.operators.joins import join_bounded, semi_join_bounded
from clickflow.operators.ranking import top_n, top_n_per_group
from clickflow.operators.sequences import with_next
from clickflow.plans import reference_sql as _r
from clickflow.session import scratch_dir, ship_package
from clickflow.sinks.files import append_report
from clickflow.sources.tables import read_table

#: Page flow used when none is given: pages 1 to 7 in order.
DEFAULT_FLOW = (1, 2, 3, 4, 5, 6, 7)
#: Run id used by the ``*_job`` entry points when the caller passes none.
DEFAULT_TASK_ID = "manual"

logger = logging.getLogger(__name__)


def is_click() -> Column:
    """A click: ``click_category_id`` neither null nor -1."""
    return F.col("click_category_id").isNotNull() & (F.col("click_category_id") != -1)


def _blank(v: str | None) -> bool:
    return v is None or not str(v).strip()


def in_time_range(actions: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Keep rows whose ``action_time``, compared as text, lies in ``[start, end]``.

    A null or blank bound is ignored. Text comparison means a date-only ``end`` such as
    ``2026-03-05`` excludes that whole day while a date-only ``start`` includes it. The filter
    compares the stored column with string literals, so it is pushed into the Parquet scan.
    """
    if not _blank(start):
        actions = actions.where(F.col("action_time") >= F.lit(start))
    if not _blank(end):
        actions = actions.where(F.col("action_time") <= F.lit(end))
    return actions


def action_kind() -> Column:
    """``'click'``, ``'order'``, ``'pay'`` or null under the one-kind-per-row rule."""
    return (F.when(is_click(), F.lit("click"))
            .when(F.col("order_category_ids").isNotNull(), F.lit("order"))
            .when(F.col("pay_category_ids").isNotNull(), F.lit("pay")))


def _category_ids() -> Column:
    return (F.when(is_click(), F.array(F.col("click_category_id").cast("string")))
            .when(F.col("order_category_ids").isNotNull(),
                  split_dropping_trailing("order_category_ids", ","))
            .when(F.col("pay_category_ids").isNotNull(),
                  split_dropping_trailing("pay_category_ids", ",")))


def category_events(actions: DataFrame, keep: Sequence[str] = ("session_id", "user_id", "action_time")) -> DataFrame:
    """One row per category an action touches, with the action ``kind``.

    A click gives its category; an order or pay gives one row per list piece. Rows of no kind
    give nothing. ``keep`` names the input columns copied to every output row.
    """
    return (actions.select(*keep, action_kind().alias("kind"), _category_ids().alias("_ids"))
            .where(F.col("kind").isNotNull())
            .select(*keep, "kind", F.explode("_ids").alias("category_id")))


def _count_kinds(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (events.groupBy(*keys, "category_id")
            .agg(F.count_if(F.col("kind") == "click").alias("click_count"),
                 F.count_if(F.col("kind") == "order").alias("order_count"),
                 F.count_if(F.col("kind") == "pay").alias("pay_count")))


def rank_order() -> list[Column]:
    """Clicks, then orders, then payments descending; category id ascending as text."""
    return [F.col("click_count").desc(), F.col("order_count").desc(),
            F.col("pay_count").desc(), F.col("category_id").asc()]


def category_counts(actions: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Click, order and pay counts of every category that occurs at least once.

    One scan and one aggregation; the partial aggregate runs before the shuffle, so each task
    sends one row per category it saw however skewed the categories are.
    """
    events = category_events(in_time_range(actions, start, end), keep=())
    return _count_kinds(events, [])


def category_top10(actions: DataFrame, start: str | None = None, end: str | None = None,
                   task_id: str | None = None, n: int = 10) -> DataFrame:
    """The ``n`` categories with most clicks, then orders, then payments, ties by id as text.

    ``task_id`` stamps every row with one run id (a fresh UUID when not given).
    """
    run_id = task_id if task_id is not None else str(uuid.uuid4())
    ranked = top_n(category_counts(actions, start, end), rank_order(), n)
    return ranked.select(F.lit(run_id).alias("task_id"), F.col("rank").cast("int"),
                         "category_id", "click_count", "order_count", "pay_count")


def _top_category_ids(actions: DataFrame, start: str | None, end: str | None, n: int) -> DataFrame:
    return category_top10(actions, start, end, task_id="", n=n).select("category_id")


def _clicks(actions: DataFrame) -> DataFrame:
    return actions.where(is_click()).withColumn("category_id", F.col("click_category_id").cast("string"))


def category_session_top10(actions: DataFrame, start: str | None = None, end: str | None = None,
                           task_id: str | None = None, n: int = 10,
                           counted: tuple[Observation, Observation] | None = None) -> DataFrame:
    """For each top-``n`` category, the ``n`` sessions with most clicks on it.

    The top categories are a list of at most ``n`` ids, so they are broadcast and the semi
    join drops other clicks before the (category, session) aggregation shuffles anything.
    ``counted`` observes the number of ``rows`` before and after that join, in the same pass.
    """
    run_id = task_id if task_id is not None else str(uuid.uuid4())
    in_range = in_time_range(actions, start, end)
    top = _top_category_ids(actions, start, end, n)
    clicks = _clicks(in_range).select("category_id", "session_id")
    if counted:
        clicks = clicks.observe(counted[0], F.count("*").alias("rows"))
    clicks = semi_join_bounded(clicks, top, "category_id", max_rows=n)
    if counted:
        clicks = clicks.observe(counted[1], F.count("*").alias("rows"))
    counts = clicks.groupBy("category_id", "session_id").agg(F.count("*").alias("click_count"))
    ranked = top_n_per_group(counts, ["category_id"],
                             [F.col("click_count").desc(), F.col("session_id").asc()], n)
    return ranked.select(F.lit(run_id).alias("task_id"), "category_id", F.col("rank").cast("int"),
                         "session_id", "click_count")


def click_filter_counts(actions: DataFrame, start: str | None = None, end: str | None = None,
                        n: int = 10) -> DataFrame:
    """Row counts at each stage of the top-category session report, in one pass.

    ``rows_in_range``, then ``click_rows`` among them, then ``top_category_click_rows``.
    """
    in_range = in_time_range(actions, start, end)
    top = _top_category_ids(actions, start, end, n).withColumn("_top", F.lit(True))
    tagged = join_bounded(
        in_range.select(is_click().alias("_click"),
                        F.when(is_click(), F.col("click_category_id").cast("string")).alias("category_id")),
        top, "category_id", "left", max_rows=n)
    return tagged.agg(F.count("*").alias("rows_in_range"),
                      F.count_if(F.col("_click")).alias("click_rows"),
                      F.count_if(F.col("_click") & F.col("_top").isNotNull()).alias("top_category_click_rows"))


def category_products_top10(actions: DataFrame, start: str | None = None, end: str | None = None,
                            n: int = 10) -> DataFrame:
    """For each top-``n`` category, its ``n`` most clicked products, ties by product id."""
    in_range = in_time_range(actions, start, end)
    top = _top_category_ids(actions, start, end, n)
    clicks = semi_join_bounded(_clicks(in_range).select("category_id", F.col("click_product_id").alias("product_id")),
                               top, "category_id", max_rows=n)
    counts = clicks.groupBy("category_id", "product_id").agg(F.count("*").alias("clicks"))
    ranked = top_n_per_group(counts, ["category_id"],
                             [F.col("clicks").desc(), F.col("product_id").asc_nulls_last()], n)
    return ranked.select("category_id", F.col("rank").cast("int"), "product_id", "clicks")


def category_conversion_rates(actions: DataFrame) -> DataFrame:
    """Per category: counts, orders per click and payments per order (null on a zero divisor)."""
    counts = category_counts(actions)
    return counts.select(
        "category_id", "click_count", "order_count", "pay_count",
        F.try_divide(F.col("order_count").cast("double"), F.nullif(F.col("click_count"), F.lit(0))).alias("order_rate"),
        F.try_divide(F.col("pay_count").cast("double"), F.nullif(F.col("order_count"), F.lit(0))).alias("pay_rate"))


def daily_category_top10(actions: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` categories of each day (day of a well-formed ``action_time``)."""
    timed = actions.where(is_strict_action_time("action_time")).withColumn("day", action_day("action_time"))
    counts = _count_kinds(category_events(timed, keep=("day",)), ["day"])
    ranked = top_n_per_group(counts, ["day"], rank_order(), n)
    return ranked.select("day", F.col("rank").cast("int"), "category_id", "click_count", "order_count", "pay_count")


def normalised_area(c: str | Column = "area") -> Column:
    """Area names trimmed of white space and lower-cased."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(col, F.lit(WHITE_SPACE)))


def area_category_top10(actions: DataFrame, cities: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` categories of each sales area; actions in unknown cities are ignored.

    Counts are taken per (city, category) first, so the city join sees one row per pair; the
    city table is joined without a hint and broadcast only after Spark checks its size.
    """
    city_area = cities.select("city_id", normalised_area().alias("area"))
    per_city = _count_kinds(category_events(actions, keep=("city_id",)), ["city_id"])
    located = per_city.join(city_area, "city_id", "inner")
    counts = located.groupBy("area", "category_id").agg(
        *[F.sum(c).alias(c) for c in ("click_count", "order_count", "pay_count")])
    ranked = top_n_per_group(counts, ["area"], rank_order(), n)
    return ranked.select("area", F.col("rank").cast("int"), "category_id", "click_count", "order_count", "pay_count")


def area_products_top3(actions: DataFrame, cities: DataFrame, products: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most clicked products of each area, with their names."""
    city_area = cities.select("city_id", normalised_area().alias("area"))
    per_city = (actions.where(is_click())
                .groupBy("city_id", F.col("click_product_id").alias("product_id"))
                .agg(F.count("*").alias("n")))
    counts = (per_city.join(city_area, "city_id", "inner")
              .groupBy("area", "product_id").agg(F.sum("n").alias("clicks")))
    ranked = top_n_per_group(counts, ["area"], [F.col("clicks").desc(), F.col("product_id").asc_nulls_last()], n)
    names = products.select("product_id", "product_name")
    return (join_bounded(ranked, names, "product_id", "left", max_rows=None)
            .select("area", F.col("rank").cast("int"), "product_id", "product_name", "clicks"))


# ---------------------------------------------------------------------------------------------
# Sessions: hops and dwell
# ---------------------------------------------------------------------------------------------

def sequenced_actions(actions: DataFrame) -> DataFrame:
    """Rows that take part in session ordering: a page and a well-formed action time."""
    return actions.where(F.col("page_id").isNotNull() & is_strict_action_time("action_time"))


def _minute(c: str = "action_time") -> Column:
    return F.substring(F.col(c), 1, 16)


def session_steps(actions: DataFrame) -> DataFrame:
    """Each kept action with the page and time of the next action of its session.

    Sessions are ordered by ``action_time`` then ``page_id``; rows equal in both are
    interchangeable for hops and dwell. Sessions are cut by minute for the window, so one
    very long session is spread over many tasks.
    """
    kept = sequenced_actions(actions).select("session_id", "action_time", "page_id")
    return with_next(kept, ["session_id"], ["action_time", "page_id"], ["action_time", "page_id"],
                     split=_minute())


def session_hops(actions: DataFrame) -> DataFrame:
    """One row per kept action that has a successor: its page and the next page."""
    steps = session_steps(actions).where("has_next")
    return steps.select("session_id", "action_time", F.col("page_id").alias("from_page"),
                        F.col("next_page_id").alias("to_page"))


def _millis(c: str) -> Column:
    return F.unix_millis(F.try_to_timestamp(F.concat(F.col(c), F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")))


def action_dwell(actions: DataFrame) -> DataFrame:
    """Milliseconds from each kept action to the next action of its session."""
    steps = session_steps(actions).where("has_next")
    return steps.select("session_id", "page_id", "action_time",
                        (_millis("next_action_time") - _millis("action_time")).alias("dwell_ms"))


def page_avg_dwell(actions: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Mean dwell per page, rounded down; a session's last action has no dwell."""
    dwell = action_dwell(in_time_range(actions, start, end))
    return (dwell.groupBy("page_id")
            .agg(F.expr("sum(dwell_ms) div count(dwell_ms)").alias("avg_dwell_ms")))


def page_avg_dwell_daily(actions: DataFrame) -> DataFrame:
    """Dwell count and mean per (day of the starting action, page)."""
    dwell = action_dwell(actions).withColumn("day", action_day("action_time"))
    return (dwell.groupBy("day", "page_id")
            .agg(F.count("*").alias("dwell_count"),
                 F.expr("sum(dwell_ms) div count(dwell_ms)").alias("avg_dwell_ms")))


def flow_pairs(spark: SparkSession, flow: Sequence[int]) -> DataFrame:
    """Distinct adjacent pairs of a page flow as ``(from_page, to_page)`` rows."""
    pairs = sorted({(int(a), int(b)) for a, b in zip(flow, flow[1:])})
    return spark.createDataFrame(pairs, "from_page bigint, to_page bigint")


def _hop_rates(steps: DataFrame) -> DataFrame:
    """Hops per page pair, with the visits of the first page and the rate of the two.

    One pass over the steps: a page's visits are the sum of its hops and of the steps that
    end a session there, taken over one row per page pair.
    """
    counts = steps.groupBy(F.col("page_id").alias("from_page"), F.col("next_page_id").alias("to_page"), "has_next") \
        .agg(F.count("*").alias("hops"))
    visits = F.sum("hops").over(Window.partitionBy("from_page"))
    return (counts.withColumn("visits", visits).where("has_next")
            .select("from_page", "to_page", "hops", "visits", (F.col("hops") / F.col("visits")).alias("conversion_rate")))


def page_conversion(actions: DataFrame, flow: Sequence[int] = DEFAULT_FLOW,
                    start: str | None = None, end: str | None = None) -> DataFrame:
    """Single-hop conversion ``hops(a -> b) / visits(a)`` for adjacent pairs of ``flow``.

    Hops are formed over all pages before the flow filter, so a detour breaks a hop. The flow
    pairs are bounded by the flow's length and broadcast.
    """
    steps = session_steps(in_time_range(actions, start, end))
    rates = _hop_rates(steps.where(F.col("page_id").isin([int(p) for p in flow])))
    return semi_join_bounded(rates, flow_pairs(actions.sparkSession, flow), ["from_page", "to_page"], max_rows=len(flow))


def page_transition_matrix(actions: DataFrame) -> DataFrame:
    """Hop counts and conversion rates for every observed page pair."""
    return _hop_rates(session_steps(actions))


# ---------------------------------------------------------------------------------------------
# Approximate reports: bounded memory per task, mergeable partial results
# ---------------------------------------------------------------------------------------------

def approx_distinct_users_per_category(actions: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Sketched distinct clicking users per category (HLL, about 0.8% standard error).

    The sketch starts as an exact list of hashed users, so small counts come out exact.
    """
    clicks = _clicks(actions)
    return clicks.groupBy("category_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("approx_users"))


def approx_dwell_quantiles(actions: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Exact dwell count and approximate 50th, 90th and 99th percentile dwell per page.

    Each percentile is an observed dwell whose rank is within ``1 / accuracy`` of the
    requested rank (Greenwald-Khanna summaries merged across tasks).
    """
    dwell = action_dwell(actions)
    q = F.percentile_approx("dwell_ms", [0.5, 0.9, 0.99], accuracy)
    return (dwell.groupBy("page_id").agg(F.count("*").alias("dwell_count"), q.alias("_q"))
            .select("page_id", "dwell_count", F.col("_q")[0].alias("p50_ms"),
                    F.col("_q")[1].alias("p90_ms"), F.col("_q")[2].alias("p99_ms")))


def approx_category_session_top10(actions: DataFrame, n: int = 10, capacity: int = 1000) -> DataFrame:
    """Top sessions of each top category from a one-pass Misra-Gries summary.

    Each task keeps at most ``capacity`` session counters per category, so each estimate is
    at most ``clicks of the category / (capacity + 1)`` below the exact count and every
    session clearly above the tenth is kept. The top categories themselves are exact.
    """
    from clickflow.operators.sketches import heavy_hitters

    top = _top_category_ids(actions, None, None, n)
    clicks = semi_join_bounded(_clicks(actions).select("category_id", "session_id"), top, "category_id", max_rows=n)
    counts = heavy_hitters(clicks, "session_id", ["category_id"], capacity=capacity)
    ranked = top_n_per_group(counts, ["category_id"],
                             [F.col("approx_count").desc(), F.col("session_id").asc()], n)
    return ranked.select("category_id", "session_id", F.col("approx_count").alias("approx_clicks"))


# ---------------------------------------------------------------------------------------------
# Entry points reading the tables from a folder
# ---------------------------------------------------------------------------------------------

def _actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_visit_action")


def category_top10_job(spark: SparkSession, data_dir: str, start: str | None = None,
                       end: str | None = None, task_id: str = DEFAULT_TASK_ID,
                       tables_dir: str | None = None) -> DataFrame:
    """Append the ranking to table ``category_top10`` below ``tables_dir`` and return the run's rows.

    Without ``tables_dir`` the tables lie in a fresh folder of the session's shared one.
    """
    report = category_top10(_actions(spark, data_dir), start, end, task_id)
    return append_report(report, f"{tables_dir or scratch_dir(spark, 'reports')}/category_top10", task_id)


def category_session_top10_job(spark: SparkSession, data_dir: str, start: str | None = None,
                               end: str | None = None, task_id: str = DEFAULT_TASK_ID,
                               tables_dir: str | None = None) -> DataFrame:
    """Append the sessions to table ``category_session_top10`` and log how many clicks were kept."""
    clicks, kept = Observation(), Observation()
    report = category_session_top10(_actions(spark, data_dir), start, end, task_id, counted=(clicks, kept))
    stored = append_report(report, f"{tables_dir or scratch_dir(spark, 'reports')}/category_session_top10", task_id)
    logger.info("run %s: %s clicks, %s of them in the top categories", task_id, clicks.get["rows"], kept.get["rows"])
    return stored


def category_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_counts(_actions(spark, data_dir))


def category_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_events(_actions(spark, data_dir))


def click_filter_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return click_filter_counts(_actions(spark, data_dir))


def category_products_top10_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_products_top10(_actions(spark, data_dir))


def category_conversion_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_conversion_rates(_actions(spark, data_dir))


def daily_category_top10_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_category_top10(_actions(spark, data_dir))


def area_category_top10_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_category_top10(_actions(spark, data_dir), read_table(spark, data_dir, "city_info"))


def area_products_top3_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_products_top3(_actions(spark, data_dir), read_table(spark, data_dir, "city_info"),
                              read_table(spark, data_dir, "product_info"))


def session_hops_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_hops(_actions(spark, data_dir))


def action_dwell_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return action_dwell(_actions(spark, data_dir))


def page_avg_dwell_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_avg_dwell(_actions(spark, data_dir))


def page_avg_dwell_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_avg_dwell_daily(_actions(spark, data_dir))


def page_conversion_job(spark: SparkSession, data_dir: str,
                        flow: Sequence[int] = DEFAULT_FLOW, start: str | None = None, end: str | None = None,
                        task_id: str = DEFAULT_TASK_ID, tables_dir: str | None = None) -> DataFrame:
    """Append the rates to table ``page_conversion`` under the run id and return them."""
    report = page_conversion(_actions(spark, data_dir), flow, start, end)
    return append_report(report, f"{tables_dir or scratch_dir(spark, 'reports')}/page_conversion", task_id)


def page_transition_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_transition_matrix(_actions(spark, data_dir))


def approx_distinct_users_per_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_users_per_category(_actions(spark, data_dir))


def approx_dwell_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_dwell_quantiles(_actions(spark, data_dir))


def approx_category_session_top10_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ship_package(spark)
    return approx_category_session_top10(_actions(spark, data_dir))


def actions_in_range_job(spark: SparkSession, data_dir: str, start: str | None = None,
                         end: str | None = None) -> DataFrame:
    return in_time_range(_actions(spark, data_dir), start, end)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs above return with default parameters
# ---------------------------------------------------------------------------------------------


_EVENTS = _r.category_events_from("user_visit_action", "session_id, user_id, action_time")
_COUNTS = f"(SELECT {_r.kind_counts('category_id')} FROM {_r.category_events_from('user_visit_action', '')} GROUP BY category_id)"
_TOP = f"(SELECT * FROM {_COUNTS} QUALIFY row_number() OVER (ORDER BY {_r.RANK_ORDER}) <= 10)"

CATEGORY_EVENTS_SQL = f"SELECT session_id, user_id, action_time, kind, category_id FROM {_EVENTS}"

CATEGORY_COUNTS_SQL = f"SELECT * FROM {_COUNTS}"

CATEGORY_TOP10_SQL = f"""
SELECT 'manual' AS task_id, CAST(row_number() OVER (ORDER BY {_r.RANK_ORDER}) AS INTEGER) AS rank,
       category_id, click_count, order_count, pay_count
FROM {_COUNTS} QUALIFY rank <= 10"""

CATEGORY_SESSION_TOP10_SQL = f"""
SELECT 'manual' AS task_id, category_id,
       CAST(row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id) AS INTEGER) AS rank,
       session_id, click_count
FROM (SELECT CAST(click_category_id AS VARCHAR) AS category_id, session_id, count(*) AS click_count
      FROM user_visit_action WHERE {_r.IS_CLICK}
        AND CAST(click_category_id AS VARCHAR) IN (SELECT category_id FROM {_TOP})
      GROUP BY 1, 2)
QUALIFY rank <= 10"""

CLICK_FILTER_COUNTS_SQL = f"""
SELECT count(*) AS rows_in_range, count(*) FILTER (WHERE {_r.IS_CLICK}) AS click_rows,
       count(*) FILTER (WHERE {_r.IS_CLICK} AND CAST(click_category_id AS VARCHAR) IN (SELECT category_id FROM {_TOP}))
         AS top_category_click_rows
FROM user_visit_action"""

CATEGORY_PRODUCTS_TOP10_SQL = f"""
SELECT category_id,
       CAST(row_number() OVER (PARTITION BY category_id ORDER BY clicks DESC, product_id) AS INTEGER) AS rank,
       product_id, clicks
FROM (SELECT CAST(click_category_id AS VARCHAR) AS category_id, click_product_id AS product_id, count(*) AS clicks
      FROM user_visit_action WHERE {_r.IS_CLICK}
        AND CAST(click_category_id AS VARCHAR) IN (SELECT category_id FROM {_TOP})
      GROUP BY 1, 2)
QUALIFY rank <= 10"""

CATEGORY_CONVERSION_RATES_SQL = f"""
SELECT category_id, click_count, order_count, pay_count,
       CASE WHEN click_count = 0 THEN NULL ELSE order_count / click_count END AS order_rate,
       CASE WHEN order_count = 0 THEN NULL ELSE pay_count / order_count END AS pay_rate
FROM {_COUNTS}"""

DAILY_CATEGORY_TOP10_SQL = f"""
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY {_r.RANK_ORDER}) AS INTEGER) AS rank,
       category_id, click_count, order_count, pay_count
FROM (SELECT {_r.kind_counts('day, category_id')}
      FROM {_r.category_events_from(
          f"(SELECT *, CAST(substr(action_time, 1, 10) AS DATE) AS day FROM user_visit_action WHERE {_r.strict_time('action_time')})",
          'day')}
      GROUP BY day, category_id)
QUALIFY rank <= 10"""

AREA_CATEGORY_TOP10_SQL = f"""
SELECT area, CAST(row_number() OVER (PARTITION BY area ORDER BY {_r.RANK_ORDER}) AS INTEGER) AS rank,
       category_id, click_count, order_count, pay_count
FROM (SELECT {_r.kind_counts('area, category_id')}
      FROM {_r.category_events_from(
          "(SELECT a.*, lower(trim(c.area)) AS area FROM user_visit_action a JOIN city_info c ON a.city_id = c.city_id)",
          'area')}
      GROUP BY area, category_id)
QUALIFY rank <= 10"""

AREA_PRODUCTS_TOP3_SQL = f"""
SELECT t.area, CAST(t.rank AS INTEGER) AS rank, t.product_id, p.product_name, t.clicks
FROM (SELECT area, product_id, clicks,
             row_number() OVER (PARTITION BY area ORDER BY clicks DESC, product_id) AS rank
      FROM (SELECT lower(trim(c.area)) AS area, a.click_product_id AS product_id, count(*) AS clicks
            FROM user_visit_action a JOIN city_info c ON a.city_id = c.city_id
            WHERE {_r.IS_CLICK} GROUP BY 1, 2)
      QUALIFY rank <= 3) t
LEFT JOIN product_info p ON t.product_id = p.product_id"""

ACTIONS_IN_RANGE_SQL = "SELECT * FROM user_visit_action"

SESSION_HOPS_SQL = f"""
SELECT session_id, action_time, page_id AS from_page, next_page_id AS to_page
FROM {_r.SESSION_STEPS} WHERE next_page_id IS NOT NULL"""

ACTION_DWELL_SQL = f"SELECT * FROM {_r.DWELL}"

PAGE_AVG_DWELL_SQL = f"""
SELECT page_id, CAST(sum(dwell_ms) // count(*) AS BIGINT) AS avg_dwell_ms FROM {_r.DWELL} GROUP BY page_id"""

PAGE_AVG_DWELL_DAILY_SQL = f"""
SELECT CAST(substr(action_time, 1, 10) AS DATE) AS day, page_id, count(*) AS dwell_count,
       CAST(sum(dwell_ms) // count(*) AS BIGINT) AS avg_dwell_ms
FROM {_r.DWELL} GROUP BY 1, 2"""

_HOP_COUNTS = (f"(SELECT page_id AS from_page, next_page_id AS to_page, count(*) AS hops "
               f"FROM {_r.SESSION_STEPS} WHERE next_page_id IS NOT NULL GROUP BY 1, 2)")
_VISITS = f"(SELECT page_id AS from_page, count(*) AS visits FROM {_r.SEQUENCED} GROUP BY 1)"

PAGE_CONVERSION_SQL = f"""
SELECT h.from_page, h.to_page, h.hops, v.visits, h.hops / v.visits AS conversion_rate
FROM {_HOP_COUNTS} h JOIN {_VISITS} v ON h.from_page = v.from_page
WHERE h.from_page BETWEEN 1 AND 6 AND h.to_page = h.from_page + 1"""

PAGE_TRANSITION_MATRIX_SQL = f"""
SELECT h.from_page, h.to_page, h.hops, v.visits, h.hops / v.visits AS conversion_rate
FROM {_HOP_COUNTS} h JOIN {_VISITS} v ON h.from_page = v.from_page"""

CATEGORY_COUNTS_STREAMING_SQL = CATEGORY_COUNTS_SQL
