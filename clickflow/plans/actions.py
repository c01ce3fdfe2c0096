"""Loading, checking and summarising raw action rows.

Raw actions arrive as text-typed rows with dirty times (other formats, empty, null),
repeated rows and null ids. These jobs load them into a typed, day-partitioned table, report
data-quality failures and build per-session and per-day summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.columns import (
    action_day,
    floor_timestamp,
    is_strict_action_time,
    parse_action_time,
    row_digest,
    split_dropping_trailing,
)
from clickflow.functions.text import normalised_keyword
from clickflow.operators.ranking import top_n
from clickflow.operators.sequences import numbered_sessions
from clickflow.plans import reference_sql as _r
from clickflow.plans.clickstream import action_kind, is_click
from clickflow.session import scratch_dir, ship_package
from clickflow.sinks.files import write_table
from clickflow.sources.tables import USER_VISIT_ACTION, read_table

ACTION_COLUMNS = [f.name for f in USER_VISIT_ACTION.fields]
LIST_COLUMNS = ["order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids"]


def typed_actions(actions: DataFrame) -> DataFrame:
    """Well-timed rows in typed form, partition column ``action_day`` first.

    ``action_day`` is the day of ``action_time`` (the raw ``date`` is kept as ``load_date``);
    a null click category becomes -1; the id lists become arrays of untrimmed pieces.
    """
    good = actions.where(is_strict_action_time("action_time"))
    return good.select(
        action_day("action_time").alias("action_day"),
        F.col("date").alias("load_date"),
        "user_id", "session_id", "page_id",
        parse_action_time("action_time").alias("action_time"),
        "search_keyword",
        F.coalesce(F.col("click_category_id"), F.lit(-1).cast("bigint")).alias("click_category_id"),
        "click_product_id",
        *[split_dropping_trailing(c, ",").alias(c) for c in LIST_COLUMNS],
        "city_id")


def rejected_actions(actions: DataFrame) -> DataFrame:
    """Rows whose ``action_time`` is not a well-formed UTC time, with the reason."""
    return actions.where(~is_strict_action_time("action_time")).withColumn("reason", F.lit("bad_action_time"))


def ingest_actions(actions: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Load actions into a Parquet table partitioned by ``action_day``.

    Re-running replaces exactly the days it loads (dynamic partition overwrite), so rows are
    never doubled; rejected rows replace those of the same load dates in the quarantine.
    """
    write_table(typed_actions(actions), table_path, partition_by=["action_day"], mode="overwrite")
    rejected = rejected_actions(actions).withColumn("load_date", F.col("date"))
    write_table(rejected, quarantine_path, partition_by=["load_date"], mode="overwrite")


QUALITY_CHECKS = ["action_time_null", "action_time_format", "date_mismatch", "page_id_null",
                  "city_id_null", "click_category_id_null", "repeated_row"]


def action_quality_report(actions: DataFrame) -> DataFrame:
    """Rows failing each of seven data-quality checks; a row may fail several.

    Six checks are counted in one pass; repeated rows (all but the first of each group of
    identical rows) come from one aggregation over digests of the rows, combined map-side first.
    """
    t = F.col("action_time")
    well_formed = is_strict_action_time(t)
    counts = actions.agg(
        F.count_if(t.isNull() | (t == "")).alias("action_time_null"),
        F.count_if(t.isNotNull() & (t != "") & ~well_formed).alias("action_time_format"),
        F.count_if(well_formed & (F.col("date") != F.substring(t, 1, 10))).alias("date_mismatch"),
        F.count_if(F.col("page_id").isNull()).alias("page_id_null"),
        F.count_if(F.col("city_id").isNull()).alias("city_id_null"),
        F.count_if(F.col("click_category_id").isNull()).alias("click_category_id_null"))
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("check_name"), F.col(c).alias("bad_rows")) for c in QUALITY_CHECKS[:-1]
    ])).alias("c")).select("c.*")
    repeats = (actions.groupBy(*row_digest(ACTION_COLUMNS)).agg(F.count("*").alias("n"))
               .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("bad_rows"))
               .select(F.lit("repeated_row").alias("check_name"), "bad_rows"))
    return stacked.unionByName(repeats)


def dedupe_actions(actions: DataFrame) -> DataFrame:
    """One row per distinct action row (all columns, nulls equal)."""
    return actions.distinct()


def session_summary(actions: DataFrame) -> DataFrame:
    """One row per session: user, first/last action, duration, and counts by kind."""
    timed = actions.where(is_strict_action_time("action_time")).withColumn(
        "_ts", parse_action_time("action_time")).withColumn("_kind", action_kind())
    return (timed.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("_ts").alias("first_action"),
        F.max("_ts").alias("last_action"),
        F.count("*").alias("actions"),
        F.count_distinct("page_id").alias("distinct_pages"),
        F.count_if(F.col("_kind") == "click").alias("clicks"),
        F.count_if(F.col("_kind") == "order").alias("orders"),
        F.count_if(F.col("_kind") == "pay").alias("pays"),
        F.count_if(F.col("search_keyword").isNotNull()).alias("searches"))
        .select("session_id", "user_id", "first_action", "last_action",
                (F.unix_seconds("last_action") - F.unix_seconds("first_action")).alias("duration_s"),
                "actions", "distinct_pages", "clicks", "orders", "pays", "searches"))


def user_daily_activity(actions: DataFrame) -> DataFrame:
    """Per day: distinct users, distinct sessions and actions."""
    timed = actions.where(is_strict_action_time("action_time")).withColumn("day", action_day("action_time"))
    return timed.groupBy("day").agg(F.count_distinct("user_id").alias("active_users"),
                                    F.count_distinct("session_id").alias("sessions"),
                                    F.count("*").alias("actions"))


def sessionize_by_gap(actions: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions rebuilt per user: a gap of more than ``gap_minutes`` starts a new one."""
    gap = gap_minutes * 60
    timed = actions.where(is_strict_action_time("action_time")).select("user_id", parse_action_time("action_time").alias("ts"))
    pieces = timed.groupBy("user_id", floor_timestamp("ts", gap).alias("piece")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count("*").alias("actions"))
    return numbered_sessions(pieces, "user_id", "first", "last", gap).groupBy("user_id", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("actions").alias("actions")).drop("session")


def sample_sessions(actions: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Whole sessions kept with probability ``fraction``, reproducibly for a given ``seed``.

    The decision is a hash of (seed, session id), so it needs no shuffle, does not depend on
    row order or partitioning, and keeps every row of a chosen session.
    """
    bits = F.xxhash64(F.lit(seed), F.col("session_id")).bitwiseAND(F.lit((1 << 53) - 1))
    return actions.where(bits.cast("double") / F.lit(float(1 << 53)) < F.lit(fraction))


_ASCII_SPACE = "[ \t\n\u000b\f\r]"


def with_keyword(actions: DataFrame) -> DataFrame:
    """Adds ``keyword``: the search keyword after NFC, trimming and lower-casing, null if nothing is left.

    Plain ASCII keywords are normalised with built-in expressions; only the others go
    through the Unicode normaliser, so most rows never leave the JVM.
    """
    kw = F.col("search_keyword")
    ascii_only = F.coalesce(kw.rlike("^[\\x00-\\x7f]*$"), F.lit(True))
    plain = F.nullif(F.lower(F.regexp_replace(kw, f"^{_ASCII_SPACE}+|{_ASCII_SPACE}+$", "")), F.lit(""))
    return actions.where(ascii_only).withColumn("keyword", plain).unionByName(actions.where(~ascii_only).withColumn("keyword", normalised_keyword(kw)))


def search_keyword_top10(actions: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most searched keywords, normalised by :func:`with_keyword`."""
    words = with_keyword(actions.where(F.col("search_keyword").isNotNull()).select("search_keyword")).where(F.col("keyword").isNotNull())
    counts = words.groupBy("keyword").agg(F.count("*").alias("searches"))
    ranked = top_n(counts, [F.col("searches").desc(), F.col("keyword").asc()], n)
    return ranked.select(F.col("rank").cast("int"), "keyword", "searches")


def normalised_gender(c: str | Column = "gender") -> Column:
    g = F.lower(F.trim(F.col(c) if isinstance(c, str) else c))
    return (F.when(g.isin("m", "male"), "male").when(g.isin("f", "female"), "female")
            .otherwise("unknown"))


def gender_category_clicks(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Category clicks per normalised gender of the clicking user (unknown users: 'unknown').

    Clicks are first counted per (user, category), so the join with the user table sees one
    row per pair instead of one per click, and a very active user is no longer a hot key.
    """
    per_user = (actions.where(is_click())
                .groupBy("user_id", F.col("click_category_id").cast("string").alias("category_id"))
                .agg(F.count("*").alias("n")))
    genders = users.select("user_id", "gender")
    joined = per_user.join(genders, "user_id", "left")
    return (joined.groupBy("category_id", normalised_gender().alias("gender"))
            .agg(F.sum("n").alias("clicks")))


def product_channel(extend_info: str | Column = "extend_info") -> Column:
    """``channel`` member of a JSON object when it is a string, else ``'unknown'``."""
    text = F.trim(F.col(extend_info) if isinstance(extend_info, str) else extend_info)
    # The parser ignores what follows a document; inside a list nothing may follow it.
    doc = F.try_parse_json(F.when(text.startswith("{") & text.endswith("}"), F.concat(F.lit("["), text, F.lit("]"))))
    member = F.when(F.try_variant_get(doc, "$[1]", "variant").isNull(), F.try_variant_get(doc, "$[0].channel", "variant"))
    is_text = F.schema_of_variant(member) == F.lit("STRING")
    return F.coalesce(F.when(is_text, F.try_variant_get(member, "$", "string")), F.lit("unknown"))


def product_channel_clicks(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Clicks per (day, product channel), products missing from the catalog as 'unknown'.

    Clicks are counted per (day, product) before the join with the product table.
    """
    per_product = (actions.where(is_click() & is_strict_action_time("action_time"))
                   .groupBy(action_day("action_time").alias("day"), F.col("click_product_id").alias("product_id"))
                   .agg(F.count("*").alias("n")))
    channels = products.select("product_id", product_channel().alias("channel"))
    joined = per_product.join(channels, "product_id", "left")
    return (joined.groupBy("day", F.coalesce("channel", F.lit("unknown")).alias("channel"))
            .agg(F.sum("n").alias("clicks")))


def keyed_split(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into (kept, rejected): rejected rows have a null key or share their key.

    Key counts come from a map-side-combined aggregation; rows are then tagged by a join on
    the key, which adaptive execution splits if one key is very frequent.
    """
    repeated = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_n"))
                .where("_n > 1").select(key, F.lit(True).alias("_repeated")))
    tagged = df.join(repeated, key, "left")
    bad = F.col(key).isNull() | F.col("_repeated").isNotNull()
    kept = tagged.where(~bad).select(*df.columns)
    rejected = tagged.where(bad).select(*df.columns)
    return kept, rejected


DIMENSIONS = (("user_info", "user_id"), ("product_info", "product_id"), ("city_info", "city_id"))


def load_dimension_tables(spark: SparkSession, data_dir: str, target_dir: str,
                          database: str | None = None) -> DataFrame:
    """Publish the user, product and city tables to the catalog, rejecting bad keys.

    Each table is written whole to ``<target_dir>/<name>`` and registered (replacing the
    previous version); rejected rows go to ``<target_dir>/quarantine/<name>``. Returns the
    written and rejected row counts per table, read back from what was written.
    """
    counted = []
    for name, key in DIMENSIONS:
        kept, rejected = keyed_split(read_table(spark, data_dir, name), key)
        table = f"{database}.{name}" if database else name
        kept.write.mode("overwrite").option("path", f"{target_dir}/{name}").saveAsTable(table)
        rejected.write.mode("overwrite").parquet(f"{target_dir}/quarantine/{name}")
        counted.append(spark.read.parquet(f"{target_dir}/{name}")
                       .select(F.lit(name).alias("table_name"), F.lit(1).alias("w"), F.lit(0).alias("r")))
        counted.append(spark.read.parquet(f"{target_dir}/quarantine/{name}")
                       .select(F.lit(name).alias("table_name"), F.lit(0).alias("w"), F.lit(1).alias("r")))
    rows = counted[0]
    for part in counted[1:]:
        rows = rows.unionByName(part)
    return rows.groupBy("table_name").agg(F.sum("w").cast("bigint").alias("rows_written"),
                                          F.sum("r").cast("bigint").alias("rows_rejected"))


# ---------------------------------------------------------------------------------------------
# Entry points
# ---------------------------------------------------------------------------------------------

def _actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_visit_action")


def ingest_user_visit_action_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load into a fresh day-partitioned table with a quarantine and return the loaded rows."""
    target = scratch_dir(spark, "user_visit_action")
    ingest_actions(_actions(spark, data_dir), f"{target}/table", f"{target}/quarantine")
    loaded = spark.read.schema(typed_actions(_actions(spark, data_dir)).schema).parquet(f"{target}/table")
    return loaded.select(*typed_actions(_actions(spark, data_dir)).columns)


def load_dimension_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_dimension_tables(spark, data_dir, scratch_dir(spark, "dimensions"))


def action_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return action_quality_report(_actions(spark, data_dir))


def dedupe_actions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_actions(_actions(spark, data_dir))


def session_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_summary(_actions(spark, data_dir))


def user_daily_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_daily_activity(_actions(spark, data_dir))


def sessionize_by_gap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessionize_by_gap(_actions(spark, data_dir))


def sample_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_sessions(_actions(spark, data_dir))


def search_keyword_top10_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ship_package(spark)
    return search_keyword_top10(_actions(spark, data_dir))


def gender_category_clicks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return gender_category_clicks(_actions(spark, data_dir), read_table(spark, data_dir, "user_info"))


def product_channel_clicks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_channel_clicks(_actions(spark, data_dir), read_table(spark, data_dir, "product_info"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# ---------------------------------------------------------------------------------------------

_STRICT = _r.strict_time("action_time")
_TS = "strptime(action_time, '%Y-%m-%d %H:%M:%S')"

INGEST_USER_VISIT_ACTION_SQL = f"""
SELECT CAST(substr(action_time, 1, 10) AS DATE) AS action_day, date AS load_date, user_id, session_id, page_id,
       {_TS} AS action_time, search_keyword, coalesce(click_category_id, -1) AS click_category_id,
       click_product_id, {_r.java_split('order_category_ids')} AS order_category_ids,
       {_r.java_split('order_product_ids')} AS order_product_ids,
       {_r.java_split('pay_category_ids')} AS pay_category_ids,
       {_r.java_split('pay_product_ids')} AS pay_product_ids, city_id
FROM user_visit_action WHERE {_STRICT}"""

ACTION_QUALITY_REPORT_SQL = f"""
SELECT 'action_time_null' AS check_name, count(*) FILTER (WHERE action_time IS NULL OR action_time = '') AS bad_rows FROM user_visit_action
UNION ALL SELECT 'action_time_format', count(*) FILTER (WHERE action_time <> '' AND NOT {_STRICT}) FROM user_visit_action
UNION ALL SELECT 'date_mismatch', count(*) FILTER (WHERE {_STRICT} AND date <> substr(action_time, 1, 10)) FROM user_visit_action
UNION ALL SELECT 'page_id_null', count(*) FILTER (WHERE page_id IS NULL) FROM user_visit_action
UNION ALL SELECT 'city_id_null', count(*) FILTER (WHERE city_id IS NULL) FROM user_visit_action
UNION ALL SELECT 'click_category_id_null', count(*) FILTER (WHERE click_category_id IS NULL) FROM user_visit_action
UNION ALL SELECT 'repeated_row', CAST(coalesce(sum(n - 1), 0) AS BIGINT)
          FROM (SELECT count(*) AS n FROM user_visit_action GROUP BY date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id, order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, city_id)"""

DEDUPE_ACTIONS_SQL = "SELECT DISTINCT * FROM user_visit_action"

SESSION_SUMMARY_SQL = f"""
SELECT session_id, min(user_id) AS user_id, min({_TS}) AS first_action, max({_TS}) AS last_action,
       CAST(epoch(max({_TS})) - epoch(min({_TS})) AS BIGINT) AS duration_s, count(*) AS actions,
       count(DISTINCT page_id) AS distinct_pages,
       count(*) FILTER (WHERE {_r.KIND} = 'click') AS clicks,
       count(*) FILTER (WHERE {_r.KIND} = 'order') AS orders,
       count(*) FILTER (WHERE {_r.KIND} = 'pay') AS pays,
       count(search_keyword) AS searches
FROM user_visit_action WHERE {_STRICT} GROUP BY session_id"""

USER_DAILY_ACTIVITY_SQL = f"""
SELECT CAST(substr(action_time, 1, 10) AS DATE) AS day, count(DISTINCT user_id) AS active_users,
       count(DISTINCT session_id) AS sessions, count(*) AS actions
FROM user_visit_action WHERE {_STRICT} GROUP BY 1"""

SESSIONIZE_BY_GAP_SQL = f"""
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS actions
FROM (SELECT user_id, ts, sum(new) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid
      FROM (SELECT user_id, ts,
                   CASE WHEN lag(ts) OVER (PARTITION BY user_id ORDER BY ts) IS NULL
                          OR ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTE
                        THEN 1 ELSE 0 END AS new
            FROM (SELECT user_id, {_TS} AS ts FROM user_visit_action WHERE {_STRICT})))
GROUP BY user_id, sid"""

GENDER_CATEGORY_CLICKS_SQL = f"""
SELECT CAST(a.click_category_id AS VARCHAR) AS category_id,
       CASE WHEN lower(trim(u.gender)) IN ('m', 'male') THEN 'male'
            WHEN lower(trim(u.gender)) IN ('f', 'female') THEN 'female' ELSE 'unknown' END AS gender,
       count(*) AS clicks
FROM user_visit_action a LEFT JOIN user_info u ON a.user_id = u.user_id
WHERE {_r.IS_CLICK.replace('click_category_id', 'a.click_category_id')} GROUP BY 1, 2"""

PRODUCT_CHANNEL_CLICKS_SQL = f"""
SELECT CAST(substr(a.action_time, 1, 10) AS DATE) AS day,
       coalesce(CASE WHEN json_valid(p.extend_info) AND json_type(p.extend_info) = 'OBJECT'
                      AND json_type(p.extend_info, '$.channel') = 'VARCHAR'
                     THEN json_extract_string(p.extend_info, '$.channel') END, 'unknown') AS channel,
       count(*) AS clicks
FROM user_visit_action a LEFT JOIN product_info p ON a.click_product_id = p.product_id
WHERE {_r.IS_CLICK.replace('click_category_id', 'a.click_category_id')} AND {_r.strict_time('a.action_time')}
GROUP BY 1, 2"""

LOAD_DIMENSION_TABLES_SQL = """
SELECT 'user_info' AS table_name, count(*) FILTER (WHERE ok) AS rows_written, count(*) FILTER (WHERE NOT ok) AS rows_rejected
FROM (SELECT user_id IS NOT NULL AND count(*) OVER (PARTITION BY user_id) = 1 AS ok FROM user_info)
UNION ALL
SELECT 'product_info', count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok)
FROM (SELECT product_id IS NOT NULL AND count(*) OVER (PARTITION BY product_id) = 1 AS ok FROM product_info)
UNION ALL
SELECT 'city_info', count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok)
FROM (SELECT city_id IS NOT NULL AND count(*) OVER (PARTITION BY city_id) = 1 AS ok FROM city_info)"""

STREAM_INGEST_ACTIONS_SQL = INGEST_USER_VISIT_ACTION_SQL
