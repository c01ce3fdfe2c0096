"""One profile per registered user, and the erasure of users from the stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.columns import is_strict_action_time, parse_action_time
from clickflow.plans import reference_sql as _r
from clickflow.plans.actions import normalised_gender
from clickflow.plans.clickstream import action_kind, is_click, normalised_area
from clickflow.plans.shopping import distinct_clicks
from clickflow.session import ensure_checkpoint_dir, scratch_dir
from clickflow.sources.tables import read_table

#: Users from these ages are erased when no list is given: they are too young to have agreed.
UNDER_AGE = (1, 15)


def user_profiles(users: DataFrame, actions: DataFrame, cities: DataFrame, feed: DataFrame) -> DataFrame:
    """Details, shop activity and ad clicks of every registered user.

    Actions are counted once per user, session, city and category before anything is ranked, so a very active user
    is a few rows by then.
    """
    ensure_checkpoint_dir(users.sparkSession)
    rows = actions.where(is_strict_action_time("action_time")).distinct()
    kind, category = action_kind(), F.when(is_click(), F.col("click_category_id")).alias("category")
    counts = rows.groupBy("user_id", "session_id", "city_id", category).agg(
        F.count("*").alias("actions"), *[F.count_if(kind == name).alias(f"{name}s") for name in ("click", "order", "pay")],
        F.max(parse_action_time("action_time")).alias("last_action")).checkpoint()
    activity = counts.groupBy("user_id").agg(
        F.sum("actions").alias("actions"), F.count_distinct("session_id").alias("sessions"), F.sum("clicks").alias("clicks"),
        F.sum("orders").alias("orders"), F.sum("pays").alias("pays"), F.max("last_action").alias("last_action"))
    first = lambda of, name: F.min(F.struct((-F.col("n")).alias("n"), of))[of].alias(name)
    top = counts.where("category IS NOT NULL").groupBy("user_id", "category").agg(F.sum("clicks").alias("n")).groupBy("user_id").agg(first("category", "top_category"))
    areas = cities.select("city_id", normalised_area().alias("area"))
    home = counts.groupBy("user_id", "city_id").agg(F.sum("actions").alias("n")).join(areas, "city_id").groupBy("user_id", "area").agg(F.sum("n").alias("n"))
    home = home.groupBy("user_id").agg(first("area", "home_area"))
    ads = distinct_clicks(feed).groupBy("user_id").agg(F.count("*").alias("ad_clicks"))
    profiles = users.select("user_id", normalised_gender().alias("gender"))
    for part in (activity, top, home, ads):
        profiles = profiles.join(part, "user_id", "left")
    return profiles.fillna(0, ["actions", "sessions", "clicks", "orders", "pays", "ad_clicks"]).select(
        "user_id", "gender", "actions", "sessions", "clicks", "orders", "pays", "last_action", "top_category", "home_area", "ad_clicks")


def _owner(name: str) -> Column:
    """The user whose record a row of table ``name`` is, as text."""
    if name == "ad_click_feed":  # the fourth word of a message, valid or not
        return F.get(F.filter(F.split("value", " ", -1), lambda word: word != ""), F.lit(3))
    return F.col("user_id").cast("string")


def erase_users(tables: dict[str, DataFrame], user_ids: DataFrame, target: str) -> DataFrame:
    """Write each of ``tables`` to ``<target>/<name>.parquet`` without the records of ``user_ids(user_id)``.

    Returns ``(table_name, user_id, rows_erased)``. The tables that are read stay as they are, so a failed
    run loses nothing: switch to the new ones when it has ended. All other rows are kept as they are.
    """
    users = user_ids.select(F.col("user_id").cast("string").alias("_owner"), F.col("user_id").alias("_user")).distinct()
    erased = []
    for name, rows in tables.items():
        owned = rows.withColumn("_owner", _owner(name))
        owned.join(users, "_owner", "left_anti").select(*rows.columns).write.parquet(f"{target}/{name}.parquet")
        counts = owned.groupBy("_owner").agg(F.count("*").alias("rows_erased"))
        erased.append(counts.join(users, "_owner").select(F.lit(name).alias("table_name"), F.col("_user").alias("user_id"), "rows_erased"))
    result = erased[0]
    for part in erased[1:]:
        result = result.unionByName(part)
    return result


def user_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_profiles(*[read_table(spark, data_dir, name) for name in ("user_info", "user_visit_action", "city_info", "ad_click_feed")])


def user_data_erasure_job(spark: SparkSession, data_dir: str, user_ids: list[int] | None = None, target: str | None = None) -> DataFrame:
    """Erase ``user_ids``, by default the under-age ones, from the tables, written anew below ``target``."""
    tables = {name: read_table(spark, data_dir, name) for name in ("user_info", "user_visit_action", "ad_click_feed")}
    users = tables["user_info"].where(F.col("age").between(*UNDER_AGE)) if user_ids is None else spark.createDataFrame([(u,) for u in user_ids], "user_id long")
    return erase_users(tables, users, target or scratch_dir(spark, "erased"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# ---------------------------------------------------------------------------------------------

USER_PROFILES_SQL = f"""
WITH actions AS (SELECT a.*, {_r.KIND} AS kind, lower(trim(c.area)) AS area
                 FROM (SELECT DISTINCT * FROM user_visit_action WHERE {_r.strict_time('action_time')}) a LEFT JOIN city_info c USING (city_id)),
     activity AS (SELECT user_id, count(*) AS actions, count(DISTINCT session_id) AS sessions, count(*) FILTER (WHERE kind = 'click') AS clicks,
                         count(*) FILTER (WHERE kind = 'order') AS orders, count(*) FILTER (WHERE kind = 'pay') AS pays,
                         max(strptime(action_time, '%Y-%m-%d %H:%M:%S')) AS last_action FROM actions GROUP BY user_id),
     top AS (SELECT user_id, click_category_id FROM actions WHERE kind = 'click' GROUP BY 1, 2
             QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, click_category_id) = 1),
     home AS (SELECT user_id, area FROM actions WHERE area IS NOT NULL GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, area) = 1),
     ads AS (SELECT TRY_CAST(user_id AS BIGINT) AS user_id, count(DISTINCT value) AS ad_clicks FROM {_r.VALID_CLICKS} GROUP BY 1)
SELECT user_id, CASE WHEN lower(trim(gender)) IN ('m', 'male') THEN 'male' WHEN lower(trim(gender)) IN ('f', 'female') THEN 'female' ELSE 'unknown' END AS gender,
       coalesce(actions, 0) AS actions, coalesce(sessions, 0) AS sessions, coalesce(clicks, 0) AS clicks, coalesce(orders, 0) AS orders, coalesce(pays, 0) AS pays,
       last_action, click_category_id AS top_category, area AS home_area, coalesce(ad_clicks, 0) AS ad_clicks
FROM user_info LEFT JOIN activity USING (user_id) LEFT JOIN top USING (user_id) LEFT JOIN home USING (user_id) LEFT JOIN ads USING (user_id)"""

USER_DATA_ERASURE_SQL = """
WITH young AS (SELECT user_id FROM user_info WHERE age BETWEEN 1 AND 15),
     owned AS (SELECT 'user_info' AS table_name, CAST(user_id AS VARCHAR) AS owner FROM user_info
               UNION ALL SELECT 'user_visit_action', CAST(user_id AS VARCHAR) FROM user_visit_action
               UNION ALL SELECT 'ad_click_feed', [word FOR word IN string_split(value, ' ') IF word <> ''][4] FROM ad_click_feed)
SELECT table_name, user_id, count(*) AS rows_erased FROM owned JOIN (SELECT DISTINCT user_id FROM young) ON owner = CAST(user_id AS VARCHAR) GROUP BY ALL"""
