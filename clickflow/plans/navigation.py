"""Page navigation: ordered funnels, frequent paths, hop distances and PageRank.

The graph of the last two comes from session hops (:func:`clickflow.plans.clickstream.session_hops`): an edge
``a -> b`` for every pair of consecutive actions of a session. The edge list is aggregated
first, so the iterative parts work on (page, page) pairs, not on actions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.functions.columns import row_digest
from clickflow.plans import reference_sql as _r
from clickflow.plans.clickstream import DEFAULT_FLOW, sequenced_actions, session_hops
from clickflow.session import ensure_checkpoint_dir
from clickflow.sources.tables import read_table


def page_funnel(actions: DataFrame, flow: Sequence[int] = DEFAULT_FLOW) -> DataFrame:
    """Sessions reaching each step of ``flow`` in order, other pages allowed in between.

    A session reaches step k when it has rows on pages f1..fk at strictly increasing
    positions (session order: action time, then page). Each step keeps, per session, the
    earliest matching position after the previous step's, which is the greedy match and
    reaches the furthest step. One join and one map-side-combined aggregation per step over
    the rows on flow pages; only the per-step session counts reach the driver.
    """
    flow = [int(p) for p in flow]
    kept = (sequenced_actions(actions).where(F.col("page_id").isin(flow))
            .select("session_id", "action_time", "page_id"))
    if any(a == b for a, b in zip(flow, flow[1:])):
        w = Window.partitionBy("session_id", "action_time", "page_id").orderBy("page_id")
        kept = kept.withColumn("_dup", F.row_number().over(w))
    else:
        kept = kept.withColumn("_dup", F.lit(1))
    kept = kept.withColumn("_pos", F.struct("action_time", "page_id", "_dup"))

    kept = kept.persist()
    reached = (kept.where(F.col("page_id") == flow[0]).groupBy("session_id")
               .agg(F.min("_pos").alias("_at")).persist())
    sessions = [reached.count()]
    for page in flow[1:]:
        candidates = kept.where(F.col("page_id") == page).join(reached, "session_id", "inner")
        following = (candidates.where(F.col("_pos") > F.col("_at"))
                     .groupBy("session_id").agg(F.min("_pos").alias("_at")).persist())
        sessions.append(following.count())
        reached.unpersist()
        reached = following
    reached.unpersist()
    kept.unpersist()
    rows = []
    for k, (page, n) in enumerate(zip(flow, sessions), start=1):
        prev = sessions[k - 2] if k > 1 else None
        rows.append((k, page, n, (n / prev) if prev else None, (n / sessions[0]) if sessions[0] else None))
    return actions.sparkSession.createDataFrame(
        rows, "step int, page_id bigint, sessions bigint, rate_from_previous double, rate_from_first double")


def hop_edges(actions: DataFrame) -> DataFrame:
    """Directed edges with their hop counts ``(from_page, to_page, hops)``."""
    return session_hops(actions).groupBy("from_page", "to_page").agg(F.count("*").alias("hops"))


def hop_distance(actions: DataFrame, source: int = 1) -> DataFrame:
    """Fewest hops from ``source`` to every reachable page (breadth-first, one join per level)."""
    spark = actions.sparkSession
    ensure_checkpoint_dir(spark)
    edges = hop_edges(actions).select("from_page", "to_page").checkpoint()
    visited = spark.createDataFrame([(int(source), 0)], "page_id bigint, distance int")
    frontier = visited
    level = 0
    while True:
        level += 1
        step = (frontier.join(edges, frontier.page_id == edges.from_page)
                .select(F.col("to_page").alias("page_id")).distinct()
                .join(visited, "page_id", "left_anti")
                .withColumn("distance", F.lit(level))).checkpoint()
        if step.isEmpty():
            break
        visited = visited.unionByName(step)
        frontier = step
    return visited


def page_rank(actions: DataFrame, damping: float = 0.85, tolerance: float = 1e-10,
              max_iterations: int = 500) -> DataFrame:
    """PageRank over hop-weighted page edges, dangling pages spreading their rank evenly.

    Power iteration until the L1 change falls below ``tolerance``. Each step is a join of the
    rank vector with the edge list and an aggregation by target page, checkpointed so the
    plan does not grow with the iterations; the only values that reach the driver are two
    numbers per step (the change and the rank held by pages without outgoing hops).
    """
    spark = actions.sparkSession
    ensure_checkpoint_dir(spark)
    edges = hop_edges(actions).checkpoint()
    out_weight = edges.groupBy("from_page").agg(F.sum("hops").alias("_out"))
    transitions = (edges.join(out_weight, "from_page")
                   .select("from_page", "to_page", (F.col("hops") / F.col("_out")).alias("_p"))
                   .checkpoint())
    nodes = (transitions.select(F.col("from_page").alias("page_id"))
             .unionByName(transitions.select(F.col("to_page").alias("page_id"))).distinct())
    nodes = nodes.join(out_weight.select(F.col("from_page").alias("page_id"), F.lit(False).alias("_dangling")),
                       "page_id", "left").select("page_id", F.coalesce("_dangling", F.lit(True)).alias("_dangling"))
    nodes = nodes.checkpoint()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "page_id bigint, rank_score double")
    rank = nodes.withColumn("rank_score", F.lit(1.0 / n)).checkpoint()
    dangling = rank.where("_dangling").agg(F.coalesce(F.sum("rank_score"), F.lit(0.0))).first()[0]
    for _ in range(max_iterations):
        incoming = (transitions.join(rank.select(F.col("page_id").alias("from_page"), "rank_score"), "from_page")
                    .groupBy("to_page").agg(F.sum(F.col("rank_score") * F.col("_p")).alias("_in")))
        base = (1.0 - damping) / n + damping * dangling / n
        new = (rank.join(incoming.withColumnRenamed("to_page", "page_id"), "page_id", "left")
               .select("page_id", "_dangling", F.col("rank_score").alias("_old"),
                       (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("rank_score"))
               .checkpoint())
        change, dangling = new.agg(
            F.sum(F.abs(F.col("rank_score") - F.col("_old"))),
            F.coalesce(F.sum(F.when(F.col("_dangling"), F.col("rank_score"))), F.lit(0.0))).first()
        rank = new.drop("_old")
        if change < tolerance:
            break
    else:
        raise RuntimeError(f"ranks still change by {change} after {max_iterations} iterations")
    return rank.select("page_id", "rank_score")


def frequent_page_paths(actions: DataFrame, min_percent: float = 1.0, reach: int = 16) -> DataFrame:
    """Page sequences that at least ``min_percent`` of all sessions, and two of them, follow without a detour.

    The pages of a session are kept in one list per hour, with the ``reach`` pages that come after it, so a very long session is
    spread. Paths grow by one page in each round, and the lists reach further once paths do. A longer path can
    only be frequent where the one without its last page and the one without its first page are, so only these are counted.
    """
    ensure_checkpoint_dir(actions.sparkSession)
    kept = sequenced_actions(actions).select("session_id", "action_time", "page_id", *row_digest(actions.columns)).distinct()
    hours = kept.groupBy("session_id", F.substring("action_time", 1, 13).alias("hour")).agg(
        F.sort_array(F.collect_list(F.struct("action_time", "page_id"))).getField("page_id").alias("pages")).checkpoint()
    lists = _with_following(hours, reach).checkpoint()
    sessions, pages, found = hours.select("session_id").distinct().count(), 1, []
    while True:
        pages += 1
        if pages > reach + 1:
            reach *= 2
            lists = _with_following(hours, reach).checkpoint()
        starts = F.sequence(F.lit(1), F.least(F.size("pages"), F.size("pages") + F.size("following") - pages + 1))
        paths = F.transform(starts, lambda i: F.array_join(F.slice(F.concat("pages", "following"), i, pages), ","))
        rows = lists.where(F.size("pages") + F.size("following") >= pages).select("session_id", F.explode(F.array_distinct(paths)).alias("path"))
        if found:
            for part in (pages - 1, 1 - pages):
                # There are at most 100 / min_percent times as many frequent paths as places in a session on average.
                rows = rows.join(F.broadcast(frequent.select(F.col("path").alias("part"))), F.substring_index("path", ",", part) == F.col("part"), "left_semi")
        # Sessions within an hour have no id here: each of their rows is a session of its own.
        counts = rows.groupBy("path", "session_id").agg(F.count("*").alias("n")).groupBy("path").agg(
            F.sum(F.when(F.col("session_id").isNull(), F.col("n")).otherwise(1)).alias("sessions"))
        frequent = counts.where((F.col("sessions") >= 2) & (F.col("sessions") * 100 >= F.lit(min_percent * sessions))).checkpoint()
        found.append(frequent.select("path", F.lit(pages).alias("pages"), "sessions", (F.col("sessions") / F.lit(float(sessions))).alias("share")))
        if frequent.isEmpty():
            return reduce(DataFrame.unionByName, found)


def _with_following(hours: DataFrame, reach: int) -> DataFrame:
    """Add the ``reach`` pages ``following`` each hour of a session; ``session_id`` stays only where a session has several hours."""
    session = Window.partitionBy("session_id")
    heads = hours.select("session_id", "hour", F.slice("pages", 1, reach).alias("head"))
    later = F.flatten(F.collect_list("head").over(session.orderBy("hour").rowsBetween(1, reach)))
    heads = heads.select("session_id", "hour", F.slice(later, 1, reach).alias("following"), F.count("*").over(session).alias("hours"))
    return hours.join(heads, ["session_id", "hour"]).select(F.when(F.col("hours") > 1, F.col("session_id")).alias("session_id"), "pages", "following")


def _actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_visit_action")


def page_funnel_ordered_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_funnel(_actions(spark, data_dir))


def frequent_page_paths_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequent_page_paths(_actions(spark, data_dir))


def page_hop_distance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hop_distance(_actions(spark, data_dir))


def page_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_rank(_actions(spark, data_dir))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# ---------------------------------------------------------------------------------------------


PAGE_HOP_DISTANCE_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT page_id AS a, next_page_id AS b FROM {_r.SESSION_STEPS} WHERE next_page_id IS NOT NULL),
bfs(page_id, distance) AS (
  SELECT CAST(1 AS BIGINT), 0
  UNION
  SELECT e.b, bfs.distance + 1 FROM bfs JOIN e ON e.a = bfs.page_id WHERE bfs.distance < 100)
SELECT page_id, CAST(min(distance) AS INTEGER) AS distance FROM bfs GROUP BY page_id"""

PAGE_FUNNEL_ORDERED_SQL = f"""
WITH s AS (
  SELECT session_id,
         list_reduce(list_prepend(CAST(0 AS BIGINT), list(page_id ORDER BY action_time, page_id)),
                     lambda acc, x: CASE WHEN acc < 7 AND x = [1, 2, 3, 4, 5, 6, 7][acc + 1] THEN acc + 1 ELSE acc END)
           AS reached
  FROM {_r.SEQUENCED} GROUP BY session_id),
st AS (SELECT k AS step, count(*) FILTER (WHERE reached >= k) AS sessions FROM s, range(1, 8) r(k) GROUP BY k)
SELECT CAST(step AS INTEGER) AS step, CAST(step AS BIGINT) AS page_id, sessions,
       sessions / NULLIF(lag(sessions) OVER (ORDER BY step), 0) AS rate_from_previous,
       sessions / NULLIF(first_value(sessions) OVER (ORDER BY step), 0) AS rate_from_first
FROM st"""

#: Paths of up to 12 pages, which no frequent one exceeds in the tables that the statement is run on.
FREQUENT_PAGE_PATHS_SQL = f"""
WITH sessions AS (SELECT session_id, list(page_id ORDER BY action_time, page_id) AS p FROM (SELECT DISTINCT * FROM user_visit_action)
                  WHERE page_id IS NOT NULL AND {_r.strict_time('action_time')} GROUP BY session_id),
     starts AS (SELECT session_id, p, unnest(range(1, len(p))) AS i FROM sessions),
     ends AS (SELECT session_id, p, i, unnest(range(i + 1, least(len(p), i + 11) + 1)) AS j FROM starts)
SELECT array_to_string(p[i:j], ',') AS path, CAST(j - i + 1 AS INTEGER) AS pages, count(DISTINCT session_id) AS sessions,
       count(DISTINCT session_id) / (SELECT count(*) FROM sessions) AS share
FROM ends GROUP BY 1, 2 HAVING count(DISTINCT session_id) >= greatest(2, (SELECT count(*) FROM sessions) / 100)"""
