"""Shared fragments for the reference SQL kept beside the jobs.

Each job module carries, as ``<QUERY>_SQL`` constants, a plain SQL statement (DuckDB dialect,
input tables registered as views under their own names) stating what the job returns. The
tests run both and compare. These helpers write the repeated parts of those statements.
"""

from __future__ import annotations

STRICT_TIME = ("(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
               "AND try_strptime({c}, '%Y-%m-%d %H:%M:%S') IS NOT NULL)")


def strict_time(c: str) -> str:
    """SQL condition: ``c`` is exactly ``yyyy-MM-dd HH:mm:ss`` and a real time."""
    return STRICT_TIME.format(c=c)


def java_split(c: str, sep: str = "','") -> str:
    """SQL list: ``c`` split on ``sep`` (a SQL string expression) with trailing empties dropped."""
    trimmed = f"regexp_replace({c}, {sep} || '+$', '')"
    return (f"(CASE WHEN {c} IS NULL THEN NULL WHEN {c} = '' THEN [''] "
            f"WHEN {trimmed} = '' THEN []::VARCHAR[] ELSE string_split({trimmed}, {sep}) END)")


IS_CLICK = "(click_category_id IS NOT NULL AND click_category_id <> -1)"

KIND = (f"CASE WHEN {IS_CLICK} THEN 'click' WHEN order_category_ids IS NOT NULL THEN 'order' "
        "WHEN pay_category_ids IS NOT NULL THEN 'pay' END")

IDS = (f"CASE WHEN {IS_CLICK} THEN [CAST(click_category_id AS VARCHAR)] "
       f"WHEN order_category_ids IS NOT NULL THEN {java_split('order_category_ids')} "
       f"WHEN pay_category_ids IS NOT NULL THEN {java_split('pay_category_ids')} END")


def category_events_from(source: str, keep: str) -> str:
    """SQL relation: one row per (kept columns, kind, category_id) of ``source``."""
    return (f"(SELECT {keep}{', ' if keep else ''}kind, unnest(ids) AS category_id FROM "
            f"(SELECT *, {KIND} AS kind, {IDS} AS ids FROM {source}) WHERE kind IS NOT NULL)")


def kind_counts(keys: str) -> str:
    """SQL select list tail: per-kind counts grouped by ``keys``."""
    return (f"{keys}, count(*) FILTER (WHERE kind = 'click') AS click_count, "
            "count(*) FILTER (WHERE kind = 'order') AS order_count, "
            "count(*) FILTER (WHERE kind = 'pay') AS pay_count")


RANK_ORDER = "click_count DESC, order_count DESC, pay_count DESC, category_id"

SEQUENCED = f"(SELECT * FROM user_visit_action WHERE page_id IS NOT NULL AND {strict_time('action_time')})"

SESSION_STEPS = (
    "(SELECT session_id, action_time, page_id, "
    "lead(page_id) OVER w AS next_page_id, lead(action_time) OVER w AS next_action_time "
    f"FROM {SEQUENCED} WINDOW w AS (PARTITION BY session_id ORDER BY action_time, page_id))")

DWELL = ("(SELECT session_id, page_id, action_time, "
         "epoch_ms(strptime(next_action_time, '%Y-%m-%d %H:%M:%S')) - "
         "epoch_ms(strptime(action_time, '%Y-%m-%d %H:%M:%S')) AS dwell_ms "
         f"FROM {SESSION_STEPS} WHERE next_page_id IS NOT NULL)")

VALID_CLICKS = """(
SELECT value, kafka_partition, kafka_offset, timezone('UTC', arrival_ts) AS arrival_ts,
       epoch_ms(CAST(f[1] AS BIGINT)) AS event_ts, CAST(epoch_ms(CAST(f[1] AS BIGINT)) AS DATE) AS day,
       f[2] AS area, f[3] AS city, f[4] AS user_id, f[5] AS ad_id, f AS fields
FROM (SELECT *, string_split(value, ' ') AS f
      FROM (SELECT * FROM ad_click_feed QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset) = 1))
WHERE value IS NOT NULL AND len(f) >= 5 AND f[1] <> '' AND f[2] <> '' AND f[3] <> '' AND f[4] <> '' AND f[5] <> ''
  AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[4], '[0-9]+')
  AND regexp_full_match(f[5], '[0-9]+') AND TRY_CAST(f[1] AS BIGINT) <= 9223372036854775)"""
