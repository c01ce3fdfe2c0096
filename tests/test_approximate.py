"""Approximate jobs stay within their stated error against exact answers computed in DuckDB."""

from __future__ import annotations

import math

import numpy as np
import pytest

from clickflow.plans import actions, ads, clickstream, navigation, text
from clickflow.plans import reference_sql as r
from tests.conftest import duckdb_views


@pytest.fixture(scope="module")
def con(sf_dir):
    return duckdb_views(sf_dir)


def test_distinct_users_per_category(spark, sf_dir, con):
    got = {row.category_id: row.approx_users
           for row in clickstream.approx_distinct_users_per_category_job(spark, sf_dir).collect()}
    exact = dict(con.execute(
        f"SELECT CAST(click_category_id AS VARCHAR), count(DISTINCT user_id) FROM user_visit_action "
        f"WHERE {r.IS_CLICK} GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for key, n in exact.items():
        if n < 100:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.05 * n


def test_daily_ad_reach(spark, sf_dir, con):
    got = {(row.day, row.ad_id): (row.clicks, row.approx_users)
           for row in ads.approx_daily_ad_reach_job(spark, sf_dir).collect()}
    exact = {(d, a): (c, u) for d, a, c, u in con.execute(
        f"SELECT day, ad_id, count(*), count(DISTINCT user_id) FROM {r.VALID_CLICKS} GROUP BY 1, 2").fetchall()}
    assert set(got) == set(exact)
    for key, (clicks, users) in exact.items():
        assert got[key][0] == clicks
        assert got[key][1] == users if users < 100 else abs(got[key][1] - users) <= 0.05 * users


def test_dwell_quantiles_are_observed_values_of_the_right_rank(spark, sf_dir, con):
    rows = clickstream.approx_dwell_quantiles_job(spark, sf_dir).collect()
    dwells: dict[int, list[int]] = {}
    for page, ms in con.execute(f"SELECT page_id, dwell_ms FROM {r.DWELL}").fetchall():
        dwells.setdefault(page, []).append(ms)
    assert {row.page_id for row in rows} == set(dwells)
    for row in rows:
        values = sorted(dwells[row.page_id])
        n = len(values)
        assert row.dwell_count == n
        for q, got in ((0.5, row.p50_ms), (0.9, row.p90_ms), (0.99, row.p99_ms)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (row.page_id, q, got)
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_top_words_bounds(spark, sf_dir, con):
    rows = text.approx_top_words_job(spark, sf_dir).collect()
    exact = dict(con.execute(
        f"SELECT w, count(*) FROM (SELECT unnest({r.java_split('line', chr(39) + ' ' + chr(39))}) AS w FROM word_lines) GROUP BY w"
    ).fetchall())
    total = sum(exact.values())
    assert len(rows) <= 100
    reported = {row.word: row.approx_count for row in rows}
    for word, count in exact.items():
        if count > total / 100:
            assert word in reported
    for word, approx in reported.items():
        assert abs(approx - exact[word]) <= 0.001 * total
    assert [row.rank for row in rows] == list(range(1, len(rows) + 1))
    assert all(a.approx_count >= b.approx_count for a, b in zip(rows, rows[1:]))


def test_top_words_summary_is_bounded(spark):
    # Made-up tokens: one very frequent word among many rare ones, forcing counter eviction.
    lines = [("hot " * 50 + " ".join(f"w{i}_{j}" for j in range(20)),) for i in range(400)]
    df = spark.createDataFrame(lines, "line string")
    rows = text.approx_top_words(df, k=5, capacity=50).collect()
    assert rows[0].word == "hot"
    total = 400 * 70
    assert abs(rows[0].approx_count - 400 * 50) <= total / 51


def test_category_session_top10_bounds(spark, sf_dir, con):
    rows = clickstream.approx_category_session_top10_job(spark, sf_dir).collect()
    top = [c for (c,) in con.execute(
        f"SELECT category_id FROM ({clickstream.CATEGORY_TOP10_SQL})").fetchall()]
    exact: dict[str, dict[str, int]] = {}
    for c, s, n in con.execute(
            f"SELECT CAST(click_category_id AS VARCHAR), session_id, count(*) FROM user_visit_action "
            f"WHERE {r.IS_CLICK} GROUP BY 1, 2").fetchall():
        exact.setdefault(c, {})[s] = n
    by_cat: dict[str, dict[str, int]] = {}
    for row in rows:
        by_cat.setdefault(row.category_id, {})[row.session_id] = row.approx_clicks
    assert set(by_cat) <= set(top)
    for c in top:
        counts = exact.get(c, {})
        margin = 0.001 * sum(counts.values())
        got = by_cat.get(c, {})
        assert len(got) <= 10
        for s, approx in got.items():
            assert abs(approx - counts[s]) <= margin
        ordered = sorted(counts.values(), reverse=True)
        if len(ordered) >= 10:
            tenth = ordered[9]
            for s, n in counts.items():
                if n > tenth + margin:
                    assert s in got


def test_sample_sessions_keeps_whole_sessions_reproducibly(spark, sf_dir, con):
    first = actions.sample_sessions_job(spark, sf_dir)
    again = actions.sample_sessions_job(spark, sf_dir)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    kept = {row.session_id for row in first.select("session_id").distinct().collect()}
    per_session = dict(con.execute("SELECT session_id, count(*) FROM user_visit_action GROUP BY 1").fetchall())
    got = dict((row.session_id, row["count"]) for row in first.groupBy("session_id").count().collect())
    assert all(got[s] == per_session[s] for s in kept)
    total = len(per_session)
    assert abs(len(kept) - 0.01 * total) <= 4 * math.sqrt(0.01 * total) + 1
    other_seed = {row.session_id for row in actions.sample_sessions(
        spark.read.parquet(f"{sf_dir}/user_visit_action.parquet"), 0.5, seed=7).select("session_id").distinct().collect()}
    assert abs(len(other_seed) - 0.5 * total) <= 4 * math.sqrt(0.5 * total) + 1


def _exact_page_rank(con, damping=0.85):
    edges = con.execute(
        f"SELECT page_id, next_page_id, count(*) FROM {r.SESSION_STEPS} WHERE next_page_id IS NOT NULL GROUP BY 1, 2"
    ).fetchall()
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    index = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[index[b], index[a]] += w
    out = m.sum(axis=0)
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    m[:, dangling] = 1.0 / n
    system = np.eye(n) - damping * m
    pr = np.linalg.solve(system, np.full(n, (1 - damping) / n))
    return dict(zip(nodes, pr))


def test_page_rank_solves_the_linear_system(spark, small_dir):
    con = duckdb_views(small_dir)
    want = _exact_page_rank(con)
    got = {row.page_id: row.rank_score for row in navigation.page_rank_job(spark, small_dir).collect()}
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-8
    for p, v in want.items():
        assert abs(got[p] - v) < 1e-9


def test_funnel_matches_greedy_scan(spark, small_dir):
    con = duckdb_views(small_dir)
    rows = con.execute(f"SELECT session_id, page_id FROM {r.SEQUENCED} ORDER BY session_id, action_time, page_id").fetchall()
    flow = [1, 2, 3, 4, 5, 6, 7]
    reached = [0] * len(flow)
    sessions: dict[str, list[int]] = {}
    for s, p in rows:
        sessions.setdefault(s, []).append(p)
    for pages in sessions.values():
        k = 0
        for p in pages:
            if k < len(flow) and p == flow[k]:
                k += 1
        for i in range(k):
            reached[i] += 1
    got = navigation.page_funnel_ordered_job(spark, small_dir).orderBy("step").collect()
    assert [row.sessions for row in got] == reached
    assert got[0].rate_from_previous is None
