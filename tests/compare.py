"""Order-insensitive comparison of Spark results with reference SQL results."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if v is None:
        return ("~",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return ("i", int(v))
    if isinstance(v, int):
        return ("i", v)
    return ("s", str(v))


def normalised_rows(rows) -> list[tuple]:
    return sorted(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(spark_df, con, sql: str) -> None:
    """The Spark DataFrame and the SQL result hold the same rows (as multisets)."""
    got = normalised_rows(tuple(r) for r in spark_df.collect())
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    want = normalised_rows(cur.fetchall())
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    if got != want:
        missing = [r for r in want if r not in set(got)][:5]
        extra = [r for r in got if r not in set(want)][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; missing {missing}; extra {extra}")
