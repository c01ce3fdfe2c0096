"""Joins whose broadcast side has a proven size bound.

A side is broadcast only when the caller knows its row count is bounded by a parameter (a
top-10 list, a page flow). Otherwise the join is left to Catalyst and adaptive execution,
which broadcast only after measuring the side against ``autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sides of more rows, even if bounded, are left to Spark's own size check.
BROADCAST_ROWS = 10_000


def join_bounded(big: DataFrame, small: DataFrame, on: str | Sequence[str], how: str,
                 max_rows: int | None) -> DataFrame:
    """Join ``big`` with ``small``; broadcast ``small`` when it holds at most ``max_rows`` rows.

    ``max_rows`` is a bound the caller guarantees by construction (for example the ``n`` of a
    top-n or a page flow). Pass ``None`` when there is no such bound.
    """
    if max_rows is not None and max_rows <= BROADCAST_ROWS:
        small = F.broadcast(small)
    return big.join(small, on, how)


def semi_join_bounded(big: DataFrame, keys: DataFrame, on: str | Sequence[str],
                      max_rows: int | None) -> DataFrame:
    """Keep rows of ``big`` whose key occurs in ``keys`` (``left_semi``)."""
    return join_bounded(big, keys, on, "left_semi", max_rows)
