"""Pair each row with the next row of its sequence, without putting a hot sequence in one task.

A plain ``lead`` over ``Window.partitionBy(session)`` sends a whole session to one task. A
crawler session can hold a large share of all rows, so here the session is cut into pieces by
a split column that never decreases along the sort order (for action times, the minute). The
lead is taken inside each piece; the first and last row of each piece then go through a
second, small window per session, where each piece's last row meets the next piece's first
row. Only those boundary rows (at most two per piece) are shuffled a second time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_next(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str],
              carry: Sequence[str], split: Column | None = None,
              prefix: str = "next_") -> DataFrame:
    """Add ``<prefix><c>`` for each ``c`` in ``carry``: its value on the next row.

    Rows are ordered by ``order_by`` within ``partition_by``; the last row of a partition gets
    nulls and ``has_next`` false. ``split`` must be non-decreasing along ``order_by`` within a
    partition (for instance a time truncated to the minute); it only bounds task sizes and
    never changes the result. Rows equal in every ``order_by`` column must carry equal values
    for the result to be deterministic.
    """
    parts = list(partition_by)
    if split is None:
        w = Window.partitionBy(*parts).orderBy(*order_by)
        out = df
        for c in carry:
            out = out.withColumn(prefix + c, F.lead(c).over(w))
        return out.withColumn("has_next", F.lead(F.lit(True)).over(w).isNotNull())

    piece = "_piece"
    pieced = df.withColumn(piece, split)
    w = Window.partitionBy(*parts, piece).orderBy(*order_by)
    marked = pieced
    for c in carry:
        marked = marked.withColumn(prefix + c, F.lead(c).over(w))
    marked = (marked.withColumn("_inner_next", F.lead(F.lit(True)).over(w).isNotNull())
              .withColumn("_is_first", F.lag(F.lit(True)).over(w).isNull()))

    # Rows with a successor inside their piece are done.
    inside = marked.where("_inner_next").withColumn("has_next", F.lit(True))

    # The first and last row of every piece (at most two rows per piece) are ordered per
    # partition; there the row after a piece's last row is the next piece's first row. Both
    # branches read the one shuffle of the data, and no join is needed.
    boundary = marked.where(~F.col("_inner_next") | F.col("_is_first"))
    w_edges = Window.partitionBy(*parts).orderBy(*order_by, F.col("_inner_next").desc())
    stitched = boundary
    for c in carry:
        stitched = stitched.withColumn(prefix + c, F.lead(c).over(w_edges))
    stitched = stitched.withColumn("has_next", F.lead(F.lit(True)).over(w_edges).isNotNull())
    last = stitched.where(~F.col("_inner_next"))
    return inside.unionByName(last).drop(piece, "_inner_next", "_is_first")


def running_ordinal(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                    split: Column, name: str = "ordinal") -> DataFrame:
    """Add the 1-based position of each row within its ``keys`` group under ``order_by``.

    ``order_by`` must be a total order inside a group and ``split`` non-decreasing along it.
    Rows are numbered inside each (group, piece) and shifted by the row count of the group's
    earlier pieces, so a hot group is numbered by many tasks instead of one. ``keys`` and
    ``split`` must be non-null: rows with a null there are left out.
    """
    piece = "_piece"
    pieced = df.withColumn(piece, split)
    inner = pieced.withColumn("_inner", F.row_number().over(
        Window.partitionBy(*keys, piece).orderBy(*order_by)))
    sizes = pieced.groupBy(*keys, piece).agg(F.count("*").alias("_size"))
    before = sizes.withColumn("_before", F.coalesce(F.sum("_size").over(
        Window.partitionBy(*keys).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    out = inner.join(before.select(*keys, piece, "_before"), [*keys, piece], "inner")
    return out.withColumn(name, F.col("_inner") + F.col("_before")).drop(piece, "_inner", "_before")


def numbered_sessions(pieces: DataFrame, key: str, first: str, last: str, gap_seconds: int) -> DataFrame:
    """Add ``session``, numbering the inactivity-gap sessions of each ``key`` from 1.

    A row of ``pieces`` sums up the events of a key in one span of at most ``gap_seconds``, such as
    :func:`~clickflow.functions.columns.floor_timestamp` gives; ``first`` and ``last`` are the times of its
    outer events. Events of one span always share a session, and an event up to and including ``gap_seconds``
    after the previous one continues its session. Only these sums are put in order, so a key has as many
    rows in one task as it has active spans, however many events there are.
    """
    order = Window.partitionBy(key).orderBy(first)
    pause = F.unix_micros(first) - F.unix_micros(F.lag(last).over(order))
    starts = F.coalesce(pause > gap_seconds * 1_000_000, F.lit(True)).cast("int")
    return pieces.withColumn("session", starts).withColumn("session", F.sum("session").over(order))
