"""Bounded-memory one-pass summaries for data too large to count exactly.

Heavy hitters use the Misra-Gries summary: each task keeps at most ``capacity`` counters per
group, so its memory does not grow with the data, and every count it reports is at most
``rows / (capacity + 1)`` below the truth. Summaries of different tasks are combined by
summing counters per item, which keeps the same error bound; that sum is an ordinary
distributed aggregation, never a merge in one task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _misra_gries(batches: Iterator[pd.DataFrame], group_cols: list[str], item: str,
                 capacity: int) -> Iterator[pd.DataFrame]:
    keys = [*group_cols, item]
    summary: pd.Series | None = None
    for batch in batches:
        counts = batch.groupby(keys, dropna=False, sort=False).size()
        summary = counts if summary is None else summary.add(counts, fill_value=0)
        if group_cols:
            summary = _shrink_per_group(summary, group_cols, capacity)
        elif len(summary) > capacity:
            cut = summary.nlargest(capacity + 1).iloc[-1]
            summary = summary[summary > cut] - cut
    if summary is not None and len(summary):
        out = summary.astype("int64").rename("approx_count").reset_index()
        yield out


def _shrink_per_group(summary: pd.Series, group_cols: list[str], capacity: int) -> pd.Series:
    level = list(range(len(group_cols)))
    sizes = summary.groupby(level=level, dropna=False).transform("size")
    if (sizes <= capacity).all():
        return summary
    # (capacity + 1)-th largest counter of each oversized group, subtracted from all its counters.
    ranks = summary.groupby(level=level, dropna=False).rank(method="first", ascending=False)
    cut = summary.where(ranks == capacity + 1).groupby(level=level, dropna=False).transform("max")
    cut = cut.fillna(0)
    shrunk = summary - cut
    return shrunk[shrunk > 0]


def heavy_hitters(df: DataFrame, item: str, group_cols: Sequence[str] = (),
                  capacity: int = 10_000) -> DataFrame:
    """Approximate per-group counts of ``item`` values, for the frequent ones.

    Returns ``(*group_cols, item, approx_count)``. An item missing from the result has a
    true count of at most ``n / (capacity + 1)`` in its group (``n`` rows of that group), and
    every reported count is at most that much below the true count, never above it.
    """
    group_cols = list(group_cols)
    fields = [df.schema[c] for c in [*group_cols, item]]
    schema = T.StructType([*fields, T.StructField("approx_count", T.LongType(), False)])

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _misra_gries(batches, group_cols, item, capacity)

    partial = df.select(*group_cols, item).mapInPandas(summarise, schema)
    return partial.groupBy(*group_cols, item).agg(F.sum("approx_count").alias("approx_count"))
