"""Top-N operators.

Both forms rank with ``row_number`` and a filter, which Spark plans as a partial
``WindowGroupLimit`` before the shuffle: each task forwards at most ``n`` rows per group, so a
huge group never travels whole to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The ``n`` first rows of ``df`` under ``order`` (a total order), numbered 1..n."""
    w = Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The ``n`` first rows of each ``keys`` group under ``order``, numbered 1..n per group.

    Ties are cut, not shared: ``order`` should end in a unique column so the cut is stable.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
