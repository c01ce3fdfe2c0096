"""Running positions over groups of any size, without bringing a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Pieces that each group is cut into, as a power of two.
PIECE_BITS = 10


def with_running_total(rows: DataFrame, group: list[str], order: Column, size: Column, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``size`` over the rows of the group that come before this one.

    ``order`` is a 64-bit hash, compared as unsigned; its leading bits cut every group into
    pieces that are summed on their own and then offset by the pieces before them. Rows with
    equal hashes follow in any order, so give repeated rows equal sizes or let ties not matter.
    """
    cut = [*group, "_piece"]
    rows = rows.withColumn("_order", order).withColumn("_piece", F.shiftrightunsigned("_order", 64 - PIECE_BITS)).withColumn("_size", size)
    before = Window.partitionBy(*group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(*cut).agg(F.sum("_size").alias("_sum")).withColumn("_offset", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
    offsets = offsets.select(*[F.col(c).alias(f"_{c}_") for c in cut], "_offset")
    within = Window.partitionBy(*cut).orderBy("_order", "_size").rowsBetween(Window.unboundedPreceding, -1)
    same = F.lit(True)
    for c in cut:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}_"))
    return (rows.withColumn("_within", F.coalesce(F.sum("_size").over(within), F.lit(0)))
            .join(offsets, same).withColumn(name, F.col("_within") + F.col("_offset"))
            .drop("_order", "_piece", "_size", "_within", "_offset", *[f"_{c}_" for c in cut]))


def with_places(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Adds ``place``, from 0 by ``order`` within a group that isn't null, and ``size``, the rows of the group.

    Rows are cut into ranges of about equal size, numbered in them and offset by the ranges before, so a
    group of any size is numbered by many tasks. Rows equal in ``order`` follow in any order, which a checkpoint fixes.
    """
    keys = [group, *order, "_tie"]
    rows = rows.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(*keys).withColumn("_piece", F.spark_partition_id()).checkpoint()
    whole = Window.partitionBy(group)
    before = whole.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(group, "_piece").agg(F.count("*").alias("_n")).select(
        group, "_piece", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"), F.sum("_n").over(whole).alias("size"))
    within = F.row_number().over(Window.partitionBy(group, "_piece").orderBy(*order, "_tie")) - 1
    return (rows.withColumn("_within", within).join(offsets, [group, "_piece"])
            .withColumn("place", F.col("_within") + F.col("_before")).drop("_tie", "_piece", "_within", "_before"))
