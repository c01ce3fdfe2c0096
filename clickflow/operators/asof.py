"""As-of join: the latest earlier event for each row, without putting a busy key in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_latest_before(rows: DataFrame, events: DataFrame, key: str, ts: str, value: str, within_seconds: int, split_seconds: int = 3600) -> DataFrame:
    """Adds ``value`` of the latest of ``events(key, ts, value)`` at or before each row's ``ts`` on the same ``key``.

    An event further back than ``within_seconds`` doesn't count, and rows without one get a null. Of events at the
    same instant the smallest value wins. Rows with a null key or time are kept, with a null.

    Keys are cut into pieces of time. The last event of every piece is carried to the next piece
    that holds rows, so each piece is settled on its own by one window. Only the small table of
    last events is ordered by key alone.
    """
    piece = lambda at: F.floor(F.unix_seconds(at) / split_seconds)
    events = (events.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).groupBy(key, ts).agg(F.min(value).alias(value))
              .select(key, piece(ts).alias("_piece"), F.struct(F.col(ts).alias("at"), F.col(value).alias("value")).alias("_event")))
    known = F.col(key).isNotNull() & F.col(ts).isNotNull()
    # Rows that can match nothing are spread by their own hash instead of meeting in one task.
    rows = rows.select(F.struct("*").alias("_row"), F.when(known, F.col(key)).alias(key), F.col(ts).alias("_at"),
                       F.when(known, piece(ts)).otherwise(F.xxhash64(F.struct(*rows.columns))).alias("_piece"))
    nothing = F.lit(None).cast(events.schema["_event"].dataType)

    lasts = events.groupBy(key, "_piece").agg(F.max("_event").alias("_event"))
    asked = rows.where(F.col(key).isNotNull()).select(key, "_piece").distinct().select("*", nothing.alias("_event"), F.lit(True).alias("_asked"))
    lasts = lasts.withColumn("_asked", F.lit(False)).unionByName(asked).groupBy(key, "_piece").agg(F.max("_event").alias("_event"), F.max("_asked").alias("_asked"))
    before = Window.partitionBy(key).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    carried = lasts.withColumn("_event", F.max("_event").over(before)).where("_asked AND _event IS NOT NULL").select(key, "_piece", "_event")

    order: Column = F.coalesce(F.col("_event.at"), F.col("_at"))
    every = (events.unionByName(carried).select(key, "_piece", "_event", F.lit(None).cast(rows.schema["_row"].dataType).alias("_row"), F.lit(None).cast("timestamp").alias("_at"))
             .unionByName(rows.withColumn("_event", nothing).select(key, "_piece", "_event", "_row", "_at")))
    window = Window.partitionBy(key, "_piece").orderBy(order, F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = every.withColumn("_event", F.last("_event", ignorenulls=True).over(window)).where("_row IS NOT NULL")
    near = F.unix_micros("_at") - F.unix_micros("_event.at") <= within_seconds * 1_000_000
    return found.select("_row.*", F.when(near, F.col("_event.value")).alias(value))
