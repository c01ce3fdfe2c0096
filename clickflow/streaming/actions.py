"""Streaming jobs over arriving action files.

* :func:`start_action_ingest` loads arriving files into the typed, day-partitioned action
  table with the file sink, whose commit log makes every input row land exactly once
  however often the job is stopped and restarted; malformed rows go to a quarantine.
* :func:`start_category_counts` keeps running click, order and pay counts per category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickflow.plans.actions import rejected_actions, typed_actions
from clickflow.plans.clickstream import _count_kinds, category_events
from clickflow.session import scratch_dir
from clickflow.sources.tables import read_stream_table
from clickflow.streaming.ads import publish_non_empty
from clickflow.streaming.stores import UPSERT, KeyedStore


def start_action_ingest(actions: DataFrame, table_path: str, quarantine_path: str,
                        checkpoint: str, trigger: dict | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Two file-sink queries on one source: typed rows by ``action_day``, and rejects."""
    trigger = trigger or {"availableNow": True}
    table = (typed_actions(actions).writeStream.format("parquet").partitionBy("action_day")
             .option("path", table_path).option("checkpointLocation", f"{checkpoint}/table")
             .trigger(**trigger).start())
    quarantine = (rejected_actions(actions).writeStream.format("parquet")
                  .option("path", quarantine_path).option("checkpointLocation", f"{checkpoint}/quarantine")
                  .trigger(**trigger).start())
    return table, quarantine


def category_counts_store(root: str) -> KeyedStore:
    schema = T.StructType([T.StructField("category_id", T.StringType()),
                           T.StructField("click_count", T.LongType()),
                           T.StructField("order_count", T.LongType()),
                           T.StructField("pay_count", T.LongType())])
    return KeyedStore(root, schema, ("category_id",), ("click_count", "order_count", "pay_count"), UPSERT)


def start_category_counts(actions: DataFrame, store: KeyedStore, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Running per-category counts in checkpointed state; changed counts upserted per batch."""
    store.initialise(actions.sparkSession)
    counts = _count_kinds(category_events(actions, keep=()), [])
    return (counts.writeStream.outputMode("update").foreachBatch(publish_non_empty(store.write_batch))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def _wait(*queries: StreamingQuery) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def stream_ingest_actions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the action table as arriving files into a fresh table; return its rows."""
    root = scratch_dir(spark, "stream_ingest_actions")
    source = read_stream_table(spark, data_dir, "user_visit_action")
    _wait(*start_action_ingest(source, f"{root}/table", f"{root}/quarantine", f"{root}/checkpoint"))
    columns = typed_actions(read_stream_table(spark, data_dir, "user_visit_action")).columns
    return spark.read.parquet(f"{root}/table").select(*columns)


def category_counts_streaming_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_dir(spark, "category_counts_streaming")
    store = category_counts_store(f"{root}/counts")
    _wait(start_category_counts(read_stream_table(spark, data_dir, "user_visit_action"), store,
                                f"{root}/checkpoint"))
    return store.read(spark)
