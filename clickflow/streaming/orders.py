"""Orders left unpaid, watched on the action stream.

An order is paid by a payment in its session within half an hour. Orders and payments of a session meet
in one piece of stream state for each half hour, so a session with very many actions is spread over many tasks. A
payment goes to its own half hour and the one before, which together hold every order it can settle.

Each micro-batch writes the orders that are unpaid so far to a keyed store, piece by piece. A payment that
arrives late writes its pieces anew without the settled orders, which withdraws their alerts; a batch
that runs again after a stop writes what it wrote before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickflow.functions.columns import is_strict_action_time, parse_action_time
from clickflow.plans import reference_sql as _r
from clickflow.plans.clickstream import action_kind
from clickflow.session import scratch_dir
from clickflow.sources.tables import read_stream_table
from clickflow.streaming.ads import publish_non_empty
from clickflow.streaming.stores import COMPACT_EVERY, UPSERT, KeyedStore

#: Seconds that a shopper has to pay an order.
PAY_WITHIN = 1800

_ORDER = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("at", T.LongType()), T.StructField("order_product_ids", T.StringType())])


def unpaid_orders_store(root: str) -> KeyedStore:
    """Unpaid orders per session and half hour; ``latest`` is the newest action time behind them."""
    schema = T.StructType([T.StructField("session_id", T.StringType()), T.StructField("piece", T.LongType()),
                           T.StructField("unpaid", T.ArrayType(_ORDER)), T.StructField("latest", T.LongType())])
    return KeyedStore(root, schema, ("session_id", "piece"), ("unpaid", "latest"), UPSERT)


def orders_and_payments(actions: DataFrame, pay_within: int = PAY_WITHIN) -> DataFrame:
    """One row per order without a payment of its own, and two per payment, with the ``piece`` of time they meet in."""
    at, kind = F.unix_seconds(parse_action_time("action_time")), action_kind()
    open_order = (kind == "order") & F.col("pay_category_ids").isNull()
    rows = actions.where(is_strict_action_time("action_time") & (open_order | (kind == "pay")))
    # The whole row is the order's identity: re-sent rows are one order, others stay apart.
    piece = F.floor(at / pay_within)
    return rows.select("session_id", F.when(open_order, F.to_json(F.struct("*", at.alias("at")))).alias("order"),
                       F.when(~open_order, at).alias("paid_at"), at.alias("at"),
                       F.explode(F.when(open_order, F.array(piece)).otherwise(F.array(piece, piece - 1))).alias("piece"))


def start_unpaid_order_alerts(actions: DataFrame, store: KeyedStore, checkpoint: str, pay_within: int = PAY_WITHIN,
                              compact_every: int | None = COMPACT_EVERY, trigger: dict | None = None) -> StreamingQuery:
    """Keep ``store`` at the orders unpaid so far. No row is dropped as late, so state is kept for ever."""
    spark = actions.sparkSession
    store.initialise(spark)
    pieces = orders_and_payments(actions, pay_within).groupBy("session_id", "piece").agg(
        F.collect_set("order").alias("orders"), F.collect_set("paid_at").alias("payments"), F.max("at").alias("latest"))
    orders = F.transform("orders", lambda order: F.from_json(order, _ORDER))
    settled = lambda order: F.exists("payments", lambda paid: paid.between(order["at"], order["at"] + pay_within))
    unpaid = pieces.select("session_id", "piece", F.filter(orders, lambda order: ~settled(order)).alias("unpaid"), "latest")

    def publish(df: DataFrame, batch_id: int) -> None:
        store.write_batch(df, batch_id)
        store.maybe_compact(spark, batch_id, compact_every)

    return (unpaid.writeStream.outputMode("update").foreachBatch(publish_non_empty(publish))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def latest_action(spark: SparkSession, store: KeyedStore) -> dt.datetime | None:
    """The newest time of an order or payment seen so far, in UTC: the clock of the stream."""
    seconds = store.read(spark).agg(F.max("latest")).first()[0]
    return None if seconds is None else dt.datetime.fromtimestamp(seconds, dt.timezone.utc)


def unpaid_order_alerts(spark: SparkSession, store: KeyedStore, now: dt.datetime | None = None, pay_within: int = PAY_WITHIN) -> DataFrame:
    """Orders whose time to pay is over at ``now``, one row each; without ``now`` every order's time is over."""
    orders = store.read(spark).select("session_id", F.explode("unpaid").alias("order"))
    if now is not None:
        orders = orders.where(F.col("order.at") + pay_within < int(now.timestamp()))
    return orders.select("session_id", "order.user_id", F.timestamp_seconds("order.at").alias("order_time"), "order.order_product_ids")


def unpaid_order_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch the action table as a stream to its end and return the orders left unpaid."""
    root = scratch_dir(spark, "unpaid_order_alerts")
    store = unpaid_orders_store(f"{root}/alerts")
    query = start_unpaid_order_alerts(read_stream_table(spark, data_dir, "user_visit_action"), store, f"{root}/checkpoint")
    query.awaitTermination()
    return unpaid_order_alerts(spark, store)


UNPAID_ORDER_ALERTS_SQL = f"""
WITH actions AS (SELECT DISTINCT *, {_r.KIND} AS kind, strptime(action_time, '%Y-%m-%d %H:%M:%S') AS ts
                 FROM user_visit_action WHERE {_r.strict_time('action_time')})
SELECT session_id, user_id, ts AS order_time, order_product_ids
FROM actions o
WHERE kind = 'order' AND pay_category_ids IS NULL AND NOT EXISTS (
  SELECT 1 FROM actions p WHERE p.kind = 'pay' AND p.session_id = o.session_id AND p.ts BETWEEN o.ts AND o.ts + INTERVAL 30 MINUTE)"""
