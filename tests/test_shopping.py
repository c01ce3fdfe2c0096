"""Attribution, baskets and order alerts on made-up rows, against plain loops."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F

from clickflow.operators.asof import with_latest_before
from clickflow.sources.tables import AD_CLICK_FEED, USER_VISIT_ACTION
from clickflow.streaming import ads as sads
from clickflow.streaming import orders
from clickflow.streaming.stores import INCREMENT, KeyedStore, counts_store, set_store

T0 = dt.datetime(2026, 3, 1, 10)


def test_latest_earlier_event_with_one_busy_key(spark):
    rng = random.Random(8)
    key = lambda: rng.choice([1, 1, 1, 1, 2, 3, None])
    events = [(key(), T0 + dt.timedelta(minutes=rng.randrange(6000)), rng.choice("abc")) for _ in range(400)]
    rows = [(i, key(), rng.choice([None, T0 + dt.timedelta(minutes=rng.randrange(6000))]) if i % 9 == 0 else T0 + dt.timedelta(minutes=rng.randrange(6000)))
            for i in range(600)]
    found = with_latest_before(spark.createDataFrame(rows, "id long, k long, at timestamp"),
                               spark.createDataFrame(events, "k long, at timestamp, v string"), "k", "at", "v", 7200)
    got = {r.id: r.v for r in found.collect()}
    assert len(got) == len(rows)
    for i, k, at in rows:
        near = [] if k is None or at is None else [(at - t, v) for user, t, v in events if user == k and dt.timedelta(0) <= at - t <= dt.timedelta(hours=2)]
        assert got[i] == (min(near)[1] if near else None)


def _action(second, order=None, pay=None, session="s", products="1"):
    at = (T0 + dt.timedelta(seconds=second)).strftime("%Y-%m-%d %H:%M:%S")
    return (at[:10], 7, session, 1, at, None, -1, -1, order, products if order else None, pay, products if pay else None, 1)


def _arrive(spark, folder, name, rows, schema, at):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}")
    for file in os.listdir(f"{folder}/{name}"):
        os.utime(f"{folder}/{name}/{file}", (at, at))


def test_a_late_payment_withdraws_an_alert(spark):
    folder, root = tempfile.mkdtemp(prefix="orders-"), tempfile.mkdtemp(prefix="alerts-")
    store = orders.unpaid_orders_store(f"{root}/store")

    def alerts(now=None):
        source = spark.readStream.schema(USER_VISIT_ACTION).option("recursiveFileLookup", "true").parquet(folder)
        orders.start_unpaid_order_alerts(source, store, f"{root}/cp").awaitTermination()
        return sorted((r.order_time - T0).seconds for r in orders.unpaid_order_alerts(spark, store, now or orders.latest_action(spark, store)).collect())

    _arrive(spark, folder, "a", [_action(0, order="5"), _action(1700, order="5"), _action(10, order="5", pay="5")], USER_VISIT_ACTION, 1_000_000)
    assert alerts() == []  # half an hour isn't over yet
    _arrive(spark, folder, "b", [_action(9000, order="5", session="other"), _action(0, order="5")], USER_VISIT_ACTION, 1_000_100)
    assert alerts() == [0, 1700]
    assert alerts() == [0, 1700]  # started again without anything new
    _arrive(spark, folder, "c", [_action(1800, pay="5"), _action(1800, pay="5", session="third")], USER_VISIT_ACTION, 1_000_200)
    assert alerts() == []
    assert orders.unpaid_order_alerts(spark, store).count() == 1  # the other session's, once its time is over


def _click(offset, user, ad="1"):
    ms = int(T0.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) + offset
    return (0, offset, T0, f"{ms} north a {user} {ad}")


def test_clicks_of_banned_users_are_no_longer_counted(spark):
    folder, root = tempfile.mkdtemp(prefix="clicks-"), tempfile.mkdtemp(prefix="bans-")
    blacklist = set_store(f"{root}/blacklist", "user_id")

    def state():
        source = spark.readStream.schema(AD_CLICK_FEED).option("recursiveFileLookup", "true").parquet(folder)
        sads.start_blacklist_stateful(sads.click_stream(source), blacklist, f"{root}/cp", min_clicks=3).awaitTermination()
        kept = spark.read.format("statestore").option("operatorId", 0).load(f"{root}/cp").select("key.*", "value.groupState.*")
        return {r.user_id: (sum(r.counts), r.banned) for r in kept.collect()}

    _arrive(spark, folder, "a", [_click(0, "7"), _click(1, "7"), _click(2, "8")], AD_CLICK_FEED, 1_000_000)
    assert state() == {"7": (2, False), "8": (1, False)}
    _arrive(spark, folder, "b", [_click(3, "7"), _click(4, "8", "2")], AD_CLICK_FEED, 1_000_100)
    assert state() == {"7": (0, True), "8": (2, False)}
    _arrive(spark, folder, "c", [_click(i, "7", "5") for i in range(5, 15)] + [_click(20, "8")], AD_CLICK_FEED, 1_000_200)
    assert state() == {"7": (0, True), "8": (3, False)}
    assert [r.user_id for r in blacklist.read(spark).collect()] == ["7"]


class _EndsOnce(KeyedStore):
    def write_batch(self, df, batch_id):
        super().write_batch(df, batch_id)
        if batch_id == 1:
            raise InterruptedError("made-up end")


def test_a_micro_batch_written_twice_counts_once(spark):
    folder, root = tempfile.mkdtemp(prefix="clicks-"), tempfile.mkdtemp(prefix="twice-")
    for i in range(3):
        _arrive(spark, folder, str(i), [_click(3 * i + j, "7") for j in range(3)], AD_CLICK_FEED, 1_000_000 + 100 * i)
    store = counts_store(f"{root}/store", sads.TOTAL_KEYS, "clicks", INCREMENT)
    for into, ends in ((_EndsOnce(store.root, store.schema, store.keys, store.values, store.kind), True), (store, False)):
        source = spark.readStream.schema(AD_CLICK_FEED).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)
        query = sads.start_click_increments(sads.click_stream(source), into, f"{root}/cp")
        try:
            query.awaitTermination()
        except Exception as error:
            assert ends and "made-up end" in str(error)
            assert store.read(spark).agg(F.sum("clicks")).first()[0] == 6
        assert (query.exception() is not None) == ends
    assert store.read(spark).agg(F.sum("clicks")).first()[0] == 9


def test_erased_and_remaining_rows_add_up(spark, small_dir):
    from clickflow.plans.users import user_data_erasure_job

    target = tempfile.mkdtemp(prefix="erased-") + "/tables"
    users = [1, 2, 5, 10**9]
    erased = {(r.table_name, r.user_id): r.rows_erased for r in user_data_erasure_job(spark, small_dir, users, target).collect()}
    assert {table for table, _ in erased} == {"user_info", "user_visit_action", "ad_click_feed"}
    for table in ("user_info", "user_visit_action", "ad_click_feed"):
        before, after = spark.read.parquet(f"{small_dir}/{table}.parquet"), spark.read.parquet(f"{target}/{table}.parquet")
        assert before.exceptAll(after).count() == before.count() - after.count() == sum(n for (name, _), n in erased.items() if name == table)
    assert user_data_erasure_job(spark, target, users, target + "-again").count() == 0
