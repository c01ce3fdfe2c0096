"""Streaming ad-click jobs: running totals, regional top ads, click trend, blacklists.

Every job reads the feed as a stream, drops repeated deliveries of a position, parses the
messages (:mod:`clickflow.plans.ads`) and publishes into a :class:`KeyedStore` from
``foreachBatch``, keyed by the micro-batch id so a retried batch rewrites instead of adding.
Each job has its own checkpoint, so after a stop it resumes where it left off.

The ``*_job(spark, data_dir)`` functions replay the ``ad_click_feed`` table as a stream to
the end (``availableNow``) into fresh stores under ``spark.checkpoint.dir`` and return the
final store content.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clickflow.functions.columns import floor_timestamp
from clickflow.operators.sequences import numbered_sessions
from clickflow.plans import ads as batch
from clickflow.plans.ads import POSITION, PARSED_COLUMNS
from clickflow.session import scratch_dir, ship_package
from clickflow.sources.tables import read_stream_table
from clickflow.streaming.stores import COMPACT_EVERY, FIRST, INCREMENT, UPSERT, KeyedStore, counts_store, make_folder, path_exists, set_store

TOTAL_KEYS = [("day", T.DateType()), ("area", T.StringType()), ("city", T.StringType()),
              ("ad_id", T.StringType())]
COUNTER_KEYS = [("day", T.DateType()), ("user_id", T.StringType()), ("ad_id", T.StringType())]


def click_stream(feed: DataFrame, keep_value: bool = False) -> DataFrame:
    """Valid clicks of a feed stream, each (partition, offset) once.

    Every position seen stays in the checkpointed state, so a message counts once however late it
    arrives or is delivered again, and none is dropped for being late. For a feed that outgrows
    the executors' memory, set ``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB
    provider, which keeps state on disk.
    """
    return batch.valid_clicks(feed.dropDuplicates(POSITION), dedupe=False, keep_value=keep_value)


def publish_non_empty(publish: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a micro-batch publisher: cache the batch once, skip it when it is empty.

    Batches without new rows (for example the ones that only advance a watermark) then cost
    one cheap check instead of a round of store writes and reads; the batch's plan, which
    may include stateful operators, runs once however many writes use it.
    """
    def run(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        try:
            if not df.isEmpty():
                publish(df, batch_id)
        finally:
            df.unpersist()
    return run


def _start(df: DataFrame, checkpoint: str, publish: Callable[[DataFrame, int], None],
           mode: str, trigger: dict, name: str | None = None) -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).foreachBatch(publish_non_empty(publish))
              .option("checkpointLocation", checkpoint).trigger(**trigger))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def start_click_files(clicks: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write a stream of clicks to Parquet files at ``path``, which other jobs can read as a stream; each click is seen once."""
    make_folder(clicks.sparkSession, path)
    return (clicks.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


# --- running totals --------------------------------------------------------------------------

def totals_store(root: str, by_day: bool = False) -> KeyedStore:
    """Absolute clicks per (day, area, city, ad).

    ``by_day`` partitions each batch folder by day: worth it when the job reads earlier totals
    of the days a batch touched (the regional ranking), not for a store only read whole.
    """
    return counts_store(root, TOTAL_KEYS, "clicks", UPSERT, partition_by=("day",) if by_day else ())


def counters_store(root: str) -> KeyedStore:
    """Per-batch click counts per (day, user, ad), partitioned by day inside each batch."""
    return counts_store(root, COUNTER_KEYS, "clicks", INCREMENT, partition_by=("day",))


def _days_of(df: DataFrame) -> list:
    """The distinct days of a micro-batch: a handful of values, used to prune store reads."""
    return [r[0] for r in df.select("day").distinct().collect()]


def start_click_totals(clicks: DataFrame, store: KeyedStore, checkpoint: str,
                       compact_every: int | None = COMPACT_EVERY, trigger: dict | None = None) -> StreamingQuery:
    """Running clicks per (day, area, city, ad) in checkpointed state; each micro-batch
    upserts only the keys whose totals changed, as absolute values. ``compact_every`` folds
    the store log into a snapshot every that many batches."""
    spark = clicks.sparkSession
    store.initialise(spark)
    totals = batch.click_totals(clicks)

    def publish(df: DataFrame, batch_id: int) -> None:
        store.write_batch(df, batch_id)
        store.maybe_compact(spark, batch_id, compact_every)

    return _start(totals, checkpoint, publish, "update", trigger or {"availableNow": True})


def start_click_increments(clicks: DataFrame, store: KeyedStore, checkpoint: str,
                           compact_every: int | None = COMPACT_EVERY, trigger: dict | None = None) -> StreamingQuery:
    """Per-batch click counts per (day, area, city, ad) added to stored counters.

    No aggregation state: each micro-batch writes its own counts under its batch id, and the
    counters are their sum, so a retried batch replaces its counts instead of adding twice.
    """
    spark = clicks.sparkSession
    store.initialise(spark)

    def publish(df: DataFrame, batch_id: int) -> None:
        store.write_batch(batch.click_totals(df), batch_id)
        store.maybe_compact(spark, batch_id, compact_every)

    return _start(clicks, checkpoint, publish, "append", trigger or {"availableNow": True})


# --- regional top ads ------------------------------------------------------------------------

def top_ads_store(root: str) -> KeyedStore:
    schema = T.StructType([T.StructField("day", T.DateType()), T.StructField("area", T.StringType()),
                           T.StructField("top_ads_json", T.StringType())])
    return KeyedStore(root, schema, ("day", "area"), ("top_ads_json",), UPSERT)


def start_area_top_ads(clicks: DataFrame, totals: KeyedStore, top: KeyedStore, checkpoint: str,
                       n: int = 3, compact_every: int | None = COMPACT_EVERY,
                       trigger: dict | None = None) -> StreamingQuery:
    """Running totals, then for the days a micro-batch touched, the top ``n`` ads of each area
    re-ranked from the stored totals and upserted per (day, area).

    Each batch reads back earlier totals of the days it touched; ``compact_every`` folds the
    totals log into a snapshot every that many batches so those reads stay short.
    """
    spark = clicks.sparkSession
    totals.initialise(spark)
    top.initialise(spark)

    def publish(df: DataFrame, batch_id: int) -> None:
        totals.write_batch(df, batch_id)
        days = _days_of(df)
        current = totals.read_with(spark, df, batch_id, where=F.col("day").isin(days))
        top.write_batch(batch.ranked_ads_json(batch.area_totals(current), n), batch_id)
        totals.maybe_compact(spark, batch_id, compact_every)
        top.maybe_compact(spark, batch_id, compact_every)

    return _start(batch.click_totals(clicks), checkpoint, publish, "update", trigger or {"availableNow": True})


# --- sliding trend ---------------------------------------------------------------------------

def trend_store(root: str) -> KeyedStore:
    """Click counts per event-time bucket; the trend windows are derived from them."""
    schema = T.StructType([T.StructField("bucket", T.TimestampType()),
                           T.StructField("clicks", T.LongType())])
    return KeyedStore(root, schema, ("bucket",), ("clicks",), UPSERT)


def read_trend(spark: SparkSession, store: KeyedStore, window_seconds: int = 60,
               slide_seconds: int = 10) -> DataFrame:
    """The trend: clicks per (window_end, bucket) from the stored bucket counts."""
    return batch.windows_of_buckets(store.read(spark), window_seconds, slide_seconds)


def start_click_trend(clicks: DataFrame, store: KeyedStore, checkpoint: str,
                      window_seconds: int = 60, slide_seconds: int = 10, bucket_seconds: int = 10,
                      emitted: str | None = None, compact_every: int | None = COMPACT_EVERY,
                      trigger: dict | None = None) -> StreamingQuery:
    """Running clicks per event-time bucket, no click dropped as late.

    State holds one count per bucket, not one per (window, bucket): every window a bucket
    falls in is a fixed function of the bucket. Each micro-batch upserts the changed buckets and
    writes every window they touch, all its buckets newest first, as JSON lines to
    ``<emitted>/batch_id=N``. Start it with a trigger of ``slide_seconds`` for one emission a slide.
    """
    spark = clicks.sparkSession
    store.initialise(spark)
    per_bucket = batch.bucket_counts(clicks, bucket_seconds)

    def publish(df: DataFrame, batch_id: int) -> None:
        store.write_batch(df, batch_id)
        if emitted:
            touched = batch.windows_of_buckets(df, window_seconds, slide_seconds).select("window_end").distinct()
            current = batch.windows_of_buckets(store.read_with(spark, df, batch_id), window_seconds, slide_seconds)
            (current.join(touched, "window_end", "left_semi").orderBy(F.col("window_end").desc(), F.col("bucket").desc())
             .write.mode("overwrite").json(f"{emitted}/batch_id={batch_id}"))
        store.maybe_compact(spark, batch_id, compact_every)

    return _start(per_bucket, checkpoint, publish, "update", trigger or {"availableNow": True})


# --- blacklist with counters in a readable store ---------------------------------------------

def start_blacklist_with_counters(clicks: DataFrame, counters: KeyedStore, blacklist: KeyedStore,
                                  checkpoint: str, min_clicks: int = batch.COUNTER_MIN_CLICKS,
                                  compact_every: int | None = COMPACT_EVERY,
                                  trigger: dict | None = None) -> StreamingQuery:
    """Ban users reaching ``min_clicks`` on one ad in a day, counters kept in ``counters``.

    Micro-batch N drops clicks of users banned by batches before N, writes its own
    per-(day, user, ad) counts, totals the keys it touched from the counter store and adds
    newly banned users to ``blacklist``. Reading only batches before N makes a replay of N
    give the same result. ``compact_every`` folds the counter log every that many batches.
    """
    spark = clicks.sparkSession
    counters.initialise(spark)
    blacklist.initialise(spark)

    def publish(df: DataFrame, batch_id: int) -> None:
        banned_before = blacklist.read(spark, before_batch=batch_id)
        kept = df.join(banned_before, "user_id", "left_anti")
        counts = batch.day_user_ad_counts(kept).persist()
        counters.write_batch(counts, batch_id)
        touched = counters.read_with(spark, counts, batch_id, keys_like=counts,
                                     where=F.col("day").isin(_days_of(counts)))
        new_bans = (touched.where(F.col("clicks") >= min_clicks).select("user_id").distinct()
                    .join(banned_before, "user_id", "left_anti"))
        blacklist.write_batch(new_bans, batch_id)
        counts.unpersist()
        counters.maybe_compact(spark, batch_id, compact_every)
        blacklist.maybe_compact(spark, batch_id, compact_every)

    return _start(clicks, checkpoint, publish, "append", trigger or {"availableNow": True})


# --- blacklist with counts in stream state ---------------------------------------------------

_BAN_STATE = "days array<date>, ads array<string>, counts array<bigint>, banned boolean"


def _counts_in_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for clicks in batches:
        yield clicks.groupby(["user_id", "day", "ad_id"], sort=False).size().reset_index(name="clicks")


def _ban_when_reached(min_clicks: int) -> Callable:
    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        days, ads, counts, banned = state.get if state.exists else ([], [], [], False)
        totals = Counter(dict(zip(zip(days, ads), counts)))
        for rows in batches:
            if not banned:
                for day, ad, clicks in zip(rows["day"], rows["ad_id"], rows["clicks"].tolist()):
                    totals[day, ad] += clicks
        if banned:
            return
        if max(totals.values(), default=0) >= min_clicks:
            state.update(([], [], [], True))
            yield pd.DataFrame({"user_id": [key[0]]})
        else:
            state.update(([day for day, _ in totals], [ad for _, ad in totals], list(totals.values()), False))
    return update


def start_blacklist_stateful(clicks: DataFrame, blacklist: KeyedStore, checkpoint: str,
                             min_clicks: int = batch.STATEFUL_MIN_CLICKS,
                             compact_every: int | None = COMPACT_EVERY, trigger: dict | None = None) -> StreamingQuery:
    """Ban users with at least ``min_clicks`` clicks on one ad in a day; counts in stream state.

    State holds a user's clicks per (day, ad), and after the ban nothing but the ban: clicks of
    later micro-batches are dropped. Clicks are added up inside each task first, so a heavy clicker
    sends a few rows to their state and is no hot key. Counts of users without a ban are kept for ever, so a late
    click still counts. Each micro-batch adds its bans to ``blacklist``.
    """
    spark = clicks.sparkSession
    blacklist.initialise(spark)
    counts = clicks.select("user_id", "day", "ad_id").mapInPandas(_counts_in_task, "user_id string, day date, ad_id string, clicks bigint")
    bans = counts.groupBy("user_id").applyInPandasWithState(
        _ban_when_reached(min_clicks), "user_id string", _BAN_STATE, "append", GroupStateTimeout.NoTimeout)

    def publish(df: DataFrame, batch_id: int) -> None:
        blacklist.write_batch(df, batch_id)
        blacklist.maybe_compact(spark, batch_id, compact_every)

    return _start(bans, checkpoint, publish, "append", trigger or {"availableNow": True})


# --- click sessions per user -----------------------------------------------------------------

def sessions_store(root: str) -> KeyedStore:
    """Clicks per user and piece of time, from which :func:`read_user_sessions` puts sessions together."""
    schema = T.StructType([T.StructField("user_id", T.StringType()),
                           T.StructField("piece", T.TimestampType()),
                           T.StructField("first_click", T.TimestampType()),
                           T.StructField("last_click", T.TimestampType()),
                           T.StructField("clicks", T.LongType()),
                           T.StructField("ads", T.ArrayType(T.StringType()))])
    return KeyedStore(root, schema, ("user_id", "piece"), ("first_click", "last_click", "clicks", "ads"), UPSERT)


def start_user_sessions(clicks: DataFrame, store: KeyedStore, checkpoint: str, gap_seconds: int = 300,
                        compact_every: int | None = COMPACT_EVERY, trigger: dict | None = None) -> StreamingQuery:
    """Keep what sessions are made of: each user's clicks summed up by pieces of ``gap_seconds``.

    Clicks of one piece always belong to one session. A micro-batch writes only the pieces that it
    changed, and a late click that joins two sessions changes a single piece. No click is dropped as late.
    """
    spark = clicks.sparkSession
    store.initialise(spark)
    pieces = clicks.groupBy("user_id", floor_timestamp("event_ts", gap_seconds).alias("piece")).agg(
        F.min("event_ts").alias("first_click"), F.max("event_ts").alias("last_click"), F.count("*").alias("clicks"), F.collect_set("ad_id").alias("ads"))

    def publish(df: DataFrame, batch_id: int) -> None:
        store.write_batch(df, batch_id)
        store.maybe_compact(spark, batch_id, compact_every)

    return _start(pieces, checkpoint, publish, "update", trigger or {"availableNow": True})


def read_user_sessions(spark: SparkSession, store: KeyedStore, gap_seconds: int = 300) -> DataFrame:
    """Sessions per user: a click up to and including ``gap_seconds`` after the previous one continues its session.

    Only one row per user and piece is put in order, however many clicks there are.
    """
    pieces = numbered_sessions(store.read(spark), "user_id", "first_click", "last_click", gap_seconds)
    sessions = pieces.groupBy("user_id", "session").agg(
        F.min("first_click").alias("first_click"), F.max("last_click").alias("last_click"), F.sum("clicks").alias("clicks"),
        F.size(F.array_distinct(F.flatten(F.collect_list("ads")))).cast("bigint").alias("distinct_ads"))
    return sessions.drop("session")


# --- redelivery removal by message text ------------------------------------------------------

def dedupe_store(root: str) -> KeyedStore:
    """One delivery per message text: the earliest by arrival, then partition and offset."""
    values = {"arrival_ts": T.TimestampType(), "kafka_partition": T.IntegerType(), "kafka_offset": T.LongType(), "event_ts": T.TimestampType(),
              "day": T.DateType(), "area": T.StringType(), "city": T.StringType(), "user_id": T.StringType(), "ad_id": T.StringType()}
    schema = T.StructType([T.StructField("value", T.StringType()), *[T.StructField(c, t) for c, t in values.items()]])
    return KeyedStore(root, schema, ("value",), tuple(values), FIRST)


def start_feed_dedupe(clicks_with_value: DataFrame, store: KeyedStore, checkpoint: str,
                      compact_every: int | None = COMPACT_EVERY, trigger: dict | None = None) -> StreamingQuery:
    """Keep one delivery per distinct message text: the earliest by arrival, then position.

    Each micro-batch stores the deliveries it saw, one per text; the store keeps the earliest over
    all batches, so a delivery arriving in a later batch never adds a duplicate and a restart
    cannot let one through. ``compact_every`` folds the store log every that many batches.
    """
    spark = clicks_with_value.sparkSession
    store.initialise(spark)

    def publish(df: DataFrame, batch_id: int) -> None:
        store.write_batch(store.folded(df), batch_id)
        store.maybe_compact(spark, batch_id, compact_every)

    return _start(clicks_with_value, checkpoint, publish, "append", trigger or {"availableNow": True})


def read_deduplicated(spark: SparkSession, store: KeyedStore) -> DataFrame:
    """The deduplicated stream: one row per message text, earliest delivery."""
    return store.read(spark).select(*PARSED_COLUMNS)


# --- parsing with a quarantine --------------------------------------------------------------

def start_feed_parse(feed: DataFrame, table_path: str, quarantine_path: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Parse the feed stream into typed clicks, setting invalid messages aside.

    Each micro-batch appends its valid clicks to ``table_path`` and its null, empty or
    malformed messages (with the raw value and a reason) to ``quarantine_path``, both under a
    ``batch_id`` folder that a retry overwrites, so nothing is written twice.
    """
    spark = feed.sparkSession
    unique = feed.dropDuplicates(POSITION)

    def publish(df: DataFrame, batch_id: int) -> None:
        batch.valid_clicks(df, dedupe=False).write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")
        (batch.quarantined_messages(df, dedupe=False)
         .write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}"))

    if not path_exists(spark, table_path):
        spark.createDataFrame([], batch.valid_clicks(feed, dedupe=False).schema) \
            .write.parquet(f"{table_path}/batch_id=-1")
    return _start(unique, checkpoint, publish, "append", trigger or {"availableNow": True})


# ---------------------------------------------------------------------------------------------
# Entry points: replay the feed table as a stream to its end and return the final result
# ---------------------------------------------------------------------------------------------

def _feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream_table(spark, data_dir, "ad_click_feed")


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def key_value_layout(store_key: str | Column, field: Column, value: Column) -> list[Column]:
    """Columns ``store_key, field, value`` of a key-value export (value as text)."""
    key = F.lit(store_key) if isinstance(store_key, str) else store_key
    return [key.alias("store_key"), field.alias("field"), value.cast("string").alias("value")]


def blacklist_store_export_job(spark: SparkSession, data_dir: str,
                               min_clicks: int = batch.COUNTER_MIN_CLICKS) -> DataFrame:
    """Run the counter blacklist job and lay out its stores as the key-value store holds them.

    The set ``blacklist`` lists banned users (one row per member, no value); the hash
    ``date:user:ad:clickcount`` has one field ``<day>_<user>_<ad>`` per counter.
    """
    root = scratch_dir(spark, "blacklist_store_export")
    counters, blacklist = counters_store(f"{root}/counters"), set_store(f"{root}/blacklist", "user_id")
    _run(start_blacklist_with_counters(click_stream(_feed_stream(spark, data_dir)), counters, blacklist,
                                       f"{root}/checkpoint", min_clicks))
    members = blacklist.read(spark).select(*key_value_layout("blacklist", F.col("user_id"), F.lit(None)))
    field = F.concat_ws("_", F.date_format("day", "yyyy-MM-dd"), "user_id", "ad_id")
    counts = counters.read(spark).select(*key_value_layout("date:user:ad:clickcount", field, F.col("clicks")))
    return members.unionByName(counts)


def area_top3_store_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-area top-3 JSON as one hash per day: key ``top3_ads_per_day:<day>``, field area."""
    top = area_ads_top3_job(spark, data_dir)
    key = F.concat(F.lit("top3_ads_per_day:"), F.date_format("day", "yyyy-MM-dd"))
    return top.select(*key_value_layout(key, F.col("area"), F.col("top_ads_json")))


def parse_ad_click_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed as a stream into a fresh table and quarantine; return the typed clicks."""
    root = scratch_dir(spark, "parse_ad_click_feed")
    _run(start_feed_parse(_feed_stream(spark, data_dir), f"{root}/clicks", f"{root}/quarantine",
                          f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/clicks").select(*PARSED_COLUMNS)


def ad_click_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_dir(spark, "ad_click_totals")
    store = totals_store(f"{root}/totals")
    _run(start_click_totals(click_stream(_feed_stream(spark, data_dir)), store, f"{root}/checkpoint"))
    return store.read(spark)


def ad_click_increments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_dir(spark, "ad_click_increments")
    store = counts_store(f"{root}/counters", TOTAL_KEYS, "clicks", INCREMENT)
    _run(start_click_increments(click_stream(_feed_stream(spark, data_dir)), store, f"{root}/checkpoint"))
    return store.read(spark)


def area_ads_top3_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_dir(spark, "area_ads_top3")
    totals, top = totals_store(f"{root}/totals", by_day=True), top_ads_store(f"{root}/top3")
    _run(start_area_top_ads(click_stream(_feed_stream(spark, data_dir)), totals, top, f"{root}/checkpoint"))
    return top.read(spark)


def ad_click_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_dir(spark, "ad_click_trend")
    store = trend_store(f"{root}/trend")
    _run(start_click_trend(click_stream(_feed_stream(spark, data_dir)), store, f"{root}/checkpoint",
                           emitted=f"{root}/emitted"))
    return read_trend(spark, store)


def ad_blacklist_counters_job(spark: SparkSession, data_dir: str,
                              min_clicks: int = batch.COUNTER_MIN_CLICKS) -> DataFrame:
    root = scratch_dir(spark, "ad_blacklist_counters")
    counters = counters_store(f"{root}/counters")
    blacklist = set_store(f"{root}/blacklist", "user_id")
    _run(start_blacklist_with_counters(click_stream(_feed_stream(spark, data_dir)), counters, blacklist,
                                       f"{root}/checkpoint", min_clicks))
    return blacklist.read(spark)


def ad_blacklist_stateful_job(spark: SparkSession, data_dir: str,
                              min_clicks: int = batch.STATEFUL_MIN_CLICKS) -> DataFrame:
    ship_package(spark)
    root = scratch_dir(spark, "ad_blacklist_stateful")
    blacklist = set_store(f"{root}/blacklist", "user_id")
    _run(start_blacklist_stateful(click_stream(_feed_stream(spark, data_dir)), blacklist,
                                  f"{root}/checkpoint", min_clicks))
    return blacklist.read(spark)


def ad_click_user_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_dir(spark, "ad_click_user_sessions")
    store = sessions_store(f"{root}/sessions")
    _run(start_user_sessions(click_stream(_feed_stream(spark, data_dir)), store, f"{root}/checkpoint"))
    return read_user_sessions(spark, store)


def ad_feed_dedupe_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_dir(spark, "ad_feed_dedupe_stream")
    store = dedupe_store(f"{root}/deduplicated")
    _run(start_feed_dedupe(click_stream(_feed_stream(spark, data_dir), keep_value=True), store,
                           f"{root}/checkpoint"))
    return read_deduplicated(spark, store)
