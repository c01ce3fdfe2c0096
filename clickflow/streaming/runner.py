"""Starting, stopping and maintaining the ad-click stream jobs together.

:func:`start_ad_jobs` starts every ad job on one feed, each with its own checkpoint and
stores below one root folder; :func:`stop_all` stops them cleanly. :func:`compact_stores`
folds the per-micro-batch logs of the keyed stores into snapshots.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickflow.session import scratch_dir, ship_package
from clickflow.sources.tables import read_stream_table
from clickflow.streaming import ads
from clickflow.streaming.stores import INCREMENT, KeyedStore, compact, counts_store, set_store


#: Micro-batch cadence of the long-running ad jobs: a batch every five seconds.
EVERY_FIVE_SECONDS = {"processingTime": "5 seconds"}


def ad_stores(root: str) -> dict[str, KeyedStore]:
    """The keyed stores of the ad jobs below ``root``."""
    return {
        "totals": ads.totals_store(f"{root}/stores/totals"),
        "increments": counts_store(f"{root}/stores/increments", ads.TOTAL_KEYS, "clicks", INCREMENT),
        "top_totals": ads.totals_store(f"{root}/stores/top_totals", by_day=True),
        "top3": ads.top_ads_store(f"{root}/stores/top3"),
        "trend": ads.trend_store(f"{root}/stores/trend"),
        "counters": ads.counters_store(f"{root}/stores/counters"),
        "blacklist": set_store(f"{root}/stores/blacklist", "user_id"),
        "stateful_blacklist": set_store(f"{root}/stores/stateful_blacklist", "user_id"),
    }


def start_ad_jobs(feed: Callable[[], DataFrame], root: str, trigger: dict | None = None) -> dict[str, StreamingQuery]:
    """Start the ad jobs on the stream ``feed()``, each with ``<root>/checkpoints/<job>``.

    The first job, ``clicks``, parses the feed and drops repeated deliveries; the others read the clicks that it has written below
    ``root``, so positions seen before are remembered once and not by every job.
    ``trigger`` is passed to every query: :data:`EVERY_FIVE_SECONDS` for a long-running
    deployment, ``{"availableNow": True}`` (the default) to process what has arrived and stop.
    """
    s = ad_stores(root)
    cp = f"{root}/checkpoints"
    trigger = trigger or {"availableNow": True}
    parsed = ads.click_stream(feed())
    written = ads.start_click_files(parsed, f"{root}/clicks", f"{cp}/clicks", trigger)
    if "processingTime" not in trigger:  # the other jobs take what is there when they start
        _wait_all({"clicks": written})

    def clicks() -> DataFrame:
        return parsed.sparkSession.readStream.schema(parsed.schema).parquet(f"{root}/clicks")

    return {
        "clicks": written,
        "ad_click_totals": ads.start_click_totals(clicks(), s["totals"], f"{cp}/totals", trigger=trigger),
        "ad_click_increments": ads.start_click_increments(clicks(), s["increments"], f"{cp}/increments",
                                                          trigger=trigger),
        "area_ads_top3": ads.start_area_top_ads(clicks(), s["top_totals"], s["top3"], f"{cp}/top3", trigger=trigger),
        "ad_click_trend": ads.start_click_trend(clicks(), s["trend"], f"{cp}/trend", emitted=f"{root}/trend_windows",
                                                trigger=trigger),
        "ad_blacklist_counters": ads.start_blacklist_with_counters(
            clicks(), s["counters"], s["blacklist"], f"{cp}/counters", trigger=trigger),
        "ad_blacklist_stateful": ads.start_blacklist_stateful(
            clicks(), s["stateful_blacklist"], f"{cp}/stateful", trigger=trigger),
    }


def stop_all(queries: dict[str, StreamingQuery], timeout_seconds: float = 60.0) -> None:
    """Stop every query between micro-batches, waiting up to ``timeout_seconds`` for a running one."""
    for query in queries.values():
        until = time.monotonic() + timeout_seconds
        while query.isActive and query.status["isTriggerActive"] and time.monotonic() < until:
            time.sleep(0.05)
        query.stop()


def _wait_all(queries: dict[str, StreamingQuery]) -> None:
    for query in queries.values():
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def realtime_ad_entry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all ad jobs on the feed table to its end and report batches and stored keys per job."""
    ship_package(spark)
    root = scratch_dir(spark, "realtime_ads")
    queries = start_ad_jobs(lambda: read_stream_table(spark, data_dir, "ad_click_feed"), root)
    _wait_all(queries)
    stores = ad_stores(root)
    job_store = {"ad_click_totals": "totals", "ad_click_increments": "increments", "area_ads_top3": "top3",
                 "ad_click_trend": "trend", "ad_blacklist_counters": "blacklist",
                 "ad_blacklist_stateful": "stateful_blacklist"}
    summary = None
    for job in job_store:
        query = queries[job]
        batches = (query.lastProgress or {}).get("batchId", -1) + 1
        rows = (stores[job_store[job]].read(spark).agg(F.count("*").alias("stored_keys"))
                .select(F.lit(job).alias("job"), F.lit(batches).cast("bigint").alias("batches"),
                        F.lit(query.isActive).alias("active"), "stored_keys"))
        summary = rows if summary is None else summary.unionByName(rows)
    return summary


def compact_stores(spark: SparkSession, stores: dict[str, KeyedStore]) -> DataFrame:
    """Fold each store's log up to its newest batch into a snapshot; report log and snapshot sizes."""
    parts = []
    for name, store in stores.items():
        log = store.log(spark)
        upto = log.agg(F.max("batch_id")).first()[0]
        path = compact(spark, store, upto)
        tag = [F.lit(name).alias("store"), F.lit(upto).cast("bigint").alias("upto_batch")]
        parts.append(log.select(*tag, F.lit(1).alias("l"), F.lit(0).alias("s")))
        parts.append(spark.read.parquet(path).select(*tag, F.lit(0).alias("l"), F.lit(1).alias("s")))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.groupBy("store", "upto_batch").agg(F.sum("l").cast("bigint").alias("log_rows"),
                                                   F.sum("s").cast("bigint").alias("snapshot_rows"))


def compact_keyed_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the totals and increments jobs on the feed, then compact both stores."""
    root = scratch_dir(spark, "compact_keyed_state")
    stores = ad_stores(root)

    def feed() -> DataFrame:
        return ads.click_stream(read_stream_table(spark, data_dir, "ad_click_feed"))

    _wait_all({
        "totals": ads.start_click_totals(feed(), stores["totals"], f"{root}/checkpoints/totals"),
        "increments": ads.start_click_increments(feed(), stores["increments"], f"{root}/checkpoints/increments"),
    })
    return compact_stores(spark, {"totals": stores["totals"], "increments": stores["increments"]})
