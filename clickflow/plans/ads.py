"""Ad-click feed: parsing and the batch forms of the ad reports.

A feed message is ``ts area city user_id ad_id`` separated by single spaces, ``ts`` being
event time in epoch milliseconds. A message is identified by its (partition, offset) and
counted once however often that position was delivered. The same transforms run on a
micro-batch inside the streaming jobs (:mod:`clickflow.streaming.ads`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.columns import epoch_millis_to_day, floor_timestamp
from clickflow.operators.ranking import top_n_per_group
from clickflow.operators.sequences import running_ordinal
from clickflow.plans import reference_sql as _r
from clickflow.session import ensure_checkpoint_dir, scratch_dir
from clickflow.sinks.files import write_lines
from clickflow.sinks.keyvalue import export_hash_fields
from clickflow.sources.tables import read_table

POSITION = ["kafka_partition", "kafka_offset"]
PARSED_COLUMNS = ["kafka_partition", "kafka_offset", "arrival_ts", "event_ts", "day", "area",
                  "city", "user_id", "ad_id"]

#: Ban thresholds: more than 50 clicks (so 51) for the state-based job, 100 for the counter job.
STATEFUL_MIN_CLICKS = 51
COUNTER_MIN_CLICKS = 100


#: A valid message: digits, two non-empty fields, digits, digits, single spaces between them,
#: and optionally more fields after a space. ``(?s)`` and ``\z`` make it exact to the end.
VALID_MESSAGE = r"(?s)^[0-9]+ [^ ]+ [^ ]+ [0-9]+ [0-9]+(?: .*)?\z"


#: Largest epoch-millisecond value a timestamp can hold (microseconds must fit a bigint).
MAX_EPOCH_MILLIS = 9_223_372_036_854_775


def _validity(value: Column) -> Column:
    first = F.substring_index(value, " ", 1)
    fits = (F.length(first) <= 15) | (first.try_cast("bigint") <= F.lit(MAX_EPOCH_MILLIS))
    return F.coalesce(value.rlike(VALID_MESSAGE) & fits, F.lit(False))


def parse_messages(feed: DataFrame) -> DataFrame:
    """Mark each message valid or not (``_valid``) and split it once (``_fields``).

    Valid: at least five fields on single spaces, none of the first five empty, the first
    (epoch ms), fourth (user) and fifth (ad) all ASCII digits; later fields are ignored. An
    epoch value beyond what a timestamp can hold is malformed too.
    Validity is one anchored regular expression over the text, so filtering on it never
    re-runs the split.
    """
    return (feed.withColumn("_valid", _validity(F.col("value")))
            .withColumn("_fields", F.split(F.col("value"), " ", 6)))


def _typed(parsed: DataFrame, keep_value: bool = False) -> DataFrame:
    ms = F.get(F.col("_fields"), 0).cast("bigint")
    return parsed.select(
        *(["value"] if keep_value else []),
        "kafka_partition", "kafka_offset", "arrival_ts",
        F.timestamp_millis(ms).alias("event_ts"),
        epoch_millis_to_day(ms).alias("day"),
        F.get(F.col("_fields"), 1).alias("area"),
        F.get(F.col("_fields"), 2).alias("city"),
        F.get(F.col("_fields"), 3).alias("user_id"),
        F.get(F.col("_fields"), 4).alias("ad_id"))


def unique_positions(feed: DataFrame) -> DataFrame:
    """One row per (partition, offset); repeated deliveries of a position are copies."""
    return feed.dropDuplicates(POSITION)


def valid_clicks(feed: DataFrame, dedupe: bool = True, keep_value: bool = False) -> DataFrame:
    """Typed rows of the valid messages, each position once when ``dedupe`` is set."""
    source = unique_positions(feed) if dedupe else feed
    parsed = parse_messages(source)
    return _typed(parsed.where("_valid"), keep_value)


def quarantined_messages(feed: DataFrame, dedupe: bool = True) -> DataFrame:
    """Null, empty and malformed messages with their raw value and a reason."""
    source = unique_positions(feed) if dedupe else feed
    parsed = parse_messages(source).where(~F.col("_valid"))
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(F.col("value") == "", F.lit("empty_value"))
              .otherwise(F.lit("malformed_value")))
    return parsed.select(*POSITION, "arrival_ts", "value", reason.alias("reason"))


def click_totals(clicks: DataFrame) -> DataFrame:
    """Clicks per (day, area, city, ad_id)."""
    return clicks.groupBy("day", "area", "city", "ad_id").agg(F.count("*").alias("clicks"))


def area_totals(city_totals: DataFrame) -> DataFrame:
    """City totals summed up to (day, area, ad_id)."""
    return (city_totals.groupBy("day", "area", "ad_id").agg(F.sum("clicks").alias("clicks"))
            .where(F.col("clicks") > 0))


def ranked_ads_json(area_ad_totals: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` ads per (day, area) as a compact JSON object in rank order.

    Ties are broken by ad id as text. Each group keeps at most ``n`` rows before the ranked
    entries are gathered, so the collected list is bounded by ``n``.
    """
    ranked = top_n_per_group(area_ad_totals, ["day", "area"],
                             [F.col("clicks").desc(), F.col("ad_id").asc()], n)
    entries = F.sort_array(F.collect_list(F.struct("rank", "ad_id", "clicks")))
    as_map = F.map_from_entries(F.transform(entries, lambda e: F.struct(e["ad_id"], e["clicks"])))
    return ranked.groupBy("day", "area").agg(F.to_json(as_map).alias("top_ads_json"))


def bucket_counts(clicks: DataFrame, bucket_seconds: int = 10) -> DataFrame:
    """Clicks per event-time bucket (event time floored to ``bucket_seconds``)."""
    return (clicks.groupBy(floor_timestamp("event_ts", bucket_seconds).alias("bucket"))
            .agg(F.count("*").alias("clicks")))


def windows_of_buckets(buckets: DataFrame, window_seconds: int = 60, slide_seconds: int = 10) -> DataFrame:
    """Spread bucket counts over the sliding windows that contain each bucket.

    Windows cover ``[window_end - window, window_end)`` and end at multiples of the slide, so
    a bucket ``b`` belongs to the windows ending in ``(b, b + window]``: a fixed small number
    per bucket, generated per row without any join.
    """
    step = slide_seconds * 1_000_000
    first_end = F.timestamp_micros((F.floor(F.unix_micros("bucket") / F.lit(step)) + 1) * F.lit(step))
    last_end = F.timestamp_micros(
        F.floor((F.unix_micros("bucket") + F.lit(window_seconds * 1_000_000)) / F.lit(step)) * F.lit(step))
    ends = F.sequence(first_end, last_end, F.expr(f"INTERVAL {slide_seconds} SECONDS"))
    return buckets.select(F.explode(ends).alias("window_end"), "bucket", "clicks")


def click_trend_by_arrival(clicks: DataFrame, window_seconds: int = 60, slide_seconds: int = 10,
                           bucket_seconds: int = 10) -> DataFrame:
    """Clicks per (window_end, bucket) with windows on arrival time and buckets on event time.

    A click belongs to the windows whose span ``[window_end - window, window_end)`` contains
    its arrival time, and to the bucket of its event time: the trend a consumer sees as
    clicks arrive, late ones landing in old buckets of a recent window.
    """
    step = slide_seconds * 1_000_000
    arrival = F.unix_micros("arrival_ts")
    first_end = F.timestamp_micros((F.floor(arrival / F.lit(step)) + 1) * F.lit(step))
    last_end = F.timestamp_micros(F.floor((arrival + F.lit(window_seconds * 1_000_000)) / F.lit(step)) * F.lit(step))
    ends = F.sequence(first_end, last_end, F.expr(f"INTERVAL {slide_seconds} SECONDS"))
    placed = clicks.select(F.explode(ends).alias("window_end"),
                           floor_timestamp("event_ts", bucket_seconds).alias("bucket"))
    return placed.groupBy("window_end", "bucket").agg(F.count("*").alias("clicks"))


def day_user_ad_counts(clicks: DataFrame) -> DataFrame:
    return clicks.groupBy("day", "user_id", "ad_id").agg(F.count("*").alias("clicks"))


def offending_keys(clicks: DataFrame, min_clicks: int = COUNTER_MIN_CLICKS) -> DataFrame:
    """(day, user, ad) keys whose clicks reach ``min_clicks``, with their full counts."""
    return day_user_ad_counts(clicks).where(F.col("clicks") >= min_clicks)


def click_ordinals(clicks: DataFrame) -> DataFrame:
    """Each click's 1-based position within its (day, user, ad), by event time then position."""
    ordered = running_ordinal(clicks, ["day", "user_id", "ad_id"],
                              ["event_ts", "kafka_partition", "kafka_offset"],
                              split=floor_timestamp("event_ts", 3600))
    return ordered.select("kafka_partition", "kafka_offset", "day", "user_id", "ad_id", "ordinal")


def canonical_lines(feed: DataFrame) -> DataFrame:
    """Valid messages re-written as their first five fields joined by single spaces."""
    parsed = parse_messages(unique_positions(feed)).where("_valid")
    head = F.substring_index(F.col("value"), " ", 5)
    return parsed.select(*POSITION, head.alias("value"))


def state_key_export(totals: DataFrame) -> DataFrame:
    """Totals in key-value layout: constant key, ``day_area_city_ad`` field, decimal value.

    Keys whose area or city contains ``_`` would be ambiguous once joined and are left out.
    """
    safe = totals.where(~F.col("area").contains("_") & ~F.col("city").contains("_"))
    return safe.select(
        F.lit("date:area:city:ads").alias("store_key"),
        F.concat_ws("_", F.date_format("day", "yyyy-MM-dd"), "area", "city", "ad_id").alias("field"),
        F.col("clicks").cast("string").alias("value"))


def late_click_report(clicks: DataFrame) -> DataFrame:
    """Clicks and maximal lateness (arrival minus event time) per (day, lateness band)."""
    lateness_us = F.unix_micros("arrival_ts") - F.unix_micros("event_ts")
    band = (F.when(lateness_us < 60 * 1_000_000, "under_1m")
            .when(lateness_us < 3600 * 1_000_000, "1m_to_1h")
            .when(lateness_us < 86400 * 1_000_000, "1h_to_1d")
            .otherwise("over_1d"))
    late = clicks.select("day", band.alias("band"),
                         F.floor(lateness_us / F.lit(1_000_000)).alias("lateness_s"))
    return late.groupBy("day", "band").agg(F.count("*").alias("clicks"),
                                           F.max("lateness_s").cast("bigint").alias("max_lateness_s"))


def hourly_on_time(clicks: DataFrame) -> DataFrame:
    """Per (event hour, ad): clicks that arrived within an hour of the event, and later ones."""
    on_time = F.unix_micros("arrival_ts") - F.unix_micros("event_ts") <= F.lit(3600 * 1_000_000)
    hourly = clicks.select(floor_timestamp("event_ts", 3600).alias("hour"), "ad_id", on_time.alias("_on"))
    return hourly.groupBy("hour", "ad_id").agg(F.count_if("_on").alias("on_time_clicks"),
                                               F.count_if(~F.col("_on")).alias("late_clicks"))


def daily_ad_reach(clicks: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact clicks and approximate distinct users per (day, ad).

    Distinct users come from mergeable HLL sketches (about 0.8% standard error at the default
    size, and exact in practice for small counts, where the sketch is still a list).
    """
    return clicks.groupBy("day", "ad_id").agg(
        F.count("*").alias("clicks"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("approx_users"))


# ---------------------------------------------------------------------------------------------
# Entry points
# ---------------------------------------------------------------------------------------------

def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_click_feed")


def parse_ad_click_feed_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed clicks of the feed table read in one batch."""
    return valid_clicks(_feed(spark, data_dir)).select(*PARSED_COLUMNS)


def ad_click_ordinal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return click_ordinals(valid_clicks(_feed(spark, data_dir)))


def publish_ad_clicks_job(spark: SparkSession, data_dir: str, lines_dir: str | None = None) -> DataFrame:
    """Write the canonical lines as text to ``lines_dir`` (by default a fresh folder) and return them
    with their positions."""
    ensure_checkpoint_dir(spark)
    lines = canonical_lines(_feed(spark, data_dir)).checkpoint()
    write_lines(lines, lines_dir or scratch_dir(spark, "published_clicks"))
    return lines


def ad_state_key_export_job(spark: SparkSession, data_dir: str,
                            client_factory: Callable[[], object] | None = None) -> DataFrame:
    """Write the click totals to a key-value store and return what was written.

    ``client_factory`` opens the store's client (see :func:`export_hash_fields`). Without one, the
    fields go to a table in the session's shared folder, from which a store can be loaded.
    """
    ensure_checkpoint_dir(spark)
    fields = state_key_export(click_totals(valid_clicks(_feed(spark, data_dir))))
    if client_factory is None:
        folder = scratch_dir(spark, "key_value_export")
        fields.write.parquet(folder)
        return spark.read.parquet(folder)
    fields = fields.checkpoint()
    export_hash_fields(fields, client_factory)
    return fields


def ad_offending_keys_job(spark: SparkSession, data_dir: str,
                          min_clicks: int = COUNTER_MIN_CLICKS) -> DataFrame:
    return offending_keys(valid_clicks(_feed(spark, data_dir)), min_clicks)


def area_ad_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_totals(click_totals(valid_clicks(_feed(spark, data_dir))))


def ad_click_trend_by_arrival_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return click_trend_by_arrival(valid_clicks(_feed(spark, data_dir)))


def ad_late_click_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_click_report(valid_clicks(_feed(spark, data_dir)))


def ad_clicks_hourly_on_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_on_time(valid_clicks(_feed(spark, data_dir)))


def approx_daily_ad_reach_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_ad_reach(valid_clicks(_feed(spark, data_dir)))




# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs return with default parameters
# ---------------------------------------------------------------------------------------------

_V = _r.VALID_CLICKS

PARSE_AD_CLICK_FEED_BATCH_SQL = f"""
SELECT kafka_partition, kafka_offset, arrival_ts, event_ts, day, area, city, user_id, ad_id FROM {_V}"""

AD_CLICK_ORDINAL_SQL = f"""
SELECT kafka_partition, kafka_offset, day, user_id, ad_id,
       row_number() OVER (PARTITION BY day, user_id, ad_id ORDER BY event_ts, kafka_partition, kafka_offset) AS ordinal
FROM {_V}"""

PUBLISH_AD_CLICKS_SQL = f"""
SELECT kafka_partition, kafka_offset, array_to_string(fields[1:5], ' ') AS value FROM {_V}"""

AD_CLICK_TOTALS_SQL = f"""
SELECT day, area, city, ad_id, count(*) AS clicks FROM {_V} GROUP BY 1, 2, 3, 4"""

AD_STATE_KEY_EXPORT_SQL = f"""
SELECT 'date:area:city:ads' AS store_key,
       strftime(day, '%Y-%m-%d') || '_' || area || '_' || city || '_' || ad_id AS field,
       CAST(count(*) AS VARCHAR) AS value
FROM {_V} WHERE NOT contains(area, '_') AND NOT contains(city, '_') GROUP BY day, area, city, ad_id"""

AD_OFFENDING_KEYS_SQL = f"""
SELECT day, user_id, ad_id, count(*) AS clicks FROM {_V} GROUP BY 1, 2, 3 HAVING count(*) >= 100"""

AREA_AD_TOTALS_SQL = f"""
SELECT day, area, ad_id, count(*) AS clicks FROM {_V} GROUP BY 1, 2, 3"""

AREA_ADS_TOP3_SQL = f"""
SELECT day, area,
       '{{' || string_agg('"' || ad_id || '":' || CAST(clicks AS VARCHAR), ',' ORDER BY rk) || '}}' AS top_ads_json
FROM (SELECT day, area, ad_id, clicks,
             row_number() OVER (PARTITION BY day, area ORDER BY clicks DESC, ad_id) AS rk
      FROM (SELECT day, area, ad_id, count(*) AS clicks FROM {_V} GROUP BY 1, 2, 3)
      QUALIFY rk <= 3)
GROUP BY day, area"""

AD_CLICK_TREND_SQL = f"""
WITH b AS (SELECT make_timestamp((epoch_ms(event_ts) // 10000) * 10000 * 1000) AS bucket, count(*) AS clicks
           FROM {_V} GROUP BY 1)
SELECT b.bucket + INTERVAL (k * 10) SECOND AS window_end, b.bucket, b.clicks
FROM b, range(1, 7) AS r(k)"""

AD_BLACKLIST_STATEFUL_SQL = f"""
SELECT DISTINCT user_id FROM (SELECT day, user_id, ad_id FROM {_V} GROUP BY 1, 2, 3 HAVING count(*) >= 51)"""

AD_BLACKLIST_COUNTERS_SQL = f"""
SELECT DISTINCT user_id FROM (SELECT day, user_id, ad_id FROM {_V} GROUP BY 1, 2, 3 HAVING count(*) >= 100)"""

AD_LATE_CLICK_REPORT_SQL = f"""
SELECT day, band, count(*) AS clicks, CAST(max(lateness_s) AS BIGINT) AS max_lateness_s
FROM (SELECT day, epoch_us(arrival_ts) - epoch_us(event_ts) AS us,
             CASE WHEN us < 60000000 THEN 'under_1m' WHEN us < 3600000000 THEN '1m_to_1h'
                  WHEN us < 86400000000 THEN '1h_to_1d' ELSE 'over_1d' END AS band,
             floor(us / 1000000) AS lateness_s
      FROM {_V})
GROUP BY 1, 2"""

AD_CLICKS_HOURLY_ON_TIME_SQL = f"""
SELECT date_trunc('hour', event_ts) AS hour, ad_id,
       count(*) FILTER (WHERE epoch_us(arrival_ts) - epoch_us(event_ts) <= 3600000000) AS on_time_clicks,
       count(*) FILTER (WHERE epoch_us(arrival_ts) - epoch_us(event_ts) > 3600000000) AS late_clicks
FROM {_V} GROUP BY 1, 2"""

AD_CLICK_INCREMENTS_SQL = AD_CLICK_TOTALS_SQL

AD_FEED_DEDUPE_STREAM_SQL = f"""
SELECT kafka_partition, kafka_offset, arrival_ts, event_ts, day, area, city, user_id, ad_id FROM {_V}
QUALIFY row_number() OVER (PARTITION BY value ORDER BY arrival_ts, kafka_partition, kafka_offset) = 1"""

AD_CLICK_USER_SESSIONS_SQL = f"""
SELECT user_id, min(event_ts) AS first_click, max(event_ts) AS last_click, count(*) AS clicks,
       count(DISTINCT ad_id) AS distinct_ads
FROM (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS sid
      FROM (SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL OR event_ts - lag(event_ts) OVER w > INTERVAL 300 SECOND
                           THEN 1 ELSE 0 END AS new
            FROM {_V} WINDOW w AS (PARTITION BY user_id ORDER BY event_ts)))
GROUP BY user_id, sid"""

PARSE_AD_CLICK_FEED_SQL = PARSE_AD_CLICK_FEED_BATCH_SQL

AD_CLICK_TREND_BY_ARRIVAL_SQL = f"""
WITH c AS (SELECT epoch_us(arrival_ts) AS a, make_timestamp((epoch_ms(event_ts) // 10000) * 10000 * 1000) AS bucket
           FROM {_V})
SELECT make_timestamp(((a // 10000000) + k) * 10000000) AS window_end, bucket, count(*) AS clicks
FROM c, range(1, 7) AS r(k)
WHERE ((a // 10000000) + k) * 10000000 <= a + 60000000
GROUP BY 1, 2"""

BLACKLIST_STORE_EXPORT_SQL = f"""
SELECT 'blacklist' AS store_key, user_id AS field, CAST(NULL AS VARCHAR) AS value
FROM (SELECT DISTINCT user_id FROM (SELECT day, user_id, ad_id FROM {_V} GROUP BY 1, 2, 3 HAVING count(*) >= 100))
UNION ALL
SELECT 'date:user:ad:clickcount', strftime(day, '%Y-%m-%d') || '_' || user_id || '_' || ad_id, CAST(count(*) AS VARCHAR)
FROM {_V} GROUP BY day, user_id, ad_id"""

AREA_TOP3_STORE_EXPORT_SQL = f"""
SELECT 'top3_ads_per_day:' || strftime(day, '%Y-%m-%d') AS store_key, area AS field, top_ads_json AS value
FROM ({AREA_ADS_TOP3_SQL})"""
