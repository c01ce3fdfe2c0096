"""Stream sources that produce the feed table's columns.

The ad jobs read any streaming DataFrame with the columns of the ``ad_click_feed`` table
(``kafka_partition, kafka_offset, arrival_ts, value``): a folder of arriving Parquet files
(:func:`clickflow.sources.tables.read_stream_table`) or a Kafka topic (:func:`read_kafka_feed`,
which needs the Spark Kafka connector on the classpath).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_to_feed(raw: DataFrame) -> DataFrame:
    """Kafka source rows as feed rows: partition, offset, broker timestamp and text value."""
    return raw.select(F.col("partition").alias("kafka_partition"),
                      F.col("offset").alias("kafka_offset"),
                      F.col("timestamp").alias("arrival_ts"),
                      F.col("value").cast("string").alias("value"))


def read_kafka_feed(spark: SparkSession, bootstrap_servers: str, topic: str,
                    starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to ``topic`` and return the feed columns (values read as UTF-8 text)."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return kafka_to_feed(reader.load())


def publish_lines_to_kafka(lines: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str):
    """Stream a ``value`` column of text lines to a Kafka topic, unkeyed."""
    return (lines.select("value").writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())
