"""From raw documents to training shards: filter, de-duplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps; it is written to the
session's shared folder before the next stage reads it, so a lost executor costs one stage
at most. ``run`` goes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.llm.decontamination import without_contaminated
from clickflow.llm.quality_rules import without_low_quality
from clickflow.llm.sharding import sharded
from clickflow.llm.simhash import without_near_duplicates
from clickflow.llm.source_mixing import mixed
from clickflow.session import scratch_dir


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the rule ensemble, learnt from the labelled ones, doesn't reject."""
    return without_low_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked."""
    return without_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that don't hold passages of the benchmark."""
    return without_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of the sources takes them."""
    return mixed(docs)


def sharding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their shard and their slot in it."""
    return sharded(docs)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
