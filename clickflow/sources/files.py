"""Text and whole-file sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (``value``) of the text files under ``path``, with the file name."""
    return spark.read.text(path).withColumn("source_file", F.input_file_name())


def scan_whole_files(spark: SparkSession, path: str, include_empty: bool = True) -> DataFrame:
    """One row per file under ``path``: ``(path, modification_time, content)``.

    Hidden (``.``) and marker (``_``) files are skipped by Hadoop's listing. The
    ``binaryFile`` source skips empty files, so ``include_empty`` also lists them through
    ``binaryFiles``, which keeps every file, and adds them with empty content.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .select("path", F.col("modificationTime").alias("modification_time"), "content"))
    if not include_empty:
        return files
    conf, recursive = spark.sparkContext._jsc.hadoopConfiguration(), "mapreduce.input.fileinputformat.input.dir.recursive"
    before = conf.get(recursive, "false")
    conf.set(recursive, "true")
    listed = spark.sparkContext.binaryFiles(path).map(lambda kv: (kv[0], len(kv[1])))
    conf.set(recursive, before)
    empty = (spark.createDataFrame(listed, "path string, length long").where("length = 0")
             .select("path", F.lit(None).cast("timestamp").alias("modification_time"),
                     F.lit(b"").cast("binary").alias("content")))
    return files.unionByName(empty)
