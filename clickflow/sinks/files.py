"""File and table sinks for batch results."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_tsv(df: DataFrame, path: str, sort_by: Sequence[str], files: int | None = None,
              mode: str = "errorifexists") -> None:
    """Write ``df`` as unquoted TAB-separated lines, globally sorted by ``sort_by``.

    Rows are range-partitioned on the sort key, so part files read in name order form one
    sorted listing. Values are written as plain text (no quoting or trimming, unlike CSV).
    An existing ``path`` is an error unless ``mode`` says otherwise.
    """
    line = F.concat_ws("\t", *[F.col(c).cast("string") for c in df.columns]).alias("value")
    ordered = df.repartitionByRange(files, *sort_by) if files else df.orderBy(*sort_by)
    ordered.sortWithinPartitions(*sort_by).select(line).write.mode(mode).text(path)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                mode: str = "errorifexists") -> None:
    """Write Parquet; with ``partition_by`` an overwrite replaces only the partitions written."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def append_report(report: DataFrame, path: str, task_id: str) -> DataFrame:
    """Append a run's rows to the report table at ``path`` and return them as stored.

    The table is partitioned by ``task_id``, so readers of one run open its folder only. Rows are written
    beside the table and join it by a rename, so a failed write leaves no trace in it and the run can be tried again. A
    run id is used once: a second run under it fails and leaves the stored rows as they are.
    """
    if not re.fullmatch(r"[A-Za-z0-9._-]+", task_id):
        raise ValueError(f"a run id consists of letters, digits, '.', '_' and '-': {task_id!r}")
    if has_report(report.sparkSession, path, task_id):
        raise AnalysisException(f"run {task_id} is already stored in {path}")
    staged = f"{path}/_staged-{uuid.uuid4().hex}"
    report.drop("task_id").write.parquet(staged)
    files, source = _hadoop_path(report.sparkSession, staged)
    if not files.rename(source, _hadoop_path(report.sparkSession, f"{path}/task_id={task_id}")[1]):
        raise OSError(f"run {task_id} could not be added to {path}")
    stored = report.sparkSession.read.schema(report.drop("task_id").schema).parquet(f"{path}/task_id={task_id}")
    return stored.withColumn("task_id", F.lit(task_id)).select(*report.columns)


def has_report(spark: SparkSession, path: str, task_id: str) -> bool:
    """Whether the report table at ``path`` holds the run."""
    files, folder = _hadoop_path(spark, f"{path}/task_id={task_id}")
    return files.exists(folder)


def _hadoop_path(spark: SparkSession, name: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 1000) -> None:
    """Append rows to a JDBC table in batches of ``batch_size`` per round trip."""
    df.write.mode("append").option("batchsize", batch_size).jdbc(url, table, properties=properties or {})


def write_sequence_file(df: DataFrame, path: str, key: str = "path", value: str = "content", files: int = 1) -> int:
    """Write ``(key text, value bytes)`` records as ``files`` Hadoop SequenceFiles, sorted by key.

    With more than one file, records are range-partitioned by key, so part files in name order list
    the keys in byte order; give a large folder as many files as should be written at once.
    Returns the number of files. Readers get ``Text`` keys and ``BytesWritable`` values.
    """
    rows = df.select(key, value)
    ordered = (rows.repartitionByRange(files, key) if files > 1 else rows.repartition(1)).sortWithinPartitions(key)
    ordered.rdd.map(lambda r: (r[0], bytearray(r[1]))).saveAsSequenceFile(path)
    return files


def read_sequence_file(spark, path: str) -> DataFrame:
    """Read ``(Text, BytesWritable)`` SequenceFile records back as ``(path, content)`` rows."""
    rdd = spark.sparkContext.sequenceFile(path, "org.apache.hadoop.io.Text",
                                          "org.apache.hadoop.io.BytesWritable")
    return spark.createDataFrame(rdd.map(lambda kv: (kv[0], bytes(kv[1]))), "path string, content binary")


def write_lines(df: DataFrame, path: str, column: str = "value", mode: str = "errorifexists") -> None:
    """Write one text line per row from ``column`` (no header, no quoting)."""
    df.select(F.col(column).cast("string").alias("value")).write.mode(mode).text(path)
