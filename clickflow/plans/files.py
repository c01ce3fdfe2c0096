"""Small-file packing: many small landing files into a few large key-value containers.

The ``small_files`` table stands for the landing folder (path, modification time, bytes);
:func:`clickflow.sources.files.scan_whole_files` produces the same rows from a real folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.session import scratch_dir
from clickflow.sinks.files import read_sequence_file, write_sequence_file
from clickflow.sources.tables import read_table


#: Containers written at once where readers don't need a single one.
CONTAINERS = 32


def base_name(path: str = "path") -> F.Column:
    return F.substring_index(F.col(path), "/", -1)


def packable_files(files: DataFrame) -> DataFrame:
    """Files to pack: every file except hidden (``.``) and marker (``_``) names; empty ones stay."""
    name = base_name()
    return files.where(~name.startswith(".") & ~name.startswith("_")).select("path", "content")


def pack_small_files(files: DataFrame, container_path: str, containers: int = 1) -> int:
    """Write the packable files into path-keyed SequenceFile containers, one unless told otherwise; returns their number."""
    return write_sequence_file(packable_files(files), container_path, files=containers)


def container_listing(records: DataFrame) -> DataFrame:
    """What a container holds: path, byte length and MD5 of each record."""
    return records.select("path", F.length("content").cast("bigint").alias("length"),
                          F.md5("content").alias("content_md5"))


def duplicate_files(files: DataFrame) -> DataFrame:
    """Groups of two or more byte-identical files, keyed by content digest.

    Files are grouped by MD5, SHA-256 and length together, so the bytes themselves never
    cross the shuffle; a group holding a large share of the files is combined map-side.
    """
    keyed = files.select("path", F.md5("content").alias("content_md5"),
                         F.sha2("content", 256).alias("_sha256"),
                         F.length("content").cast("bigint").alias("length"))
    groups = keyed.groupBy("content_md5", "_sha256", "length").agg(
        F.count("*").alias("file_count"), F.min("path").alias("first_path"))
    return groups.where(F.col("file_count") >= 2).select("content_md5", "length", "file_count", "first_path")


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "small_files")


def pack_small_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the landing files into a fresh container folder and return its records by path."""
    target = scratch_dir(spark, "packed_files")
    pack_small_files(_files(spark, data_dir), target)
    return read_sequence_file(spark, target).orderBy("path")


def unpack_packed_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the landing files into several containers, written side by side, and list what they hold."""
    target = scratch_dir(spark, "packed_files")
    pack_small_files(_files(spark, data_dir), target, CONTAINERS)
    return container_listing(read_sequence_file(spark, target))


def duplicate_small_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_files(_files(spark, data_dir))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# ---------------------------------------------------------------------------------------------

_PACKABLE = ("(SELECT path, content FROM small_files "
             "WHERE NOT starts_with(regexp_extract(path, '[^/]*$'), '.') "
             "AND NOT starts_with(regexp_extract(path, '[^/]*$'), '_'))")

PACK_SMALL_FILES_SQL = f"SELECT path, content FROM {_PACKABLE} ORDER BY path"

UNPACK_PACKED_FILES_SQL = f"SELECT path, CAST(octet_length(content) AS BIGINT) AS length, md5(content) AS content_md5 FROM {_PACKABLE}"

DUPLICATE_SMALL_FILES_SQL = """
SELECT md5(content) AS content_md5, CAST(octet_length(content) AS BIGINT) AS length, count(*) AS file_count,
       min(path) AS first_path
FROM small_files GROUP BY content HAVING count(*) >= 2"""
