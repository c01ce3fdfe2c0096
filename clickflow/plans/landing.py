"""Records inside small delimited files, loaded from the landing folder into one table.

A load reads the files' bytes, writes their records, and sets bad lines and files that can't be loaded aside
with the reason. Every loaded file is remembered by the digest of its bytes, so content that is delivered again, in
the same load or a later one, is not loaded twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.plans.files import base_name
from clickflow.session import ensure_checkpoint_dir, scratch_dir
from clickflow.sinks.versions import VersionedTable
from clickflow.sources.tables import read_table

#: First line of the files that hold records.
HEADER = "id,word,amount"


def _schema(**columns: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in columns.items()] + [T.StructField("load", T.StringType())])


@dataclass(frozen=True)
class LandingTables:
    """Tables below ``root``, each divided by load: ``records``, ``bad_lines`` and ``files``.

    ``files`` lists every file with its digest, and the ``reason`` why it wasn't loaded (null if it was).
    """

    root: str

    @property
    def records(self) -> VersionedTable:
        return VersionedTable(f"{self.root}/records", _schema(path=T.StringType(), line_no=T.LongType(), id=T.LongType(), word=T.StringType(), amount=T.LongType()), ("load",))

    @property
    def bad_lines(self) -> VersionedTable:
        return VersionedTable(f"{self.root}/bad_lines", _schema(path=T.StringType(), line_no=T.LongType(), line=T.StringType()), ("load",))

    @property
    def files(self) -> VersionedTable:
        return VersionedTable(f"{self.root}/files", _schema(path=T.StringType(), digest=T.StringType(), reason=T.StringType()), ("load",))


def judged_files(files: DataFrame, loaded: DataFrame) -> DataFrame:
    """``(path, digest, reason)`` of the files that aren't hidden; ``loaded`` holds the digests loaded before.

    Of files with equal bytes only the one modified first is loaded, then the first by path.
    """
    name, text = base_name(), F.col("content").cast("string")
    reason = (F.when(~F.is_valid_utf8(text), "not UTF-8").when(F.substring_index(text, "\n", 1) != HEADER, "no header"))
    rows = files.where(~name.startswith(".") & ~name.startswith("_")).select(
        "path", "modification_time", F.sha2("content", 256).alias("digest"), reason.alias("reason"))
    first = rows.where("reason IS NULL").groupBy("digest").agg(F.min(F.struct("modification_time", "path"))["path"].alias("first"))
    before = loaded.select("digest", F.lit(True).alias("before")).distinct()
    again = F.when(F.col("before"), "loaded before").when(F.col("first") != F.col("path"), "same content as another file")
    return rows.join(first, "digest", "left").join(before, "digest", "left").select("path", "digest", F.coalesce("reason", again).alias("reason"))


def file_lines(files: DataFrame) -> DataFrame:
    """``(path, line_no, line)`` of the lines after the header; a line feed at the end starts no line."""
    lines = F.split(F.col("content").cast("string"), "\n", -1)
    return files.select("path", F.posexplode(F.when(F.element_at(lines, -1) == "", F.slice(lines, 1, F.size(lines) - 1)).otherwise(lines)).alias("at", "line")) \
        .where("at > 0").select("path", (F.col("at") + 1).cast("long").alias("line_no"), "line")


def _number(field: Column) -> Column:
    return F.when(field.rlike(r"^-?[0-9]+\z"), field.try_cast("bigint"))


def load_landing_files(files: DataFrame, tables: LandingTables, load: str) -> None:
    """Load the records of ``files`` under the name ``load``; the same load again replaces what it brought.

    The table of files is written last, so content counts as loaded only when its records are stored.
    """
    spark = files.sparkSession
    ensure_checkpoint_dir(spark)
    tag = F.lit(load).alias("load")
    judged = judged_files(files, tables.files.read(spark).where((F.col("load") != load) & F.col("reason").isNull())).checkpoint()
    lines = file_lines(files.join(judged.where("reason IS NULL").select("path"), "path", "left_semi"))
    fields = lines.withColumn("fields", F.split("line", ",", -1)).select(
        "*", _number(F.get("fields", F.lit(0))).alias("id"), F.get("fields", F.lit(1)).alias("word"), _number(F.get("fields", F.lit(2))).alias("amount"))
    good = (F.size("fields") == 3) & F.col("id").isNotNull() & F.col("amount").isNotNull()
    tables.records.replace(fields.where(good).select("*", tag), [load])
    tables.bad_lines.replace(fields.where(~good).select("*", tag), [load])
    tables.files.replace(judged.select("*", tag), [load])


def landing_files_load_job(spark: SparkSession, data_dir: str, root: str | None = None, load: str = "first") -> DataFrame:
    """Load the landing folder into the tables at ``root`` and return the records."""
    tables = LandingTables(root or scratch_dir(spark, "landing"))
    load_landing_files(read_table(spark, data_dir, "small_files"), tables, load)
    return tables.records.read(spark).drop("load")


LANDING_FILES_LOAD_SQL = f"""
WITH texts AS (SELECT path, modification_time, content, decode(content) AS text FROM small_files
               WHERE TRY(decode(content)) IS NOT NULL AND NOT regexp_matches(path, '(^|/)[._][^/]*$')),
     chosen AS (SELECT * FROM texts WHERE string_split(text, chr(10))[1] = '{HEADER}'
                QUALIFY row_number() OVER (PARTITION BY content ORDER BY modification_time, path) = 1),
     lines AS (SELECT path, unnest(string_split(text, chr(10))) AS line, generate_subscripts(string_split(text, chr(10)), 1) AS line_no FROM chosen)
SELECT path, line_no, CAST(f[1] AS BIGINT) AS id, f[2] AS word, CAST(f[3] AS BIGINT) AS amount
FROM (SELECT *, string_split(line, ',') AS f FROM lines WHERE line_no > 1)
WHERE len(f) = 3 AND regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[3], '-?[0-9]+')
  AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL"""
