"""Mobile traffic totals per phone number from tab-separated log lines.

A line is split on tabs with trailing empty pieces dropped. It is used when it has at least
six fields and its third- and second-from-last fields are integers that fit a bigint: the
phone is the second field, upstream bytes the third from last, downstream the second from
last. Anything else is rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators.ranking import top_n
from clickflow.plans import reference_sql as _r
from clickflow.session import scratch_dir
from clickflow.sinks.files import write_tsv
from clickflow.sources.tables import read_table

_INTEGER = r"^[+-]?[0-9]+\z"


def _fields() -> dict[str, F.Column]:
    """Field count, phone and byte counts, taken from both ends of the line however wide it is."""
    line = F.rtrim(F.col("line"), F.lit("\t"))
    tail = F.substring_index(line, "\t", -3)
    return {
        "count": F.when(line == "", 0).otherwise(F.length(line) - F.length(F.translate(line, "\t", "")) + 1),
        "phone": F.substring_index(F.substring_index(line, "\t", 2), "\t", -1),
        "up_bytes": F.substring_index(tail, "\t", 1),
        "down_bytes": F.substring_index(F.substring_index(tail, "\t", 2), "\t", -1),
    }


def _used() -> F.Column:
    fields = _fields()
    numbers = [fields[c].rlike(_INTEGER) & fields[c].try_cast("bigint").isNotNull() for c in ("up_bytes", "down_bytes")]
    return F.coalesce((fields["count"] >= 6) & numbers[0] & numbers[1], F.lit(False))


def _typed(used_lines: DataFrame) -> DataFrame:
    fields = _fields()
    return used_lines.select("*", fields["phone"].alias("phone"),
                             *[fields[c].try_cast("bigint").alias(c) for c in ("up_bytes", "down_bytes")])


def parse_flow_lines(lines: DataFrame) -> DataFrame:
    """Typed rows (source_file, phone, up_bytes, down_bytes) of the used lines."""
    return _typed(lines.where(_used())).select("source_file", "phone", "up_bytes", "down_bytes")


def rejected_flow_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot be used, with their source file and a reason."""
    reason = F.when(F.coalesce(_fields()["count"], F.lit(0)) < 6, "too_few_fields").otherwise("bad_byte_count")
    return lines.where(~_used()).select("source_file", "line", reason.alias("reason"))


def phone_flow(lines: DataFrame) -> DataFrame:
    """Upstream, downstream and total bytes per phone (map-side combined before the shuffle)."""
    totals = parse_flow_lines(lines).groupBy("phone").agg(F.sum("up_bytes").alias("up_flow"),
                                                          F.sum("down_bytes").alias("down_flow"))
    return totals.withColumn("sum_flow", F.col("up_flow") + F.col("down_flow"))


def phone_flow_top10(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` phones with most total traffic, ties by phone as text."""
    ranked = top_n(phone_flow(lines), [F.col("sum_flow").desc(), F.col("phone").asc()], n)
    return ranked.select(F.col("rank").cast("int"), "phone", "up_flow", "down_flow", "sum_flow")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flow_log_lines")


def phone_flow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total traffic per phone: rejected lines set aside and ``phone TAB up TAB down TAB sum``
    lines written sorted by phone to a fresh folder; returns the totals read back from them."""
    lines = _lines(spark, data_dir)
    target = scratch_dir(spark, "phone_flow")
    rejected_flow_lines(lines).write.parquet(f"{target}/rejected")
    write_phone_flow(phone_flow(lines), f"{target}/totals")
    parts = F.split(F.col("value"), "\t", -1)
    return (spark.read.option("lineSep", "\n").text(f"{target}/totals")
            .select(F.get(parts, 0).alias("phone"),
                    *[F.get(parts, i).cast("bigint").alias(c)
                      for i, c in enumerate(["up_flow", "down_flow", "sum_flow"], start=1)]))


def parse_flow_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected lines to a fresh quarantine folder and return the typed used lines."""
    lines = _lines(spark, data_dir)
    rejected_flow_lines(lines).write.mode("overwrite").parquet(scratch_dir(spark, "flow_quarantine"))
    return parse_flow_lines(lines)


def write_phone_flow(totals: DataFrame, path: str) -> None:
    """``phone TAB up TAB down TAB sum`` lines sorted by phone."""
    write_tsv(totals.select("phone", "up_flow", "down_flow", "sum_flow"), path, ["phone"])


def phone_flow_top10_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return phone_flow_top10(_lines(spark, data_dir))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# ---------------------------------------------------------------------------------------------

_PARSED = f"""(
SELECT source_file, f[2] AS phone, CAST(f[len(f) - 2] AS BIGINT) AS up_bytes, CAST(f[len(f) - 1] AS BIGINT) AS down_bytes
FROM (SELECT source_file, {_r.java_split('line', 'chr(9)')} AS f FROM flow_log_lines)
WHERE len(f) >= 6 AND regexp_full_match(f[len(f) - 2], '[+-]?[0-9]+') AND regexp_full_match(f[len(f) - 1], '[+-]?[0-9]+')
  AND TRY_CAST(f[len(f) - 2] AS BIGINT) IS NOT NULL AND TRY_CAST(f[len(f) - 1] AS BIGINT) IS NOT NULL)"""

PARSE_FLOW_LINES_SQL = f"SELECT * FROM {_PARSED}"

PHONE_FLOW_SQL = f"""
SELECT phone, CAST(sum(up_bytes) AS BIGINT) AS up_flow, CAST(sum(down_bytes) AS BIGINT) AS down_flow,
       CAST(sum(up_bytes) + sum(down_bytes) AS BIGINT) AS sum_flow
FROM {_PARSED} GROUP BY phone"""

PHONE_FLOW_TOP10_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY sum_flow DESC, phone) AS INTEGER) AS rank, phone, up_flow, down_flow, sum_flow
FROM ({PHONE_FLOW_SQL}) QUALIFY rank <= 10"""
