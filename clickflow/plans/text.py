"""Word counts over text lines.

Tokens are what splitting a line on the single space character gives, Java style: leading
and inner empty pieces are kept, trailing ones dropped, so ``"a  b "`` yields ``a``, ``""``
and ``b``; an empty line yields one empty token and a line of only spaces none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.columns import split_dropping_trailing
from clickflow.functions.text import WHITE_SPACE, casefolded_words
from clickflow.operators.ranking import top_n
from clickflow.operators.sketches import heavy_hitters
from clickflow.plans import reference_sql as _r
from clickflow.session import ensure_checkpoint_dir, scratch_dir, ship_package
from clickflow.sinks.files import write_tsv
from clickflow.sources.tables import read_table

#: Folders that a search index is divided into.
INDEX_BUCKETS = 64


def tokens(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per token with its 1-based ``position`` in the line."""
    return lines.select("*", F.posexplode(split_dropping_trailing(line_col, " ")).alias("_pos", "token")) \
        .withColumn("position", (F.col("_pos") + 1).cast("int")).drop("_pos")


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Occurrences of each exact token, the empty token included."""
    words = lines.select(F.explode(split_dropping_trailing(line_col, " ")).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("count"))


def word_count_casefold(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Word counts with case, Unicode form, white space and edge punctuation normalised.

    Pieces between white space are counted first, so only the distinct ones go through Python.
    """
    pieces = lines.select(F.explode(F.split(line_col, f"[{WHITE_SPACE}]+")).alias("piece"))
    counts = pieces.groupBy("piece").agg(F.count("*").alias("n"))
    words = counts.select(F.explode(casefolded_words("piece")).alias("word"), "n")
    return words.groupBy("word").agg(F.sum("n").alias("count"))


def search_index(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Which files hold a word, how often, and how telling it is there: ``(word, path, occurrences, files, weight)``.

    Words are those of :func:`word_count_casefold`. ``files`` counts the files with the word, and ``weight`` is
    occurrences times the logarithm of all files per file with the word, so a word found everywhere weighs nothing.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    pieces = lines.select("path", F.explode(F.split(line_col, f"[{WHITE_SPACE}]+")).alias("piece")).groupBy("path", "piece").agg(F.count("*").alias("n"))
    words = pieces.select("path", F.explode(casefolded_words("piece")).alias("word"), "n")
    postings = words.groupBy("word", "path").agg(F.sum("n").alias("occurrences")).checkpoint()
    files = postings.groupBy("word").agg(F.count("*").alias("files"))
    every = lines.select("path").distinct().count()
    return postings.join(files, "word").select("word", "path", "occurrences", "files", (F.col("occurrences") * F.log(F.lit(float(every)) / F.col("files"))).alias("weight"))


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(INDEX_BUCKETS)).cast("int")


def write_search_index(index: DataFrame, path: str) -> None:
    """Write the index as a table in which a word lies in one of ``INDEX_BUCKETS`` folders, sorted.

    Rows are dealt out by ranges, so the files of a very common word are written by several tasks.
    """
    rows = index.withColumn("bucket", _bucket(F.col("word"))).repartitionByRange("bucket", "word", "path")
    rows.sortWithinPartitions("bucket", "word", "path").write.partitionBy("bucket").parquet(path)


def find_word(spark: SparkSession, path: str, word: str) -> DataFrame:
    """Files that hold ``word``, written in any case, the most telling first; only the word's folder is opened."""
    folded = spark.createDataFrame([(word,)], "word string").select(F.get(casefolded_words("word"), F.lit(0))).first()[0]
    return spark.read.parquet(path).where((F.col("bucket") == _bucket(F.lit(folded))) & (F.col("word") == folded)).drop("bucket").orderBy(F.col("weight").desc(), "path")


def approx_top_words(lines: DataFrame, k: int = 100, capacity: int = 10_000,
                     line_col: str = "line") -> DataFrame:
    """Up to ``k`` most frequent tokens from a one-pass Misra-Gries summary.

    With ``capacity`` counters per task, each reported count is at most ``N / (capacity + 1)``
    below the truth (``N`` tokens), so every token above ``N / k`` is reported.
    """
    words = lines.select(F.explode(split_dropping_trailing(line_col, " ")).alias("word"))
    counts = heavy_hitters(words, "word", capacity=capacity)
    ranked = top_n(counts, [F.col("approx_count").desc(), F.col("word").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "word", "approx_count")


def write_word_count(counts: DataFrame, path: str) -> None:
    """``word TAB count`` lines, unquoted, sorted by word in byte order."""
    write_tsv(counts.select("word", "count"), path, ["word"])


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_lines")


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens, write ``word TAB count`` lines sorted by word to a fresh folder, and
    return the counts."""
    ensure_checkpoint_dir(spark)
    counts = word_count(_lines(spark, data_dir)).checkpoint()
    write_word_count(counts, scratch_dir(spark, "word_count"))
    return counts


def line_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokens(_lines(spark, data_dir)).select("path", "line_no", "position", "token")


def word_count_casefold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ship_package(spark)
    return word_count_casefold(_lines(spark, data_dir))


def text_search_index_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Index the text files into a searchable table at ``path`` and return its rows."""
    ship_package(spark)
    path = path or scratch_dir(spark, "search_index")
    write_search_index(search_index(_lines(spark, data_dir)), path)
    return spark.read.parquet(path).drop("bucket")


def approx_top_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ship_package(spark)
    return approx_top_words(_lines(spark, data_dir))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# ---------------------------------------------------------------------------------------------

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM (SELECT unnest({_r.java_split('line', "' '")}) AS word FROM word_lines)
GROUP BY word"""

LINE_TOKENS_SQL = f"""
SELECT path, line_no, CAST(generate_subscripts(t, 1) AS INTEGER) AS position, unnest(t) AS token
FROM (SELECT path, line_no, {_r.java_split('line', "' '")} AS t FROM word_lines)"""
