"""Flat token files and the lengths of the documents in them.

A flat file holds token ids of fixed width and nothing else; each document ends with an
end-of-document id. To count a document's tokens without an index, the files are cut into
blocks, each block is searched for the end id at once, and a running maximum over the blocks tells
where a document that began in an earlier block started.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.vocabularies import encoding, read_ranks, token_ids

#: Tokens that a task searches at once.
BLOCK_TOKENS = 1 << 22


def document_lengths(files: DataFrame, end_id: int, width: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``(path, place, start, n_tokens)`` of every document in the files of a ``path`` column.

    ``place`` counts a file's documents from 0, ``start`` is the position of its first token and
    ``n_tokens`` leaves out the end id. Ids are little-endian and unsigned, ``width`` bytes each. Two
    end ids in a row hold an empty document; tokens after the last end id are a document
    without one. An empty file has no documents; a repeated path is read once. Paths are URIs
    or local paths that all workers can reach.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [_open(p)[0].get_file_info(_open(p)[1]).size // width for p in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64())], ["path", "total"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, total, begin in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                system, name = _open(path)
                with system.open_input_file(name) as file:
                    data = file.read_at(min(block_tokens, total - begin) * width, begin * width)
                tokens = np.frombuffer(data, f"<u{width}")
                ends = begin + np.flatnonzero(tokens == end_id)
                if begin + len(tokens) == total and tokens[-1] != end_id:
                    ends = np.append(ends, total)
                yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([begin]), pa.array([ends], pa.list_(pa.int64()))], ["path", "begin", "ends"])

    sizes = files.select(F.col("path").cast("string")).where("path IS NOT NULL").distinct().mapInArrow(measure, "path string, total long")
    blocks = sizes.where("total > 0").select("path", "total", F.explode(F.sequence(F.lit(0).cast("long"), F.col("total") - 1, F.lit(block_tokens).cast("long"))).alias("begin"))
    found = blocks.repartition("path", "begin").mapInArrow(search, "path string, begin long, ends array<long>")
    earlier = Window.partitionBy("path").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    found = found.withColumn("last_end", F.coalesce(F.max(F.array_max("ends")).over(earlier), F.lit(-1)))
    found = found.withColumn("documents", F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)))
    rows = found.select("path", "documents", F.posexplode(F.arrays_zip(F.concat(F.array("last_end"), "ends").alias("before"), F.col("ends").alias("end"))).alias("i", "d"))
    rows = rows.where("d.end IS NOT NULL")
    return rows.select("path", (F.col("documents") + F.col("i")).alias("place"), (F.col("d.before") + 1).alias("start"), (F.col("d.end") - F.col("d.before") - 1).alias("n_tokens"))


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def write_token_files(docs: DataFrame, folder: str, id_column: str = "doc_id", text_column: str = "text", vocabulary: str | None = None) -> tuple[DataFrame, int]:
    """Writes texts as flat files of 2-byte ids, one for each task, and returns what is in them.

    The rows ``(path, place, id)`` are saved below ``folder`` too, and the second value is the end id. A
    null text is an empty document. A task that runs again writes a new file, and only files
    of tasks that ended are listed. The vocabulary must have fewer than 65,536 ids.
    """
    spark = docs.sparkSession
    ranks = read_ranks(vocabulary)
    end_id = encoding(ranks).n_vocab
    known = spark.sparkContext.broadcast(ranks)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, path, place = encoding(known.value), f"{folder}/tokens/{uuid.uuid4().hex}.bin", 0
        system, name = _open(path)
        system.create_dir(name.rpartition("/")[0])
        with system.open_output_stream(name) as file:
            for batch in batches:
                for text in batch.column(1):
                    file.write(np.array([*token_ids(tokenizer, text.as_py() or ""), end_id], "<u2").tobytes())
                n = batch.num_rows
                yield pa.RecordBatch.from_arrays([pa.array([path] * n, pa.string()), pa.array(np.arange(place, place + n)), batch.column(0)], ["path", "place", "id"])
                place += n

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows.mapInArrow(write, f"path string, place long, id {kind}").write.parquet(f"{folder}/documents")
    return spark.read.parquet(f"{folder}/documents"), end_id
