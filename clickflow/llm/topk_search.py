"""Exact search for the largest inner products, longest vectors first.

No inner product exceeds the product of the two lengths, so once vectors are sorted by length a
query can stop as soon as the rest are too short. Before that, vectors and queries are rotated
so that most of their length lies in the first coordinates (the right singular vectors of all
vectors): the partial sum over these, plus the product of the lengths of what is left, bounds
the score (Cauchy-Schwarz), and only pairs that can still enter a query's best are computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.session import ensure_checkpoint_dir

#: Queries that are broadcast at once.
QUERIES_AT_ONCE = 4096
#: Longest vectors that give every query a first bound.
LEADERS = 512
#: Rotated coordinates in the partial sums.
LEADING = 16
#: Vectors compared at once.
TILE = 2048


def integer_vectors(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", scale: int = 256) -> DataFrame:
    """``(id, vector, length)`` with components ``floor(scale * x)`` as longs.

    Rows take no part if id or vector is null or a component is null or not finite. Of rows
    with the same id, the one with the smallest vector stays.
    """
    x = F.col(vector_column)
    whole = x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double")) < float("inf")))
    vector = F.transform(x, lambda v: F.floor(v.cast("double") * scale))
    rows = rows.where(F.col(id_column).isNotNull() & whole).select(F.col(id_column).alias("id"), vector.alias("vector"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda n, v: n + v.cast("double") * v))
    return rows.groupBy("id").agg(F.min("vector").alias("vector")).withColumn("length", length)


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` best of all other vectors for each query.

    ``vectors`` is what :func:`integer_vectors` returns; shorter vectors count as filled up with
    zeros. Scores are exact as long as they stay below 2^53; ties go to the smaller id. Queries
    are compared in blocks with all vectors, one scan for each block.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    # The id divides equal vectors among tasks.
    vectors = vectors.repartitionByRange(F.col("length").desc(), "id").sortWithinPartitions(F.col("length").desc(), "id").checkpoint()
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    rotation = _rotation(vectors, width)
    leaders = _matrix(vectors.orderBy(F.col("length").desc(), "id").limit(LEADERS).toArrow(), width)
    best = None
    for ids, queries in _query_blocks(vectors.where(is_query).select("id", "vector", "length"), width):
        known = spark.sparkContext.broadcast((ids, queries, rotation, _first_bounds(ids, queries, *leaders, k)))
        found = vectors.mapInArrow(_searcher(known, width, k), "query_id long, id long, score long").checkpoint()
        best = found if best is None else best.unionByName(found)
    if best is None:
        best = spark.createDataFrame([], "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _matrix(batch: pa.RecordBatch | pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a batch, as doubles, which hold these integers exactly."""
    column = batch.column("vector")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    counts = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.arange(width) < counts[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return batch.column("id").to_numpy(**({} if isinstance(batch, pa.Table) else {"zero_copy_only": False})), out


def _rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of all vectors, from sums of products of their components."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            _, m = _matrix(batch, width)
            total += m.T @ m
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(total.tolist())], ["i", "row"])

    sums = vectors.select("id", "vector").mapInArrow(products, "i long, row array<double>")
    sums = sums.select("i", F.posexplode("row").alias("j", "v")).groupBy("i", "j").agg(F.sum("v").alias("v")).toArrow()
    second = np.zeros((width, width))
    second[sums["i"].to_numpy(), sums["j"].to_numpy()] = sums["v"].to_numpy()
    return np.linalg.eigh((second + second.T) / 2)[1][:, ::-1]


def _query_blocks(queries: DataFrame, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    rows = []
    for row in queries.toLocalIterator():
        rows.append((row.id, row.vector))
        if len(rows) == QUERIES_AT_ONCE:
            yield _matrix(_batch(rows), width)
            rows = []
    if rows:
        yield _matrix(_batch(rows), width)


def _batch(rows) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([i for i, _ in rows], pa.int64()), pa.array([v for _, v in rows], pa.list_(pa.int64()))], ["id", "vector"])


def _first_bounds(ids: np.ndarray, queries: np.ndarray, leader_ids: np.ndarray, leaders: np.ndarray, k: int) -> np.ndarray:
    """The k-th best score of each query among the longest vectors, which no answer falls below."""
    scores = np.where(ids[:, None] == leader_ids, -np.inf, queries @ leaders.T)
    if scores.shape[1] < k:
        return np.full(len(ids), -np.inf)
    return np.partition(scores, -k, axis=1)[:, -k]


def _searcher(known, width: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries, rotation, bound = known.value
        bound = bound.copy()
        turned = queries @ rotation
        length = np.linalg.norm(queries, axis=1)
        rest = np.linalg.norm(turned[:, LEADING:], axis=1)
        best = np.zeros((0, 3), np.int64)
        for batch in batches:
            vector_ids, vectors = _matrix(batch, width)
            for at in range(0, len(vector_ids), TILE):
                tile, tile_ids = vectors[at:at + TILE], vector_ids[at:at + TILE]
                lengths = np.linalg.norm(tile, axis=1)
                slack = 1e-9 * (length * lengths.max(initial=0) + 1)  # for rounding in the bounds
                open_ = np.flatnonzero(length * lengths.max(initial=0) + slack >= bound)
                if not len(open_):
                    continue
                part = tile @ rotation
                limit = turned[open_, :LEADING] @ part[:, :LEADING].T + np.outer(rest[open_], np.linalg.norm(part[:, LEADING:], axis=1))
                q, v = np.nonzero(limit + slack[open_, None] >= bound[open_, None])
                q = open_[q]
                score = np.concatenate([np.zeros(0), *(np.einsum("ij,ij->i", queries[q[i:i + 65536]], tile[v[i:i + 65536]]) for i in range(0, len(q), 65536))])
                good = (score >= bound[q]) & (ids[q] != tile_ids[v])
                best = _best(np.concatenate([best, np.stack([q[good], tile_ids[v[good]], score[good].astype(np.int64)], axis=1)]), k)
                full = np.flatnonzero(np.bincount(best[:, 0], minlength=len(ids)) >= k)
                last = np.searchsorted(best[:, 0], full, "right") - 1
                bound[full] = np.maximum(bound[full], best[last, 2])
        yield pa.RecordBatch.from_arrays([pa.array(ids[best[:, 0]]), pa.array(best[:, 1]), pa.array(best[:, 2])], ["query_id", "id", "score"])

    return run


def _best(rows: np.ndarray, k: int) -> np.ndarray:
    """The k first rows of each query by falling score and rising id."""
    rows = rows[np.lexsort((rows[:, 1], -rows[:, 2], rows[:, 0]))]
    first = np.searchsorted(rows[:, 0], rows[:, 0], "left")
    return rows[np.arange(len(rows)) - first < k]


def similar_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the largest inner products for every fiftieth vector."""
    vectors = integer_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return top_inner_products(vectors, F.col("id") % 50 == 0).withColumnRenamed("id", "vec_id")
