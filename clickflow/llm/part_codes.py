"""Vectors compressed to one small code for each of their parts, with codebooks fitted by Lloyd's method.

Vectors become integers and are cut into equal parts; each part position has a codebook of a few
entries. To assign parts to their nearest entries, a tree over the parts of a block of vectors is
walked down together with a tree over the entries. Squared distances between the boxes of two
nodes bound those of all their members, so entries too far for a whole node are pruned. A node left with one
entry is assigned at once, with sums kept since its tree was built; leaves that stay undecided
compare integers. Every result is exact, and ties go to the entry with the lower index.

Trees are built once and written to the shared folder. A round reads them and sends back counts and
sums for each entry, so only codebooks pass through the driver.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.session import ensure_checkpoint_dir, scratch_dir

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
#: Integers beyond this count as this, so that no distance or sum overflows.
LARGEST = 1 << 26
#: Vectors in one tree, and parts in one of its leaves.
BLOCK = 4096
LEAF = 32

_FAR = np.iinfo(np.int64).max


class Tree:
    """A balanced tree over points: halves of each node lie on either side of its widest coordinate's median.

    ``order`` says which point is at each place; the nodes of a level are equal runs of places. To
    make them equal, the last point may be repeated; repeats have no weight in ``counts`` and ``sums``.
    """

    def __init__(self, points: np.ndarray, leaf: int) -> None:
        n, self.depth = len(points), 0
        while n > leaf << self.depth:
            self.depth += 1
        size = -(-n >> self.depth) << self.depth
        self.order = np.minimum(np.arange(size), n - 1)
        counted = np.arange(size) < n
        for level in range(self.depth):
            runs = self.order.reshape(1 << level, -1)
            held = points[runs]
            widest = np.argmax(held.max(1) - held.min(1), axis=1)
            place = np.argsort(np.take_along_axis(held, widest[:, None, None], 2)[:, :, 0], axis=1, kind="stable")
            self.order = np.take_along_axis(runs, place, 1).ravel()
            counted = np.take_along_axis(counted.reshape(1 << level, -1), place, 1).ravel()
        self.points = points[self.order]
        weighed = self.points * counted[:, None]
        self.low, self.high, self.counts, self.sums = [], [], [], []
        for level in range(self.depth + 1):
            runs = self.points.reshape(1 << level, -1, points.shape[1])
            self.low.append(runs.min(1))
            self.high.append(runs.max(1))
            self.counts.append(counted.reshape(1 << level, -1).sum(1))
            self.sums.append(weighed.reshape(runs.shape).sum(1))
        self.counted = counted


def assignments(tree: Tree, entries: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Nearest entries, as ``(level, nodes, entry of each)``; level -1 lists single places instead of nodes."""
    codes = Tree(entries, 1)
    nodes, open_ = np.zeros(1, np.int64), np.ones((1, 1), bool)
    for level in range(max(tree.depth, codes.depth) + 1):
        at, of = min(level, tree.depth), min(level, codes.depth)
        low, high = tree.low[at][nodes][:, None], tree.high[at][nodes][:, None]
        gap = np.maximum(0, np.maximum(codes.low[of] - high, low - codes.high[of]))
        span = np.maximum(high - codes.low[of], codes.high[of] - low)
        nearest, farthest = (gap * gap).sum(2), (span * span).sum(2)
        # Some entry is at most this far from each member, so nodes that are farther hold no nearest one.
        within = np.where(open_, farthest, _FAR).min(1)
        open_ &= nearest <= within[:, None]
        if of == codes.depth:
            candidates = np.zeros((len(nodes), len(entries)), bool)
            for place, entry in enumerate(codes.order):
                candidates[:, entry] |= open_[:, place]
            sure = candidates.sum(1) == 1
            yield at, nodes[sure], candidates[sure].argmax(1)
            nodes, open_, candidates = nodes[~sure], open_[~sure], candidates[~sure]
        if level < tree.depth:
            nodes, open_ = np.repeat(nodes * 2, 2) + np.tile([0, 1], len(nodes)), np.repeat(open_, 2, axis=0)
        if level < codes.depth:
            open_ = np.repeat(open_, 2, axis=1)
    size = len(tree.order) >> tree.depth
    places = nodes[:, None] * size + np.arange(size)
    away = tree.points[places][:, :, None] - entries
    distance = np.where(candidates[:, None], (away * away).sum(3), _FAR)
    yield -1, places.ravel(), distance.argmin(2).ravel()


def entry_totals(tree: Tree, entries: np.ndarray) -> np.ndarray:
    """For each entry the number of parts assigned to it, followed by their sums."""
    total = np.zeros((len(entries), 1 + entries.shape[1]), np.int64)
    for level, nodes, chosen in assignments(tree, entries):
        counts, sums = (tree.counted, tree.points * tree.counted[:, None]) if level < 0 else (tree.counts[level], tree.sums[level])
        np.add.at(total, chosen, np.column_stack((counts[nodes], sums[nodes])))
    return total


def nearest_entries(tree: Tree, entries: np.ndarray, n: int) -> np.ndarray:
    """The entry of each of the ``n`` points that the tree was built from."""
    chosen = np.zeros(len(tree.order), np.int64)
    for level, nodes, of in assignments(tree, entries):
        if level < 0:
            chosen[nodes] = of
        else:
            chosen.reshape(1 << level, -1)[nodes] = of[:, None]
    out = np.zeros(n, np.int64)
    out[tree.order] = chosen
    return out


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Integer vectors as rows, shorter ones filled up with zeros."""
    counts = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < counts[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _write_trees(rows: DataFrame, width: int) -> DataFrame:
    """``(rows, trees)`` for each block of vectors: what is kept of them, and a tree for each part position."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                block = batch.slice(start, BLOCK)
                cut = _matrix(block.column("vector"), width).reshape(len(block), PARTS, -1)
                trees = pickle.dumps([Tree(cut[:, part], LEAF) for part in range(PARTS)])
                kept = pa.ListArray.from_arrays([0, len(block)], block.column("row"))
                yield pa.RecordBatch.from_arrays([kept, pa.array([trees], pa.binary())], ["rows", "trees"])

    path = scratch_dir(rows.sparkSession, "vector-trees")
    kept = rows.schema["row"].dataType.simpleString()
    rows.select("row", "vector").mapInArrow(build, f"rows array<{kept}>, trees binary").write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _next_codebooks(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry replaced by the floor of the mean of the parts nearest to it; unused ones stay."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((*codebooks.shape[:2], 1 + codebooks.shape[2]), np.int64)
        for batch in batches:
            for trees in batch.column(0):
                for part, tree in enumerate(pickle.loads(trees.as_py())):
                    total[part] += entry_totals(tree, codebooks[part])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "n"])

    sums = blocks.select("trees").mapInArrow(add_up, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros((*codebooks.shape[:2], 1 + codebooks.shape[2]), np.int64)
    total.ravel()[sums["at"].to_numpy()] = sums["n"].to_numpy()
    used = total[:, :, :1] > 0
    return np.where(used, total[:, :, 1:] // np.maximum(total[:, :, :1], 1), codebooks)


def part_codes(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """The code of each of ``rows``, and the codebooks as an array of part, entry and component.

    Adds ``code`` (the entry of each part in order, two hex digits each) and ``error`` (squared distance
    to these entries) to the other columns. Components become ``floor(SCALE * x)``. Rows take no part if the vector is null
    or holds a null or a number that isn't finite. Codebooks start with the vectors of the ``ENTRIES``
    smallest ids (nulls last, ties by vector), fewer if there are fewer rows. Shorter vectors, and a width that can't be
    cut evenly, are filled up with zeros. Repeated rows count each; an empty table gives no row and empty codebooks.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    x = F.col(vector_column)
    whole = x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double")) < float("inf")))
    limited = lambda v: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(v.cast("double") * SCALE))).cast("long")
    kept = rows.where(whole).select(F.struct(*[c for c in rows.columns if c not in (vector_column, "code", "error")]).alias("row"),
                                    F.col(id_column).alias("id"), F.transform(x, limited).alias("vector"))
    width = -(-max(1, kept.agg(F.max(F.size("vector"))).first()[0] or 0) // PARTS) * PARTS
    first = kept.orderBy(F.col("id").asc_nulls_last(), "vector").limit(ENTRIES).select("vector").toArrow()["vector"].combine_chunks()
    codebooks = _matrix(first, width).reshape(len(first), PARTS, width // PARTS).transpose(1, 0, 2)
    blocks = _write_trees(kept, width)
    for _ in range(rounds if len(first) else 0):
        codebooks = _next_codebooks(blocks, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for held, trees in zip(batch.column("rows"), batch.column("trees")):
                codes, error = [], np.zeros(len(held), np.int64)
                for tree, entries in zip(pickle.loads(trees.as_py()), codebooks):
                    codes.append(nearest_entries(tree, entries, len(held)))
                    points = np.zeros((len(held), entries.shape[1]), np.int64)
                    points[tree.order] = tree.points
                    error += ((points - entries[codes[-1]]) ** 2).sum(1)
                text = [code.tobytes().hex() for code in np.array(codes, np.uint8).T]
                yield pa.RecordBatch.from_arrays([held.values, pa.array(text), pa.array(error)], ["row", "code", "error"])

    coded = blocks.mapInArrow(encode, f"row {kept.schema['row'].dataType.simpleString()}, code string, error long")
    return coded.select("row.*", "code", "error"), codebooks


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal text, by part, entry and place."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def vector_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings, with the error that vectors of the same label add up to."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding", "label")
    codes, codebooks = part_codes(rows)
    codes = codes.checkpoint()
    errors = codes.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(errors, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))
