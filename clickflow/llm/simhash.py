"""Near-duplicate documents: SimHash fingerprints joined with themselves through a binary trie.

A document's fingerprint is the majority vote, bit by bit, over the hashes of its word
shingles, so texts that share most shingles differ in few bits. Fingerprints within a few bits
are found by walking pairs of trie nodes down together: the bits that differ so far are
added up and a pair is dropped once they exceed the budget, so whole subtrees that are too
far apart are never compared.

To spread the walk over a cluster, the 64 bits are cut into ``max_bits + 2`` blocks. Two
fingerprints within ``max_bits`` agree in at least two whole blocks, so there is one trie for
each choice of two blocks, with these on top; subtrees below different tops are independent.
Each subtree reports a spanning forest of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.bytescan import LOWER, NOT_SPACE, pieces, words
from clickflow.llm.components import connected_components
from clickflow.session import ensure_checkpoint_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Fingerprints and node pairs of tries that a task holds at once.
ROWS_AT_ONCE = 1 << 19


def fingerprint(text, shingle_words: int = SHINGLE_WORDS):
    """Column of the 64-bit SimHash of ``text`` as a long.

    A-Z are lower-cased, words are runs without white space, shingles are ``shingle_words``
    words joined by one space and hashed with XXH64 (seed 42), repeats counted each time. A
    text of fewer words is one shingle; a null text or one without words has fingerprint 0.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.concatenate([np.zeros(0, np.int64), *(_simhash(p, shingle_words) for p in pieces(texts))]))

    return F.arrow_udf(run, "long").asNondeterministic()(text)


def _simhash(piece, shingle_words: int) -> np.ndarray:
    import xxhash

    found = words(piece, NOT_SPACE)
    prints = np.zeros(piece.rows, np.int64)
    if not len(found.starts):
        return prints
    lengths = found.ends - found.starts
    begins = np.cumsum(lengths + 1) - lengths - 1
    source = np.flatnonzero(NOT_SPACE[piece.data])
    joined = np.full(begins[-1] + lengths[-1], 0x20, np.uint8)
    joined[source + np.repeat(begins - found.starts, lengths)] = LOWER[piece.data[source]]
    count = np.diff(found.first)
    shingles = np.where(count > 0, np.maximum(count - shingle_words + 1, 1), 0)
    first = np.cumsum(shingles) - shingles
    begin = np.arange(shingles.sum()) + np.repeat(found.first[:-1] - first, shingles)
    end = np.minimum(begin + shingle_words, np.repeat(found.first[1:], shingles)) - 1
    flat, digest = joined.tobytes(), xxhash.xxh64_intdigest
    spans = zip(begins[begin].tolist(), (begins[end] + lengths[end]).tolist(), strict=True)
    hashes = np.array([digest(flat[a:b], 42) for a, b in spans], np.uint64)
    filled = np.flatnonzero(shingles)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    votes = np.add.reduceat(bits, first[filled], axis=0, dtype=np.int32)
    won = (2 * votes > shingles[filled, None]).astype(np.uint8)
    prints[filled] = np.packbits(won, axis=1, bitorder="little").view(np.int64)[:, 0]
    return prints


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints at most ``max_bits`` apart.

    ``prints`` has one distinct, non-null ``fingerprint`` per row. Every link is between two
    fingerprints within the distance, and any two within it are joined by a chain of links.
    """
    cuts = [64 * i // (max_bits + 2) for i in range(max_bits + 3)]
    blocks = [((1 << high) - (1 << low)) for low, high in zip(cuts, cuts[1:], strict=False)]
    masks = [a | b for a, b in combinations(blocks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    tops = F.array(*(F.struct(F.lit(i).alias("trie"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("top"))
                     for i, m in enumerate(signed)))
    rows = prints.select("fingerprint", F.explode(tops).alias("t")).select("t.trie", "t.top", "fingerprint")
    rows = rows.repartition("trie", "top").sortWithinPartitions("trie", "top", "fingerprint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for trie, top, values in _whole_groups(batches):
            a, b = _walk(trie, top, values, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return rows.mapInArrow(run, "a long, b long")


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Column arrays of sorted batches, joined so that no subtree is cut in two."""
    held: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        now = tuple(batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        if not len(now[0]):
            continue
        held.append(now)
        if sum(len(x[0]) for x in held) >= ROWS_AT_ONCE:
            trie, top, values = (np.concatenate(x) for x in zip(*held, strict=True))
            last = int(np.flatnonzero((trie != trie[-1]) | (top != top[-1]))[-1:].sum() + 1) if (trie[0], top[0]) != (trie[-1], top[-1]) else 0
            if last:
                yield trie[:last], top[:last], values[:last]
            held = [(trie[last:], top[last:], values[last:])]
    if held:
        yield tuple(np.concatenate(x) for x in zip(*held, strict=True))


def _walk(trie: np.ndarray, top: np.ndarray, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning links of each subtree, as two arrays of fingerprints.

    A trie node is a range of the sorted fingerprints. ``todo`` holds pairs of nodes with the
    bits in which they differ so far and the bit to look at next.
    """
    # Signed order puts the top bit's ones first; flipping it restores the order of the trie.
    order = np.lexsort((values.view(np.uint64), top, trie))
    keys = values[order].view(np.uint64)
    trie, top = trie[order], top[order]
    edge = np.flatnonzero((trie[1:] != trie[:-1]) | (top[1:] != top[:-1])) + 1
    low, high = np.concatenate(([0], edge)), np.concatenate((edge, [len(keys)]))
    several = high - low > 1
    low, high = low[several], high[several]
    zero = np.zeros(len(low), np.int64)
    todo = [(63, np.stack([low, high, low, high, zero]))]
    ones = _OnesBefore(keys)
    forest = _Forest(len(keys))
    while todo:
        bit, pairs = todo.pop()
        while pairs.shape[1] > ROWS_AT_ONCE:  # depth first, so that the frontier stays bounded
            todo.append((bit, pairs[:, ROWS_AT_ONCE:]))
            pairs = pairs[:, :ROWS_AT_ONCE]
        a0, a2, b0, b2, bits = pairs
        single = (a2 - a0 == 1) & (b2 - b0 == 1)
        near = single.copy()
        near[single] = np.bitwise_count(keys[a0[single]] ^ keys[b0[single]]) <= max_bits
        forest.link(a0[near], b0[near])
        a0, a2, b0, b2, bits = pairs[:, ~single]
        if not len(a0) or bit < 0:
            continue
        count = ones.of(bit)
        a1, b1 = a2 - (count[a2] - count[a0]), b2 - (count[b2] - count[b0])
        same = a0 == b0
        children = np.concatenate([
            np.stack([a0, a1, b0, b1, bits]), np.stack([a1, a2, b1, b2, bits]),
            np.stack([a0, a1, b1, b2, bits + 1]), np.stack([a1, a2, b0, b1, bits + 1])[:, ~same]], axis=1)
        a0, a2, b0, b2, bits = children
        alive = (a2 > a0) & (b2 > b0) & (bits <= max_bits) & ~((a0 == b0) & (a2 - a0 == 1))
        todo.append((bit - 1, children[:, alive]))
    a, b = forest.links()
    return keys[a].view(np.int64), keys[b].view(np.int64)


class _OnesBefore:
    """For a bit, how many of the first i keys have it set; the last bits asked for are kept."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys, self.kept = keys, {}

    def of(self, bit: int) -> np.ndarray:
        if bit not in self.kept:
            if len(self.kept) > 8:
                self.kept.pop(next(iter(self.kept)))
            self.kept[bit] = np.concatenate(([0], np.cumsum((self.keys >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)))
        return self.kept[bit]


class _Forest:
    """Keeps for each of n nodes the smallest node it is linked with, directly or not."""

    def __init__(self, n: int) -> None:
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        root = self.root
        while True:
            x, y = root[a], root[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while True:
                up = root[root]
                if (up == root).all():
                    break
                root[:] = up

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        child = np.flatnonzero(self.root != np.arange(len(self.root)))
        return self.root[child], child


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row ``(id, text_key, fingerprint, kept_id, kept_key)`` for each row of ``docs``.

    ``kept_id`` is the smallest id that can be reached over links of at most ``max_bits``
    differing bits (null only if no row of the group has an id), ``kept_key`` the hash of that
    row's text, which tells rows of the same id apart. Other columns of ``docs`` are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.col(text_column)
    marked = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_key"),
                         fingerprint(text, shingle_words).alias("fingerprint")).checkpoint()
    best = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_key"))
    prints = marked.groupBy("fingerprint").agg(best.alias("best"))
    groups = connected_components(near_links(prints.select("fingerprint"), max_bits))
    linked = prints.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint")
    chosen = linked.groupBy("component").agg(F.min("best").alias("group_best"))
    linked = linked.join(chosen, "component").select("fingerprint", "group_best")
    labels = prints.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("group_best", "best").alias("best"))
    return marked.join(labels, "fingerprint").select(
        "id", "text_key", "fingerprint", F.col("best.id").alias("kept_id"), F.col("best.text_key").alias("kept_key"))


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                            shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that of the smallest id.

    Rows repeated with the same id and text count as copies of each other.
    """
    kept = (near_duplicate_groups(docs, id_column, text_column, shingle_words, max_bits)
            .where("id <=> kept_id AND text_key = kept_key").select("id", "text_key").distinct())
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_key"))
    same = rows["id"].eqNullSafe(kept["id"]) & (rows["text_key"] == kept["text_key"])
    return (rows.join(kept, same, "left_semi").dropDuplicates(["id", "text_key"]).select("row.*"))


def near_duplicate_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest document id of its near-duplicate group."""
    groups = near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         F.col("kept_id").alias("component_id"))
