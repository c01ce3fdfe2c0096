"""A language model in Bloom filters of bounded size, broadcast in turn to score texts.

Words and word pairs are counted over the whole training corpus. Log-frequency Bloom filters
(Talbot and Osborne, 2007) then hold every pair with its count rounded to powers of the root of
two: a pair of level q is put in once for each level 1 to q, and a reader probes the levels in
turn until one is missing. Probabilities are those of an interpolated bigram model with absolute
discounting. Word counts, and what the discount leaves to unseen pairs of a context, are exact.

The corpus is counted in two scans. The first counts words and learns how large the filters will be. In the second
each task sends its pairs packed by slice of the filters, and one reducer makes a slice from them, so no
table of pairs is ever written. A context's pairs share a slice, unless the context is too frequent for one.

A filter never exceeds ``MOST_SLICES`` slices. A larger corpus fills several, and the texts are
scanned once for each, so no pair is left out and memory stays bounded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.bytescan import NOT_SPACE, byte_values, mixed, pieces, span_hashes, words
from clickflow.session import ensure_checkpoint_dir, scratch_dir

DISCOUNT = 0.75
#: Slices of one filter, of 2^16 cells of 64 bits each: 128 MB at most.
MOST_SLICES = 256
CELL_BITS = 16
#: Entries for each cell that keep false hits below about two in a hundred.
ENTRIES_PER_CELL = 5
#: One in so many pairs is counted in the first scan, to tell how many slices all of them need.
SAMPLED = 64
#: Most frequent words whose counts are broadcast; counts of the others are joined.
FREQUENT_WORDS = 1 << 20

_END = np.uint64(0x5851F42D4C957F2D)
_PIECE = 1 << 20
_FLUSH = 1 << 20


class Tokens(NamedTuple):
    """Hashes of each text's words followed by an end, and of each with the token before it."""

    word: np.ndarray
    before: np.ndarray
    pair: np.ndarray
    first: np.ndarray


def tokens(piece) -> Tokens:
    found = words(piece, NOT_SPACE)
    hashes = span_hashes(byte_values(piece.data, lower=True), found.starts, found.ends)
    first = found.first + np.arange(len(found.first))
    word = np.full(first[-1], _END)
    word[np.arange(len(hashes)) + found.rows] = hashes
    before = np.concatenate(([_END], word[:-1]))  # a text starts after the end of another
    return Tokens(word, before, mixed(before * np.uint64(0x9E3779B97F4A7C15) + word), first)


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[Tokens]:
    """The tokens of the first column, about ``_FLUSH`` at a time."""
    held, size = [], 0
    for batch in batches:
        for piece in pieces(batch.column(0), _PIECE):
            held.append(tokens(piece))
            size += len(held[-1].word)
            if size >= _FLUSH:
                yield Tokens(*map(np.concatenate, zip(*held)))
                held, size = [], 0
    if held:
        yield Tokens(*map(np.concatenate, zip(*held)))


def word_counts(texts: DataFrame) -> DataFrame:
    """``(key, pair, n)``: counts of all words in the first column, and of one in ``SAMPLED`` word pairs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _gathered(batches):
            for pair, keys in ((False, held.word), (True, held.pair[held.pair % np.uint64(SAMPLED) == 0])):
                key, n = np.unique(keys, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(np.full(len(key), pair)), pa.array(n)], ["key", "pair", "n"])

    return texts.mapInArrow(run, "key long, pair boolean, n long").groupBy("key", "pair").agg(F.sum("n").alias("n"))


class Slices(NamedTuple):
    """How word pairs are divided: by context, or by pair for the frequent contexts ``spread``, which are sorted."""

    number: int
    spread: np.ndarray

    def of(self, before: np.ndarray, pair: np.ndarray) -> np.ndarray:
        route = before
        if len(self.spread):
            at = np.minimum(np.searchsorted(self.spread, before), len(self.spread) - 1)
            route = np.where(self.spread[at] == before, pair, before)
        return ((route >> np.uint64(32)) * np.uint64(self.number) >> np.uint64(32)).astype(np.int64)


#: A slice tells its pairs apart by these bits; a few in a hundred thousand share theirs with another.
_KEY = np.uint64(0xFFFFFFFF)


def packed_pairs(texts: DataFrame, slices: Slices) -> DataFrame:
    """Word pairs of the first column by slice, in runs of the same context: keys and counts of the pairs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _gathered(batches):
            pair, at, n = np.unique(held.pair, return_index=True, return_counts=True)
            before = held.before[at]
            to = slices.of(before, pair)
            order = np.lexsort((before, to))
            pair, before, n, to = pair[order], before[order], n[order], to[order]
            runs = np.flatnonzero(np.concatenate(([True], (before[1:] != before[:-1]) | (to[1:] != to[:-1]))))
            first = np.flatnonzero(np.concatenate(([True], to[1:] != to[:-1])))
            lists = lambda cuts, values, kind: pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values, kind))
            by_run, by_pair = np.append(np.searchsorted(runs, first), len(runs)), np.append(first, len(pair))
            yield pa.RecordBatch.from_arrays(
                [pa.array(to[first], pa.int32()), lists(by_run, before[runs].view(np.int64), pa.int64()), lists(by_run, np.diff(np.append(runs, len(pair))), pa.int32()),
                 lists(by_pair, (pair & _KEY).astype(np.uint32).view(np.int32), pa.int32()), lists(by_pair, n, pa.int32())],
                ["slice", "contexts", "lengths", "keys", "counts"])

    return texts.mapInArrow(run, "slice int, contexts array<long>, lengths array<int>, keys array<int>, counts array<int>")


def _cells(keys: np.ndarray, level: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """Cell in its slice, and the four bits to set there, for n-grams at a level."""
    h = mixed(keys + np.uint64(0xA0761D6478BD642F) * np.asarray(level, np.uint64))
    mask = np.zeros(len(h), np.uint64)
    for shift in (16, 22, 28, 34):
        mask |= np.uint64(1) << ((h >> np.uint64(shift)) & np.uint64(63))
    return (h & np.uint64((1 << CELL_BITS) - 1)).astype(np.int64), mask


def filled_slice(keys: np.ndarray, level: np.ndarray) -> np.ndarray:
    """The cells of a slice that holds each key at its level."""
    part, at = np.zeros(1 << CELL_BITS, np.uint64), 1
    while len(keys):
        cell, mask = _cells(keys, at)
        np.bitwise_or.at(part, cell, mask)
        keys, level, at = keys[level > at], level[level > at], at + 1
    return part


class Filter(NamedTuple):
    """Consecutive slices, from ``first`` on, of those that hold all pairs."""

    cells: np.ndarray
    first: int
    slices: Slices

    def places(self, before: np.ndarray, pair: np.ndarray) -> np.ndarray:
        """The slice of each pair, counted from the first one here; -1 if it isn't here."""
        at = self.slices.of(before, pair) - self.first
        return np.where((at >= 0) & (at < len(self.cells)), at, -1)

    def levels(self, places: np.ndarray, pair: np.ndarray) -> np.ndarray:
        """The level of each pair held here, by probing level after level; 0 if it isn't there."""
        keys, found, open_ = pair & _KEY, np.zeros(len(pair), np.int64), np.arange(len(pair))
        level = 1
        while len(open_) and level < 128:
            cell, mask = _cells(keys[open_], level)
            open_ = open_[(self.cells[places[open_], cell] & mask) == mask]
            found[open_] = level
            level += 1
        return found


class Filters(NamedTuple):
    """All slices, stored as ``parts(slice, part)``, in as many filters as they need; iterating loads one at a time."""

    parts: DataFrame
    slices: Slices

    def count(self) -> int:
        return -(-self.slices.number // MOST_SLICES)

    def load(self) -> Iterator[Filter]:
        for first in range(0, self.slices.number, MOST_SLICES):
            cells = np.zeros((min(MOST_SLICES, self.slices.number - first), 1 << CELL_BITS), np.uint64)
            for row in self.parts.where(F.col("slice").between(first, first + len(cells) - 1)).select("slice", "part").toLocalIterator():
                cells[row.slice - first] = np.frombuffer(row.part, np.uint64)
            yield Filter(cells, first, self.slices)


def _level(count: np.ndarray) -> np.ndarray:
    """1 for counts of 1, 2 for counts of 2, and one more for each factor of the root of two."""
    return np.maximum(1, np.floor(2 * np.log2(count) + 1e-9)).astype(np.int64)


def _make_slice(group: pa.Table) -> pa.Table:
    """A slice from all that tasks sent for it, with the number of different pairs of each context in it."""
    flat = lambda name: group[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    context, run = np.unique(flat("contexts"), return_inverse=True)
    pair = np.repeat(run.astype(np.uint64), flat("lengths")) << np.uint64(32) | flat("keys").view(np.uint32)
    order = np.argsort(pair)
    first = np.flatnonzero(np.concatenate(([True], np.diff(pair[order]) != 0)))
    pair, n = pair[order][first], np.add.reduceat(flat("counts")[order].astype(np.int64), first)
    part = filled_slice(pair & _KEY, _level(n))
    followers = np.bincount((pair >> np.uint64(32)).astype(np.int64), minlength=len(context))
    whole = lambda values: pa.ListArray.from_arrays([0, len(values)], pa.array(values, pa.int64()))
    return pa.table({"slice": group["slice"][:1], "part": pa.array([part.tobytes()], pa.binary()), "contexts": whole(context), "followers": whole(followers)})


def _count_of(level: np.ndarray) -> np.ndarray:
    """The middle of the whole counts that share a level; 0 for level 0."""
    low = np.ceil(2 ** (level / 2) - 1e-9)
    return np.where(level < 2, level, np.sqrt(low * np.maximum(low, np.ceil(2 ** ((level + 1) / 2) - 1e-9) - 1)))


class Vocabulary(NamedTuple):
    """The frequent words, sorted, with their counts and numbers of different followers, and the totals."""

    words: np.ndarray
    counts: np.ndarray
    followers: np.ndarray
    total: int
    distinct: int

    @property
    def base_total(self) -> float:
        return self.total + 0.5 * (self.distinct + 1)

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each word is, and whether it is there at all."""
        if not len(self.words):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
        return at, self.words[at] == keys


def fit(texts: DataFrame) -> tuple[Vocabulary, Filters, DataFrame]:
    """The model of the texts in the first column, and all its words as ``(key, n, followers)``."""
    spark = texts.sparkSession
    ensure_checkpoint_dir(spark)
    counts = word_counts(texts).checkpoint()
    words_ = counts.where("NOT pair").select("key", "n")
    total = words_.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"), F.count("*").alias("distinct")).first()
    entries = SAMPLED * (counts.where("pair").agg(F.sum(F.greatest(F.lit(1.0), F.floor(2 * F.log2("n") + 1e-9)))).first()[0] or 0)
    number = max(1, math.ceil(entries / (ENTRIES_PER_CELL * 2**CELL_BITS)))
    # A context with this many tokens could crowd a slice. There are at most a few for each slice.
    spread = words_.where(F.col("n") > max(1, total.total // (4 * number))).select("key").toArrow()["key"].to_numpy() if number > 1 else np.zeros(0, np.int64)
    slices = Slices(number, np.sort(spread.view(np.uint64)))

    path = f"{scratch_dir(spark, 'ngrams')}/slices"
    packed_pairs(texts, slices).groupBy("slice").applyInArrow(
        _make_slice, "slice int, part binary, contexts array<long>, followers array<long>").write.parquet(path)
    parts = spark.read.parquet(path)
    followers = parts.select(F.explode(F.arrays_zip("contexts", "followers")).alias("c")).groupBy(F.col("c.contexts").alias("key")).agg(F.sum("c.followers").alias("followers"))
    known = words_.join(followers, "key", "left").select("key", "n", F.coalesce("followers", F.lit(0)).alias("followers")).checkpoint()
    top = known.orderBy(F.col("n").desc(), "key").limit(FREQUENT_WORDS).toArrow()
    keys = top["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return Vocabulary(keys[order], top["n"].to_numpy()[order], top["followers"].to_numpy()[order], total.total, total.distinct), Filters(parts, slices), known


_RARE = pa.struct([("word", pa.int64()), ("word_n", pa.int64()), ("context", pa.int64()), ("context_n", pa.int64()),
                   ("followers", pa.int64()), ("together", pa.float64()), ("n", pa.int64())])


def _score(frequent: Vocabulary, pairs: Filter, piece) -> pa.RecordBatch:
    """Sums over the tokens whose pairs this filter holds; those with a rare word are listed instead."""
    t = tokens(piece)
    word, at = np.unique(t.word, return_inverse=True)
    place, known = frequent.places(word)
    # The context of a token is the token before it; a text starts after an end.
    context = np.concatenate(([np.searchsorted(word, _END)], at[:-1])).astype(np.int64)
    rows = np.repeat(np.arange(piece.rows), np.diff(t.first))
    place_of = pairs.places(t.before, t.pair)
    here = np.flatnonzero(place_of >= 0)
    pair, first, of = np.unique(t.pair[here], return_index=True, return_inverse=True)
    together = np.maximum(0.0, _count_of(pairs.levels(place_of[here][first], pair)) - DISCOUNT)[of]
    both = known[at[here]] & known[context[here]]

    full, rest = here[both], here[~both]
    after, before = place[at[full]], place[context[full]]
    add = lambda values: np.bincount(rows[full], values, minlength=piece.rows)
    if len(full):
        own = (frequent.counts[after] + 0.5) / frequent.base_total
        n = frequent.counts[before]
        chance = np.minimum(1.0, together[both] / np.maximum(n, together[both]) + DISCOUNT * frequent.followers[before] / n * own)
    else:
        own = chance = np.zeros(0)

    order = np.lexsort((t.pair[rest], rows[rest]))
    rest, together = rest[order], together[~both][order]
    new = np.ones(len(rest), bool)
    new[1:] = (rows[rest][1:] != rows[rest][:-1]) | (t.pair[rest][1:] != t.pair[rest][:-1])
    begin = np.flatnonzero(new)
    n, rest, together = np.diff(np.concatenate((begin, [len(rest)]))), rest[begin], together[begin]

    def stated(values: np.ndarray, of: np.ndarray) -> pa.Array:
        return pa.array(values[place[of]] if len(values) else np.zeros(len(of), np.int64), pa.int64(), mask=~known[of])

    # A word whose count is stated needs no join; the pair's key in its place matches none and spreads evenly.
    key = lambda of: pa.array(np.where(known[of], t.pair[rest], word[of]).view(np.int64))
    after, before = at[rest], context[rest]
    listed = pa.StructArray.from_arrays(
        [key(after), stated(frequent.counts, after), key(before), stated(frequent.counts, before), stated(frequent.followers, before),
         pa.array(together), pa.array(n)], fields=list(_RARE))
    cuts = np.searchsorted(rows[rest], np.arange(piece.rows + 1)).astype(np.int32)
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(t.first)), pa.array(add(None)), pa.array(add(np.log10(own))), pa.array(add(np.log10(chance))),
         pa.ListArray.from_arrays(pa.array(cuts), listed)], ["n_tokens", "n_known", "base", "score", "rare"])


_SCORES = ("n_tokens long, n_known long, base double, score double, rare array<struct<word:long,word_n:long,"
           "context:long,context_n:long,followers:long,together:double,n:long>>")


def _scorer(frequent, pairs):
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [_score(frequent.value, pairs.value, piece) for piece in pieces(texts, _PIECE)]
            yield pa.concat_arrays(parts) if parts else _score(frequent.value, pairs.value, next(pieces(pa.array([""]))))[:0]

    return F.arrow_udf(run, _SCORES).asNondeterministic()


def _rare_scores(rows: DataFrame, known: DataFrame, base_total: float) -> DataFrame:
    """``(row, n_known, base, score)`` of the listed tokens, with the counts of their rare words joined."""
    rare = rows.select("row", F.explode("rare").alias("t")).select("row", "t.*")
    rare = rare.join(known.select(F.col("key").alias("word"), F.col("n").alias("joined_n")), "word", "left")
    rare = rare.join(known.select(F.col("key").alias("context"), F.col("n").alias("before_n"), F.col("followers").alias("before_followers")), "context", "left")
    count, before = F.coalesce("word_n", "joined_n", F.lit(0)), F.coalesce("context_n", "before_n", F.lit(0))
    own = (count + 0.5) / base_total
    unseen = DISCOUNT * F.coalesce("followers", "before_followers") / before * own
    chance = F.when(before > 0, F.least(F.lit(1.0), F.col("together") / F.greatest(before, "together") + unseen)).otherwise(own)
    return rare.select("row", F.when(count > 0, F.col("n")).otherwise(0).alias("n_known"),
                       (F.col("n") * F.log10(own)).alias("base"), (F.col("n") * F.log10(chance)).alias("score"))


def scored(docs: DataFrame, train: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Scores all ``docs`` with a model of the rows for which ``train`` holds.

    Returns ``id``, ``n_tokens`` (words between white space, A-Z lower-cased, and an end), ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability by exact word
    counts alone, each plus a half) and ``score`` (by the model). A null text is only an end.
    """
    spark = docs.sparkSession
    frequent, filters, known = fit(docs.where(train).select(text_column))
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    if filters.count() > 1:  # all scans must see the same row numbers
        path = f"{scratch_dir(spark, 'texts')}/texts"
        texts.write.parquet(path)
        texts = spark.read.parquet(path)
    words_sent, scans = spark.sparkContext.broadcast(frequent), []
    for pairs in filters.load():
        sent = spark.sparkContext.broadcast(pairs)
        found = texts.select("row", *([] if scans else ["id"]), _scorer(words_sent, sent)("text").alias("s"))
        scans.append(found.select(*found.columns[:-1], "s.*").checkpoint())
        sent.destroy()
    sums = ["n_known", "base", "score"]
    more = [s.select("row", *sums) for s in scans[1:]] + [_rare_scores(s, known, frequent.base_total) for s in scans]
    more = reduce(DataFrame.unionByName, more).groupBy("row").agg(*[F.sum(c).alias(f"more_{c}") for c in sums])
    total = {c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in sums}
    return scans[0].drop("rare").join(more, "row", "left").select(
        "id", "n_tokens", total["n_known"].alias("n_known"), F.lit(frequent.total).cast("long").alias("train_tokens"),
        total["base"].alias("base_score"), total["score"].alias("score"))


def corpus_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; one fifth of the ids is held out from learning."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 1
    rows = scored(spark.read.parquet(f"{data_dir}/documents.parquet"), ~held_out).withColumnRenamed("id", "doc_id")
    return rows.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
