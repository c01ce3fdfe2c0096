"""Long byte strings that occur more than once in a corpus, found in a sparse suffix order.

Two equal strings of ``length`` bytes hold the same short substrings, so they also agree in the one
with the smallest hash, their anchor. Anchors are counted over the corpus first. Stretches whose anchor
occurs again are compared by digest: if all of an anchor are equal, all of it repeats. Only the
others are sent on, to the task of their anchor, where the suffixes that start in them are
sorted by their first ``length`` bytes; equal neighbours are repeats. The order of a large group is
made in runs on disk that a priority queue merges. Anchors with more different stretches than a task
should sort, such as a passage quoted in ever different surroundings, are divided first: their stretches are
cut into parts, and parts are compared where the bytes that all their strings share are equal.
"""

from __future__ import annotations

import hashlib
import heapq
import tempfile
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.bytescan import byte_values, pieces, span_hashes
from clickflow.session import ensure_checkpoint_dir

LENGTH = 400
#: Bytes of the substrings that anchors are chosen from: long ones seldom repeat by themselves.
ANCHOR_BYTES = 200
#: Suffixes that a task sorts in memory; each holds ``length`` bytes.
SUFFIXES_AT_ONCE = 50_000
#: Different stretches of one anchor that a task sorts; the stretches of others are cut into parts.
STRETCHES_AT_ONCE = 500
#: Strings that start in one part. Parts of a single string need no sorting, so that no group is left too large.
PART_STRINGS = (16, 1)
#: The filter of repeated anchors has 2^22 cells of 64 bits; a fuller one only lets more through.
FILTER_BITS = 22


def _sliding(values: np.ndarray, width: int, least) -> np.ndarray:
    """``least`` (minimum or maximum) of each ``width`` values in a row, by position of the first."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    rows = -(-len(values) // width)
    grid = np.concatenate([values, np.full(rows * width - len(values), values[-1])]).reshape(rows, width)
    ahead = least.accumulate(grid, axis=1).ravel()
    back = least.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return least(back[:n], ahead[width - 1:width - 1 + n])


def _anchored(piece, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all short substrings; of all strings of ``length`` bytes the anchor, and if they lie in one text."""
    n, span = len(piece.data), min(ANCHOR_BYTES, length)
    if n < length:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, bool),)
    at = np.arange(n - span + 1)
    hashes = span_hashes(byte_values(piece.data), at, at + span) | np.uint64(1)
    anchor = _sliding(hashes, length - span + 1, np.minimum)
    whole = np.ones(n + length, bool)
    for cut in piece.offsets[1:-1]:
        whole[max(0, cut - length + 1):cut] = False
    return hashes, anchor, whole[:len(anchor)]


def _anchor_counts(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for piece in pieces(batch.column(0)):
                hashes, anchor, whole = _anchored(piece, length)
                if len(anchor):
                    width = len(hashes) - len(anchor) + 1
                    pad = np.zeros(width - 1, np.uint64)
                    highest = _sliding(np.concatenate([pad, np.where(whole, anchor, np.uint64(0)), pad]), width, np.maximum)
                    found.append(hashes[hashes == highest])
            keys, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["anchor", "n"])

    return run


def _stretches(known, length: int, contents: bool):
    """Runs of strings that share an anchor of the filter, with their bytes or only a digest of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = _cells(known)
        for batch in batches:
            row, distinct = 0, {}
            for piece in pieces(batch.column(0)):
                _, anchor, whole = _anchored(piece, length)
                wanted = whole & _listed(cells, anchor)
                edge = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (wanted[1:] != wanted[:-1]), [True]))) if len(anchor) else np.zeros(1, np.int64)
                begin, end = edge[:-1][wanted[edge[:-1]]], edge[1:][wanted[edge[:-1]]]
                owner = np.searchsorted(piece.offsets, begin, "right") - 1
                data = piece.data.tobytes()
                texts = [data[a:b + length - 1] for a, b in zip(begin.tolist(), end.tolist(), strict=True)]
                digests = [hashlib.blake2b(t, digest_size=16).digest() for t in texts]
                anchors = anchor[begin].view(np.int64)
                if contents:
                    for key, digest, text in zip(anchors.tolist(), digests, texts, strict=True):
                        if (key, digest) not in distinct:
                            distinct[key, digest] = [zlib.compress(text, 1), 0]
                        distinct[key, digest][1] += 1
                else:
                    rows = pa.array(owner + row)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(1).take(rows), batch.column(2).take(rows), pa.array(begin - piece.offsets[owner]),
                         pa.array(end - begin + length - 1), pa.array(anchors), pa.array(digests, pa.binary())], ["key1", "key2", "start", "size", "anchor", "digest"])
                row += piece.rows
            if contents:
                yield _contents_batch(distinct)

    return run


_CONTENTS = "anchor long, digest binary, content binary, n long"


def _contents_batch(distinct: dict) -> pa.RecordBatch:
    columns = [(pa.int64(), [k for k, _ in distinct]), (pa.binary(), [d for _, d in distinct]),
               (pa.binary(), [t for t, _ in distinct.values()]), (pa.int64(), [n for _, n in distinct.values()])]
    return pa.RecordBatch.from_arrays([pa.array(v, kind) for kind, v in columns], ["anchor", "digest", "content", "n"])


def _cuts(content: bytes, length: int, strings: int) -> Iterator[tuple[int, int, int]]:
    """Parts of a stretch as ``(start, end, anchor)``: equal strings lie in parts with equal anchors.

    Strings are told apart by how far behind their start the anchor of the stretch lies, at most ``strings``
    neighbours to a part. The new anchor is a hash of the bytes that all strings of a full part share.
    """
    span = min(ANCHOR_BYTES, length)
    strings = min(strings, length - span + 1)
    at = np.arange(len(content) - span + 1)
    hashes = span_hashes(byte_values(np.frombuffer(content, np.uint8)), at, at + span) | np.uint64(1)
    places = np.flatnonzero(hashes == hashes.min())
    starts = at[:len(content) - length + 1]
    place = places[np.searchsorted(places, starts)]
    nearest = place - (place - starts) // strings * strings
    edge = np.flatnonzero(np.concatenate(([True], nearest[1:] != nearest[:-1], [True])))
    for a, b, last in zip(edge[:-1].tolist(), edge[1:].tolist(), nearest[edge[:-1]].tolist(), strict=True):
        shared = content[last:last - strings + 1 + length]
        yield a, b + length - 1, int.from_bytes(hashlib.blake2b(shared, digest_size=8).digest(), "little", signed=True)


def _parts(known, length: int, strings: int):
    """The parts of stretches with a digest of each, or the bytes of those whose anchor is in the filter."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = None if known is None else _cells(known)
        for batch in batches:
            parts, distinct = [], {}
            for _, parent, packed, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                content = zlib.decompress(packed)
                cuts = list(_cuts(content, length, strings))
                if cells is not None:
                    listed = _listed(cells, np.array([key for *_, key in cuts], np.int64).view(np.uint64))
                    cuts = [cut for cut, here in zip(cuts, listed, strict=True) if here]
                for start, end, key in cuts:
                    part = content[start:end]
                    digest = hashlib.blake2b(part, digest_size=16).digest()
                    if cells is None:
                        parts.append((parent, start, end - start, key, digest, n))
                    else:
                        distinct.setdefault((key, digest), [part, 0])[1] += n
            if cells is None:
                kinds = {"parent": pa.binary(), "at": pa.int64(), "size": pa.int64(), "anchor": pa.int64(), "digest": pa.binary(), "n": pa.int64()}
                yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in parts], kind) for i, kind in enumerate(kinds.values())], list(kinds))
            else:
                yield _contents_batch({key: (zlib.compress(part, 1), n) for key, (part, n) in distinct.items()})

    return run


def _suffixes(contents: list[bytes], length: int) -> Iterator[tuple[bytes, int, int]]:
    for number, content in enumerate(contents):
        for at in range(len(content) - length + 1):
            yield content[at:at + length], number, at


def _in_order(contents: list[bytes], length: int) -> Iterator[tuple[bytes, int, int]]:
    """All suffixes sorted; the order of more than fit in memory goes through runs on the task's own disk."""
    runs, held = [], []
    for suffix in _suffixes(contents, length):
        held.append(suffix)
        if len(held) >= SUFFIXES_AT_ONCE:
            runs.append(tempfile.TemporaryFile())
            runs[-1].write(np.array([place for _, *place in sorted(held)], np.int64).tobytes())
            runs[-1].seek(0)
            held = []
    return heapq.merge(sorted(held), *(_read(run, contents, length) for run in runs))


def _read(run, contents: list[bytes], length: int) -> Iterator[tuple[bytes, int, int]]:
    with run:
        while places := run.read(1 << 16):
            for number, at in np.frombuffer(places, np.int64).reshape(-1, 2).tolist():
                yield contents[number][at:at + length], number, at


def _repeats(length: int):
    """For each stretch of a group the starts of strings that occur again, as runs ``(start, end)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests, spans, anchor, group = [], [], None, []

        def settle() -> None:
            marked = [np.full(max(0, len(c) - length + 1), n > 1) for _, c, n in group]
            if len(group) > 1 or any(n == 1 for _, _, n in group):
                last = (None, 0, 0)
                for suffix in _in_order([c for _, c, _ in group], length):
                    if suffix[0] == last[0]:
                        marked[suffix[1]][suffix[2]] = marked[last[1]][last[2]] = True
                    last = suffix
            for (digest, _, _), m in zip(group, marked, strict=True):
                if m.any():
                    edge = np.flatnonzero(np.diff(np.concatenate(([False], m, [False])).astype(np.int8)))
                    digests.append(digest)
                    spans.append([{"start": int(a), "end": int(b) + length - 1} for a, b in edge.reshape(-1, 2)])

        for batch in batches:
            for key, *stretch in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != anchor:
                    settle()
                    anchor, group = key, []
                if group and group[-1][0] == stretch[0]:
                    group[-1][2] += stretch[2]
                else:
                    group.append([stretch[0], zlib.decompress(stretch[1]), stretch[2]])
            yield _spans_batch(digests, spans)
            digests, spans = [], []
        settle()
        yield _spans_batch(digests, spans)

    return run


def _spans_batch(digests: list, spans: list) -> pa.RecordBatch:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), pa.array(spans, kind)], ["digest", "spans"])


def repeated_spans(docs: DataFrame, text_column: str = "text", length: int = LENGTH) -> DataFrame:
    """``(key1, key2, spans)`` of the texts with bytes in strings that start anywhere else too.

    The keys are two hashes of the text (see :func:`text_keys`); equal texts are repeats of each other and
    share a row. ``spans`` are ``(start, end)`` in bytes, sorted, and may touch or overlap.
    Strings never cross texts; texts shorter than ``length`` bytes, and null ones, have none.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.where(F.octet_length(text_column) >= length).select(F.col(text_column).alias("text"), *text_keys(text_column))
    anchors = texts.select("text").mapInArrow(_anchor_counts(length), "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")
    schema = "key1 long, key2 long, start long, size long, anchor long, digest binary"
    owners = texts.mapInArrow(_stretches(_filter(anchors), length, False), schema).checkpoint()
    repeats = _repeated(owners.withColumn("n", F.lit(1)), lambda known: texts.mapInArrow(_stretches(known, length, True), _CONTENTS), length, PART_STRINGS)
    moved = F.transform("spans", lambda s: F.struct((s["start"] + F.col("start")).alias("start"), (s["end"] + F.col("start")).alias("end")))
    return owners.select("key1", "key2", "start", "digest").distinct().join(repeats, "digest").select("key1", "key2", moved.alias("spans")).groupBy("key1", "key2").agg(
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"))


def _repeated(stretches: DataFrame, contents, length: int, sizes: tuple[int, ...], parts: bool = False) -> DataFrame:
    """``(digest, spans)`` of stretches with strings that occur again; a digest may have several rows.

    ``stretches`` are ``(anchor, digest, size, n)``, and ``contents`` gives the bytes of those whose anchor a filter
    holds. ``sizes`` are the strings a part may have when an anchor must be divided, again and again down to one.
    """
    span = lambda start, end: F.array(F.struct(start.alias("start"), end.alias("end"))).alias("spans")
    equal = stretches.groupBy("anchor", "digest").agg(F.first("size").alias("size"), F.sum("n").alias("n"))
    if not sizes:
        return equal.where("n > 1").select("digest", span(F.lit(0).cast("long"), F.col("size")))
    anchors = equal.groupBy("anchor").agg(F.count("*").alias("kinds"), F.first("digest").alias("digest"), F.first("size").alias("size"), F.sum("n").alias("n"))
    whole = anchors.where("kinds = 1 AND n > 1").select("digest", span(F.lit(0).cast("long"), F.col("size")))
    # A single stretch can hold a string twice, a part of one can't.
    differing = anchors.where("kinds > 1" if parts else "kinds > 1 OR n = 1")
    # Equal stretches are counted by the tasks that find them and sorted once, whatever their number.
    groups = contents(_filter(differing.where(F.col("kinds") <= STRETCHES_AT_ONCE))).repartition("anchor").sortWithinPartitions("anchor", "digest")
    repeats = groups.mapInArrow(_repeats(length), "digest binary, spans array<struct<start:long,end:long>>").unionByName(whole)
    large = differing.where(F.col("kinds") > STRETCHES_AT_ONCE)
    if large.isEmpty():
        return repeats
    held = contents(_filter(large)).checkpoint()
    cut = held.mapInArrow(_parts(None, length, sizes[0]), "parent binary, at long, size long, anchor long, digest binary, n long").checkpoint()
    found = _repeated(cut, lambda known: held.mapInArrow(_parts(known, length, sizes[0]), _CONTENTS), length, sizes[1:], True)
    found = cut.select("parent", "at", "digest").distinct().join(found.select("digest", F.inline("spans")), "digest")
    # Strings that start less than their length apart overlap, so together they are one span.
    start, end = F.col("start") + F.col("at"), F.col("end") + F.col("at")
    found = found.groupBy(F.col("parent").alias("digest"), F.floor(start / length)).agg(F.min(start).alias("start"), F.max(end).alias("end"))
    return repeats.unionByName(found.select("digest", span(F.col("start"), F.col("end"))))


def _filter(anchors: DataFrame):
    """Broadcast bits that are set for all the anchors, and for few others."""
    cell = F.shiftrightunsigned("anchor", 7).bitwiseAND((1 << FILTER_BITS) - 1).alias("cell")
    bits = anchors.groupBy(cell).agg(F.expr("bit_or(shiftleft(1L, CAST(shiftrightunsigned(anchor, 1) & 63 AS INT)))").alias("bits")).toArrow()
    # Every executor keeps a copy on disk for its Python workers, so only cells in use are sent.
    return anchors.sparkSession.sparkContext.broadcast((bits["cell"].to_numpy().astype(np.int32), bits["bits"].to_numpy().view(np.uint64)))


def _cells(known) -> np.ndarray:
    """All cells of a broadcast filter."""
    cells = np.zeros(1 << FILTER_BITS, np.uint64)
    used, bits = known.value
    cells[used] = bits
    return cells


def _listed(cells: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """If the bits of the keys are set. Anchors are odd and small, so neither their lowest nor highest bits tell them apart."""
    cell = (keys >> np.uint64(7)) & np.uint64((1 << FILTER_BITS) - 1)
    return (cells[cell.astype(np.int64)] >> ((keys >> np.uint64(1)) & np.uint64(63))) & np.uint64(1) > 0


def _member(known):
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cells = _cells(known)
        for keys in batches:
            yield pa.array(_listed(cells, keys.to_numpy(zero_copy_only=False).view(np.uint64)))

    return F.arrow_udf(run, "boolean")


def text_keys(text_column: str):
    """Two independent 64-bit hashes that stand for a text."""
    return F.xxhash64(text_column).alias("key1"), F.xxhash64(F.lit(7), text_column).alias("key2")


_CUT = "n_bytes long, n_removed long, n_spans long, kept binary"


def _cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, spans in batches:
        rows = []
        for text, cuts in zip(texts, spans, strict=True):
            data, at, kept, n = (text.as_py() or "").encode(), 0, [], 0
            for cut in cuts.as_py() or ():
                if cut["start"] > at or not n:
                    kept.append(data[at:cut["start"]])
                    n += 1
                at = max(at, cut["end"])
            kept = b"".join([*kept, data[at:]])
            rows.append((len(data), len(data) - len(kept), n, kept))
        yield pa.StructArray.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*rows, strict=True), (pa.int64(),) * 3 + (pa.binary(),), strict=True)],
                                         ["n_bytes", "n_removed", "n_spans", "kept"])


def without_repeated_spans(docs: DataFrame, text_column: str = "text", length: int = LENGTH) -> DataFrame:
    """``docs`` as a struct ``row``, with ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes.

    Every occurrence of a repeated string goes, the first too. What is kept may end within a
    character, so it is binary; a null text is an empty one.
    """
    spans = repeated_spans(docs, text_column, length).checkpoint()
    rows = docs.select(F.struct("*").alias("row"), *text_keys(text_column))
    # Texts that surely have no spans don't take part in the join.
    likely = _member(_filter(spans.select(F.col("key1").alias("anchor"))))(F.col("key1"))
    found = rows.where(likely).join(spans, ["key1", "key2"], "left")
    rows = found.unionByName(rows.where(~likely).withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType)))
    cut = F.arrow_udf(_cut, _CUT).asNondeterministic()
    return rows.select("row", cut(F.col("row").getField(text_column), "spans").alias("c")).select("row", "c.*")


def repeated_bytes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere in strings of 400 bytes, and a digest of the rest."""
    rows = without_repeated_spans(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return rows.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
