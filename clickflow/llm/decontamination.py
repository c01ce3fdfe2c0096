"""Finding and removing passages of benchmark items in training documents.

The normalised word windows of all items form a hash set that is broadcast to the workers.
Each document's windows are looked up in it in one scan, and each hit is verified word by word
before its words count as contaminated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.bytescan import LETTERS_DIGITS, LOWER, byte_values, pieces, span_hashes, words
from clickflow.session import ensure_checkpoint_dir

WINDOW_WORDS = 13
#: A document is contaminated when at least this share of its words lies in benchmark windows.
LEAST_SHARE = 0.05
#: Bytes of item text whose windows are broadcast at once; a larger benchmark takes several scans.
BROADCAST_BYTES = 16 << 20

_HITS = "n_words long, spans array<struct<start:int,end:int,first_char:int,last_char:int>>, items array<string>"


class WindowSet:
    """The windows of benchmark items by length: their sorted hashes, and where in the items' words each begins.

    The words of all items lie in one byte string, each followed by a space, so a window takes its
    hash and its place, and the whole set a few times the bytes of the items.
    """

    def __init__(self, items: list[tuple[str, str]], window: int) -> None:
        self.items = [i for i, _ in items]
        text, starts, owners, found = [], [], [], {}
        row, word, end = 0, 0, 0
        for piece in pieces(pa.array([t for _, t in items], pa.string())):
            spans = words(piece, LETTERS_DIGITS)
            lengths, counts = spans.ends - spans.starts, np.diff(spans.first)
            before = np.cumsum(lengths) - lengths
            inside = np.arange(lengths.sum())
            joined = np.full(len(inside) + len(lengths), 0x20, np.uint8)
            joined[inside + np.repeat(np.arange(len(lengths)), lengths)] = LOWER[piece.data[inside + np.repeat(spans.starts - before, lengths)]]
            hashes = span_hashes(byte_values(piece.data, lower=True), spans.starts, spans.ends)
            for length in {window, *counts[(counts > 0) & (counts < window)].tolist()}:
                begin, value = _runs(hashes, spans.first, length)
                own = np.minimum(counts, window)[spans.rows[begin]] == length  # shorter items are a single window
                found.setdefault(length, []).append((value[own], begin[own] + word))
            text.append(joined)
            starts.append(before + np.arange(len(lengths)) + end)
            owners.append(spans.rows + row)
            row, word, end = row + piece.rows, word + len(lengths), end + len(joined)
        flat = lambda parts, kind: np.concatenate(parts).astype(kind) if parts else np.zeros(0, kind)
        self.text, self.starts, self.owners = flat(text, np.uint8).tobytes(), np.append(flat(starts, np.int64), end), flat(owners, np.int32)
        self.hashes, self.places, self.maybe = {}, {}, {}
        for length, parts in found.items():
            value, place = (np.concatenate(part) for part in zip(*parts))
            if len(value):
                order = np.argsort(value)
                self.hashes[length], self.places[length] = value[order], place[order].astype(np.int32)
                self.maybe[length] = np.zeros(1 << 20, bool)
                self.maybe[length][value >> np.uint64(44)] = True

    def owners_of(self, text: bytes, value: np.uint64, length: int) -> set[int]:
        """The items in which a window with this hash really is ``text``."""
        first, last = np.searchsorted(self.hashes[length], value, "left"), np.searchsorted(self.hashes[length], value, "right")
        places = self.places[length][first:last].tolist()
        return {int(self.owners[p]) for p in places if self.text[self.starts[p]:self.starts[p + length] - 1] == text}


def _runs(word_hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    counts = np.diff(first)
    last = np.repeat(first[1:], counts) - length
    begin = np.flatnonzero(np.arange(len(word_hashes)) <= last)
    return begin, span_hashes(word_hashes, begin, begin + length)


def _scan(windows: WindowSet, texts: pa.Array) -> pa.Array:
    """For each text the number of words, the hit spans and the items found."""
    rows = []
    for piece in pieces(texts):
        found = words(piece, LETTERS_DIGITS)
        hashes = span_hashes(byte_values(piece.data, lower=True), found.starts, found.ends)
        hits: dict[int, tuple[list[tuple[int, int]], set[str]]] = {}
        for length, known in windows.hashes.items():
            begin, value = _runs(hashes, found.first, length)
            likely = np.flatnonzero(windows.maybe[length][value >> np.uint64(44)])
            likely = likely[known[np.minimum(np.searchsorted(known, value[likely]), len(known) - 1)] == value[likely]]
            for w_at, w in zip(likely.tolist(), begin[likely].tolist()):
                text = b" ".join(LOWER[piece.data[a:b]].tobytes() for a, b in
                                 zip(found.starts[w:w + length], found.ends[w:w + length], strict=True))
                if owners := windows.owners_of(text, value[w_at], length):
                    row = int(np.searchsorted(found.first, w, "right")) - 1
                    spans, items = hits.setdefault(row, ([], set()))
                    spans.append((w, w + length))
                    items.update(windows.items[i] for i in owners)
        for row, n in enumerate(np.diff(found.first).tolist()):
            spans, items = hits.get(row, ((), ()))
            base, text_start = int(found.first[row]), int(piece.offsets[row])
            rows.append({"n_words": n, "items": sorted(items), "spans": [
                {"start": a - base, "end": b - base, "first_char": _chars(piece.data[text_start:found.starts[a]]),
                 "last_char": _chars(piece.data[text_start:found.ends[b - 1]])} for a, b in _merged(spans)]})
    return pa.array(rows, _ARROW_HITS)


def _hits_in(known):
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield _scan(known.value, texts)

    return F.arrow_udf(run, _HITS).asNondeterministic()


_ARROW_HITS = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct(
    [(x, pa.int32()) for x in ("start", "end", "first_char", "last_char")]))), ("items", pa.list_(pa.string()))])


def _chars(data: np.ndarray) -> int:
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def _merged(spans) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id",
                   item_text_column: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` as a struct ``row``, with ``n_words``, ``spans`` and ``items``.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased. A window
    is ``window`` consecutive words of an item; a shorter item is one window, one without
    words none. ``spans`` are the merged runs of words inside occurrences, as word positions and
    as character positions of the text; ``items`` the ids (as strings, sorted) of the items
    found. A null text has no words. Items with a null id count for hits but are not listed.

    Items are read in blocks of at most ``BROADCAST_BYTES`` of text, one scan of the documents
    for each, so what is broadcast never grows with the benchmark.
    """
    spark = docs.sparkSession
    marked = docs.select(F.struct("*").alias("row"))
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).alias("item_text"))
    for number, block in enumerate(_blocks(items)):
        found = _hits_in(spark.sparkContext.broadcast(WindowSet(block, window)))(F.col("row").getField(text_column))
        if not number:
            marked = marked.select("row", found.alias("hits"))
        else:
            ensure_checkpoint_dir(spark)
            marked = marked.checkpoint().select("row", found.alias("more"), "hits").select("row", F.struct(
                F.col("hits.n_words").alias("n_words"), _union_of_spans("hits.spans", "more.spans").alias("spans"),
                F.array_sort(F.array_union("hits.items", "more.items")).alias("items")).alias("hits"))
    return marked.select("row", "hits.*")


def _union_of_spans(a: str, b: str):
    """Sorted spans of both arrays, joined where they touch."""
    return F.expr(f"""aggregate(array_sort(concat({a}, {b})), slice({a}, 1, 0), (done, s) ->
        CASE WHEN size(done) > 0 AND element_at(done, -1).end >= s.start THEN
            concat(slice(done, 1, size(done) - 1), array(named_struct('start', element_at(done, -1).start,
                'end', greatest(element_at(done, -1).end, s.end), 'first_char', element_at(done, -1).first_char,
                'last_char', greatest(element_at(done, -1).last_char, s.last_char))))
        ELSE concat(done, array(s)) END)""")


def _blocks(items: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """Items in blocks of bounded text, fetched partition by partition; at least one block."""
    block, held, given = [], 0, False
    for item, text in items.toLocalIterator():
        size = len((text or "").encode())
        if block and held + size > BROADCAST_BYTES:
            yield block
            block, held, given = [], 0, True
        block.append((item, text))
        held += size
    if block or not given:
        yield block


def contamination(hits: DataFrame) -> DataFrame:
    """Adds ``n_hit``, the words in benchmark windows, and ``contaminated``."""
    n_hit = F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.start)")
    return hits.withColumn("n_hit", n_hit).withColumn(
        "contaminated", F.expr(f"n_hit > 0 AND n_hit >= {LEAST_SHARE}BD * n_words"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the contaminated documents."""
    return contamination(benchmark_hits(docs, benchmark, **options)).where("NOT contaminated").select("row.*")


def without_benchmark_spans(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", **options) -> DataFrame:
    """``docs`` with the passages found in the benchmark cut out of their texts."""
    hits = benchmark_hits(docs, benchmark, text_column=text_column, **options)
    kept = F.expr(f"""array_join(transform(sequence(0, size(spans)), i -> substring(row.`{text_column}`,
        CASE WHEN i = 0 THEN 0 ELSE spans[i - 1].last_char END + 1,
        CASE WHEN i = size(spans) THEN length(row.`{text_column}`) ELSE spans[i].first_char END
            - CASE WHEN i = 0 THEN 0 ELSE spans[i - 1].last_char END)), '')""")
    text = F.when(F.size("spans") == 0, F.col("row").getField(text_column)).otherwise(kept)
    return hits.select(F.col("row").withField(f"`{text_column}`", text).alias("row")).select("row.*")


def benchmark_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies in benchmark items, and in how many of them."""
    hits = contamination(benchmark_hits(spark.read.parquet(f"{data_dir}/documents.parquet"),
                                        spark.read.parquet(f"{data_dir}/benchmark.parquet")))
    return hits.select(F.col("row.doc_id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
