"""Secrets in texts: known shapes, and strings that a tokenizer cannot make sense of.

Passwords and tokens assigned by name, cloud access keys and long hexadecimal strings have a
known shape. Other random strings show in how badly a byte-pair vocabulary compresses them:
words and identifiers take several characters for each token, random characters hardly one or two.
The parts of a path are judged on their own too, so ordinary folders don't hide a random name.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.vocabularies import encoding, read_ranks

#: Kinds of known shape, in the order in which spans with the same start are listed.
SHAPES = ("assign", "access", "hex")
#: The kind of strings found by their tokens.
RANDOM = "random"
#: A string of fewer characters per token than this counts as random.
CHARACTERS_PER_TOKEN = 2.0

_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Characters that a random string has at least.
_LEAST = 20
_CANDIDATE = re.compile(rf"[A-Za-z0-9+/_-]{{{_LEAST},}}")
#: Digests by their usual lengths, UUIDs, numbers and dates: random to look at, but no secrets.
_HARMLESS = re.compile(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
                       r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9_/+-]+)")


def find_secrets(text: str, tokenizer) -> list[tuple[int, str, int]]:
    """``(start, kind, end)`` of all secrets, sorted by start and then by kind."""
    spans = []
    if "=" in text or ":" in text:
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    known = list(spans)

    def random(start: int, end: int) -> bool:
        if any(a < end and start < b for a, _, b in known) or _HARMLESS.fullmatch(text, start, end):
            return False
        return end - start < CHARACTERS_PER_TOKEN * len(tokenizer.encode_ordinary(text[start:end]))

    for m in _CANDIDATE.finditer(text):
        found = [m.span()] if random(*m.span()) else _random_parts(m, random) if "/" in m[0] else []
        spans += [(a, 3, b) for a, b in found]
    return [(a, (*SHAPES, RANDOM)[kind], b) for a, kind, b in sorted(spans)]


def _random_parts(run: re.Match, random: Callable[[int, int], bool]) -> list[tuple[int, int]]:
    """Spans of neighbouring random parts between slashes; a key may hold slashes itself."""
    joined: list[tuple[int, int]] = []
    for part in re.compile("[^/]+").finditer(run.string, *run.span()):
        if random(*part.span()):
            if joined and joined[-1][1] + 1 == part.start():
                joined[-1] = (joined[-1][0], part.end())
            else:
                joined.append(part.span())
    return [(a, b) for a, b in joined if b - a >= _LEAST]


def secrets(spark: SparkSession, text: Column | str, vocabulary: str | None = None) -> Column:
    """Column of the secrets in a text: an array of ``(kind, start, end)`` in characters, end exclusive.

    A null text has none. ``vocabulary`` is the path of a tiktoken rank file.
    """
    ranks = spark.sparkContext.broadcast(read_ranks(vocabulary))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = encoding(ranks.value)
        for texts in batches:
            found = (find_secrets(t.as_py() or "", tokenizer) for t in texts)
            yield pa.array([[{"kind": k, "start": a, "end": b} for a, k, b in spans] for spans in found], pa.list_(span))

    return F.arrow_udf(run, "array<struct<kind:string,start:long,end:long>>").asNondeterministic()(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in each document; the secrets themselves are not shown."""
    rows = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", secrets(spark, "text").alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda s: s["kind"] != RANDOM)
    return rows.select("doc_id", *map(count, SHAPES), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
