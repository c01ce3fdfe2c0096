"""Repeated byte strings against a count of every string of the length."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickflow.llm import repeated_spans
from clickflow.llm.bytescan import byte_values, span_hashes
from tests.llm.corpus import ODD_TEXTS, documents, sentence


def plain(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        out.append((len(d), sum(gone), len([r for r in bytes(gone).split(b"\0") if r]), hashlib.sha256(kept).hexdigest()))
    return out


def made_texts():
    rng = random.Random(12)
    shared = [sentence(rng, n) for n in (90, 150, 110)]
    texts = [sentence(rng, rng.randint(1, 400)) for _ in range(30)] + ODD_TEXTS + ["ab" * 900, "é" * 300]
    for passage in shared:
        texts += [f"{sentence(rng, rng.randint(1, 90))} {passage}{sentence(rng, 20)}" for _ in range(4)]
    return [*texts, *texts[:4], shared[0] + shared[1] + shared[0], shared[2][:400], shared[2][:399], "x" + shared[2][:400]]


@pytest.mark.parametrize("at_once", [500, 2])
def test_removed_bytes_match_brute_force(spark, tmp_path, monkeypatch, at_once):
    monkeypatch.setattr(repeated_spans, "STRETCHES_AT_ONCE", at_once)
    texts = made_texts()
    # One passage in ever different surroundings, at times cut short or with a changed letter.
    rng = random.Random(4)
    passage = sentence(rng, 160)
    for i in range(12):
        at = rng.randrange(len(passage))
        texts += [f"{i} {sentence(rng, 20)}{passage[rng.randrange(9):]}{i}", passage[:at] + "#" + passage[at + 1:]]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r[0]: tuple(r)[1:] for r in repeated_spans.repeated_bytes_job(spark, str(tmp_path)).collect()}
    want = plain(texts, 400)
    assert got == dict(enumerate(want)) and sum(r[1] > 0 for r in want) > 15


def test_short_strings_and_clashing_columns(spark):
    texts = ["abcabcabc", "xabcabx", None, "", "abcab", "qrs"]
    docs = documents(spark, texts).withColumn("spans", F.lit(1)).withColumn("kept", F.lit("k"))
    rows = repeated_spans.without_repeated_spans(docs, length=5).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in rows} == dict(enumerate(plain(texts, 5)))
    assert repeated_spans.without_repeated_spans(documents(spark, [])).count() == 0


def test_equal_strings_lie_in_parts_of_one_anchor():
    text = np.frombuffer(sentence(random.Random(5), 2000).encode(), np.uint8)
    at = np.arange(len(text) - 199)
    anchor = int(np.argmin(span_hashes(byte_values(text), at, at + 200) | np.uint64(1)))
    shared = text[anchor - 200:anchor + 400].tobytes()  # all strings of 400 bytes that hold the anchor
    for strings in (16, 1):
        anchors = {}
        for left, right in ((0, 600), (13, 600), (40, 570), (0, 511)):
            content = shared[left:right]
            cuts = list(repeated_spans._cuts(content, 400, strings))
            assert [a for a, _, _ in cuts] == [0, *(end - 399 for _, end, _ in cuts[:-1])] and cuts[-1][1] == len(content)
            assert all(end - a - 399 <= strings for a, end, _ in cuts)
            for a, end, anchor in cuts:
                for at in range(a, end - 399):
                    assert anchors.setdefault(content[at:at + 400], anchor) == anchor


def test_runs_on_disk_merge_in_order(monkeypatch):
    monkeypatch.setattr(repeated_spans, "SUFFIXES_AT_ONCE", 7)
    contents = [b"abracadabra" * 4, b"cadabra"]
    assert list(repeated_spans._in_order(contents, 3)) == sorted(repeated_spans._suffixes(contents, 3))
