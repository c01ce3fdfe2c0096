"""Benchmark windows found in documents, against a plain scan of word lists."""

from __future__ import annotations

import hashlib
import pickle
import random
import re

import pytest
from pyspark.sql import functions as F

from clickflow.llm import decontamination
from tests.llm.corpus import ODD_TEXTS, documents, sentence


def words_of(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def plain(text, items):
    words, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        own = words_of(item_text)
        length = min(13, len(own))
        windows = {tuple(own[i:i + length]) for i in range(len(own) - length + 1)} if length else set()
        for i in range(len(words) - length + 1):
            if tuple(words[i:i + length]) in windows:
                hit.update(range(i, i + length))
                found.add(str(item))
    return (len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(),
            bool(hit) and 20 * len(hit) >= len(words))


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(11)
    items = [(i, sentence(rng, n, 90)) for i, n in enumerate([5, 13, 14, 40, 60, 1, 2])]
    items += [(20, None), (21, "..."), (22, ""), (3, items[3][1]), (100, items[4][1].upper() + " tail")]
    texts = [sentence(rng, rng.randint(1, 200), 90) for _ in range(20)] + ODD_TEXTS
    for _, passage in items[:6]:
        texts += [f"{sentence(rng, 9)}, ({passage.replace(' ', ' - ')}) {sentence(rng, k)}" for k in (3, 900)]
    return texts, items


@pytest.mark.parametrize("block", [1 << 24, 200])
def test_overlap_matches_brute_force(spark, tables, tmp_path, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", block)
    texts, items = tables
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = {r[0]: tuple(r)[1:] for r in decontamination.benchmark_overlap_job(spark, str(tmp_path)).collect()}
    assert got == {i: plain(t, items) for i, t in enumerate(texts)}


def test_spans_are_cut_out_and_clean_documents_kept(spark):
    passage = " ".join(f"Größe{i}" for i in range(15))
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    docs = documents(spark, [f"Vor {passage}! nach", "clean text", None, passage + " " + "w " * 400]).withColumn("items", F.lit(1))
    cut = decontamination.without_benchmark_spans(docs, items)
    assert cut.columns == docs.columns
    assert [r.text for r in cut.orderBy("doc_id").collect()] == ["Vor ! nach", "clean text", None, " " + "w " * 400]
    assert [r.doc_id for r in decontamination.without_contaminated(docs, items).orderBy("doc_id").collect()] == [1, 2, 3]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.without_contaminated(documents(spark, ["a", None]), none).count() == 2
    assert decontamination.without_contaminated(documents(spark, []), none).count() == 0


def test_a_window_set_takes_a_few_times_its_text():
    rng = random.Random(5)
    items = [(str(i), sentence(rng, 400, 1 << 30).replace("w", "words")) for i in range(1000)]
    assert len(pickle.dumps(decontamination.WindowSet(items, 13))) < 6 * sum(len(text) for _, text in items)
