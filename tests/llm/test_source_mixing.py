"""Source targets, block quotas and the documents taken, against plain arithmetic."""

from __future__ import annotations

import heapq
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clickflow.llm import source_mixing
from tests.llm.corpus import ODD_TEXTS, documents, sentence


def plain_targets(sizes):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, open_, target = 1.5 * sum(sizes.values()), set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if weight[s] * level >= 2 * sizes[s]}
        if not over:
            return target | {s: weight[s] * level for s in open_}
        target |= {s: 2.0 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)
        open_ -= over
    return target


def plain_quotas(target, seats):
    won = Counter()
    heap = [(-t, i) for i, t in enumerate(target)]
    heapq.heapify(heap)
    for _ in range(seats):
        _, i = heap[0]
        won[i] += 1
        heapq.heapreplace(heap, (-target[i] / (2 * won[i] + 1), i))
    return won


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    texts = [sentence(rng, rng.randint(1, 60)) for _ in range(300)] + ODD_TEXTS
    return documents(spark, texts, ["web", "web", "web", "Books", "news", None, "ä", "web", "z", "tiny"], repeat=20).cache()


@pytest.mark.parametrize("blocks", [1 << 17, 100])
def test_taken_words_meet_the_targets(spark, docs, tmp_path, monkeypatch, blocks):
    rows = source_mixing.mixture(docs, blocks=blocks).collect()
    words = {(r.doc_id, r.text): len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs.collect()}
    assert Counter(r.size for r in rows) == Counter(words[r.doc_id, r.text] for r in docs.collect())
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r.size and (r.shard is None) == (r.taken == 0)
    target = plain_targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(target[r.source])
    for s in sizes:
        assert abs(taken[s] - target[s]) <= 1
    assert sorted(map(str, rows)) == sorted(map(str, source_mixing.mixture(docs.repartition(3), blocks=blocks).collect()))


def test_sources_smaller_than_a_block_stay_in_the_mix(spark):
    texts = ["one two three four"] * 200 + ["many words " * 50] * 100
    docs = documents(spark, texts, [f"small {i}" for i in range(200)] + ["large"] * 100)
    rows = source_mixing.mixture(docs, blocks=20, shards=4).collect()
    assert len({r.source for r in rows}) == 201
    for r in rows:
        if r.source != "large":
            assert r.taken == round(r.target) > 0 and r.shard in range(4)
    assert len({r.shard for r in rows if r.source != "large"}) == 4


def test_blocks_go_to_the_highest_quotients(spark):
    target = [1000.0, 0.4, 333.3, 90.0, 7.0, 7.0, 0.0]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(target)], "source_no int, target double")
    rows = source_mixing.block_quotas(table, blocks=100, shards=7).collect()
    assert Counter(r.source_no for r in rows) == plain_quotas(target, sum(round(t / 15) for t in target))
    filled = Counter(r.shard for r in rows)
    assert max(filled.values()) - min(filled.values()) <= 1


def test_words_are_taken_through_the_blocks_won(spark, docs, monkeypatch):
    """A source whose blocks are withheld gets a part block and nothing else."""
    whole = source_mixing.block_quotas
    monkeypatch.setattr(source_mixing, "block_quotas", lambda *args: whole(*args).where("source_no <> 1"))
    rows = source_mixing.mixture(docs, blocks=100).collect()
    taken, block = Counter(), -(-sum({r.source: r.target for r in rows}.values()) // 100)
    for r in rows:
        taken[r.source] += r.taken
    lost = sorted(s for s in taken if s is not None)[1]
    target = {r.source: r.target for r in rows}
    assert target[lost] > 2 * block and taken[lost] == block
    assert all(abs(taken[s] - target[s]) <= 1 for s in taken if s != lost)


def test_mix_repeats_whole_documents(spark, docs):
    wide = docs.withColumn("last", F.lit(1)).withColumn("order", F.lit("x"))
    mixed = source_mixing.mixed(wide)
    assert mixed.columns == wide.columns
    of = lambda df: {r.source: r.n for r in df.groupBy("source").agg(F.sum(F.size(F.expr("filter(split(text, '[\\t-\\r ]+'), w -> w != '')"))).alias("n")).collect()}
    sizes = {k: max(v, 0) for k, v in of(docs.na.fill("", ["text"])).items()}
    target, got = plain_targets(sizes), of(mixed.na.fill("", ["text"]))
    for s in sizes:
        assert abs(got.get(s, 0) - target[s]) <= 3001 / 2 + 1


def test_empty_tables(spark):
    assert source_mixing.mixture(documents(spark, [])).count() == 0
    assert source_mixing.mixed(documents(spark, [])).count() == 0
    assert [r.taken for r in source_mixing.mixture(documents(spark, [None, ""])).collect()] == [0, 0]
