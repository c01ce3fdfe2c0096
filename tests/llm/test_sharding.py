"""Even shard counts, gapless slots and linked documents kept together."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from clickflow.llm import sharding
from tests.llm.corpus import ODD_TEXTS, documents, sentence


def check_law(rows, total, shards=40):
    counts = Counter(r.shard for r in rows)
    assert len(rows) == total and set(counts) <= set(range(shards))
    assert max(counts.values()) - min([0] if len(counts) < shards else counts.values()) <= 1
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())


def test_copies_share_a_shard_as_long_as_it_has_room(spark, tmp_path):
    rng = random.Random(4)
    texts = [sentence(rng, rng.randint(3, 50)) for _ in range(500)]
    texts += [texts[i] for i in range(40) for _ in range(1 + i % 5)] + [texts[99]] * 60 + ODD_TEXTS
    documents(spark, texts, repeat=9).write.parquet(str(tmp_path / "documents.parquet"))
    rows = sharding.document_shards_job(spark, str(tmp_path)).collect()
    check_law(rows, len(texts) + 9)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 16, zlib.crc32(data), "rows", None)
    where = defaultdict(Counter)
    for r in rows:
        where[texts[r.doc_id] or ""][r.shard] += 1
    apart = sum(sum(c.values()) - max(c.values()) for t, c in where.items() if t != texts[99])
    assert apart <= 0.1 * sum(sum(c.values()) for c in where.values() if sum(c.values()) > 1)
    assert max(where[texts[99]].values()) >= 0.8 * len(rows) / 40


def test_links_pull_clusters_together(spark):
    rng = random.Random(8)
    links = [(10 * c + i, 10 * c + rng.randrange(i)) for c in range(60) for i in range(1, 10)]
    nodes = spark.range(900).withColumnRenamed("id", "node")
    rows = sharding.balanced_shards(nodes, spark.createDataFrame(links, "a long, b long"), shards=6, rounds=12).collect()
    shard = {r.node: r.shard for r in rows}
    assert len(rows) == 900 and set(Counter(shard.values()).values()) == {150}
    assert sum(shard[a] != shard[b] for a, b in links) < 0.35 * len(links)  # 83 % are cut when dealt at random


def test_copies_meet_when_every_document_has_one(spark):
    texts = [f"text {i % 1000}" for i in range(2000)]
    rows = sharding.document_shards(documents(spark, texts)).collect()
    check_law(rows, 2000)
    where = defaultdict(set)
    for r in rows:
        where[r.text_key].add(r.shard)
    assert sum(len(shards) > 1 for shards in where.values()) < 0.1 * len(where)


def test_moves_never_overfill_a_shard():
    rng = random.Random(5)
    for _ in range(200):
        wishes = {(a, b): rng.randint(1, 9) for a in range(7) for b in range(7) if a != b and rng.random() < 0.4}
        free = [rng.choice([0, 0, 3]) for _ in range(7)]
        moves = sharding.possible_moves(wishes, free)
        left = list(free)
        for (a, b), n in moves.items():
            assert 0 < n <= wishes[a, b]
            left[a] += n
            left[b] -= n
        assert min(left) >= 0
        assert all(moves.get(pair, 0) == n or left[pair[1]] == 0 for pair, n in wishes.items())
    assert sharding.possible_moves({(0, 1): 5, (1, 2): 3, (2, 0): 4}, [0, 0, 0]) == {(0, 1): 3, (1, 2): 3, (2, 0): 3}


def test_texts_travel_with_their_shard(spark):
    docs = documents(spark, ["a", "a", None, "", "b"], repeat=3).withColumn("shard", F.lit("old")).withColumn("copy", F.lit(1))
    rows = sharding.sharded(docs, shards=3).collect()
    check_law(rows, 8, 3)
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r.doc_id, r.text) for r in docs.collect())


def test_empty_table(spark):
    assert sharding.document_shards(documents(spark, [])).count() == 0
    assert sharding.sharded(documents(spark, [])).count() == 0
