"""SimHash groups against fingerprints and links worked out pair by pair."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from clickflow.llm import simhash
from clickflow.llm.components import connected_components
from tests.llm.corpus import ODD_TEXTS, documents, sentence


def plain_fingerprint(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= 3 and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return root


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    made = [sentence(rng, rng.randint(1, 120)) for _ in range(40)]
    for base in made[:12]:
        words = base.split(" ")
        for _ in range(4):
            words = list(words)
            words[rng.randrange(len(words))] = f"new{rng.randrange(9)}"
            made.append(" ".join(words))
    return made + made[:5] + ODD_TEXTS


def test_groups_match_brute_force(spark, texts, tmp_path):
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in simhash.near_duplicate_components_job(spark, str(tmp_path)).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    roots = plain_components(prints)
    assert {i: r.component_id for i, r in got.items()} == roots
    assert len(set(roots.values())) < len(set(prints.values())) < len(texts)


@pytest.mark.parametrize("at_once", [4, 1 << 19])
def test_tries_lose_no_link(spark, monkeypatch, at_once):
    monkeypatch.setattr(simhash, "ROWS_AT_ONCE", at_once)
    rng = np.random.default_rng(3)
    hubs = rng.integers(0, 1 << 64, 5, dtype=np.uint64)
    prints = {int(h) for h in hubs} | {0, (1 << 64) - 1, 1 << 63}
    for _ in range(150):
        x = int(rng.choice(hubs))
        for b in rng.choice(64, rng.integers(1, 6), replace=False):
            x ^= 1 << int(b)
        prints.add(x)
    signed = np.array(sorted(prints), np.uint64).view(np.int64)
    tops = signed & np.int64(0)
    a, b = simhash._walk(tops, tops, signed, 3)
    near = (np.bitwise_count(a.view(np.uint64) ^ b.view(np.uint64)))
    assert len(a) and near.min() >= 1
    df = spark.createDataFrame([(int(x),) for x in signed], "fingerprint long")
    found = {r.node: r.component for r in connected_components(simhash.near_links(df)).collect()}
    roots = plain_components({int(x): int(np.array(x).view(np.uint64)) for x in signed})
    assert {x: found.get(x, x) for x in roots} == roots


def test_one_row_of_each_group_stays(spark, texts):
    docs = documents(spark, texts, repeat=7).unionByName(
        documents(spark, ["only a nameless copy", texts[0]]).withColumn("doc_id", F.lit(None).cast("long")))
    docs = docs.withColumn("id", F.lit("clash")).withColumn("text_key", F.lit(1))
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(ids, key=str) == sorted([*set(plain_components({i: plain_fingerprint(t) for i, t in enumerate(texts)}).values()), None], key=str)


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).count() == 0
    assert simhash.without_near_duplicates(documents(spark, [])).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(3, 3), (None, 5), (500, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in [*range(7, 60), 500]}, 3: 3}
