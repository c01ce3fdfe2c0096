"""Exact word scores against plain counting; the model's against exact bigram probabilities."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickflow.llm import bloom_lm
from tests.llm.corpus import ODD_TEXTS, documents, sentence


def split(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", low), "</end>"]


@pytest.mark.parametrize("frequent", [1 << 20, 30])
def test_scores_match_plain_counting(spark, tmp_path, monkeypatch, frequent):
    monkeypatch.setattr(bloom_lm, "FREQUENT_WORDS", frequent)
    rng = random.Random(6)
    line = "the same line ends many of these made up documents"
    texts = [f"{sentence(rng, rng.randint(1, 80))} {line}" for _ in range(200)] + ODD_TEXTS
    documents(spark, texts, repeat=5).write.parquet(str(tmp_path / "documents.parquet"))
    rows = bloom_lm.corpus_scores_job(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts) + 5
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in range(len(texts))}
    counts = Counter(w for i, t in [*enumerate(texts), *enumerate(texts[:5])] if not held[i] for w in split(t))
    total, distinct = sum(counts.values()), len(counts)
    for r in rows:
        own = split(texts[r.doc_id])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own))
        assert r.score < 0
    out = [r for r in rows if r.held_out]
    assert sum(r.score for r in out) > 0.9 * sum(r.base_score for r in out)


@pytest.mark.parametrize("slices", [128, 1])
def test_filters_return_the_levels_of_all_keys(spark, monkeypatch, slices):
    monkeypatch.setattr(bloom_lm, "MOST_SLICES", slices)
    rng = np.random.default_rng(0)
    keys, level = rng.integers(-(1 << 63), 1 << 63, 200000), rng.geometric(0.5, 200000)
    keys, other = keys.view(np.uint64), rng.integers(0, 1 << 63, 20000).astype(np.uint64)
    before = rng.integers(0, 1 << 63, 50, dtype=np.uint64)[rng.integers(0, 50, 200000)] * np.uint64(2)
    split = bloom_lm.Slices(2, np.unique(before)[:10])
    to = split.of(before, keys)
    assert 0.3 < to.mean() < 0.7
    parts = [(s, bytearray(bloom_lm.filled_slice(keys[to == s] & np.uint64(0xFFFFFFFF), level[to == s]).tobytes())) for s in (0, 1)]
    filters = bloom_lm.Filters(spark.createDataFrame(parts, "slice int, part binary"), split)
    got, false = np.zeros(200000, int), 0
    for part in filters.load():
        assert len(part.cells) <= slices
        places = part.places(before, keys)
        here = places >= 0
        got[here] = part.levels(places[here], keys[here])
        places = part.places(before[:20000], other)
        false += np.count_nonzero(part.levels(places[places >= 0], other[places >= 0]))
    assert filters.count() == (1 if slices > 1 else 2)
    assert (got >= level).all() and (got == level).mean() > 0.95 and false < 0.05 * len(other)


def plain_scores(texts, train):
    """Log10 probabilities by the interpolated bigram model with exact counts."""
    one, two, followers = Counter(), Counter(), Counter()
    for text in train:
        own = split(text)
        one.update(own)
        two.update(zip(["</end>", *own], own))
    followers.update(a for a, _ in two)
    total = sum(one.values()) + 0.5 * (len(one) + 1)

    def chance(a, b):
        own = (one[b] + 0.5) / total
        return max(0, two[a, b] - 0.75) / one[a] + 0.75 * followers[a] / one[a] * own if one[a] else own

    return [sum(math.log10(chance(a, b)) for a, b in zip(["</end>", *split(t)], split(t))) for t in texts]


@pytest.mark.parametrize("frequent", [1 << 20, 30])
@pytest.mark.parametrize("slices", [128, 1])
def test_pairs_seen_once_count_at_every_size(spark, monkeypatch, frequent, slices):
    monkeypatch.setattr(bloom_lm, "FREQUENT_WORDS", frequent)
    monkeypatch.setattr(bloom_lm, "MOST_SLICES", slices)
    monkeypatch.setattr(bloom_lm, "ENTRIES_PER_CELL", 0.05)  # so few texts fill several slices
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randrange(3000)}" for _ in range(40)) for _ in range(300)]
    rows = bloom_lm.scored(documents(spark, texts), F.col("doc_id") < 250).collect()
    want = plain_scores(texts, texts[:250])
    for r in rows:
        # Counts of the filter are rounded, and a few pairs are taken for others.
        assert r.score == pytest.approx(want[r.id], rel=0.15)
    assert sum(r.score for r in rows) == pytest.approx(sum(want), rel=0.03)


def test_no_training_rows(spark):
    rows = bloom_lm.scored(documents(spark, ["a b", None]), F.lit(False)).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens) for r in rows) == [(1, 0, 0), (3, 0, 0)]
    assert bloom_lm.scored(documents(spark, []), F.lit(True)).count() == 0
