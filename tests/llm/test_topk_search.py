"""The best inner products against all of them."""

from __future__ import annotations

import math

import numpy as np
import pytest

from clickflow.llm import topk_search


def plain(rows):
    clean = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in rows
             if v is not None and i is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in clean:
        if q % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(clean[q], v, strict=False)), i) for i, v in clean.items() if i != q)
            out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)}
    return out


@pytest.mark.parametrize("block", [4096, 3])
def test_best_products_match_brute_force(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(topk_search, "QUERIES_AT_ONCE", block)
    monkeypatch.setattr(topk_search, "LEADERS", 20)
    rng = np.random.default_rng(1)
    made = rng.normal(size=(400, 24)) * rng.lognormal(sigma=0.7, size=(400, 1)) * np.linspace(2, 0.1, 24)
    made[100:160] = made[50]  # ties
    rows = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(made)]
    rows += [(450, None), (500, [1.0, None]), (550, [float("nan")] * 24), (600, [float("inf")] * 24), (650, [0.5, -0.25]), (700, []), (None, [1.0] * 24)]
    spark.createDataFrame(rows + rows[:9], "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    got = topk_search.similar_vectors_job(spark, str(tmp_path))
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert {tuple(r) for r in got.collect()} == plain(rows)


def test_few_or_no_vectors(spark, tmp_path):
    for n, name in ((0, "none"), (3, "few")):
        rows = [(50 * i, [1.0, float(i)]) for i in range(n)]
        spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / name / "embeddings.parquet"))
        assert {tuple(r) for r in topk_search.similar_vectors_job(spark, str(tmp_path / name)).collect()} == plain(rows)
