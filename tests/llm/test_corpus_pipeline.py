"""The stages from raw documents to shards, one on what the other kept."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline


def test_stages_keep_whole_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = {r.doc_id: r for r in docs.collect()}
    kept, columns = docs, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, kept, small_dir).checkpoint()
        assert kept.columns[:len(columns)] == columns and 0 < kept.count() <= 2 * len(rows), name
        assert all(tuple(r)[:len(columns)] == tuple(rows[r.doc_id]) for r in kept.collect())
        if name == "near_duplicates":
            assert max(Counter(r.text for r in kept.collect()).values()) == 1
    counts = Counter(r.shard for r in kept.collect())
    assert max(counts.values()) - min(counts.values() if len(counts) == 40 else [0]) <= 1
