"""Proofs and roots of the Merkle manifest against trees built with plain lists."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clickflow.llm.merkle_manifest import folded, proof_digest, record_digest, with_proofs
from tests.llm.corpus import DOCUMENTS, ODD_TEXTS, documents


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_leaf(row):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def plain_tree(leaves, fanout):
    """The root, and for each leaf the siblings on its way there."""
    proofs, nodes, under = [[] for _ in leaves], list(leaves), [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        starts = range(0, len(nodes), fanout)
        for s in starts:
            for n in range(s, min(s + fanout, len(nodes))):
                for i in under[n]:
                    proofs[i] += nodes[s:n] + nodes[n + 1:s + fanout]
        nodes, under = [sha(*nodes[s:s + fanout]) for s in starts], [sum(under[s:s + fanout], []) for s in starts]
    return nodes[0], proofs


@pytest.mark.parametrize("fanout", [16, 2, 3])
def test_proofs_match_plain_trees(spark, fanout):
    texts = [f"text {i}" for i in range(300)] + ODD_TEXTS
    sources = ["big"] * 7 + [None, "", "é", "z", "Z"]
    docs = documents(spark, texts, sources, repeat=5).withColumn("root", F.lit("clashing name"))
    docs = docs.unionByName(spark.createDataFrame([(None, "no id", None, "big", None), (-3, "alone", "de", "single", 5)], DOCUMENTS).withColumn("root", F.lit("")))
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    found = with_proofs(docs.withColumn("leaf", record_digest(*fields)), fanout=fanout)
    found = found.select("*", proof_digest(F.col("path")).alias("proof"), folded(F.col("leaf"), F.col("path")).alias("folded"),
                         folded(F.sha2("text", 256), F.col("path")).alias("wrong")).collect()

    groups = defaultdict(list)
    for r in docs.collect():
        leaf = plain_leaf((r.doc_id, r.source, r.lang, r.n_chars, r.text))
        groups[r.source].append((r.doc_id is not None, r.doc_id, leaf))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: (sorted(groups[s]), *plain_tree([leaf for *_, leaf in sorted(groups[s])], fanout)) for s in names}
    root, upper = plain_tree([trees[s][1] for s in names], fanout)
    want = sorted((leaf, trees[s][1], root, sha(*proof, *upper[i])) for i, s in enumerate(names) for (*_, leaf), proof in zip(trees[s][0], trees[s][2]))
    assert sorted((r.leaf, r.subroot, r.root, r.proof) for r in found) == want
    assert all(r.folded == root for r in found) and not any(r.wrong == root for r in found)


def test_one_row_and_none(spark):
    row = with_proofs(documents(spark, ["only"]).withColumn("leaf", F.lit("ab"))).first()
    assert (row.subroot, row.root, row.path) == ("ab", "ab", [])
    assert with_proofs(documents(spark, []).withColumn("leaf", F.lit("ab"))).count() == 0
