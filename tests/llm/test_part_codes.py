"""Codebooks and codes against Lloyd's method with plain loops over all entries."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from clickflow.llm import part_codes as codes
from clickflow.llm.part_codes import Tree, codebooks_digest, entry_totals, nearest_entries, part_codes

ROWS = "vec_id long, embedding array<float>, label int, code string"


def nearest(part, entries):
    return min(range(len(entries)), key=lambda e: (sum((a - b) ** 2 for a, b in zip(part, entries[e])), e))


def plain_codes(vectors, rounds=6):
    """``vectors`` sorted by id, as lists of integers."""
    d = len(vectors[0]) // 8
    parts = [[v[p * d:(p + 1) * d] for v in vectors] for p in range(8)]
    books = [part[:16] for part in parts]
    for _ in range(rounds):
        for p in range(8):
            groups = [[] for _ in books[p]]
            for x in parts[p]:
                groups[nearest(x, books[p])].append(x)
            books[p] = [[sum(c) // len(g) for c in zip(*g)] if g else old for g, old in zip(groups, books[p])]
    return books, [[nearest(parts[p][i], books[p]) for p in range(8)] for i in range(len(vectors))]


@pytest.mark.parametrize("rows, block", [(700, 128), (11, 4096)])
def test_codes_match_plain_rounds(spark, monkeypatch, rows, block):
    monkeypatch.setattr(codes, "BLOCK", block)
    rng = random.Random(rows)
    centres = [[rng.gauss(0, 0.3) for _ in range(32)] for _ in range(9)]
    data = [(i, [float(np.float32(c + rng.gauss(0, 0.05))) for c in rng.choice(centres)], i % 3, "clashing name") for i in range(rows)]
    data += [(rows + i, data[3][1], None, None) for i in range(rows // 4)]  # one vector many times
    odd = [(-1, None, 1, None), (-2, [0.1] * 31 + [None], 1, None), (-3, [float("nan")] * 32, 1, None), (-4, [math.inf] * 32, 1, None)]
    found, books = part_codes(spark.createDataFrame(data + odd, ROWS).repartition(3))
    vectors = [[math.floor(4096 * x) for x in v] for _, v, _, _ in data]
    want_books, want = plain_codes(vectors)
    assert books.tolist() == want_books
    assert len(codebooks_digest(books)) == 64
    got = {r.vec_id: r for r in found.collect()}
    assert len(got) == len(data)
    for i, chosen in enumerate(want):
        assert got[i].code == bytes(chosen).hex()
        assert got[i].error == sum((a - b) ** 2 for p, e in enumerate(chosen) for a, b in zip(vectors[i][p * 4:], want_books[p][e]))


def test_trees_agree_with_all_distances():
    rng = np.random.default_rng(5)
    for n in (1, 2, 31, 33, 500):
        points, entries = rng.integers(-9, 9, (n, 2)), rng.integers(-9, 9, (int(rng.integers(1, 17)), 2))
        tree = Tree(points, 4)
        want = ((points[:, None] - entries) ** 2).sum(2).argmin(1)
        assert (nearest_entries(tree, entries, n) == want).all()
        total = entry_totals(tree, entries)
        assert (total[:, 0] == np.bincount(want, minlength=len(entries))).all()
        assert all((total[e, 1:] == points[want == e].sum(0)).all() for e in range(len(entries)))


def test_uneven_widths_and_no_rows(spark):
    found, books = part_codes(spark.createDataFrame([(1, [1e30, -1e30, 0.5], 0, None), (2, [], 0, None), (2, [], 0, None)], ROWS))
    assert books.shape == (8, 3, 1) and sorted(r.error for r in found.collect()) == [0, 0, 0]
    found, books = part_codes(spark.createDataFrame([(1, None, 0, None)], ROWS))
    assert found.count() == 0 and books.size == 0
