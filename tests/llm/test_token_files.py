"""Document lengths in flat token files, whatever the blocks cut through."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickflow.llm import token_files, vocabularies
from clickflow.llm.vocabularies import encoding, read_ranks, token_ids
from tests.llm.corpus import ODD_TEXTS, documents


def plain(tokens, end):
    out, start = [], 0
    for i, t in enumerate(tokens):
        if t == end:
            out.append((len(out), start, i - start))
            start = i + 1
    return out + ([(len(out), start, len(tokens) - start)] if start < len(tokens) else [])


@pytest.mark.parametrize(("width", "block"), [(2, 7), (4, 1), (2, 1 << 22)])
def test_lengths_match_a_plain_scan(spark, tmp_path, width, block):
    rng = np.random.default_rng(9)
    made = {"random": rng.integers(0, 9, 500), "one long": np.ones(90), "ends": np.full(20, 5), "open": np.array([5, 1, 1]), "empty": np.zeros(0)}
    for name, tokens in made.items():
        tokens.astype(f"<u{width}").tofile(tmp_path / name)
    paths = spark.createDataFrame([(str(tmp_path / n),) for n in [*made, "random"]] + [(None,)], "path string")
    got = {}
    for r in token_files.document_lengths(paths, 5, width, block).orderBy("path", "place").collect():
        got.setdefault(r.path.rpartition("/")[2], []).append((r.place, r.start, r.n_tokens))
    assert got == {n: plain(t.tolist(), 5) for n, t in made.items() if len(t)}


def test_texts_round_trip(spark, tmp_path):
    docs = documents(spark, ODD_TEXTS).withColumn("path", F.lit("clash"))
    written, end = token_files.write_token_files(docs, str(tmp_path / "out"))
    rows = token_files.document_lengths(written.select("path"), end).join(written, ["path", "place"]).collect()
    tokenizer = encoding(read_ranks())
    assert sorted(r.id for r in rows) == list(range(len(ODD_TEXTS)))
    for r in rows:
        tokens = np.fromfile(r.path, "<u2")[r.start:r.start + r.n_tokens].tolist()
        assert tokenizer.decode(tokens) == (ODD_TEXTS[r.id] or "")
    none, end = token_files.write_token_files(documents(spark, []), str(tmp_path / "none"))
    assert token_files.document_lengths(none.select("path"), end).count() == 0


def test_long_white_space_gives_the_same_tokens(monkeypatch):
    tokenizer, rng = encoding(read_ranks()), random.Random(1)
    assert tokenizer.decode(token_ids(tokenizer, "a" + " " * 3_000_000 + "b")) == "a" + " " * 3_000_000 + "b"
    monkeypatch.setattr(vocabularies, "LONG_SPACE", 2)
    for _ in range(500):
        text = "".join(rng.choices([" ", " ", "\n", "\t", "\u3000", "\xa0", "a", "1", "!", "é"], k=rng.randrange(12)))
        assert token_ids(tokenizer, text) == tokenizer.encode_ordinary(text), repr(text)
