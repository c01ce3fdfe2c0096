"""Small document tables that the tests make up, with the odd rows every operator must take."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

ODD_TEXTS = [None, "", " ", "\n\t ", "a", "A b", "Ünïcode wörds ĿÏKE thïs ſome K", "tab\tand\x0bvertical\x0cfeed\rreturn",
             "nul\x00byte \x1f unit", "word " * 3000, "x" * 20000, "emoji 😀 family 👩‍👩‍👧 end", "no-break space stays inside"]


def sentence(rng: random.Random, n: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{int(rng.paretovariate(0.7)) % vocabulary}" for _ in range(n))


def documents(spark, texts, sources=None, repeat=0):
    rows = [(i, t, "en", (sources or ["s"])[i % len(sources or ["s"])], None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:repeat], DOCUMENTS)
