"""Unicode-normalising jobs against a direct Python computation over the same rows."""

from __future__ import annotations

import unicodedata
from collections import Counter

from clickflow.functions.text import WHITE_SPACE
from clickflow.plans import actions, text


def _keyword(s: str) -> str:
    return unicodedata.normalize("NFC", s).strip(WHITE_SPACE).lower()


def test_search_keyword_top10_matches_direct_count(spark, sf_dir):
    df = spark.read.parquet(f"{sf_dir}/user_visit_action.parquet")
    counts = Counter()
    for (kw,) in df.select("search_keyword").where("search_keyword IS NOT NULL").collect():
        k = _keyword(kw)
        if k:
            counts[k] += 1
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
    got = [(r.keyword, r.searches) for r in actions.search_keyword_top10(df).orderBy("rank").collect()]
    assert got == want


def _words(line: str) -> list[str]:
    out = []
    for piece in "".join(" " if ch in WHITE_SPACE else ch for ch in unicodedata.normalize("NFC", line)).split(" "):
        chars = list(piece)
        while chars and unicodedata.category(chars[0]).startswith("P"):
            chars.pop(0)
        while chars and unicodedata.category(chars[-1]).startswith("P"):
            chars.pop()
        word = unicodedata.normalize("NFC", "".join(chars).casefold())
        if word:
            out.append(word)
    return out


def test_casefold_counts_match_direct_count(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/word_lines.parquet")
    want = Counter(w for (line,) in df.select("line").collect() for w in _words(line))
    got = {r.word: r["count"] for r in text.word_count_casefold(df).collect()}
    assert got == dict(want)
    assert all(w == unicodedata.normalize("NFC", w.casefold()) for w in got)
