"""Unicode text normalisation, the one place where Spark has no built-in expression.

These are Arrow-batched pandas UDFs: each call handles a whole column batch, and they are
used only on columns that need Unicode normal forms or full case folding.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: The characters with the Unicode White_Space property.
WHITE_SPACE = ("\t\n\x0b\x0c\r\x20\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
               "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
_WHITE_RUNS = re.compile("[" + re.escape(WHITE_SPACE) + "]+")


def _is_punct(ch: str) -> bool:
    return unicodedata.category(ch).startswith("P")


def _strip_punct(word: str) -> str:
    start, end = 0, len(word)
    while start < end and _is_punct(word[start]):
        start += 1
    while end > start and _is_punct(word[end - 1]):
        end -= 1
    return word[start:end]


def _fold_words(line: str | None) -> list[str]:
    if line is None:
        return []
    out = []
    for piece in _WHITE_RUNS.split(unicodedata.normalize("NFC", line)):
        word = unicodedata.normalize("NFC", _strip_punct(piece).casefold())
        if word:
            out.append(word)
    return out


def _normalise_keyword(s: str | None) -> str | None:
    if s is None:
        return None
    word = unicodedata.normalize("NFC", s).strip(WHITE_SPACE).lower()
    return word or None


@F.pandas_udf(T.ArrayType(T.StringType()))
def casefolded_words(lines: pd.Series) -> pd.Series:
    """Words of each line: NFC, split on Unicode white space, edge punctuation (P*) removed,
    full case folding, NFC again; empty words dropped."""
    return lines.map(_fold_words)


@F.pandas_udf(T.StringType())
def normalised_keyword(values: pd.Series) -> pd.Series:
    """NFC-normalised, white-space-trimmed, lower-cased text; null when nothing is left."""
    return values.map(_normalise_keyword)
