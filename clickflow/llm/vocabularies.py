"""Byte-pair vocabularies of public tokenizers, sent to the workers as they are on file."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

#: How texts are split before byte pairs are merged, as the vocabularies were made for.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Runs of white space from this length on are encoded without the pattern, which can't hold much longer ones.
LONG_SPACE = 100_000


def read_ranks(path: str | None = None) -> bytes:
    """Content of a rank file; by default the multilingual one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoding(ranks: bytes):
    """The tiktoken encoding of a rank file's content, built once in each process."""
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def token_ids(tokenizer, text: str) -> list[int]:
    """The ids that the pattern and the byte pairs give for ``text``, however long its white space is.

    The pattern takes a run of white space as one piece, but for its last character if a word follows.
    """
    ids, start = [], 0
    for run in re.finditer(rf"\s{{{LONG_SPACE},}}", text):
        end = run.end() - (run.end() < len(text))
        ids += tokenizer.encode_ordinary(text[start:run.start()]) + tokenizer._encode_single_piece(text[run.start():end])
        start = end
    return ids + tokenizer.encode_ordinary(text[start:])
