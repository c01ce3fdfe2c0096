"""Words, spans and hashes of whole batches of texts, computed on their UTF-8 bytes with numpy.

Every operator that reads long texts starts here: a batch of Arrow strings is cut into pieces
of some hundred kilobytes, each a flat byte array with the offsets of its texts, so that memory
stays bounded whatever the batch holds, and no text is looked at character by character.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is a piece of its own.
PIECE_BYTES = 1 << 18

#: ASCII upper case to lower case, every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words between white space (space, tab to carriage return).
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes of words made of ASCII letters and digits and of everything outside ASCII.
LETTERS_DIGITS = np.zeros(256, dtype=bool)
LETTERS_DIGITS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_BASE = 0x9E6C63D0876A3F6B
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


class Piece(NamedTuple):
    """Texts laid end to end: text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Word spans of a piece; the words of text i are ``first[i]`` to ``first[i + 1] - 1``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def pieces(texts: pa.Array, most_bytes: int = PIECE_BYTES) -> Iterator[Piece]:
    """Consecutive texts of a column, nulls as empty texts."""
    if not len(texts):
        return
    flat = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset:flat.offset + len(flat) + 1]
    content = flat.buffers()[2]
    data = np.frombuffer(content, np.uint8) if content is not None and content.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(flat):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most_bytes, "right")) - 1)
        yield Piece(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def words(piece: Piece, kind: np.ndarray) -> Words:
    """Maximal runs of the bytes marked in ``kind``; none crosses from one text into the next."""
    n = len(piece.data)
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = kind[piece.data]
    before, after = inside[:-2].copy(), inside[2:].copy()
    filled = piece.offsets[:-1][np.diff(piece.offsets) > 0]
    before[filled] = False
    after[filled[1:] - 1] = False
    inside = inside[1:-1]
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(starts, ends, np.searchsorted(starts, piece.offsets))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads the entropy of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        size = max(n, PIECE_BYTES + 1)
        table = np.full(size, base, np.uint64)
        table[0] = 1
        _powers[base] = table = np.cumprod(table)
    return table[:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the value sequences ``values[start:end]``, equal for equal sequences.

    A polynomial hash from one running sum, so spans of any length and overlap cost the same.
    """
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_table(_BASE, len(values)), out=total[1:])
    return mixed((total[ends] - total[starts]) * _power_table(_BASE_INVERSE, len(values) + 1)[starts])


def byte_values(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """The hash value of each byte, for :func:`span_hashes`."""
    return (_BYTE_VALUES[LOWER] if lower else _BYTE_VALUES)[data]


def per_row(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values[first[i]:first[i + 1]]``."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]
