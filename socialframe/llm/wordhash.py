"""Vectorized word hashes over Arrow batches of texts.

Texts stay UTF-8 bytes in the batch's own buffer, so a task handles
hundreds of megabytes without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Texts are hashed in pieces of about so many bytes; a longer text is a piece by itself.
PIECE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C17


def byte_class(letters_only: bool) -> np.ndarray:
    """Per byte, whether it belongs to a word: all but blanks, or only letters, digits and non-ASCII."""
    b = np.arange(256)
    if letters_only:
        return (b >= 128) | ((b >= 48) & (b <= 57)) | ((b | 32) >= 97) & ((b | 32) <= 122)
    return (b != 32) & ~((b >= 9) & (b <= 13))


@lru_cache(maxsize=2)
def byte_values(any_case: bool) -> np.ndarray:
    """A fixed random number for each byte; in ``any_case``, A-Z count as small letters."""
    v = np.random.default_rng(2024).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
    if any_case:
        v[65:91] = v[97:123]
    return v


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, np.uint64(base))])


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE`` to the powers 0 to n at least, and their inverses, modulo 2**64."""
    size = max(PIECE_BYTES, 1 << n.bit_length())
    return _powers(BASE, size), _powers(pow(BASE, -1, 1 << 64), size)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of the hashes over all 64 bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair, in one pass over ``values``."""
    n = len(values)
    p, inverse = powers(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * p[:n], out=sums[1:])
    return mixed((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


@dataclass
class Words:
    """Word hashes of consecutive texts; those of text i are ``hashes[first[i]:first[i + 1]]``.

    ``row`` is the place of the first text in its batch, ``start`` each
    word's first byte in ``data``, where the texts begin at ``offset``.
    """

    row: int
    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    data: np.ndarray
    offset: np.ndarray

    def doc(self) -> np.ndarray:
        """The text that each word belongs to, counted from ``row``."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def shingles(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all k-word windows and the texts they are in; a shorter text is one window."""
        n = np.diff(self.first)
        count = np.where(n >= k, n - k + 1, np.minimum(n, 1))
        doc = np.repeat(np.arange(len(n)), count)
        at = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count) + self.first[doc]
        return range_hashes(self.hashes, at, np.minimum(at + k, self.first[doc + 1])), doc


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offsets of its texts; null texts are empty."""
    wide = texts.cast(pa.large_string()) if texts.type != pa.large_string() else texts
    _, offsets, data = wide.buffers()
    at = np.frombuffer(offsets, np.int64)[wide.offset:wide.offset + len(wide) + 1] if len(wide) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), at


def pieces(at: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut texts with these offsets into runs of about ``PIECE_BYTES``: first text, and the one behind the last."""
    i = 0
    while i < len(at) - 1:
        j = max(i + 1, int(np.searchsorted(at, at[i] + PIECE_BYTES, "right")) - 1)
        yield i, j
        i = j


def hashed_words(texts: pa.Array, is_word: np.ndarray) -> Iterator[Words]:
    """The words of every text, piece by piece."""
    data, at = text_buffer(texts)
    for i, j in pieces(at):
        d, offsets = data[at[i]:at[j]], at[i:j + 1] - at[i]
        inside = np.zeros(len(d) + 2, bool)
        inside[1:-1] = is_word[d]
        edge = np.zeros(len(d) + 1, bool)
        edge[offsets] = True  # words end where texts do
        start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        yield Words(i, range_hashes(byte_values(any_case=True)[d], start, end), np.searchsorted(start, offsets), start, d, offsets)
