"""Arrays of numbers as compressed bytes, for rows that carry many keys through a shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Hashes that are exchanged have so many bits.
KEY_BITS = 56


def pack(values: np.ndarray) -> bytes:
    """Compress numbers, byte by byte of their places, so that leading zeros cost nothing."""
    raw = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()
    return pa.compress(raw, codec="zstd", asbytes=True) if raw else b""


def unpack(packed: bytes, kind: type, count: int) -> np.ndarray:
    """The inverse of ``pack`` for ``count`` numbers of type ``kind``."""
    size = np.dtype(kind).itemsize
    if not count:
        return np.zeros(0, kind)
    raw = pa.decompress(packed, decompressed_size=size * count, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(size, count).T).view(kind).ravel()


def key_ranges(keys: np.ndarray, bits: int) -> Iterator[tuple[int, int, int]]:
    """Cut sorted ``keys`` into 2**bits ranges: number, first and end of each that isn't empty."""
    cut = np.searchsorted(keys, np.arange((1 << bits) + 1, dtype=np.uint64) << np.uint64(KEY_BITS - bits))
    for r in np.flatnonzero(cut[1:] > cut[:-1]).tolist():
        yield r, int(cut[r]), int(cut[r + 1])
