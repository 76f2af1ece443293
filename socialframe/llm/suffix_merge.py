"""Sorted runs of suffixes: front coding, and a merge that never compares a known prefix again.

In a run, each suffix is stored as the number of bytes that it shares with
the one before and the rest. The merge keeps, for the head of every run, how
much it shares with the suffix that was put out last. Of two heads the one
that shares more comes first; only where both share the same are bytes
compared, from there on.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of ``a`` and ``b``, of which ``known`` bytes are given."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[known:n]) ^ int.from_bytes(b[known:n])
    return n - (differ.bit_length() + 7) // 8


def front_coded(suffixes: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
    """Sorted ``suffixes`` as pairs of shared length and rest."""
    last = b""
    for s in suffixes:
        n = common_prefix(last, s)
        yield n, s[n:]
        last = s


class LoserTree:
    """Merge front-coded runs; iterating gives the run that the next suffix is from, and what it shares with the last one."""

    def __init__(self, runs: list[Iterable[tuple[int, bytes]]]) -> None:
        self.runs = [iter(r) for r in runs]
        self.size = 1 << max(len(runs) - 1, 0).bit_length()
        self.head: list[bytes | None] = [b""] * len(runs) + [None] * (self.size - len(runs))
        self.shared = [0] * self.size
        for r in range(len(runs)):
            self._advance(r)
        self.loser = [0] * self.size
        winner = [0] * self.size + list(range(self.size))
        for node in range(self.size - 1, 0, -1):
            winner[node], self.loser[node] = self._play(winner[2 * node], winner[2 * node + 1])
        self.first = winner[1]

    def _advance(self, r: int) -> None:
        n, rest = next(self.runs[r], (0, None))
        self.head[r] = None if rest is None else self.head[r][:n] + rest
        self.shared[r] = n

    def _play(self, a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser remembers what it shares with the winner."""
        x, y = self.head[a], self.head[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if self.shared[a] != self.shared[b]:
            return (a, b) if self.shared[a] > self.shared[b] else (b, a)
        n = common_prefix(x, y, self.shared[a])
        if x[n:n + 1] > y[n:n + 1]:
            a, b = b, a
        self.shared[b] = n
        return a, b

    def __iter__(self) -> Iterator[tuple[int, int]]:
        r = self.first
        while self.head[r] is not None:
            yield r, self.shared[r]
            self._advance(r)
            node = (r + self.size) // 2
            while node:
                r, self.loser[node] = self._play(r, self.loser[node])
                node //= 2
