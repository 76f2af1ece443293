"""Seeded, reproducible random draws as column expressions.

A draw is a 64-bit hash of (seed, purpose, row number), so it depends on
nothing but its inputs: the same parameters give the same rows whatever the
partitioning or cluster size (unlike ``rand(seed)``, which follows the
partition layout).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw(seed: int, purpose: str, row: Column, n) -> Column:
    """A uniform integer in ``[0, n)`` for row number ``row``."""
    n_col = n if isinstance(n, Column) else F.lit(int(n))
    return F.pmod(F.xxhash64(F.lit(int(seed)), F.lit(purpose), row), n_col.cast("bigint"))


def pick(seed: int, purpose: str, row: Column, values: list[str]) -> Column:
    """A uniform choice from a short list of literal values."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), (draw(seed, purpose, row, len(values)) + 1).cast("int"))
