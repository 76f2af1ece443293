"""One profile per member, chosen deterministically among repeated rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROFILE_FIELDS = ("name", "nationality", "country_code", "hobby")


def profiles(people: DataFrame, *fields: str) -> DataFrame:
    """The profile of every ``person_id``: its row greatest by
    (name, nationality, country_code, hobby), in that order, nulls lowest,
    strings compared by code point.

    A struct ``max`` gives exactly that order (Spark orders null struct fields
    first and compares strings by UTF-8 bytes, which is code-point order). It
    has a map-side partial step, so the choice never depends on row order or
    partitioning and a much-repeated id costs no more than any other.

    With ``fields``, only these are returned. Later fields than the last of
    them can't change the choice, so they aren't read.
    """
    wanted = fields or PROFILE_FIELDS
    compared = PROFILE_FIELDS[:max(map(PROFILE_FIELDS.index, wanted)) + 1]
    best = F.max(F.struct(*compared)).alias("_p")
    return people.groupBy("person_id").agg(best).select(
        "person_id", *[F.col(f"_p.{f}").alias(f) for f in wanted])


def with_zero(col: str) -> Column:
    """A count column that is 0 where an outer join found nothing."""
    return F.coalesce(F.col(col), F.lit(0)).cast("bigint").alias(col)
