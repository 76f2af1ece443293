"""Rendering of report lines and comma-separated records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_or_empty(col) -> Column:
    """The value as text, or an empty string for null (so fields never shift)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit(""))


def csv_line(columns: list[tuple[str, str]]) -> Column:
    """A record as one comma-separated line; ``columns`` pairs each name with its Spark type name.

    Times are written as ``yyyy-MM-dd HH:mm:ss``, whatever the session's zone.
    """
    fields = []
    for name, kind in columns:
        c = F.col(name)
        if kind.startswith("timestamp"):
            text = F.substring(c.cast("string"), 1, 19)
        else:
            text = c.cast("string")
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        needs_quotes = text.rlike('[,"\\r\\n]')
        fields.append(F.coalesce(F.when(needs_quotes, quoted).otherwise(text), F.lit("")))
    return F.concat_ws(",", *fields)
