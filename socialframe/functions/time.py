"""Zone-free time arithmetic on ``TIMESTAMP_NTZ`` columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_literal(value) -> Column:
    """A ``TIMESTAMP_NTZ`` literal from a ``datetime`` or ``'yyyy-MM-dd HH:mm:ss'`` text.

    ``None`` means now: the session's local time, read once per query.
    """
    if value is None:
        return F.localtimestamp()
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp_ntz")


def recent_since(as_of, days: int) -> Column:
    """The instant ``as_of`` minus ``days + 1`` whole 24-hour periods.

    A time strictly after it is at most ``days`` whole days old at ``as_of``;
    times after ``as_of`` count as recent. The bound is a constant, so the
    comparison is pushed into the Parquet scan.
    """
    return ts_literal(as_of) - F.expr(f"INTERVAL {int(days) + 1} DAYS")


def is_recent(ts_col: str, as_of, days: int) -> Column:
    """True when the time is no older than ``days`` whole days at ``as_of``; null times are never recent."""
    return F.col(ts_col) > recent_since(as_of, days)


def age_days(ts_col: str, as_of) -> Column:
    """Elapsed whole 24-hour periods from the time to ``as_of``, truncated toward zero.

    30 hours in the future gives -1; calendar dates play no part (unlike ``datediff``).
    """
    return F.extract(F.lit("DAY"), ts_literal(as_of) - F.col(ts_col)).cast("bigint")


def micros(ts_col: str) -> Column:
    """Microseconds from the start of 1970 to the time, without any zone."""
    since = F.col(ts_col) - ts_literal("1970-01-01 00:00:00")
    return (since.cast("interval second").cast("decimal(18,6)") * 1_000_000).cast("bigint")
