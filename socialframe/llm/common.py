"""Column helpers and storage shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from socialframe.session import scratch_path

#: Characters that separate words: the space and the ASCII controls tab to carriage return.
GAPS = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def word_array(text: Column) -> Column:
    """The words of ``text`` in order; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAPS), "")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder as Parquet and read it back.

    What follows reads the written table, so neither a lost executor nor a
    second use computes ``df`` again.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_measured(left: DataFrame, right: DataFrame, on: str, how: str = "inner", rows: int = 1_000_000) -> DataFrame:
    """Join ``right``, a written table of numbers and lists of them, by broadcast if it is small, else by shuffle.

    It is small if its rows and the entries of its lists are at most ``rows`` together.
    """
    lists = [F.greatest(F.size(f.name), F.lit(0)) for f in right.schema if isinstance(f.dataType, ArrayType)]
    small = (right.agg(F.sum(sum(lists, F.lit(1)).cast("bigint"))).first()[0] or 0) <= rows
    return left.join(F.broadcast(right) if small else right, on, how)


def documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The named columns of the ``documents`` table in ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet").select(*columns)
