"""Join and aggregation shapes shared by the analyses.

Every fact table is aggregated on its join key *before* it meets the member
table, so joins see one row per key and no fact row is ever multiplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, key: str, alias: str = "n") -> DataFrame:
    """Rows per ``key``; a hash aggregate with a map-side partial count."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(alias))


def distinct_keys(df: DataFrame, col: str, as_name: str | None = None) -> DataFrame:
    """Distinct non-null values of one column, shuffled once and pre-reduced per task."""
    out = df.where(F.col(col).isNotNull()).select(F.col(col).alias(as_name or col)).distinct()
    return out


def left_join_counts(dim: DataFrame, counts: DataFrame, key: str, count_cols: list[str],
                     dim_key: str = "person_id") -> DataFrame:
    """Every row of ``dim`` with its counts; members without facts get 0."""
    joined = dim.join(counts.withColumnRenamed(key, dim_key), dim_key, "left")
    return joined.select(*[c for c in dim.columns],
                         *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in count_cols])


def semi_join(dim: DataFrame, keys: DataFrame, key: str, dim_key: str = "person_id") -> DataFrame:
    """Rows of ``dim`` whose key occurs in ``keys`` (SQL ``EXISTS``)."""
    return dim.join(keys.select(F.col(key).alias(dim_key)), dim_key, "left_semi")


def anti_join(dim: DataFrame, keys: DataFrame, key: str, dim_key: str = "person_id") -> DataFrame:
    """Rows of ``dim`` whose key occurs nowhere in ``keys`` (SQL ``NOT EXISTS``)."""
    return dim.join(keys.select(F.col(key).alias(dim_key)), dim_key, "left_anti")
