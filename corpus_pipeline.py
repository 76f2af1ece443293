"""Prepare a corpus for training: from raw documents to a mix of clean, distinct ones.

``run(spark, data_dir)`` applies the stages in order to the ``documents``
table. Each result is written to the shared checkpoint folder and read again
as the next stage's input. All stages but the last return the columns they
get, whatever their names. Null and empty texts go in the first stage, and an
empty table stays empty. A row given twice comes out once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialframe.llm import contamination, line_dedup, mixing, quality, simhash
from socialframe.llm.common import saved


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return quality.keep_good(docs)


def distinct_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that repeat an earlier one, and documents that have no words left."""
    listed = max(docs.columns, key=len) + "_"  # a name that no column has
    kept = line_dedup.drop_repeated_lines(docs, listed).where(r"text rlike '[^\\x20\\x09-\\x0D]'")
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_each(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the ``benchmark`` table."""
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep what the mix takes; ``taken`` over ``size`` tells how often a document is repeated."""
    return mixing.mix(docs).where("taken > 0")


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", distinct_lines),
    ("near-duplicate documents", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("source mix", mixed_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of ``data_dir`` after all stages."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
