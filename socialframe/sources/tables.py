"""Load the analysis tables from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from socialframe import schemas


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema.

    The declared schema keeps column pruning and filter pushdown at the scan.
    """
    return spark.read.schema(schemas.BY_NAME[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Tables:
    """Lazily built DataFrames of one data set; nothing is read until an action."""

    spark: SparkSession
    data_dir: str

    def _t(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def people(self) -> DataFrame:
        return self._t("people")

    @property
    def friendships(self) -> DataFrame:
        return self._t("friendships")

    @property
    def accesses(self) -> DataFrame:
        return self._t("accesses")

    @property
    def countries(self) -> DataFrame:
        return self._t("countries")

    @property
    def hobbies(self) -> DataFrame:
        return self._t("hobbies")

    @property
    def landing_lines(self) -> DataFrame:
        return self._t("landing_lines")


def load(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)
