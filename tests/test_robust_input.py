"""Awkward input: folders of part files, long quoted fields, other time zones, interrupted writes, empty keys."""

import os
import shutil
from pathlib import Path

import pytest

from socialframe import queries


def _lines(spark, *lines):
    return spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "file_name string, line_no bigint, line string")


@pytest.mark.parametrize("name", ["access_ages", "export_tables_csv"])
def test_times_do_not_depend_on_the_session_zone(spark, data_root, name):
    run = lambda: sorted(map(str, getattr(queries, name)(spark, f"{data_root}/sf0.001").collect()))
    utc = run()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert run() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_friend_counts_reads_only_names(spark, data_root):
    plan = queries.friend_counts(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<person_id:bigint,name:string>" in plan


def test_a_copied_table_gives_the_same_sample(spark, data_root, scratch):
    shutil.copy(f"{data_root}/sf0.01/accesses.parquet", f"{scratch}/accesses.parquet")
    pick = lambda d: sorted(map(str, queries.sampled_accesses(spark, d).collect()))
    assert pick(scratch) == pick(f"{data_root}/sf0.01")
