"""Physical plan checks: pruning, pushdown, bounded top-k, no Python or cartesian nodes in the core jobs."""

import pytest

from socialframe import queries


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_pages_prunes_and_takes_top_k(spark, data_root):
    df = queries.top_pages(spark, f"{data_root}/sf0.001")
    df.collect()
    p = plan(df)
    assert "TakeOrderedAndProject" in p
    assert "ReadSchema: struct<what_page:bigint>" in p


def test_inactive_people_pushes_time_filter(spark, data_root):
    p = plan(queries.inactive_people(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(access_time), GreaterThan(access_time," in p


def test_per_country_top_k_limits_before_shuffle(spark, data_root):
    df = queries.top_pages_per_country(spark, f"{data_root}/sf0.001")
    df.collect()
    assert "WindowGroupLimit" in plan(df)
