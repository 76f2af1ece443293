"""Approximate answers against exact counts, and the sample's size and reproducibility."""

import duckdb
import pytest

from socialframe import queries


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def _exact(data_dir, sql):
    return duckdb.sql(sql.format(a=f"'{data_dir}/accesses.parquet'")).fetchall()


def test_distinct_visitors_per_page_within_bounds(spark, data_dir):
    got = dict(queries.approx_distinct_visitors_per_page(spark, data_dir).collect())
    want = dict(_exact(data_dir, "SELECT what_page, count(DISTINCT by_who) FROM {a} GROUP BY 1"))
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) <= 0.1 * want[k] for k in want)


def test_distinct_visitors_total(spark, data_dir):
    got = queries.approx_distinct_visitors_total(spark, data_dir).first()[0]
    want = _exact(data_dir, "SELECT count(DISTINCT by_who) FROM {a}")[0][0]
    assert abs(got - want) <= 0.02 * want


def test_heavy_pages_guarantees(spark, data_dir):
    got = dict(queries.approx_heavy_pages(spark, data_dir).collect())
    counts = dict(_exact(data_dir, "SELECT what_page, count(*) FROM {a} GROUP BY 1"))
    n = sum(counts.values())
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[p] >= 0.009 * n for p in got)
    assert all(abs(got[p] - counts[p]) <= 0.001 * n for p in got)


def test_quantiles_guarantee(spark, data_dir):
    visits = sorted(v for (v,) in _exact(data_dir, "SELECT count(*) FROM {a} WHERE by_who IS NOT NULL GROUP BY by_who"))
    n = len(visits)
    for q, v in queries.approx_visits_quantiles(spark, data_dir).collect():
        assert v in visits
        assert sum(x < v for x in visits) / n <= q + 0.01
        assert sum(x <= v for x in visits) / n >= q - 0.01


def test_sample_size_and_reproducibility(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    n = _exact(data_dir, "SELECT count(*) FROM {a}")[0][0]
    first = sorted(map(tuple, queries.sampled_accesses(spark, data_dir).collect()), key=repr)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        second = sorted(map(tuple, queries.sampled_accesses(spark, data_dir).collect()), key=repr)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert first == second
    f = 0.01
    assert abs(len(first) - n * f) <= 5 * (n * f * (1 - f)) ** 0.5


def test_sample_of_a_derived_frame(spark):
    from socialframe import schemas
    from socialframe.plans import activity
    from tests import fixture

    acc = spark.createDataFrame(fixture.ACCESSES * 50, schemas.ACCESSES)
    sample = activity.sampled_accesses(acc, fraction=0.5, seed=1)
    assert 0 < sample.count() < 400
