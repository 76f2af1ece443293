"""Laws the results must satisfy on the small data sets, and random small graphs against plain Python."""

import duckdb
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from socialframe import queries
from socialframe.plans import activity
from socialframe.sources.tables import load


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def _one(data_dir, sql):
    return duckdb.sql(sql.format(d=data_dir)).fetchall()[0][0]


def test_degree_laws(spark, data_dir):
    rows = _one(data_dir, "SELECT count(*) FROM '{d}/friendships.parquet'")
    assert queries.degrees(spark, data_dir).agg(F.sum("degree")).first()[0] == 2 * rows
    hist = queries.degree_histogram(spark, data_dir).agg(F.sum(F.col("degree") * F.col("n_ids"))).first()[0]
    assert hist == 2 * rows
    stats = queries.degree_stats(spark, data_dir).first()
    assert stats.total_degree == 2 * rows


def test_count_laws(spark, data_dir):
    summary = queries.visit_summary(spark, data_dir)
    assert summary.where(F.col("n_distinct") > F.col("total_visits")).count() == 0
    pages = queries.visited_pages(spark, data_dir)
    assert pages.where(F.size("pages") > F.col("total_visits")).count() == 0
    timed = _one(data_dir, "SELECT count(*) FROM '{d}/accesses.parquet' WHERE by_who IS NOT NULL")
    assert pages.agg(F.sum("total_visits")).first()[0] == timed
    ids = _one(data_dir, "SELECT count(DISTINCT person_id) FROM '{d}/people.parquet'")
    assert queries.people_per_country(spark, data_dir).agg(F.sum("n_people")).first()[0] == ids
    assert queries.friend_count_report_lines(spark, data_dir).count() == ids


def test_recency_laws(spark, data_dir):
    acc = load(spark, data_dir).accesses
    as_of = "2025-07-01 00:00:00"
    sizes = [activity.recent_accesses(acc, as_of, d).count() for d in (0, 10, 90, 91)]
    assert sizes == sorted(sizes)
    people = load(spark, data_dir).people
    inactive = [activity.inactive_people(people, acc, as_of, d).count() for d in (0, 10, 90, 91)]
    assert inactive == sorted(inactive, reverse=True)


@pytest.mark.parametrize("name", ["dedupe_people", "friend_counts", "simple_friendships", "top_pages_per_country",
                                  "visit_sessions", "friend_of_friend_suggestions", "visit_report_lines"])
def test_independent_of_partition_count(spark, data_root, name):
    data_dir = f"{data_root}/odd"
    fn = getattr(queries, name)
    first = sorted(map(tuple, fn(spark, data_dir).collect()), key=repr)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = sorted(map(tuple, fn(spark, data_dir).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == second


edge_lists = st.lists(st.tuples(st.integers(1, 12), st.integers(1, 12)), min_size=0, max_size=40)
