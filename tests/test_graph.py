"""Distributed graph jobs against plain-Python versions, on the small data sets and a tiny graph."""

import random
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from socialframe import queries
from socialframe.plans import friends
from socialframe import schemas
from tests import brute


def _edges(data_dir):
    return duckdb.sql(f"SELECT person_a, person_b FROM '{data_dir}/friendships.parquet'").fetchall()


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_triangles(spark, data_dir):
    got = dict(queries.friend_triangles(spark, data_dir).collect())
    assert got == brute.triangles(_edges(data_dir))


def test_pagerank(spark, data_dir):
    weighted = duckdb.sql(f"SELECT by_who, what_page, count(*) FROM '{data_dir}/accesses.parquet' "
                          "WHERE by_who IS NOT NULL GROUP BY ALL").fetchall()
    want = brute.pagerank(weighted)
    got = dict(queries.page_rank_visits(spark, data_dir).collect())
    assert set(got) == set(want)
    assert max(abs(got[k] - want[k]) / want[k] for k in want) < 1e-3
    assert abs(sum(got.values()) - 1) < 1e-9


def test_two_step_paths_with_tiny_buckets(spark):
    from socialframe.operators import graph as G

    # a star around 1 plus a chain; bucket size 2 forces member 1's list into several buckets
    rows = [(i, 1, i + 1, 1, "a") for i in range(1, 9)] + [(20, 2, 3, 1, "a"), (21, 3, 4, 1, "a")]
    adj = G.adjacency(spark.createDataFrame(rows, schemas.FRIENDSHIPS))
    nbrs = {}
    for r in adj.collect():
        nbrs.setdefault(r.src, set()).add(r.dst)
    want = sorted((m, a, b) for m, ns in nbrs.items() for a in ns for b in ns if a != b)
    for size in (2, 5000):
        got = sorted(tuple(r) for r in G.two_step_paths(adj, bucket_size=size).collect())
        assert got == want


def test_hubs_are_spread_over_partitions(spark):
    from socialframe.operators import graph as G

    # a star: 1 is everyone's friend, and 2 has one more
    adj = spark.createDataFrame([(1, i) for i in range(2, 402)] + [(2, 1), (2, 500)], "node bigint, dst bigint")
    laid = G.partitioned(adj, "node", partitions=16, bucket_size=20)
    try:
        sizes = laid.rows.where("node = 1").groupBy(F.spark_partition_id()).count()
        assert sizes.count() > 4
        joined = laid.join(spark.createDataFrame([(1, "x"), (2, "y"), (3, "z")], "node bigint, tag string"))
        want = sorted([(1, i, "x") for i in range(2, 402)] + [(2, 1, "y"), (2, 500, "y")])
        assert sorted(tuple(r) for r in joined.select("node", "dst", "tag").collect()) == want
    finally:
        laid.unpersist()


def test_two_step_paths_of_a_star_are_dealt_in_small_pairs_of_buckets(spark):
    from socialframe.operators import graph as G

    adj = G.adjacency(spark.createDataFrame([(i, 1, i + 1, 1, "a") for i in range(1, 301)], schemas.FRIENDSHIPS))
    assert G.two_step_paths(adj, bucket_size=30).count() == 300 * 299


def test_suggestions_exchange_friend_lists_only(spark):
    edges = spark.createDataFrame([(i, i, i + 1, 1, "d") for i in range(50)], schemas.FRIENDSHIPS)
    plan = friends.friend_of_friend_suggestions(edges)._jdf.queryExecution().executedPlan().toString()
    # The upper part of the plan, down to where the lists are dealt out, makes, counts and ranks the pairs.
    assert "Exchange" not in plan[:plan.index("Exchange shufflepartitionidpassthrough")]
