"""Tables of any size are dealt to tasks of bounded size."""

import pytest
from pyspark.sql import functions as F

from socialframe import queries
from socialframe.plans import activity, feeds, friends


@pytest.fixture(scope="module")
def large(spark):
    """A log of nine million visits, friendships and members; only their plans are made."""
    ids = spark.range(9_000_000)
    return {"accesses": ids.select(F.col("id").alias("by_who"), F.col("id").alias("what_page"), F.lit("view").alias("access_type"),
                                   F.lit("2025-01-01").cast("timestamp_ntz").alias("access_time")),
            "friendships": ids.select(F.col("id").alias("person_a"), (F.col("id") + 1).alias("person_b")),
            "people": ids.select(F.col("id").alias("person_id"), F.lit("").alias("name"), F.lit("").alias("nationality"),
                                 F.lit(1).alias("country_code"), F.lit("").alias("hobby"))}


@pytest.mark.parametrize("analysis, tables, parts", [
    (activity.visit_sessions, ["accesses"], 9),
    (activity.country_visit_matrix, ["people", "accesses"], 9),
    (friends.visits_between_friends, ["friendships", "accesses"], 9),
    (lambda *t: feeds.friend_activity_feed(*t, as_of="2025-07-01 00:00:00", k=20), ["friendships", "accesses"], 360),
], ids=["visit_sessions", "country_visit_matrix", "visits_between_friends", "friend_activity_feed"])
def test_tasks_grow_in_number_not_in_size(large, analysis, tables, parts):
    plan = analysis(*(large[t] for t in tables))._jdf.queryExecution().executedPlan().toString()
    assert f", {parts}), REPARTITION_BY_NUM" in plan
