"""What friends do, for everyone: the latest visits they made, and pages they know that one doesn't."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialframe.functions.time import ts_literal
from socialframe.operators.graph import adjacency, checkpointed
from socialframe.operators.overlap import meeting_counts
from socialframe.operators.spread import dealt, parts_for
from socialframe.plans.sqlparts import ADJACENCY_CTE


def friend_activity_feed(friendships: DataFrame, accesses: DataFrame, as_of, k: int = 20) -> DataFrame:
    """Everyone's ``k`` latest visits by friends up to ``as_of``; equal times go by friend, page and type.

    No feed shows more than the ``k`` latest visits of one friend, so each visitor's log is cut to
    these before it meets the friendships. Each friendship makes up to ``2 * k`` rows, so the number of tasks goes by that.
    """
    parts = max(parts_for(accesses), parts_for(friendships, max(1, 500_000 // k)))
    visits = dealt(accesses.where(F.col("by_who").isNotNull() & (F.col("access_time") <= ts_literal(as_of))).select(
        F.col("by_who").alias("friend_id"), "what_page", "access_type", "access_time"), parts, "friend_id").distinct()
    newest = [F.desc("access_time"), "friend_id", "what_page", F.asc_nulls_last("access_type")]
    top = lambda rows, who: rows.withColumn("rank", F.row_number().over(Window.partitionBy(who).orderBy(*newest))).where(F.col("rank") <= k)
    friends = adjacency(friendships).select(F.col("src").alias("person_id"), F.col("dst").alias("friend_id"))
    feed = dealt(friends, parts, "friend_id").join(top(visits, "friend_id").drop("rank"), "friend_id")
    return top(feed, "person_id").select("person_id", "rank", "friend_id", "what_page", "access_type", "access_time")


FRIEND_ACTIVITY_FEED_SQL = f"""WITH {ADJACENCY_CTE},
v AS (SELECT DISTINCT by_who, what_page, access_type, access_time FROM accesses WHERE access_time <= TIMESTAMP '2025-07-01')
SELECT src AS person_id, (row_number() OVER (PARTITION BY src ORDER BY access_time DESC, dst, what_page, access_type NULLS LAST))::INTEGER AS rank,
       dst AS friend_id, what_page, access_type, access_time
FROM adj JOIN v ON v.by_who = adj.dst QUALIFY rank <= 20"""


def page_suggestions_from_friends(friendships: DataFrame, accesses: DataFrame, k: int = 10) -> DataFrame:
    """For everyone with friends, the ``k`` pages that most friends visited and they themselves never did.

    Each task gets the page lists of the friends it needs and counts for its own members, so the pairs of
    members and pages are never exchanged (``operators.overlap.meeting_counts``). One's own page is never suggested.
    """
    visits = checkpointed(accesses.where("by_who is not null").select("by_who", "what_page").distinct())
    friends = checkpointed(adjacency(friendships)).select(F.col("src").alias("a"), F.col("dst").alias("m"))
    counts = meeting_counts(friends, visits.toDF("m", "b"), visits.toDF("a", "b"))
    order = Window.partitionBy("group", "a").orderBy(F.desc("n"), "b")
    return (counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.col("a").alias("person_id"), "rank", F.col("b").alias("suggested_page"), F.col("n").alias("friend_visitors")))


PAGE_SUGGESTIONS_FROM_FRIENDS_SQL = f"""WITH {ADJACENCY_CTE},
c AS (SELECT src AS person_id, what_page AS suggested_page, count(DISTINCT dst)::BIGINT AS friend_visitors
      FROM adj JOIN accesses a ON a.by_who = adj.dst WHERE what_page <> src GROUP BY ALL)
SELECT person_id, (row_number() OVER (PARTITION BY person_id ORDER BY friend_visitors DESC, suggested_page))::INTEGER AS rank,
       suggested_page, friend_visitors
FROM c WHERE NOT EXISTS (FROM accesses a WHERE a.by_who = person_id AND a.what_page = suggested_page) QUALIFY rank <= 10"""
