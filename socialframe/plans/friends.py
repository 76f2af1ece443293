"""Analyses of the friendship graph.

Edges are stored once in either orientation, with self-loops and repeats.
Functions named after the member-side counts follow the stored rows
(``friend_counts`` counts side A only); the graph algorithms work on the
simple undirected graph from ``operators.graph``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialframe.operators import graph as G
from socialframe.operators.overlap import meeting_counts
from socialframe.operators.profiles import profiles, with_zero
from socialframe.operators.relational import anti_join, count_by, left_join_counts
from socialframe.operators.spread import dealt, parts_for
from socialframe.plans.sqlparts import ADJACENCY_CTE, DEGREES_CTE, PROFILES_CTE


def friend_counts(people: DataFrame, friendships: DataFrame) -> DataFrame:
    """Per member, the friendship rows where they stand on side A (every row counts)."""
    counts = count_by(friendships, "person_a", "n_friends")
    return left_join_counts(profiles(people, "name"), counts, "person_a", ["n_friends"])


FRIEND_COUNTS_SQL = f"""WITH {PROFILES_CTE}
SELECT p.person_id, p.name, count(f.person_a)::BIGINT AS n_friends
FROM profiles p LEFT JOIN friendships f ON f.person_a = p.person_id GROUP BY p.person_id, p.name"""


def degrees(friendships: DataFrame) -> DataFrame:
    """Undirected degree of every id in the friendship table."""
    return G.degrees(friendships)


DEGREES_SQL = f"WITH {DEGREES_CTE} SELECT person_id, degree FROM degrees"


def degree_stats(friendships: DataFrame) -> DataFrame:
    """One row: ids with an edge, total degree, mean degree (null when empty), max degree."""
    return G.degrees(friendships).agg(
        F.count(F.lit(1)).alias("n_ids"),
        F.coalesce(F.sum("degree"), F.lit(0)).cast("bigint").alias("total_degree"),
        (F.sum("degree") / F.count(F.lit(1))).cast("double").alias("mean_degree"),
        F.max("degree").cast("bigint").alias("max_degree"))


DEGREE_STATS_SQL = f"""WITH {DEGREES_CTE}
SELECT count(*)::BIGINT AS n_ids, coalesce(sum(degree), 0)::BIGINT AS total_degree,
       sum(degree)::DOUBLE / count(*) AS mean_degree, max(degree)::BIGINT AS max_degree FROM degrees"""


def degree_histogram(friendships: DataFrame) -> DataFrame:
    """How many ids have each degree."""
    return G.degrees(friendships).groupBy("degree").agg(F.count(F.lit(1)).alias("n_ids"))


DEGREE_HISTOGRAM_SQL = f"""WITH {DEGREES_CTE}
SELECT degree, count(*)::BIGINT AS n_ids FROM degrees GROUP BY degree"""


def degree_above(friendships: DataFrame, threshold: int = 1) -> DataFrame:
    """Ids whose degree over both endpoints is strictly above ``threshold``."""
    return G.degrees(friendships).where(F.col("degree") > F.lit(threshold))


DEGREE_ABOVE_ONE_SQL = f"WITH {DEGREES_CTE} SELECT person_id, degree FROM degrees WHERE degree > 1"


def degree_above_average(friendships: DataFrame) -> DataFrame:
    """Ids whose degree is strictly above the mean degree of ids with an edge.

    The mean is a scalar subquery over the same aggregate, so Spark reuses
    the degree exchange instead of reading the edges twice.
    """
    deg = G.degrees(friendships)
    return deg.where(F.col("degree") > deg.agg(F.avg("degree")).scalar())


DEGREE_ABOVE_AVERAGE_SQL = f"""WITH {DEGREES_CTE}
SELECT person_id, degree FROM degrees WHERE degree > (SELECT avg(degree) FROM degrees)"""


def friendless_people(people: DataFrame, friendships: DataFrame) -> DataFrame:
    """Members in no friendship row on either side."""
    return anti_join(profiles(people, "name"), G.nodes(friendships), "person_id")


FRIENDLESS_PEOPLE_SQL = f"""WITH {PROFILES_CTE}
SELECT person_id, name FROM profiles p
WHERE NOT EXISTS (SELECT 1 FROM (SELECT person_a AS id FROM friendships UNION ALL SELECT person_b FROM friendships) e
                  WHERE e.id = p.person_id)"""


def friend_counts_undirected(people: DataFrame, friendships: DataFrame) -> DataFrame:
    """Per member, the distinct other ids linked to them in either orientation."""
    counts = count_by(G.adjacency(friendships), "src", "n_friends")
    return left_join_counts(profiles(people, "name"), counts, "src", ["n_friends"])


FRIEND_COUNTS_UNDIRECTED_SQL = f"""WITH {PROFILES_CTE}, {ADJACENCY_CTE}
SELECT p.person_id, p.name, count(a.dst)::BIGINT AS n_friends
FROM profiles p LEFT JOIN adj a ON a.src = p.person_id GROUP BY p.person_id, p.name"""


def friends_never_visited(people: DataFrame, friendships: DataFrame, accesses: DataFrame) -> DataFrame:
    """Members with declared friends (side B of their side-A rows) whose pages they never visited.

    Declared pairs and visit pairs are both made distinct first; the test is
    a semi join on the (member, friend) pair, which has no hot key.
    """
    declared = (friendships.where(F.col("person_a") != F.col("person_b"))
                .select("person_a", "person_b").distinct())
    visit_pairs = (accesses.where(F.col("by_who").isNotNull())
                   .select(F.col("by_who").alias("person_a"), F.col("what_page").alias("person_b"))
                   .distinct())
    visited_a_friend = declared.join(visit_pairs, ["person_a", "person_b"], "left_semi") \
        .select("person_a").distinct()
    n_declared = declared.groupBy(F.col("person_a").alias("person_id")) \
        .agg(F.count(F.lit(1)).alias("n_declared"))
    named = profiles(people, "name")
    return anti_join(named.join(n_declared, "person_id"), visited_a_friend, "person_a")


FRIENDS_NEVER_VISITED_SQL = f"""WITH {PROFILES_CTE},
d AS (SELECT DISTINCT person_a, person_b FROM friendships WHERE person_a <> person_b)
SELECT p.person_id, p.name, count(*)::BIGINT AS n_declared
FROM profiles p JOIN d ON d.person_a = p.person_id
WHERE NOT EXISTS (SELECT 1 FROM accesses a JOIN d d2 ON a.by_who = d2.person_a AND a.what_page = d2.person_b
                  WHERE d2.person_a = p.person_id)
GROUP BY p.person_id, p.name"""


def simple_friendships(friendships: DataFrame) -> DataFrame:
    """No self-loops and one row per unordered pair: the row smallest by
    (friendship_date, rel_id, person_a, description), nulls last, returned unchanged.
    """
    def nulls_last(c):
        return [F.col(c).isNull(), F.col(c)]

    key = F.struct(*nulls_last("friendship_date"), *nulls_last("rel_id"),
                   *nulls_last("person_a"), *nulls_last("description"), F.col("person_b"))
    best = (friendships.where(F.col("person_a") != F.col("person_b"))
            .groupBy(F.least("person_a", "person_b").alias("_u"),
                     F.greatest("person_a", "person_b").alias("_v"))
            .agg(F.min(key).alias("_k")))
    return best.select(F.col("_k.rel_id"), F.col("_k.person_a"), F.col("_k.person_b"),
                       F.col("_k.friendship_date"), F.col("_k.description"))


SIMPLE_FRIENDSHIPS_SQL = """
SELECT DISTINCT ON (least(person_a, person_b), greatest(person_a, person_b))
       rel_id, person_a, person_b, friendship_date, description
FROM friendships WHERE person_a <> person_b
ORDER BY least(person_a, person_b), greatest(person_a, person_b),
         friendship_date NULLS LAST, rel_id NULLS LAST, person_a NULLS LAST, description NULLS LAST"""


def visits_between_friends(friendships: DataFrame, accesses: DataFrame) -> DataFrame:
    """Per visitor: visits to friends' pages and visits to other pages.

    The log is reduced to (visitor, page, n) before it meets the friend
    pairs, and the join key is the pair itself, so popular pages cannot skew it.
    """
    parts = parts_for(accesses)
    pairs = (dealt(accesses.where(F.col("by_who").isNotNull()).select("by_who", "what_page"), parts, "by_who", "what_page")
             .groupBy("by_who", "what_page").agg(F.count(F.lit(1)).alias("n")))
    friends = G.adjacency(friendships).select(F.col("src").alias("by_who"),
                                              F.col("dst").alias("what_page"),
                                              F.lit(True).alias("_f"))
    flagged = pairs.join(dealt(friends, parts, "by_who", "what_page"), ["by_who", "what_page"], "left")
    return flagged.groupBy("by_who").agg(
        F.coalesce(F.sum(F.when(F.col("_f"), F.col("n"))), F.lit(0)).cast("bigint").alias("to_friends"),
        F.coalesce(F.sum(F.when(F.col("_f").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("to_others"))


VISITS_BETWEEN_FRIENDS_SQL = f"""WITH {ADJACENCY_CTE}
SELECT a.by_who, count(adj.src)::BIGINT AS to_friends, (count(*) - count(adj.src))::BIGINT AS to_others
FROM accesses a LEFT JOIN adj ON adj.src = a.by_who AND adj.dst = a.what_page
WHERE a.by_who IS NOT NULL GROUP BY a.by_who"""


def friend_triangles(friendships: DataFrame) -> DataFrame:
    """Per id with at least one friend, the triangles it belongs to (0 when none)."""
    pairs = G.checkpointed(G.undirected_pairs(friendships))
    tri = G.triangles(pairs)
    per_node = tri.select(F.explode(F.array("x", "y", "z")).alias("person_id")) \
        .groupBy("person_id").agg(F.count(F.lit(1)).alias("triangles"))
    ids = pairs.select(F.col("u").alias("person_id")).unionByName(
        pairs.select(F.col("v").alias("person_id"))).distinct()
    return ids.join(per_node, "person_id", "left").select("person_id", with_zero("triangles"))


FRIEND_TRIANGLES_SQL = f"""WITH {ADJACENCY_CTE}
SELECT n.person_id, coalesce(t.c, 0)::BIGINT AS triangles
FROM (SELECT DISTINCT src AS person_id FROM adj) n
LEFT JOIN (SELECT a.src AS person_id, count(*) // 2 AS c
           FROM adj a JOIN adj b ON b.src = a.dst JOIN adj c ON c.src = a.src AND c.dst = b.dst
           GROUP BY 1) t USING (person_id)"""


def mutual_friend_counts(friendships: DataFrame) -> DataFrame:
    """For every friend pair (smaller id first), the friends they have in common.

    Common friends of a linked pair are exactly the triangles on that edge,
    so the counts come from the degree-ordered triangle listing.
    """
    pairs = G.checkpointed(G.undirected_pairs(friendships))
    tri = G.triangles(pairs)
    edges = tri.select(F.explode(F.array(
        F.struct(F.least("x", "y").alias("u"), F.greatest("x", "y").alias("v")),
        F.struct(F.least("x", "z").alias("u"), F.greatest("x", "z").alias("v")),
        F.struct(F.least("y", "z").alias("u"), F.greatest("y", "z").alias("v")))).alias("e")) \
        .select("e.u", "e.v").groupBy("u", "v").agg(F.count(F.lit(1)).alias("mutual_friends"))
    return (pairs.join(edges, ["u", "v"], "left")
            .select(F.col("u").alias("person_a"), F.col("v").alias("person_b"),
                    with_zero("mutual_friends")))


MUTUAL_FRIEND_COUNTS_SQL = f"""WITH {ADJACENCY_CTE}
SELECT a.src AS person_a, a.dst AS person_b,
       (SELECT count(*) FROM adj x JOIN adj y ON x.dst = y.dst WHERE x.src = a.src AND y.src = a.dst)::BIGINT
         AS mutual_friends
FROM adj a WHERE a.src < a.dst"""


def friend_of_friend_suggestions(friendships: DataFrame, k: int = 10) -> DataFrame:
    """Per id, up to ``k`` non-friends ranked by mutual friends, then smaller id.

    Mutual-friend counts need every two-step path p - m - q. There are far more of these than
    friendships, so each task gets the friend lists it needs and counts the paths of its own members
    (``operators.overlap.meeting_counts``); only lists are exchanged, never paths or their counts.
    """
    adj = G.checkpointed(G.adjacency(friendships))
    mutual = meeting_counts(adj.select(F.col("src").alias("a"), F.col("dst").alias("m")),
                            adj.select(F.col("src").alias("m"), F.col("dst").alias("b")),
                            adj.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    w = Window.partitionBy("group", "a").orderBy(F.desc("n"), "b")
    return (mutual.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(F.col("a").alias("person_id"), F.col("rank").cast("int"), F.col("b").alias("suggested_id"),
                    F.col("n").alias("mutual_friends")))


FRIEND_OF_FRIEND_SUGGESTIONS_SQL = f"""WITH {ADJACENCY_CTE},
m AS (SELECT x.dst AS person_id, y.dst AS suggested_id, count(*)::BIGINT AS mutual_friends
      FROM adj x JOIN adj y ON x.src = y.src WHERE x.dst <> y.dst
        AND NOT EXISTS (SELECT 1 FROM adj z WHERE z.src = x.dst AND z.dst = y.dst)
      GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY mutual_friends DESC, suggested_id) AS rank FROM m)
SELECT person_id, rank::INTEGER AS rank, suggested_id, mutual_friends FROM r WHERE rank <= 10"""


def friendship_growth(friendships: DataFrame, bucket_width: int = 10_000) -> DataFrame:
    """Per ``friendship_date`` bucket: friendship rows dated in it, pairs first linked
    in it (self-loops excluded) and the running total of distinct pairs so far.

    Each unordered pair is reduced to its first date before counting; the
    running total is a window over the buckets, at most one row per bucket.
    """
    bucket = (F.floor((F.col("friendship_date") - 1) / bucket_width) * bucket_width + 1).cast("int")
    rows = friendships.where(F.col("friendship_date").isNotNull()) \
        .groupBy(bucket.alias("bucket_start")).agg(F.count(F.lit(1)).alias("new_rows"))
    first = (friendships.where((F.col("person_a") != F.col("person_b")) & F.col("friendship_date").isNotNull())
             .groupBy(F.least("person_a", "person_b"), F.greatest("person_a", "person_b"))
             .agg(F.min("friendship_date").alias("friendship_date"))
             .groupBy(bucket.alias("bucket_start")).agg(F.count(F.lit(1)).alias("new_pairs")))
    # one row per bucket: at most 1,000,000 / bucket_width rows in this window
    running = Window.orderBy("bucket_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.join(first, "bucket_start", "full")
            .select("bucket_start", with_zero("new_rows"), with_zero("new_pairs"))
            .withColumn("total_pairs", F.sum("new_pairs").over(running).cast("bigint")))


FRIENDSHIP_GROWTH_SQL = """
WITH r AS (SELECT ((friendship_date - 1) // 10000) * 10000 + 1 AS bucket_start, count(*) AS new_rows
           FROM friendships WHERE friendship_date IS NOT NULL GROUP BY 1),
p AS (SELECT ((min(friendship_date) - 1) // 10000) * 10000 + 1 AS bucket_start
      FROM friendships WHERE person_a <> person_b AND friendship_date IS NOT NULL
      GROUP BY least(person_a, person_b), greatest(person_a, person_b)),
n AS (SELECT bucket_start, count(*) AS new_pairs FROM p GROUP BY 1),
j AS (SELECT coalesce(r.bucket_start, n.bucket_start)::INTEGER AS bucket_start,
             coalesce(new_rows, 0)::BIGINT AS new_rows, coalesce(new_pairs, 0)::BIGINT AS new_pairs
      FROM r FULL JOIN n ON r.bucket_start = n.bucket_start)
SELECT *, sum(new_pairs) OVER (ORDER BY bucket_start)::BIGINT AS total_pairs FROM j"""
