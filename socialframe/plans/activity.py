"""Analyses of the page-access log, alone or joined to member profiles.

Every fact-side aggregate runs before any join, so a join sees at most one
row per key and the very popular pages cannot skew it; grouped counts have
map-side partial aggregation, which absorbs hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialframe.functions.time import age_days, is_recent
from socialframe.operators.profiles import profiles, with_zero
from socialframe.operators.relational import anti_join, count_by, distinct_keys, left_join_counts, semi_join
from socialframe.operators.spread import dealt, parts_for
from socialframe.plans.sqlparts import PROFILES_CTE

DEFAULT_AS_OF = "2025-07-01 00:00:00"


def _ranked_pages(accesses: DataFrame) -> DataFrame:
    return count_by(accesses, "what_page", "visits")


def top_pages(people: DataFrame, accesses: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most visited pages (ties by smaller page id) with their owners.

    Plan: count per page (partial + final aggregate), take the top ``k`` with
    a bounded heap per task (``TakeOrderedAndProject``), then look owners up.
    The winners are at most ``k`` rows, so broadcasting them is safe; people
    are first reduced to the winners' rows by a semi join, then deduplicated.
    Owners without a profile keep null name and nationality.
    """
    winners = (_ranked_pages(accesses)
               .orderBy(F.col("visits").desc(), F.col("what_page").asc())
               .limit(k)
               .withColumnRenamed("what_page", "person_id"))
    owners = profiles(semi_join(people, F.broadcast(winners), "person_id"), "name", "nationality")
    return (winners.join(F.broadcast(owners.select("person_id", "name", "nationality")),
                         "person_id", "left")
            .select("person_id", "name", "nationality", "visits"))


TOP_PAGES_SQL = f"""WITH {PROFILES_CTE}
SELECT t.what_page AS person_id, p.name, p.nationality, t.visits
FROM (SELECT what_page, count(*)::BIGINT AS visits FROM accesses
      GROUP BY what_page ORDER BY visits DESC, what_page LIMIT 10) t
LEFT JOIN profiles p ON p.person_id = t.what_page"""


def top_pages_per_country(people: DataFrame, accesses: DataFrame, k: int = 10) -> DataFrame:
    """Within each owner country, the ``k`` most visited pages.

    ``row_number() <= k`` lets Catalyst insert a partial ``WindowGroupLimit``
    before the shuffle, so each country's task receives at most ``k`` rows
    per input partition however large the country is.
    """
    codes = profiles(people, "country_code").where(F.col("country_code").isNotNull()) \
        .select(F.col("person_id").alias("what_page"), "country_code")
    visits = _ranked_pages(accesses).join(codes, "what_page")
    w = Window.partitionBy("country_code").orderBy(F.col("visits").desc(), F.col("what_page").asc())
    return (visits.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("country_code", F.col("rank").cast("int"), F.col("what_page").alias("person_id"), "visits"))


TOP_PAGES_PER_COUNTRY_SQL = f"""WITH {PROFILES_CTE},
v AS (SELECT what_page, count(*)::BIGINT AS visits FROM accesses GROUP BY what_page),
r AS (SELECT p.country_code, v.what_page, v.visits,
             row_number() OVER (PARTITION BY p.country_code ORDER BY v.visits DESC, v.what_page) AS rank
      FROM v JOIN profiles p ON p.person_id = v.what_page WHERE p.country_code IS NOT NULL)
SELECT country_code, rank::INTEGER AS rank, what_page AS person_id, visits FROM r WHERE rank <= 10"""


def country_visit_matrix(people: DataFrame, accesses: DataFrame) -> DataFrame:
    """Visits from each visitor country to each page-owner country.

    The log is first reduced to (visitor, page, n); visitor countries are
    attached and summed per (visitor country, page), which leaves at most one
    row per country for each page, and only then are page countries attached.
    No join ever sees one row per raw access, so a hot page cannot skew it.
    """
    parts = parts_for(accesses)
    codes = profiles(people, "country_code").where(F.col("country_code").isNotNull()) \
        .select("person_id", "country_code")
    pairs = (dealt(accesses.where(F.col("by_who").isNotNull()).select("by_who", "what_page"), parts, "by_who", "what_page")
             .groupBy("by_who", "what_page").agg(F.count(F.lit(1)).alias("n")))
    by_visitor = (dealt(pairs, parts, "by_who").join(codes.select(F.col("person_id").alias("by_who"),
                                          F.col("country_code").alias("visitor_country")), "by_who")
                  .groupBy("visitor_country", "what_page").agg(F.sum("n").alias("n")))
    return (by_visitor.join(codes.select(F.col("person_id").alias("what_page"),
                                         F.col("country_code").alias("page_country")), "what_page")
            .groupBy("visitor_country", "page_country")
            .agg(F.sum("n").cast("bigint").alias("visits")))


COUNTRY_VISIT_MATRIX_SQL = f"""WITH {PROFILES_CTE}
SELECT v.country_code AS visitor_country, p.country_code AS page_country, count(*)::BIGINT AS visits
FROM accesses a JOIN profiles v ON v.person_id = a.by_who JOIN profiles p ON p.person_id = a.what_page
WHERE v.country_code IS NOT NULL AND p.country_code IS NOT NULL
GROUP BY ALL"""


def visit_summary(people: DataFrame, accesses: DataFrame, distinct_on: str = "what_page") -> DataFrame:
    """Per member: distinct pages visited (or distinct access ids) and total visits.

    Members without visits get zeros; visitors without a profile are dropped
    by the join to profiles.
    """
    counts = (accesses.where(F.col("by_who").isNotNull())
              .groupBy("by_who")
              .agg(F.count_distinct(distinct_on).alias("n_distinct"),
                   F.count(F.lit(1)).alias("total_visits")))
    return left_join_counts(profiles(people, "name"), counts, "by_who",
                            ["n_distinct", "total_visits"])


VISIT_SUMMARY_SQL = f"""WITH {PROFILES_CTE}
SELECT p.person_id, p.name, count(DISTINCT a.what_page)::BIGINT AS n_distinct,
       count(a.by_who)::BIGINT AS total_visits
FROM profiles p LEFT JOIN accesses a ON a.by_who = p.person_id GROUP BY p.person_id, p.name"""

VISIT_SUMMARY_BY_ACCESS_ID_SQL = f"""WITH {PROFILES_CTE}
SELECT p.person_id, p.name, count(DISTINCT a.access_id)::BIGINT AS n_distinct,
       count(a.by_who)::BIGINT AS total_visits
FROM profiles p LEFT JOIN accesses a ON a.by_who = p.person_id GROUP BY p.person_id, p.name"""


def visited_pages(people: DataFrame, accesses: DataFrame) -> DataFrame:
    """For every member or visitor id: sorted distinct pages visited and total visits.

    The log is reduced to distinct (visitor, page) pairs with their counts
    first, so each visitor's list is built from distinct pages only.
    """
    pairs = (accesses.where(F.col("by_who").isNotNull())
             .groupBy("by_who", "what_page").agg(F.count(F.lit(1)).alias("n")))
    lists = (pairs.groupBy(F.col("by_who").alias("person_id"))
             .agg(F.sort_array(F.collect_list("what_page")).alias("pages"),
                  F.sum("n").cast("bigint").alias("total_visits")))
    ids = people.select("person_id").distinct()
    return (ids.join(lists, "person_id", "full")
            .select("person_id",
                    F.coalesce(F.col("pages"), F.array().cast("array<bigint>")).alias("pages"),
                    with_zero("total_visits")))


VISITED_PAGES_SQL = """
SELECT coalesce(p.person_id, v.by_who) AS person_id,
       coalesce(v.pages, []::BIGINT[]) AS pages, coalesce(v.n, 0)::BIGINT AS total_visits
FROM (SELECT DISTINCT person_id FROM people) p FULL JOIN (
  SELECT by_who, list_sort(list(DISTINCT what_page)) AS pages, count(*) AS n
  FROM accesses WHERE by_who IS NOT NULL GROUP BY by_who) v ON v.by_who = p.person_id"""


def connected_non_visitors(people: DataFrame, friendships: DataFrame, accesses: DataFrame) -> DataFrame:
    """Members on side A of some friendship who never made any page access.

    Both key sets are made distinct before the semi and anti joins, so the
    shuffles carry one row per id instead of one per edge or access.
    """
    has_edge = distinct_keys(friendships, "person_a")
    visitors = distinct_keys(accesses, "by_who")
    named = profiles(people, "name")
    return anti_join(semi_join(named, has_edge, "person_a"), visitors, "by_who")


CONNECTED_NON_VISITORS_SQL = f"""WITH {PROFILES_CTE}
SELECT person_id, name FROM profiles p
WHERE EXISTS (SELECT 1 FROM friendships f WHERE f.person_a = p.person_id)
  AND NOT EXISTS (SELECT 1 FROM accesses a WHERE a.by_who = p.person_id)"""


def recent_accesses(accesses: DataFrame, as_of=None, days: int = 90) -> DataFrame:
    """Access rows at most ``days`` whole days old at ``as_of`` (now when ``None``);
    future rows pass, null times do not."""
    return accesses.where(is_recent("access_time", as_of, days))


RECENT_ACCESSES_SQL = f"""
SELECT * FROM accesses WHERE access_time > TIMESTAMP '{DEFAULT_AS_OF}' - INTERVAL 91 DAY"""


def inactive_people(people: DataFrame, accesses: DataFrame, as_of=None, days: int = 90) -> DataFrame:
    """Members with no access at most ``days`` whole days old at ``as_of`` (now when ``None``).

    The recency bound is a constant pushed into the Parquet scan; only the
    distinct recent visitors are shuffled for the anti join.
    """
    recent = distinct_keys(recent_accesses(accesses, as_of, days), "by_who")
    return anti_join(profiles(people, "name"), recent, "by_who")


INACTIVE_PEOPLE_SQL = f"""WITH {PROFILES_CTE}
SELECT person_id, name FROM profiles p
WHERE NOT EXISTS (SELECT 1 FROM accesses a WHERE a.by_who = p.person_id
                  AND a.access_time > TIMESTAMP '{DEFAULT_AS_OF}' - INTERVAL 91 DAY)"""


def access_ages(accesses: DataFrame, as_of) -> DataFrame:
    """Every timed access with its age in whole 24-hour periods at ``as_of``."""
    return (accesses.where(F.col("access_time").isNotNull())
            .select("access_id", "by_who", "what_page", "access_time",
                    age_days("access_time", as_of).alias("age_days")))


ACCESS_AGES_SQL = f"""
SELECT access_id, by_who, what_page, access_time,
       (epoch_us(TIMESTAMP '{DEFAULT_AS_OF}') - epoch_us(access_time)) // 86400000000 AS age_days
FROM accesses WHERE access_time IS NOT NULL"""


def daily_access_counts(accesses: DataFrame) -> DataFrame:
    """Per calendar day of access time: visits, distinct visitors, distinct pages.

    Visitors and pages are counted apart. Two distinct counts in one aggregation make three rows of every
    visit, and a task keeps nearly all of them in memory.
    """
    days = accesses.where(F.col("access_time").isNotNull()).withColumn("day", F.to_date("access_time"))
    by_visitor = (days.groupBy("day", "by_who").agg(F.count(F.lit(1)).alias("n"))
                  .groupBy("day").agg(F.sum("n").alias("visits"), F.count("by_who").alias("visitors")))
    return by_visitor.join(days.select("day", "what_page").distinct().groupBy("day").agg(F.count("what_page").alias("pages")), "day")


DAILY_ACCESS_COUNTS_SQL = """
SELECT access_time::DATE AS day, count(*)::BIGINT AS visits, count(DISTINCT by_who)::BIGINT AS visitors,
       count(DISTINCT what_page)::BIGINT AS pages
FROM accesses WHERE access_time IS NOT NULL GROUP BY 1"""


def visitor_activity_span(accesses: DataFrame) -> DataFrame:
    """Per visitor: first and last visit, number of visits and active calendar days."""
    return (accesses.where(F.col("by_who").isNotNull())
            .groupBy("by_who")
            .agg(F.min("access_time").alias("first_visit"),
                 F.max("access_time").alias("last_visit"),
                 F.count(F.lit(1)).alias("n_visits"),
                 F.count_distinct(F.to_date("access_time")).alias("active_days")))


VISITOR_ACTIVITY_SPAN_SQL = """
SELECT by_who, min(access_time) AS first_visit, max(access_time) AS last_visit,
       count(*)::BIGINT AS n_visits, count(DISTINCT access_time::DATE)::BIGINT AS active_days
FROM accesses WHERE by_who IS NOT NULL GROUP BY by_who"""


def access_type_counts(accesses: DataFrame) -> DataFrame:
    """Visits and distinct visitors per kind of access, ignoring case and surrounding spaces."""
    kind = F.lower(F.trim(F.col("access_type"))).alias("access_type")
    return (accesses.groupBy(kind)
            .agg(F.count(F.lit(1)).alias("visits"), F.count_distinct("by_who").alias("visitors")))


ACCESS_TYPE_COUNTS_SQL = """
SELECT lower(trim(access_type, ' ')) AS access_type, count(*)::BIGINT AS visits,
       count(DISTINCT by_who)::BIGINT AS visitors
FROM accesses GROUP BY 1"""


def page_owners(people: DataFrame, accesses: DataFrame) -> DataFrame:
    """Owner details of every visited page; nulls where the page has no profile."""
    pages = accesses.select(F.col("what_page").alias("person_id")).distinct()
    owners = profiles(semi_join(people, pages, "person_id"))
    return pages.join(owners, "person_id", "left") \
        .select("person_id", "name", "nationality", "country_code")


PAGE_OWNERS_SQL = f"""WITH {PROFILES_CTE}
SELECT a.what_page AS person_id, p.name, p.nationality, p.country_code
FROM (SELECT DISTINCT what_page FROM accesses) a LEFT JOIN profiles p ON p.person_id = a.what_page"""


def page_visitor_summary(accesses: DataFrame) -> DataFrame:
    """Per visited page: distinct visitors, total visits, first and last visit."""
    return (accesses.groupBy("what_page")
            .agg(F.count_distinct("by_who").alias("n_visitors"),
                 F.count(F.lit(1)).alias("total_visits"),
                 F.min("access_time").alias("first_visit"),
                 F.max("access_time").alias("last_visit")))


PAGE_VISITOR_SUMMARY_SQL = """
SELECT what_page, count(DISTINCT by_who)::BIGINT AS n_visitors, count(*)::BIGINT AS total_visits,
       min(access_time) AS first_visit, max(access_time) AS last_visit
FROM accesses GROUP BY what_page"""


def self_visits(accesses: DataFrame) -> DataFrame:
    """Visitors who visited their own page, with how often."""
    return (accesses.where(F.col("by_who") == F.col("what_page"))
            .groupBy(F.col("by_who").alias("person_id"))
            .agg(F.count(F.lit(1)).alias("n_self_visits")))


SELF_VISITS_SQL = """
SELECT by_who AS person_id, count(*)::BIGINT AS n_self_visits
FROM accesses WHERE by_who = what_page GROUP BY by_who"""


def person_activity_counts(people: DataFrame, friendships: DataFrame, accesses: DataFrame) -> DataFrame:
    """Per member: profile rows, edges as side A, visits made and visits received.

    One pass: the four key columns are tagged and unioned, and a single
    aggregation counts every tag per id (each table is scanned once; the log
    yields both of its keys from one scan).
    """
    keys = (people.select(F.col("person_id").alias("id"), F.lit(0).alias("tag"))
            .unionByName(friendships.select(F.col("person_a").alias("id"), F.lit(1).alias("tag")))
            .unionByName(accesses.select(F.explode(F.array(
                F.struct(F.col("by_who").alias("id"), F.lit(2).alias("tag")),
                F.struct(F.col("what_page").alias("id"), F.lit(3).alias("tag")))).alias("k"))
                .select("k.id", "k.tag")))
    counts = keys.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("person_id")).agg(
        F.count_if(F.col("tag") == 0).alias("profile_rows"),
        F.count_if(F.col("tag") == 1).alias("edges_as_a"),
        F.count_if(F.col("tag") == 2).alias("visits_made"),
        F.count_if(F.col("tag") == 3).alias("visits_received"))
    return counts.where(F.col("profile_rows") > 0)


PERSON_ACTIVITY_COUNTS_SQL = """
SELECT p.person_id, p.n AS profile_rows, coalesce(f.n, 0)::BIGINT AS edges_as_a,
       coalesce(m.n, 0)::BIGINT AS visits_made, coalesce(r.n, 0)::BIGINT AS visits_received
FROM (SELECT person_id, count(*)::BIGINT AS n FROM people GROUP BY 1) p
LEFT JOIN (SELECT person_a, count(*) AS n FROM friendships GROUP BY 1) f ON f.person_a = p.person_id
LEFT JOIN (SELECT by_who, count(*) AS n FROM accesses GROUP BY 1) m ON m.by_who = p.person_id
LEFT JOIN (SELECT what_page, count(*) AS n FROM accesses GROUP BY 1) r ON r.what_page = p.person_id"""


def sampled_accesses(accesses: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A seeded Bernoulli sample: each row kept independently with probability ``fraction``.

    The coin of each row is a hash of the seed and the row's position in its
    file (``_metadata``), so exact repeated rows get independent coins and the
    sample does not change with the number of tasks or the split size. For
    input that is not a direct file scan, Spark's seeded ``sample`` is used,
    which is reproducible for the same input partitioning.
    """
    from pyspark.errors import AnalysisException

    cols = ["access_id", "by_who", "what_page", "access_type", "access_time"]
    try:
        h = F.xxhash64(F.lit(int(seed)), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
        hashed = accesses.select("*", h.alias("_u"))
    except AnalysisException:
        return accesses.sample(withReplacement=False, fraction=float(fraction), seed=int(seed)).select(*cols)
    u = (F.col("_u").bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53))
    return hashed.where(u < F.lit(float(fraction))).select(*cols)


def page_rank_visits(accesses: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of every visitor and page over the visit graph weighted by visit counts."""
    from socialframe.operators.ranking import pagerank

    edges = accesses.where(F.col("by_who").isNotNull()).select(F.col("by_who").alias("u"), F.col("what_page").alias("v"), F.lit(1.0).alias("w"))
    return pagerank(edges, damping).select(F.col("node").alias("person_id"), "rank")


def approx_distinct_visitors_per_page(accesses: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-null visitors per page, from HyperLogLog sketches.

    Uses the DataSketches HLL aggregate (``hll_sketch_agg``): a page's sketch
    starts as a short list of hashed visitors, exact in practice for small
    pages, and only grows into a fixed ``2^lg_k``-register sketch (relative
    standard error about 1.04 / sqrt(2^lg_k), 0.8% at 14) for pages with very
    many visitors. Sketches are built per task and merged, so no page's
    visitor set is ever materialized.
    """
    return accesses.groupBy("what_page").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("by_who", lg_k)).cast("double").alias("visitors_est"))


def approx_distinct_visitors_total(accesses: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated distinct non-null visitors in the whole log (relative standard error 0.4% at 16)."""
    return accesses.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("by_who", lg_k)).cast("double").alias("visitors_est"))


def approx_visits_quantiles(accesses: DataFrame, quantiles=(0.5, 0.9, 0.99),
                            accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of visits per visitor (rank error about 1/accuracy), one row per quantile."""
    per_visitor = accesses.where(F.col("by_who").isNotNull()).groupBy("by_who") \
        .agg(F.count(F.lit(1)).alias("visits"))
    values = per_visitor.agg(F.percentile_approx("visits", list(quantiles), accuracy).alias("v"))
    return values.select(F.posexplode("v").alias("i", "visits")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in quantiles]), F.col("i") + 1).alias("quantile"),
        F.col("visits").cast("bigint"))


def approx_heavy_pages(accesses: DataFrame, phi: float = 0.01, eps: float = 0.001) -> DataFrame:
    """Pages with at least ``phi`` of all visits, with approximate counts, in one scan.

    A mergeable sketch keeps a bounded number of pages per task; counts are
    off by at most ``eps`` of all visits, and no page under ``phi - eps`` is returned.
    """
    tracked = int(8 / eps)  # the sketch's error is 3.5 of all rows over the pages tracked, with room to spare
    top = accesses.agg(F.count(F.lit(1)).alias("n"),
                       F.expr(f"approx_top_k(what_page, {int(1 / (phi - eps)) + 1}, {tracked})").alias("top"))
    return (top.select("n", F.explode("top").alias("t")).where(F.col("t.count") >= F.lit(phi - eps / 2) * F.col("n"))
            .select(F.col("t.item").alias("what_page"), F.col("t.count").alias("visits_est")))


def visit_sessions(accesses: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each visitor's visits split where more than ``gap_minutes`` pass without a visit.

    Skew-safe two-level sessionization: rows are first sessionized inside
    (visitor, clock hour) partitions, so one very active visitor is spread
    over many tasks; the per-hour sessions, far fewer than rows, are then
    stitched per visitor (a session continues into the next piece when that
    piece starts no more than the gap after the previous one ends); finally
    rows are mapped to their stitched session and counted. Equal times,
    repeats included, always share a session.
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    rows = (accesses.where(F.col("by_who").isNotNull() & F.col("access_time").isNotNull())
            .select("by_who", "what_page", "access_time",
                    F.date_trunc("hour", "access_time").alias("_bucket"))
            # True for all of them, but the join below asks for it, and so both its sides stay the same scan.
            .where(F.col("_bucket").isNotNull()))
    parts = parts_for(accesses)
    rows = dealt(rows, parts, "by_who", "_bucket")
    w = Window.partitionBy("by_who", "_bucket").orderBy("access_time")
    prev = F.lag("access_time").over(w)
    local = rows.withColumn("_new", F.when(prev.isNull() | (F.col("access_time") > prev + gap), 1).otherwise(0)) \
        .withColumn("_local", F.sum("_new").over(w.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    # Reduce rows to (piece, page) once; pieces and the final counts both come from it.
    piece_pages = local.groupBy("by_who", "_bucket", "_local", "what_page").agg(
        F.count(F.lit(1)).alias("_n"), F.min("access_time").alias("_first"), F.max("access_time").alias("_last"))
    pieces = dealt(piece_pages.groupBy("by_who", "_bucket", "_local").agg(
        F.min("_first").alias("_start"), F.max("_last").alias("_end")), parts, "by_who")
    ws = Window.partitionBy("by_who").orderBy("_start", "_bucket", "_local")
    prev_end = F.max("_end").over(ws.rowsBetween(Window.unboundedPreceding, -1))
    stitched = pieces.withColumn("_cut", F.when(prev_end.isNull() | (F.col("_start") > prev_end + gap), 1)
                                 .otherwise(0)) \
        .withColumn("_sid", F.sum("_cut").over(ws.rowsBetween(Window.unboundedPreceding, 0))) \
        .select("by_who", "_bucket", "_local", "_sid")
    # The pages stay where they are; only the pieces' numbers come back to them.
    numbered = piece_pages.join(dealt(stitched, parts, "by_who", "_bucket"), ["by_who", "_bucket", "_local"])
    return (dealt(numbered, parts, "by_who", "_sid")
            .groupBy("by_who", "_sid")
            .agg(F.min("_first").alias("session_start"), F.max("_last").alias("session_end"),
                 F.sum("_n").cast("bigint").alias("n_visits"), F.count_distinct("what_page").alias("n_pages"))
            .drop("_sid"))


VISIT_SESSIONS_SQL = """
WITH r AS (
  SELECT by_who, what_page, access_time,
         CASE WHEN lag(access_time) OVER (PARTITION BY by_who ORDER BY access_time) IS NULL
                OR access_time > lag(access_time) OVER (PARTITION BY by_who ORDER BY access_time)
                                 + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session
  FROM accesses WHERE by_who IS NOT NULL AND access_time IS NOT NULL),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY by_who ORDER BY access_time
                                       RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM r)
SELECT by_who, min(access_time) AS session_start, max(access_time) AS session_end,
       count(*)::BIGINT AS n_visits, count(DISTINCT what_page)::BIGINT AS n_pages
FROM s GROUP BY by_who, sid"""


def future_accesses(accesses: DataFrame, as_of) -> DataFrame:
    """Per visitor (null visitor as its own row), accesses dated after ``as_of`` and the latest such time."""
    from socialframe.functions.time import ts_literal

    return (accesses.where(F.col("access_time") > ts_literal(as_of))
            .groupBy("by_who").agg(F.count(F.lit(1)).alias("n_future"),
                                   F.max("access_time").alias("latest_time")))


FUTURE_ACCESSES_SQL = f"""
SELECT by_who, count(*)::BIGINT AS n_future, max(access_time) AS latest_time
FROM accesses WHERE access_time > TIMESTAMP '{DEFAULT_AS_OF}' GROUP BY by_who"""


def reciprocal_visits(accesses: DataFrame) -> DataFrame:
    """Member pairs (smaller id first) who each visited the other's page, with visits each way.

    Visits are reduced to (visitor, page, n) first and joined with the
    reversed pairs on the pair itself, which has no hot key.
    """
    pairs = (accesses.where(F.col("by_who").isNotNull() & (F.col("by_who") != F.col("what_page")))
             .groupBy(F.col("by_who").alias("u"), F.col("what_page").alias("v"))
             .agg(F.count(F.lit(1)).alias("n")))
    forward = pairs.where(F.col("u") < F.col("v")).select(
        F.col("u").alias("person_a"), F.col("v").alias("person_b"), F.col("n").alias("visits_ab"))
    backward = pairs.where(F.col("u") > F.col("v")).select(
        F.col("v").alias("person_a"), F.col("u").alias("person_b"), F.col("n").alias("visits_ba"))
    return forward.join(backward, ["person_a", "person_b"])


RECIPROCAL_VISITS_SQL = """
WITH p AS (SELECT by_who AS u, what_page AS v, count(*)::BIGINT AS n FROM accesses
           WHERE by_who IS NOT NULL AND by_who <> what_page GROUP BY 1, 2)
SELECT f.u AS person_a, f.v AS person_b, f.n AS visits_ab, b.n AS visits_ba
FROM p f JOIN p b ON b.u = f.v AND b.v = f.u WHERE f.u < f.v"""


def top_visitors(people: DataFrame, accesses: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` members who made the most visits (ties by smaller id), with their names.

    Visits are counted per visitor and the top ``k`` taken with a bounded
    heap per task; visitors without a profile keep a null name.
    """
    winners = (count_by(accesses.where(F.col("by_who").isNotNull()), "by_who", "visits")
               .orderBy(F.col("visits").desc(), F.col("by_who").asc()).limit(k)
               .withColumnRenamed("by_who", "person_id"))
    named = profiles(semi_join(people, F.broadcast(winners), "person_id"), "name")
    return winners.join(F.broadcast(named), "person_id", "left").select("person_id", "name", "visits")


TOP_VISITORS_SQL = f"""WITH {PROFILES_CTE}
SELECT t.by_who AS person_id, p.name, t.visits
FROM (SELECT by_who, count(*)::BIGINT AS visits FROM accesses WHERE by_who IS NOT NULL
      GROUP BY by_who ORDER BY visits DESC, by_who LIMIT 10) t
LEFT JOIN profiles p ON p.person_id = t.by_who"""


def weekly_page_trend(accesses: DataFrame) -> DataFrame:
    """Visits per page per week (weeks start on Monday, no zone) with the previous
    week's visits (0 when the page had none) and the change.

    Counts are reduced to one row per (page, week) before the per-page window,
    so even the most visited page contributes one row per week.
    """
    weekly = (accesses.where(F.col("access_time").isNotNull())
              .groupBy("what_page", F.to_date(F.date_trunc("week", "access_time")).alias("week"))
              .agg(F.count(F.lit(1)).alias("visits")))
    w = Window.partitionBy("what_page").orderBy("week")
    prev_week = F.lag("week").over(w)
    prev_visits = F.when(prev_week == F.date_sub(F.col("week"), 7), F.lag("visits").over(w)).otherwise(F.lit(0))
    return (weekly.select("what_page", "week", "visits", prev_visits.cast("bigint").alias("previous_visits"))
            .withColumn("change", F.col("visits") - F.col("previous_visits")))


WEEKLY_PAGE_TREND_SQL = """
WITH w AS (SELECT what_page, date_trunc('week', access_time)::DATE AS week, count(*)::BIGINT AS visits
           FROM accesses WHERE access_time IS NOT NULL GROUP BY 1, 2)
SELECT a.what_page, a.week, a.visits, coalesce(b.visits, 0)::BIGINT AS previous_visits,
       (a.visits - coalesce(b.visits, 0))::BIGINT AS change
FROM w a LEFT JOIN w b ON b.what_page = a.what_page AND b.week = a.week - INTERVAL 7 DAY"""
