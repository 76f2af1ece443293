"""Analyses of the member table alone."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialframe.operators.graph import checkpointed, two_step_paths
from socialframe.operators.profiles import PROFILE_FIELDS, profiles
from socialframe.plans.sqlparts import PROFILES_CTE


def people_by_nationality(people: DataFrame, nationality: str) -> DataFrame:
    """``name, hobby`` of every people row whose nationality equals the value exactly.

    Case, spaces and Unicode form all matter; rows are not merged, so the
    result is a multiset. The equality is pushed into the Parquet scan.
    """
    return people.where(F.col("nationality") == F.lit(nationality)).select("name", "hobby")


PEOPLE_BY_NATIONALITY_SQL = """
SELECT name, hobby FROM people
WHERE nationality = (SELECT nationality FROM countries WHERE country_code = 1)
"""


def dedupe_people(people: DataFrame) -> DataFrame:
    """One row per ``person_id``: its profile (see ``operators.profiles``)."""
    return profiles(people)


DEDUPE_PEOPLE_SQL = f"WITH {PROFILES_CTE} SELECT * FROM profiles"


def people_per_country(people: DataFrame) -> DataFrame:
    """Members per country code of their profile; a null code is its own group."""
    return (profiles(people, "country_code").groupBy("country_code")
            .agg(F.count(F.lit(1)).alias("n_people")))


PEOPLE_PER_COUNTRY_SQL = f"""WITH {PROFILES_CTE}
SELECT country_code, count(*)::BIGINT AS n_people FROM profiles GROUP BY country_code"""


def people_per_nationality(people: DataFrame) -> DataFrame:
    """Members per nationality of their profile, spelled exactly as written."""
    return (profiles(people, "nationality").groupBy("nationality")
            .agg(F.count(F.lit(1)).alias("n_people")))


PEOPLE_PER_NATIONALITY_SQL = f"""WITH {PROFILES_CTE}
SELECT nationality, count(*)::BIGINT AS n_people FROM profiles GROUP BY nationality"""


def people_id_conflicts(people: DataFrame) -> DataFrame:
    """Ids that occur in more than one *differing* people row.

    ``n_versions`` counts distinct whole rows (nulls equal to nulls). Rows are
    first reduced to (id, version, copies), so the per-id step sees at most
    the handful of versions of each id, never its raw copies.
    """
    versions = people.groupBy("person_id", *PROFILE_FIELDS).agg(F.count(F.lit(1)).alias("copies"))
    return (versions.groupBy("person_id")
            .agg(F.sum("copies").cast("bigint").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_versions"))
            .where(F.col("n_versions") > 1))


PEOPLE_ID_CONFLICTS_SQL = """
SELECT person_id, sum(copies)::BIGINT AS n_rows, count(*)::BIGINT AS n_versions
FROM (SELECT person_id, name, nationality, country_code, hobby, count(*) AS copies
      FROM people GROUP BY ALL) v
GROUP BY person_id HAVING count(*) > 1
"""


def hobby_category_counts(people: DataFrame, hobbies: DataFrame) -> DataFrame:
    """Members per hobby category; hobbies are matched to the vocabulary ignoring
    case and surrounding spaces, and unmatched or missing hobbies count under a
    null category. The vocabulary is a fixed 240-row table, so it is broadcast."""
    vocab = hobbies.select(F.lower(F.trim("hobby")).alias("_h"), "category").dropDuplicates(["_h"])
    return (profiles(people).select(F.lower(F.trim("hobby")).alias("_h"))
            .join(F.broadcast(vocab), "_h", "left")
            .groupBy("category").agg(F.count(F.lit(1)).alias("n_people")))


HOBBY_CATEGORY_COUNTS_SQL = f"""WITH {PROFILES_CTE},
v AS (SELECT DISTINCT ON (lower(trim(hobby, ' '))) lower(trim(hobby, ' ')) AS h, category FROM hobbies)
SELECT v.category, count(*)::BIGINT AS n_people
FROM profiles p LEFT JOIN v ON v.h = lower(trim(p.hobby, ' ')) GROUP BY v.category"""


#: Longer names are found by their pieces, as they have too many variants.
LONG_NAME = 40


def compared_name(name: str) -> str:
    """The name as it is compared: composed, in lower case, with single spaces."""
    return " ".join(unicodedata.normalize("NFC", name).lower().split())


def name_keys(name: str, most: int) -> set[str]:
    """Keys of which two names share one if at most ``most`` edits tell them apart.

    A short name gives all variants that lack up to ``most`` characters. A long one is cut into one piece more
    than edits, so a piece is whole in the other name, at most ``most`` places away.
    """
    keys = set()
    if len(name) <= LONG_NAME:
        for gone in range(min(most, len(name)) + 1):
            keys.update("".join(kept) for kept in combinations(name, len(name) - gone))
    if len(name) >= LONG_NAME - most:
        for length in range(len(name) - most, len(name) + most + 1):  # of the name that is cut
            cuts = [length * i // (most + 1) for i in range(most + 2)]
            for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                keys.update(f"{length} {i} {name[at:at + b - a]}" for at in range(max(0, a - most), min(len(name) - b + a, a + most) + 1))
    return keys


def possible_duplicate_members(people: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs of member ids in one country whose names differ by at most ``max_distance`` characters.

    Case, Unicode form and extra spaces don't count. Each distinct name is compared only
    with names that share one of its ``name_keys``, never with its whole country, and only then are the
    members of a name looked up; those who share one are paired in blocks.
    """
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            names = pa.array([compared_name(n) for n in b["name"].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([b["person_id"], b["country_code"], names], ["person_id", "country_code", "name"])

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(0, len(b), 200):
                part = b.slice(i, 200)
                keys = [sorted(name_keys(n, max_distance)) for n in part["name"].to_pylist()]
                row = pa.array([r for r, k in enumerate(keys) for _ in k], pa.int64())
                yield pa.RecordBatch.from_arrays([part["id"].take(row), part["country_code"].take(row),
                                                  pa.array([x for k in keys for x in k], pa.string())], ["id", "country_code", "key"])

    named = checkpointed(profiles(people, "name", "country_code").where("name is not null and country_code is not null")
                         .mapInArrow(compared, "person_id bigint, country_code int, name string"))
    # Each name of a country is known by its smallest member id, so its many keys go without the text.
    names = checkpointed(named.groupBy("country_code", "name").agg(F.min("person_id").alias("id")))
    keys = (names.mapInArrow(keyed, "id bigint, country_code int, key string")
            .select("id", F.xxhash64("country_code", "key").alias("key")))
    # Spark takes the keys for as small as the names and would broadcast them, but a name has hundreds.
    met = (keys.hint("merge").join(keys.select("key", F.col("id").alias("other_id")).hint("merge"), "key")
           .where("id < other_id").select("id", "other_id").distinct())
    pairs = (met.join(names, "id").join(names.select(F.col("id").alias("other_id"), F.col("country_code").alias("other_code"),
                                                     F.col("name").alias("other")), "other_id")
             .where("country_code = other_code").withColumn("name_distance", F.levenshtein("name", "other", max_distance))
             .where("name_distance >= 0").select("country_code", "name", "other", "name_distance"))
    near = (pairs.join(named, ["country_code", "name"]).withColumnRenamed("person_id", "x")
            .join(named.withColumnRenamed("name", "other"), ["country_code", "other"]).withColumnRenamed("person_id", "y")
            .select(F.least("x", "y").alias("person_a"), F.greatest("x", "y").alias("person_b"), "name_distance"))
    same = two_step_paths(named.select(F.struct("country_code", "name").alias("src"), F.col("person_id").alias("dst")), ordered=True)
    return near.union(same.select("a", "b", F.lit(0)))

