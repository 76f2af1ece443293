"""Data-quality checks: dangling references and repeated keys."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialframe import schemas

log = logging.getLogger(__name__)

REFERENCE_COLUMNS = (
    ("friendships.person_a", "friendships", "person_a"),
    ("friendships.person_b", "friendships", "person_b"),
    ("accesses.by_who", "accesses", "by_who"),
    ("accesses.what_page", "accesses", "what_page"),
)


class OrphanReferencesError(ValueError):
    """Raised when references to unknown members exist and the caller asked to fail."""


def orphan_references(people: DataFrame, friendships: DataFrame, accesses: DataFrame,
                      on_orphans: str = "ignore") -> DataFrame:
    """Ids used by a reference column that no people row has, with how often each is used.

    Each table is scanned once: its reference columns are unpivoted into
    (source, id) rows and counted in one aggregation (partial counts per
    task), so the anti join against the member ids shuffles one row per
    distinct (source, id). With ``on_orphans`` set to ``"warn"`` or ``"fail"``
    the result is counted and a warning is logged or
    ``OrphanReferencesError`` raised when it is not empty.
    """
    tables = {"friendships": friendships, "accesses": accesses}
    refs = None
    for table in ("friendships", "accesses"):
        pairs = [F.struct(F.lit(source).alias("source"), F.col(column).alias("person_id"))
                 for source, t, column in REFERENCE_COLUMNS if t == table]
        part = tables[table].select(F.explode(F.array(*pairs)).alias("r")).select("r.source", "r.person_id")
        refs = part if refs is None else refs.unionByName(part)
    counts = (refs.where(F.col("person_id").isNotNull())
              .groupBy("source", "person_id").agg(F.count(F.lit(1)).alias("n_rows")))
    out = counts.join(people.select("person_id").distinct(), "person_id", "left_anti") \
        .select("source", "person_id", "n_rows")
    if on_orphans in ("warn", "fail"):
        n = out.count()
        if n:
            message = f"{n} (source, id) references name no member"
            if on_orphans == "fail":
                raise OrphanReferencesError(message)
            log.warning(message)
    return out


ORPHAN_REFERENCES_SQL = " UNION ALL ".join(
    f"""SELECT '{source}' AS source, {column} AS person_id, count(*)::BIGINT AS n_rows
FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT person_id FROM people)
GROUP BY {column}""" for source, table, column in REFERENCE_COLUMNS)


def repeated_access_ids(accesses: DataFrame) -> DataFrame:
    """Access ids on more than one row: row count and number of distinct whole rows."""
    cols = [f.name for f in schemas.ACCESSES.fields]
    versions = accesses.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return (versions.groupBy("access_id")
            .agg(F.sum("copies").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
            .where(F.col("n_rows") > 1))


REPEATED_ACCESS_IDS_SQL = """
SELECT access_id, sum(copies)::BIGINT AS n_rows, count(*)::BIGINT AS n_versions
FROM (SELECT access_id, by_who, what_page, access_type, access_time, count(*) AS copies
      FROM accesses GROUP BY ALL) v
GROUP BY access_id HAVING sum(copies) > 1"""


def nationality_code_mismatches(people: DataFrame, countries: DataFrame) -> DataFrame:
    """Profiles whose nationality differs from the countries table's word for their code.

    ``kind`` is ``spelling`` when they match once case and surrounding or
    repeated spaces are ignored, else ``different``. Profiles with a null
    code or nationality, or a code missing from ``countries``, are left out.
    The countries table has one row per code (50 rows), so it is broadcast.
    """
    from socialframe.operators.profiles import profiles

    def canon(c):
        return F.lower(F.trim(F.regexp_replace(c, " +", " ")))

    words = countries.select("country_code", F.col("nationality").alias("expected_nationality"))
    return (profiles(people, "nationality", "country_code").where(F.col("country_code").isNotNull() & F.col("nationality").isNotNull())
            .join(F.broadcast(words), "country_code")
            .where(F.col("nationality") != F.col("expected_nationality"))
            .select("person_id", "country_code", "nationality", "expected_nationality",
                    F.when(canon(F.col("nationality")) == canon(F.col("expected_nationality")), F.lit("spelling"))
                    .otherwise(F.lit("different")).alias("kind")))


NATIONALITY_CODE_MISMATCHES_SQL = """
WITH profiles AS (
  SELECT DISTINCT ON (person_id) person_id, name, nationality, country_code, hobby FROM people
  ORDER BY person_id, name DESC NULLS LAST, nationality DESC NULLS LAST, country_code DESC NULLS LAST,
           hobby DESC NULLS LAST)
SELECT p.person_id, p.country_code, p.nationality, c.nationality AS expected_nationality,
       CASE WHEN lower(trim(regexp_replace(p.nationality, ' +', ' ', 'g'), ' '))
                 = lower(trim(regexp_replace(c.nationality, ' +', ' ', 'g'), ' '))
            THEN 'spelling' ELSE 'different' END AS kind
FROM profiles p JOIN countries c ON c.country_code = p.country_code
WHERE p.nationality <> c.nationality"""
