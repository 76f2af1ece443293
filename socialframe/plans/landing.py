"""Keep stored tables up to date with landed files: links, visits by day, and the member directory with its history.

Each ``apply`` function may be run again, with files it has had before or after
a run that stopped halfway, and then adds only what is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from socialframe import schemas
from socialframe.operators.graph import checkpointed
from socialframe.operators.profiles import PROFILE_FIELDS, profiles
from socialframe.plans import ingest
from socialframe.plans.sqlparts import PROFILES_CTE
from socialframe.session import exists, matching

ACCESS_FIELDS = [f.name for f in schemas.ACCESSES.fields]
FRIENDSHIP_FIELDS = [f.name for f in schemas.FRIENDSHIPS.fields]


def friendship_outcomes(people: DataFrame, friendships: DataFrame, lines: DataFrame) -> DataFrame:
    """Every good friendship line with its outcome: self_link, unknown_member, known_pair or accepted.

    Lines count in order of file and line. Only the first line of a pair can be accepted, so instead of
    going through them one by one, the first is found by aggregation. Members are known from ``people`` or from
    a good people line; a pair is known from ``friendships`` in either orientation.
    """
    pair = [F.least("person_a", "person_b").alias("u"), F.greatest("person_a", "person_b").alias("v")]
    landed = checkpointed(ingest.ingest_friendship_lines(lines).select("*", *pair))
    known = people.select("person_id").union(ingest.ingest_people_lines(lines).select("person_id")).distinct()
    of = lambda end: known.select(F.col("person_id").alias(end), F.lit(True).alias(f"known_{end}"))
    judged = (landed.join(of("u"), "u", "left").join(of("v"), "v", "left")
              .withColumn("fault", F.when(F.col("u") == F.col("v"), "self_link")
                          .when(F.col("known_u").isNull() | F.col("known_v").isNull(), "unknown_member")))
    linked = friendships.select(*pair).distinct().withColumn("linked", F.lit(True))
    place = F.struct("file_name", "line_no")
    first = judged.where("fault is null").groupBy("u", "v").agg(F.min(place).alias("first"))
    return (judged.join(linked, ["u", "v"], "left").join(first, ["u", "v"], "left")
            .withColumn("outcome", F.coalesce("fault", F.when(F.col("linked").isNull() & (place == F.col("first")), "accepted").otherwise("known_pair")))
            .select(*FRIENDSHIP_FIELDS, "file_name", "line_no", "outcome"))


LOAD_LANDED_FRIENDSHIPS_SQL = f"""WITH p AS ({ingest.INGEST_PEOPLE_LINES_SQL}), l AS ({ingest.INGEST_FRIENDSHIP_LINES_SQL}),
k AS (SELECT person_id FROM people UNION SELECT person_id FROM p),
j AS (SELECT *, CASE WHEN person_a = person_b THEN 'self_link'
                     WHEN person_a NOT IN (FROM k) OR person_b NOT IN (FROM k) THEN 'unknown_member'
                     WHEN EXISTS (FROM friendships f WHERE least(f.person_a, f.person_b) = least(l.person_a, l.person_b)
                                  AND greatest(f.person_a, f.person_b) = greatest(l.person_a, l.person_b)) THEN 'known_pair' END AS fault FROM l)
SELECT * EXCLUDE fault, coalesce(fault, CASE WHEN row_number() OVER (
         PARTITION BY fault, least(person_a, person_b), greatest(person_a, person_b) ORDER BY file_name, line_no) = 1
       THEN 'accepted' ELSE 'known_pair' END) AS outcome FROM j"""


def _new_files(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` of the files that the table at ``path`` has no row of yet."""
    if not exists(rows.sparkSession, f"{path}/_SUCCESS"):
        return rows
    return rows.join(rows.sparkSession.read.parquet(path).select("file_name").distinct(), "file_name", "left_anti").select(rows.columns)


def _quarantine(lines: DataFrame, feed: str, path: str) -> None:
    """Add the feed's malformed lines to the table at ``path``, each file once."""
    _new_files(ingest.landing_rejects(lines).where(F.col("feed") == feed), path).write.mode("append").parquet(path)


def apply_friendship_files(people: DataFrame, friendships: DataFrame, lines: DataFrame, path: str) -> None:
    """Judge the landed links and add them to the tables under ``path``: ``links`` with outcomes, and ``rejects``."""
    spark, links = lines.sparkSession, f"{path}/links"
    done = exists(spark, f"{links}/_SUCCESS")
    old = spark.read.parquet(links).where("outcome = 'accepted'").select(FRIENDSHIP_FIELDS) if done else friendships.limit(0)
    judged = friendship_outcomes(people, friendships.select(FRIENDSHIP_FIELDS).union(old), lines)
    _new_files(judged, links).write.mode("append").parquet(links)
    _quarantine(lines, "friendships", f"{path}/rejects")


def read_friendships(friendships: DataFrame, path: str) -> DataFrame:
    """``friendships`` and all accepted links under ``path``."""
    links = friendships.sparkSession.read.parquet(f"{path}/links").where("outcome = 'accepted'")
    return friendships.select(FRIENDSHIP_FIELDS).union(links.select(FRIENDSHIP_FIELDS))


def read_day_log(spark: SparkSession, path: str) -> DataFrame:
    """The visits stored by ``add_to_day_log``; a filter on ``access_day`` reads only those days."""
    schema = "access_id bigint, by_who bigint, what_page bigint, access_type string, access_time timestamp_ntz, access_day date"
    return spark.read.schema(schema).parquet(path).select("access_day", *ACCESS_FIELDS)


def add_to_day_log(accesses: DataFrame, path: str) -> None:
    """Add the visits that the log at ``path`` lacks, each to the day of its time; untimed ones have a day of their own.

    Rows equal in all columns are stored once. Only days that ``accesses`` touches are read, and none is
    rewritten: new rows get files of their own. Large days are written by several tasks.
    """
    spark = accesses.sparkSession
    new = checkpointed(accesses.select(F.to_date("access_time").alias("access_day"), *ACCESS_FIELDS).distinct())
    if exists(spark, f"{path}/_SUCCESS"):
        days = [r[0] for r in new.select("access_day").distinct().collect()]  # as many as the calendar has
        timed = F.col("access_day").isin([d for d in days if d])
        new = new.subtract(read_day_log(spark, path).where(timed | F.col("access_day").isNull() if None in days else timed))
    new.hint("rebalance", "access_day").write.mode("append").partitionBy("access_day").parquet(path)


def apply_access_files(lines: DataFrame, path: str, rejects_path: str) -> None:
    """Add the good lines of landed access files to the day log, and keep the others aside."""
    add_to_day_log(ingest.ingest_access_lines(lines), path)
    _quarantine(lines, "accesses", rejects_path)


STORE_ACCESSES_BY_DAY_SQL = f"""
SELECT DISTINCT access_time::DATE AS access_day, access_id, by_who, what_page, access_type, access_time FROM (
  SELECT access_id, by_who, what_page, access_type, access_time FROM accesses UNION ALL
  SELECT access_id, by_who, what_page, access_type, access_time FROM ({ingest.INGEST_ACCESS_LINES_SQL}))"""


def member_history(people: DataFrame, changes: DataFrame) -> DataFrame:
    """All versions of every member: the profile in ``people``, then each landed line that changes something.

    ``changes`` are good people lines with ``file_name`` and ``line_no``, which give their order. A
    version holds from the date in its file's name until the next one's.
    """
    start = profiles(people).withColumns({"file_name": F.lit(None).cast("string"), "line_no": F.lit(None).cast("bigint")})
    rows = start.unionByName(changes.select(start.columns)).withColumn("what", F.struct(*PROFILE_FIELDS))
    order = Window.partitionBy("person_id").orderBy(F.asc_nulls_first("file_name"), "line_no")
    # A line that changes nothing equals the latest version, so each row need only be compared with the one before.
    versions = (rows.withColumn("last", F.lag("what").over(order)).where(~F.col("what").eqNullSafe(F.col("last")))
                .withColumn("valid_from", F.regexp_extract("file_name", "/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1).try_cast("date")))
    following = F.lead(F.struct("valid_from")).over(order)
    return versions.select("person_id", F.row_number().over(order).alias("version"), *PROFILE_FIELDS, "valid_from",
                           following["valid_from"].alias("valid_to"), following.isNull().alias("is_current"))


def _finished(spark: SparkSession, path: str) -> int:
    """The newest complete edition of the history under ``path``; 0 if there is none."""
    return max((int(p.split("/edition=")[-1].split("/")[0]) for p in matching(spark, f"{path}/history/edition=*/_SUCCESS")), default=0)


def apply_people_files(people: DataFrame, lines: DataFrame, path: str) -> None:
    """Apply landed people files to the member directory under ``path``.

    Good lines are kept in ``changes``, each file once, and malformed ones in ``rejects``. From these and
    ``people``, a new edition of the history is written beside the old one, which
    readers use until the new one is complete; so a late file takes the place that its name gives it.
    """
    spark = lines.sparkSession
    _new_files(ingest.ingest_people_lines(lines), f"{path}/changes").write.mode("append").parquet(f"{path}/changes")
    _quarantine(lines, "people", f"{path}/rejects")
    history = member_history(people, spark.read.parquet(f"{path}/changes"))
    edition = _finished(spark, path) + 1
    history.write.mode("overwrite").parquet(f"{path}/history/edition={edition}")
    read_member_history(spark, path).where("is_current").select("person_id", *PROFILE_FIELDS) \
        .write.mode("overwrite").parquet(f"{path}/current/edition={edition}")


def read_member_history(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete edition of the history; its rows with ``is_current`` are the directory."""
    return spark.read.parquet(f"{path}/history/edition={_finished(spark, path)}")


UPDATE_MEMBER_DIRECTORY_SQL = f"""WITH {PROFILES_CTE}, l AS ({ingest.INGEST_PEOPLE_LINES_SQL}),
r AS (SELECT *, '' AS file_name, 0 AS line_no FROM profiles UNION ALL BY NAME SELECT * FROM l),
c AS (SELECT *, row(name, nationality, country_code, hobby) AS what, lag(what) OVER w AS last,
             row_number() OVER w AS i FROM r WINDOW w AS (PARTITION BY person_id ORDER BY file_name, line_no)),
v AS (SELECT *, try_cast(split_part(file_name, '/', 3) AS DATE) AS valid_from FROM c WHERE i = 1 OR what IS DISTINCT FROM last)
SELECT person_id, (row_number() OVER w)::INTEGER AS version, name, nationality, country_code, hobby, valid_from,
       lead(valid_from) OVER w AS valid_to, lead(i) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY person_id ORDER BY i)"""
