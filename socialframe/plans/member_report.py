"""A stored report on every member's friends and visits that landed files bring up to date.

Each update adds an edition: a folder with the files it applied, the links and visited pages that they
brought, their malformed lines and, written last, the new report. An edition counts once its report is
complete, so an update that stopped halfway leaves nothing behind that is read, and may simply be run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialframe.operators.graph import undirected_pairs
from socialframe.operators.profiles import profiles
from socialframe.plans import ingest
from socialframe.plans.sqlparts import PROFILES_CTE
from socialframe.session import matching

#: What an edition stores. ``profile`` orders names by the file and line they come from; members without one are only mentioned.
TABLES = {
    "files": "file_name string",
    "links": "u bigint, v bigint",
    "pages": "person_id bigint, what_page bigint, visits bigint, last_visit timestamp_ntz, is_new boolean",
    "rejects": "feed string, file_name string, line_no bigint, line string, reason string",
    "report": "person_id bigint, profile struct<file_name: string, line_no: bigint, name: string>, "
              "n_friends bigint, n_pages bigint, total_visits bigint, last_visit timestamp_ntz",
}


def _editions(spark: SparkSession, path: str) -> list[str]:
    """Folders of all complete editions, oldest first."""
    return sorted(p.removesuffix("/report/_SUCCESS") for p in matching(spark, f"{path}/edition-*/report/_SUCCESS"))


def _stored(spark: SparkSession, editions: list[str], table: str) -> DataFrame:
    if not editions:
        return spark.createDataFrame([], TABLES[table])
    return spark.read.schema(TABLES[table]).parquet(*(f"{e}/{table}" for e in editions))


def _add_edition(path: str, names: DataFrame, friendships: DataFrame, accesses: DataFrame, files: DataFrame, rejects: DataFrame) -> None:
    """Merge new rows into the newest report. ``names`` has ``person_id`` and ``profile``.

    New pairs of friends, and of visitor and page, are those that no edition has; each adds one to its member's count.
    """
    spark = names.sparkSession
    before = _editions(spark, path)
    edition = f"{path}/edition-{len(before):08d}-{uuid.uuid4().hex}"

    def write(table: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{edition}/{table}")
        return _stored(spark, [edition], table)

    write("files", files)
    write("rejects", rejects)
    links = write("links", undirected_pairs(friendships).join(_stored(spark, before, "links"), ["u", "v"], "left_anti"))
    known = _stored(spark, before, "pages").where("is_new").select("person_id", "what_page", F.lit(False).alias("is_new"))
    visits = accesses.where("by_who is not null").groupBy(F.col("by_who").alias("person_id"), "what_page") \
        .agg(F.count(F.lit(1)).alias("visits"), F.max("access_time").alias("last_visit"))
    pages = write("pages", visits.join(known, ["person_id", "what_page"], "left").withColumn("is_new", F.coalesce("is_new", F.lit(True))))
    parts = [
        _stored(spark, before[-1:], "report"), names,
        links.select(F.explode(F.array("u", "v")).alias("person_id"), F.lit(1).alias("n_friends")),
        pages.select("person_id", F.col("is_new").cast("bigint").alias("n_pages"), F.col("visits").alias("total_visits"), "last_visit")]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    write("report", rows.groupBy("person_id").agg(
        F.max("profile").alias("profile"), total("n_friends"), total("n_pages"), total("total_visits"), F.max("last_visit").alias("last_visit")))


def start_member_report(people: DataFrame, friendships: DataFrame, accesses: DataFrame, path: str) -> None:
    """Make the first report under ``path`` from whole tables; if there is one already, nothing happens."""
    spark = people.sparkSession
    if _editions(spark, path):
        return
    profile = F.struct(F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("bigint").alias("line_no"), "name")
    _add_edition(path, profiles(people, "name").select("person_id", profile.alias("profile")), friendships, accesses,
                 spark.createDataFrame([], TABLES["files"]), spark.createDataFrame([], TABLES["rejects"]))


def add_landed_files(lines: DataFrame, path: str) -> None:
    """Bring the report under ``path`` up to date with raw ``lines`` of any feeds; files applied before are passed over.

    Files may come in any order: a name is that of the member's last line by file and line, whenever it arrives.
    """
    applied = _stored(lines.sparkSession, _editions(lines.sparkSession, path), "files")
    new = lines.join(applied, "file_name", "left_anti")
    names = ingest.ingest_people_lines(new).groupBy("person_id").agg(F.max(F.struct("file_name", "line_no", "name")).alias("profile"))
    _add_edition(path, names, ingest.ingest_friendship_lines(new), ingest.ingest_access_lines(new),
                 new.select("file_name").distinct(), ingest.landing_rejects(new))


def read_member_report(spark: SparkSession, path: str) -> DataFrame:
    """The newest report: one row per member, with 0 where nothing is known."""
    return _stored(spark, _editions(spark, path)[-1:], "report").where("profile is not null").select(
        "person_id", "profile.name", "n_friends", "n_pages", "total_visits", "last_visit")


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    """The malformed lines of all applied files."""
    return _stored(spark, _editions(spark, path), "rejects")


REFRESH_MEMBER_REPORT_SQL = f"""WITH {PROFILES_CTE}, pl AS ({ingest.INGEST_PEOPLE_LINES_SQL}),
fl AS ({ingest.INGEST_FRIENDSHIP_LINES_SQL}), al AS ({ingest.INGEST_ACCESS_LINES_SQL}),
n AS (SELECT DISTINCT ON (person_id) person_id, name FROM (
        SELECT person_id, name, file_name, line_no FROM pl UNION ALL SELECT person_id, name, NULL, NULL FROM profiles)
      ORDER BY person_id, file_name DESC NULLS LAST, line_no DESC NULLS LAST),
e AS (SELECT person_a, person_b FROM friendships UNION ALL SELECT person_a, person_b FROM fl),
f AS (SELECT a, count(DISTINCT b) AS n_friends FROM (
        SELECT person_a AS a, person_b AS b FROM e UNION ALL SELECT person_b, person_a FROM e) WHERE a <> b GROUP BY a),
v AS (SELECT by_who, count(DISTINCT what_page) AS n_pages, count(*) AS total_visits, max(access_time) AS last_visit FROM (
        SELECT by_who, what_page, access_time FROM accesses UNION ALL SELECT by_who, what_page, access_time FROM al) GROUP BY by_who)
SELECT person_id, name, coalesce(n_friends, 0), coalesce(n_pages, 0), coalesce(total_visits, 0), last_visit
FROM n LEFT JOIN f ON a = person_id LEFT JOIN v ON by_who = person_id"""
