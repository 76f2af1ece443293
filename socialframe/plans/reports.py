"""Tab-separated text reports: ``key<TAB>value`` lines.

Each report is a DataFrame of ``(line_no, line)``; ``sources.sinks`` writes
it as a text folder. Line order follows the keys compared as text, the way a
text-keyed shuffle sorts them, so 10 precedes 2.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialframe.functions.text import text_or_empty
from socialframe.operators.ordinal import with_ordinal
from socialframe.plans import activity, friends, members
from socialframe.plans.sqlparts import PROFILES_CTE


def _numbered(lines: DataFrame, *order) -> DataFrame:
    # A per-row id as the last sort key makes the order total, so the range
    # partitioning behind the numbering can split a run of equal keys (many
    # members with one name) over several tasks; such lines are identical.
    rows = lines.withColumn("_row", F.monotonically_increasing_id())
    numbered = with_ordinal(rows, [*order, F.col("_row")], "_pos")
    return numbered.select((F.col("_pos") + 1).alias("line_no"), "line")


def country_report_lines(people: DataFrame) -> DataFrame:
    """``<code>\\t<n_people>`` per non-null country code, ordered by the code as text."""
    counts = members.people_per_country(people).where(F.col("country_code").isNotNull())
    lines = counts.select(F.col("country_code").cast("string").alias("_key"),
                          F.concat_ws("\t", F.col("country_code").cast("string"),
                                      F.col("n_people").cast("string")).alias("line"))
    return _numbered(lines, F.col("_key"))


COUNTRY_REPORT_LINES_SQL = f"""WITH {PROFILES_CTE},
c AS (SELECT country_code, count(*) AS n FROM profiles WHERE country_code IS NOT NULL GROUP BY 1)
SELECT row_number() OVER (ORDER BY country_code::VARCHAR)::BIGINT AS line_no,
       country_code::VARCHAR || chr(9) || n::VARCHAR AS line FROM c"""


def top_pages_report_lines(people: DataFrame, accesses: DataFrame, k: int = 10) -> DataFrame:
    """``ID:<id>\\tName:<name>\\tNationality:<nationality>`` per top page, in rank order."""
    top = activity.top_pages(people, accesses, k)
    lines = top.select("visits", "person_id", F.concat(
        F.lit("ID:"), text_or_empty("person_id"), F.lit("\tName:"), text_or_empty("name"),
        F.lit("\tNationality:"), text_or_empty("nationality")).alias("line"))
    return _numbered(lines, F.col("visits").desc(), F.col("person_id").asc())


TOP_PAGES_REPORT_LINES_SQL = f"""WITH t AS ({activity.TOP_PAGES_SQL})
SELECT row_number() OVER (ORDER BY visits DESC, person_id)::BIGINT AS line_no,
       'ID:' || person_id::VARCHAR || chr(9) || 'Name:' || coalesce(name, '') || chr(9) ||
       'Nationality:' || coalesce(nationality, '') AS line FROM t"""


def top_pages_banner(accesses: DataFrame) -> DataFrame:
    """The banner line written before the ranked lines: how many distinct pages were seen."""
    return accesses.agg(F.concat(F.lit("Most Popular Pages after viewing "),
                                 F.count_distinct("what_page").cast("string"),
                                 F.lit(" pages:")).alias("line"))


def friend_count_report_lines(people: DataFrame, friendships: DataFrame) -> DataFrame:
    """``<name>\\t<n_friends>`` per member, ordered by person id as text."""
    counts = friends.friend_counts(people, friendships)
    lines = counts.select(F.col("person_id").cast("string").alias("_key"),
                          F.concat(text_or_empty("name"), F.lit("\t"),
                                   F.col("n_friends").cast("string")).alias("line"))
    return _numbered(lines, F.col("_key"))


FRIEND_COUNT_REPORT_LINES_SQL = f"""WITH c AS ({friends.FRIEND_COUNTS_SQL})
SELECT row_number() OVER (ORDER BY person_id::VARCHAR)::BIGINT AS line_no,
       coalesce(name, '') || chr(9) || n_friends::VARCHAR AS line FROM c"""


def visit_report_lines(people: DataFrame, accesses: DataFrame) -> DataFrame:
    """``<name>\\tUnique Pages: <d> Total Visits: <n>`` per member, ordered by person id as text."""
    summary = activity.visit_summary(people, accesses)
    lines = summary.select(F.col("person_id").cast("string").alias("_key"), F.concat(
        text_or_empty("name"), F.lit("\tUnique Pages: "), F.col("n_distinct").cast("string"),
        F.lit(" Total Visits: "), F.col("total_visits").cast("string")).alias("line"))
    return _numbered(lines, F.col("_key"))


VISIT_REPORT_LINES_SQL = f"""WITH s AS ({activity.VISIT_SUMMARY_SQL})
SELECT row_number() OVER (ORDER BY person_id::VARCHAR)::BIGINT AS line_no,
       coalesce(name, '') || chr(9) || 'Unique Pages: ' || n_distinct::VARCHAR ||
       ' Total Visits: ' || total_visits::VARCHAR AS line FROM s"""


def lines_by_text_key(df: DataFrame, key: str, line) -> DataFrame:
    """``(line_no, line)`` with lines ordered by ``key`` compared as text (ties by the line)."""
    staged = df.select(F.col(key).cast("string").alias("_key"), line.alias("line"))
    return _numbered(staged, F.col("_key"), F.col("line"))


def nationality_report_lines(people: DataFrame, nationality: str) -> DataFrame:
    """``<name>,<hobby>\\t1`` per matching row, ordered by name and hobby."""
    rows = members.people_by_nationality(people, nationality)
    lines = rows.select(F.coalesce("name", F.lit("")).alias("_n"), F.coalesce("hobby", F.lit("")).alias("_h"))
    lines = lines.select("_n", "_h", F.concat("_n", F.lit(","), "_h", F.lit("\t1")).alias("line"))
    return _numbered(lines, F.col("_n"), F.col("_h"))


def id_name_lines(df: DataFrame) -> DataFrame:
    """``<id>\\t<name>`` per row, ordered by id as text."""
    return lines_by_text_key(df, "person_id", F.concat(
        F.col("person_id").cast("string"), F.lit("\t"), text_or_empty("name")))


def id_degree_lines(df: DataFrame) -> DataFrame:
    """``<id>\\t<degree>`` per row, ordered by id as text."""
    return lines_by_text_key(df, "person_id", F.concat(
        F.col("person_id").cast("string"), F.lit("\t"), F.col("degree").cast("string")))


def visited_pages_lines(df: DataFrame) -> DataFrame:
    """``<id>\\tUnique Pages: [p, ...] Total Visits: <n>`` per id, ordered by id as text."""
    return lines_by_text_key(df, "person_id", F.concat(
        F.col("person_id").cast("string"), F.lit("\tUnique Pages: ["),
        F.array_join(F.col("pages").cast("array<string>"), ", "), F.lit("] Total Visits: "),
        F.col("total_visits").cast("string")))


def summary_lines(df: DataFrame) -> DataFrame:
    """``<name>\\tUnique Pages: <d> Total Visits: <n>`` per member, ordered by id as text."""
    return lines_by_text_key(df, "person_id", F.concat(
        text_or_empty("name"), F.lit("\tUnique Pages: "), F.col("n_distinct").cast("string"),
        F.lit(" Total Visits: "), F.col("total_visits").cast("string")))
