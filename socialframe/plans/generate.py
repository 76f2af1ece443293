"""Synthetic data sets, generated as distributed Spark jobs.

Every value is a seeded hash draw of the row number (``functions.draws``),
so each partition is generated independently and the output does not
depend on the partitioning. Foreign keys are drawn from the members that
exist: members are numbered 0..N-1 in id order (``operators.ordinal``) and a
drawn number is joined back to its id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialframe.functions.draws import draw, pick
from socialframe.functions.time import ts_literal
from socialframe.operators.graph import checkpointed
from socialframe.operators.ordinal import with_ordinal

# The six friendship descriptions the generator chooses from.
FRIENDSHIP_DESCRIPTIONS = [
    "These users are friends from college.",
    "These users are family",
    "These users are friends through their family.",
    "These users were friends when they were younger.",
    "These users are colleagues.",
    "These users are former colleagues.",
]

# The nine kinds of page access the generator chooses from.
ACCESS_TYPES = [
    "note", "added a friend", "just viewed", "requested to follow",
    "accepted follow request", "shared a post", "blocked the profile",
    "viewed mutual followers", "sent a message",
]

# Syllables that invented names are built from (two to three per part).
NAME_SYLLABLES = [
    "al", "an", "ar", "bel", "bo", "cor", "da", "del", "el", "en", "fa", "fen", "gar", "hal",
    "is", "ja", "jun", "ka", "kel", "la", "lo", "mar", "mi", "na", "nor", "os", "pra", "quin",
    "ra", "ros", "sa", "sel", "ta", "tor", "ul", "va", "ven", "wen", "yl", "zan",
]

DEFAULT_START = "2023-06-01 13:30:00"
DEFAULT_END = "2023-09-21 13:30:00"
REL_ID_MAX = 20_000_000
FRIENDSHIP_DATE_MAX = 1_000_000
ACCESS_ID_MAX = 10_000_000


def _name_part(seed: int, purpose: str, row) -> F.Column:
    count = draw(seed, purpose + ".len", row, 2) + 2
    parts = [pick(seed, f"{purpose}.{i}", row, NAME_SYLLABLES) for i in range(3)]
    word = F.concat(parts[0], parts[1], F.when(count == 3, parts[2]).otherwise(F.lit("")))
    return F.initcap(word)


def generate_people(countries: DataFrame, hobbies: DataFrame, n: int, seed: int) -> DataFrame:
    """``n`` member profiles with ids 1..n.

    The country code is drawn from 1..50 and fixes the nationality (commas
    turned into spaces); the hobby is drawn from the hobbies table; the name
    is two invented words. Both vocabularies are fixed-size lookup tables,
    broadcast to every task.
    """
    spark = countries.sparkSession
    vocab = hobbies.select("hobby").distinct()
    n_hobbies = vocab.count()
    hobby_ix = with_ordinal(vocab, [F.col("hobby")], "hobby_ix")
    nat = countries.select("country_code", F.replace(F.col("nationality"), F.lit(","), F.lit(" ")).alias("nationality"))
    row = F.col("id")
    base = spark.range(1, int(n) + 1).select(
        F.col("id").alias("person_id"),
        F.concat_ws(" ", _name_part(seed, "first", row), _name_part(seed, "last", row)).alias("name"),
        (draw(seed, "country", row, 50) + 1).cast("int").alias("country_code"),
        draw(seed, "hobby", row, max(n_hobbies, 1)).alias("hobby_ix"))
    return (base.join(F.broadcast(nat), "country_code", "left")
            .join(F.broadcast(hobby_ix), "hobby_ix", "left")
            .select("person_id", "name", "nationality", "country_code", "hobby"))


def _numbered_members(people: DataFrame) -> tuple[DataFrame, int]:
    ids = people.select("person_id").where(F.col("person_id").isNotNull()).distinct()
    numbered = with_ordinal(ids, [F.col("person_id")], "ix")
    return numbered, numbered.count()


def generate_friendships(people: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly ``n`` edges between existing members, no self-loop, no repeated pair.

    Draw k proposes the pair (a_k, b_k). Proposals are made in batches;
    each unordered pair keeps its earliest proposal, and batches continue
    (sized from the shortfall and the share of pairs still free) until ``n``
    distinct pairs exist. The result is the first ``n`` distinct pairs in
    draw order, independent of batch sizes. Requests above N(N-1)/2 are refused.
    """
    spark = people.sparkSession
    members, n_members = _numbered_members(people)
    possible = n_members * (n_members - 1) // 2
    if n > possible:
        raise ValueError(f"{n} friendships requested but only {possible} pairs exist among {n_members} members")
    if n == 0:
        return spark.createDataFrame([], "rel_id bigint, person_a bigint, person_b bigint, "
                                         "friendship_date int, description string")
    accepted = None
    have, next_draw = 0, 0
    while have < n:
        free_share = max((possible - have) / possible, 1e-9)
        batch = int((n - have) / free_share * 1.1) + 64
        k = F.col("id")
        props = (spark.range(next_draw, next_draw + batch)
                 .select(k.alias("k"), draw(seed, "a", k, n_members).alias("a"),
                         draw(seed, "b", k, n_members).alias("b"))
                 .where(F.col("a") != F.col("b")))
        if accepted is not None:
            props = props.unionByName(accepted)
        accepted = checkpointed(
            props.groupBy(F.least("a", "b").alias("lo"), F.greatest("a", "b").alias("hi"))
            .agg(F.min(F.struct("k", "a", "b")).alias("p"))
            .select("p.k", "p.a", "p.b"))
        have = accepted.count()
        next_draw += batch
    first_n = with_ordinal(accepted, [F.col("k")], "pos").where(F.col("pos") < n)
    k = F.col("k")
    return (first_n
            .join(members.select(F.col("ix").alias("a"), F.col("person_id").alias("person_a")), "a")
            .join(members.select(F.col("ix").alias("b"), F.col("person_id").alias("person_b")), "b")
            .select((draw(seed, "rel", k, REL_ID_MAX) + 1).alias("rel_id"),
                    "person_a", "person_b",
                    (draw(seed, "date", k, FRIENDSHIP_DATE_MAX) + 1).cast("int").alias("friendship_date"),
                    pick(seed, "desc", k, FRIENDSHIP_DESCRIPTIONS).alias("description")))


def generate_accesses(people: DataFrame, n: int, seed: int, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """``n`` page accesses: visitor and page drawn independently from the members
    (self-visits occur), access id in 1..10,000,000, one of nine kinds, and a
    whole-second time in ``[start, end)``."""
    spark = people.sparkSession
    if int(n) == 0:
        return spark.createDataFrame([], "access_id bigint, by_who bigint, what_page bigint, "
                                         "access_type string, access_time timestamp_ntz")
    members, n_members = _numbered_members(people)
    t0 = dt.datetime.fromisoformat(str(start))
    t1 = dt.datetime.fromisoformat(str(end))
    span = int((t1 - t0).total_seconds())
    if span <= 0 or n_members == 0:
        raise ValueError("need a non-empty time range and at least one member")
    i = F.col("id")
    drawn = spark.range(int(n)).select(
        i.alias("i"),
        draw(seed, "by", i, n_members).alias("by_ix"),
        draw(seed, "page", i, n_members).alias("page_ix"),
        (draw(seed, "access", i, ACCESS_ID_MAX) + 1).alias("access_id"),
        pick(seed, "type", i, ACCESS_TYPES).alias("access_type"),
        F.timestamp_add("SECOND", draw(seed, "time", i, span), ts_literal(t0)).alias("access_time"))
    return (drawn
            .join(members.select(F.col("ix").alias("by_ix"), F.col("person_id").alias("by_who")), "by_ix")
            .join(members.select(F.col("ix").alias("page_ix"), F.col("person_id").alias("what_page")), "page_ix")
            .select("access_id", "by_who", "what_page", "access_type", "access_time"))


def generate_dataset(spark: SparkSession, countries: DataFrame, hobbies: DataFrame, sizes: dict[str, int],
                     seed: int, out_dir: str) -> DataFrame:
    """Generate members, then friendships and accesses over them, and write all
    three as headerless comma-separated folders under ``out_dir`` (replacing an
    earlier data set there). Returns ``(table_name, n_rows)`` counted from the
    written files, every line of which is data."""
    from socialframe.sources.sinks import write_table_csv
    from socialframe.sources.rawtext import read_feed

    people = checkpointed(generate_people(countries, hobbies, sizes["people"], seed * 3 + 1))
    tables = {
        "people": people,
        "friendships": generate_friendships(people, sizes["friendships"], seed * 3 + 2),
        "accesses": generate_accesses(people, sizes["accesses"], seed * 3 + 3),
    }
    out = None
    for name, df in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        write_table_csv(df, path, mode="overwrite")
        counted = read_feed(spark, path, name).agg(F.count(F.lit(1)).alias("n_rows")) \
            .select(F.lit(name).alias("table_name"), "n_rows")
        out = counted if out is None else out.unionByName(counted)
    return out


def export_tables_csv(people: DataFrame, friendships: DataFrame, accesses: DataFrame,
                      header: bool = False) -> DataFrame:
    """``(table_name, line)``: every row of the three tables as one comma-separated line."""
    from socialframe.sources.sinks import csv_lines

    out = None
    for name, df in (("people", people), ("friendships", friendships), ("accesses", accesses)):
        lines = csv_lines(df, header).select(F.lit(name).alias("table_name"), "line")
        out = lines if out is None else out.unionByName(lines)
    return out


def write_tables_csv(people: DataFrame, friendships: DataFrame, accesses: DataFrame, out_dir: str,
                     header: bool = False, mode: str = "errorifexists") -> None:
    """Write one comma-separated folder per table under ``out_dir``; ``mode`` fails or overwrites."""
    from socialframe.sources.sinks import write_table_csv

    for name, df in (("people", people), ("friendships", friendships), ("accesses", accesses)):
        write_table_csv(df, f"{out_dir.rstrip('/')}/{name}", header=header, mode=mode)


def load_exported_tables(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every row that ``write_tables_csv`` wrote without header lines, in one table.

    ``table_name`` tells where a row belongs; the columns of the other two tables are null. Text comes back exact, but
    an empty text is null, as an empty field is.
    """
    from socialframe.schemas import BY_NAME
    from socialframe.sources.rawtext import read_feed

    out = None
    for name in ("people", "friendships", "accesses"):
        df = read_feed(spark, f"{out_dir.rstrip('/')}/{name}", name)
        texts = {f.name for f in BY_NAME[name] if f.dataType.simpleString() == "string"}
        df = df.select(F.lit(name).alias("table_name"), *(F.nullif(F.col(c), F.lit("")).alias(c) if c in texts else c for c in df.columns))
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out


LOAD_EXPORTED_TABLES_SQL = """
SELECT 'people' AS table_name, person_id, nullif(name, '') AS name, nullif(nationality, '') AS nationality, country_code,
       nullif(hobby, '') AS hobby, NULL AS rel_id, NULL AS person_a, NULL AS person_b, NULL AS friendship_date, NULL AS description,
       NULL AS access_id, NULL AS by_who, NULL AS what_page, NULL AS access_type, NULL AS access_time FROM people
UNION ALL BY NAME
SELECT 'friendships' AS table_name, * REPLACE (nullif(description, '') AS description) FROM friendships
UNION ALL BY NAME
SELECT 'accesses' AS table_name, * REPLACE (nullif(access_type, '') AS access_type, date_trunc('second', access_time) AS access_time) FROM accesses"""


def _csv_text_sql(col: str) -> str:
    """SQL for one text field: quoted when it holds a comma, quote or line break; null is empty."""
    return (f"coalesce(CASE WHEN regexp_matches({col}, '[,\"\\r\\n]') "
            f"THEN '\"' || replace({col}, '\"', '\"\"') || '\"' ELSE {col} END, '')")


def _csv_num_sql(col: str) -> str:
    return f"coalesce({col}::VARCHAR, '')"


EXPORT_TABLES_CSV_SQL = f"""
SELECT 'people' AS table_name, concat_ws(',', {_csv_num_sql("person_id")}, {_csv_text_sql("name")},
  {_csv_text_sql("nationality")}, {_csv_num_sql("country_code")}, {_csv_text_sql("hobby")}) AS line
FROM people
UNION ALL
SELECT 'friendships', concat_ws(',', {_csv_num_sql("rel_id")}, {_csv_num_sql("person_a")},
  {_csv_num_sql("person_b")}, {_csv_num_sql("friendship_date")}, {_csv_text_sql("description")})
FROM friendships
UNION ALL
SELECT 'accesses', concat_ws(',', {_csv_num_sql("access_id")}, {_csv_num_sql("by_who")},
  {_csv_num_sql("what_page")}, {_csv_text_sql("access_type")},
  coalesce(strftime(access_time, '%Y-%m-%d %H:%M:%S'), ''))
FROM accesses"""
