"""Continuously maintained views of the access log.

The log arrives as a stream of Parquet files (``access_stream``). Counts are
kept in Spark's state store and only changed keys are emitted per batch
(update mode) into an idempotent batch table (``streaming.tables``), so a
stopped job restarts from its checkpoint without losing or double-counting
rows. No watermark is set: the views must count rows however late they
arrive, so state is kept for every key (use the RocksDB state store
provider for large state).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from socialframe import schemas
from socialframe.functions.time import is_recent
from socialframe.operators.profiles import profiles
from socialframe.session import exists
from socialframe.streaming import tables as T


def access_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                  files_per_batch: int | None = None) -> DataFrame:
    """The access log as a stream of Parquet files in ``folder`` matching ``glob``."""
    reader = spark.readStream.schema(schemas.ACCESSES).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def page_visit_counts(stream: DataFrame) -> DataFrame:
    return stream.groupBy("what_page").agg(F.count(F.lit(1)).alias("visits"))


def run_page_visit_counts(stream: DataFrame, table: str, checkpoint: str,
                          state_partitions: int | None = None) -> None:
    """Upsert running visit counts per page into ``table``."""
    T.run_available(page_visit_counts(stream), T.batch_writer(table), checkpoint,
                    state_partitions=state_partitions)


def read_page_visit_counts(spark: SparkSession, table: str) -> DataFrame:
    return T.read_latest(spark, table, ["what_page"], ["visits"], "what_page bigint, visits bigint")


def topk_publisher(counts_table: str, topk_table: str, k: int):
    """A ``foreachBatch`` function that upserts changed counts and republishes the top ``k``.

    Counts only grow, so a page outside the previous top ``k`` can enter it
    only if it changed in this batch: the new top ``k`` is taken from the
    previous top ``k`` (with refreshed counts) plus the changed pages, never
    from the whole count table.
    """
    counts_writer = T.batch_writer(counts_table)

    def publish(batch: DataFrame, batch_id: int) -> None:
        counts_writer(batch, batch_id)
        spark = batch.sparkSession
        previous = T.read_batch(spark, topk_table, batch_id - 1, ["what_page", "visits"])
        if previous is None:  # first batch, or the previous one was never published
            previous = T.last_batch(spark, topk_table, ["what_page", "visits"], "what_page bigint, visits bigint")
        changed = batch.select("what_page", "visits")
        pool = previous.join(changed.select("what_page"), "what_page", "left_anti").unionByName(changed)
        top = pool.orderBy(F.col("visits").desc(), F.col("what_page").asc()).limit(k)
        # at most k rows: a single-partition window is bounded here
        ranked = top.select(F.row_number().over(
            Window.orderBy(F.col("visits").desc(), F.col("what_page").asc())).cast("int").alias("rank"),
            "what_page", "visits")
        ranked.write.mode("overwrite").parquet(f"{topk_table.rstrip('/')}/batch_id={batch_id}")

    return publish


def run_top_pages(stream: DataFrame, counts_table: str, topk_table: str, checkpoint: str, k: int = 10,
                  state_partitions: int | None = None) -> None:
    T.run_available(page_visit_counts(stream), topk_publisher(counts_table, topk_table, k), checkpoint,
                    state_partitions=state_partitions)


def read_top_pages(spark: SparkSession, topk_table: str) -> DataFrame:
    return T.last_batch(spark, topk_table, ["rank", "what_page", "visits"], "rank int, what_page bigint, visits bigint")


def hourly_page_visits(stream: DataFrame) -> DataFrame:
    timed = stream.where(F.col("access_time").isNotNull())
    return (timed.groupBy(F.window("access_time", "1 hour").start.alias("window_start"), "what_page")
            .agg(F.count(F.lit(1)).alias("visits")))


def run_hourly_page_visits(stream: DataFrame, table: str, checkpoint: str,
                           state_partitions: int | None = None) -> None:
    """Visits per page per clock hour; windows that late rows change are re-emitted and upserted."""
    T.run_available(hourly_page_visits(stream), T.batch_writer(table), checkpoint,
                    state_partitions=state_partitions)


def read_hourly_page_visits(spark: SparkSession, table: str) -> DataFrame:
    return T.read_latest(spark, table, ["window_start", "what_page"], ["visits"],
                         "window_start timestamp_ntz, what_page bigint, visits bigint")


def last_seen(stream: DataFrame) -> DataFrame:
    return (stream.where(F.col("by_who").isNotNull()).groupBy("by_who")
            .agg(F.max("access_time").alias("last_seen"), F.count(F.lit(1)).alias("n_visits")))


def run_last_seen(stream: DataFrame, table: str, checkpoint: str,
                  state_partitions: int | None = None) -> None:
    """Merge each batch's changed visitors into the last-seen table; ``max`` never moves backwards."""
    T.run_available(last_seen(stream), T.batch_writer(table), checkpoint,
                    state_partitions=state_partitions)


def read_last_seen(spark: SparkSession, table: str) -> DataFrame:
    return T.read_latest(spark, table, ["by_who"], ["last_seen", "n_visits"],
                         "by_who bigint, last_seen timestamp_ntz, n_visits bigint")


ACCESS_COLUMNS = [f.name for f in schemas.ACCESSES.fields]
ACCESS_DDL = "access_id bigint, by_who bigint, what_page bigint, access_type string, access_time timestamp_ntz"


CLEAN_LOG_DDL = f"{ACCESS_DDL}, batch_id bigint, day date"


def clean_log_writer(table: str):
    """A ``foreachBatch`` function appending the distinct rows of a batch that the clean log lacks.

    The log is stored by day of access, and all copies of a row have the same
    day, so a batch is compared with the days it touches and the stream keeps
    no state. A replayed batch is compared only with the batches before it.
    """
    number = F.coalesce(F.unix_date("day"), F.lit(-2**31))  # rows without a time have a day of their own

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.select(*ACCESS_COLUMNS, F.to_date("access_time").alias("day")).distinct()
        if exists(batch.sparkSession, table):
            # The calendar bounds the number of days.
            days = [r[0] for r in fresh.select(number).distinct().collect()]
            earlier = batch.sparkSession.read.schema(CLEAN_LOG_DDL).parquet(table) \
                .where((F.col("batch_id") < batch_id) & number.isin(days))
            same = [fresh[c].eqNullSafe(earlier[c]) for c in ACCESS_COLUMNS]
            fresh = fresh.join(earlier, same, "left_anti")
        fresh.hint("rebalance", "day").write.mode("overwrite").partitionBy("day") \
            .parquet(f"{table.rstrip('/')}/batch_id={batch_id}")

    return write


def run_dedupe(stream: DataFrame, table: str, checkpoint: str,
               state_partitions: int | None = None) -> None:
    """Append the first copy of every distinct row to a clean log (nulls equal to nulls)."""
    T.run_available(stream, clean_log_writer(table), checkpoint, output_mode="append",
                    state_partitions=state_partitions)


def read_dedupe(spark: SparkSession, table: str) -> DataFrame:
    if not exists(spark, table):
        return spark.createDataFrame([], ACCESS_DDL)
    return spark.read.schema(CLEAN_LOG_DDL).parquet(table).select(*ACCESS_COLUMNS)


def daily_active_visitors(stream: DataFrame) -> DataFrame:
    pairs = (stream.where(F.col("by_who").isNotNull() & F.col("access_time").isNotNull())
             .select(F.to_date("access_time").alias("day"), "by_who").dropDuplicates(["day", "by_who"]))
    return pairs.groupBy("day").agg(F.count(F.lit(1)).alias("visitors"))


def run_daily_active_visitors(stream: DataFrame, table: str, checkpoint: str,
                              state_partitions: int | None = None) -> None:
    """Distinct visitors per day: (day, visitor) pairs are deduplicated in state, then counted."""
    T.run_available(daily_active_visitors(stream), T.batch_writer(table), checkpoint,
                    state_partitions=state_partitions)


def read_daily_active_visitors(spark: SparkSession, table: str) -> DataFrame:
    return T.read_latest(spark, table, ["day"], ["visitors"], "day date, visitors bigint")


def inactive_from_last_seen(people: DataFrame, seen: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Members whose last access (kept current by ``run_last_seen``) is not recent at ``as_of``."""
    recent = seen.where(is_recent("last_seen", as_of, days)).select(F.col("by_who").alias("person_id"))
    return profiles(people, "name").join(recent, "person_id", "left_anti")


# The final state of each view as SQL (DuckDB dialect), used by the tests.
STREAM_PAGE_VISIT_COUNTS_SQL = "SELECT what_page, count(*)::BIGINT AS visits FROM accesses GROUP BY what_page"

STREAM_TOP_PAGES_SQL = """
SELECT row_number() OVER (ORDER BY visits DESC, what_page)::INTEGER AS rank, what_page, visits
FROM (SELECT what_page, count(*)::BIGINT AS visits FROM accesses GROUP BY what_page
      ORDER BY visits DESC, what_page LIMIT 10) t"""

STREAM_HOURLY_PAGE_VISITS_SQL = """
SELECT date_trunc('hour', access_time) AS window_start, what_page, count(*)::BIGINT AS visits
FROM accesses WHERE access_time IS NOT NULL GROUP BY 1, 2"""

STREAM_LAST_SEEN_SQL = """
SELECT by_who, max(access_time) AS last_seen, count(*)::BIGINT AS n_visits
FROM accesses WHERE by_who IS NOT NULL GROUP BY by_who"""

STREAM_DEDUPE_ACCESSES_SQL = "SELECT DISTINCT * FROM accesses"

STREAM_DAILY_ACTIVE_VISITORS_SQL = """
SELECT access_time::DATE AS day, count(DISTINCT by_who)::BIGINT AS visitors
FROM accesses WHERE by_who IS NOT NULL AND access_time IS NOT NULL GROUP BY 1"""
