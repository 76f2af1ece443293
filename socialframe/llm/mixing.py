"""Mix sources of documents to target weights, by word count.

Each source gets a share of all words in proportion to its weight, at most
``max_repeats`` times its own size; what it can't fill goes to the others by
weight. A source's documents are all taken as often as its target holds the
whole source, and those with a hash below the source's threshold once more.
The threshold comes from a histogram of words per hash bucket: the bucket in
which the budget ends is split again and again until one hash value is left,
so documents are never sorted and only one bucket per source is looked at twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from socialframe.llm.common import documents, join_measured, saved, word_array

#: Hashes have 60 bits, of which each histogram resolves 12.
HASH_BITS, LEVEL_BITS = 60, 12
#: Up to so many sources, their table (under 100 bytes each) is sent to every task.
BROADCAST_SOURCES = 100_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """Words to take from each source: ``_source, source_size, target``.

    ``sizes`` has a row per source. Sources in code-point order, null last,
    take the weights in turn. Ordered by the level at which they fill up,
    all sources before the first that doesn't are full, and the rest share
    what is left by weight.
    """
    rank = F.row_number().over(Window.orderBy("_source"))
    w = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(rank - 1, F.lit(len(weights))) + 1).cast("int"))
    s = sizes.withColumn("w", w.cast("double")).withColumn("cap", F.lit(float(max_repeats)) * F.col("source_size"))
    before = Window.orderBy(F.col("cap") / F.col("w"), "_source").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy(F.col("cap") / F.col("w"), "_source").rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    s = s.withColumn("level", (F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                     / F.sum("w").over(after))
    # The level only rises while sources fill up, so the first open one has the smallest of the open levels.
    s = s.withColumn("open", F.when(F.col("level") * F.col("w") < F.col("cap"), F.struct(F.col("cap") / F.col("w"), "_source", "level")))
    return s.select("_source", "source_size", F.least(
        F.col("cap"), F.coalesce(F.min("open").over(whole)["level"] * F.col("w"), F.col("cap"))).alias("target"))


def source_thresholds(rows: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """Per source, how often all its documents are taken and below which hash once more.

    ``rows`` has ``_source, _size, _hash``. Returns ``_source, source_size,
    target, _times, _cut``.
    """
    bucket = lambda level: F.shiftright("_hash", HASH_BITS - LEVEL_BITS * level)
    counts = saved(rows.groupBy("_source", bucket(1).alias("b"))
                   .agg(F.sum("_size").alias("n"), F.min("_hash").alias("lo"), F.max("_hash").alias("hi")), "mixing")
    sizes = counts.groupBy("_source").agg(F.sum("n").alias("source_size"))
    full = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = saved(source_targets(sizes, weights, max_repeats).withColumn("_times", full)
                 .withColumn("left", F.col("target") - F.col("_times") * F.col("source_size")), "mixing")
    open_, cuts = plan.select("_source", "left"), []
    for level in range(1, HASH_BITS // LEVEL_BITS + 1):
        upto = Window.partitionBy("_source").orderBy("b")
        ends = (counts.join(open_, "_source").withColumn("upto", F.sum("n").over(upto))
                .where((F.col("upto") > F.col("left")) & (F.col("upto") - F.col("n") <= F.col("left")))
                .withColumn("left", F.col("left") - (F.col("upto") - F.col("n"))))
        ends = saved(ends.select("_source", "b", "n", "left", "lo", "hi"), "mixing")
        # A bucket with a single hash value goes in if that brings the total nearer to the target.
        cuts.append(ends.where("lo = hi").select("_source", F.when(
            F.col("n") - F.col("left") < F.col("left"), F.col("hi") + 1).otherwise(F.col("lo")).alias("_cut")))
        ends = ends.where("lo < hi")
        if ends.isEmpty():
            break
        open_ = ends.select("_source", "left")
        inside = rows.withColumn("b", bucket(level)).join(ends.select("_source", "b"), ["_source", "b"], "left_semi")
        counts = saved(inside.groupBy("_source", bucket(level + 1).alias("b"))
                       .agg(F.sum("_size").alias("n"), F.min("_hash").alias("lo"), F.max("_hash").alias("hi")), "mixing")
    cut = cuts[0]
    for more in cuts[1:]:
        cut = cut.unionByName(more)
    # A source whose budget is spent by whole repeats, or holds all that is left, has no end bucket.
    return saved(plan.join(cut, "_source", "left").select(
        "_source", "source_size", "target", "_times",
        F.coalesce("_cut", F.when(F.col("left") > 0, F.lit(1 << HASH_BITS)).otherwise(0)).alias("_cut")), "mixing")


def _keyed(docs: DataFrame, size: Column) -> DataFrame:
    # Null sources form a source of their own: a key sorts them last and lets them join.
    return docs.withColumns({
        "_source": F.struct(F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("name")),
        "_size": size.cast("bigint"), "_hash": F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), F.lit("mix")), 64 - HASH_BITS)})


def mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """``docs`` with ``size, source_size, target`` and ``taken``, the words the mix takes of each document.

    Columns of these names are replaced; all others, and every row, stay.
    Documents without words have size 0 and take 0. Rows that repeat a
    doc_id share its hash, so they are taken alike. Reruns agree.
    """
    keyed = _keyed(docs.drop("size", "source_size", "target", "taken"), F.size(word_array(F.col("text"))))
    rows = saved(keyed.select("_source", "_size", "_hash"), "mixing")
    return _taken(keyed, source_thresholds(rows, weights, max_repeats))


def _taken(keyed: DataFrame, thresholds: DataFrame) -> DataFrame:
    times = F.col("_times") + (F.col("_hash") < F.col("_cut")).cast("int")
    return (join_measured(keyed, thresholds, "_source", rows=BROADCAST_SOURCES)
            .withColumns({"size": F.col("_size"), "taken": (F.col("_size") * times).cast("bigint")})
            .drop("_source", "_size", "_hash", "_times", "_cut"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken of every document when sources weigh 5, 2 and 1 in turn, each repeated three times at most."""
    docs = documents(spark, data_dir, "doc_id", "source", "text")
    rows = saved(_keyed(docs, F.size(word_array(F.col("text")))).drop("text", "source"), "mixing")
    return (_taken(rows, source_thresholds(rows, (5, 2, 1), 3))
            .select("doc_id", "size", "source_size", "target", "taken"))
