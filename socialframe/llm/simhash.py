"""Near duplicates by SimHash: 64-bit fingerprints that differ in few bits.

Fingerprints are embedded as bit counts of 32 two-bit segments. The Manhattan
distance of two embeddings is never more than the number of differing bits.
Written with as many ones as a segment counts, an embedding is again 64 bits,
and the distance of two is the number of bits in which they differ.

The grid has a cell for each half of the coordinates, taken in eight groups
of four: up to four steps touch at most four groups, so linked fingerprints
agree in all coordinates of some other four, and meet in that cell. In a
cell, embeddings farther apart than the bound are skipped and the rest is
compared bit by bit. A cell tells a spanning forest of its links, not all.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from socialframe.llm.common import documents, join_measured, saved
from socialframe.operators.graph import connected_components

WORDS, MAX_BITS = 4, 4
GROUPS = [0xFF << (8 * g) for g in range(8)]
#: Cells with more fingerprints are compared block by block, so no task holds a whole large cell.
BLOCK = 2048


def fingerprint(text: bytes) -> int:
    """Bit by bit the majority of the XXH64 hashes of all four-word shingles; 0 without words."""
    words = text.lower().split()  # on bytes: A-Z only, and the six ASCII blanks
    if not words:
        return 0
    joined = b" ".join(words)
    end = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    start = np.r_[0, end[:-1] + 1]
    if len(words) > WORDS:
        start, end = start[:-WORDS + 1], end[WORDS - 1:]
    else:
        start, end = start[:1], end[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(start.tolist(), end.tolist())), np.uint64, len(start))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 4096):  # 64 bytes for each hash
        ones += np.unpackbits(hashes[i:i + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint as a signed number, for every row of ``docs``."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = np.fromiter((fingerprint((t.as_py() or "").encode()) for t in b["text"]), np.uint64, len(b))
            yield pa.RecordBatch.from_arrays([b["doc_id"].cast(pa.int64()), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id bigint, fp bigint")


def embedding(fp: Column) -> Column:
    """Each two-bit segment with its ones moved to the right: 00, 01 or 11 for a count of 0, 1 or 2."""
    low = F.lit(0x5555555555555555)
    high = F.shiftrightunsigned(fp, 1)
    return (fp.bitwiseOR(high).bitwiseAND(low)).bitwiseOR(F.shiftleft(fp.bitwiseAND(high).bitwiseAND(low), 1))


def forest(fps: np.ndarray) -> list[tuple[int, int]]:
    """Links of at most ``MAX_BITS`` bits that join whatever such links join in ``fps``."""
    low = np.uint64(0x5555555555555555)
    high = fps >> np.uint64(1)
    at = ((fps | high) & low) | ((fps & high & low) << np.uint64(1))
    rest, todo, links = np.arange(len(fps)), [], []
    while len(rest):
        if not todo:
            todo, rest = [rest[0]], rest[1:]
        x = todo.pop()
        near = np.bitwise_count(at[rest] ^ at[x]) <= MAX_BITS
        near[near] = np.bitwise_count(fps[rest[near]] ^ fps[x]) <= MAX_BITS
        if near.any():
            links += [(x, y) for y in rest[near]]
            todo += list(rest[near])
            rest = rest[~near]
    return links


def fingerprint_links(fps: DataFrame) -> DataFrame:
    """Pairs ``u < v`` of distinct fingerprints that connect all linked ones; ``fps`` has distinct ``fp``."""
    masks = [sum(GROUPS[g] for g in half) for half in combinations(range(8), 4)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    cells = fps.withColumn("e", embedding(F.col("fp"))).select("fp", F.explode(F.transform(
        F.array(*(F.lit(m).cast("bigint") for m in signed)),
        lambda m: F.xxhash64(m, F.col("e").bitwiseAND(m)))).alias("cell"))
    crowded = (cells.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("cell"))).where("n > 1")
               .withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
               .withColumn("own", F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int"))
               .select("cell", "fp", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")))
    lists = crowded.groupBy("cell", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")) \
        .agg(F.collect_list("fp").alias("fps"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = b["fps"].offsets.to_numpy()
            fps = b["fps"].values.to_numpy().view(np.uint64)
            size = np.diff(at)
            two = at[:-1][size == 2]
            two = two[np.bitwise_count(fps[two] ^ fps[two + 1]) <= MAX_BITS]
            pairs = [np.stack([fps[two], fps[two + 1]], 1)]
            for k in np.flatnonzero(size > 2):
                own = fps[at[k]:at[k + 1]]
                if links := forest(own):
                    pairs.append(own[np.array(links)])
            p = np.sort(np.concatenate(pairs).view(np.int64), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(p[:, 0]), pa.array(p[:, 1])], ["u", "v"])

    return lists.select("fps").mapInArrow(link, "u bigint, v bigint").where("u <> v").distinct()


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, fp, component_id`` for every row; the component is its smallest doc_id.

    Documents are linked if their fingerprints differ in at most four bits,
    and grouped with all that links lead to. Null texts and texts without
    words have fingerprint 0, linked like any other; repeated rows agree.
    """
    found = saved(fingerprints(docs), "fingerprints")
    first = saved(found.groupBy("fp").agg(F.min("doc_id").alias("doc_id")), "fingerprints")
    linked = connected_components(saved(fingerprint_links(first.select("fp")), "links"))
    labelled = first.join(linked.select(F.col("node").alias("fp"), "component"), "fp", "left") \
        .withColumn("component", F.coalesce("component", "fp"))
    smallest = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    groups = labelled.join(smallest, "component").select("fp", "component_id")
    return found.join(groups, "fp").select("doc_id", "fp", "component_id")


def keep_one_each(docs: DataFrame) -> DataFrame:
    """``docs`` (any columns) with only the smallest doc_id of each group, and of rows that share it only one."""
    groups = duplicate_groups(docs).where("doc_id = component_id")
    kept = saved(groups.groupBy("doc_id").agg((F.count(F.lit(1)) > 1).alias("again")), "kept")
    of = lambda some: join_measured(docs, kept.where(some).select("doc_id"), "doc_id", "left_semi").select(docs.columns)
    if kept.where("again").isEmpty():
        return of("true")
    return of("not again").union(of("again").dropDuplicates(["doc_id"]))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (in hexadecimal) and group of every document."""
    groups = duplicate_groups(documents(spark, data_dir, "doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
