"""Find the best-scoring documents for each query text, reading as little of the index as the scores allow.

The documents are indexed in shards. A shard's index lists, for each term, the
documents that hold it. To search a shard, each term's list is sorted by what the
term adds to a document's score, and read from the top, for a query's terms in
step. A document's score then lies between what was read for it and that plus the
last values read in the lists where it hasn't shown up yet. Reading goes on
until the scores of all documents that can still be among the best are exact, ties included.

Every shard answers every query, with the best scores of earlier shards as
a floor, and gives its best few. So no list of a frequent term is ever moved or held whole.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from socialframe.llm.common import documents, saved
from socialframe.llm.packing import pack, unpack
from socialframe.llm.wordhash import byte_class, hashed_words

#: Words of a shard, unless a single document has more.
SHARD_WORDS = 1 << 22
#: Bytes of query texts that are searched for at once.
QUERY_BYTES = 1 << 23
#: Entries read from each list at first, and the factor by which each further step reads on.
FIRST_READ, READ_ON = 64, 4

INDEX = "ids binary, sizes binary, n bigint, terms binary, df binary, n_terms bigint, docs binary, tf binary, n_entries bigint"


def _shard(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """The index of some texts, given as doc_ids, their numbers of terms, and the terms' hashes in order."""
    ids, sizes, h = (np.concatenate([f[i] for f in found]) for i in range(3))
    order = np.argsort(h, kind="stable")
    h, doc = h[order], np.repeat(np.arange(len(ids), dtype=np.int32), sizes)[order]
    new_term = np.r_[True, h[1:] != h[:-1]]
    entry = np.flatnonzero(new_term | np.r_[True, doc[1:] != doc[:-1]])
    term = np.flatnonzero(new_term[entry])
    tf, df = np.diff(np.r_[entry, len(h)]).astype(np.int32), np.diff(np.r_[term, len(entry)]).astype(np.int32)
    values = [pack(ids), pack(sizes), len(ids), pack(h[entry][term]), pack(df), len(df), pack(doc[entry]), pack(tf), len(tf)]
    return pa.RecordBatch.from_arrays([pa.array([v]) for v in values], [c.split()[0] for c in INDEX.split(", ")])


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found, size = [], 0
    for b in batches:
        ids = b["doc_id"].to_numpy()
        for words in hashed_words(b["text"], byte_class(letters_only=True)):
            n = np.diff(words.first)
            some = np.flatnonzero(n)
            found.append((ids[words.row + some], n[some], words.hashes))
            size += len(words.hashes)
            if size >= SHARD_WORDS:
                yield _shard(found)
                found, size = [], 0
    if size:
        yield _shard(found)


def index_documents(docs: DataFrame) -> DataFrame:
    """The index of ``docs``, one row for each shard; write it to search it more than once.

    Terms are runs of letters, digits and non-ASCII characters, A-Z in lower case,
    kept as 64-bit hashes. Documents without a term or a doc_id are left out; rows that share a
    doc_id are documents of their own.
    """
    return docs.select(F.col("doc_id").cast("bigint"), "text").where("doc_id is not null").mapInArrow(_index, INDEX)


def _terms(texts: list[str | None]) -> list[np.ndarray]:
    """The hashes of each text's terms, repeats included."""
    return [words.hashes[words.first[i]:words.first[i + 1]]
            for words in hashed_words(pa.array(texts, pa.string()), byte_class(letters_only=True)) for i in range(len(words.first) - 1)]


def best_scores(lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, k: int, floor: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Documents that may be among the ``k`` best with ``floor`` at least, their exact scores, and the entries read.

    ``lists`` has, for each term, documents and what it adds to their scores, highest first.
    """
    low, read = np.zeros(n_docs, np.int64), 0
    done, depth = 0, FIRST_READ
    while True:
        for docs, adds in lists:
            low[docs[done:depth]] += adds[done:depth]
            read += len(docs[done:depth])
        # What a document may still gain: the next value of every list it hasn't been seen in.
        ahead = [int(adds[depth]) if depth < len(adds) else 0 for _, adds in lists]
        gain = np.full(n_docs, sum(ahead))
        for (docs, _), most in zip(lists, ahead):
            if most:
                gain[docs[:depth]] -= most
        least = max(floor, 1, int(np.partition(low, -k)[-k]) if n_docs >= k else 1)
        open_ = np.flatnonzero(low + gain >= least)
        if not gain[open_].any():
            return open_, low[open_], read
        done, depth = depth, depth * READ_ON


def _search(index: DataFrame, queries: list[tuple[int, str | None]], k: int) -> DataFrame:
    """``query`` (place in ``queries``), ``doc_id`` and ``score``: the best documents found by each task."""
    terms = [Counter(t.tolist()) for t in _terms([text for _, text in queries])]
    wanted = np.array(sorted(set().union(*terms)), np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df, docs, length = np.zeros(len(wanted), np.int64), 0, 0
        for b in batches:
            for row in b.to_pylist():
                held = unpack(row["terms"], np.uint64, row["n_terms"])
                _, at, place = np.intersect1d(wanted, held, assume_unique=True, return_indices=True)
                df[at] += unpack(row["df"], np.int32, row["n_terms"])[place]
                docs += row["n"]
                length += int(unpack(row["sizes"], np.int64, row["n"]).sum())
        used = np.flatnonzero(df)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-2, -1, used]), pa.array(np.r_[docs, length, df[used]])], ["term", "n"])

    counts = dict(index.select("sizes", "n", "terms", "df", "n_terms").mapInArrow(count, "term bigint, n bigint")
                  .groupBy("term").agg(F.sum("n")).collect())  # at most one row for each term of the queries
    n_docs, length = counts.get(-2, 0), counts.get(-1, 0)
    weight = {int(wanted[i]): math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for i, df in counts.items() if i >= 0}
    sought = [[(t, times * weight[t]) for t, times in q.items() if weight.get(t)] for q in terms]
    weighty = np.array(sorted({t for q in sought for t, _ in q}), np.uint64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in sought]  # score and minus doc_id
        for b in batches:
            for row in b.to_pylist():
                ids, sizes = unpack(row["ids"], np.int64, row["n"]), unpack(row["sizes"], np.int64, row["n"])
                held, df = unpack(row["terms"], np.uint64, row["n_terms"]), unpack(row["df"], np.int32, row["n_terms"])
                docs, tf = unpack(row["docs"], np.int32, row["n_entries"]), unpack(row["tf"], np.int32, row["n_entries"])
                m = 25 + 75 * sizes * n_docs // length
                end = np.cumsum(df, dtype=np.int64)
                lists = {}
                for t, i in zip(*(x.tolist() for x in np.intersect1d(weighty, held, assume_unique=True, return_indices=True)[::2])):
                    some = slice(end[i] - df[i], end[i])
                    f = tf[some].astype(np.int64)
                    adds = 1_000_000_000 * f // (1000 * f + 8 * m[docs[some]])
                    order = np.argsort(-adds)
                    lists[t] = docs[some][order], adds[order]
                for q, query in enumerate(sought):
                    present = [(lists[t][0], lists[t][1] * w) for t, w in query if t in lists]
                    if present:
                        floor = best[q][-1][0] if len(best[q]) == k else 1
                        found, score, _ = best_scores(present, len(ids), k, floor)
                        best[q] = sorted([*best[q], *zip(score.tolist(), (-ids[found]).tolist())], reverse=True)[:k]
        flat = [(q, -i, s) for q, found in enumerate(best) for s, i in found]
        yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in flat], pa.int64()) for i in range(3)], ["query", "doc_id", "score"])

    return index.mapInArrow(search, "query bigint, doc_id bigint, score bigint")


def search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id``, ``score``: the ``k`` best documents for each of ``queries`` (``item_id``, ``text``).

    With N documents and L terms in all, a term in df documents weighs
    w = floor(1000 ln((2N + 2) / (2df + 1))). A document of n terms that holds it tf
    times gains w (10^9 tf div (1000 tf + 8m)), m being 25 + 75nN div L, each time the query has it. Equal scores
    rank by doc_id; documents with score 0 are left out, so a null or empty query finds none.
    A row that repeats another changes nothing; texts that share an item_id are ranked apart.
    """
    queries = queries.select("item_id", "text").where("text is not null").distinct()
    item_type = queries.schema["item_id"].dataType.simpleString()
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, found = size // QUERY_BYTES + 1, []
    for i in range(blocks):
        block = [tuple(r) for r in queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).collect()]
        if block:
            names = queries.sparkSession.createDataFrame([(q, item) for q, (item, _) in enumerate(block)], f"query bigint, item_id {item_type}")
            order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
            ranked = _search(index, block, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            found.append(saved(ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"), "ranked"))
    if not found:
        return queries.sparkSession.createDataFrame([], f"item_id {item_type}, rank int, doc_id bigint, score bigint")
    return reduce(DataFrame.union, found)


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each item of the ``benchmark`` table best."""
    index = saved(index_documents(documents(spark, data_dir, "doc_id", "text")), "index")
    return search(index, spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))
