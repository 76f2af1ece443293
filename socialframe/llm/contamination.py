"""Find benchmark items inside documents: a MinHash containment search, partitioned by item size.

A document contains an item if it has at least 80 % of the item's distinct
five-word shingles. A document of any length that misses at most m shingles
of an item has one of the m + 1 with the smallest hashes. These minima are
the item's signature; m follows from the largest item of its size class, so
no contained item is missed, however long the document. Documents that hold a
shingle of some signature are then compared with all shingles of the item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialframe.llm.common import documents, join_measured, saved
from socialframe.llm.wordhash import byte_class, hashed_words

WORDS, SHARE = 5, 0.8
#: Items are searched for in blocks, each sent to every task: a few MB at this many items.
BLOCK_ITEMS = 5000


class ItemIndex:
    """Shingles and signatures of one block of items."""

    def __init__(self, ids: list, texts: list[str]) -> None:
        self.ids = ids
        self.shingles: list[np.ndarray] = []
        for words in hashed_words(pa.array(texts, pa.string()), byte_class(letters_only=True)):
            hashes, doc = words.shingles(WORDS)
            cut = np.searchsorted(doc, np.arange(len(words.first)))
            self.shingles += [np.unique(hashes[a:b]) for a, b in zip(cut[:-1], cut[1:])]
        signature = [(h, i) for i, s in enumerate(self.shingles) for h in s[:self.minima(len(s))]]
        self.key = np.array([h for h, _ in signature], np.uint64)
        order = np.argsort(self.key, kind="stable")
        self.key, self.item = self.key[order], np.array([i for _, i in signature], np.int64)[order]

    @staticmethod
    def minima(size: int) -> int:
        """Signature length for items whose sizes share the highest bit with ``size``."""
        largest = (1 << int(size).bit_length()) - 1
        return int(largest * (1 - SHARE) + 1e-9) + 1

    def contained(self, hashes: np.ndarray, doc: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Document, item and shared shingles wherever the share is reached; ``doc`` is sorted."""
        if not len(self.key):
            return
        low, high = np.searchsorted(self.key, hashes), np.searchsorted(self.key, hashes, "right")
        hit = np.flatnonzero(high > low)
        pairs = {(int(doc[h]), int(i)) for h in hit for i in self.item[low[h]:high[h]]}
        own, last = None, -1
        for d, i in sorted(pairs):
            if d != last:
                own, last = hashes[np.searchsorted(doc, d):np.searchsorted(doc, d, "right")], d
            shared = int(np.isin(self.shingles[i], own).sum())
            if shared >= SHARE * len(self.shingles[i]) - 1e-9:
                yield d, i, shared


def _blocks(benchmark: DataFrame) -> Iterator[ItemIndex]:
    ids, texts = [], []
    for item in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        ids.append(item.item_id)
        texts.append(item.text)
        if len(ids) == BLOCK_ITEMS:
            yield ItemIndex(ids, texts)
            ids, texts = [], []
    yield ItemIndex(ids, texts)


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, shared, shingles, containment`` for every item that a document contains.

    Case and punctuation don't count. A text of fewer than five words is one
    shingle, so such an item is only found in a document of the same words.
    Null texts and texts without words contain nothing and are in nothing.
    Rows that repeat an id are searched like any other.
    """
    kind = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id bigint, item_id {kind}, shared bigint, shingles bigint"
    found = []
    for index in _blocks(benchmark):
        def search(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for b in batches:
                out = []
                for words in hashed_words(b["text"], byte_class(letters_only=True)):
                    out += [(b["doc_id"][words.row + d].as_py(), index.ids[i], shared, len(index.shingles[i]))
                            for d, i, shared in index.contained(*words.shingles(WORDS))]
                if out:
                    yield pa.RecordBatch.from_pylist([dict(zip(("doc_id", "item_id", "shared", "shingles"), x)) for x in out])

        found.append(docs.select("doc_id", "text").mapInArrow(search, schema))
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every.withColumn("containment", F.col("shared") / F.col("shingles"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` (any columns) without the documents that contain a benchmark item."""
    found = saved(find_items(docs, benchmark).select("doc_id").distinct(), "leaks")
    return join_measured(docs, found, "doc_id", "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return find_items(documents(spark, data_dir, "doc_id", "text"),
                      spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))
