"""Count the tokens of documents as a tokenizer file defines them, huge documents in parallel.

Most documents are encoded whole. A huge one is cut into chunks that overlap,
which separate tasks encode, each from its own start. A chunk's first tokens may be
wrong, because it begins anywhere. But a tokenizer finds words from left to
right and encodes each by itself. So once a word begins at the same character
in both encodings of an overlap, they agree from there on, and
the document's tokens are the left chunk's up to that word and the right
chunk's from it. Where an overlap has no such word, the document is cut
anew into larger chunks with wider overlaps, at last into one.

This holds for tokenizers that split texts into words by patterns which don't
look back, and not further ahead than ``AHEAD`` characters.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialframe.llm.common import documents, join_measured, saved

#: Characters of a chunk, and of its overlap with the next one. Longer documents are cut.
CHUNK, OVERLAP = 1 << 16, 1 << 10
#: Chunks and overlaps grow by this factor where an overlap has no common word.
WIDER = 8
#: A word counts as begun only with so many characters behind it, so that the chunk's end can't have changed it.
AHEAD = 64
#: Texts are encoded in lists of about so many characters.
LIST_CHARS = 1 << 19


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _lists(texts: list[str]) -> Iterator[list[str]]:
    """``texts`` in order, in lists of about ``LIST_CHARS``."""
    found, size = [], 0
    for text in texts:
        found.append(text)
        size += len(text)
        if size >= LIST_CHARS:
            yield found
            found, size = [], 0
    if found:
        yield found


def _digest(text: str) -> bytes:
    return hashlib.sha256(text.encode()).digest()


def cut(text: str, chunk: int, overlap: int) -> list[str]:
    """Chunks of ``chunk`` characters, each with the first ``overlap`` ones of the next."""
    return [text[i:i + chunk + overlap] for i in range(0, max(len(text), 1), chunk)]


def seams(encoding, part: int, parts: int, chunk: int, overlap: int) -> Iterator[tuple[int, int, int]]:
    """Where words begin in the overlaps of chunk ``part``: the seam, the place in its overlap, the tokens before.

    Seam i lies before chunk i. Tokens count with a minus in the chunk behind it.
    The last chunk also gives all its tokens, as seam 0. So the tokens of
    a document are the sum over its seams, each at a place that both sides name.
    """
    word = np.array(encoding.word_ids, np.int64)
    first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]]) if len(word) else word
    at, index = np.unique(np.array(encoding.offsets, np.int64).reshape(-1, 2)[first, 0], return_index=True)
    before = first[index]
    if part:
        inside = (at > 0) & (at < overlap)
        yield from zip([part] * int(inside.sum()), at[inside].tolist(), (-before[inside]).tolist())
    if part == parts - 1:
        yield 0, 0, len(word)
    else:
        inside = (at > chunk) & (at < chunk + overlap - AHEAD)
        yield from zip([part + 1] * int(inside.sum()), (at[inside] - chunk).tolist(), before[inside].tolist())


def _long_counts(docs: DataFrame, definition, chunk: int, overlap: int, todo: DataFrame | None) -> DataFrame:
    """Per distinct text of ``docs``, or those in ``todo``: ``digest``, ``n_tokens``, and whether every seam was ``closed``."""
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for text in b["text"]:
                text = text.as_py()
                found = cut(text, chunk, overlap)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_digest(text)] * len(found)), pa.array(range(len(found)), pa.int32()),
                     pa.array([len(found)] * len(found), pa.int32()), pa.array(found)], ["digest", "part", "parts", "text"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        for b in batches:
            row = 0
            for texts in _lists(b["text"].to_pylist()):
                for encoding in tokenizer.encode_batch(texts, add_special_tokens=False):
                    part, parts = b["part"][row].as_py(), b["parts"][row].as_py()
                    found = list(seams(encoding, part, parts, chunk, overlap))
                    seam, at, n = zip(*found) if found else ((), (), ())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([b["digest"][row].as_py()] * len(found), pa.binary()), pa.array([parts] * len(found), pa.int32()),
                         pa.array(seam, pa.int32()), pa.array(at, pa.int64()), pa.array(n, pa.int64())],
                        ["digest", "parts", "seam", "at", "n"])
                    row += 1

    found = docs.mapInArrow(chunks, "digest binary, part int, parts int, text string")
    if todo is not None:
        found = join_measured(found, todo, "digest", "left_semi")
    marks = (found.dropDuplicates(["digest", "part"])
             .mapInArrow(encode, "digest binary, parts int, seam int, at bigint, n bigint"))
    common = (marks.groupBy("digest", "parts", "seam", "at").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("sides"))
              .where("sides = 2 or seam = 0"))
    closed = common.groupBy("digest", "parts", "seam").agg(F.min_by("n", "at").alias("n"))
    return (closed.groupBy("digest", "parts").agg(F.sum("n").alias("n_tokens"), F.count(F.lit(1)).alias("seams"))
            .select("digest", "n_tokens", (F.col("seams") == F.col("parts")).alias("closed")))


def token_counts(docs: DataFrame, tokenizer_file: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``doc_id``, ``n_bytes`` (in UTF-8) and ``n_tokens`` for every row of ``docs``.

    ``tokenizer_file`` is a JSON file of the ``tokenizers`` library. Tokens are
    counted as it encodes the whole text, without the tokens it adds at the ends. A null
    text counts as empty; repeated rows and rows without a doc_id are counted like any other.
    """
    if overlap <= AHEAD or chunk < overlap:
        raise ValueError(f"chunks must be as long as their overlaps, and these longer than {AHEAD}")
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        for b in batches:
            texts = b["text"]
            huge = pc.greater(pc.utf8_length(texts), chunk)
            n = []
            for some in _lists(pc.if_else(huge, "", texts).to_pylist()):
                n += [len(e) for e in tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            digest = [_digest(t.as_py()) if h.as_py() else None for t, h in zip(texts, huge)]
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], pc.binary_length(texts).cast(pa.int64()), pa.array(n, pa.int64()), pa.array(digest, pa.binary())],
                ["doc_id", "n_bytes", "n_tokens", "digest"])

    docs = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    counted = saved(docs.mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint, digest binary"), "tokens")
    short, huge = counted.where("digest is null").drop("digest"), counted.where("digest is not null").drop("n_tokens")
    done, todo = [], None
    texts = docs.where(F.length("text") > chunk).select("text")
    while not (huge if todo is None else todo).isEmpty():
        found = saved(_long_counts(texts, definition, chunk, overlap, todo), "tokens")
        done.append(found.where("closed").drop("closed"))
        todo = found.where("not closed").select("digest")
        chunk, overlap = chunk * WIDER, overlap * WIDER
    if not done:
        return short
    every = join_measured(huge, reduce(DataFrame.union, done), "digest")
    return short.union(every.select(short.columns))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens.

    The tokenizer defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts(documents(spark, data_dir, "doc_id", "text"), path).withColumn("over_limit", F.col("n_tokens") > limit)
