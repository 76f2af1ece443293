"""Katz backoff language model over a corpus, trained and evaluated in partitioned tables.

A word seen after its context gets its Good-Turing discounted share of the
context's count. What the discounts free goes to all other words, in
proportion to their probability in the context shortened by its first word,
and so on down to single words. The factor of that step, the backoff weight,
makes the probabilities of every context add up to 1.

The corpus is kept in blocks of texts as word numbers. For each order, blocks
send their distinct n-grams, as sorted hashes with training counts, to ranges
of the hash; each range adds up the counts and answers every block with the
totals. A frequent n-gram is thus sent once by each block, not once for each
time it occurs, and n-grams are never joined with texts row by row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialframe.llm.common import documents, saved
from socialframe.llm.packing import KEY_BITS, key_ranges, pack, unpack
from socialframe.llm.wordhash import byte_class, hashed_words, mixed

#: Words in a block, and n-grams of all blocks in a range of hashes, about.
BLOCK_WORDS, RANGE_WORDS = 1_500_000, 1_000_000
#: Counts up to this one have their own Good-Turing estimate; larger ones lose as much as it does.
LARGEST = 5
#: Hash values of the marks before the first and behind the last word.
START, END = np.uint64(1), np.uint64(2)


BLOCK = ("block bigint, docs bigint, doc_ids binary, held binary, lengths binary, "
         "words bigint, vocabulary binary, tokens bigint, codes binary")


def _block(number: int, parts: list[tuple]) -> dict:
    ids, held, lengths, hashes = (np.concatenate(x) for x in zip(*parts))
    vocabulary, codes = np.unique(hashes, return_inverse=True)
    return {"block": number, "docs": len(ids), "doc_ids": pack(ids), "held": pack(held.astype(np.uint8)), "lengths": pack(lengths),
            "words": len(vocabulary), "vocabulary": pack(np.diff(vocabulary, prepend=np.uint64(0))),
            "tokens": len(codes), "codes": pack(codes.astype(np.uint32))}


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number, parts, size = TaskContext.get().partitionId() << 32, [], 0
    for b in batches:
        ids, held = (b[c].to_numpy(zero_copy_only=False) for c in ("doc_id", "held"))
        for w in hashed_words(b["text"], byte_class(letters_only=False)):
            n = len(w.first) - 1
            # Every text gets a start and an end.
            hashes = np.insert(w.hashes, np.repeat(w.first, 2)[1:-1], np.tile([START, END], n))
            parts.append((ids[w.row:w.row + n], held[w.row:w.row + n], np.diff(w.first) + 2, hashes))
            size += len(hashes)
            if size >= BLOCK_WORDS:
                yield pa.RecordBatch.from_pylist([_block(number, parts)])
                number, parts, size = number + 1, [], 0
    if parts:
        yield pa.RecordBatch.from_pylist([_block(number, parts)])


class Grams:
    """The n-grams of a block: for each order the places of the last words, and keys."""

    def __init__(self, b: dict, order: int) -> None:
        self.lengths = unpack(b["lengths"], np.int64, b["docs"])
        self.held = unpack(b["held"], np.uint8, b["docs"]).astype(bool)
        self.doc = np.repeat(np.arange(b["docs"]), self.lengths)
        hashes = np.cumsum(unpack(b["vocabulary"], np.uint64, b["words"]))[unpack(b["codes"], np.uint32, b["tokens"])]
        self.first = np.cumsum(self.lengths) - self.lengths
        at = np.arange(len(hashes)) - np.repeat(self.first, self.lengths)
        self.keys, self.inside = [mixed(hashes) >> np.uint64(64 - KEY_BITS)], [np.ones(len(hashes), bool)]
        gram = hashes
        for n in range(1, order):
            gram = mixed(np.r_[np.uint64(0), gram[:-1]] * np.uint64(0x9E3779B97F4A7C15) + hashes + np.uint64(n))
            self.keys.append(gram >> np.uint64(64 - KEY_BITS))
            self.inside.append(at >= n)

    def distinct(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct keys of order ``n``, the place of one occurrence each, and every place's number among them."""
        where = np.flatnonzero(self.inside[n - 1])
        keys, one, number = np.unique(self.keys[n - 1][where], return_index=True, return_inverse=True)
        every = np.full(len(self.doc), -1)
        every[where] = number
        return keys, where[one], every


SENT = "n int, range int, block bigint, size bigint, keys binary, counts binary"
ANSWER = "n int, range int, block bigint, size bigint, totals binary, own binary, counted array<bigint>"


def _send(order: int, bits: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in (row for batch in batches for row in batch.to_pylist()):
            grams = Grams(b, order)
            for n in range(1, order + 1):
                keys, _, every = grams.distinct(n)
                counts = np.bincount(every[(every >= 0) & ~grams.held[grams.doc]], minlength=len(keys))
                yield pa.RecordBatch.from_pylist([
                    {"n": n, "range": r, "block": b["block"], "size": e - a, "keys": pack(np.diff(keys[a:e], prepend=np.uint64(0))),
                     "counts": pack(counts[a:e])} for r, a, e in key_ranges(keys, bits)], SENT_TYPES)
    return send


SENT_TYPES = pa.schema([("n", pa.int32()), ("range", pa.int32()), ("block", pa.int64()), ("size", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])
ANSWER_TYPES = pa.schema([("n", pa.int32()), ("range", pa.int32()), ("block", pa.int64()), ("size", pa.int64()),
                          ("totals", pa.binary()), ("own", pa.binary()), ("counted", pa.list_(pa.int64()))])


def _add_up(table: pa.Table) -> pa.Table:
    """Answer each block of a range with the totals of its keys, and whether it is the first to have them."""
    rows = table.to_pylist()
    keys = np.concatenate([np.cumsum(unpack(r["keys"], np.uint64, r["size"])) for r in rows])
    distinct, one, number = np.unique(keys, return_index=True, return_inverse=True)
    totals = np.zeros(len(distinct), np.int64)
    np.add.at(totals, number, np.concatenate([unpack(r["counts"], np.int64, r["size"]) for r in rows]))
    own = np.zeros(len(keys), np.uint8)
    own[one] = 1
    # How many n-grams, words and n-grams of each small count there are; the start mark is no word.
    real = totals[(distinct != mixed(np.array([START]))[0] >> np.uint64(64 - KEY_BITS)) | (rows[0]["n"] > 1)]
    counted = [int((real > 0).sum()), int(real.sum()), *(int((real == c).sum()) for c in range(1, LARGEST + 2))]
    out, at = [], 0
    for r in rows:
        e = at + r["size"]
        out.append({"n": r["n"], "range": r["range"], "block": r["block"], "size": r["size"],
                    "totals": pack(totals[number[at:e]]), "own": pack(own[at:e]), "counted": None if at else counted})
        at = e
    return pa.Table.from_pylist(out, ANSWER_TYPES)


def discounts(counted: list[int]) -> np.ndarray:
    """What is left of the counts 0 to ``LARGEST``, by Good-Turing where the counts of counts allow it."""
    left = [0.0]
    for c in range(1, LARGEST + 1):
        these, next_ = counted[1 + c], counted[2 + c]
        turing = (c + 1) * next_ / these if these else 0
        left.append(turing if 0 < turing < c else c - 0.5)
    return np.array(left)


def _discounted(totals: np.ndarray, left: np.ndarray) -> np.ndarray:
    return np.where(totals > LARGEST, totals - (LARGEST - left[-1]), left[np.minimum(totals, LARGEST)])


SCORES = ("row string, doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double, "
          "range int, size bigint, contexts binary, free binary, taken binary, open array<bigint>, times array<bigint>")
SCORE_TYPES = pa.schema([
    ("row", pa.string()), ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
    ("base_score", pa.float64()), ("score", pa.float64()), ("range", pa.int32()), ("size", pa.int64()), ("contexts", pa.binary()),
    ("free", pa.binary()), ("taken", pa.binary()), ("open", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))])


def _score(order: int, bits: int, counted: dict[int, list[int]]):
    left = {n: discounts(c) for n, c in counted.items()}
    kinds, total = counted[1][0], counted[1][1]
    # Words never seen in training share what the discounts free.
    seen_mass = (left[1][1:] * counted[1][2:2 + LARGEST]).sum() + (
        total - sum(c * counted[1][1 + c] for c in range(1, LARGEST + 1))
        - (LARGEST - left[1][-1]) * (kinds - sum(counted[1][2:2 + LARGEST])))
    unknown = 1 - seen_mass / total if total else 1.0

    def score(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        b = blocks.to_pylist()[0]
        grams = Grams(b, order)
        answers = sorted(answers.to_pylist(), key=lambda a: (a["n"], a["range"]))
        size, doc = len(grams.doc), grams.doc
        told = np.ones(size, bool)
        told[grams.first] = False  # start marks are no words
        lower, lower_seen, score_, queries, context = None, None, None, [], {}
        for n in range(1, order + 1):
            keys, one, every = grams.distinct(n)
            own = [a for a in answers if a["n"] == n]
            totals = np.concatenate([unpack(a["totals"], np.int64, a["size"]) for a in own])
            first = np.concatenate([unpack(a["own"], np.uint8, a["size"]) for a in own]).astype(bool)
            count = np.where(every >= 0, totals[every], 0)
            if n == 1:
                known = count
                share = np.where(count > 0, _discounted(count, left[1]) / max(total, 1), unknown)
                score_ = np.log10(share, where=told, out=np.zeros(size))
            else:
                before = np.r_[0, previous[:-1]]
                seen = (count > 0) & told
                share = np.where(seen, _discounted(count, left[n]) / np.maximum(before, 1), 0)
                # Seen after the context: its own share. Not seen after a known context: backed off, by a weight found later.
                score_[seen] = np.log10(share[seen])
                off = np.flatnonzero(~seen & told & grams.inside[n - 1] & (before > 0))
                queries.append((doc[off], grams.keys[n - 2][off - 1]))
                mine = one[first & (totals > 0)]
                ctx, number = np.unique(grams.keys[n - 2][mine - 1], return_inverse=True)
                free = np.bincount(number, (count[mine] - _discounted(count[mine], left[n])) / before[mine], len(ctx))
                context[n] = ctx, free, np.bincount(number, lower[mine], len(ctx))
            lower, previous = share, count
        add = lambda x: np.add.reduceat(np.where(told, x, 0), grams.first)
        base = add(np.log10((known + 0.1) / (total + 0.1 * (kinds + 1))))
        per_doc = [[] for _ in grams.lengths]
        which, keys = (np.concatenate(x) for x in zip(*queries)) if queries else (np.zeros(0, int), np.zeros(0, np.uint64))
        order_ = np.argsort(which, kind="stable")
        cut = np.searchsorted(which[order_], np.arange(len(per_doc) + 1))
        ids, words, score_, known_ = unpack(b["doc_ids"], np.int64, b["docs"]), add(np.ones(size)), add(score_), add(known > 0)
        out = []
        for i in range(len(ids)):
            open_, times = np.unique(keys[order_[cut[i]:cut[i + 1]]], return_counts=True)
            out.append({"row": f"{b['block']}:{i}", "doc_id": int(ids[i]), "held_out": bool(grams.held[i]), "n_tokens": int(words[i]),
                        "n_known": int(known_[i]), "base_score": float(base[i]), "score": float(score_[i]),
                        "open": open_.astype(np.int64), "times": times})
        for ctx, free, taken in context.values():
            out += [{"range": r, "size": e - a, "contexts": pack(np.diff(ctx[a:e], prepend=np.uint64(0))),
                     "free": pack(free[a:e]), "taken": pack(taken[a:e])} for r, a, e in key_ranges(ctx, bits)]
        return pa.Table.from_pylist(out, SCORE_TYPES)
    return score


def _weights(table: pa.Table) -> pa.Table:
    """Backoff weights of the contexts in a range: what discounts free, over what the words not seen have lower down."""
    rows = table.to_pylist()
    keys, number = np.unique(np.concatenate([np.cumsum(unpack(r["contexts"], np.uint64, r["size"])) for r in rows]), return_inverse=True)
    free, taken = (np.bincount(number, np.concatenate([unpack(r[c], np.float64, r["size"]) for r in rows])) for c in ("free", "taken"))
    return pa.table({"context": keys.astype(np.int64), "weight": np.log10(free / (1 - taken))})


def score_texts(docs: DataFrame, order: int = 2) -> DataFrame:
    """Log10 probability of every text of ``docs`` (``doc_id, text, held``) under a model of those not ``held``.

    Texts are words, in any case, and an end. Returns ``doc_id, held_out,
    n_tokens, n_known`` (seen in training), ``train_tokens, base_score`` (each
    word by itself, 0.1 added to its count) and ``score``. Null and blank
    texts consist of an end. Rows that repeat an id are texts of their own.
    Without training texts every word is unknown and has probability 1.
    """
    blocks = saved(docs.select(F.col("doc_id").cast("bigint"), "held", "text").mapInArrow(_to_blocks, BLOCK), "ngrams")
    words = blocks.agg(F.sum("tokens")).first()[0] or 0
    bits = max(0, (words // RANGE_WORDS).bit_length())
    answers = saved(blocks.mapInArrow(_send(order, bits), SENT).groupBy("n", "range").applyInArrow(_add_up, ANSWER), "ngrams")
    counted = {n: [0] * (LARGEST + 3) for n in range(1, order + 1)}
    sums = [F.sum(F.get("counted", F.lit(i))).alias(str(i)) for i in range(LARGEST + 3)]
    for row in answers.where("counted is not null").groupBy("n").agg(*sums).collect():  # a row for each order
        counted[row[0]] = list(row)[1:]
    found = saved(blocks.groupBy("block").cogroup(answers.drop("counted").groupBy("block"))
                  .applyInArrow(_score(order, bits, counted), SCORES), "ngrams")
    weights = (found.where("contexts is not null").select("range", "size", "contexts", "free", "taken")
               .groupBy("range").applyInArrow(_weights, "context bigint, weight double"))
    texts = found.where("row is not null")
    backed_off = (texts.select("row", F.explode(F.arrays_zip("open", "times")).alias("o"))
                  .select("row", F.col("o.open").alias("context"), F.col("o.times").alias("times")).join(weights, "context")
                  .groupBy("row").agg(F.sum(F.col("weight") * F.col("times")).alias("more")))
    return texts.join(backed_off, "row", "left").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(int(counted[1][1])).cast("bigint").alias("train_tokens"), "base_score",
        (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by a model of nine tenths of them, chosen by a checksum of the id."""
    docs = documents(spark, data_dir, "doc_id", "text")
    return score_texts(docs.withColumn("held", F.crc32(F.col("doc_id").cast("string")) % 10 == 0))
