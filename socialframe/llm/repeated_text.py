"""Remove long passages that occur more than once anywhere in a corpus, byte for byte.

Every byte covered by a 400-byte string (a window) that also starts somewhere
else goes. Repeats are found in a sorted array of suffixes. One suffix in
about 170 is enough:

1. Of all 64-byte strings inside a window, the one with the smallest hash is
   its anchor. Equal windows have equal anchors at the same place. The windows
   of one anchor follow each other and make up a patch of text.
2. Patches that occur twice are repeated as a whole, and only one of them goes
   on. Patches whose anchor occurs in no other patch have no repeated window.
3. For the rest, tasks sort the suffixes that start at anchors and exchange
   them as front-coded runs, which loser trees merge. Neighbours in the merged
   order tell how far suffixes agree behind the anchor. Windows are equal if
   they agree so far, and in what stands before the anchor.

An anchor with very many patches is not merged in one task. Its patches are
halved, and the halves start again at step 2 with the longer string that all
their windows share in place of the anchor, down to single windows if need be.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialframe.llm.common import documents, join_measured, saved
from socialframe.llm.packing import pack, unpack
from socialframe.llm.suffix_merge import LoserTree, front_coded
from socialframe.llm.wordhash import BASE, byte_values, mixed, pieces, range_hashes, text_buffer

LENGTH, ANCHOR = 400, 64
#: Suffixes in a run before it is cut by ranges, and in a range of the merge, about.
RUN_SUFFIXES, RANGE_SUFFIXES = 50_000, 50_000
#: Anchors with more distinct patches than this have them halved.
MOST_PATCHES = 100_000
#: A patch: where its anchor is, how far before that it starts, and its size; hashes of what its windows share and of all of it.
PATCH = "row bigint, place bigint, before int, size int, core bigint, whole bigint"


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of ``x[i:i + width]`` for each i, in linear time."""
    rows = np.full((len(x) + 2 * width - 1) // width * width, 2**64 - 1, np.uint64)
    rows[:len(x)] = x
    rows = rows.reshape(-1, width)
    forward, back = np.minimum.accumulate(rows, 1).ravel(), np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(back[:len(x)], forward[width - 1:width - 1 + len(x)])


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edge = np.diff(np.r_[False, flags, False].astype(np.int8))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def _patches(rows: np.ndarray, shift: np.ndarray, place: np.ndarray, start: np.ndarray, end: np.ndarray,
             core: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    whole = mixed(range_hashes(values, start, end) ^ (place - start).astype(np.uint64))
    return pa.RecordBatch.from_arrays(
        [pa.array(rows), pa.array(place - shift), pa.array((place - start).astype(np.int32)), pa.array((end - start).astype(np.int32)),
         pa.array(core.view(np.int64)), pa.array(whole.view(np.int64))], ["row", "place", "before", "size", "core", "whole"])


def _find_patches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        data, at = text_buffer(b["text"])
        rows = b["row"].to_numpy()
        for i, j in pieces(at):
            offsets = at[i:j + 1] - at[i]
            window = np.zeros(offsets[-1], bool)
            for a, e in zip(offsets[:-1], offsets[1:]):
                window[a:max(a, e - LENGTH + 1)] = True
            if not window.any():
                continue
            values = byte_values(any_case=False)[data[at[i]:at[j]]]
            start = np.arange(len(values) - ANCHOR + 1)
            h = range_hashes(values, start, start + ANCHOR)
            # Half a hash and the place in one number: the first of equal ones is the least.
            low = np.uint64(2**32 - 1)
            least = _sliding_min((h & ~low) | start.astype(np.uint64), LENGTH - ANCHOR + 1) & low
            anchor = np.where(window[:len(h)], least.astype(np.int64), -1)
            edge = np.flatnonzero(np.diff(anchor, prepend=-2, append=-2))
            a, e = edge[:-1], edge[1:]
            a, e = a[anchor[a] >= 0], e[anchor[a] >= 0]
            doc = np.searchsorted(offsets, a, "right") - 1
            yield _patches(rows[i + doc], offsets[doc], anchor[a], a, e + LENGTH - 1, h[anchor[a]], values)


def _halve(width: int) -> Callable:
    """Cut patches where the distance of a window's start from the anchor is a multiple of ``width``."""
    def halve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            data, at = text_buffer(b["text"])
            for i in range(len(b)):
                values = byte_values(any_case=False)[data[at[i]:at[i + 1]]]
                cut = [(p["place"], cell, max(low, cell * width), min(p["before"], cell * width + width - 1))
                       for p in b["patches"][i].as_py() for low in [p["before"] - p["size"] + LENGTH]
                       for cell in range(low // width, p["before"] // width + 1)]
                place, cell, low, high = np.array(cut, np.int64).T
                core = range_hashes(values, place - cell * width, place - cell * width - width + 1 + LENGTH)
                yield _patches(np.full(len(place), b["row"][i].as_py()), np.zeros(len(place), np.int64), place, place - high,
                               place - low + LENGTH, mixed(core ^ cell.astype(np.uint64)), values)
    return halve


RUN = "range int, suffixes int, rows binary, places binary, before binary, sizes binary, shared binary, bytes bigint, data binary"


def _sort_suffixes(ranges: int) -> Callable:
    """Front-coded runs of the suffixes at anchors, cut by ranges of the anchor; what stands before follows backwards."""
    def run(suffixes: list[tuple]) -> Iterator[pa.RecordBatch]:
        suffixes.sort(key=lambda s: s[:2])
        cut = np.flatnonzero(np.diff([-1, *(s[0] for s in suffixes), ranges])).tolist()
        for a, e in zip(cut[:-1], cut[1:]):
            number, text, before, row, place = zip(*suffixes[a:e])
            shared, rest = zip(*front_coded(text))
            data = np.frombuffer(b"".join(rest + before), np.uint8)
            numbers = [pack(np.array(x, np.int64)) for x in (row, place, list(map(len, before)), list(map(len, text)), shared)]
            yield pa.RecordBatch.from_pylist([dict(zip(
                ("range", "suffixes", "rows", "places", "before", "sizes", "shared", "bytes", "data"),
                (number[0], e - a, *numbers, len(data), pack(data))))], schema)

    schema = pa.schema([("range", pa.int32()), ("suffixes", pa.int32()), *((c, pa.binary()) for c in ("rows", "places", "before", "sizes", "shared")),
                        ("bytes", pa.int64()), ("data", pa.binary())])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suffixes = []
        for b in batches:
            data, at = text_buffer(b["text"])
            for i in range(len(b)):
                row = b["row"][i].as_py()
                for p in b["patches"][i].as_py():
                    place = at[i] + p["place"]
                    start = place - p["before"]
                    suffixes.append((p["core"] % ranges, data[place:start + p["size"]].tobytes(), data[start:place][::-1].tobytes(), row, p["place"]))
                if len(suffixes) >= RUN_SUFFIXES:
                    yield from run(suffixes)
                    suffixes = []
        if suffixes:
            yield from run(suffixes)
    return sort


def repeated_windows(shared: np.ndarray, sizes: np.ndarray, before: np.ndarray, left: np.ndarray) -> np.ndarray:
    """For sorted suffixes, which of their windows are repeated, by the distance of the window's start from the anchor.

    ``shared`` is the common prefix with the suffix before. ``left`` has the
    bytes before each anchor, backwards, one row for each distance.
    """
    found = np.zeros((len(shared), len(left) + 1), bool)
    h = np.zeros(len(shared), np.uint64)
    for k in range(len(left) + 1):
        if k:
            h = h * np.uint64(BASE) + byte_values(any_case=False)[left[k - 1]]
        own = np.flatnonzero((LENGTH - sizes <= k) & (k <= before))
        # Suffixes that agree up to the window's end have the same number.
        same = np.cumsum(shared < LENGTH - k)[own].astype(np.uint64)
        key = mixed(h[own] ^ mixed(same))
        order = np.argsort(key)
        twin = np.flatnonzero(key[order][1:] == key[order][:-1])
        found[own[order[twin]], k] = found[own[order[twin + 1]], k] = True
    return found


def _coded(data: bytes, shared: list[int], ends: list[int]) -> Iterator[tuple[int, bytes]]:
    for n, a, e in zip(shared, [0, *ends], ends):
        yield n, data[a:e]


def _merge(table: pa.Table) -> pa.Table:
    """Merge the runs of a range; spans of repeated windows, as first and end byte in the text of a row."""
    columns, runs, lefts = [], [], []
    for r in table.to_pylist():
        own = np.stack([unpack(r[c], np.int64, r["suffixes"]) for c in ("rows", "places", "before", "sizes", "shared")])
        data = unpack(r["data"], np.uint8, r["bytes"]).tobytes()
        ends = np.cumsum(own[3] - own[4])
        runs.append(_coded(data, own[4].tolist(), ends.tolist()))
        lefts.append(np.frombuffer(data, np.uint8)[ends[-1]:])
        columns.append(own)
    source, shared = np.array(list(LoserTree(runs))).T
    # Runs keep their order in the merge, so a stable sort by run tells where each suffix came from.
    order = np.empty(len(source), np.int64)
    order[np.argsort(source, kind="stable")] = np.arange(len(source))
    row, place, before, sizes, _ = np.concatenate(columns, axis=1)
    left = np.zeros((len(before), before.max()), np.uint8)
    left[np.arange(before.max()) < before[:, None]] = np.concatenate(lefts)
    row, place = row[order], place[order]
    found = repeated_windows(shared, sizes[order], before[order], np.ascontiguousarray(left[order].T))
    width = found.shape[1] + 1  # a gap keeps the suffixes apart
    a, e = _runs(np.pad(found, ((0, 0), (0, 1))).ravel())
    s = a // width
    return pa.table({"row": row[s], "start": place[s] - (e - 1) % width, "end": place[s] - a % width + LENGTH})


def _join_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Make one span of those that touch or overlap, in lists sorted by start."""
    for b in batches:
        row = np.repeat(np.arange(len(b)), pa.compute.list_value_length(b["spans"]).to_numpy())
        start, end = (x.to_numpy() for x in b["spans"].flatten().flatten())
        # Rows lie far apart on one line, so that spans of different rows never touch.
        reach = np.maximum.accumulate(end + (row << 40))
        first = np.flatnonzero(np.r_[True, (start + (row << 40))[1:] > reach[:-1]][:len(row)])
        last = np.r_[first[1:], len(row)][:len(first)] - 1
        spans = pa.StructArray.from_arrays([pa.array(start[first]), pa.array(reach[last] - (row[last] << 40))], ["start", "end"])
        at = np.searchsorted(row[first], np.arange(len(b) + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([b["row"], pa.ListArray.from_arrays(pa.array(at), spans)], ["row", "spans"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``row`` and ``spans`` (start and end, in bytes) of the repeated windows in ``docs`` (``row, text``)."""
    def with_texts(patches: DataFrame) -> DataFrame:
        lists = patches.groupBy("row").agg(F.collect_list(F.struct("place", "before", "size", "core")).alias("patches"))
        return join_measured(docs, saved(lists, "patches"), "row")

    spans, width = [], 512
    patches = saved(docs.mapInArrow(_find_patches, PATCH), "patches")
    while True:
        kinds = saved(patches.groupBy("core", "whole").agg(
            F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "place", "before", "size")).alias("at")), "patches")
        start = F.col("place") - F.col("before")
        spans.append(patches.join(kinds.where("n > 1").select("core", "whole"), ["core", "whole"], "left_semi")
                     .select("row", start.alias("start"), (start + F.col("size")).alias("end")))
        rivals = kinds.groupBy("core").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
        open_ = saved(kinds.join(rivals, "core").select("at.*", "core", "kinds"), "patches")
        few, many = open_.where(F.col("kinds") <= MOST_PATCHES), open_.where(F.col("kinds") > MOST_PATCHES)
        ranges = few.count() // RANGE_SUFFIXES + 1
        spans.append(with_texts(few).mapInArrow(_sort_suffixes(ranges), RUN)
                     .groupBy("range").applyInArrow(_merge, "row bigint, start bigint, end bigint"))
        if many.isEmpty():
            break
        width //= 2
        patches = saved(with_texts(many).mapInArrow(_halve(width), PATCH), "patches")
    lists = reduce(DataFrame.unionByName, spans).groupBy("row").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))
    return saved(lists.mapInArrow(_join_spans, lists.schema), "spans")


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """``doc_id``, the bytes that stay as ``kept``, ``n_bytes`` and the removed ``spans`` (byte positions, end exclusive).

    All places of a repeated string go, the first included. Null texts are
    empty. Texts under 400 bytes stay whole. Equal rows repeat each other.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(0, len(b), 500):
                part, out = b.slice(i, 500), []
                for text, spans in zip(part["text"], part["spans"]):
                    data, spans = (text.as_py() or "").encode(), spans.as_py() or []
                    edges = [0, *(x for s in spans for x in (s["start"], s["end"])), len(data)]
                    out.append((b"".join(data[a:e] for a, e in zip(edges[::2], edges[1::2])), len(data), spans))
                kept, size, spans = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].cast(pa.int64()), pa.array(kept, pa.binary()), pa.array(size, pa.int64()),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], ["doc_id", "kept", "n_bytes", "spans"])

    rows = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text")
    joined = join_measured(rows, repeated_spans(rows.select("row", "text")), "row", "left")
    return joined.mapInArrow(cut, "doc_id bigint, kept binary, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>")


def without_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its size, what is removed of it, and a digest of the rest."""
    kept = remove_repeated_text(documents(spark, data_dir, "doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return kept.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))
