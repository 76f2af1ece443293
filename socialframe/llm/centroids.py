"""Cluster vectors of whole numbers around centroids, exactly, without comparing each vector with each centroid.

A vector's distance from a centroid can't be small if their components differ
in sum or in spread: with d components, sums S and T, and spreads
V = sqrt(d * sum of squares - S * S) and W alike, d times the squared distance is
at least (S - T)^2 + (V - W)^2. So centroids are sorted by their sums, and each vector
looks outward from its own sum. It stops where the sums alone rule
out the rest, skips centroids whose spread rules them out, and computes the others' distances in
whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialframe.llm.common import saved

#: Bounds are floating-point numbers; only one above the best distance by more than this share of it rejects.
SLACK = 1e-9
#: Components beyond this would overflow 64-bit distances and sums.
LARGEST = 1 << 26
FARTHEST = np.iinfo(np.int64).max


def _sums_and_spreads(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    total, x = v.sum(1), v.astype(float)
    return total, np.sqrt(np.maximum(v.shape[1] * np.einsum("ij,ij->i", x, x) - total.astype(float) ** 2, 0))


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Per vector its nearest centroid (ties: the smaller number) and the squared distance; then the distances computed."""
    n, d = vectors.shape
    total, spread = _sums_and_spreads(vectors)
    c_total, c_spread = _sums_and_spreads(centroids)
    order = np.argsort(c_total, kind="stable")
    edge = np.r_[-np.inf, c_total[order], np.inf]  # place i + 1 is the i-th centroid by sum
    right = np.searchsorted(c_total[order], total) + 1
    left = right - 1
    best, who = np.full(n, FARTHEST), np.full(n, len(centroids))
    active, computed = np.arange(n), 0
    while len(active):
        down, up = total[active] - edge[left[active]], edge[right[active]] - total[active]
        gap = np.minimum(down, up)
        limit = d * best[active].astype(float) * (1 + SLACK)
        near = gap ** 2 <= np.where(best[active] == FARTHEST, np.finfo(float).max, limit)
        active, lower, gap, limit = active[near], (down <= up)[near], gap[near], limit[near]
        c = order[np.where(lower, left[active], right[active]) - 1]
        left[active[lower]] -= 1
        right[active[~lower]] += 1
        close = gap ** 2 + (spread[active] - c_spread[c]) ** 2 <= limit
        close |= best[active] == FARTHEST
        i, c = active[close], c[close]
        distance = ((vectors[i] - centroids[c]) ** 2).sum(1)
        computed += len(i)
        better = (distance < best[i]) | (distance == best[i]) & (c < who[i])
        best[i[better]], who[i[better]] = distance[better], c[better]
    return who, best, computed


def whole_vectors(embeddings: DataFrame, size: int, scale: int) -> DataFrame:
    """``vec_id`` and ``v``, floor(``scale`` * component) for each, of the vectors with ``size`` finite components.

    Other vectors, null ones too, are left out.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            full = b.filter(pc.equal(pc.list_value_length(b["embedding"]), size))
            x = full["embedding"].flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
            good = np.isfinite(x).all(1)
            v = np.floor(scale * x[good])
            if len(v) and np.abs(v).max() > LARGEST:
                raise ValueError(f"a component times {scale} is beyond {LARGEST}")
            ends = pa.array(np.arange(len(v) + 1, dtype=np.int32) * size)
            lists = pa.ListArray.from_arrays(ends, pa.array(v.astype(np.int32).ravel()))
            yield pa.RecordBatch.from_arrays([full["vec_id"].filter(pa.array(good)), lists], ["vec_id", "v"])

    return (embeddings.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"))
            .mapInArrow(convert, "vec_id bigint, v array<int>"))


def _matrix(b: pa.RecordBatch, size: int) -> np.ndarray:
    return b["v"].flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, size)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floor of the mean of its vectors; one without vectors stays."""
    k, size = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums = np.zeros(k, np.int64), np.zeros((k, size), np.int64)
        for b in batches:
            v = _matrix(b, size)
            who = nearest(v, centroids)[0]
            count += np.bincount(who, minlength=k)
            order = np.argsort(who, kind="stable")
            first = np.flatnonzero(np.r_[True, np.diff(who[order]) > 0][:len(v)])
            if len(v):
                sums[who[order][first]] += np.add.reduceat(v[order], first)
        yield pa.RecordBatch.from_arrays([pa.array(range(k)), pa.array(count), pa.array(sums.tolist())], ["cluster", "n", "sums"])

    added = vectors.select("v").mapInArrow(add, "cluster bigint, n bigint, sums array<bigint>")
    totals = added.groupBy("cluster").agg(F.sum("n").alias("n"), *(F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(size)))
    new = centroids.copy()
    for cluster, n, *sums in totals.where("n > 0").collect():  # one row for each centroid
        new[cluster] = [s // n for s in sums]
    return new


def clusters(embeddings: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """``vec_id``, ``cluster``, ``distance`` (squared), sums of distances, and a digest of the centroid.

    Centroids start as the ``k`` vectors with the smallest SHA-256 of
    ``seed:vec_id``, so the result never depends on how rows are dealt. Vectors that
    ``whole_vectors`` leaves out have no row. Repeated rows count each time. With fewer than
    ``k`` vectors, each is a centroid; without any, the result is empty.
    """
    vectors = saved(whole_vectors(embeddings, size, scale), "vectors")
    first = vectors.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256), "v").limit(k)
    centroids = np.array([r.v for r in first.collect()], np.int64).reshape(-1, size)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(vectors, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            who, distance, _ = nearest(_matrix(b, size), centroids)
            yield pa.RecordBatch.from_arrays([b["vec_id"], pa.array(who.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = saved(vectors.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint"), "clusters")
    sums = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    about = [(c, s, sum(sums.values()), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
             for c, s in sums.items()]
    about = vectors.sparkSession.createDataFrame(about, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable vector of the ``embeddings`` table with its cluster, of 16."""
    return clusters(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"))
