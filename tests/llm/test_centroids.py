"""Centroid clustering against a plain version. All vectors are made up for the tests."""

import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from socialframe.llm import centroids

SCHEMA = "vec_id bigint, embedding array<float>, label int, distance string"


def plain_clusters(rows, k, rounds, size, scale):
    kept = [(i, [math.floor(scale * x) for x in map(float, v)]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    centres = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:k]]
    closest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centres))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(closest(v)[1], []).append(v)
        for j, members in groups.items():
            centres[j] = [sum(x) // len(members) for x in zip(*members)]
    found = [(i, *closest(v)[::-1]) for i, v in kept]
    inertia = {j: sum(d for _, c, d in found if c == j) for _, j, _ in found}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted((i, c, d, inertia[c], sum(inertia.values()), digest[c]) for i, c, d in found)


def test_clusters_match_a_plain_version(spark):
    random = np.random.default_rng(3)
    good = [(i, [float(np.float32(x)) for x in random.normal(size=4) * (1 + i % 3)]) for i in range(200)]
    good += [(200 + i, [0.5, -0.25, 0.0, 1.0]) for i in range(100)] + [(300, good[7][1])]
    nan, inf = float("nan"), float("inf")
    odd = [(400, None), (401, []), (402, [1.0] * 3), (403, [1.0] * 5), (404, [1.0, None, 1.0, 1.0]), (405, [nan] * 4), (406, [1.0, inf, 1.0, 1.0])]
    rows = good + odd + [good[9]]
    frame = lambda rows: spark.createDataFrame([(i, v, None, "clash") for i, v in rows], SCHEMA).repartition(3)
    for some, k in ((rows, 8), (good[:3], 8), (good[200:205], 3)):
        got = centroids.clusters(frame(some), k=k, size=4)
        assert sorted(map(tuple, got.collect())) == plain_clusters(some, k, 3, 4, 64)
    assert centroids.clusters(frame(odd), size=4).collect() == []
    assert centroids.clusters(frame(rows).where(F.lit(False)), size=4).collect() == []


def test_search_skips_most_centroids_and_settles_ties():
    random = np.random.default_rng(4)
    centres = np.floor(random.normal(size=(300, 1)) * 100 + random.normal(size=(300, 16)) * 10).astype(np.int64)
    centres[17] = centres[250]
    vectors = np.concatenate([centres[random.integers(0, 300, 2000)] + random.integers(-9, 9, (2000, 16)), centres])
    who, distance, computed = centroids.nearest(vectors, centres)
    every = ((vectors[:, None] - centres[None]) ** 2).sum(2)
    assert (who == every.argmin(1)).all() and (distance == every.min(1)).all()
    assert computed < 0.2 * every.size
