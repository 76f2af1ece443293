"""Edge-list operators for the friendship graph.

The graph is an edge DataFrame; everything is expressed as joins and
aggregations so it partitions across the cluster. Iterative algorithms cut
their lineage with reliable checkpoints in the cluster's checkpoint folder.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialframe.session import checkpoint_dir

log = logging.getLogger(__name__)


def endpoints(friendships: DataFrame) -> DataFrame:
    """Both endpoint ids of every edge (``UNION ALL`` of the two columns), from one scan."""
    return friendships.select(F.explode(F.array("person_a", "person_b")).alias("person_id"))


def degrees(friendships: DataFrame) -> DataFrame:
    """Rows as side A plus rows as side B per id; self-loops count twice, repeats every time."""
    return endpoints(friendships).groupBy("person_id").agg(F.count(F.lit(1)).alias("degree"))


def undirected_pairs(friendships: DataFrame) -> DataFrame:
    """The simple undirected graph: one ``(u, v)`` row per linked pair, ``u < v``."""
    return (friendships.where(F.col("person_a") != F.col("person_b"))
            .select(F.least("person_a", "person_b").alias("u"),
                    F.greatest("person_a", "person_b").alias("v"))
            .distinct())


def adjacency(friendships: DataFrame) -> DataFrame:
    """Both orientations of every simple edge: ``(src, dst)`` for each friend ``dst`` of ``src``.

    Each row yields both orientations from one scan, and one distinct
    (partially applied per task) removes repeats.
    """
    both = friendships.where(F.col("person_a") != F.col("person_b")).select(F.explode(F.array(
        F.struct(F.col("person_a").alias("src"), F.col("person_b").alias("dst")),
        F.struct(F.col("person_b").alias("src"), F.col("person_a").alias("dst")))).alias("e"))
    return both.select("e.src", "e.dst").distinct()


def nodes(friendships: DataFrame) -> DataFrame:
    """Every id in either column, self-loop-only ids included."""
    return endpoints(friendships).distinct()


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` reliably in the shared checkpoint folder and cut its lineage.

    Survives lost executors (unlike a local checkpoint) and keeps the plans of
    iterative jobs from growing with every round.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@dataclass(frozen=True)
class LaidOut:
    """A table kept hash-partitioned for repeated joins on ``key``; see ``partitioned``."""

    rows: DataFrame
    slots: DataFrame
    key: str

    def join(self, small: DataFrame) -> DataFrame:
        """The rows joined to ``small`` on the key; only ``small`` is shuffled."""
        every = F.sequence(F.lit(0), F.coalesce("_slots", F.lit(1)) - 1)
        dealt = small.join(F.broadcast(self.slots), self.key, "left").select(*small.columns, F.explode(every).alias("_slot"))
        return self.rows.join(dealt, [self.key, "_slot"]).drop("_slot")

    def unpersist(self) -> None:
        self.rows.unpersist()


def partitioned(df: DataFrame, key: str, partitions: int | None = None, bucket_size: int = 5000) -> LaidOut:
    """``df`` hash-partitioned on ``key`` and kept (memory and disk) for repeated joins.

    Iterative jobs join a table that never changes with a small, changing
    one every round; with the static side laid out once, a round shuffles
    only the small side. Adaptive execution can't split a kept table, so the
    rows of a key with more than ``bucket_size`` are dealt to several slots,
    and the small side's row for that key goes to each of them. The list of these
    keys has one row for ``bucket_size`` rows at most, so it is broadcast. Cached blocks
    that are lost are recomputed from the table's own short lineage. Call
    ``unpersist()`` when the loop is done.
    """
    parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = checkpointed(df.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / bucket_size).cast("int").alias("_slots"))
                         .where("_slots > 1"))
    own = F.pmod(F.xxhash64(*[c for c in df.columns if c != key]), F.coalesce("_slots", F.lit(1))).cast("int")
    rows = df.join(F.broadcast(slots), key, "left").select(*df.columns, own.alias("_slot"))
    return LaidOut(rows.repartition(parts, key, "_slot").persist(StorageLevel.MEMORY_AND_DISK), slots, key)


def oriented_by_degree(pairs: DataFrame) -> DataFrame:
    """Each simple edge directed from its lower-ranked to its higher-ranked end.

    Rank is (degree, id). A node's out-degree is then at most about
    sqrt(2 m), so enumerating pairs of out-neighbours costs O(m^1.5) in total
    and no high-degree member produces a quadratic burst of work.
    """
    ends = pairs.select(F.col("u").alias("n")).unionByName(pairs.select(F.col("v").alias("n")))
    deg = ends.groupBy("n").agg(F.count(F.lit(1)).alias("d"))
    with_deg = (pairs.join(deg.select(F.col("n").alias("u"), F.col("d").alias("du")), "u")
                .join(deg.select(F.col("n").alias("v"), F.col("d").alias("dv")), "v"))
    u_first = F.struct("du", "u") < F.struct("dv", "v")
    return with_deg.select(
        F.when(u_first, F.col("u")).otherwise(F.col("v")).alias("src"),
        F.when(u_first, F.col("v")).otherwise(F.col("u")).alias("dst"),
        F.when(u_first, F.col("dv")).otherwise(F.col("du")).alias("dst_deg"))


def triangles(pairs: DataFrame) -> DataFrame:
    """Every triangle once, as ``(x, y, z)`` ids, by the degree-ordered edge iterator.

    Wedges ``y <- x -> z`` are formed only from each node's out-neighbours
    under the degree orientation, then closed by a join on ``y -> z``.
    """
    out = checkpointed(oriented_by_degree(pairs))
    e1 = out.select(F.col("src").alias("x"), F.col("dst").alias("y"), F.col("dst_deg").alias("dy"))
    e2 = out.select(F.col("src").alias("x"), F.col("dst").alias("z"), F.col("dst_deg").alias("dz"))
    wedges = e1.join(e2, "x").where(F.struct("dy", "y") < F.struct("dz", "z"))
    closing = out.select(F.col("src").alias("y"), F.col("dst").alias("z"))
    return wedges.join(closing, ["y", "z"], "left_semi").select("x", "y", "z")


def _same_edges(a: DataFrame, b: DataFrame) -> bool:
    """True when two distinct edge sets are equal (one full-outer-join pass)."""
    j = a.select("x", "y", F.lit(1).alias("_a")).join(b.select("x", "y", F.lit(1).alias("_b")),
                                                      ["x", "y"], "full")
    return j.where(F.col("_a").isNull() | F.col("_b").isNull()).isEmpty()


def connected_components(pairs: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``(node, component)`` for every node of ``pairs`` (``u < v``), labelled by the smallest id.

    Alternating large-star and small-star rounds (Kiveris et al., "Connected
    Components in MapReduce and Beyond", SoCC 2014) turn every component
    into a star around its smallest id in O(log^2 n) rounds. Each round is a
    few aggregations and joins; the edge set is checkpointed after each
    round, and the loop stops when a round changes nothing.
    """
    edges = checkpointed(pairs.select(F.col("v").alias("x"), F.col("u").alias("y")).distinct())
    rounds = 0
    for _ in range(max_rounds):
        # Large star: connect every larger neighbour of x to the smallest id in x's neighbourhood.
        both = edges.select(F.col("x").alias("s"), F.col("y").alias("d")).unionByName(
            edges.select(F.col("y").alias("s"), F.col("x").alias("d")))
        low = both.groupBy("s").agg(F.least(F.min("d"), F.col("s")).alias("m"))
        large = (both.where(F.col("d") > F.col("s")).join(low, "s")
                 .select(F.col("d").alias("x"), F.col("m").alias("y")).distinct())
        # Small star: connect x and its smaller neighbours to the smallest of them.
        low2 = large.groupBy("x").agg(F.min("y").alias("m"))
        small = (large.join(low2, "x").select(F.col("y").alias("x"), F.col("m").alias("y"))
                 .unionByName(low2.select("x", F.col("m").alias("y")))
                 .where(F.col("x") != F.col("y")).distinct())
        small = checkpointed(small)
        rounds += 1
        if _same_edges(small, edges):
            break
        edges = small
    else:
        raise RuntimeError(f"connected components have not converged after {max_rounds} rounds")
    log.info("connected components converged after %d rounds", rounds)
    labels = edges.groupBy(F.col("x").alias("node")).agg(F.min("y").alias("component"))
    every = pairs.select(F.col("u").alias("node")).unionByName(pairs.select(F.col("v").alias("node"))).distinct()
    return (every.join(labels, "node", "left")
            .select("node", F.coalesce(F.least("component", "node"), F.col("node")).alias("component")))


def bfs_hops(adj: DataFrame, source: int, max_hops: int | None = None) -> DataFrame:
    """``(node, hops)`` for every node reachable from ``source`` over ``adj`` (``src, dst``).

    One round per hop: the frontier is joined to the adjacency, made
    distinct and stripped of visited nodes by an anti join; the visited set
    is checkpointed each round. The source itself is returned with 0 even
    when it has no edges.
    """
    spark = adj.sparkSession
    visited = checkpointed(spark.range(1).select(F.lit(source).cast("bigint").alias("node"),
                                                 F.lit(0).alias("hops")))
    by_src = partitioned(adj.select(F.col("src").alias("node"), "dst"), "node")
    try:
        frontier = visited.select("node")
        hop = 0
        while max_hops is None or hop < max_hops:
            hop += 1
            nxt = (by_src.join(frontier)
                   .select(F.col("dst").alias("node")).distinct()
                   .join(visited.select("node"), "node", "left_anti"))
            nxt = checkpointed(nxt)
            if nxt.isEmpty():
                break
            visited = checkpointed(visited.unionByName(nxt.select("node", F.lit(hop).alias("hops"))))
            frontier = nxt
        return visited
    finally:
        by_src.unpersist()


def k_core(adj: DataFrame, k: int) -> DataFrame:
    """``(node, core_degree)`` of the k-core: nodes below ``k`` are peeled off round by round."""
    edges = checkpointed(adj)
    while True:
        deg = edges.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("core_degree"))
        low = deg.where(F.col("core_degree") < k).select("node")
        if low.isEmpty():
            return deg
        edges = checkpointed(
            edges.join(low.select(F.col("node").alias("src")), "src", "left_anti")
            .join(low.select(F.col("node").alias("dst")), "dst", "left_anti")
            .select("src", "dst"))


def label_propagation(adj: DataFrame, node_ids: DataFrame, rounds: int = 5) -> DataFrame:
    """``(node, label)`` after synchronous rounds of majority-label propagation.

    Every node takes the label most frequent among its friends' previous
    labels, ties to the smallest label; a node without friends keeps its own.
    Label counts are partially aggregated per (node, label) before shuffling.
    """
    labels = checkpointed(node_ids.select(F.col("node"), F.col("node").alias("label")))
    by_dst = partitioned(adj.select("src", "dst"), "dst")
    try:
        for _ in range(rounds):
            seen = (by_dst.join(labels.select(F.col("node").alias("dst"), "label"))
                    .groupBy(F.col("src").alias("node"), "label").agg(F.count(F.lit(1)).alias("n")))
            best = seen.groupBy("node").agg(F.min(F.struct((-F.col("n")).alias("neg_n"), "label")).alias("b"))
            labels = checkpointed(
                labels.join(best, "node", "left")
                .select("node", F.coalesce(F.col("b.label"), F.col("label")).alias("label")))
        return labels
    finally:
        by_dst.unpersist()


def two_step_paths(adj: DataFrame, bucket_size: int = 5000, ordered: bool = False) -> DataFrame:
    """Every path ``a - m - b`` (``a != b``, or ``a < b`` when ``ordered``) through a middle member ``m``.

    ``ordered`` keeps one of the two mirror images of each path, which halves
    the rows when the caller only needs unordered pairs.

    A member with d friends yields d^2 paths, and its friend list is small
    enough that adaptive skew handling (which looks at input sizes) would
    leave all d^2 to one task. So each middle member's friends are split into
    k = ceil(d / bucket_size) buckets by a hash of the friend, and each pair
    of buckets is joined by itself: no key yields more than about
    ``bucket_size ** 2`` paths, and the copies of the lists that this takes
    are 2 / bucket_size of the output.
    """
    deg = adj.groupBy(F.col("src").alias("m")).agg(F.count(F.lit(1)).alias("_d"))
    n_buckets = F.greatest(F.lit(1), F.ceil(F.col("_d") / F.lit(bucket_size))).cast("int")
    sides = (adj.select(F.col("src").alias("m"), F.col("dst").alias("x")).join(deg, "m").withColumn("_k", n_buckets)
             .withColumn("_own", F.pmod(F.xxhash64("x"), F.col("_k")).cast("int")))
    every = F.explode(F.sequence(F.lit(0), F.col("_k") - 1))
    left = sides.select("m", F.col("x").alias("a"), F.col("_own").alias("_i"), every.alias("_j"))
    right = sides.select("m", F.col("x").alias("b"), every.alias("_i"), F.col("_own").alias("_j"))
    keep = F.col("a") < F.col("b") if ordered else F.col("a") != F.col("b")
    return left.join(right, ["m", "_i", "_j"]).where(keep).select("m", "a", "b")
