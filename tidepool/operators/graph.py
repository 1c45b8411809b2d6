"""Graph jobs over hits: PageRank of site pages and visitor identity stitching.

Both are iterative DataFrame jobs.  Each iteration is a join and a map-side combined
aggregation; every few iterations the state is checkpointed to the shared checkpoint
folder so the plan does not grow with the iteration count.  Convergence is tested with
one small aggregate per iteration.
"""

from __future__ import annotations

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.session import cut_lineage, written

# Each iteration reads the previous state twice, so the plan doubles until a checkpoint
# cuts it; checkpointing every few iterations keeps it small.
CHECKPOINT_EVERY = 4


def page_rank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight",
              damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """PageRank over a weighted directed graph; ranks sum to 1.

    Each node passes ``damping`` of its rank along its out-edges in proportion to weight;
    nodes without out-edges spread theirs evenly over all nodes; every node also gets
    ``(1 - damping) / N``.  Iterates until no node's rank changes by more than
    ``tolerance`` relative to its value; the remaining error of a rank is then about
    ``tolerance * damping / (1 - damping)`` of it.  One small aggregate per iteration
    yields both the convergence test and the next iteration's dangling mass.
    """
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"),
                     F.col(weight).cast("double").alias("w"))
    out_w = e.groupBy("src").agg(F.sum("w").alias("out_w"))
    e = cut_lineage(e.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")))
    nodes = (edges.select(F.col(src).alias("node")).union(edges.select(F.col(dst).alias("node")))
             .distinct())
    nodes = cut_lineage(nodes.join(out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out")),
                                   "node", "left")
                        .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out")))
    stats = nodes.agg(F.count(F.lit(1)), F.count(F.when(~F.col("has_out"), 1))).first()
    n = stats[0]
    if n == 0:
        return nodes.select(F.col("node").alias("url"), F.lit(0.0).alias("rank"))
    dangling = stats[1] / n
    rank = nodes.select("node", "has_out", F.lit(1.0 / n).alias("rank"))
    previous = None
    for i in count(1):
        base = (1.0 - damping) / n + damping * dangling / n
        contrib = (e.join(rank.select(F.col("node").alias("src"), "rank"), "src")
                   .groupBy(F.col("dst").alias("node"))
                   .agg(F.sum(F.col("p") * F.col("rank")).alias("c")))
        new = (rank.select("node", "has_out", F.col("rank").alias("old"))
               .join(contrib, "node", "left")
               .select("node", "has_out", "old",
                       (F.lit(base) + damping * F.coalesce("c", F.lit(0.0))).alias("rank")))
        new = cut_lineage(new) if i % CHECKPOINT_EVERY == 0 else new.cache()
        agg = new.agg(F.sum(F.when(~F.col("has_out"), F.col("rank"))),
                      F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank"))).first()
        dangling, change = agg[0] or 0.0, agg[1]
        if previous is not None:
            previous.unpersist()
        previous, rank = new, new.drop("old")
        if change < tolerance:
            break
    return rank.select(F.col("node").alias("url"), "rank")


def united(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` after the groups of each ``a`` and ``b`` are joined; a group is named by its first member."""
    root = root.copy()
    while len(apart := np.flatnonzero(root[a] != root[b])):
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root


def smallest_reachable(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """For every id that links join to another one: ``node`` and ``label``, the smallest id reachable.

    Large-star and small-star steps alternate until the links no longer change: the first
    moves all larger neighbours of an id to its smallest neighbour, the second does so with
    the smaller ones.  The number of rounds grows with the logarithm of the longest chain.
    Links of an id to itself or to null count for nothing.
    """
    edges = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), F.col(a).isNotNull().alias("full"))
             .where(F.col("full") & (F.col("u") > F.col("v"))).select("u", "v"))
    edges, large = written(edges), True
    while True:
        parents = written(edges.groupBy("u").agg(F.min("v").alias("m"), (F.min("v") < F.max("v")).alias("more")))
        above = parents.select(F.col("u").alias("v"), F.col("m").alias("lower"))
        if parents.where("more").isEmpty() and parents.join(above, F.col("m") == above["v"], "left_semi").isEmpty():
            # Every id has one neighbour, and that one has none that is smaller.
            return parents.select(F.col("u").alias("node"), F.col("m").alias("label")).union(
                parents.select("m", "m").distinct())
        if large:
            edges = edges.join(above, "v", "left").select("u", F.coalesce("lower", "v").alias("v"))
        else:
            edges = (edges.join(parents, "u").where(F.col("v") != F.col("m"))
                     .select(F.col("v").alias("u"), F.col("m").alias("v")).union(parents.select("u", "m")))
        edges, large = written(edges), not large


def connected_components(links: DataFrame, node: str, group: str) -> DataFrame:
    """Components of the bipartite graph node—group; label = smallest node id in byte order.

    ``links`` holds (node, group) pairs, group possibly null (a node on its own).
    Output: one row per distinct node with ``label`` and ``size`` of its component.
    """
    # Groups sort after nodes, so the smallest id of a component is a node's.
    ids = links.select(F.col(node).alias("n"), F.struct(F.lit(0).alias("kind"), F.col(node).alias("id")).alias("a"),
                       F.when(F.col(group).isNotNull(),
                              F.struct(F.lit(1).alias("kind"), F.col(group).alias("id"))).alias("b"))
    found = (smallest_reachable(ids.where(F.col("b").isNotNull())).where("node.kind = 0")
             .select(F.col("node.id").alias("n"), F.col("label.id").alias("found")))
    labels = (ids.select("n").distinct().join(found, "n", "left")
              .select("n", F.coalesce("found", "n").alias("label")))
    labels = written(labels)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("n").alias(node), "label", "size")
