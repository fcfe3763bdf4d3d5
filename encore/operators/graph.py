"""Iterative graph algorithms as DataFrame loops.

Each iteration is a join and an aggregation; the loop persists the current vector
and cuts its lineage with a reliable checkpoint every few iterations, so a lost
executor costs at most those iterations and plans stay small.
"""

from __future__ import annotations

from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import ensure_checkpoint_dir, new_run_dir


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-7,
             checkpoint_every: int = 10) -> DataFrame:
    """Weighted PageRank; ranks sum to 1.

    ``nodes``: (id); ``edges``: (src, dst, weight). A node without out-edges spreads
    its rank evenly over all nodes. Stops when the largest relative change of any
    rank falls below ``tol``; as each step contracts errors by ``damping``, the
    distance to the fixed point is then at most tol * damping / (1 - damping).
    One aggregate per iteration yields both the change and the next dangling mass.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    nodes = nodes.select("id").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(0.0).alias("rank"))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    links = (edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("p"))
             .persist(StorageLevel.MEMORY_AND_DISK))
    has_out = out_w.select(F.col("src").alias("id"), F.lit(True).alias("_has_out"))
    ranks = (nodes.join(has_out, "id", "left")
             .select("id", F.coalesce("_has_out", F.lit(False)).alias("has_out"),
                     F.lit(1.0 / n).alias("rank")).persist(StorageLevel.MEMORY_AND_DISK))
    held = ranks
    base = (1.0 - damping) / n
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
    for it in count(1):
        # One read of the current vector per iteration: each node row yields itself
        # (carrying its flags and old rank) and one contribution per out-edge.
        spread = ranks.join(links, ranks["id"] == links["src"], "left").select(F.explode(F.array(
            F.struct(F.col("id").alias("node"), F.col("has_out"), F.col("rank").alias("old"),
                     F.lit(0.0).alias("contrib")),
            F.struct(F.col("dst").alias("node"), F.lit(None).cast("boolean").alias("has_out"),
                     F.lit(None).cast("double").alias("old"),
                     (F.col("rank") * F.col("p")).alias("contrib")))).alias("e")).select("e.*")
        new = (spread.where(F.col("node").isNotNull()).groupBy(F.col("node").alias("id"))
               .agg(F.max("has_out").alias("has_out"), F.max("old").alias("_old"),
                    F.sum("contrib").alias("_in"))
               .select("id", "has_out", "_old",
                       (F.lit(base) + F.lit(damping) * (F.col("_in") + F.lit(dangling / n))).alias("rank")))
        if it % checkpoint_every == 0:
            new = new.checkpoint()
        else:
            new = new.persist(StorageLevel.MEMORY_AND_DISK)
        stats = new.agg(F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("rank")).alias("change"),
                        F.sum(F.when(~F.col("has_out"), F.col("rank"))).alias("dangling")).first()
        change, dangling = stats["change"], stats["dangling"] or 0.0
        held.unpersist()
        held, ranks = new, new.drop("_old")
        if change is not None and change < tol:
            break
    return ranks.select("id", "rank")


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph: (node, component), named by the least node.

    ``edges``: (src, dst); only nodes with an edge to another node are returned. In each
    round every node points to its neighbour of lowest priority (a hash that changes every
    round), pointers are followed one step further, and the edges are redrawn between the
    nodes pointed at. Long chains and large stars alike shrink by a constant factor a round,
    and the loop runs until no edge is left.
    """
    ends = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    ends = _stored(ends.unionByName(ends.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct())
    moves: list[DataFrame] = []
    while not ends.isEmpty():
        salt = F.lit(len(moves))
        lowest = ends.groupBy("src").agg(F.min(F.struct(F.xxhash64("dst", salt).alias("rank"), "dst")).alias("low"))
        points = _stored(lowest.select(
            F.col("src").alias("node"),
            F.when(F.col("low.rank") < F.xxhash64("src", salt), F.col("low.dst")).otherwise(F.col("src")).alias("to")))
        further = points.select(F.col("node").alias("to"), F.col("to").alias("_further"))
        points = _stored(points.join(further, "to").select("node", F.col("_further").alias("to")))
        moves.append(points)
        ends = _stored(
            ends.join(points.select(F.col("node").alias("src"), F.col("to").alias("_src")), "src")
            .join(points.select(F.col("node").alias("dst"), F.col("to").alias("_dst")), "dst")
            .where(F.col("_src") != F.col("_dst"))
            .select(F.col("_src").alias("src"), F.col("_dst").alias("dst")).distinct())
    if not moves:
        return ends.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    roots = moves.pop()
    while moves:
        later = roots.select(F.col("node").alias("to"), F.col("to").alias("_root"))
        roots = (moves.pop().join(later, "to", "left")
                 .select("node", F.coalesce("_root", "to").alias("to")))
        roots = _stored(roots)
    least = roots.groupBy("to").agg(F.min("node").alias("component"))
    return roots.join(least, "to").select("node", "component")


def _stored(frame: DataFrame) -> DataFrame:
    path = new_run_dir(frame.sparkSession, "graph")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def bipartite_components(membership: DataFrame) -> DataFrame:
    """Connected components of items linked through shared groups: (item, component).

    ``membership``: (group, item) rows. Each item is linked to the least item of every
    group it is in, so a group costs one edge per member and no item pair is ever made.
    """
    m = membership.select("group", "item").distinct()
    first = m.groupBy("group").agg(F.min("item").alias("first"))
    linked = connected_components(m.join(first, "group").select(F.col("first").alias("src"), F.col("item").alias("dst")))
    return (m.select("item").distinct().join(linked, F.col("item") == F.col("node"), "left")
            .select("item", F.coalesce("component", "item").alias("component")))
