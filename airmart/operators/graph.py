"""Breadth-first search, connected components and importance as iterative DataFrame joins.

Each round is one join of the frontier with the edge list and one anti-join
with what is already known, so every round is a distributed shuffle job.
A search takes as many rounds as its longest shortest path; components take
about log2 of that, because linked nodes fall together.  Every round's new rows
are checkpointed to the shared checkpoint folder: that keeps the plan short and
lets a lost executor be replaced without recomputing earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from airmart.session import shared_dir, stored


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both orientations of every edge, distinct."""
    return edges.select(src, dst).unionByName(
        edges.select(F.col(dst).alias(src), F.col(src).alias(dst))).distinct()


def shortest_hops(edges: DataFrame, sources: DataFrame, src: str = "src", dst: str = "dst",
                  source: str = "source") -> DataFrame:
    """Least number of edges from each source to every node it reaches.

    ``edges`` has columns ``src, dst``; ``sources`` has one column ``source``.
    Returns ``source, node, hops`` with ``hops >= 1``; a source reaches itself
    only through a cycle, which is not reported.
    """
    shared_dir(edges.sparkSession)
    e = edges.select(F.col(src).alias("_from"), F.col(dst).alias("node")).distinct() \
        .checkpoint(eager=True)
    visited = sources.select(F.col(source).alias("source"), F.col(source).alias("node"),
                             F.lit(0).alias("hops")).distinct().checkpoint(eager=True)
    frontier = visited
    hops = 0
    while True:
        hops += 1
        step = (frontier.select("source", F.col("node").alias("_from"))
                .join(e, "_from").select("source", "node").distinct()
                .join(visited.select("source", "node"), ["source", "node"], "left_anti")
                .withColumn("hops", F.lit(hops))).checkpoint(eager=True)
        if step.isEmpty():
            break
        visited = visited.unionByName(step).checkpoint(eager=True)
        frontier = step
    result = visited.where(F.col("hops") > 0)
    return result.select("source", "node", F.col("hops").cast("int").alias("hops"))


def contract(links: DataFrame, turn: int) -> tuple[DataFrame, DataFrame]:
    """Move every node onto the first of itself and its neighbours.

    ``links`` has both directions of each edge as ``src, dst``.  Returns the moves,
    ``node, to``, and the links between nodes that are still apart.  "First" is the
    smallest node in the first two turns, when a group around its smallest node falls
    together at once.  Later it is a random order, new after every second turn: a chain
    halves each time, whatever the order of its nodes, and so does any other shape or better.
    """
    def rank(c: str | Column) -> Column:
        return F.col(c) if turn < 2 else F.xxhash64(F.lit(turn // 2), c)

    near = links.groupBy("src").agg(F.min_by("dst", rank("dst")).alias("near"))
    moves = stored(near.select(
        F.col("src").alias("node"),
        F.when(rank("near") < rank("src"), F.col("near")).otherwise(F.col("src")).alias("to")), "moves")
    ends = [moves.select(F.col("node").alias(end), F.col("to").alias(f"{end}_to"))
            for end in ("src", "dst")]
    apart = (links.join(ends[0], "src").join(ends[1], "dst")
             .select(F.col("src_to").alias("src"), F.col("dst_to").alias("dst"))
             .where("src != dst").distinct())
    return moves, stored(apart, "links")


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node",
                         src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node with the smallest node connected to it, ignoring direction.

    Linked nodes fall together turn by turn (:func:`contract`) until no link is left.  Both
    nodes and links shrink by about half each turn, so a chain of n nodes takes about
    log2(n) + 2 turns and all turns together move a few times the edges.  The moves are
    then followed back to the original nodes.  Both ends of every edge must be in ``nodes``.
    """
    links = stored(undirected(edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
                              .where("src != dst")), "links")
    history = []
    while not links.isEmpty():
        moves, links = contract(links, len(history))
        history.append(moves)
    alone = nodes.select(F.col(node).alias("node")).distinct()
    if not history:
        return alone.select(F.col("node").alias(node), F.col("node").alias("component"))
    labels = history.pop().withColumnRenamed("to", "root")
    while history:
        labels = (history.pop().join(labels.withColumnRenamed("node", "to"), "to", "left")
                  .select("node", F.coalesce("root", "to").alias("root")))
    labels = stored(labels, "labels")
    smallest = labels.groupBy("root").agg(F.min("node").alias("component"))
    return (alone.join(labels.join(smallest, "root").select("node", "component"), "node", "left")
            .select(F.col("node").alias(node), F.coalesce("component", "node").alias("component")))


def importance(edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4) -> DataFrame:
    """``node, importance``: the weighted PageRank of every end of the edges ``src, dst, weight``.

    Each round passes every node's importance on along its edges, by weight; nodes without
    an edge of their own share theirs with all.  A round is one join and one aggregation.  It
    ends when all later changes, shrinking as the last ones did, add up to less than
    ``tolerance`` of each value.  The values sum to 1.
    """
    weights = edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    total = weights.groupBy("src").agg(F.sum("weight").alias("total"))
    links = stored(weights.join(total, "src").select(
        "src", "dst", (F.col("weight") / F.col("total")).alias("share")), "links")
    nodes = links.select(F.col("src").alias("node"), F.lit(1).alias("leaves")).unionByName(
        links.select(F.col("dst").alias("node"), F.lit(0).alias("leaves")))
    nodes = nodes.groupBy("node").agg(F.max("leaves").alias("leaves"))
    n = nodes.count()
    ranks = stored(nodes.withColumn("importance", F.lit(1.0 / max(n, 1))), "importance")
    stuck = F.coalesce(F.sum(F.when(F.col("leaves") == 0, F.col("importance"))), F.lit(0.0)).alias("stuck")
    change = F.max(F.abs(F.col("importance") / F.col("before") - 1)).alias("change")
    unpassed, off, shrink = ranks.agg(stuck).first()[0], 1.0, [damping, damping]
    while n and off * max(shrink) / (1 - max(shrink)) > tolerance:
        passed = links.join(ranks, F.col("src") == F.col("node")).groupBy(F.col("dst").alias("node")).agg(
            F.sum(F.col("share") * F.col("importance")).alias("passed"))
        # What the next round needs to know is measured while the table is written.
        seen = Observation()
        ranks = stored(ranks.withColumnRenamed("importance", "before").join(passed, "node", "left").select(
            "node", "leaves", "before", (F.lit((1 - damping) / n + damping * unpassed / n)
                                         + damping * F.coalesce("passed", F.lit(0.0))).alias("importance"))
            .observe(seen, stuck, change), "importance").drop("before")
        shrink = [shrink[1], min(damping, seen.get["change"] / off)]
        unpassed, off = seen.get["stuck"], seen.get["change"]
    return ranks.select("node", "importance")
