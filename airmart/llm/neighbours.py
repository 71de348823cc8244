"""Approximate nearest neighbours by cosine, through low-dimensional random projections.

For unit vectors at distance d, the squared distance of their Gaussian projections to m
dimensions is d squared times a chi-square variable with m degrees of freedom.  A search
therefore walks a kd-tree of the projections outwards from the query, compares the real
vectors it meets, and stops when the chi-square test says that a vector as near as the
k-th best would very likely have been met already.

The same test works twice: on the regions of a coarse kd-tree that divides the table among
tasks, and on the leaves of a tree built inside each region.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airmart.session import shared_dir

DIMENSIONS = 8
CONFIDENCE = 0.97
SAMPLE_ROWS = 16384
"""Vectors that shape the coarse tree; all vectors are then indexed in it."""
REGION_ROWS = 4096
LEAF_ROWS = 64
QUERY_ROWS = 32768


def chi_square_quantile(p: float, dimensions: int = DIMENSIONS) -> float:
    """The value that a chi-square variable with an even number of dimensions exceeds with 1 - p."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        x = (low + high) / 2
        above = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i)
                                       for i in range(dimensions // 2))
        low, high = (x, high) if above > 1 - p else (low, x)
    return high


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def projection(width: int) -> np.ndarray:
    """The fixed Gaussian projection for vectors of this width."""
    return np.random.default_rng(width).normal(size=(width, DIMENSIONS))


@dataclass
class Tree:
    """A balanced kd-tree: the cut of each inner node, and the box of each leaf."""

    axis: np.ndarray
    value: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def leaf(self, points: np.ndarray) -> np.ndarray:
        node, rows = np.zeros(len(points), int), np.arange(len(points))
        for _ in range(len(self.low).bit_length() - 1):
            node = 2 * node + 1 + (points[rows, self.axis[node]] > self.value[node])
        return node - len(self.axis)

    def distances(self, point: np.ndarray) -> np.ndarray:
        """Squared distance from a point to each leaf's box."""
        out = np.maximum(0, np.maximum(self.low - point, point - self.high))
        return (out * out).sum(-1)


def build(points: np.ndarray, depth: int) -> Tree:
    """Cut the points in halves ``depth`` times, each time where they spread the most."""
    axis, value = np.zeros(2 ** depth - 1, int), np.zeros(2 ** depth - 1)
    boxes = [(np.full(DIMENSIONS, -np.inf), np.full(DIMENSIONS, np.inf))]
    groups = [points]
    for node in range(2 ** depth - 1):
        inside, (low, high) = groups[node], boxes[node]
        if len(inside):
            axis[node] = int(np.ptp(inside, axis=0).argmax())
            value[node] = np.median(inside[:, axis[node]])
        right = inside[:, axis[node]] > value[node]
        groups += [inside[~right], inside[right]]
        left_high, right_low = high.copy(), low.copy()
        left_high[axis[node]] = right_low[axis[node]] = value[node]
        boxes += [(low, left_high), (right_low, high)]
    low, high = (np.array(side) for side in zip(*boxes[2 ** depth - 1:], strict=True))
    return Tree(axis, value, low, high)


class Region:
    """The vectors of one region, in the order of the leaves of their own kd-tree."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        points = unit(vectors) @ projection(vectors.shape[1])
        self.tree = build(points, max(0, math.ceil(math.log2(max(1, len(ids)) / LEAF_ROWS))))
        leaf = self.tree.leaf(points)
        order = np.lexsort((ids, leaf))
        self.ids, self.vectors = ids[order], vectors[order]
        self.norms = np.sqrt((self.vectors * self.vectors).sum(1))
        self.begin = np.searchsorted(leaf[order], np.arange(len(self.tree.low) + 1))

    def nearest(self, own_id: int, query: np.ndarray, k: int, worst: float,
                limit: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the ``k`` nearest found, but the query's own row.

        ``worst`` is the cosine of the k-th best of other regions, ``limit`` the quantile
        at which the search stops.
        """
        norm = math.sqrt((query * query).sum())
        away = self.tree.distances(query / norm @ projection(len(query)))
        order = np.argsort(away)
        ids, scores, at, step = np.empty(0, np.int64), np.empty(0), 0, 2
        while at < len(order) and away[order[at]] <= limit * (2 - 2 * worst):
            rows = np.concatenate([np.arange(self.begin[leaf], self.begin[leaf + 1])
                                   for leaf in order[at:at + step]])
            rows = rows[self.ids[rows] != own_id]
            # Summed row by row, so that equal vectors have exactly equal scores.
            found = (self.vectors[rows] * query).sum(1) / (self.norms[rows] * norm)
            ids, scores = np.concatenate([ids, self.ids[rows]]), np.concatenate([scores, found])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            if len(ids) == k:
                worst = max(worst, scores[-1])
            at, step = at + step, step * 2
        return ids, scores


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null, no infinite component, not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _search(pairs: DataFrame, rows: DataFrame, k: int, limit: float) -> DataFrame:
    """The nearest of each query in each block it is sent to.

    Both sides have ``block`` and ``part``: blocks bound the rows of a task, parts its queries.
    """
    def find(queries: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(data):
            region = Region(data["id"].to_numpy(), np.stack(data["vector"]).astype(float))
            for own, vector, worst in zip(queries["query_id"], queries["vector"],
                                          queries["worst"], strict=True):
                ids, scores = region.nearest(own, np.asarray(vector, float), k, worst, limit)
                out.append(pd.DataFrame({"query_id": own, "vec_id": ids, "score": scores}))
        return pd.concat(out) if out else pd.DataFrame(
            {"query_id": pd.Series(dtype="int64"), "vec_id": pd.Series(dtype="int64"),
             "score": pd.Series(dtype="float64")})

    return (pairs.groupBy("block", "part").cogroup(rows.groupBy("block", "part"))
            .applyInPandas(find, "query_id bigint, vec_id bigint, score double"))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5,
                       confidence: float = CONFIDENCE) -> DataFrame:
    """``query_id, rank, vec_id, score`` for the ``k`` nearest rows of each query.

    Both tables have ``vec_id, embedding``; a query's own row, known by its id, is left
    out.  Score is the cosine in double precision; ties go to the smaller ``vec_id``.
    Vectors without a direction (see :func:`usable`) take no part, and a query with fewer
    than ``k`` candidates gets them all.  All vectors must have the same width.

    A query first searches its own region, and then those regions where the chi-square
    test, given what it has found, still expects a nearer vector.  A region holding more
    than ``REGION_ROWS`` rows, such as copies of one vector, is divided among several tasks.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    vectors, queries = (
        table.where(usable(F.col("embedding"))).select(
            F.col("vec_id").cast("bigint").alias("id"), F.col("embedding").alias("vector"))
        for table in (vectors, queries))
    n = vectors.count()
    share = min(1.0, SAMPLE_ROWS / max(n, 1))
    sample = (vectors.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000)
              .select("vector").limit(2 * SAMPLE_ROWS).toPandas()["vector"])
    points = np.stack(sample).astype(float) if len(sample) else np.ones((1, 1))
    depth = max(0, math.ceil(math.log2(min(max(n, 1) / REGION_ROWS, len(points) / 16 + 1))))
    tree = build(unit(points) @ projection(points.shape[1]), depth)

    def located(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = unit(np.stack(batch["vector"]).astype(float))
                yield batch.assign(region=tree.leaf(found @ projection(found.shape[1])))

    schema = vectors.withColumn("region", F.lit(0)).schema
    rows, asked = (t.mapInPandas(located, schema) for t in (vectors, queries))
    sizes = {r.region: r.n for r in rows.groupBy("region").agg(F.count("*").alias("n")).collect()}
    # Regions and their blocks, as columns: a table of at most SAMPLE_ROWS / 16 regions.
    blocks = spark.createDataFrame(
        [(region, -(-size // REGION_ROWS)) for region, size in sizes.items()] or [(0, 1)],
        "region int, blocks bigint")
    parts = max(1, -(-queries.count() // QUERY_ROWS))
    rows = (rows.join(F.broadcast(blocks), "region").select(
        F.struct("region", F.pmod(F.xxhash64(F.lit(1), "id"), "blocks").alias("b")).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "id", "vector"))

    def sent(to: DataFrame) -> DataFrame:
        return (to.join(F.broadcast(blocks), "region").select(
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("b"), "*")
            .select(F.struct("region", "b").alias("block"),
                    F.pmod(F.xxhash64(F.lit(2), "id"), F.lit(parts)).cast("int").alias("part"),
                    F.col("id").alias("query_id"), "vector", "worst"))

    limit = chi_square_quantile(confidence)
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    home = _search(sent(asked.withColumn("worst", F.lit(-1.0))), rows, k, limit)
    home = (home.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
            .drop("rank").checkpoint())
    bound = home.groupBy("query_id").agg(
        F.when(F.count("*") == k, F.min("score")).otherwise(F.lit(-1.0)).alias("worst"))

    def onward(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = unit(np.stack(batch["vector"]).astype(float))
                found = found @ projection(found.shape[1])
                open_ = [np.flatnonzero(tree.distances(p) <= limit * (2 - 2 * worst))
                         for p, worst in zip(found, batch["worst"], strict=True)]
                near = batch.assign(other=open_).explode("other").dropna(subset=["other"])
                near = near[near["other"] != near["region"]]
                yield near.assign(region=near["other"].astype("int32")).drop(columns="other")

    known = asked.join(bound, F.col("id") == F.col("query_id"), "left").select(
        "id", "vector", "region", F.coalesce("worst", F.lit(-1.0)).alias("worst"))
    others = _search(sent(known.mapInPandas(onward, known.schema)), rows, k, limit)
    return (home.unionByName(others).withColumn("rank", F.row_number().over(place))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def run_nearest_neighbours(spark: SparkSession, source_dir: str, every: int = 50) -> DataFrame:
    """The five nearest rows of each row whose id is divisible by ``every``."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % every == 0))
