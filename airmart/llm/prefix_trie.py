"""The trie of conversation beginnings: which conversations start alike, and what sharing saves.

A conversation is a path of turns, each known by a hash.  Sorted paths are cut into shards
at splitter paths.  Nearly every node of the trie then lies in a single shard, which
finishes it alone.  Only nodes on the way to a splitter can reach over its cut.  They form
the skeleton: every task knows the splitters beside its shard, reports what it holds of
their nodes, and these partial results are added up.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airmart.session import shared_dir, stored

TURN = 20
"""Bytes of a turn in a path: a hash of role and text (16), and the code points of the text."""

SHARD_TURNS = 1 << 18
"""About how many turns of different paths a shard has."""

SPLITTER_TURNS = 64
"""Turns of a path that may serve as a splitter; the rest of it doesn't matter for a cut."""

CELL_IDS = 1024
"""About how many conversation ids are joined at a time."""

NO_ENDS = hashlib.sha256(b"").hexdigest()

_NODE = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
         "n_leaves bigint, saved_tokens bigint, ends_sha256 string, chars bigint, node binary, parent binary")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path`` for every conversation; only hashes of its turns are gathered."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.concat(F.md5(F.concat_ws(":", F.length(role), role, text)), F.lpad(F.hex(F.length(text)), 8, "0"))
    paths = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", turn.alias("hash")))).alias("turns")).select(
            "conv_id", F.unhex(F.array_join("turns.hash", "")).alias("path"))
    if conversations is None:
        return paths
    return conversations.select("conv_id").distinct().join(paths, "conv_id", "left").select(
        "conv_id", F.coalesce("path", F.lit(b"")).alias("path"))


def _ended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each path from the sorted pieces of its list of conversations."""
    names = ["path", "n", "first", "ends"]
    path, n, first, ends = None, 0, 0, hashlib.sha256()
    for batch in batches:
        done: list[tuple] = []
        for p, more, least, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if p != path:
                if path is not None:
                    done.append((path, n, first, ends.hexdigest()))
                path, n, first, ends = p, 0, least, hashlib.sha256()
            ends.update((("," if n else "") + ids).encode())
            n += more
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names)
    if path is not None:
        yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (path, n, first, ends.hexdigest())], names)


def different_paths(paths: DataFrame) -> DataFrame:
    """``path, n, first, ends``: how many conversations a path is, the smallest, and a hash of all.

    The hash needs all ids in order.  They are joined in cells first, so that even a path of
    very many conversations is a short stream of rows.
    """
    low, high, count = paths.agg(F.min("conv_id"), F.max("conv_id"), F.count("*")).first()
    width = max(1, ((high or 0) - (low or 0) + 1) * CELL_IDS // max(count, 1))
    ids = F.sort_array(F.collect_list("conv_id"))
    cells = paths.groupBy("path", F.expr(f"(conv_id - {low or 0}) div {width}").alias("cell")).agg(ids.alias("ids"))
    return (cells.repartition("path").sortWithinPartitions("path", "cell")
            .select("path", F.size("ids").cast("bigint").alias("n"), F.col("ids")[0].alias("first"),
                    F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
            .mapInArrow(_ended, "path binary, n bigint, first bigint, ends string"))


def common_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths begin with in common."""
    most = min(len(a), len(b)) // TURN
    return next((k for k in range(most) if a[k * TURN:(k + 1) * TURN] != b[k * TURN:(k + 1) * TURN]), most)


def splitters(paths: DataFrame) -> list[bytes]:
    """Where to cut the sorted paths: short beginnings, drawn from the paths by their hash."""
    turns = paths.agg(F.sum(F.length("path"))).first()[0] or 0
    cuts = turns // TURN // SHARD_TURNS
    if not cuts:
        return []
    drawn = (paths.orderBy(F.xxhash64("path"), "path").limit(8 * cuts)
             .select(F.substring("path", 1, SPLITTER_TURNS * TURN).alias("path")).collect())
    ordered = sorted({bytes(r.path) for r in drawn} - {b""})
    chosen = [b"", *ordered[7::8]]
    # As short as the difference from the cut before allows.
    return [b[:(common_turns(a, b) + 1) * TURN] for a, b in pairwise(chosen)]


def _dealt(cuts: list[bytes]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = [bisect_right(cuts, p) for p in batch.column("path").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shard, pa.int32())],
                                             [*batch.schema.names, "shard"])

    return deal


def _trie(cuts: list[bytes]) -> Callable[[pa.Table], pa.Table]:
    def nodes_of_shard(rows: pa.Table) -> pa.Table:
        rows = rows.take(pc.sort_indices(rows["path"])).combine_chunks()
        path = rows["path"].combine_chunks()
        depth = np.asarray(pc.binary_length(path)).astype(np.int64) // TURN
        turn = np.frombuffer(b"".join(path.to_pylist()), np.dtype([("a", "u8"), ("b", "u8"), ("chars", ">u4")]))
        begin = np.cumsum(depth) - depth

        # How many turns each path has in common with the one before.
        common = np.minimum(depth, np.concatenate([[0], depth[:-1]]))
        row = np.repeat(np.arange(len(depth)), common)
        k = np.arange(len(row)) - np.repeat(np.cumsum(common) - common, common)
        differ = np.flatnonzero(turn[begin[row] + k] != turn[begin[row - 1] + k])
        changed, at = np.unique(row[differ], return_index=True)
        common[changed] = k[differ[at]]
        common[0] = -1

        # A path passes through depth + 1 nodes and opens those that the one before didn't.
        # By depth and then by path, the paths of each node stand together.
        base = np.cumsum(depth + 1) - depth - 1
        row = np.repeat(np.arange(len(depth)), depth + 1)
        level = np.arange(len(row)) - base[row]
        opens = level > common[row]
        order = np.argsort(level, kind="stable")
        start = np.flatnonzero(opens[order])
        node = np.empty(len(row), np.int64)
        node[order] = np.cumsum(opens[order]) - 1
        top, level = row[order][start], level[order][start]

        def total(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values[row[order]], start)

        n, first = (np.asarray(rows[c]) for c in ("n", "first"))
        n_convs = total(n)
        parent = np.where(level > 0, node[base[top] + np.maximum(level, 1) - 1], -1)

        # The cuts on both sides tell which nodes other shards may hold parts of.
        shard, shared = rows["shard"][0].as_py(), np.zeros(len(start), bool)
        shared[0] = True
        for cut, edge in ((shard - 1, 0), (shard, len(depth) - 1)):
            if 0 <= cut < len(cuts):
                same = min(common_turns(cuts[cut], path[edge].as_py()), len(cuts[cut]) // TURN - 1)
                shared[node[base[edge]:base[edge] + same + 1]] = True

        below = parent[(level > 0) & ~shared]
        n_children = np.bincount(below, minlength=len(start))
        last = node[base + depth]
        has_more = np.bincount(parent[level > 0], minlength=len(start)) > 0
        n_leaves = total((~has_more & ~shared)[last].astype(np.int64))
        chars = np.where(level > 0, turn["chars"][begin[top] + np.maximum(level, 1) - 1] if len(turn) else 0, 0)
        chars = chars.astype(np.int64)
        # What nodes save is summed by the path that opens them; a node leaves out those above it.
        own = np.zeros(len(row), np.int64)
        own[order[start]] = np.where(shared, 0, (n_convs - 1) * chars)
        before = np.concatenate([[0], np.cumsum(own)])
        saved = total(before[base + depth + 1] - before[base]) - (before[base[top] + level] - before[base[top]])

        ends = np.full(len(start), NO_ENDS, object)
        ends[last] = rows["ends"].to_pylist()
        # Only shared nodes and their children need to be known by their paths.
        place = np.full(len(start) + 1, -1)
        place[np.flatnonzero(shared)] = np.arange(shared.sum())
        names = pa.array([path[int(top[i])].as_py()[:int(level[i]) * TURN] for i in np.flatnonzero(shared)],
                         pa.binary())
        name, above = (names.take(pa.array(p, mask=p < 0)) for p in (place[:-1], place[parent]))
        least = np.minimum.reduceat(first[row[order]], start)
        return pa.table({
            "conv_id": least, "depth": level, "parent_conv_id": pa.array(least[parent], mask=place[parent] >= 0),
            "n_convs": n_convs, "n_children": n_children, "n_leaves": n_leaves, "saved_tokens": saved,
            "ends_sha256": pa.array(ends, pa.string()), "chars": chars, "node": name, "parent": above})

    return nodes_of_shard


def _finished(parts: DataFrame) -> DataFrame:
    """The nodes of the skeleton from the parts that the shards hold of them."""
    ends = F.max(F.when(F.col("ends_sha256") != NO_ENDS, F.col("ends_sha256")))
    nodes = parts.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("parent").alias("parent"), F.max("chars").alias("chars"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.coalesce(ends, F.lit(NO_ENDS)).alias("ends_sha256"))
    below = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("more"))
    nodes = nodes.join(below, "node", "left").withColumn(
        "n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    nodes = stored(nodes, "skeleton")
    # Each adds what it is itself to every node above it.
    above = F.explode(F.transform(F.sequence(F.lit(0), F.expr(f"length(node) div {TURN}")),
                                  lambda d: F.col("node").substr(F.lit(1), d.cast("int") * TURN)))
    own = nodes.select(above.alias("node"), (F.col("n_children") == 0).cast("bigint").alias("leaf"),
                       ((F.col("n_convs") - 1) * F.col("chars")).alias("own"))
    sums = own.groupBy("node").agg(F.sum("leaf").alias("leaf"), F.sum("own").alias("own"))
    return nodes.join(sums, "node").select(
        "node", "parent", "conv_id", F.expr(f"length(node) div {TURN}").alias("depth"), "n_convs", "n_children",
        (F.col("n_leaves") + F.col("leaf")).alias("n_leaves"),
        (F.col("saved_tokens") + F.col("own")).alias("saved_tokens"), "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per different beginning of a conversation, from the empty one (depth 0) on.

    ``turns`` has ``conv_id, turn, role, text``, ordered by ``turn`` with nulls first; equal
    numbers are ordered by a hash of role and text, and null roles and texts count as empty.
    ``conversations`` may name further ``conv_id`` without any turn.  A node has its smallest
    conversation, its parent's, and how many conversations begin with it; its children; the
    childless nodes in its subtree; the characters saved there by storing each node once;
    and a SHA-256 of the ids, in order and joined by commas, of the conversations it ends.
    Without conversations there are no nodes.
    """
    shared_dir(turns.sparkSession)
    paths = stored(different_paths(stored(conversation_paths(turns, conversations), "paths")), "different-paths")
    cuts = splitters(paths)
    nodes = stored(paths.mapInArrow(_dealt(cuts), "path binary, n bigint, first bigint, ends string, shard int")
                   .groupBy("shard").applyInArrow(_trie(cuts), _NODE), "nodes")
    skeleton = stored(_finished(nodes.where("node is not null")), "skeleton")
    above = skeleton.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    columns = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
               "ends_sha256")
    rest = nodes.where("node is null").drop("node", "chars").unionByName(
        skeleton.drop("node").withColumn("parent_conv_id", F.lit(None).cast("bigint")))
    return rest.join(above, "parent", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "above")).select(*columns)
