"""Groups of similar sets, found inside buckets that bring similar sets together.

An operator first puts every set into buckets so that two similar sets meet in one (by
bands of a signature, by rare elements, ...).  :func:`groups_in_buckets` then decides
which members of the buckets are linked, directly or through others, without comparing
all pairs: members meet leaders first, and only what stays apart in a bucket is compared
in full.

Sets are compared by parity bits before any text is fetched.  Each element of a set flips
one bit.  Two sets differ in at least as many elements as their bits differ in, so a pair
whose bits differ too much can't be similar.  That excludes pairs for certain; the rest is
decided exactly by the operator.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airmart.llm.textscan import mix
from airmart.operators.graph import connected_components
from airmart.session import stored

WIDEST = 1 << 16
"""Most bits of a set; larger sets share bits and are excluded less often."""

GROUP_SETS = 2048
GROUP_ELEMENTS = 1 << 20
"""About how many sets, and elements in all of them, are half of what one group compares."""


def parity_bits(owner: np.ndarray, item: np.ndarray, size: np.ndarray) -> pa.Array:
    """A binary value for each set of ``size`` different items, two to four bits an item."""
    width = np.clip(1 << np.ceil(np.log2(np.maximum(2 * size, 64))).astype(np.int64), 64, WIDEST)
    begin = np.cumsum(width) - width
    place = begin[owner] + (mix(item) & (width[owner] - 1).astype(np.uint64)).astype(np.int64)
    odd = (np.bincount(place, minlength=int(width.sum())) & 1).astype(np.uint8)
    offsets = np.concatenate([[0], np.cumsum(width // 8)]).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(size), [
        None, pa.py_buffer(offsets), pa.py_buffer(np.packbits(odd, bitorder="little"))])


class Bits:
    """The parity bits of many sets."""

    def __init__(self, column: pa.Array):
        kind = np.int64 if pa.types.is_large_binary(column.type) else np.int32
        _, offsets, data = column.buffers()
        self.start = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1]
        self.width = np.diff(self.start) * 8
        self.data = np.frombuffer(data, np.uint8)

    def rows(self, which: np.ndarray, width: int) -> np.ndarray:
        """The bits of sets of one own width, as rows of words, folded to ``width``."""
        own = int(self.width[which[0]]) // 8
        words = self.data[self.start[which][:, None] + np.arange(own)].view(np.uint64)
        while words.shape[1] * 64 > width:
            half = words.shape[1] // 2
            words = words[:, :half] ^ words[:, half:]
        return words


def most_differences(size_a: np.ndarray, size_b: np.ndarray, threshold: float) -> np.ndarray:
    """In how many elements two sets of these sizes may differ at a similarity of ``threshold``."""
    return (size_a + size_b) * (1 - threshold) / (1 + threshold) + 1e-6


def _possible(threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = Bits(batch.column("bits_a")), Bits(batch.column("bits_b"))
            limit = most_differences(*(np.asarray(batch.column(f"size_{x}")) for x in "ab"), threshold)
            fits = np.zeros(len(batch), bool)
            for pair in np.unique(np.stack([a.width, b.width]), axis=1).T:
                at = np.flatnonzero((a.width == pair[0]) & (b.width == pair[1]))
                apart = a.rows(at, pair.min()) ^ b.rows(at, pair.min())
                fits[at] = np.bitwise_count(apart).sum(1) <= limit[at]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(
                pa.array(fits))

    return keep


def possible_pairs(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``a, b`` that their parity bits don't exclude."""
    side = [sets.select(*(F.col(c).alias(f"{c}_{x}") for c in ("size", "bits")), F.col("node").alias(x))
            for x in "ab"]
    return (pairs.join(side[1], "b").join(side[0], "a")
            .select("a", "b", "size_a", "size_b", "bits_a", "bits_b")
            .mapInArrow(_possible(threshold), "a bigint, b bigint"))


def _meeting(threshold: float) -> Callable[[pa.Table], pa.Table]:
    def compare(group: pa.Table) -> pa.Table:
        """Pairs of the two parts, of different components, that the bits don't exclude."""
        node, component, size, part = (np.asarray(group.column(c))
                                       for c in ("node", "component", "size", "part"))
        bits = Bits(pa.concat_arrays(group.column("bits").chunks))
        low, high = part == part.min(), part == part.max()
        found = [np.empty((2, 0), np.int64)]
        for width in np.unique(bits.width):
            # Similar sets are less than twice as large, so their widths are at most a step apart.
            for mine, other in ((width, width), (width, 2 * width), (2 * width, width)):
                left = np.flatnonzero(low & (bits.width == mine))
                right = np.flatnonzero(high & (bits.width == other))
                if not len(left) or not len(right):
                    continue
                right = right[np.argsort(size[right], kind="stable")]
                rows, columns = bits.rows(left, width), bits.rows(right, width)
                begin = np.searchsorted(size[right], size[left] * threshold - 1e-6)
                end = np.searchsorted(size[right], size[left] / threshold + 1e-6, "right")
                for i, a, b, own in zip(left, begin, end, rows, strict=True):
                    near = right[a:b]
                    apart = np.bitwise_count(columns[a:b] ^ own).sum(1)
                    hit = near[(apart <= most_differences(size[i], size[near], threshold))
                               & (component[near] != component[i])]
                    found.append(np.stack([np.minimum(node[i], node[hit]), np.maximum(node[i], node[hit])]))
        a, b = np.unique(np.concatenate(found, axis=1), axis=1)
        return pa.table({"a": a, "b": b})

    return compare


def pairs_apart(buckets: DataFrame, labels: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``a, b`` of one bucket and of different components that their bits don't exclude.

    The members of a bucket's largest component are dealt into parts, and so are all its
    others.  Every part of the others meets every part of the bucket in a group of its own.
    So a task never holds more than two parts, and the largest component never meets itself.
    Buckets with the same members are compared once.
    """
    members = buckets.join(labels, "node")
    per_key = (members.groupBy("key", "component").agg(
        F.count("*").alias("n"), F.sum("size").alias("elements"), F.bit_xor(F.xxhash64("node")).alias("content"))
        .groupBy("key").agg(
            F.max_by(F.struct("component", "n", "elements"), F.struct("n", "component")).alias("main"),
            F.sum("n").alias("n"), F.sum("elements").alias("elements"), F.bit_xor("content").alias("content"))
        .where("main.n < n and n > 2").groupBy("n", "elements", "content")
        .agg(F.min_by(F.struct("key", "main"), "key").alias("first")))

    def parts(n: str, elements: str) -> Column:
        return F.expr(f"cast(ceil(greatest(({n}) / {GROUP_SETS}, ({elements}) / {GROUP_ELEMENTS}, 1)) as int)")

    mixed = per_key.select("first.key", F.col("first.main.component").alias("main"),
                           parts("n - first.main.n", "elements - first.main.elements").alias("others"),
                           parts("first.main.n", "first.main.elements").alias("rest"))
    spread, in_main = F.xxhash64(F.lit(3), "node"), F.col("component") == F.col("main")
    part = F.when(in_main, F.col("others") + F.pmod(spread, F.col("rest"))).otherwise(
        F.pmod(spread, F.col("others"))).cast("int")
    meets = F.sequence(F.lit(0), F.col("others") - 1 + F.when(in_main, 0).otherwise(F.col("rest")))
    groups = (members.drop("size").join(mixed, "key").withColumn("part", part)
              .join(sets, "node").withColumn("other", F.explode(meets))
              .select("key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                      "node", "component", "size", "part", "bits"))
    return groups.groupBy("key", "low", "high").applyInArrow(
        _meeting(threshold), "a bigint, b bigint").distinct()


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """The components after joining those of each linked pair ``a, b``."""
    ends = links.join(labels.select(F.col("node").alias("a"), F.col("component").alias("src")), "a").join(
        labels.select(F.col("node").alias("b"), F.col("component").alias("dst")), "b").select("src", "dst")
    ends = stored(ends.where("src != dst").distinct(), "links")
    nodes = ends.select(F.col("src").alias("node")).unionByName(ends.select(F.col("dst").alias("node")))
    merged = connected_components(nodes, ends).select(
        F.col("node").alias("old"), F.col("component").alias("new"))
    return stored(labels.join(merged, F.col("component") == F.col("old"), "left").select(
        "node", F.coalesce("new", "component").alias("component")), "labels")


def groups_in_buckets(buckets: DataFrame, sets: DataFrame, threshold: float,
                      links: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``node, component`` for every node of the buckets; the component is its smallest node.

    ``buckets`` has ``key, node, size``, ``sets`` has ``node, size, bits`` and ``links`` returns
    those of the pairs ``a, b`` that are truly linked.  In the first turn every member of a
    bucket is compared with the one of the smallest component, later with a random one, until
    a turn links nothing.  In buckets that are still not one component, all members of
    different components are then compared.  Both tables are read often, so they should be stored.
    """
    labels = stored(buckets.select("node").distinct().withColumn("component", F.col("node")), "labels")
    tried, turn = None, 0
    while True:
        # One order for all buckets, so that members of many common buckets share a leader.
        order = F.col("component") if turn == 0 else F.xxhash64(F.lit(turn), "node")
        members = buckets.join(labels, "node")
        leaders = members.groupBy("key").agg(
            F.min_by(F.struct("node", "component"), F.struct(order, "node")).alias("leader"),
            F.min("component").alias("low"), F.max("component").alias("high"))
        # Buckets that have become one component are done.
        mixed = stored(members.join(leaders.where("low != high").select("key", "leader"), "key"), "buckets")
        pairs = (mixed.where("component != leader.component")
                 .select(F.least("node", "leader.node").alias("a"),
                         F.greatest("node", "leader.node").alias("b")).distinct())
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = stored(pairs, "pairs")
        found = stored(links(possible_pairs(pairs, sets, threshold)), "links")
        buckets = mixed.select("key", "node", "size")
        if found.isEmpty():
            break
        labels = _merged(labels, found)
        tried = pairs if tried is None else tried.unionByName(pairs)
        turn += 1
    rest = pairs_apart(buckets, labels, sets, threshold)
    if tried is not None:
        rest = rest.join(tried, ["a", "b"], "left_anti")
    found = stored(links(stored(rest, "pairs")), "links")
    return labels if found.isEmpty() else _merged(labels, found)
