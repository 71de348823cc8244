"""Documents linked by nearly equal sets of word runs: an exact size-aware join.

Two sets of three-word runs are linked when they share at least 90 % of all their runs.
How two such sets find each other depends on their sizes:

- Small sets enumerate subsets.  For sets of s and t elements the limit asks for a fixed
  number c of common ones, so each writes all its subsets of c elements, and two sets are
  linked just when they write the same one.
- Large sets are found in inverted lists.  Their elements are dealt into a few more groups
  than linked sets may differ in elements, so two linked sets agree in a whole group.  Each
  group has a list of the sets that hold it.  Lists of single elements would grow with the
  documents, as any run of common words does; a group of several is rarely met by chance.

The boundary between the two is where subsets cost more than lists, by the sizes and lists
of the given documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airmart.llm.linking import groups_in_buckets, parity_bits
from airmart.llm.textscan import Texts, mix, slices, texts
from airmart.session import shared_dir, stored

SHINGLE_WORDS = 3
PERCENT = 90
"""Common runs in a hundred of all runs that link two documents."""

MOST_SMALL = 28
"""Largest set that may enumerate subsets; from 29 elements on, triples would have to be left out."""

SPARE = 2
"""Groups of elements that may be empty, beyond those that linked sets need."""

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def lower_texts(column: pa.Array) -> Texts:
    """The texts with A to Z in lower case."""
    t = texts(column)
    return Texts(_LOWER[t.data], t.offsets)


def least_common(a: int | np.ndarray, b: int | np.ndarray) -> int | np.ndarray:
    """Elements that linked sets of ``a`` and ``b`` elements share at least."""
    return -(-PERCENT * (a + b) // (100 + PERCENT))


@lru_cache
def size_classes(most: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest size of each class of sizes up to ``most``, and its number of groups.

    Each class reaches half as far again as the one before.  Classes in which linked sets
    must be equal have no groups, as equal sets are one already.
    """
    edges = [1]
    while edges[-1] <= most:
        edges.append(max(edges[-1] + 1, edges[-1] * 3 // 2))
    top = np.array(edges[1:]) - 1
    differ = 2 * top * (100 - PERCENT) // (100 + PERCENT)
    return np.array(edges[:-1]), np.where(differ > 0, differ + 1 + SPARE, 0)


def element_groups(owner: np.ndarray, item: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The set and key of each list that the sets stand in.

    A pair is found in the class of its larger set, so a set just below a class joins it too.
    A set with few empty groups agrees in one with elements; the others list empty ones as well.
    """
    edges, groups = size_classes(int(size.max(initial=1)) * 100 // PERCENT + 1)
    own = np.searchsorted(edges, size, "right") - 1
    largest = np.searchsorted(edges, size * 100 // PERCENT, "right") - 1
    sets, keys = [], []
    for step in range(int((largest - own).max(initial=0)) + 1):
        kind = own + step
        count = np.where((size > 0) & (kind <= largest), groups[np.minimum(kind, len(groups) - 1)], 0)
        begin = np.cumsum(count) - count
        used = count[owner] > 0
        who, what = owner[used], item[used]
        place = begin[who] + (mix(what + np.uint64(1)) % count[who].astype(np.uint64)).astype(np.int64)
        content = np.zeros(int(count.sum()), np.uint64)
        np.add.at(content, place, mix(what))
        which = np.repeat(np.arange(len(size)), count)
        number = (np.arange(len(which)) - begin[which]).astype(np.uint64)
        empty = np.bincount(place, minlength=len(which)) == 0
        keep = ~empty | (np.bincount(which[empty], minlength=len(size)) > SPARE)[which]
        keys.append(mix(content + mix((kind[which].astype(np.uint64) << np.uint64(32)) + number))[keep])
        sets.append(which[keep])
    return np.concatenate(sets), np.concatenate(keys)


def _lists(owner: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
    order = np.argsort(owner, kind="stable")
    offsets = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n))])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values[order].view(np.int64)))


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, column in slices(batch, batch.column("text")):
            t = lower_texts(column)
            owner, item, _ = t.shingle_sets(SHINGLE_WORDS)
            size = np.bincount(owner, minlength=len(t))
            # The sums of scrambled elements name a set, whatever their order.
            same = np.zeros((len(t), 2), np.uint64)
            for k in (0, 1):
                np.add.at(same[:, k], owner, mix(item + np.uint64(k + 2)))
            small = (size <= MOST_SMALL)[owner]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(size, pa.int64()),
                 pa.array([row.tobytes() for row in same], pa.binary()), parity_bits(owner, item, size),
                 _lists(*element_groups(owner, item, size), len(t)), _lists(owner[small], item[small], len(t))],
                ["doc_id", "size", "same", "bits", "listed", "items"])


def shared_subsets(size: int, boundary: int) -> list[tuple[int, int, int]]:
    """Sizes ``low, high`` of linked pairs that a set of ``size`` can be in, and elements to leave out.

    Equal sets are one already, so pairs that must be equal are left out.
    """
    found = []
    for other in range(1, boundary + 1):
        low, high = min(size, other), max(size, other)
        common = least_common(low, high)
        if common <= low and not (low == high == common):
            found.append((low, high, size - common))
    return found


def best_boundary(sizes: dict[int, tuple[int, float]]) -> int:
    """The size up to which subsets cost less than lists.

    ``sizes`` has the number of sets of each small size and the summed length of their lists.
    """
    def cost(boundary: int) -> float:
        subsets = sum(n * sum(comb(s, out) for _, _, out in shared_subsets(s, boundary))
                      for s, (n, _) in sizes.items() if s <= boundary)
        # Sets just below the boundary are listed too, for their larger partners.
        return subsets + sum(scan for s, (_, scan) in sizes.items() if not only_small(s, boundary))

    return min(range(MOST_SMALL + 1), key=cost)


def only_small(size: int, boundary: int) -> bool:
    """Whether every set linked with one of ``size`` is at most as large as the boundary."""
    return size <= boundary and least_common(size, boundary + 1) > size


def _subsets(boundary: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def enumerate_(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, size = (np.asarray(batch.column(c)) for c in ("node", "size"))
            items = mix(np.asarray(batch.column("items").flatten()).view(np.uint64))
            begin = np.cumsum(size) - size
            for s in np.unique(size):
                rows = np.flatnonzero(size == s)
                values = items[begin[rows][:, None] + np.arange(s)]
                for low, high, out in shared_subsets(int(s), boundary):
                    left_out = np.array(list(combinations(range(s), out)), np.int64).reshape(comb(s, out), out)
                    tag = np.uint64((low << 32) + (high << 16))
                    key = mix(values.sum(1)[:, None] - values[:, left_out].sum(2) + tag)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key.ravel().view(np.int64)), pa.array(np.repeat(node[rows], len(left_out))),
                         pa.array(np.full(key.size, s))], ["key", "node", "size"])

    return enumerate_


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, column in slices(batch, batch.column("text_a")):
            sets = []
            for side in (column, part.column("text_b")):
                owner, item, _ = lower_texts(side).shingle_sets(SHINGLE_WORDS)
                sets.append((mix(item + owner.astype(np.uint64)), owner))
            (a, owner_a), (b, owner_b) = sets
            common = np.bincount(owner_a[np.isin(a, b)], minlength=len(part))
            either = (np.bincount(owner_a, minlength=len(part))
                      + np.bincount(owner_b, minlength=len(part)) - common)
            yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b")], ["a", "b"]).filter(
                pa.array(100 * common >= PERCENT * either))


def verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose whole texts are linked."""
    ends = pairs.select(F.col("a").alias("doc_id")).unionByName(pairs.select(F.col("b").alias("doc_id")))
    needed = docs.join(ends.distinct(), "doc_id", "left_semi")
    side = [needed.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab"]
    return (pairs.join(side[1], "b").join(side[0], "a").select("a", "b", "text_a", "text_b")
            .mapInArrow(_linked, "a bigint, b bigint").distinct())


def linked_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row; the component is its smallest ``doc_id``.

    Texts are compared in lower case (A to Z only).  A text of fewer than three words is one
    run of them all.  Null texts and texts without words have no runs and are linked with
    nothing.  Runs are known by 64-bit hashes.  Repeated rows count as copies; a row without
    a ``doc_id`` is described but linked with nothing.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    found = stored(docs.mapInArrow(
        _described, "doc_id bigint, size bigint, same binary, bits binary, listed array<bigint>, "
                    "items array<bigint>"), "shingle-sets")
    sets = stored(found.where("size > 0 and doc_id is not null").groupBy("same").agg(
        F.min("doc_id").alias("node"), *(F.any_value(c).alias(c) for c in ("size", "bits", "listed", "items"))),
        "different-sets")
    small = sets.where(F.col("size") <= MOST_SMALL)
    in_lists = small.select(F.explode("listed").alias("key"), "size")
    lengths = in_lists.groupBy("key").agg(F.count("*").alias("length"))
    scans = in_lists.join(lengths, "key").groupBy("size").agg(F.sum("length").alias("scans"))
    by_size = small.groupBy("size").agg(F.count("*").alias("n")).join(scans, "size", "left").collect()
    boundary = best_boundary({r["size"]: (r["n"], r["scans"] or 0) for r in by_size})
    done = [s for s in range(1, boundary + 1) if only_small(s, boundary)]
    listed = sets.where(~F.col("size").isin(done)).select(F.explode("listed").alias("key"), "node", "size")
    subsets = small.where(F.col("size") <= boundary).select("node", "size", "items").mapInArrow(
        _subsets(boundary), "key bigint, node bigint, size bigint")
    # One shuffle serves both the count and the join.
    rows = listed.unionByName(subsets).repartition("key")
    shared = rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    labels = groups_in_buckets(stored(rows.join(shared, "key"), "buckets"), sets.select("node", "size", "bits"),
                               PERCENT / 100, lambda pairs: verified(pairs, docs))
    components = sets.select("same", "node").join(labels, "node", "left").select(
        F.col("same").alias("set"), F.coalesce("component", "node").alias("component"))
    linked = (F.col("same") == F.col("set")) & (F.col("size") > 0) & F.col("doc_id").isNotNull()
    return found.select("doc_id", "size", "same").join(components, linked, "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def run_linked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The component of every document."""
    return linked_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
