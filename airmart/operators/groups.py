"""Group-level operators: sizes, multiset signatures, rows of qualifying groups."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ROWS_IN_PART = 1_000_000
"""How many rows of a large table one task sorts or groups, about."""


def parts_for(spark: SparkSession, rows: int) -> int:
    """In how many parts ``rows`` rows are spread; the session's shuffle partitions are the least."""
    return max(math.ceil(rows / ROWS_IN_PART), int(spark.conf.get("spark.sql.shuffle.partitions")))


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` with equal keys brought together, in enough parts for ``rows`` rows.

    The session's number of shuffle partitions is the least.  A fixed number would let the
    memory of each task grow with the table.
    """
    parts = parts_for(df.sparkSession, rows)
    if parts == parts_for(df.sparkSession, 0):
        return df.repartition(*keys)
    return df.repartition(parts, *keys)


def one_copy(df: DataFrame, key: str, rows: int) -> DataFrame:
    """One copy of each row, with equal keys brought together; ``rows`` as in :func:`spread`.

    Copies are found side by side in sorted rows.  ``distinct`` would hold all rows of a task
    in two hash tables, and a join on the key would sort them once more.
    """
    copies = Window.partitionBy(key, *(c for c in df.columns if c != key)).orderBy(key)
    return (spread(df, rows, key).withColumn("_copy", F.row_number().over(copies))
            .where("_copy = 1").drop("_copy"))


def group_sizes(df: DataFrame, key: str, counted: str, out: str = "size") -> DataFrame:
    """Non-NULL ``counted`` values per ``key``: one row per key present."""
    return df.groupBy(key).agg(F.count(counted).alias(out))


def multiset_signature(df: DataFrame, key: str, member: str, out: str = "members") -> DataFrame:
    """Per ``key``, its members as a sorted array, duplicates kept.

    Two groups have equal signatures exactly when they hold the same multiset
    of members, whatever the row order.  The array is as long as the group;
    use :func:`repeated_multisets` to build it only where it is needed.
    """
    return df.groupBy(key).agg(F.array_sort(F.collect_list(member)).alias(out))


def _chunks(h: Column) -> list[Column]:
    """A 64-bit hash as four 16-bit numbers, so sums of billions cannot overflow."""
    return [F.shiftrightunsigned(h, 16 * i).bitwiseAND(F.lit(0xFFFF)) for i in range(4)]


def multiset_hash(df: DataFrame, key: str, member: str) -> DataFrame:
    """Per ``key``: its size and a 128-bit order-free hash of its multiset of members.

    The hash of a multiset is the sum of its members' hashes (in 16-bit
    chunks), so it is built by a combinable aggregate: a group holding a
    third of all rows is summed on the map side like any other.  Equal
    multisets have equal hashes; unequal ones collide with negligible chance,
    and :func:`repeated_multisets` confirms every match exactly.
    """
    m = F.col(member)
    parts = _chunks(F.xxhash64(m)) + _chunks(F.xxhash64(F.concat(m, F.lit("\u0001"))))
    aggs = [F.sum(c).alias(f"_h{i}") for i, c in enumerate(parts)]
    return df.where(m.isNotNull()).groupBy(key).agg(F.count(m).alias("_size"), *aggs)


def repeated_multisets(df: DataFrame, key: str, member: str, out: str = "members",
                       hashes: DataFrame | None = None, min_holders: int = 2, rows: int = 0) -> DataFrame:
    """``key, out`` for the groups whose multiset of members some other group repeats.

    Groups are first matched on :func:`multiset_hash`; only groups whose hash
    occurs ``min_holders`` or more times become candidates, and only their
    members are gathered into sorted arrays.  Callers group on the exact
    arrays, so a hash collision can only add a candidate, never a wrong match.
    ``hashes`` may pass a (filtered) result of :func:`multiset_hash` to
    restrict the groups considered.  ``rows`` tells about how many groups there are, if many.
    """
    if hashes is None:
        hashes = multiset_hash(df, key, member)
    sig = [c for c in hashes.columns if c != key]
    shared = hashes.groupBy(*sig).agg(F.count("*").alias("_holders")).where(
        F.col("_holders") >= min_holders).drop("_holders")
    candidates = hashes.join(spread(shared, rows, *sig), sig, "left_semi").select(key)
    members = df.where(F.col(member).isNotNull()).join(candidates, key, "left_semi")
    return multiset_signature(members, key, member, out)


def rows_of_groups_sized(df: DataFrame, key: str, counted: str, size: int) -> DataFrame:
    """Rows whose ``key`` group has exactly ``size`` non-NULL ``counted`` values.

    Sizes come from a combinable count (a hot key is counted on the map side);
    the rows of qualifying keys are then kept with a semi-join, where adaptive
    execution splits a skewed key's partition.
    """
    sized = group_sizes(df, key, counted, "_size").where(F.col("_size") == size)
    return df.join(sized.select(key), key, "left_semi")


def above_mean(df: DataFrame, value: str) -> DataFrame:
    """Rows whose ``value`` is strictly greater than the mean of ``value``."""
    mean = df.agg(F.avg(value)).scalar()
    return df.where(F.col(value) > mean)
