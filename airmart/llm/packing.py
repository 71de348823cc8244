"""Batches of sequences of similar length.

Sequences in a batch are padded to the longest of their bucket.  Dynamic programming
over the histogram of all lengths chooses the bucket boundaries that need the least
padding; inside a bucket, batches are filled up to a budget of tokens.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airmart.llm.running import shuffled, with_start
from airmart.session import shared_dir

WORD = r"[^\x20\x09-\x0D]+"
EXACT_LENGTHS = 512
STEPS_PER_DOUBLING = 128


def length_bin(length: Column) -> Column:
    """Histogram bin of a length: exact when short, within 0.6 % when long.

    Even lengths in the billions need fewer than 4,000 bins.
    """
    doublings = F.log2(F.greatest(length, F.lit(1)) / EXACT_LENGTHS)
    return F.when(length <= EXACT_LENGTHS, length).otherwise(
        EXACT_LENGTHS + F.ceil(doublings * STEPS_PER_DOUBLING)).cast("int")


def best_limits(lengths: np.ndarray, counts: np.ndarray, n_buckets: int) -> list[int]:
    """The at most ``n_buckets`` padded lengths that need the least padding in all.

    ``lengths`` ascend, and every bucket ends at one of them.
    """
    n = len(lengths)
    if not n:
        return []
    rows = np.concatenate([[0], np.cumsum(counts, dtype=np.float64)])
    # Padded tokens of the first j lengths in one bucket, then in more and more buckets.
    best, cuts = lengths * rows[1:], []
    for _ in range(min(n_buckets, n) - 1):
        cut, new = np.zeros(n, int), best.copy()
        for j in range(1, n):
            cost = best[:j] + lengths[j] * (rows[j + 1] - rows[1:j + 1])
            i = int(cost.argmin())
            if cost[i] < new[j]:
                new[j], cut[j] = cost[i], i + 1
        best = new
        cuts.append(cut)
    limits, j = [], n - 1
    for cut in reversed(cuts):
        if cut[j]:
            limits.append(int(lengths[j]))
            j = int(cut[j]) - 1
    return sorted({*limits, int(lengths[j])})


def pack(rows: DataFrame, length: str, key: str, n_buckets: int = 16,
         batch_tokens: int = 65536) -> DataFrame:
    """Add ``padded_length``, ``batch`` and ``place`` to every row.

    ``padded_length`` names the bucket; ``batch`` counts from 0 in each bucket and
    ``place`` from 0 in each batch.  A batch holds as many sequences as fit into
    ``batch_tokens`` after padding, and one that is longer still gets a batch of its
    own.  A null length counts as 0.  Rows meet in a repeatable shuffled order.
    Only the histogram reaches the driver.  ``rows`` is read three times.
    """
    rows = rows.withColumn(length, F.coalesce(F.col(length), F.lit(0)))
    histogram = sorted((r.longest, r.n) for r in rows.groupBy(length_bin(F.col(length))).agg(
        F.max(length).alias("longest"), F.count("*").alias("n")).collect())
    limits = best_limits(np.array([x for x, _ in histogram], float),
                         np.array([n for _, n in histogram], float), n_buckets)
    bucket = F.lit(limits[-1] if limits else 0)
    for limit in reversed(limits[:-1]):
        bucket = F.when(F.col(length) <= limit, F.lit(limit)).otherwise(bucket)
    rows = rows.withColumn("padded_length", bucket.cast("long"))
    numbered = with_start(rows, ["padded_length"], F.lit(1), "place", [shuffled(key), F.col(key)])
    fits = F.greatest(F.lit(1), F.expr(f"{int(batch_tokens)} div greatest(padded_length, 1)"))
    return (numbered.withColumn("batch", F.floor(F.col("place") / fits))
            .withColumn("place", F.col("place") % fits))


def pack_documents(docs: DataFrame, **options: int) -> DataFrame:
    """Pack documents by their number of words; see :func:`pack`."""
    shared_dir(docs.sparkSession)
    lengths = docs.select(
        "doc_id", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
        .alias("n_tokens")).checkpoint()
    return pack(lengths, "n_tokens", "doc_id", **options)


def run_length_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bucket, batch and place of every document."""
    return pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
