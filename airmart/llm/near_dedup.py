"""Groups of equal and nearly equal documents by ProbMinHash.

A document is the weighted set of its runs of five words.  Each run draws the arrivals
of a Poisson process, seeded by the run and as fast as its weight, into random registers
of the signature; every register keeps the run that came first.  Two registers agree
with the probability Jaccard similarity of the sets, and drawing ends as soon as no later
arrival can win a register.  A second signature gives all runs the same weight, so that
its registers agree with the plain Jaccard similarity, however often a run is repeated.
Documents that agree in a band of registers of either are candidates, and the exact share
of common runs decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airmart.llm.linking import groups_in_buckets, parity_bits
from airmart.llm.textscan import Texts, mix, slices, texts
from airmart.session import shared_dir, stored

SHINGLE_WORDS = 5
BANDS = 20
ROWS = 5
"""Registers per band: at a similarity of 0.8, one pair in 2,800 agrees in no band."""

UNNAMED = 1 << 61
"""Documents without an id are named by numbers from here on."""

_ID_BITS = np.uint64((1 << 24) - 1)


def signatures(owner: np.ndarray, item: np.ndarray, weight: np.ndarray, n: int,
               registers: int) -> np.ndarray:
    """A row of ``registers`` item ids for each of ``n`` sets of different, weighted items.

    Sets without items get the same id everywhere.
    """
    # A register holds the arrival time, whose bits sort like the number, and in its lowest
    # 24 bits the item, so that one minimum keeps both.
    first = np.full(n * registers, np.inf).view(np.uint64)
    label = mix(item) & _ID_BITS
    time, draw, step = np.zeros(len(item)), item, np.uint64(0xD1B54A32D192ED03)
    while len(item):
        draw = mix(draw + step)
        uniform = ((draw >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)
        time = time - np.log(uniform) / weight
        register = ((mix(draw) >> np.uint64(32)) * np.uint64(registers)) >> np.uint64(32)
        np.minimum.at(first, owner * registers + register.astype(np.int64),
                      (time.view(np.uint64) & ~_ID_BITS) | label)
        last = first.reshape(n, registers).max(1).view(np.float64)
        open_ = time < last[owner]
        owner, item, weight, label, time, draw = (
            x[open_] for x in (owner, item, weight, label, time, draw))
    return (first & _ID_BITS).reshape(n, registers)


def band_keys(t: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """The number of different runs of each text, the text and key of each of its bands, and parity bits.

    A text that repeats a run has the bands of two signatures: by weight and by plain sets.
    Without repeats the two are the same.
    """
    owner, shingle, count = t.shingle_sets(SHINGLE_WORDS)
    runs = np.bincount(owner, minlength=len(t))
    repeats = np.bincount(owner[count > 1], minlength=len(t)) > 0
    again = repeats[owner]
    place = np.cumsum(repeats) - 1
    found = np.concatenate([
        signatures(owner, shingle, np.ones(len(owner)), len(t), BANDS * ROWS)[runs > 0],
        # Repeats count less and less, so that a text isn't known by its most repeated line alone.
        signatures(place[owner[again]], shingle[again], 1 + np.log(count[again]),
                   int(repeats.sum()), BANDS * ROWS)]).reshape(-1, BANDS, ROWS)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(found), 1))
    for row in range(ROWS):
        keys = mix(keys + found[:, :, row])
    text = np.repeat(np.concatenate([np.flatnonzero(runs), np.flatnonzero(repeats)]), BANDS)
    order = np.argsort(text, kind="stable")
    return runs, text[order], keys.ravel()[order].view(np.int64), parity_bits(owner, shingle, runs)


def _banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, column in slices(batch, batch.column("text")):
            runs, text, keys, bits = band_keys(texts(column))
            offsets = np.searchsorted(text, np.arange(len(part) + 1))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("node"), part.column("same"), pa.array(runs, pa.int64()),
                 bits, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys))],
                ["doc_id", "node", "same", "size", "bits", "bands"])


def _similarity(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, column in slices(batch, batch.column("text_a")):
            sets = []
            for side in (column, part.column("text_b")):
                owner, shingle, _ = texts(side).shingle_sets(SHINGLE_WORDS)
                sets.append((mix(shingle + owner.astype(np.uint64)), owner))
            (a, owner_a), (b, owner_b) = sets
            common = np.bincount(owner_a[np.isin(a, b)], minlength=len(part))
            either = (np.bincount(owner_a, minlength=len(part))
                      + np.bincount(owner_b, minlength=len(part)) - common)
            yield pa.RecordBatch.from_arrays(
                [part.column("a"), part.column("b"), pa.array(common / np.maximum(either, 1))],
                ["a", "b", "similarity"])


def verified(pairs: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``a, b`` whose texts share at least ``threshold`` of their different runs.

    ``docs`` has ``node, text``.  Only the texts of the pairs leave the scan.
    """
    ends = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node")))
    needed = docs.join(ends.distinct(), "node", "left_semi")
    side = [needed.select(F.col("node").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab"]
    return (pairs.join(side[1], "b").join(side[0], "a").select("a", "b", "text_a", "text_b")
            .mapInArrow(_similarity, "a bigint, b bigint, similarity double")
            .where(F.col("similarity") >= threshold).select("a", "b").distinct())


def _same() -> Column:
    """What equal texts have in common; a null text has only its document."""
    return F.coalesce(F.sha2("text", 256), F.concat_ws(" ", F.lit("null"), F.col("doc_id")))


def _named(docs: DataFrame) -> DataFrame:
    """``doc_id, node, text``: a document without an id is named by its text, above all usual ids."""
    by_text = F.lit(3 * UNNAMED // 2) + F.shiftright(F.xxhash64("text"), 3)
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").select(
        "doc_id", F.coalesce("doc_id", by_text).alias("node"), "text")


def _classes(docs: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Every row's ``doc_id, same``, and ``same, node, class_id`` for every different text."""
    shared_dir(docs.sparkSession)
    named = _named(docs)
    banded = stored(named.select("doc_id", "node", _same().alias("same"), "text").mapInArrow(
        _banded, "doc_id bigint, node bigint, same string, size bigint, bits binary, bands array<bigint>"),
        "bands")
    # Copies are reduced to one row per text.
    sets = stored(banded.groupBy("same").agg(
        F.min("node").alias("node"), *(F.any_value(c).alias(c) for c in ("size", "bits", "bands"))), "sets")
    rows = sets.select("node", "size", F.explode(F.array_distinct("bands")).alias("key"))
    shared = rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    labels = groups_in_buckets(stored(rows.join(shared, "key"), "buckets"), sets.select("node", "size", "bits"),
                               threshold, lambda pairs: verified(pairs, named.select("node", "text"), threshold))
    return banded.select("doc_id", "same"), sets.select("same", "node").join(labels, "node", "left").select(
        "same", "node", F.coalesce("component", "node").alias("class_id"))


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id, class_id`` for every document; the class is its smallest ``doc_id``.

    Equal texts share a class, and so do texts linked by a similarity of ``threshold`` or
    more, directly or through others.  A null text is alone; texts without words are only
    ever equal.  Rows with the same ``doc_id`` and text count once more, as copies; different
    texts should not share an id.  A class whose documents all lack an id has a number from
    ``UNNAMED`` on, which its texts decide.
    """
    rows, classes = _classes(docs, threshold)
    return rows.join(classes, "same").select("doc_id", "class_id")


def keep_one(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One document of each group of near-duplicates, the one that names the class."""
    heads = _classes(docs, threshold)[1].where("node = class_id").select("same", "node")
    inner = docs.select(F.struct(*docs.columns).alias("row"), _same().alias("same"), F.col("doc_id").alias("id"))
    return (inner.join(heads, "same").where(f"id = node or id is null and node >= {UNNAMED}").dropDuplicates(["same"])
            .select(*(F.col("row").getField(c).alias(c) for c in docs.columns)))


def run_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
