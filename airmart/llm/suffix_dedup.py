"""Removal of passages that occur elsewhere, by prefix-free parsing.

A passage is repeated if its ``length`` bytes also start anywhere else in the corpus.
Comparing all suffixes of a corpus is out of reach, but repetitive text has few different
phrases.  Where the hash of 16 bytes is the smallest within ``REACH`` bytes, it triggers
the end of a phrase; equal passages are thus cut into equal phrases, wherever they stand.

1. Dictionary: the surroundings of each trigger are named by a hash and counted.  A passage
   with a trigger that occurs once in the corpus occurs once itself and is left out.
2. Parse: starts whose passages hold the same triggers form a cell.  Cells with equal text
   repeat each other as a whole, without a look at their single starts.
3. Only where cells agree in their triggers but not in their ends, at the edges of repeated
   text, are passages compared start by start.

Every name stands for the place of a phrase or passage in the corpus order: suffixes with
the same name would be neighbours there for ``length`` bytes, which is all that is asked.

Passages can also be found by their number of words, however few bytes those have.  Each run
of so many words is known by the lowest hash of the short runs inside it; only where such a
hash occurs again are the runs themselves counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airmart.llm.textscan import Texts, group_sizes, mix, slices, spread, texts
from airmart.session import run_location, shared_dir

GRAM = 16
REACH = 32
LENGTH = 400
ANCHOR_WORDS = 12


def _smallest(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of each run of ``size`` values."""
    have = 1
    while have < size:
        step = min(have, size - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def triggers(t: Texts, reach: int = REACH) -> np.ndarray:
    """Positions whose next 16 bytes hash lowest within ``reach`` on either side.

    They depend on those bytes alone: none lies nearer than that to an end of its text.
    Of equal hashes the first counts, so a short pattern over and over triggers nothing.
    """
    n = len(t.data) - GRAM + 1
    if n <= 2 * reach:
        return np.empty(0, np.int64)
    halves = np.empty(n + 8, np.uint64)
    for k in range(8):
        part = t.data[k:]
        halves[k::8] = part[:len(part) // 8 * 8].view("<u8")
    hashes = halves[:-8] * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= halves[8:] * np.uint64(0xC2B2AE3D27D4EB4F)
    hashes = (hashes >> np.uint64(32)).astype(np.uint32)
    side = _smallest(hashes, reach)
    middle = hashes[reach:n - reach]
    found = np.flatnonzero((middle < side[:len(middle)]) & (middle <= side[reach + 1:])) + reach
    owner = t.owner(found)
    return found[(found - reach >= t.offsets[owner])
                 & (found + reach + GRAM <= t.offsets[owner + 1])]


def _runs(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending numbers as ranges without gaps."""
    new = np.flatnonzero(np.diff(starts, prepend=-2) != 1)
    return starts[new], starts[np.append(new[1:], len(starts)) - 1] if len(starts) else starts


def cells(t: Texts, cuts: np.ndarray, length: int, reach: int = REACH) -> tuple[np.ndarray, ...]:
    """Ranges of passage starts with the same triggers inside: first, last, triggers from, to.

    ``cuts`` are the triggers of the texts.  The range of triggers is empty where the
    passages hold none.
    """
    after, before = reach, length - GRAM - reach
    begin, end = t.offsets[:-1], t.offsets[1:] - length
    long = end >= begin
    owner = t.owner(cuts)
    edges = np.concatenate([cuts - after + 1, cuts - before])
    owners = np.concatenate([owner, owner])
    inside = (edges >= begin[owners]) & (edges <= end[owners])
    first = np.unique(np.concatenate([begin[long], edges[inside]]))
    owner = t.owner(first)
    last = np.minimum(np.append(first[1:] - 1, len(t.data)), end[owner])
    return (first, last, np.searchsorted(cuts, first + after),
            np.searchsorted(cuts, first + before, "right"))


def _rows(part: pa.RecordBatch, t: Texts, at: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The key of the text that has each position, and the position in it."""
    owner = t.owner(at)
    return part.column("key").take(pa.array(owner)), at - t.offsets[owner]


def _named_triggers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, column in slices(batch, batch.column("text")):
            t = texts(column)
            found = triggers(t)
            key, at = _rows(part, t, found)
            name = t.hashes(found - REACH, found + REACH + GRAM).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(name), key, pa.array(at, pa.int32())],
                                             ["name", "key", "at"])


CELL = "core bigint, name bigint, key bigint, first int, last int, n int"


def _cell_rows(core: np.ndarray | None, name: np.ndarray | None, key: pa.Array, first: np.ndarray,
               last: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    nothing = pa.nulls(len(first), pa.int64())
    return pa.RecordBatch.from_arrays(
        [nothing if core is None else pa.array(core.view(np.int64)),
         nothing if name is None else pa.array(name.view(np.int64)), key,
         *(pa.array(x, pa.int32()) for x in (first, last, n))],
        ["core", "name", "key", "first", "last", "n"])


def _windows(part: pa.RecordBatch, t: Texts, starts: np.ndarray,
             length: int) -> Iterator[pa.RecordBatch]:
    """Passages start by start, those that repeat within the slice once and as known runs."""
    name = t.hashes(starts, starts + length)
    head, n, group = group_sizes(name)
    key, at = _rows(part, t, starts[head])
    yield _cell_rows(None, name[head], key, at, at, n)
    known = np.unique(starts[n[group] > 1])
    first, last = _runs(known)
    # A run doesn't cross texts: the last start of one is a passage short of the next.
    key, at = _rows(part, t, first)
    yield _cell_rows(None, None, key, at, at + last - first, np.full(len(first), 2))


def _cells(length: int) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, column in slices(batch, batch.column("text")):
                t = texts(column)
                cuts = triggers(t)
                lists = part.column("repeated")
                place = np.asarray(lists.flatten(), np.int64)
                owner = np.repeat(np.arange(len(part)), np.asarray(lists.value_lengths().fill_null(0)))
                alone = np.concatenate([[0], np.cumsum(~np.isin(cuts, place + t.offsets[owner]))])
                first, last, a, b = cells(t, cuts, length)
                bare = a >= b
                starts, _ = spread(first[bare], (last - first + 1)[bare])
                yield from _windows(part, t, starts, length)
                keep = ~bare
                keep[keep] = alone[b[keep]] == alone[a[keep]]
                first, last, a, b = (x[keep] for x in (first, last, a, b))
                key, at = _rows(part, t, first)
                yield _cell_rows(t.hashes(cuts[a] - REACH, cuts[b - 1] + REACH + GRAM),
                                 t.hashes(first, last + length), key, at, at + last - first,
                                 np.ones(len(first), np.int64))

    return scan


def _edges(length: int) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, column in slices(batch, batch.column("text")):
                t = texts(column)
                lists = part.column("edges")
                owner = np.repeat(np.arange(len(part)), np.asarray(lists.value_lengths()))
                first, last, n = (np.asarray(x, np.int64) for x in lists.flatten().flatten())
                starts, which = spread(first + t.offsets[owner], last - first + 1)
                key, at = _rows(part, t, starts)
                yield _cell_rows(None, t.hashes(starts, starts + length), key, at, at, n[which])

    return scan


def repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Ranges of starts of repeated passages: ``key, first, last``, which may overlap.

    ``docs`` has ``key, text``, and a key is never null.  Positions count UTF-8 bytes from 0.
    """
    spark = docs.sparkSession
    found = docs.mapInArrow(_named_triggers, "name bigint, key bigint, at int")
    often = found.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name")
    marks = (found.join(often, "name").groupBy(F.col("key").alias("marked"))
             .agg(F.collect_list("at").alias("repeated")))
    folder = run_location(spark, "passage-cells")
    (docs.join(marks, F.col("key") == F.col("marked"), "left")
     .select("key", "text", "repeated").mapInArrow(_cells(length), CELL).write.parquet(folder))
    parsed = spark.read.schema(CELL).parquet(folder)

    inner = parsed.where("core is not null")
    different = inner.groupBy("core", "name").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "first", "last")).alias("one"))
    whole = inner.join(different.where("n > 1").select("core", "name"), ["core", "name"])
    unclear = different.groupBy("core").agg(F.count("*").alias("ends")).where("ends > 1")
    edges = (different.join(unclear, "core").groupBy(F.col("one.key").alias("edged"))
             .agg(F.collect_list(F.struct("one.first", "one.last", F.least("n", F.lit(2)).alias("n")))
                  .alias("edges")))
    # All columns of the texts go along, so that this reads the shuffle that others read too.
    single = (docs.join(edges, F.col("key") == F.col("edged")).mapInArrow(_edges(length), CELL)
              .unionByName(parsed.where("core is null and name is not null")))
    twice = single.groupBy("name").agg(F.sum("n").alias("total")).where("total > 1").select("name")
    parts = [whole, single.where("n = 1").join(twice, "name"), parsed.where("name is null")]
    parts = [part.select("key", "first", "last") for part in parts]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def anchors(t: Texts, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word and anchor of every run of ``words`` words, and the word of each anchor.

    The anchor is the lowest hash of the shorter runs inside.  All places that have it count,
    so equal runs have equal anchors in different places, even where they overlap.
    """
    short = min(ANCHOR_WORDS, words)
    start, _, owner = t.words
    size, n = words - short + 1, len(start) - words + 1
    if n <= 0:
        nothing = np.empty(0, np.int64)
        return nothing, nothing.view(np.uint64), nothing
    hashes = np.full(len(start) - short + 1, ~np.uint64(0))
    at, found = t.windows(short)
    hashes[at] = found
    lowest = _smallest(hashes, size)
    whole = owner[:n] == owner[words - 1:]
    # A place is an anchor if it is the lowest of some run, thus of the run with the highest lowest.
    high = np.full(len(hashes) + size - 1, ~np.uint64(0))
    high[size - 1:size - 1 + n][whole] = ~lowest[whole]
    places = np.flatnonzero(~_smallest(high, size) == hashes)
    return np.flatnonzero(whole), lowest[whole], places


def _named_anchors(words: int) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, column in slices(batch, batch.column("text")):
                t = texts(column)
                _, _, places = anchors(t, words)
                first, name = t.windows(min(ANCHOR_WORDS, words))
                chosen = np.isin(first, places)
                key, _ = _rows(part, t, t.words[0][first[chosen]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(name[chosen].view(np.int64)), key], ["name", "key"])

    return scan


def _named_runs(words: int) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, column in slices(batch, batch.column("text")):
                t = texts(column)
                start, end, owner = t.words
                first, anchor, _ = anchors(t, words)
                lists = part.column("anchors")
                again = np.asarray(lists.flatten(), np.int64).view(np.uint64)
                text = np.repeat(np.arange(len(part)), np.asarray(lists.value_lengths()))
                keep = np.isin(mix(anchor + owner[first].astype(np.uint64)),
                               mix(again + text.astype(np.uint64)))
                first, name = first[keep], t.windows(words)[1][keep]
                key, at = _rows(part, t, start[first])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(name.view(np.int64)), key, pa.array(at, pa.int32()),
                     pa.array(at + end[first + words - 1] - start[first], pa.int32())],
                    ["name", "key", "first", "end"])

    return scan


def repeated_runs(docs: DataFrame, words: int) -> DataFrame:
    """Runs of ``words`` words that also stand anywhere else: ``key, first, end`` in bytes.

    ``docs`` is as for :func:`repeated_passages`.  The kind of space between words doesn't matter.
    """
    found = docs.mapInArrow(_named_anchors(words), "name bigint, key bigint")
    often = found.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name")
    marks = (found.join(often, "name").groupBy(F.col("key").alias("marked"))
             .agg(F.collect_set("name").alias("anchors")))
    folder = run_location(docs.sparkSession, "word-runs")
    schema = "name bigint, key bigint, first int, end int"
    (docs.join(marks, F.col("key") == F.col("marked")).mapInArrow(_named_runs(words), schema)
     .write.parquet(folder))
    runs = docs.sparkSession.read.schema(schema).parquet(folder)
    twice = runs.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name")
    return runs.join(twice, "name").select("key", "first", "end")


def _cut(text: bytes, starts: list[dict], length: int) -> tuple[bytes, int]:
    """The text without the repeated passages, and how many stretches they formed."""
    kept, at, spans = [], 0, 0
    for first, last in sorted((s["first"], s["last"] + length) for s in starts):
        if first > at or not spans:
            kept.append(text[at:first])
            spans += 1
        at = max(at, last)
    return b"".join([*kept, text[at:]]), spans


def _without_repeats(docs: DataFrame, length: int, decode: bool,
                     words: int | None = None) -> DataFrame:
    """``doc`` with the other columns, ``rest`` of each text, ``n_bytes, n_removed, n_spans``."""
    shared_dir(docs.sparkSession)
    # The last two readers of the texts share one shuffle of them.
    docs = docs.select(
        F.struct(*(c for c in docs.columns if c != "text")).alias("doc"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text")).alias("key"),
        "text").repartition("key")
    found = repeated_passages(docs, length)
    if words:
        found = found.unionByName(repeated_runs(docs, words).select(
            "key", "first", (F.col("end") - length).alias("last")))
    spans = (found.groupBy(F.col("key").alias("cut"))
             .agg(F.collect_list(F.struct("first", "last")).alias("starts")))
    kind = pa.string() if decode else pa.binary()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _ in slices(batch, batch.column("text")):
                sizes, left, counts = [], [], []
                for text, starts in zip(part.column("text").cast(pa.binary()).to_pylist(),
                                        part.column("starts").to_pylist(), strict=True):
                    text = text or b""
                    rest, spans = _cut(text, starts, length) if starts else (text, 0)
                    sizes.append(len(text))
                    left.append(rest)
                    counts.append(spans)
                removed = [n - len(rest) for n, rest in zip(sizes, left, strict=True)]
                if decode:
                    left = [rest.decode(errors="ignore") for rest in left]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), pa.array(left, kind),
                     *(pa.array(x, pa.int64()) for x in (sizes, removed, counts))],
                    ["doc", "rest", "n_bytes", "n_removed", "n_spans"])

    nothing = F.lit(0).cast("bigint")
    schema = docs.select("doc", F.col("text").cast("string" if decode else "binary").alias("rest"),
                         *(nothing.alias(c) for c in ("n_bytes", "n_removed", "n_spans"))).schema
    return (docs.join(spans, F.col("key") == F.col("cut"), "left")
            .select("doc", "text", "starts").mapInArrow(scan, schema))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, rest, n_bytes, n_removed, n_spans``: what is left of each text, as binary.

    Every byte covered by a repeated passage goes, the first occurrence included; what is
    left is not judged again.  A null text counts as empty, and a text shorter than
    ``length`` stays whole.  Rows that share a ``doc_id`` must share their text: they are
    copies of each other.
    """
    return _without_repeats(docs.select("doc_id", "text"), length, False).select(
        "doc.doc_id", "rest", "n_bytes", "n_removed", "n_spans")


def cut_documents(docs: DataFrame, length: int = LENGTH, words: int | None = None) -> DataFrame:
    """The documents without their repeated passages, and with all other columns as they were.

    With ``words``, passages of at least so many words go too if they have fewer bytes.
    Characters that lost some of their bytes go too.  ``n_chars``, if there, is counted anew.
    """
    cut = _without_repeats(docs, length, True, words)
    columns = {c: F.col("doc").getField(c) for c in docs.columns if c != "text"}
    columns["text"] = F.col("rest")
    if "n_chars" in columns:
        columns["n_chars"] = F.length("rest").cast(docs.schema["n_chars"].dataType)
    return cut.select(*(columns[c].alias(c) for c in docs.columns))


def run_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each document loses with its repeated passages, and a digest of what is left."""
    cut = remove_repeats(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans",
                      F.sha2("rest", 256).alias("kept_sha256"))
