"""How far the sources of each language differ in their words.

Every task counts words with Arrow's compute functions, column by column: lower case, split,
encode, group.  Only these partial counts are shuffled, spread by word.  The merged shards
hold one row per word of a language with its counts in all sources, so every shard adds up
the divergences of its own words, and the sums of all shards are the result.

The divergence of two shares p and q of a word is (p - q)^2 / (p + q), the triangular
discrimination.  Shares are whole billionths and all arithmetic is exact, so the result
doesn't depend on how the documents are dealt.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airmart.llm.textscan import slices
from airmart.session import shared_dir, stored

SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
"""Everything in ASCII but letters; other scripts are letters throughout."""

LEAST_DOCUMENTS = 10
"""Documents of a language that a word must occur in."""

TOP_TERMS = 10
BILLION = 1_000_000_000

MOST_ROWS = 1 << 20
"""Partial counts that a task holds before it passes them on."""

_KEYS = ["lang", "source", "term"]


def _merge(tables: list[pa.Table]) -> pa.Table:
    merged = pa.concat_tables(tables).group_by(_KEYS).aggregate([("n", "sum"), ("docs", "sum")])
    return merged.rename_columns({"n_sum": "n", "docs_sum": "docs"}).select([*_KEYS, "n", "docs"])


def count_terms(batch: pa.RecordBatch) -> pa.Table:
    """``lang, source, term, n, docs``: how often each word occurs, and in how many of the rows."""
    words = pc.split_pattern_regex(pc.ascii_lower(batch.column("text")), SEPARATORS)
    term = words.flatten().dictionary_encode()
    per_row = pa.table({"row": pc.list_parent_indices(words), "code": term.indices}).group_by(
        ["row", "code"]).aggregate([([], "count_all")])
    name = term.dictionary.take(per_row["code"].combine_chunks())
    rows = pa.table({**{c: batch.column(c).take(per_row["row"].combine_chunks()) for c in ("lang", "source")},
                     "term": name, "n": per_row["count_all"]}).filter(pc.not_equal(name, ""))
    counted = rows.group_by(_KEYS).aggregate([("n", "sum"), ("n", "count")])
    return counted.rename_columns({"n_sum": "n", "n_count": "docs"}).select([*_KEYS, "n", "docs"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.Table] = []
    for batch in batches:
        for part, _ in slices(batch, batch.column("text"), 1 << 22):
            held.append(count_terms(part))
            if sum(map(len, held)) > MOST_ROWS:
                held = [_merge(held)]
                if len(held[0]) > MOST_ROWS // 2:
                    yield from held.pop().combine_chunks().to_batches()
    if held:
        yield from _merge(held).combine_chunks().to_batches()


def shares(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(BILLION * (n + 2) / total)``, by long division so that no count overflows."""
    whole, rest = np.divmod(n + 2, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + digits
    return whole + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def _diverging(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pairs: dict[str, np.ndarray] = {}
    for batch in batches:
        lang = batch.column("lang").dictionary_encode()
        code = np.asarray(lang.indices)
        for k, name in enumerate(lang.dictionary.to_pylist()):
            part = batch.take(pa.array(np.flatnonzero(code == k)))
            n, total = (np.asarray(part.column(c).flatten()).reshape(len(part), -1) for c in ("counts", "totals"))
            room = 2 * np.asarray(part.column("terms"))[:, None]
            p = shares(n, total + room)
            q = shares(n.sum(1, keepdims=True), total.sum(1, keepdims=True) + room)[:, 0]
            sums = pairs.setdefault(name, np.zeros((p.shape[1], p.shape[1]), np.int64))
            for g in range(p.shape[1]):
                sums[g] += divergence(p[:, g, None], p).sum(0)
                more = np.flatnonzero((n[:, g] > 0) & (p[:, g] > q))
                best = pa.table({"value": divergence(p[more, g], q[more]),
                                 "term": part.column("term").take(pa.array(more)).cast(pa.binary())}).sort_by(
                    [("value", "descending"), ("term", "ascending")]).slice(0, TOP_TERMS)
                if len(best):
                    yield _found(name, g, best["term"].combine_chunks().cast(pa.string()), None, best["value"])
    for name, sums in pairs.items():
        for g, row in enumerate(sums):
            yield _found(name, g, None, np.arange(len(row)), row)


def _found(lang: str, group: int, term: pa.Array | None, other: np.ndarray | None,
           value: pa.Array | np.ndarray) -> pa.RecordBatch:
    n = len(value)
    value = value.combine_chunks() if isinstance(value, pa.ChunkedArray) else pa.array(value)
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * n, pa.string()), pa.array(np.full(n, group), pa.int32()),
         pa.nulls(n, pa.string()) if term is None else term,
         pa.nulls(n, pa.int32()) if other is None else pa.array(other, pa.int32()), value],
        ["lang", "group", "term", "other", "value"])


def source_divergence(docs: DataFrame) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    ``pair`` rows have the other sources of the language, the most different first, and
    ``term`` rows the words that the source has most in excess of its language.  Null
    texts, languages and sources count as empty ones.  A language without a word in
    ``LEAST_DOCUMENTS`` documents has sources that don't differ.  Repeated rows count again.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    partial = docs.mapInArrow(_counted, "lang string, source string, term string, n bigint, docs bigint")
    # One shuffle serves both groupings.
    terms = stored(partial.repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs")).groupBy("lang", "term").agg(
            F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("by_source"))
        .where(F.col("docs") >= LEAST_DOCUMENTS).drop("docs"), "terms")
    totals = terms.select("lang", F.explode("by_source").alias("s")).groupBy("lang", "s.source").agg(
        F.sum("s.n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
    langs = groups.groupBy("lang").agg(F.sort_array(F.collect_list(
        F.struct("source", F.coalesce("total", F.lit(0)).alias("total")))).alias("sources")).join(
            terms.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left")
    langs = stored(langs, "languages")

    by_source = F.map_from_entries("by_source")
    shard = terms.join(langs, "lang").select(
        "lang", "term", "terms", F.col("sources.total").alias("totals"),
        F.transform("sources", lambda s: F.coalesce(by_source[s["source"]], F.lit(0))).alias("counts"))
    found = stored(shard.mapInArrow(
        _diverging, "lang string, group int, term string, other int, value bigint"), "divergences")
    of_group = langs.select("lang", F.posexplode("sources").alias("group", "s")).select(
        "lang", "group", F.col("s.source").alias("source"))
    sums = found.where("other is not null").groupBy("lang", "group", "other").agg(F.sum("value").alias("value"))
    pairs = (of_group.join(of_group.select("lang", F.col("group").alias("other"), F.col("source").alias("item")),
                           "lang").where("group != other").join(sums, ["lang", "group", "other"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item",
                     F.coalesce("value", F.lit(0)).alias("value")))
    excess = found.where("term is not null").join(of_group, ["lang", "group"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(
        excess.withColumn("rank", rank).where(F.col("rank") <= TOP_TERMS))


def run_source_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """The divergence of all sources of the documents."""
    return source_divergence(spark.read.parquet(f"{source_dir}/documents.parquet"))


SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (SELECT row_number() OVER () AS row, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
                  translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
           FROM documents),
w AS (SELECT row, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM d),
k AS (SELECT lang, term FROM w GROUP BY ALL HAVING count(DISTINCT row) >= 10),
v AS (SELECT lang, count(*) AS terms FROM k GROUP BY lang),
g AS (SELECT DISTINCT lang, source FROM d),
n AS (SELECT lang, source, term, count(*) AS n FROM w GROUP BY ALL),
c AS (SELECT g.lang, g.source, k.term, coalesce(n.n, 0) AS n, v.terms FROM g JOIN k USING (lang) JOIN v USING (lang)
      LEFT JOIN n ON n.lang = g.lang AND n.source = g.source AND n.term = k.term),
l AS (SELECT lang, term, sum(n) AS n, any_value(terms) AS terms FROM c GROUP BY ALL),
p AS (SELECT *, 1 + 1000000000::HUGEINT * (n + 2) // (sum(n) OVER (PARTITION BY lang, source) + 2 * terms)::HUGEINT AS p
      FROM c),
q AS (SELECT *, 1 + 1000000000::HUGEINT * (n + 2)::HUGEINT // (sum(n) OVER (PARTITION BY lang) + 2 * terms)::HUGEINT AS q
      FROM l),
s AS (SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
      FROM p a JOIN p b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
r AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(s.value, 0) AS value
      FROM g a JOIN g b ON a.lang = b.lang AND a.source <> b.source
      LEFT JOIN s ON s.lang = a.lang AND s.source = a.source AND s.item = b.source
      UNION ALL
      SELECT p.lang, p.source, 'term', p.term, (p - q) * (p - q) // (p + q)
      FROM p JOIN q ON q.lang = p.lang AND q.term = p.term WHERE p.n > 0 AND p > q),
o AS (SELECT lang, source, part, item, CAST(value AS BIGINT) AS value, CAST(row_number() OVER (
        PARTITION BY lang, source, part ORDER BY value DESC, item) AS INTEGER) AS rank FROM r)
SELECT * FROM o WHERE part = 'pair' OR rank <= 10"""
