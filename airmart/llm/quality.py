"""Quality rules as a ledger of failure bits.

Every rule is judged once per document.  The ledger keeps the measurements and a
bitmask of the rules a document fails; policies are bitmasks too, so changing what
is rejected, comparing versions of a policy or asking what one rule alone removes
never reads the texts again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airmart.llm.textscan import Texts, group_sizes, mix, slices, texts

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

RULES = {
    "too_few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
}
"""Each rule's condition for failing; a rule's bit is its place here, so only append."""

POLICIES = {
    "base": ("too_few_words", "repeated_words"),
    "v1": ("too_few_words", "repeated_words", "many_symbols", "repeated_lines", "word_length"),
}

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS)] = True


def mask(rules: tuple[str, ...]) -> int:
    """The bitmask of the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def _repeated_lines(t: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Per text: lines that hold a word, and those of them equal to an earlier line."""
    breaks = np.flatnonzero(t.data == 10)
    start = np.unique(np.concatenate([t.offsets[:-1], breaks + 1]))
    start = start[start < len(t.data)]
    owner = t.owner(start)
    next_break = np.append(breaks, len(t.data))[np.searchsorted(breaks, start)]
    end = np.minimum(next_break, t.offsets[owner + 1])
    filled = np.concatenate([[0], np.cumsum(~t.space)])
    some = filled[end] > filled[start]
    start, end, owner = start[some], end[some], owner[some]
    first, _, _ = group_sizes(mix(t.hashes(start, end) + owner.astype(np.uint64)))
    lines = np.bincount(owner, minlength=len(t))
    return lines, lines - np.bincount(owner[first], minlength=len(t))


def _repeated_words(t: Texts) -> np.ndarray:
    """Per text: words inside a window of words that the text has twice or more."""
    owner = t.words[2]
    first, window = t.windows(REPEAT_WINDOW)
    _, size, group = group_sizes(mix(window + owner[first].astype(np.uint64)))
    twice = first[size[group] > 1]
    change = np.zeros(len(owner) + 1, np.int32)
    np.add.at(change, twice, 1)
    np.add.at(change, twice + REPEAT_WINDOW, -1)
    return np.bincount(owner[np.cumsum(change[:-1]) > 0], minlength=len(t))


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """The measurements of every text of a column, by name."""
    t = texts(column)
    lines, repeated = _repeated_lines(t)
    return {
        "n_words": np.bincount(t.words[2], minlength=len(t)),
        "word_chars": t.count(~t.space & ((t.data & 0xC0) != 0x80)),
        "n_symbols": t.count(_IS_SYMBOL[t.data]),
        "n_lines": lines,
        "n_dup_lines": repeated,
        "n_repeat_words": _repeated_words(t),
    }


def _ledger(docs: DataFrame, *columns: str) -> DataFrame:
    """The named columns in a struct ``doc``, the measurements and ``failed_rules``.

    The struct keeps columns of ``docs`` apart from measurements of the same name.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, column in slices(batch, pc.struct_field(batch.column("doc"), "text")):
                found, doc = measure(column), part.column("doc")
                doc = pa.StructArray.from_arrays([pc.struct_field(doc, c) for c in columns],
                                                 fields=[doc.type.field(c) for c in columns])
                yield pa.RecordBatch.from_arrays(
                    [doc, *(pa.array(found[name], pa.int64()) for name in MEASURES)],
                    ["doc", *MEASURES])

    rows = docs.select(F.struct(*dict.fromkeys([*columns, "text"])).alias("doc"))
    kept = T.StructType([docs.schema[c] for c in columns])
    schema = T.StructType([T.StructField("doc", kept),
                           *(T.StructField(name, T.LongType()) for name in MEASURES)])
    failed = F.lit(0)
    for bit, rule in enumerate(RULES.values()):
        failed = failed.bitwiseOR(F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)))
    return rows.mapInArrow(scan, schema).withColumn("failed_rules", failed)


def ledger(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the measurements and ``failed_rules``.

    ``failed_rules`` has a bit for each of ``RULES``.  A null or blank text has no
    words: all measurements are zero and it fails ``too_few_words``.  Repeated
    documents get a row each, and other columns of ``docs`` play no part.
    """
    return _ledger(docs, "doc_id").select("doc.doc_id", *MEASURES, "failed_rules")


def keep_good(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The documents that pass a policy, with all their columns as they were."""
    return _ledger(docs, *docs.columns).where(passes(policy)).select("doc.*")


def passes(policy: str) -> F.Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy adds: ``rule, n_failed, n_failed_alone``.

    ``n_failed_alone`` counts the documents that the policy would keep without the
    rule.  The ledger is first reduced to one count per bitmask.
    """
    whole = mask(POLICIES[policy])
    masks = (rows.groupBy(F.col("failed_rules").bitwiseAND(F.lit(whole)).alias("bits"))
             .agg(F.count("*").alias("n")))
    rules = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(mask((rule,))).alias("bit"))
                                for rule in POLICIES[policy]))).alias("r")
    return (masks.select("bits", "n", rules).groupBy("r.rule").agg(
        F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n"))),
                   F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))),
                   F.lit(0)).alias("n_failed_alone")))


def run_quality_ledger(spark: SparkSession, source_dir: str, policy: str = "v1") -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    rows = ledger(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                       "n_repeat_words", (~passes("base")).alias("base_failed"),
                       passes(policy).alias("kept"), "n_lines", "failed_rules")
