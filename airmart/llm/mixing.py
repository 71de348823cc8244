"""Mixing sources to target weights by a low-discrepancy schedule.

The documents of a source are shuffled and laid end to end; the stream is cut into
blocks of equal size, starting over when the source ends before its target.  The
schedule is a van der Corput sequence: each slot's point falls into one source's
share of the unit interval, so every stretch of the schedule holds the sources in
nearly their target proportions.  The n-th slot of a source plays its n-th block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airmart.llm.packing import WORD
from airmart.llm.running import shuffled, with_start
from airmart.session import shared_dir

BLOCK_WORDS = 1024
SLOT_BITS = 40
SLOTS_PER_CELL = 1 << 15


def source_targets(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
                   most_repeats: float = 2.0) -> DataFrame:
    """Words to take from each source: ``source, source_size, target``.

    Sources in code point order, the null source last, take turns at ``weights`` and
    divide ``share`` times all words by weight.  No target exceeds ``most_repeats``
    times its source; what is cut off goes to the others by weight.  Windows here
    run over the table of sources, not over documents.
    """
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          (F.pmod(turn, F.lit(len(weights))) + 1).cast("int"))
    sizes = (sizes.withColumn("weight", weight)
             .withColumn("most", F.col("source_size") * F.lit(float(most_repeats)))
             .withColumn("wanted", F.sum("source_size").over(Window.partitionBy()) * F.lit(share)))
    # Sources reach their limit in the order of limit by weight.  One does so if its part
    # of what the sources before it leave is at least the limit.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.col("wanted") - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    full = left * F.col("weight") >= F.col("most") * F.sum("weight").over(after)
    everything = Window.partitionBy()
    rest = F.col("wanted") - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(
        everything)
    open_weight = F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(everything)
    return sizes.withColumn("full", full).select(
        "source", "source_size",
        F.when(F.col("full"), F.col("most")).otherwise(rest * F.col("weight") / open_weight)
        .alias("target"))


def van_der_corput(slot: Column) -> Column:
    """The slot number with its binary digits mirrored at the point: a value in [0, 1)."""
    mirrored = F.reverse(F.lpad(F.bin(slot), SLOT_BITS, "0"))
    return F.conv(mirrored, 2, 10).cast("double") / F.lit(float(1 << SLOT_BITS))


def schedule(spark: SparkSession, blocks: list[int]) -> DataFrame:
    """Slots of sources 0, 1, ... with so many blocks each: ``turn, block, slot``."""
    total, bounds = sum(blocks), []
    for n in blocks[:-1]:
        bounds.append((bounds[-1] if bounds else 0.0) + n / max(total, 1))
    turn = F.lit(0)
    for bound in bounds:
        turn = turn + (F.col("point") >= F.lit(bound)).cast("int")
    slots = (spark.range(total).select(F.col("id").alias("slot"))
             .withColumn("point", van_der_corput(F.col("slot"))).select("slot", turn.alias("turn")))
    return with_start(slots, ["turn"], F.lit(1), "block", [F.col("slot")],
                      cell=F.floor(F.col("slot") / SLOTS_PER_CELL))


def mix(docs: DataFrame, targets: DataFrame, block: int = BLOCK_WORDS) -> DataFrame:
    """The mixture: pieces of documents in the order of ``slot``.

    ``docs`` has ``doc_id, source, size``, ``targets`` is from :func:`source_targets`.
    Returns ``slot, source, block, doc_id, repeat, first_word, n_words``: in this slot the
    words ``first_word ... first_word + n_words - 1`` of the document are read for the
    ``repeat``-th time, from 0.  A source gives its target, rounded to whole words.  Where
    the sequence gives a source a slot too few, its last block comes after all slots.
    One row per source reaches the driver: a mixture names its sources.
    """
    spark = docs.sparkSession
    goal = F.round("target").cast("long")
    named = sorted(targets.select("source", "source_size", goal.alias("goal")).collect(),
                   key=lambda r: (r.source is None, r.source))
    plan = spark.createDataFrame(
        [(i, r.source, r.source_size, r.goal) for i, r in enumerate(named)],
        docs.select(F.lit(0).alias("turn"), F.col("source").alias("from_source"),
                    F.lit(0).cast("long").alias("source_size"),
                    F.lit(0).cast("long").alias("goal")).schema)
    docs = docs.select("doc_id", "source", "size")
    stream = with_start(docs.where("size > 0"), ["source"], F.col("size"), "start",
                        [shuffled("doc_id"), F.col("doc_id"), F.col("size")])
    passes = (stream.join(plan, F.col("source").eqNullSafe(F.col("from_source")))
              .where("start < goal")
              .withColumn("repeat", F.explode(F.expr(
                  "sequence(0L, (goal - start - 1) div source_size)")))
              .withColumn("low", F.expr("start + repeat * source_size"))
              .withColumn("high", F.expr("least(low + size, goal)")))
    pieces = (passes.withColumn("block", F.explode(F.expr(
        f"sequence(low div {block}, (high - 1) div {block})")))
        .withColumn("from", F.expr(f"greatest(low, block * {block})"))
        .withColumn("to", F.expr(f"least(high, (block + 1) * {block})")))
    counts = [-(-r.goal // block) for r in named]
    slots = schedule(spark, counts)
    return (pieces.join(slots, ["turn", "block"], "left")
            .select(F.coalesce("slot", F.lit(sum(counts)) + F.col("block")).alias("slot"),
                    "source", "block", "doc_id", "repeat",
                    (F.col("from") - F.col("low")).alias("first_word"),
                    (F.col("to") - F.col("from")).alias("n_words")))


def sized(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size`` with the number of words as size; a null text has none."""
    shared_dir(docs.sparkSession)
    return docs.select("doc_id", "source", F.coalesce(
        F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")).checkpoint()


def draw(docs: DataFrame, **weights: object) -> DataFrame:
    """The documents of the mixture, as often as it takes more than half of their words.

    The columns stay as they are; a document without words is never taken.
    """
    words = sized(docs)
    taken = (mix(words, source_targets(words, **weights)).groupBy("doc_id", "repeat")
             .agg(F.sum("n_words").alias("n_words"))
             .join(words.groupBy("doc_id").agg(F.max("size").alias("size")), "doc_id")
             .where("2 * n_words > size").select(F.col("doc_id").alias("taken_id")))
    return docs.join(taken, docs["doc_id"] == taken["taken_id"]).select(
        *(docs[c] for c in docs.columns))


def run_source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the mixture takes from each document, beside its source's size and target."""
    docs = sized(spark.read.parquet(f"{source_dir}/documents.parquet"))
    targets = source_targets(docs)
    taken = mix(docs, targets).groupBy(F.col("doc_id").alias("taken_id")).agg(
        F.sum("n_words").alias("taken"))
    goals = targets.withColumnRenamed("source", "from_source")
    return (docs.join(taken, F.col("doc_id") == F.col("taken_id"), "left")
            .join(goals, F.col("source").eqNullSafe(F.col("from_source")))
            .select("doc_id", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).alias("taken"), "source"))
