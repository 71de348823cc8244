"""From raw documents to training batches, in five stages.

Each stage takes the documents that the one before it kept and returns documents with the
same columns; the last returns the place of each document in the batches.  Between stages
the documents are written to the shared folder, so a lost executor costs at most the stage
that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airmart.llm import mixing, near_dedup, packing, quality, suffix_dedup
from airmart.session import run_location


def reject_poor(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of equal or nearly equal ones."""
    return near_dedup.keep_one(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove passages of over 50 words, or of 400 bytes, that documents still have in common."""
    return suffix_dedup.cut_documents(docs, words=51)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take documents from each source up to its share of the mixture."""
    return mixing.draw(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Put documents of similar length into the same batches."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", reject_poor),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mix", mix_sources),
    ("pack", pack_batches),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batch and place of every document of the mixture."""
    folder = run_location(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
