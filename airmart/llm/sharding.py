"""Sharding by consistent hashing with bounded loads.

Keys are hashed onto a ring of cells.  Every shard owns many points of the ring
(virtual nodes), and a cell belongs to the next point clockwise whose shard still
has room.  Loads therefore stay within ``slack`` of the mean, while most keys keep
their shard when the number of shards changes.
"""

from __future__ import annotations

from bisect import bisect_left

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from airmart.llm.running import shuffled, with_start
from airmart.session import shared_dir

RING_CELLS = 1 << 16
VIRTUAL_NODES = 128


def ring(n_shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """The virtual nodes as (cell, shard), clockwise."""
    return sorted((xxh64_intdigest(f"{shard}/{node}") % RING_CELLS, shard)
                  for shard in range(n_shards) for node in range(virtual_nodes))


def place_cells(loads: dict[int, int], n_shards: int, slack: float) -> dict[int, int]:
    """The shard of every ring cell, given each cell's bytes.

    A shard takes a cell only up to ``1 + slack`` times the mean load.  Heavy cells
    choose first, so that light ones fill the gaps.  A cell too large for any shard
    goes to the emptiest.
    """
    nodes = ring(n_shards)
    owners = [owner for _, owner in nodes]
    clockwise = [list(dict.fromkeys(owners[i:] + owners[:i])) for i in range(len(owners))]
    limit = sum(loads.values()) * (1 + slack) / n_shards
    filled, placed = [0] * n_shards, {}
    for cell, load in sorted(loads.items(), key=lambda x: (-x[1], x[0])):
        at = bisect_left(nodes, (cell, 0)) % len(nodes)
        shard = next((s for s in clockwise[at] if filled[s] + load <= limit),
                     min(range(n_shards), key=lambda s: (filled[s], s)))
        filled[shard] += load
        placed[cell] = shard
    return placed


def shard(rows: DataFrame, key: str, size: str, n_shards: int, slack: float = 0.001) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards - 1``) and ``slot`` (gapless from 0 in each shard).

    ``size`` is the column whose sum is kept near equal.  A null key is hashed like
    any value; rows with equal keys share a ring cell, hence a shard.  Only the total
    of each of the ``RING_CELLS`` cells reaches the driver, never a row.
    """
    cell = F.pmod(shuffled(key), F.lit(RING_CELLS)).cast("int")
    loads = {r.ring_cell: r.load for r in rows.groupBy(cell.alias("ring_cell"))
             .agg(F.sum(size).alias("load")).collect()}
    placed = pd.DataFrame(sorted(place_cells(loads, n_shards, slack).items()),
                          columns=["ring_cell", "shard"]).astype("int32")
    table = rows.sparkSession.createDataFrame(placed, "`ring cell` int, shard int")
    # The table has at most RING_CELLS rows of two integers: half a megabyte.
    rows = (rows.drop("shard", "slot").join(F.broadcast(table), cell == table["ring cell"])
            .drop("ring cell"))
    return with_start(rows, ["shard"], F.lit(1), "slot", [F.col(key)], cell=cell)


def run_document_shards(spark: SparkSession, source_dir: str, n_shards: int = 8) -> DataFrame:
    """Every document with its shard, for shards of near equal bytes."""
    shared_dir(spark)
    text = F.coalesce("text", F.lit(""))
    sized = (spark.read.parquet(f"{source_dir}/documents.parquet")
             .select("doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                     F.crc32(text.cast("binary")).alias("text_crc32"))
             .checkpoint())
    return (shard(sized, "doc_id", "size", n_shards)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
