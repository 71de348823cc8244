from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from airmart.llm import packing, sharding
from airmart.llm.running import with_start


def test_running_total_per_group(spark):
    rows = spark.createDataFrame([(g, i, i % 4, "x") for g in ("a", None, "b") for i in range(50)],
                                 "g string, i int, n int, cell string")
    found = with_start(rows, ["g"], F.col("n"), "start", [F.col("i")]).collect()
    assert len(found) == 150 and found[0].cell == "x"
    for g in ("a", None, "b"):
        at = 0
        for r in sorted((r for r in found if r.g == g), key=lambda r: (r.start, r.n > 0)):
            assert r.start == at
            at += r.n


def test_limits_need_the_least_padding():
    rng = np.random.default_rng(0)
    lengths = np.array(sorted(rng.choice(100, 9, replace=False)) + [120.0])
    counts = rng.integers(1, 20, 10).astype(float)

    def padded(limits):
        return sum(n * min(x for x in limits if x >= length) for length, n in zip(lengths, counts))

    for k in (1, 2, 3, 4):
        best = min(padded([*some, 120]) for some in combinations(lengths[:-1], k - 1))
        assert padded(packing.best_limits(lengths, counts, k)) == best
    assert packing.best_limits(lengths[:0], counts[:0], 3) == []


def test_batches_keep_to_their_budget(odd_docs, no_docs):
    rows = packing.pack_documents(odd_docs, n_buckets=3, batch_tokens=500).collect()
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in odd_docs.collect())
    assert len({r.padded_length for r in rows}) == 3
    batches = {}
    for r in rows:
        assert r.n_tokens <= r.padded_length
        batches.setdefault((r.padded_length, r.batch), []).append(r.place)
    for (length, _), places in batches.items():
        assert sorted(places) == list(range(len(places)))
        assert len(places) == 1 or len(places) * length <= 500
    assert packing.pack_documents(no_docs).count() == 0


def test_shards_have_near_equal_bytes(spark):
    rows = spark.range(20_000).select(
        F.col("id").alias("k"), F.when(F.col("id") == 7, 30_000).otherwise(F.col("id") % 90 + 1)
        .alias("bytes"), F.lit("old").alias("slot"))
    found = sharding.shard(rows, "k", "bytes", 6).toPandas()
    assert len(found) == 20_000
    loads = found.groupby("shard")["bytes"].sum()
    assert loads.max() / loads.mean() < 1.01 and loads.min() / loads.mean() > 0.99
    for _, part in found.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))


def test_a_new_shard_moves_few_cells():
    loads = {cell: 10 for cell in range(0, sharding.RING_CELLS, 16)}
    before, after = (sharding.place_cells(loads, n, 0.05) for n in (8, 9))
    moved = sum(before[c] != after[c] for c in loads)
    assert moved / len(loads) < 0.3  # an even split anew would move eight in nine


def test_odd_keys_and_no_rows(spark):
    rows = spark.createDataFrame([(None, 1), (None, 1), (1, 5), (1, 5), (2, 1)], "k int, n int")
    assert sharding.shard(rows, "k", "n", 2).count() == 5
    assert sharding.shard(rows.limit(0), "k", "n", 2).count() == 0
