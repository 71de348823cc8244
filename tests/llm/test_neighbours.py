from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from airmart.llm import neighbours

SCHEMA = "vec_id bigint, embedding array<float>, score string, block int"


def nearest_by_hand(vectors: dict[int, np.ndarray], own: int, k: int) -> list[tuple[int, float]]:
    q = vectors[own]
    found = [(-float(q @ v / np.linalg.norm(q) / np.linalg.norm(v)), i)
             for i, v in vectors.items() if i != own]
    return [(i, -s) for s, i in sorted((round(s, 12), i) for s, i in found)[:k]]


def table(spark, vectors):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], "x", 1)
            for i, v in vectors]
    return spark.createDataFrame(rows, SCHEMA)


def test_recall_with_many_regions(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "REGION_ROWS", 300)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(20, 32))
    data = (centres[rng.integers(0, 20, 4000)] + rng.normal(size=(4000, 32))).astype(np.float32)
    data[1000:1800] = data[3]  # one vector is very common
    vectors = table(spark, enumerate(data))
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 40 = 0")).collect()
    real, hits = {i: v.astype(float) for i, v in enumerate(data)}, 0
    got = {}
    for r in found:
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert set(got) == set(range(0, 4000, 40))
    for own, ranks in got.items():
        assert sorted(ranks) == [1, 2, 3, 4, 5]
        expected = nearest_by_hand(real, own, 5)
        hits += len({i for i, _ in expected} & {i for i, _ in ranks.values()})
    assert hits / (5 * len(got)) >= 0.95
    # Ties go to the smaller id.
    assert [got[1200][k][0] for k in range(1, 6)] == [3, 1000, 1001, 1002, 1003]


def test_odd_vectors(spark):
    good = [(1, [1, 0]), (2, [0, 2]), (3, [1, 1]), (4, [1, 1])]
    bad = [(5, None), (6, [0, 0]), (7, [None, 1]), (8, [float("nan"), 1]), (9, [float("inf"), 1]),
           (10, [])]
    vectors = table(spark, good + bad)
    rows = neighbours.nearest_neighbours(vectors, vectors).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in rows] == [
        (1, 1, 3), (1, 2, 4), (1, 3, 2), (2, 1, 3), (2, 2, 4), (2, 3, 1),
        (3, 1, 4), (3, 2, 1), (3, 3, 2), (4, 1, 3), (4, 2, 1), (4, 3, 2)]
    assert rows[0].score == 1 / np.sqrt(2)
    none = vectors.where(F.lit(False))
    assert neighbours.nearest_neighbours(none, none).count() == 0


def test_chi_square_quantile():
    draws = (np.random.default_rng(0).normal(size=(200_000, 8)) ** 2).sum(1)
    assert abs((draws <= neighbours.chi_square_quantile(0.9)).mean() - 0.9) < 0.005
