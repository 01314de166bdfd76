"""Nearest vectors against all inner products."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from aquaspark.llm.nearest import Forest, nearest_vectors

VECTORS = "vec_id long, embedding array<float>"


def exact(ids, vectors, query: int, k: int) -> list[tuple[int, float]]:
    scores = (vectors * vectors[query]).sum(1)
    order = [i for i in np.lexsort((ids, -scores)) if i != query][:k]
    return [(int(ids[i]), float(scores[i])) for i in order]


@pytest.mark.parametrize("spread", [0.05, 3.0])
def test_recall_with_unequal_lengths_copies_and_blocks(spark, spread):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(40, 24))
    vectors = (centres[draw.integers(0, 40, 3000)] + spread * draw.normal(size=(3000, 24))) * draw.uniform(0.5, 2, (3000, 1))
    vectors[1000:1400] = vectors[1000]
    vectors = vectors.astype(np.float32).astype(float)
    ids = draw.permutation(3000)
    frame = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, vectors)], VECTORS)
    found = {}
    for r in nearest_vectors(frame, F.col("vec_id") % 20 == 0, k=10, block=1100).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert len(found) == 150 and all(len(f) == 10 for f in found.values())
    met = 0
    for n in np.flatnonzero(ids % 20 == 0):
        right, got = exact(ids, vectors, n, 10), found[int(ids[n])]
        assert got == sorted(got, key=lambda x: (-x[1], x[0]))
        met += len({i for i, _ in right} & {i for i, _ in got})
        if 1000 <= n < 1400:
            assert [i for i, _ in got] == [i for i, _ in right]
    assert met >= 0.9 * 1500


def test_groups_of_close_vectors_are_met_whole():
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(500, 32))
    forest = Forest(np.repeat(centres, 10, 0) + 0.01 * draw.normal(size=(5000, 32)))
    at, _ = forest.nearest(centres[7], forest.spans(centres[7:8])[0], 10, 0.95)
    assert set(at) == set(range(70, 80))


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [0.0, 0.0]), (20, [nan, 1.0]), (40, [inf, 1.0]), (60, None), (80, []), (5, [1.0, None]),
            (100, [3.0]), (6, [-1.0, 0.0]), (None, [9.0, 9.0]), (0, [5.0, 5.0])]
    frame = spark.createDataFrame(rows, VECTORS).selectExpr("*", "1 as block", "'x' as width", "2 as asked")
    found = [tuple(r) for r in nearest_vectors(frame.where("get(embedding, 0) is distinct from 5"), F.col("vec_id") % 20 == 0).orderBy("rank").collect()]
    assert found == [(0, 1, 1, 5.0), (0, 2, 2, 5.0), (0, 3, 6, -1.0)]
    assert nearest_vectors(frame.limit(0), F.col("vec_id") % 20 == 0).count() == 0
    assert nearest_vectors(frame, F.col("vec_id") == 0).where("vec_id = 0").count() == 0
