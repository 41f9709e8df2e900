"""Exact search against sorting all inner products; vectors are made up for the tests."""

import math

import numpy as np
import pytest

from shopfloor.llm import top_vectors

ODD = [None, [], [float("nan"), 1.0], [None, 1.0], [float("inf"), 0.0], [0.0] * 6, [1.0, 2.0], [1e300, -1e300, 0.5]]


def expected(rows, k=10):
    held = {}
    for i, v in rows:
        if v is not None and all(x is not None and math.isfinite(x) for x in v):
            held[i] = [max(-(1 << 24), min(1 << 24, math.floor(1024 * x))) for x in v]
    out = set()
    for q in held:
        if q % 100 == 0:
            scores = sorted((-sum(a * b for a, b in zip(held[q], v, strict=False)), i) for i, v in held.items() if i != q)
            out |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)}
    return out


@pytest.mark.parametrize("blocks", [(1, 7), (3, 1000)])
def test_matches_equal_sorting_all_products(spark, blocks):
    rng = np.random.default_rng(5)
    # Few different values, so that many scores tie; most parts are zero.
    vectors = [(rng.integers(-1, 2, 6) * rng.integers(0, 2, 6) * 0.3).tolist() for _ in range(60)]
    rows = list(zip(range(0, 1500, 25), vectors, strict=True)) + [(10_000 + 50 * i, v) for i, v in enumerate(ODD)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    weights = table.select("vec_id", top_vectors.integer_weights(table["embedding"]).alias("weights"))
    twice = weights.unionByName(weights.where("vec_id < 300"))
    found = top_vectors.top_matches(weights.where("vec_id % 100 = 0"), twice, block_queries=blocks[0], block_candidates=blocks[1])
    assert {tuple(r) for r in found.collect()} == expected(rows)


def test_few_or_no_rows(spark):
    table = spark.createDataFrame([(0, [1]), (None, [2]), (5, [3]), (6, None)], "vec_id long, weights array<int>")
    assert [tuple(r) for r in top_vectors.top_matches(table.where("vec_id = 0"), table).collect()] == [(0, 1, 5, 3)]
    for queries, candidates in ((table.where("false"), table), (table, table.where("false"))):
        assert top_vectors.top_matches(queries, candidates).count() == 0
