"""Exact vector search against a full comparison."""

import numpy as np

from ludica.llm.impact_search import best_in_block, build_index, postings_of, search


def test_search_equals_a_full_comparison(spark):
    draws = np.random.default_rng(4)
    vectors = draws.normal(0, 0.2, (300, 16)).astype(np.float32)
    vectors[50:60] = vectors[40]
    odd = [(300, None), (301, [float("nan")] * 16), (302, [None] * 16), (320, [float("inf")] * 16)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    found = search(build_index(spark.createDataFrame(rows, "vec_id long, embedding array<float>")), 7).collect()
    whole = np.floor(64 * vectors.astype(float)).astype(int)
    expected = []
    for query in range(0, 300, 20):
        scores = whole @ whole[query]
        best = sorted((i for i in range(300) if i != query), key=lambda i: (-scores[i], i))[:7]
        expected += [(query, rank, i, scores[i]) for rank, i in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == expected


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert search(build_index(spark.createDataFrame([], schema))).count() == 0
    assert search(build_index(spark.createDataFrame([(0, [1.0])], schema))).count() == 0
    pair = search(build_index(spark.createDataFrame([(0, [1.0, 2.0]), (0, [1.0]), (None, [])], schema))).collect()
    assert sorted((r["query_id"], r["rank"], r["vec_id"] is None, r["score"]) for r in pair) == [
        (0, 1, False, 4096), (0, 1, False, 4096), (0, 2, True, 0), (0, 2, True, 0)]


def _all_products(queries, vectors, own, most):
    """The best rows of each query by a full comparison in Python's own numbers."""
    whole = [[int(x) for x in v] for v in vectors]
    expected = []
    for at, query in enumerate(queries):
        scores = [(-sum(int(a) * b for a, b in zip(query, v)), row) for row, v in enumerate(whole) if row != own[at]]
        expected += [(at, row, -score) for score, row in sorted(scores)[:most]]
    return expected


def test_postings_fall_in_size_and_hold_the_vectors():
    vectors = np.array([[3, 0, -9], [0, 0, 0], [1, -4, 2.0 ** 40]])
    block = postings_of(vectors)
    levels = np.repeat(block.runs[:, 0], block.runs[:, 2])
    assert (np.diff(levels) <= 0).all() and len(block.rows) == np.count_nonzero(vectors)
    assert (np.abs(block.impacts) < 2.0 ** levels).all() and (np.abs(block.impacts) >= 2.0 ** (levels - 1)).all()
    assert (block.vectors() == vectors).all()


def test_a_proof_stops_the_search_before_the_small_impacts():
    draws = np.random.default_rng(7)
    # A few vectors like the queries among many that hold small impacts only.
    vectors = draws.integers(-3, 4, (2000, 32)).astype(float)
    vectors[:40] = 60 + draws.integers(-9, 10, (40, 32))
    queries, own = vectors[:10], np.arange(10)
    block = postings_of(vectors)
    *got, read = best_in_block(queries, block, own, np.arange(2000), 5)
    assert list(zip(*map(list, got))) == _all_products(queries, vectors, own, 5)
    assert 0 < read < 0.1 * len(block.rows) * len(queries)


def test_ties_zeros_and_huge_impacts_are_scored_exactly():
    draws = np.random.default_rng(8)
    vectors = draws.integers(-30, 31, (400, 8)).astype(float)
    vectors[100:300] = vectors[0]
    vectors[300:320] = 0
    own = np.array([0, 150, 305, 399])
    for huge in (0, 2.0 ** 29, 2.0 ** 30 + 1):
        vectors[399, 0] += huge
        *got, _ = best_in_block(vectors[own], postings_of(vectors), own, np.arange(400), 20)
        assert list(zip(*map(list, got))) == _all_products(vectors[own], vectors, own, 20)


def test_large_finite_components_take_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [4e7, 1.0]), (2, [-4e7, 0.0]), (3, [1e30, 0.0]), (20, [1e30, 0.0])]
    found = search(build_index(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))).collect()
    most = 2 ** 63 - 1
    assert sorted((r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in found) == [
        (0, 1, 3, most), (0, 2, 20, most), (0, 3, 1, 64 * 64 * 40_000_000), (0, 4, 2, -64 * 64 * 40_000_000),
        (20, 1, 0, most), (20, 2, 1, most), (20, 3, 3, most), (20, 4, 2, -most - 1)]
