"""Whitening against numpy, on small vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortframe.llm.whitening import whitened, whole_numbers

SCHEMA = "vec_id long, x array<long>, key string, n int"  # "key" and "n" clash with names that the operator uses itself


def made_up(count=200, seed=5):
    """Invented vectors of six dependent entries; a third of them are equal."""
    draw = np.random.default_rng(seed)
    x = np.floor(draw.normal(size=(count, 4)) @ draw.normal(size=(4, 6)) * 40).astype(int) + 1_000_000
    x[:, 5] = x[:, 4] + x[:, 3]  # a direction without variance
    x[: count // 3] = x[0]
    return x


def expected(x, weights):
    n, total = weights.sum(), weights @ x
    values, axes = np.linalg.eigh(np.cov(x.T, fweights=weights, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    some = values > 1e-9 * values[0]
    return n, ((n * x - total) ** 2).sum(axis=1), (x - total / n) @ axes[:, some] / np.sqrt(values[some]), values[some] / values.sum()


@pytest.mark.parametrize("weigh_rows", [True, False])
def test_whitened(spark, weigh_rows):
    x = made_up()
    odd = [(900, None, "x", 1), (901, [1, 2], "x", 1), (902, [], "x", 1)]
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(x)] + odd
    found = {r.vec_id: r for r in whitened(spark.createDataFrame(rows, SCHEMA), weigh_rows=weigh_rows).collect()}
    different, first = np.unique(x, axis=0, return_index=True)
    n, deviation, components, explained = expected(*((x, np.ones(len(x), int)) if weigh_rows else (different, np.ones(len(different), int))))
    order = range(len(x)) if weigh_rows else first
    assert sorted(found) == list(range(len(x)))
    got = np.array([found[i].whitened for i in order])
    assert got.shape == components.shape
    signs = np.sign((got * components).sum(axis=0))
    np.testing.assert_allclose(got * signs, components, atol=1e-8)
    assert [int(found[i].deviation) for i in order] == deviation.tolist()
    assert {r.n for r in found.values()} == {n}
    np.testing.assert_allclose(found[0].explained, explained, rtol=1e-8)
    assert all(r.identity_error < 1e-9 for r in found.values())


def test_repeated_and_equal_rows(spark):
    rows = [(1, [5, 7], "x", 1), (1, [5, 7], "x", 1), (None, [5, 7], "x", 1)]
    found = whitened(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id or 0, r.n, int(r.deviation), r.whitened) for r in found) == [(0, 3, 0, []), (1, 3, 0, []), (1, 3, 0, [])]


def test_deviation_beyond_64_bits(spark):
    found = whitened(spark.createDataFrame([(1, [0], "x", 1), (2, [10**12], "x", 1)], SCHEMA)).collect()
    assert {int(r.deviation) for r in found} == {10**24}


def test_empty_table(spark):
    found = whitened(spark.createDataFrame([], SCHEMA))
    assert found.columns == ["vec_id", "n", "deviation", "whitened", "explained", "identity_error"]
    assert found.collect() == []


def test_whole_numbers(spark):
    rows = [([0.5, -0.01],), (None,), ([0.5, None],), ([float("nan")],), ([float("-inf")],), ([],)]
    found = spark.createDataFrame(rows, "v array<float>").select(whole_numbers(F.col("v")).alias("x")).collect()
    assert [r.x for r in found] == [[1_000_032, 999_999], None, None, None, None, []]
