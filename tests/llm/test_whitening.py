"""Whitening against sums over Python integers and the identity it should reach."""

from __future__ import annotations

import math

import numpy as np
import pytest

from coinmill.llm import whitening

KIND = "vec_id long, embedding array<double>, whitened string"


@pytest.mark.parametrize("spread", [3, 1_000, 2 ** 40])
def test_bit_sliced_products_are_exact(spread):
    rows = np.random.default_rng(spread).integers(-spread, spread, (333, 6))
    rows[:, 2] = 5
    sums, products = whitening.sums_and_products(rows)
    plain = rows.astype(object)
    assert (sums == plain.sum(axis=0)).all()
    assert (products == plain.T @ plain).all()


def _table(spark, vectors, more=()):
    rows = [(i, v, "x") for i, v in enumerate(vectors)] + [(*m, "x") for m in more]
    return spark.createDataFrame(rows, KIND).repartition(4)


def test_whitened_vectors_are_uncorrelated(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(700, 12)) @ rng.normal(size=(12, 12))).tolist()
    vectors += [vectors[0]] * 200  # copies
    broken = [(-1, None), (-2, [math.nan] * 12), (-3, [None] * 12), (-4, [math.inf] * 12), (-5, [1.0])]
    kept = whitening.usable(_table(spark, vectors, broken))
    fitted = whitening.fit(kept)
    whole = [[math.floor(1024 * x) + 100_000 for x in v] for v in vectors]
    n, sums = len(whole), [sum(x) for x in zip(*whole)]
    rows = sorted(whitening.whiten(kept, fitted).collect())
    assert [r["vec_id"] for r in rows] == list(range(n))
    assert [int(r["deviation"]) for r in rows] == [
        sum((n * x - s) ** 2 for x, s in zip(v, sums)) for v in whole]
    covariance = np.cov(np.array(whole, float).T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    for at in range(8):
        column = np.array([r["whitened"][at] for r in rows])
        plain = (np.array(whole) - np.array(sums) / n) @ directions[:, -1 - at] / values[-1 - at] ** 0.5
        assert min(abs(column - plain).max(), abs(column + plain).max()) < 1e-8
    assert whitening.identity_error(kept, fitted) < 1e-9
    assert fitted.total_variance == pytest.approx(values.sum())


def test_directions_without_variance_and_empty_tables(spark):
    kept = whitening.usable(_table(spark, [[float(i), 1.0, -float(i)] for i in range(10)]))
    fitted = whitening.fit(kept)
    assert [v > 0 for v in fitted.variances] == [True, False, False]
    assert all(r["whitened"][0] is not None and r["whitened"][1:] == [None, None]
               for r in whitening.whiten(kept, fitted).collect())
    assert whitening.identity_error(kept, fitted) < 1e-9
    same = whitening.usable(_table(spark, [[1.0, 2.0]] * 3))
    assert whitening.identity_error(same, whitening.fit(same)) == 0
    assert whitening.fit(whitening.usable(_table(spark, [[1.0]]).limit(0))) is None
