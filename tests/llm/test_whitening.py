"""Whitened components against numpy's eigenvectors, over small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from parlour.llm.spectral import eigenvectors
from parlour.llm.whitening import whitened_components

SCHEMA = "vec_id long, embedding array<float>, x string, n int"


def rows(vectors):
    return [(i, None if v is None else [None if c is None else float(c) for c in v], "a", 1)
            for i, v in enumerate(vectors)]


@pytest.mark.parametrize("make", [
    lambda r: np.cov(r.normal(size=(64, 500)) * np.linspace(1, 3, 64)[:, None]),
    lambda r: np.cov(r.normal(size=(30, 6))),  # of low rank
    lambda r: np.diag([1.0, 1, 1, 5]),
    lambda r: np.zeros((3, 3)),
    lambda r: (lambda q: q @ np.diag([1, 1, 1, 5, 5, 2, 2, 1e-9]) @ q.T)(
        np.linalg.qr(r.normal(size=(8, 8)))[0]),
])
def test_eigenvectors(make):
    a = make(np.random.default_rng(1))
    values, vectors = eigenvectors(a)
    scale = np.linalg.norm(a) + 1e-300
    assert np.allclose(values, np.linalg.eigvalsh(a)[::-1], atol=1e-14 * scale)
    assert np.allclose(vectors.T @ vectors, np.eye(len(a)), atol=1e-13)
    assert np.abs(a @ vectors - vectors * values).max() <= 1e-14 * scale


@pytest.mark.parametrize("offset", [0.0, 3e7])
def test_components_match_a_plain_calculation(spark, offset):
    rng = np.random.default_rng(2)
    base = (rng.normal(size=(400, 6)) * [3, 2.5, 2, 1, 0.5, 0.1]) @ rng.normal(size=(6, 6))
    good = [v + offset for v in base.astype("f4")]
    good += good[:1] * 150  # one vector in many rows
    odd = [None, [], [1.0, None, 1, 1, 1, 1], [math.nan] * 6, [math.inf] + [0] * 5, [1.0, 2.0]]
    table = spark.createDataFrame(rows(good + odd), SCHEMA).repartition(6)
    got = whitened_components(table).collect()
    x = np.floor(256 * np.array(good, "f4").astype("f8"))
    fit = np.unique(x, axis=0)
    n, mean = len(fit), fit.mean(axis=0)
    covariance = (fit - mean).T @ (fit - mean) / n
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    white = (x - mean) @ vectors / np.sqrt(values)
    whole = [[int(c) for c in v] for v in x]
    sums = [sum(int(v[j]) for v in fit) for j in range(6)]
    assert {(r["vec_id"], r["component"]) for r in got} \
        == {(i, c) for i in range(len(good)) for c in (1, 2, 3, 4)}
    found = np.zeros((len(good), 4))
    for r in got:
        i, c = r["vec_id"], r["component"] - 1
        found[i, c] = r["whitened"]
        far = sum((n * a - s) ** 2 for a, s in zip(whole[i], sums))
        assert (r["n"], r["deviation"]) == (n, far if far < 2**63 else None)
        assert r["explained"] == pytest.approx(values[c] / values.sum(), rel=1e-9)
        assert r["identity_error"] < 1e-9
    signs = np.sign((found * white[:, :4]).sum(axis=0))
    assert np.allclose(found * signs, white[:, :4], atol=1e-6)


def test_tables_without_spread(spark):
    for vectors in ([], [None], [[1.0, 2.0]] * 3):
        assert whitened_components(spark.createDataFrame(rows(vectors), SCHEMA)).count() == 0
    one = whitened_components(spark.createDataFrame(rows([[1, 2], [1, 3], [1e30, 2]]), SCHEMA))
    assert {r["component"] for r in one.collect()} <= {1, 2}
