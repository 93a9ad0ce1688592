"""Whitening against exact sums in Python and NumPy's own eigenvalues."""

from __future__ import annotations

import math

import numpy as np
import pytest

from linetally.llm.eigen import ROOT_BITS, characteristic_polynomial, largest_roots, principal_components
from linetally.llm.whitening import products, whiten

SCHEMA = "vec_id long, embedding array<float>, n string, whitened int"


def whitened_rows(spark, vectors, components=32):
    table = spark.createDataFrame([(k, v, "x", 1) for k, v in enumerate(vectors)], SCHEMA)
    return {row["vec_id"]: row for row in whiten(table.repartition(3), components=components).collect()}


def test_vectors_are_whitened(spark):
    rng = np.random.default_rng(0)
    values = (rng.normal(size=(300, 10)) * np.linspace(0.2, 3, 10) + 5).astype(np.float32)
    odd = [None, [1.0, None] + [0.0] * 8, [math.nan] * 10, [math.inf] + [0.0] * 9, [-math.inf] * 10]
    found = whitened_rows(spark, [*values.tolist(), *odd], 6)
    assert sorted(found) == list(range(300))

    x = np.floor(64 * values.astype(float)).astype(int) + 1_000_000
    sums = x.sum(axis=0)
    deviation = [sum((300 * int(a) - int(s)) ** 2 for a, s in zip(row, sums, strict=True)) for row in x]
    assert [int(found[k]["deviation"]) for k in range(300)] == deviation
    eigenvalues, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - sums / 300) @ vectors[:, ::-1][:, :6] / np.sqrt(eigenvalues[::-1][:6])
    got = np.array([found[k]["whitened"] for k in range(300)])
    signs = np.sign((got * expected).sum(axis=0))
    assert np.abs(got - expected * signs).max() < 1e-9
    assert np.abs(got.T @ got / 300 - np.eye(6)).max() < 1e-9
    assert found[0]["identity_error"] < 1e-9 and found[0]["n"] == 300
    assert np.allclose(found[0]["explained"], eigenvalues[::-1][:6] / eigenvalues.sum(), rtol=1e-9)


def test_directions_without_variance_are_left_out(spark):
    rows = [[float(k % 2), float(k % 2), 7.0, float(k % 3)] for k in range(12)]
    found = whitened_rows(spark, rows)
    assert {len(row["whitened"]) for row in found.values()} == {2}
    assert {len(row["whitened"]) for row in whitened_rows(spark, [[1.0, 2.0]] * 3).values()} == {0}
    assert [len(row["whitened"]) for row in whitened_rows(spark, [[1.0], [2.0, 1.0], []]).values()] == [2, 2, 2]


def test_no_usable_vectors(spark):
    assert not whitened_rows(spark, [None])
    assert whiten(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_sums_of_large_entries_are_exact():
    y = np.array([[2**60 + 1, -5], [3 - 2**60, 2**41]], np.int64)
    exact = y.astype(object)
    assert (products(y) == exact.T @ exact).all()


def test_equal_eigenvalues(spark):
    q = np.array([[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]], object)  # orthogonal, norm 2
    matrix = q.T @ np.diag(np.array([5, 5, 0, 2], object)) @ q
    polynomial = characteristic_polynomial(spark, matrix)
    assert polynomial == [0, -3200, 720, -48, 1]  # x * (x - 8) * (x - 20) ** 2
    assert [(root / 2**ROOT_BITS, n) for root, n in largest_roots(polynomial, 4)] == [(20, 2), (8, 1)]
    values, vectors = principal_components(spark, matrix, 4)
    assert values == [20, 20, 8] and np.allclose(vectors @ vectors.T, np.eye(3))
    assert np.allclose(vectors @ matrix.astype(float), np.array(values)[:, None] * vectors)


@pytest.mark.parametrize("size", [1, 2, 7])
def test_characteristic_polynomial(spark, size):
    half = np.random.default_rng(size).integers(-50, 50, (size, size)).astype(object)
    matrix = half.T @ half
    polynomial = characteristic_polynomial(spark, matrix)
    assert np.allclose(np.array(polynomial[::-1], float), np.poly(matrix.astype(float)), rtol=1e-6)
