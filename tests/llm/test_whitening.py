"""Whitened vectors against numpy's eigenvectors of the whole covariance matrix."""

import numpy as np
import pytest

from ledgerlane.llm.whitening import fit_whitening, is_finite_vector, leading_axes, whiten


def frame(spark, vectors, kind="bigint"):
    rows = [(i, None if v is None else [None if x is None else x for x in v], "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, f"id long, v array<{kind}>, whitened string").repartition(5)


def check(spark, x, kind, components):
    rows = frame(spark, x.tolist(), kind)
    model = fit_whitening(rows, "v", components)
    c = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(c.T @ c / len(x))
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    assert np.allclose(model.variances, values, rtol=1e-10)
    assert np.allclose(model.explained, values / np.square(c).sum() * len(x), rtol=1e-10)
    assert model.identity_error < 1e-10
    found = {r.id: r for r in whiten(rows, "id", "v", model).collect()}
    white = np.array([found[i].whitened for i in range(len(x))])
    expected = c @ axes / np.sqrt(values)
    assert np.allclose(np.abs(white), np.abs(expected), atol=1e-7)
    return found, white


def test_whole_numbers_far_from_zero(spark):
    rng = np.random.default_rng(5)
    x = np.floor(rng.standard_normal((300, 12)) * np.arange(3, 15) * 5).astype(np.int64) + 1_000_000
    found, white = check(spark, x, "bigint", 6)
    sums = [int(s) for s in x.sum(axis=0)]
    for i in range(300):
        assert found[i].deviation == sum((300 * int(a) - s) ** 2 for a, s in zip(x[i], sums))
    assert np.allclose(white.T @ white / 300, np.eye(6), atol=1e-10)


def test_fractions(spark):
    x = np.random.default_rng(6).standard_normal((200, 9)) * np.arange(1, 10)
    found, _ = check(spark, x, "double", 9)
    assert found[0].deviation is None


def test_odd_vectors(spark):
    good = [[1.0, 5.0, 2.0], [2.0, 5.0, 4.5], [4.0, 5.0, 1.0], [4.0, 5.0, 1.0]]
    rows = frame(spark, [*good, None, [1.0, None, 2.0], [1.0, float("nan"), 2.0], [1.0, float("inf"), 2.0]], "double")
    model = fit_whitening(rows, "v")
    assert model.n == 4 and len(model.variances) == 2  # the second entry never varies
    assert sorted(r.id for r in whiten(rows, "id", "v", model).collect()) == [0, 1, 2, 3]
    assert rows.where(is_finite_vector("v")).count() == 4
    for nothing in (rows.where("id > 99"), rows.where("id = 1")):
        model = fit_whitening(nothing, "v")
        assert all(r.whitened == [] for r in whiten(nothing, "id", "v", model).collect())
    with pytest.raises(ValueError):
        fit_whitening(frame(spark, [[1.0], [1.0, 2.0]], "double"), "v")


def test_axes_of_a_large_matrix_are_exact_to_rounding():
    a = np.random.default_rng(7).standard_normal((500, 400)) / np.arange(1, 401) ** 0.5
    a = a.T @ a / 500
    values, axes = leading_axes(lambda block: a @ block, 400, 32)
    assert np.linalg.norm(a @ axes - axes * values, axis=0).max() < 1e-12 * values[0]
    assert np.allclose(values, np.linalg.eigvalsh(a)[::-1][:32], rtol=1e-12)
