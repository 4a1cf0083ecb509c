"""Whitening against NumPy's eigenvectors, on small vectors made up for the tests."""

import numpy as np
import pytest

from roomsense.llm import whitening


@pytest.mark.parametrize("values", [[9.0, 4, 1, 0.5], [3.0, 3, 3, 1, 1, 0], [1.0] * 5, [0.0] * 3, [1e6, 1, 1e-3, 1e-9], [2.0]])
def test_components_of_known_spectra(values):
    basis = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))[0]
    covariance = basis @ np.diag(values) @ basis.T
    found, vectors = whitening.leading_components(covariance, 3)
    assert found == pytest.approx(sorted(values, reverse=True)[:3], abs=1e-14 * max(values))
    assert vectors.T @ vectors == pytest.approx(np.eye(len(found)), abs=1e-14)
    assert covariance @ vectors == pytest.approx(vectors * found, abs=1e-13 * max(values))


def test_polar_factor():
    signs = np.array([1, 1, -1, -1, -1])
    basis = np.linalg.qr(np.random.default_rng(2).standard_normal((5, 5)))[0]
    matrix = basis @ np.diag(signs * np.array([5, 1e-7, 1, 1e-3, 100])) @ basis.T
    assert whitening.polar_factor(matrix) == pytest.approx(basis @ np.diag(signs) @ basis.T, abs=1e-8)


def test_job_matches_numpy(spark, tmp_path):
    rng = np.random.default_rng(4)
    rows = (rng.standard_normal((300, 6)) * [3, 2, 1, 0.5, 0.25, 0.125]).astype("float32").tolist()
    odd = [None, [], [1.0], [float("nan")] * 6, [0.0] * 5 + [float("-inf")], [None] + [0.0] * 5]
    vectors = list(enumerate([*rows, *odd, *[rows[0]] * 100]))
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitening.whitening_job(spark, str(tmp_path)).toPandas()

    kept = [(i, v) for i, v in vectors if v and len(v) == 6 and None not in v and np.isfinite(v).all()]
    x = np.floor(np.array([v for _, v in kept], dtype=float) * 64).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, basis = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (x - sums / n) @ basis[:, ::-1] / np.sqrt(values[::-1])
    got = found.pivot(index="vec_id", columns="component", values="whitened").loc[[i for i, _ in kept]].to_numpy()
    assert len(found) == 6 * len(kept) and set(found.n) == {n}
    assert got * np.sign((got * expected).sum(axis=0)) == pytest.approx(expected, abs=1e-9)
    assert found.groupby("component").explained.first().to_numpy() == pytest.approx(values[::-1] / values.sum(), rel=1e-9)
    deviation = dict(zip((i for i, _ in kept), np.square(n * x - sums).sum(axis=1), strict=True))
    assert (found.deviation == found.vec_id.map(deviation)).all() and found.identity_error.max() < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.5, 0.5]), (2, [0.5, 0.5])]])
def test_nothing_to_whiten(spark, tmp_path, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitening.whitening_job(spark, str(tmp_path))
    assert found.count() == 0 and len(found.columns) == 7
