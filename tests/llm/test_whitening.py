"""Whitened vectors agree with the eigenvectors of the covariance, worked out on one machine."""

import numpy as np
import pytest

from lakeload.llm.whitening import fit, whiten

SCHEMA = "vec_id long, embedding array<{}>"


def frame(spark, vectors, kind="double"):
    return spark.createDataFrame([(i, None if v is None else [x if x is None else x.item() if hasattr(x, "item") else x for x in v]) for i, v in enumerate(vectors)], SCHEMA.format(kind))


@pytest.mark.parametrize("kind", ["long", "double"])
def test_components_are_eigenvectors(spark, kind):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)) * 10.0 ** -np.linspace(0, 3, 12) * 1e4 + 1e6
    x = np.floor(x).astype(np.int64) if kind == "long" else x
    df = frame(spark, [*x, x[0], x[0]], kind)
    model = fit(df, components=5)
    values, vectors = np.linalg.eigh(np.cov(np.unique(x, axis=0).T.astype(float), bias=True))
    assert model.n == 300 and model.identity_error < 1e-9
    assert np.allclose(model.variances, values[::-1][:5], rtol=1e-6) and np.isclose(model.total, values.sum())
    assert np.allclose(np.abs(np.sum(model.components * vectors.T[::-1][:5], axis=1)), 1, atol=1e-7)
    rows = {r.vec_id: r.whitened for r in whiten(df, model).collect()}
    assert len(rows) == 302 and rows[0] == rows[300]
    want = (x - x.mean(axis=0)) @ model.components.T / np.sqrt(model.variances)
    assert np.allclose([rows[i] for i in range(300)], want, atol=1e-6)


def test_odd_vectors_do_not_count(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [None, [], [1.0], [1.0, None, 2.0], [1.0, nan, 2.0], [inf, 0.0, 0.0], [0.0, 0.0, 5.0], [2.0, 0.0, 5.0], [4.0, 0.0, 5.0], [4.0, 0.0, 5.0]]
    df = frame(spark, vectors).selectExpr("*", "'clash' as whitened", "1 as `a.b`")
    model = fit(df)
    got = sorted((r.vec_id, r["a.b"], [abs(x) for x in r.whitened]) for r in whiten(df, model).collect())
    # Only the first dimension differs, so there is one component.
    assert [g[:2] for g in got] == [(6, 1), (7, 1), (8, 1), (9, 1)]
    assert np.allclose([g[2] for g in got], [[1.5 ** 0.5], [0], [1.5 ** 0.5], [1.5 ** 0.5]])


def test_equal_or_missing_vectors_have_no_components(spark):
    same = frame(spark, [[1.0, 2.0]] * 3)
    assert [r.whitened for r in whiten(same, fit(same)).collect()] == [[]] * 3
    for none in (same.limit(0), frame(spark, [None, []])):
        assert fit(none) is None and whiten(none, None).collect() == []


def test_fewer_vectors_than_dimensions(spark):
    x = np.random.default_rng(2).normal(size=(6, 20))
    model = fit(frame(spark, x))
    assert len(model.components) == 5 and model.identity_error < 1e-9
    assert np.allclose(model.variances, np.linalg.svd(x - x.mean(axis=0))[1][:5] ** 2 / 6)
