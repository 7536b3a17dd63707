"""Whitening against numpy on small made-up vectors, odd rows included."""

import math

import numpy as np

from eventlens.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string, x int"


def table(spark, rows):
    """Rows of (vec_id, embedding) with extra columns whose names clash with those that the operator adds."""
    return spark.createDataFrame([(i, v, "a", 0) for i, v in rows], SCHEMA)


def test_whitening_equals_numpy_and_leaves_bad_vectors_out(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 3
    good = [(i, [float(np.float32(c)) for c in v]) for i, v in enumerate(base)]
    good += [(900 + i, good[0][1]) for i in range(200)]
    bad = [(2000, None), (2001, [None] * 6), (2002, [math.nan] * 6), (2003, [math.inf] * 6), (2004, []), (2005, [1.0])]
    got = whitening.whiten(table(spark, good + bad).repartition(5), 4).toPandas()
    x = np.floor(64 * np.array([v for _, v in good])).astype(int) + 1_000_000
    fitted = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    expected = (x - fitted.mean(axis=0)) @ axes / np.sqrt(values)
    wide = got.pivot(index="vec_id", columns="component", values="whitened").loc[[i for i, _ in good]].to_numpy()
    assert len(got) == 4 * len(good) and set(got.n) == {len(fitted)}
    assert np.allclose(np.abs(wide), np.abs(expected), atol=1e-8)
    assert np.allclose(got.explained[:4], values / np.trace(np.cov(fitted.T, bias=True)))
    assert got.identity_error.max() < 1e-9 and got.identity_error.nunique() == 1
    sums, n = fitted.sum(axis=0), len(fitted)
    by_id = dict(zip(got.vec_id, got.deviation))
    assert all(by_id[i] == ((n * row - sums) ** 2).sum() for (i, _), row in zip(good, x))


def test_components_without_variance_have_no_coordinate(spark):
    assert whitening.whiten(table(spark, [])).count() == 0
    alone = whitening.whiten(table(spark, [(1, [1.0, 2.0]), (1, [1.0, 2.0])])).collect()
    assert [(r.n, r.deviation, r.whitened, r.identity_error) for r in alone] == [(1, 0, None, None)] * 4
    line = whitening.whiten(table(spark, [(i, [float(i), 1.0]) for i in range(4)])).collect()
    assert {(r.component, r.whitened is None) for r in line} == {(1, False), (2, True)}


def test_very_large_components_stay_exact(spark):
    far = 2.0 ** 22
    rows = whitening.whiten(table(spark, [(0, [0.0, 0.0]), (1, [far, 1.0])])).collect()
    assert {r.deviation for r in rows} == {(int(far) * 64) ** 2 + 64 ** 2}
