"""Whitening against plain numpy over made-up vectors."""

import numpy as np
import pytest

from sheetstar.llm.whitening import cross_products, whiten

SCHEMA = "vec_id long, v array<double>, whitened string, _steps int"


def test_cross_products_are_exact():
    rng = np.random.default_rng(1)
    block = rng.integers(-300, 300, (1000, 9))
    block[:, 3] = 7
    block[:, 2] *= 10**9
    assert (cross_products(block) == block.astype(object).T @ block.astype(object)).all()


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 6)) * [1, 2, 3, 4, 5, 6] + 1000).tolist()
    odd = [None, [], [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [float("inf")] * 6, [1.0, 2.0]]
    rows = [(i, v, "x", 1) for i, v in enumerate(vectors + vectors[:50] + odd)]
    white, fitted = whiten(spark.createDataFrame(rows, SCHEMA), "v", components=4)
    got = {r["vec_id"]: r for r in white.collect()}
    assert sorted(got) == list(range(350)) and set(white.columns) == {"vec_id", "v", "_steps", "whitened", "deviation"}

    whole = np.floor(64 * np.array(vectors)).astype(np.int64)
    sums = whole.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(whole.T, bias=True))
    expected = (whole - sums / 300) @ directions[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    assert fitted.rows == 300 and fitted.identity_error < 1e-9
    assert fitted.explained == pytest.approx((variances / variances.sum())[::-1][:4])
    for i in range(350):
        assert np.abs(got[i]["whitened"]) == pytest.approx(np.abs(expected[i % 300]), abs=1e-8)
        assert int(got[i]["deviation"]) == int(((300 * whole[i % 300] - sums) ** 2).sum())


def test_too_few_vectors(spark):
    one = [(1, [1.0, 2.0], "x", 1), (2, [1.0, 2.0], None, None)]
    white, fitted = whiten(spark.createDataFrame(one, SCHEMA), "v")
    assert [(r["whitened"], int(r["deviation"])) for r in white.collect()] == [([], 0)] * 2
    assert fitted.rows == 1 and fitted.explained == ()
    assert whiten(spark.createDataFrame([], SCHEMA), "v")[0].count() == 0


def test_flat_direction_is_left_out(spark):
    rows = [(i, [float(i), 2.0 * i, 1e30], "x", 1) for i in range(20)]
    white, fitted = whiten(spark.createDataFrame(rows, SCHEMA), "v")
    assert len(fitted.explained) == 1 and len(white.first()["whitened"]) == 1
