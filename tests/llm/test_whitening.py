"""Whitened vectors against NumPy over all rows, on made-up vectors."""

from __future__ import annotations

import numpy as np

from quotewise.llm.whitening import whiten

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT, n STRING, steps INT"


def _rows(vectors):
    return [(k, v, None, "x", k) for k, v in enumerate(vectors)]


def test_whitened_values_match_numpy_with_a_very_common_vector(spark):
    draw = np.random.default_rng(3)
    good = (draw.normal(size=(90, 5)) * [3, 2, 1, 0.5, 0.1]).astype(np.float32)
    vectors = good.tolist() + [good[7].tolist()] * 60
    odd = [None, [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] + [0.0] * 4, [1.0, 2.0], []]
    out = whiten(spark.createDataFrame(_rows(vectors + odd), SCHEMA), components=3).orderBy("vec_id", "component").collect()
    assert [(r.vec_id, r.component) for r in out] == [(k, c) for k in range(150) for c in (1, 2, 3)]

    x = np.floor(np.array(vectors, np.float32).astype(float) * 1024).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - sums / n) @ directions[:, ::-1][:, :3] / np.sqrt(variances[::-1][:3])
    got = np.array([r.whitened for r in out]).reshape(150, 3)
    assert np.allclose(got * np.sign(got[0]), expected * np.sign(expected[0]), atol=1e-9)
    assert [r.deviation for r in out[::3]] == [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for row in x]
    assert np.allclose([r.explained for r in out[:3]], variances[::-1][:3] / variances.sum())
    assert {r.n for r in out} == {150} and max(r.identity_error for r in out) < 1e-9

    once = whiten(spark.createDataFrame(_rows(vectors), SCHEMA), count_copies=False).first()
    assert once.n == 90


def test_equal_vectors_have_no_components_and_nothing_gives_nothing(spark):
    out = whiten(spark.createDataFrame(_rows([[1.0, 2.0]] * 4), SCHEMA)).collect()
    assert len(out) == 8
    assert {(r.whitened, r.explained, r.deviation, r.identity_error) for r in out} == {(None, 0.0, 0, None)}
    assert whiten(spark.createDataFrame([], SCHEMA)).collect() == []


def test_extreme_entries_leave_the_other_rows_whole(spark):
    out = whiten(spark.createDataFrame(_rows([[1e30, 0.0], [0.0, 1.0], [1.0, 2.0]]), SCHEMA)).collect()
    assert {r.vec_id for r in out} == {0, 1, 2}
