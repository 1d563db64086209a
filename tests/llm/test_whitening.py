"""Whitened embeddings against a direct computation of the covariance."""

import math
import random

import numpy as np
import pytest

from workclock.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, values string"


def test_equals_a_direct_computation(spark):
    rng = random.Random(1)
    base = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(300)]
    rows = [(i, [v[0], v[0] + v[1] / 3, v[2], v[3] * 5, v[4] - v[2], v[5] / 9], "x") for i, v in enumerate(base)]
    odd = [(900, None, "x"), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0], "x"), (902, [math.nan] * 6, "x"), (903, [], "x"),
           (904, [math.inf] * 6, "x"), (905, [1.0], "x")]
    repeats = [rows[0], rows[0], (None, *rows[1][1:])]
    found = whiten(spark.createDataFrame(rows + odd + repeats, SCHEMA).repartition(5), components=4).collect()
    kept = rows + repeats
    x = np.floor(1024 * np.array([np.float32(r[1]) for r in kept], np.float64)).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    spread = np.cov(x.T, bias=True)
    variances, axes = np.linalg.eigh(spread)
    want = ((x - sums / n) @ axes[:, ::-1] / np.sqrt(variances[::-1]))[:, :4]
    assert sorted((r.vec_id is None, r.vec_id or 0) for r in found) == sorted((r[0] is None, r[0] or 0) for r in kept)
    of = {r[0]: (w, sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums))) for r, w, v in zip(kept, want, x)}
    signs = np.sign([v.whitened for v in found[0]["values"]] * of[found[0].vec_id][0])
    for r in found:
        values, deviation = of[r.vec_id]
        assert r.n == n and r.deviation == deviation and r.identity_error < 1e-9
        assert [v.component for v in r["values"]] == [1, 2, 3, 4]
        assert np.allclose([v.whitened for v in r["values"]], values * signs, atol=1e-8)
        assert np.allclose([v.explained for v in r["values"]], variances[::-1][:4] / np.trace(spread))


@pytest.mark.parametrize("rows, whitened", [
    ([], []),
    ([(1, None, "x")], []),
    ([(1, [2.0, 3.0], "x")], [(1, [None, None])]),
    ([(1, [2.0, 3.0], "x"), (2, [2.0, 5.0], "x")], [(1, [1.0, None]), (2, [1.0, None])])])
def test_directions_without_variance_have_no_value(spark, rows, whitened):
    found = [(r.vec_id, [v.whitened and abs(v.whitened) for v in r["values"]]) for r in whiten(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(found) == whitened


def test_large_entries_stay_exact(spark):
    rows = [(1, [4e9, 0.0], "x"), (2, [-4e9, 1.0], "x"), (3, [5e9, 1.0], "x")]
    found = {r.vec_id: r for r in whiten(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == {1, 2} and found[1].deviation is None and found[1].identity_error < 1e-6
    assert found[1]["values"][0].explained == pytest.approx(1)
