"""Whitening against numpy, and eigenvectors of matrices with known ones."""

import numpy as np
import pytest

from crease.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string, n int"


def table(spark, rows):
    return spark.createDataFrame([(i, v, "x", 0) for i, v in rows], SCHEMA)


def test_whitened_vectors_equal_those_of_numpy(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 12)) * np.arange(1, 13)).astype(np.float32)
    nan = float("nan")
    odd = [(900, None), (901, [1.0, None] * 6), (902, [nan] * 12), (903, [float("inf")] * 12), (904, [1.0]), (905, [])]
    found = whitening.whiten(table(spark, [*enumerate(vectors.tolist()), (7, vectors[7].tolist()), *odd])).toPandas()
    x = np.floor(1024 * np.vstack([vectors, vectors[7]]).astype(float)) + 100_000
    n = len(x)
    assert len(found) == 8 * n and set(found["n"]) == {n} and found["vec_id"].max() == 299
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    white = np.abs((x - x.mean(axis=0)) @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8]))
    ours = found.drop_duplicates(["vec_id", "component"]).sort_values(["vec_id", "component"])
    assert np.abs(ours["whitened"]).to_numpy().reshape(-1, 8) == pytest.approx(white[:300], abs=1e-9)
    assert ours["explained"][:8].tolist() == pytest.approx((values[::-1][:8] / values.sum()).tolist())
    sums = x.sum(axis=0).astype(int)
    exact = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums, strict=True)) for row in x[:300]]
    assert [int(d) for d in ours["deviation"][::8]] == exact and ours["identity_error"].max() < 1e-9


def test_tables_with_little_or_no_variance(spark):
    assert whitening.whiten(table(spark, [])).count() == whitening.whiten(table(spark, [(1, None)])).count() == 0
    same = whitening.whiten(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect()
    assert [(r.component, r.whitened, r.explained, int(r.deviation)) for r in same] == [(1, None, 0.0, 0), (2, None, 0.0, 0)] * 2
    line = whitening.whiten(table(spark, [(i, [float(i), 2.0 * i, 3e9]) for i in range(5)])).where("component < 3").toPandas()
    assert np.abs(line["whitened"].dropna()).tolist() == pytest.approx(np.abs((np.arange(5) - 2) / np.sqrt(2)).tolist())
    assert line["whitened"].isna().sum() == 5


@pytest.mark.parametrize("values", [range(1, 21), [1, 1, 1, 1 + 1e-9, 1 + 2e-9, 7], [1, 1 + 1e-12, 4, 0, 0], [3] * 6, np.logspace(0, 8, 40)])
def test_eigenvectors_of_close_and_equal_eigenvalues(values):
    spectrum = np.sort(np.array(values, dtype=float))[::-1]
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(spectrum),) * 2))[0].astype(np.longdouble)
    turn = turn @ (1.5 * np.eye(len(spectrum)) - 0.5 * turn.T @ turn)  # orthogonal beyond double precision
    matrix = (turn * spectrum) @ turn.T
    found, vectors = whitening.eigenvectors((matrix + matrix.T) / 2)
    assert found == pytest.approx(spectrum, abs=1e-14 * spectrum[0])
    assert np.abs(vectors.T @ vectors - np.eye(len(spectrum))).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14 * spectrum[0]
    for i, value in enumerate(spectrum):
        gap = np.abs(np.delete(spectrum, i) - value).min()
        if gap > 1e-10 * spectrum[0]:  # a vector is as sharp as the matrix, times its norm over the gap
            error = np.abs(np.abs(turn[:, i]) - np.abs(vectors[:, i])).max()
            assert error < 1e-14 + 1e-18 * spectrum[0] / gap
