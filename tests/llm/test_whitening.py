import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm import whitening


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [int(x) for x in v], "x") for i, v in enumerate(rows)],
                                 "vec_id long, vector array<long>, deviation string")


def check(rows, found, limit):
    """Compare with the eigenvectors of the dense covariance."""
    x = np.array(rows, dtype=float)
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    values, vectors = values[::-1], vectors[:, ::-1]
    kept = min(limit, int((values > 1e-9 * values[0]).sum()))
    got = np.zeros((len(rows), kept))
    sums = [sum(int(r[i]) for r in rows) for i in range(x.shape[1])]
    assert len(found) == len(rows) * kept
    for r in found:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.n == len(rows) and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
        assert r.deviation == sum((r.n * int(a) - s) ** 2 for a, s in zip(rows[r.vec_id], sums, strict=True))
    want = centred @ vectors[:, :kept] / np.sqrt(values[:kept])
    gaps = np.diff(values[:kept + 1] if kept < len(values) else np.append(values, 0))
    alone = np.minimum(np.abs(gaps), np.abs(np.insert(gaps[:-1], 0, np.inf))) > 1e-6 * values[0]
    for k in np.flatnonzero(alone):
        assert min(np.abs(got[:, k] - want[:, k]).max(), np.abs(got[:, k] + want[:, k]).max()) < 1e-7


def test_equals_dense_eigenvectors(spark):
    rng = np.random.default_rng(2)
    rows = np.rint(rng.standard_normal((300, 12)) @ np.diag(np.linspace(3, 40, 12)) @ rng.standard_normal((12, 12))) + 1_000_000
    check(rows, whitening.whiten(table(spark, rows), 8).collect(), 8)


def test_lower_rank_and_equal_deviations(spark):
    rng = np.random.default_rng(4)
    rows = np.rint(20 * rng.standard_normal((100, 3))) @ np.array([[1, 2, 0, 0, 1], [0, 1, 1, 0, 0], [3, 0, 0, 0, 1]])
    check(rows, whitening.whiten(table(spark, rows), 5).collect(), 5)
    crosses = [[7 * (i == k) * s for i in range(4)] for k in range(4) for s in (1, -1)]
    check(crosses, whitening.whiten(table(spark, crosses), 3).collect(), 3)


def test_nulls_short_and_equal_vectors(spark):
    mixed = table(spark, [[5, 1], None, [2], [], [0, 9], [5, 1]])
    found = whitening.whiten(mixed).collect()
    assert {r.vec_id for r in found} == {0, 2, 3, 4, 5} and {r.n for r in found} == {5}
    assert whitening.whiten(table(spark, [[3, 4]] * 5)).collect() == []
    assert whitening.whiten(table(spark, [None, []])).collect() == []
    assert whitening.whiten(mixed.where("false")).collect() == []


def test_quantize(spark):
    rows = spark.createDataFrame([([0.5, -0.01],), ([float("nan")],), ([None],), (None,), ([float("-inf")],)], "v array<float>")
    assert [r.q for r in rows.select(whitening.quantize(F.col("v")).alias("q")).collect()] == [[1000032, 999999], None, None, None, None]
