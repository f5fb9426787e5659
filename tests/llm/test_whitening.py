import numpy as np
import pytest

from parcelflow.llm import whitening


def expected(vectors, components):
    x = np.array([[int(np.floor(1024 * c)) + 100000 for c in v] for v in vectors])
    centred = x - x.mean(axis=0)
    covariance = centred.T @ centred / len(x)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    deviation = [sum((len(x) * int(c) - int(s)) ** 2 for c, s in zip(row, x.sum(axis=0))) for row in x]
    return deviation, centred @ directions / np.sqrt(values), values / np.trace(covariance)


@pytest.mark.parametrize("width", [3, 48])
def test_equals_a_full_decomposition(spark, width):
    """Random vectors, a third of them one repeated vector, beside rows that must be left out."""
    pick = np.random.default_rng(2)
    vectors = pick.standard_normal((240, width)) @ np.diag(1 + np.arange(width) / 10)
    vectors[::3] = vectors[0]
    vectors = vectors.astype(np.float32).astype(float).tolist()
    odd = [None, [], [None] * width, [float("nan")] * width, [float("inf")] * width, [1e30] * width, [1.0] * (width + 1)]
    rows = [(i, v, "clash") for i, v in enumerate(vectors)] + [(None, v, "clash") for v in odd]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, component string").repartition(4)
    got = sorted(whitening.whiten(table, 8).collect())
    wanted = min(8, width)
    deviation, whitened, explained = expected(vectors, wanted)
    assert [(r.vec_id, r.component, r.n, r.deviation) for r in got] == [
        (i, c + 1, len(vectors), deviation[i]) for i in range(len(vectors)) for c in range(wanted)
    ]
    found = np.array([r.whitened for r in got]).reshape(-1, wanted)
    signs = np.sign((found * whitened).sum(axis=0))
    assert np.abs(found * signs - whitened).max() < 1e-9
    assert np.allclose([r.explained for r in got[:wanted]], explained, rtol=1e-9)
    assert max(r.identity_error for r in got) < 1e-9


def test_no_variance_no_components(spark):
    table = spark.createDataFrame([(i, [0.5, 0.1]) for i in range(5)], "vec_id bigint, embedding array<double>")
    assert whitening.whiten(table).collect() == []
    assert whitening.whiten(table.limit(0)).collect() == []


def test_deviation_beyond_a_long_is_null():
    x = np.array([[0, 1], [4_000_000_000, 5]])
    assert whitening._deviation(x, 1, np.array([0, 0], object)) == [1, None]
    assert whitening._deviation(x * 10**9, 4, np.array([0, 0], object))[1] is None
