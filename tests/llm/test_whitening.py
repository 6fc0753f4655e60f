import numpy as np
import pytest

from clubpulse.llm.whitening import fit_whitening, leading_eigenvectors


@pytest.mark.parametrize("values", [
    np.linspace(1, 1.2, 150),                                # hardly any gaps
    np.geomspace(1e-6, 1e6, 150),
    np.repeat([0.0, 2.0, 5.0], 50),                          # ties at every place
    np.concatenate([np.zeros(145), [1, 2, 3, 4, 5]]),        # fewer directions than wanted
    np.ones(3)])
def test_eigenvectors_of_known_matrices(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values), len(values))))[0]
    matrix = (turn * values) @ turn.T
    found, vectors = leading_eigenvectors(lambda q: matrix @ q, len(values), min(8, len(values)))
    assert np.allclose(found, np.sort(values)[::-1][:8], rtol=0, atol=1e-12 * values.max())
    assert np.abs(matrix @ vectors - vectors * found).max() <= 1e-11 * values.max()
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)


def test_whitening_equals_a_dense_decomposition(spark):
    draw = np.random.default_rng(2)
    vectors = (draw.normal(size=(300, 40)) * np.linspace(1, 3, 40) @ draw.normal(size=(40, 40)) + 1e5).tolist()
    odd = [None, [], [None, *vectors[0][1:]], [float("nan")] * 40, [float("inf"), *vectors[0][1:]], vectors[0][:7]]
    rows = [(i, v, "x") for i, v in enumerate(vectors + vectors[:20] + odd)]
    frame = spark.createDataFrame(rows, "id int, v array<double>, whitened string").repartition(3)
    model = fit_whitening(frame, "v", 5)
    x = np.array(vectors + vectors[:20])
    centred = x - x.mean(axis=0)
    values, turn = np.linalg.eigh(centred.T @ centred / len(x))
    assert model.count == 320
    assert np.allclose(model.variances, values[::-1][:5], rtol=1e-11)
    assert np.allclose(model.explained, values[::-1][:5] / values.sum(), rtol=1e-11)
    assert model.identity_error < 1e-9
    found = {r.id: r.whitened for r in model.transform(frame, "v").collect()}
    assert all(found[i] is None for i in range(320, 326))
    white = np.array([found[i] for i in range(320)])
    expected = centred @ turn[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    assert np.allclose(np.abs(white), np.abs(expected), atol=1e-8)


def test_equal_vectors_and_empty_tables(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "id int, v array<double>")
    model = fit_whitening(frame, "v")
    assert model.components.shape == (2, 0)
    assert [r.whitened for r in model.transform(frame, "v").collect()] == [[], []]
    assert fit_whitening(frame.limit(0), "v") is None
