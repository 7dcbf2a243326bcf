"""Components against full decompositions, and whitening on odd rows."""

import numpy as np
import pytest

from plantstream.llm import whitening


@pytest.mark.parametrize("size, scale", [(1, 1), (5, 1), (40, 1), (300, 1 / np.arange(1, 301))])
def test_components_match_a_full_decomposition(size, scale):
    rows = np.random.default_rng(size).normal(size=(2 * size + 3, size)) * scale
    matrix = rows.T @ rows
    values, vectors = whitening.leading_components(lambda x: rows.T @ (rows @ x), size, 8)
    want = np.linalg.eigvalsh(matrix)[::-1][:8]
    assert np.abs(values - want).max() < 1e-12 * want[0]
    assert np.linalg.norm(matrix @ vectors - vectors * values, axis=0).max() < 1e-11 * want[0]


def test_whitened_vectors_are_uncorrelated(spark):
    # Made-up vectors far from zero: one dimension repeats another, and one never changes.
    rng = np.random.default_rng(4)
    x = rng.normal(size=(500, 6)) * [5, 4, 3, 2, 1, 0] + 1e6
    x[:, 4] = x[:, 0]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    odd = [(900, None, "x"), (901, [float("nan")] * 6, None), (902, [None, *[1.0] * 5], "x"), (903, [1.0, 2.0], "x"),
           (904, [], "x"), (905, [float("inf")] * 6, "x")]
    table = spark.createDataFrame([*rows, *odd], "id long, embedding array<double>, whitened string").repartition(3)
    model = whitening.fit_whitening(table)
    assert model.rows == 500 and model.components.shape == (6, 4)
    got = whitening.whiten(table, model)
    assert got.columns == ["id", "embedding", "whitened"] and got.count() == 506
    found = {r.id: r.whitened for r in got.collect()}
    assert all(found[i] is None for i, *_ in odd)
    made = np.array([found[i] for i in range(500)])
    assert np.abs(made.T @ made / 500 - np.eye(4)).max() < 1e-9 and np.abs(made.mean(axis=0)).max() < 1e-9
    assert abs(whitening.whiteness_error(got)) < 1e-9


def test_tables_without_usable_or_varying_vectors(spark):
    table = spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0]), (3, None)], "id long, embedding array<float>")
    model = whitening.fit_whitening(table)
    assert model.rows == 2 and {r.id: r.whitened for r in whitening.whiten(table, model).collect()} == {1: [], 2: [], 3: None}
    empty = table.limit(0)
    assert whitening.whiten(empty, whitening.fit_whitening(empty)).count() == 0
    assert whitening.whiteness_error(whitening.whiten(table, whitening.fit_whitening(empty))) == 0
