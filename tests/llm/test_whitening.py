"""Whitening against numpy on the distinct vectors."""

import numpy as np

from lakeloom.llm.whitening import SHIFT, whiten


def _expected(vectors, components):
    x = np.floor(64 * np.array(vectors)).astype(np.int64) + SHIFT
    fit = np.unique(x, axis=0)
    mean = fit.mean(axis=0)
    values, directions = np.linalg.eigh((fit - mean).T @ (fit - mean) / len(fit))
    order = np.argsort(-values)[:components]
    deviation = ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1)
    return len(fit), deviation, (x - mean) @ directions[:, order] / np.sqrt(values[order]), (values / values.sum())[order]


def test_equals_numpy_and_drops_unusable_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(400, 6)) * [9, 7, 5, 3, 2, 1]).tolist()
    vectors += [vectors[0]] * 300  # copies carry no weight
    rows = [(i, v, 1.5) for i, v in enumerate(vectors)]
    rows += [(1000, None, 0.0), (1001, [None] * 6, 0.0), (1002, [float("nan")] * 6, 0.0), (1003, [float("inf")] * 6, 0.0)]
    rows += [(1004, [1.0], 0.0), (1005, [], 0.0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n double")
    found = whiten(table, components=4).toPandas().sort_values(["vec_id", "component"])
    n, deviation, whitened, explained = _expected(vectors, 4)
    assert len(found) == 700 * 4 and set(found["n"]) == {n}
    assert found["deviation"][found["component"] == 1].tolist() == deviation.tolist()
    projected = found["whitened"].to_numpy().reshape(-1, 4)
    signs = np.sign((projected * whitened).sum(axis=0))
    assert np.allclose(projected * signs, whitened, atol=1e-8)
    assert np.allclose(found["explained"].to_numpy()[:4], explained) and found["identity_error"].max() < 1e-9


def test_fewer_dimensions_than_components_and_huge_entries(spark):
    rows = [(1, [1.0, 2.0]), (None, [2.0, 1.0]), (3, [1e300, 0.0]), (3, [1e300, 0.0])]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {row["component"] for row in found} <= {1, 2} and len({row["vec_id"] for row in found}) == 3
    assert all(row["deviation"] is None for row in found if row["vec_id"] == 3)


def test_nothing_to_whiten(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whiten(table).count() == 0 and whiten(table.limit(0)).count() == 0
