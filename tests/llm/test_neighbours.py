"""Nearest neighbours against a comparison with every vector."""

import numpy as np

from lakeloom.llm.neighbours import nearest_neighbours


def test_recall_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 16))
    vectors[1:8] = vectors[0] * np.arange(2, 9)[:, None]  # the same direction
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    rows += [(5000, None, ""), (5050, [0.0] * 16, ""), (5100, [float("nan")] * 16, ""), (5150, [None] * 16, ""), (None, [1.0] * 16, "")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, size string")
    found = nearest_neighbours(table, "id % 50 = 0", shard_size=400).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query, own in found.groupby("query_id"):
        near = unit @ unit[query]
        near[query] = -2
        best = np.lexsort((np.arange(1500), -near.round(12)))[:5]
        hits += len(set(best) & set(own["vec_id"]))
        assert sorted(own["rank"]) == [1, 2, 3, 4, 5]
        assert np.allclose(own["score"], near[own["vec_id"]])
    assert found["query_id"].nunique() == 30 and hits >= 0.9 * 150


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (1, [0.0, 1.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest_neighbours(table, "id = 0").collect()] == [(0, 1, 1, 0.0)]
    assert nearest_neighbours(table.limit(0), "id = 0").count() == 0


def test_copies_of_queries_for_the_shards_are_not_broadcast(spark):
    vectors = np.random.default_rng(2).normal(size=(600, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, "id % 50 = 0", shard_size=50)
    assert len(found.collect()) == 12 * 5
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in plan and "SortMergeJoin" in plan and "Broadcast" not in plan.split("Initial Plan")[0]
