"""Nearest rows against the distances of all pairs."""
import numpy as np
import pandas as pd
import pytest

from mixrank.operators import neighbours


@pytest.mark.parametrize("rows, cell", [(900, 1), (900, 8), (7, 8), (1, 8)])
def test_nearest_equals_all_pairs(spark, monkeypatch, rows, cell):
    monkeypatch.setattr(neighbours, "CELL", cell)
    rng = np.random.default_rng(rows)
    X = np.hstack([rng.normal(size=(rows, 3)) ** 3, np.eye(3)[rng.integers(0, 3, rows)]])
    # A third of the rows are equal, and some others come in pairs or lie far away.
    X[: rows // 3] = X[0]
    X[rows // 3: rows // 2] = X[rows // 2: rows // 2 + rows // 2 - rows // 3]
    X[-rows // 50:, 0] += 1000
    ids = np.array([f"p{i:04}" for i in rng.permutation(rows)])
    frame = spark.createDataFrame(pd.DataFrame({"id": ids, "features": list(X)})).repartition(5)
    got = neighbours.nearest(frame, "id", 10, 3).toPandas().sort_values(["id", "rank"])
    assert len(got) == rows * min(10, rows - 1)
    expected = []
    for i in range(rows):
        distance = np.round(np.sqrt(((X - X[i]) ** 2).sum(axis=1)), 6)
        order = [j for j in np.lexsort((ids, distance)) if j != i][:10]
        expected += [(ids[i], k + 1, ids[j], distance[j]) for k, j in enumerate(order)]
    expected = pd.DataFrame(expected, columns=["id", "rank", "similar_id", "distance"]).sort_values(["id", "rank"])
    assert got.similar_id.tolist() == expected.similar_id.tolist()
    assert np.allclose(got.distance.astype(float), expected.distance.astype(float), atol=1.1e-6)
