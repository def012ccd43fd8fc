"""Near-duplicate vectors against brute force, with vectors that cannot be compared."""

import numpy as np

from riskfold.llm import near_vectors


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "LEAF_ROWS", 64)
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", 20)  # the large group takes several blocks
    rng = np.random.default_rng(2)
    x = rng.standard_normal((400, 16))
    x[50:110] = x[50] + 0.05 * rng.standard_normal((60, 16))
    x[200:203] = x[200]
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(400 + i, v) for i, v in enumerate(odd)]
    found = {r.id: r for r in near_vectors.near_duplicates(spark.createDataFrame(rows, "id long, vector array<double>"), "id", "vector").collect()}
    assert [found[i].n_links for i in range(405)] == [*near.sum(axis=1).tolist(), 0, 0, 0, 0, 0]
    assert {found[i].component_id for i in range(50, 110)} == {50} and found[202].component_id == 200
    assert all(r.kept == (r.component_id == r.id) for r in found.values())


def _near(x):
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    return near.sum(axis=1).tolist()


def test_dense_groups_keep_their_links_to_each_other(spark):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((300, 32))
    side = x[1] - (x[1] @ x[0]) / (x[0] @ x[0]) * x[0]
    other = 0.96 * x[0] / np.linalg.norm(x[0]) + 0.28 * side / np.linalg.norm(side)
    x[0:40], x[40:80] = x[0], other  # copies
    x[100:140] = x[100] / np.linalg.norm(x[100]) + 0.001 * rng.standard_normal((40, 32))
    side = x[141] - (x[141] @ x[100]) / (x[100] @ x[100]) * x[100]
    x[140:180] = 0.96 * x[100] / np.linalg.norm(x[100]) + 0.28 * side / np.linalg.norm(side) + 0.001 * rng.standard_normal((40, 32))
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    found = {r.id: r for r in near_vectors.near_duplicates(spark.createDataFrame(rows, "id long, vector array<double>"), "id", "vector").collect()}
    assert [found[i].n_links for i in range(300)] == _near(x)
    assert {found[i].component_id for i in range(80)} == {0} and {found[i].component_id for i in range(100, 180)} == {100}


def test_isolated_pairs_are_found_beside_many_copies(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "LEAF_ROWS", 8)  # as many cells as a large table has
    rng = np.random.default_rng(6)
    x = rng.standard_normal((3000, 32))
    x /= np.linalg.norm(x, axis=1)[:, None]
    side = x[1:1000:2] - (x[1:1000:2] * x[0:1000:2]).sum(axis=1)[:, None] * x[0:1000:2]
    x[1:1000:2] = 0.951 * x[0:1000:2] + np.sqrt(1 - 0.951**2) * side / np.linalg.norm(side, axis=1)[:, None]
    x[2000:] = x[2000]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    found = near_vectors.near_duplicates(spark.createDataFrame(rows, "id long, vector array<double>"), "id", "vector")
    assert found.where("id < 1000 and n_links = 1").count() >= 980
    assert found.where("id >= 2000 and n_links = 999 and component_id = 2000").count() == 1000
