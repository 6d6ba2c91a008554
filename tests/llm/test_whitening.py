"""Whitening against plain numpy over every row."""

from __future__ import annotations

import numpy as np

from trendlens.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<long>, n long, key string, vector string, whitened string"


def table(spark, rows):
    return spark.createDataFrame([(i, v, 0, "k", "v", "w") for i, v in rows], SCHEMA)


def test_components_match_numpy_with_a_frequent_vector(spark):
    chance = np.random.default_rng(5)
    mixed = (chance.normal(size=(300, 6)) @ chance.normal(size=(6, 6)) * 30).round().astype(int) + 1_000_000
    mixed[100:220] = mixed[0]
    rows = [(i, [int(x) for x in v]) for i, v in enumerate(mixed)]
    odd = [(900, None), (901, [1, None, 3, 4, 5, 6]), (902, []), (903, [7, 8]), (None, rows[3][1]), (3, rows[3][1])]
    found = whiten(table(spark, rows + odd), components=4).toPandas()

    values = np.array([v for _, v in rows] + [rows[3][1]] * 2)
    ids = [i for i, _ in rows] + [-1, 3]
    n, sums = len(values), values.sum(axis=0)
    centred = values - sums / n
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-variances)[:4]
    wanted = centred @ directions[:, order] / np.sqrt(variances[order])
    deviations = ((n * values - sums) ** 2).sum(axis=1)

    assert len(found) == 4 * n and set(found.n) == {n}
    assert found.identity_error.max() < 1e-9
    found["vec_id"] = found.vec_id.fillna(-1)
    by_row = found.sort_values(["vec_id", "component"])
    place = np.argsort(ids, kind="stable")
    # Two rows share the id 3 and the vector, so each of its components comes twice.
    got = by_row.whitened.to_numpy()
    want = np.concatenate([wanted[[place[k]]].ravel() for k in range(n)])
    want = np.array(sorted(zip(np.array(ids)[place].repeat(4), np.tile(range(4), n), want), key=lambda r: r[:2]))
    signs = np.array([np.sign(got[by_row.component == k + 1] @ want[want[:, 1] == k][:, 2]) for k in range(4)])
    assert np.allclose(got, want[:, 2] * signs[want[:, 1].astype(int)], atol=1e-9)
    assert sorted(by_row.deviation) == sorted(deviations.repeat(4))
    assert np.allclose(by_row.explained[by_row.component == 1], variances[order[0]] / variances.sum())


def test_constant_directions_and_huge_entries(spark):
    far = 2**40
    found = whiten(table(spark, [(1, [5, far, 0]), (2, [5, -far, 0]), (3, [5, far, 0])])).toPandas()
    assert sorted(found.component) == [1, 1, 1] and found.identity_error.max() < 1e-9
    assert found.deviation.isna().all()  # (n * x - S) ** 2 is beyond a long


def test_nothing_to_whiten(spark):
    for rows in ([], [(1, None)], [(1, [4, 5]), (2, [4, 5])]):
        assert whiten(table(spark, rows)).collect() == []
