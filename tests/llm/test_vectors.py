import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from payrecon.llm import centroids, whitening
from payrecon.llm.singular import right_vectors

VECTORS = "vec_id long, vec array<long>, cluster string, distance string, low int, ids int"


def table(spark, rows):
    """Vectors with further columns named like those that the operators add."""
    return spark.createDataFrame([(i, v, "x", "y", 1, 2) for i, v in rows], VECTORS).repartition(3)


def plain_clusters(rows, k, rounds):
    x = np.array([v for _, v in rows])
    order = sorted(range(len(rows)), key=lambda r: (rows[r][0] is None, hashlib.sha256(f"1:{rows[r][0]}".encode()).hexdigest(), rows[r][1]))
    c = x[order[:k]]
    for step in range(rounds + 1):
        distance = ((x[:, None] - c) ** 2).sum(2)
        near = distance.argmin(1)
        if step < rounds:
            c = np.array([x[near == i].sum(0) // (near == i).sum() if (near == i).any() else c[i] for i in range(len(c))])
    return sorted((i if i is not None else -1, int(a), int(d)) for (i, _), a, d in zip(rows, near, distance.min(1))), c


@pytest.mark.parametrize("spread", [3, 40, 1 << 22])
def test_clusters_are_those_of_a_plain_search(spark, spread):
    rng = np.random.default_rng(spread)
    rows = [(i, (rng.integers(0, 4) * 50 + rng.integers(-spread, spread, 5)).tolist()) for i in range(600)]
    # Repeated rows, a frequent vector and rows without an id.
    rows += rows[:20] + [(1000 + i, [7] * 5) for i in range(300)] + [(None, [1, 2, 3, 4, 5])] * 2
    odd = [(5000, None), (5001, [1, 2]), (5002, []), (5003, [1, 2, None, 4, 5]), (5004, [1 << 40] * 5)]
    found, final = centroids.cluster_vectors(table(spark, rows + odd), clusters=7, rounds=3, width=5)
    expected, c = plain_clusters(rows, 7, 3)
    assert sorted((r[0] if r[0] is not None else -1, r[1], r[2]) for r in found.collect()) == expected
    assert (final == c).all()


def test_boxes_leave_few_centroids_for_vectors_in_groups(spark):
    rng = np.random.default_rng(5)
    centers = rng.integers(-1000, 1000, (16, 8))
    x = centers[rng.integers(0, 16, 4000)] + rng.integers(-20, 20, (4000, 8))
    keys = centroids.hilbert_keys((x + 1100) // 140, 4)
    x = x[np.lexsort(keys.T[::-1])]
    left = [len(centroids.near_centroids(b.min(0), b.max(0), centers)) for b in np.split(x, 80)]
    assert np.mean(left) < 4


def test_the_curve_visits_neighbours_one_after_the_other():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = centroids.hilbert_keys(cells, 3)
    path = cells[np.lexsort(keys.T[::-1])]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_fewer_vectors_than_clusters_and_none(spark):
    few, final = centroids.cluster_vectors(table(spark, [(1, [1, 1]), (2, [5, 5])]), width=2)
    assert len(final) == 2 and {r["distance"] for r in few.collect()} == {0}
    none, final = centroids.cluster_vectors(table(spark, []), width=2)
    assert none.collect() == [] and len(final) == 0


def close_pair(coupling):
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=9), rng.normal(size=8)
    return np.diag([*a, *a]) + np.diag([*b, coupling, *b], 1)


@pytest.mark.parametrize("a", [
    np.random.default_rng(0).normal(size=(20, 20)), np.eye(6), np.zeros((3, 3)), np.ones((5, 5)), np.array([[2.0]]),
    np.diag([3.0, 3, 1, 0]), close_pair(1e-3), close_pair(1e-9), close_pair(1e-15),
    np.linalg.qr(np.random.default_rng(2).normal(size=(400, 30)) * np.logspace(0, -9, 30))[1]])
def test_singular_values_and_vectors(a):
    values, v = right_vectors(a)
    scale = np.abs(a).max() or 1
    assert np.allclose(values, np.linalg.svd(a, compute_uv=False), atol=1e-13 * scale, rtol=1e-12)
    assert np.allclose(v.T @ v, np.eye(len(a)), atol=1e-10)
    assert np.allclose(a.T @ (a @ v), v * values ** 2, atol=1e-12 * scale ** 2)


def test_whitened_vectors_match_the_covariance(spark):
    rng = np.random.default_rng(3)
    x = (rng.normal(size=(500, 6)) @ np.diag([90, 50, 20, 9, 5, 0]) + 1_000_000).astype(int)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    got = whitening.whiten(table(spark, rows + rows[:50] + [(900 + i, rows[7][1]) for i in range(90)]), 4).toPandas()
    distinct = np.unique(x, axis=0)
    n, centred = len(distinct), distinct - distinct.mean(0)
    variance, directions = np.linalg.eigh(centred.T @ centred / n)
    variance, directions = variance[::-1], directions[:, ::-1]
    expected = np.abs((x - distinct.mean(0)) @ directions[:, :4] / np.sqrt(variance[:4]))
    assert len(got) == 640 * 4 and (got["n"] == n).all() and got["identity_error"].max() < 1e-9
    for row in got.itertuples():
        source = x[7 if row.vec_id >= 900 else row.vec_id]
        assert row.deviation == sum(int(n * a - s) ** 2 for a, s in zip(source, distinct.sum(0)))
        at = 7 if row.vec_id >= 900 else row.vec_id
        assert abs(row.whitened) == pytest.approx(expected[at, row.component - 1], abs=1e-6)
        assert row.explained == pytest.approx(variance[row.component - 1] / variance.sum(), rel=1e-6)


def test_whitening_leaves_out_what_does_not_vary(spark):
    assert whitening.whiten(table(spark, [])).count() == 0
    assert whitening.whiten(table(spark, [(1, [5, 5]), (2, [5, 5])])).count() == 0
    line = whitening.whiten(table(spark, [(i, [i, 2 * i, 7]) for i in range(5)])).collect()
    assert {r["component"] for r in line} == {1} and line[0]["explained"] == pytest.approx(1)


def test_deviations_beyond_64_bits_are_null(spark):
    found = whitening.whiten(table(spark, [(i, [i * (1 << 40), i % 7]) for i in range(9)])).collect()
    assert any(r["deviation"] is None for r in found)
