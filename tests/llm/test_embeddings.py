"""Hard negatives, whitening and neighbour search against brute force, on vectors drawn for these tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstats.llm import hard_negatives as mining
from reelstats.llm import whitening
from reelstats.llm.neighbour_graph import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, score string"
NAN, INF = float("nan"), float("inf")
#: Rows without a usable vector.
UNUSABLE = [(900, None, 1, "x"), (920, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1, "x"), (940, [NAN] * 6, 1, None), (960, [INF, 0.0, 0.0, 0.0, 0.0, 0.0], 1, None)]


def drawn(count: int, size: int = 6, seed: int = 3) -> np.ndarray:
    """Vectors of unequal length; a third are copies of one, and some are zero in all but one place."""
    rng = np.random.default_rng(seed)
    points = (rng.normal(size=(count, size)) * rng.uniform(0.2, 2, size=(count, 1))).astype(np.float32)
    points[count // 2 : count // 2 + count // 3] = points[0]
    points[-5:] = np.eye(size, dtype=np.float32)[:1]
    return points


def table(spark, points, labels=None):
    labels = [i % 3 for i in range(len(points))] if labels is None else labels
    rows = [(i, [float(x) for x in p], labels[i], "s") for i, p in enumerate(points)]
    return spark.createDataFrame(rows + UNUSABLE, SCHEMA)


def brute_negatives(points, labels, step, positives, negatives):
    whole = np.floor(points.astype(float) * 256).astype(np.int64)
    ids, out = np.arange(len(points)), []
    for q in ids[::step]:
        if labels[q] is None:
            continue
        score = whole @ whole[q]
        order = [i for i in np.lexsort((ids, -score)) if i != q and labels[i] is not None]
        for p in [i for i in order if labels[i] == labels[q]][:positives]:
            fit = [i for i in order if labels[i] != labels[q] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out += [(q, p, rank + 1, i, score[p], score[i]) for rank, i in enumerate(fit[:negatives])]
    return sorted(tuple(int(x) for x in row) for row in out)


@pytest.mark.parametrize("block", [16_384, 7])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(mining, "BLOCK_ANCHORS", block)
    monkeypatch.setattr(mining, "SAMPLE", 100)
    monkeypatch.setattr(mining, "CELL_ROWS", 20)
    points = drawn(300)
    labels = [None if i == 20 else i % 3 for i in range(300)]
    got = mining.hard_negatives(table(spark, points, labels), F.col("vec_id") % 20 == 0, positives=3, negatives=4)
    assert sorted(tuple(r) for r in got.collect()) == brute_negatives(points, labels, 20, 3, 4)


def test_hard_negatives_without_other_rows(spark):
    assert mining.hard_negatives(table(spark, []), F.lit(True)).count() == 0
    assert mining.hard_negatives(table(spark, np.ones((4, 6)), [1, 1, 1, 1]), F.lit(True)).count() == 0


def test_cells_come_by_falling_bound():
    rng = np.random.default_rng(1)
    first, second = rng.normal(size=5), rng.normal(size=7)
    cells = list(mining.falling_cells(first, second))
    assert len({(i, j) for _, i, j in cells}) == 35
    assert np.allclose([bound for bound, _, _ in cells], sorted((first[:, None] + second).ravel(), reverse=True))


@pytest.mark.parametrize("size,count", [(64, 32), (120, 6), (5, 8)])
def test_directions_equal_a_dense_solver(size, count):
    rows = np.random.default_rng(size).normal(size=(400, size)) * np.linspace(1, 2, size)
    dense = np.cov(rows.T, bias=True)
    values, found = whitening.leading_directions(lambda m: dense @ m, size, count)
    want, vectors = np.linalg.eigh(dense)
    count = min(count, size)
    assert np.allclose(values, want[::-1][:count], rtol=1e-12)
    assert np.allclose(np.abs((found * vectors[:, ::-1][:, :count]).sum(axis=0)), 1, rtol=1e-12)


def test_minres_solves_indefinite_systems():
    rng = np.random.default_rng(2)
    a = rng.normal(size=(12, 12))
    a, right = a + a.T, rng.normal(size=(12, 3))
    assert np.allclose(a @ whitening.minres(lambda m: a @ m, right, 16), right, atol=1e-6)


def test_whitened_rows_are_uncorrelated_and_deviations_exact(spark):
    whole = np.floor(drawn(300, 5) * 64).astype(np.int64) + 1_000_000
    whole[:, 4] = 7  # no variance
    rows = spark.createDataFrame([(i % 290, [int(x) for x in p]) for i, p in enumerate(whole)], "vec_id long, vector array<long>")
    got = whitening.whitened_components(rows).toPandas()
    assert sorted(got.component.unique()) == [1, 2, 3, 4] and len(got) == 4 * 300
    apart = 300 * whole - whole.sum(axis=0)
    assert sorted(got[got.component == 1].deviation) == sorted((apart**2).sum(axis=1))
    values, vectors = np.linalg.eigh(np.cov(whole.T, bias=True))
    for c in range(1, 5):
        want = apart / 300 @ vectors[:, -c] / np.sqrt(values[-c])
        mine = got[got.component == c].whitened.to_numpy()
        assert np.allclose(np.sort(mine), np.sort(want), atol=1e-8) or np.allclose(np.sort(mine), np.sort(-want), atol=1e-8)
        assert np.allclose(got[got.component == c].explained, values[-c] / values.sum())
    assert got.identity_error.max() < 1e-9


def test_whitening_without_variance_gives_no_rows(spark):
    for rows in ([], [(1, [5, 6])], [(1, [5, 6]), (2, [5, 6])]):
        assert whitening.whitened_components(spark.createDataFrame(rows, "vec_id long, vector array<long>")).count() == 0


def brute_neighbours(points, q, k):
    ids = np.flatnonzero((points != 0).any(axis=1))
    score = points[ids].astype(float) @ points[q].astype(float)
    order = [i for i in np.lexsort((ids, -np.round(score, 9))) if ids[i] != q][:k]
    return ids[order], score[order]


def test_neighbours_are_found_with_copies_and_unequal_lengths(spark):
    points = drawn(700, 12)
    points[3] = 0
    got = nearest_neighbours(table(spark, points), F.col("vec_id") % 20 == 0).toPandas()
    assert sorted(got.query_id.unique()) == list(range(0, 700, 20))
    hits = 0
    for q, rows in got.sort_values("rank").groupby("query_id"):
        ids, scores = brute_neighbours(points, q, 20)
        assert list(rows["rank"]) == list(range(1, 21)) and q not in set(rows.vec_id)
        assert np.allclose(rows.score, points[rows.vec_id].astype(float) @ points[q].astype(float), rtol=1e-12)
        hits += len(set(ids) & set(rows.vec_id))
    assert hits >= 0.95 * 20 * got.query_id.nunique()


@pytest.mark.parametrize("count", [0, 1, 2, 9])
def test_few_vectors_are_all_found(spark, count):
    points = np.random.default_rng(count).normal(size=(count, 6)).astype(np.float32)
    got = nearest_neighbours(table(spark, points), F.lit(True)).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in got) == [(q, i + 1, v) for q in range(count) for i, v in enumerate(brute_neighbours(points, q, 20)[0])]
