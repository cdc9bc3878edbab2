"""Classifiers against brute-force NumPy versions on small rows built here."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstats.operators import bayes, evaluate, features, neighbours, svm

SCHEMA = "wikidata_id string, release_year int, nominations bigint, wins bigint, label bigint"


def brute_knn(train, query, k):
    """Majority label of the k nearest rows, ordered by distance then label; ties to the smallest label."""
    order = sorted(train, key=lambda r: ((r[0] - query[0]) ** 2 + (r[1] - query[1]) ** 2, r[2]))
    votes = Counter(r[2] for r in order[:k])
    best = max(votes.values())
    return min(lbl for lbl, v in votes.items() if v == best)


def _rows(rng, n, year):
    out = []
    for i in range(n):
        label = int(rng.choice([0, 0, 0, 0, 2, 5]))
        nom = int(rng.poisson(3 + 4 * label))
        win = int(rng.poisson(1 + 2 * label))
        out.append((f"{year}-{i}", year, nom, win, label))
    return out


@pytest.mark.parametrize("k", [1, 5, 40])
def test_knn_matches_brute_force(spark, k):
    rng = np.random.default_rng(11)
    train_rows = _rows(rng, 400, 2000) + [("far", 2000, 300, 200, 5)]
    test_rows = _rows(rng, 120, 2017) + [("outlier", 2017, 1000, 0, 0), ("dup", 2017, 3, 1, 0), ("dup", 2017, 3, 1, 0)]
    train = spark.createDataFrame(train_rows, SCHEMA)
    test = spark.createDataFrame(test_rows, SCHEMA)
    got = neighbours.knn_classify(train, test, k=k).collect()
    assert len(got) == len(test_rows)
    tr = [(r[2], r[3], r[4]) for r in train_rows]
    for r in got:
        assert r.prediction == brute_knn(tr, (r.nominations, r.wins), k), r


def test_knn_with_fewer_rows_than_k(spark):
    train = spark.createDataFrame([("a", 2000, 0, 0, 2), ("b", 2000, 5, 5, 5), ("c", 2000, 9, 9, 5)], SCHEMA)
    test = spark.createDataFrame([("t", 2017, 0, 0, 0)], SCHEMA)
    assert neighbours.knn_classify(train, test, k=40).first().prediction == 5


def test_approx_knn_agrees_with_exact(spark):
    rng = np.random.default_rng(5)
    train = spark.createDataFrame(_rows(rng, 600, 2000), SCHEMA)
    test = spark.createDataFrame(_rows(rng, 200, 2017), SCHEMA)
    exact = {(r.wikidata_id): r.prediction for r in neighbours.knn_classify(train, test, k=40).collect()}
    approx = {(r.wikidata_id): r.prediction for r in neighbours.knn_classify(train, test, k=40, approximate=True).collect()}
    same = sum(exact[i] == approx[i] for i in exact)
    assert same >= 0.9 * len(exact)


def test_gaussian_nb_matches_numpy_and_keeps_labels(spark):
    rng = np.random.default_rng(2)
    train_rows = _rows(rng, 500, 2000)
    test_rows = _rows(rng, 100, 2017)
    train = spark.createDataFrame(train_rows, SCHEMA)
    test = spark.createDataFrame(test_rows, SCHEMA)
    got = {r.wikidata_id: r.prediction for r in bayes.gaussian_nb_classify(train, test).collect()}
    x = np.array([[r[2], r[3]] for r in train_rows], dtype=float)
    y = np.array([r[4] for r in train_rows])
    eps = 1e-9 * x.var(axis=0).max()
    classes = sorted(set(y))
    for r in test_rows:
        q = np.array([r[2], r[3]], dtype=float)
        scores = []
        for c in classes:
            xc = x[y == c]
            var = xc.var(axis=0) + eps
            ll = math.log(len(xc) / len(x)) - 0.5 * np.sum(np.log(2 * math.pi * var)) - 0.5 * np.sum((q - xc.mean(axis=0)) ** 2 / var)
            scores.append(ll)
        assert got[r[0]] == classes[int(np.argmax(scores))]
    assert set(got.values()) <= {0, 2, 5}


def test_kernel_svm_separates_a_disc_from_its_surround(spark):
    # Class 2 inside radius 4 of (10, 10), class 0 in the ring around it: no line separates them.
    rng = np.random.default_rng(9)
    rows = []
    for i in range(2000):
        x, y = rng.integers(0, 21, 2)
        d = math.hypot(x - 10, y - 10)
        if 4.5 < d < 5.5:
            continue
        rows.append((f"r{i}", 2000 if i % 4 else 2017, int(x), int(y), 2 if d < 5 else 0))
    df = spark.createDataFrame(rows, SCHEMA)
    train, test = features.split_by_year(df)
    pos = svm.kernel_svm_positions(train, test, c=10.0, gamma=0.5)
    scored = neighbours.predict_rows(test, pos)
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    majority = test.agg(F.avg((F.col("label") == 0).cast("double"))).first()[0]
    assert acc > max(majority, 0.9)


def test_random_split_is_reproducible_and_partition_free(spark):
    rng = np.random.default_rng(4)
    df = spark.createDataFrame(_rows(rng, 2000, 2000), SCHEMA)
    a = {r.wikidata_id: r.split for r in features.random_split(df, seed=7).collect()}
    b = {r.wikidata_id: r.split for r in features.random_split(df.repartition(5), seed=7).collect()}
    assert a == b
    n_test = sum(v == "test" for v in a.values())
    assert abs(n_test - 0.25 * len(a)) <= 4 * math.sqrt(0.1875 * len(a))


def test_majority_and_accuracy(spark):
    train = spark.createDataFrame([("a", 2000, 0, 0, 2), ("b", 2000, 0, 0, 2), ("c", 2000, 1, 0, 0), ("d", 2000, 1, 1, 0)], SCHEMA)
    assert evaluate.majority_label(train) == 0
    empty = spark.createDataFrame([], SCHEMA)
    acc = {r.model: r for r in evaluate.model_accuracy(train, empty).collect()}
    assert acc["knn"].n_test == 0 and acc["knn"].accuracy is None


def test_linear_svm_separates_three_classes(spark):
    # Three well-separated clusters labelled 0, 2 and 5; every pair is linearly separable.
    rng = np.random.default_rng(8)
    rows = []
    centres = {0: (2, 2), 2: (20, 4), 5: (8, 25)}
    for i in range(600):
        lbl = [0, 2, 5][i % 3]
        cx, cy = centres[lbl]
        rows.append((f"r{i}", 2000 if i % 5 else 2017, int(cx + rng.integers(-2, 3)), int(cy + rng.integers(-2, 3)), lbl))
    df = spark.createDataFrame(rows, SCHEMA)
    train, test = features.split_by_year(df)
    pos = svm.linear_svm_positions(train, test, c=1.0)
    scored = neighbours.predict_rows(test, pos)
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert acc > 0.95
    assert {r.prediction for r in scored.select("prediction").distinct().collect()} <= {0, 2, 5}


def optimum_gap(x, y, upper, kernel):
    """How far the solution's penalised loss is from the dual objective, which no solution can undercut."""
    found = svm.solve_dual(x, y, upper, kernel)
    assert found.converged and (np.abs(found.coefficients) <= upper * (1 + 1e-12)).all() and abs(found.coefficients.sum()) < 1e-6 * upper.sum()
    length = found.coefficients @ kernel(x, x) @ found.coefficients
    loss = upper @ np.maximum(0, 1 - y * (kernel(x, x) @ found.coefficients + found.intercept))
    dual = np.abs(found.coefficients).sum() - length / 2
    return (length / 2 + loss - dual) / max(1.0, dual)


@pytest.mark.parametrize("kernel", [svm.linear, svm.gaussian(0.5)], ids=["linear", "gaussian"])
def test_dual_solution_is_the_optimum(kernel, monkeypatch):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(150, 2))
    y = np.where(x[:, 0] + 0.7 * rng.normal(size=150) > 0.3, 1.0, -1.0)
    upper = 10 * rng.integers(1, 50, size=150).astype(float)
    assert 0 <= optimum_gap(x, y, upper, kernel) < 2e-2
    whole = svm.solve_dual(x, y, upper, kernel)
    monkeypatch.setattr(svm, "WHOLE_KERNEL", 10)
    by_row = svm.solve_dual(x, y, upper, kernel)
    decide = lambda s: kernel(x, x) @ s.coefficients + s.intercept
    assert np.allclose(decide(whole), decide(by_row), atol=0.05)


def test_far_vectors_cost_a_narrow_kernel_nothing(monkeypatch):
    rng = np.random.default_rng(3)
    x = np.unique(rng.integers(0, 60, (700, 2)), axis=0).astype(float)
    x = np.vstack([x, x[:50]])  # vectors that both labels share
    y = np.concatenate([np.where(x[:-50].sum(axis=1) + rng.normal(0, 9, len(x) - 50) > 60, 1.0, -1.0), np.ones(50)])
    upper, kernel = 10.0 * rng.integers(1, 20, len(x)), svm.gaussian(0.5)
    stored = svm.KernelRows(x, kernel).near
    assert stored is not None and sum(len(places) for places, _ in stored) < 0.1 * len(x) ** 2
    assert 0 <= optimum_gap(x, y, upper, kernel) < 2e-2
    near = svm.solve_dual(x, y, upper, kernel)
    monkeypatch.setattr(svm, "UNRELATED", -1.0)
    assert svm.KernelRows(x, kernel).near is None
    every = svm.solve_dual(x, y, upper, kernel)
    decide = lambda s: kernel(x, x) @ s.coefficients + s.intercept
    assert np.allclose(decide(near), decide(every), atol=0.05)


def test_votes_equal_those_of_each_pair_alone():
    rng = np.random.default_rng(4)
    kernel, shared = svm.gaussian(0.5), rng.integers(0, 9, (12, 2)).astype(float)
    models = [svm.PairModel(a, b, shared[rng.integers(0, 12, 8)], rng.normal(size=8), rng.normal() / 9, True) for a, b in ((0, 2), (0, 5), (2, 5))]
    x = rng.uniform(0, 9, (200, 2))
    votes = [Counter(m.larger if (kernel(p[None], m.vectors) @ m.coefficients)[0] + m.intercept > 0 else m.smaller for m in models) for p in x]
    assert svm.Voters(models).voted(x, kernel).tolist() == [min(v, key=lambda label: (-v[label], label)) for v in votes]

def test_svm_samples_large_classes_and_keeps_their_weight(spark):
    rows = [(f"r{i}", 2000, i % 50, i % 7, 0) for i in range(1000)] + [("w", 2000, 60, 60, 3)]
    points = svm.weighted_vectors(spark.createDataFrame(rows, SCHEMA), features.FEATURES, most_vectors=40).toPandas()
    assert dict(points.groupby("label").x.count()) == {0: 40, 3: 1}
    assert np.allclose(points.groupby("label").weight.sum(), [1000, 1])


def test_kernel_svm_learns_from_every_vector_of_large_classes(spark):
    place = F.col("id") % 2
    spread = [(10 * F.floor(F.col("id") / 100)).alias("nominations"), (10 * (F.col("id") % 100)).alias("wins")]
    train = spark.range(8600).select(F.col("id").cast("string").alias("wikidata_id"), *spread, place.alias("label"))
    found = svm.kernel_svm_positions(train, train)
    assert train.join(found, list(features.FEATURES)).where("prediction = label").count() == 8600


def test_svm_with_one_label_or_none(spark):
    test = spark.createDataFrame([("t", 2017, 1, 1, 0)], SCHEMA)
    for rows, want in (([], None), ([("a", 2000, 1, 1, 4)], 4)):
        assert svm.kernel_svm_positions(spark.createDataFrame(rows, SCHEMA), test).first().prediction == want


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_models_with_their_own_settings_keep_up_with_the_majority(spark, data_root, folder_name):
    import os

    from reelstats.plans import jobs

    folder = os.path.join(data_root, folder_name)
    majority = {r.model: r for r in jobs.model_accuracy(spark, folder).collect()}["majority"]
    allowed = max(1, majority.n_test * 0.01)
    for job in (jobs.kernel_svm_classify, jobs.linear_svm_classify):
        right = job(spark, folder).filter("prediction = truth").count()
        assert right >= majority.n_correct - allowed, job.__name__
    by_year = {r.model: r.n_correct for r in jobs.compare_models_by_year(spark, folder).collect()}
    assert by_year["svm"] >= majority.n_correct - allowed
    split = jobs.random_split(spark, folder)
    best = evaluate.majority_label(split.filter("split = 'train'"))
    rest = split.filter("split = 'test'")
    svm_row = {r.model: r for r in jobs.compare_models_random(spark, folder).collect()}["svm"]
    assert svm_row.n_correct >= rest.filter(F.col("label") == best).count() - max(1, 0.01 * rest.count())
