"""Support vector classifiers with a Gaussian or a linear kernel, one model per pair of classes, combined by vote.

Each pair minimizes ``0.5 |w|^2 + C * sum(hinge)`` with an unpenalized intercept, by solving its dual problem.
Training rows first collapse to distinct vectors with weights: a vector held by n rows may take up to n * C.  The
pairs are solved beside each other, each in one task of a single Spark job, however many steps a solver takes.

A task needs a pair's distinct vectors at once.  Award counts are small whole numbers that films share, so their
vectors grow far slower than the rows, and the Gaussian models of them learn from all.  ``most_vectors`` bounds a class
for features that hardly repeat and for the linear kernel, which relates all vectors: a class that has more is sampled
by a hash of the vector, and the weights of those kept stand for all.
"""

from __future__ import annotations

import itertools
import warnings
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.features import FEATURES, LABEL, standardization

Kernel = Callable[[np.ndarray, np.ndarray], np.ndarray]
#: Largest violation of the optimality conditions that a solution may keep, and steps after which a solver gives up.
TOLERANCE, MOST_STEPS = 1e-3, 500_000
#: Kernel value up to which two vectors count as unrelated.
UNRELATED = 1e-13
#: Vectors up to which all kernel values of a pair are held in memory.
WHOLE_KERNEL = 3_000
#: Distinct vectors of a class where these aren't bounded by the features themselves.
SAMPLED = 4096


def gaussian(gamma: float) -> Kernel:
    """exp(-gamma |x - y|^2) of all rows of x with all rows of y."""
    return lambda x, y: np.exp(-gamma * np.maximum(0, (x**2).sum(axis=1)[:, None] - 2 * x @ y.T + (y**2).sum(axis=1)))


def linear(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Inner products of all rows of x with all rows of y."""
    return x @ y.T


@dataclass
class Solution:
    """Dual coefficients times labels, the intercept, and whether the optimality conditions hold."""

    coefficients: np.ndarray
    intercept: float
    converged: bool


class KernelRows:
    """Rows of a kernel matrix as places and values, without values next to 0 where these are most.

    A narrow Gaussian relates a vector to few others, and steps that touch only those cost little.
    """

    def __init__(self, x: np.ndarray, kernel: Kernel) -> None:
        self.x, self.kernel = x, kernel
        self.own = np.concatenate([np.diag(kernel(x[at : at + 100], x[at : at + 100])) for at in range(0, len(x), 100)])
        self.near = self._related()
        self.whole = kernel(x, x) if self.near is None and len(x) <= WHOLE_KERNEL else None

    def _related(self) -> list[tuple[np.ndarray, np.ndarray]] | None:
        found, total = [], 0
        for at in range(0, len(self.x), 100):
            values = self.kernel(self.x[at : at + 100], self.x)
            rows = [np.flatnonzero(related) for related in np.abs(values) > UNRELATED]
            total += sum(map(len, rows))
            if total > 0.2 * len(self.x) * (at + len(values)):
                return None
            found += [(places, own[places]) for places, own in zip(rows, values, strict=True)]
        return found

    def __getitem__(self, i: int) -> tuple[np.ndarray | slice, np.ndarray]:
        if self.near is not None:
            return self.near[i]
        return slice(None), self.whole[i] if self.whole is not None else self.kernel(self.x[i : i + 1], self.x)[0]


def solve_dual(x: np.ndarray, y: np.ndarray, upper: np.ndarray, kernel: Kernel) -> Solution:
    """The soft-margin classifier of vectors ``x`` with labels ``y`` (1 or -1) and bounds ``upper`` on their coefficients.

    Every step takes the coefficient that violates the optimality conditions most, with the partner that
    lowers the objective most, and moves both as far as their bounds allow.
    """
    rows = KernelRows(x, kernel)
    own, found = rows.own, np.zeros(len(x))  # found: coefficients times labels
    low, high = np.where(y > 0, 0.0, -upper), np.where(y > 0, upper, 0.0)
    pull = y.astype(float)  # fall of the objective as a coefficient rises
    full, empty = np.where(high > 0, 0.0, -np.inf), np.where(low < 0, 0.0, np.inf)  # infinite where a bound is reached
    rising, falling = pull + full, pull + empty
    for _ in range(MOST_STEPS):
        i, j = int(rising.argmax()), int(falling.argmin())
        best, worst = rising[i], falling[j]
        if best - worst <= TOLERANCE:
            break
        places, near = rows[i]
        curve = np.maximum(own[places] + own[i] - 2 * near, 1e-12)
        gain = np.maximum(best - falling[places], 0) ** 2 / curve
        k = int(gain.argmax())
        bend = curve[k]
        if isinstance(places, slice):
            j = k
        elif j in places or gain[k] >= (best - worst) ** 2 / (own[i] + own[j]):
            j = int(places[k])
        else:
            bend = own[i] + own[j]
        move = min((best - falling[j]) / bend, high[i] - found[i], found[j] - low[j])
        others, far = rows[j]
        for c, step in ((i, move), (j, -move)):
            found[c] += step
            least = 1e-12 * upper[c]
            found[c] = high[c] if high[c] - found[c] < least else low[c] if found[c] - low[c] < least else found[c]
            full[c], empty[c] = (-np.inf if found[c] == high[c] else 0.0), (np.inf if found[c] == low[c] else 0.0)
        pull[places] -= move * near
        pull[others] += move * far
        for touched in (places, others) if rows.near is not None else (places,):
            now = pull[touched]
            rising[touched], falling[touched] = now + full[touched], now + empty[touched]
    best, worst = rising.max(), falling.min()
    return Solution(found, float(best + worst) / 2, bool(best - worst <= TOLERANCE))


@dataclass
class PairModel:
    """A classifier of two labels: a positive sum of kernel values times coefficients, plus the intercept, votes for ``larger``."""

    smaller: int
    larger: int
    vectors: np.ndarray
    coefficients: np.ndarray
    intercept: float
    converged: bool


def weighted_vectors(train: DataFrame, features: Sequence[str], most_vectors: int | None, label: str = LABEL) -> DataFrame:
    """(label, x, weight): distinct vectors of each class with the rows they stand for; all of them without ``most_vectors``."""
    points = train.groupBy(*features, label).agg(F.count(F.lit(1)).cast("double").alias("rows"))
    points = points.select(F.col(label).cast("long").alias("label"), F.array(*[F.col(f).cast("double") for f in features]).alias("x"), "rows")
    if most_vectors is None:
        return points.withColumnRenamed("rows", "weight")
    own = Window.partitionBy("label")
    kept = points.withColumn("place", F.row_number().over(own.orderBy(F.xxhash64("x"), "x"))).where(F.col("place") <= most_vectors)
    totals = points.groupBy("label").agg(F.sum("rows").alias("all_rows"))
    scaled = F.col("rows") * F.col("all_rows") / F.sum("rows").over(own)
    return kept.join(totals, "label").select("label", "x", scaled.alias("weight"))


def fit_pairs(train: DataFrame, kernel: Kernel, c: float, features: Sequence[str] = FEATURES, most_vectors: int | None = None) -> list[PairModel]:
    """One model for each pair of training labels, solved in parallel; none with fewer than two labels."""
    points = weighted_vectors(train, features, most_vectors).cache()
    try:
        labels = sorted(r.label for r in points.select("label").distinct().collect())
        pairs = list(itertools.combinations(labels, 2))
        if not pairs:
            return []
        members = F.create_map(*[v for own in labels for v in (F.lit(own), F.array(*[F.lit(i) for i, p in enumerate(pairs) if own in p]))])

        def solve(key: tuple, table: pa.Table) -> pa.Table:
            smaller, larger = pairs[key[0].as_py()]
            x = np.array(table["x"].to_pylist())
            y = np.where(table["label"].to_numpy() == larger, 1.0, -1.0)
            found = solve_dual(x, y, c * table["weight"].to_numpy(), kernel)
            used = found.coefficients != 0
            return pa.table(
                {
                    "smaller": [smaller], "larger": [larger], "vectors": [x[used].ravel().tolist()], "coefficients": [found.coefficients[used].tolist()],
                    "intercept": [found.intercept], "converged": [found.converged],
                }
            )

        schema = "smaller long, larger long, vectors array<double>, coefficients array<double>, intercept double, converged boolean"
        # Dealt by range, as pairs are few and small enough for Spark to solve all of them in one task otherwise.
        dealt = points.withColumn("pair", F.explode(members[F.col("label")])).repartitionByRange(len(pairs), "pair")
        rows = dealt.groupBy("pair").applyInArrow(solve, schema).collect()
    finally:
        points.unpersist()
    unfinished = [(r.smaller, r.larger) for r in rows if not r.converged]
    if unfinished:
        warnings.warn(f"support vector models did not converge for labels {unfinished}", RuntimeWarning, stacklevel=2)
    shaped = lambda r: np.array(r.vectors).reshape(-1, len(features))
    return [PairModel(r.smaller, r.larger, shaped(r), np.array(r.coefficients), r.intercept, r.converged) for r in rows]


class Voters:
    """All pairs' classifiers over one list of distinct vectors, so that each kernel value is computed once for all pairs."""

    def __init__(self, models: Sequence[PairModel]) -> None:
        self.labels = np.array(sorted({m.smaller for m in models} | {m.larger for m in models}))
        self.sides = [np.searchsorted(self.labels, [m.smaller, m.larger]) for m in models]
        self.vectors, at = np.unique(np.vstack([m.vectors for m in models]), axis=0, return_inverse=True)
        self.coefficients, self.intercepts, first = np.zeros((len(self.vectors), len(models))), np.array([m.intercept for m in models]), 0
        for k, model in enumerate(models):
            # A vector that both labels share occurs twice.
            np.add.at(self.coefficients[:, k], at.ravel()[first : first + len(model.vectors)], model.coefficients)
            first += len(model.vectors)

    def voted(self, x: np.ndarray, kernel: Kernel) -> np.ndarray:
        """The label with most votes for each row of ``x``; ties go to the smallest label."""
        decisions = kernel(x, self.vectors) @ self.coefficients + self.intercepts
        votes = np.zeros((len(x), len(self.labels)), dtype=int)
        for (smaller, larger), decision in zip(self.sides, decisions.T, strict=True):
            votes[np.arange(len(x)), np.where(decision > 0, larger, smaller)] += 1
        return self.labels[votes.argmax(axis=1)]


def svm_positions(train: DataFrame, test: DataFrame, kernel: Kernel, c: float, features: Sequence[str] = FEATURES, most_vectors: int | None = None) -> DataFrame:
    """The prediction for each distinct test vector: the features and prediction, null without training rows."""
    positions = test.select(*features).distinct()
    models = fit_pairs(train, kernel, c, features, most_vectors)
    if not models:
        only = train.select(LABEL).first()
        return positions.withColumn("prediction", F.lit(only[0] if only else None).cast("bigint"))
    voters = Voters(models)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.column_stack([batch[f].to_numpy(zero_copy_only=False).astype(float) for f in features])
            for at in range(0, len(x), 100):
                part = batch.slice(at, 100)
                yield pa.record_batch(dict(zip(features, part.columns, strict=True)) | {"prediction": voters.voted(x[at : at + 100], kernel)})

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in positions.schema.fields)
    # Positions are few bytes but much work, so their number of tasks is given.
    dealt = positions.repartition(positions.sparkSession.sparkContext.defaultParallelism, *features)
    return dealt.mapInArrow(predict, f"{schema}, prediction bigint")


def kernel_svm_positions(
    train: DataFrame, test: DataFrame, c: float = 10.0, gamma: float = 0.5, features: Sequence[str] = FEATURES, most_vectors: int | None = None
) -> DataFrame:
    """Gaussian-kernel predictions per distinct test vector, on the features as they are."""
    return svm_positions(train, test, gaussian(gamma), c, features, most_vectors)


def linear_svm_positions(train: DataFrame, test: DataFrame, c: float = 0.001, features: Sequence[str] = FEATURES) -> DataFrame:
    """Linear predictions per distinct test vector, on features standardized by the training rows."""
    scale = np.array(list(standardization(train, features).values()))

    def scaled(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return linear((x - scale[:, 0]) / scale[:, 1], (y - scale[:, 0]) / scale[:, 1])

    return svm_positions(train, test, scaled, c, features, SAMPLED)
