"""Whitening of embeddings: principal components by Jacobi-Davidson, without ever forming the covariance matrix.

All that touches the rows is a product: the centred vectors times a few directions, times the centred vectors
again.  Tasks add up their own rows and Spark adds up the tasks, so the driver only sees matrices of a few
columns.  On it, a search space grows by corrections to the directions that aren't exact yet:

1. The best directions within the space come from a small eigenvalue problem (Rayleigh-Ritz).
2. A direction whose residual is down to rounding is locked, and the others are kept free of it.
3. For each of the others, MINRES solves the correction equation; all of them share each distributed product.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.tables import stored

Product = Callable[[np.ndarray], np.ndarray]
#: Steps of MINRES for each correction.
INNER_STEPS = 8
#: Most turns before the search is given up.
MOST_TURNS = 200


def matrices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch with its equally long lists as the rows of a matrix."""
    for batch in batches:
        if batch.num_rows:
            yield batch, batch[column].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def added_up(table: DataFrame, column: str, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``part`` over all rows, taken as matrices; one small array per task is shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = None
        for _, rows in matrices(batches, column):
            found = part(rows)
            own = found if own is None else own + found
        if own is not None:
            yield pa.record_batch({"place": np.arange(own.size, dtype=np.int32), "value": own.ravel()})

    sums = table.select(column).mapInArrow(run, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([row.value for row in sums.orderBy("place").collect()])


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions x of product(x) = right, column by column, for a symmetric product."""
    size = lambda v: np.linalg.norm(v, axis=0)
    safe = lambda v: np.where(v > 0, v, 1.0)
    beta = size(right)
    before, now = np.zeros_like(right), right / safe(beta)
    x, w_before, w_now = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    rest, cosine, sine, cosine_before, sine_before = beta.copy(), np.ones_like(beta), np.zeros_like(beta), np.ones_like(beta), np.zeros_like(beta)
    link = np.zeros_like(beta)
    for _ in range(steps):
        after = product(now) - link * before
        alpha = (now * after).sum(axis=0)
        after -= alpha * now
        following = size(after)
        far = sine_before * link
        near = cosine * cosine_before * link + sine * alpha
        own = cosine * alpha - sine * cosine_before * link
        length = safe(np.hypot(own, following))
        cosine_before, sine_before, cosine, sine = cosine, sine, own / length, following / length
        w = (now - near * w_now - far * w_before) / length
        x += cosine * rest * w
        rest = -sine * rest
        w_before, w_now = w_now, w
        before, now, link = now, after / safe(following), following
    return x


def leading_directions(product: Product, size: int, count: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and unit eigenvectors of a symmetric positive product of ``size`` rows."""
    count = min(count, size)
    limit = min(size, 4 * count)
    orthonormal = lambda m: np.linalg.qr(m)[0]
    space = orthonormal(np.random.default_rng(seed).normal(size=(size, count)))
    image = product(space)
    locked, values = np.zeros((size, 0)), np.zeros(0)
    for _ in range(MOST_TURNS):
        inner = space.T @ image
        ritz, turn = np.linalg.eigh((inner + inner.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        space, image = space @ turn, image @ turn
        wanted = min(count - len(values), len(ritz))
        residual = image[:, :wanted] - space[:, :wanted] * ritz[:wanted]
        exact = np.linalg.norm(residual, axis=0) <= max(size, 64) * np.finfo(float).eps * max([*values[:1], *ritz[:1], 0.0])
        done = wanted if exact.all() else int(np.argmin(exact))
        locked, values = np.hstack([locked, space[:, :done]]), np.append(values, ritz[:done])
        if len(values) == count:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        space, image, open_values, residual = space[:, done:], image[:, done:], ritz[done:wanted], residual[:, done:]
        if space.shape[1] + len(open_values) > limit - done:
            space, image = space[:, : 2 * len(open_values)], image[:, : 2 * len(open_values)]
        near = space[:, : len(open_values)]
        project = lambda m, near=near: m - locked @ (locked.T @ m) - near * (near * m).sum(axis=0)
        shifted = lambda m, values=open_values, project=project: project(product(project(m)) - values * project(m))
        news = minres(shifted, -project(residual), INNER_STEPS)
        known = np.hstack([locked, space])
        for _ in range(2):
            news = news / np.maximum(np.linalg.norm(news, axis=0), np.finfo(float).tiny)
            news = news - known @ (known.T @ news)
        left, lengths, _ = np.linalg.svd(news, full_matrices=False)
        news = left[:, (lengths > 1e-10)][:, : size - known.shape[1]]
        if not news.shape[1]:
            news = orthonormal(np.hstack([known, np.random.default_rng(len(values)).normal(size=(size, 1))]))[:, known.shape[1] :]
        space, image = np.hstack([space, news]), np.hstack([image, product(news)])
    raise ArithmeticError(f"{count - len(values)} components did not converge in {MOST_TURNS} turns")


def whitened_components(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Every vector in up to ``components`` uncorrelated coordinates of variance 1, largest original variance first.

    ``vectors`` needs vec_id and vector, an array of whole numbers, all of one length and without nulls; leave
    other rows out before.  Returns one row for each input row and component: vec_id, component (from 1), n (rows),
    deviation (the sum of the squares of n * x - total over the dimensions, exact; null beyond 64 bits), whitened,
    explained (the component's share of all variance) and identity_error (how far the covariance of the results
    is from the identity, at most).  Components without variance are left out, so equal vectors, a single one or
    none give no rows.  Rows that repeat a vec_id stay rows of their own.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector"))
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    n = rows.count()
    totals = added_up(rows, "vector", lambda m: m.sum(axis=0), "long").astype(np.int64)
    if not totals.size:
        return vectors.sparkSession.createDataFrame([], schema)
    middle = totals // n
    rest = totals - n * middle

    def centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, own in matrices(batches, "vector"):
            apart = n * (own - middle) - rest
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            squares = pa.array((apart**2).sum(axis=1), mask=~fits)
            ends = pa.array(np.arange(len(own) + 1, dtype=np.int32) * own.shape[1])
            yield pa.record_batch({"vec_id": batch["vec_id"], "deviation": squares, "centred": pa.ListArray.from_arrays(ends, pa.array((apart / n).ravel()))})

    centred = stored(rows.mapInArrow(centre, "vec_id long, deviation long, centred array<double>"), "centred-vectors")
    size = len(totals)
    spread = float(added_up(centred, "centred", lambda m: np.array([(m**2).sum()]))[0]) / n

    def product(directions: np.ndarray) -> np.ndarray:
        return added_up(centred, "centred", lambda m: m.T @ (m @ directions)).reshape(directions.shape) / n

    if not spread:
        return vectors.sparkSession.createDataFrame([], schema)
    values, found = leading_directions(product, size, components)
    real = values > size * np.finfo(float).eps * values[0]
    values, count = values[real], int(real.sum())
    scaled = found[:, real] / np.sqrt(values)

    def moments(m: np.ndarray) -> np.ndarray:
        white = np.hstack([m @ scaled, np.ones((len(m), 1))])
        return white.T @ white

    sums = added_up(centred, "centred", moments).reshape(count + 1, count + 1) / n
    error = float(np.abs(sums[:-1, :-1] - np.outer(sums[-1, :-1], sums[-1, :-1]) - np.eye(count)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, own in matrices(batches, "centred"):
            each = np.repeat(np.arange(len(own)), count)
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"].take(pa.array(each)),
                    "component": np.tile(np.arange(1, count + 1, dtype=np.int32), len(own)),
                    "n": np.full(len(each), n),
                    "deviation": batch["deviation"].take(pa.array(each)),
                    "whitened": (own @ scaled).ravel(),
                    "explained": np.tile(values / spread, len(own)),
                    "identity_error": np.full(len(each), error),
                }
            )

    return centred.mapInArrow(project, schema)
