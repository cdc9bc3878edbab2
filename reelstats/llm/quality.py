"""Document quality by a regularised quadratic discriminant over statistics of the whole text.

Each text is summed up in a few numbers (lengths, repetition, shares of kinds of characters), each
transformed so that good text is roughly normal in it.  The two classes get a mean and a covariance
each, shrunk towards the diagonal, and a text's score comes from the difference of both log densities:
Mahalanobis distances under the cached Cholesky factors.  Fitting needs only sums of products, which
Spark gathers over all training rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.labelled import held_out, training_labels
from reelstats.llm.tables import stored
from reelstats.llm.words import Texts, slices

#: Weight of the diagonal in a class covariance, and the least variance of a statistic.
SHRINKAGE, FLOOR = 0.1, 1e-3
#: Log densities are divided by this before the logistic function, so that scores stay graded.
TEMPERATURE = 4.0

_KINDS = {"upper": range(65, 91), "digit": range(48, 58), "stop": b".", "comma": b",;:", "shout": b"!?", "symbol": b"#$%&*+/<=>@\\^_`{|}~", "accented": range(128, 256)}
_COUNTED = np.zeros((len(_KINDS), 256), dtype=bool)
for _row, _bytes in enumerate(_KINDS.values()):
    _COUNTED[_row, list(_bytes)] = True

STATISTICS = ("words", "word_length", "distinct", "echo", "commonest", "short", *_KINDS)


def statistics(texts: Texts) -> np.ndarray:
    """One row of transformed statistics per text; a text without words has zeros."""
    n = np.diff(texts.first).astype(float)
    size = np.maximum(np.diff(texts.offsets), 1).astype(float)
    owner, words = texts.owner, np.maximum(n, 1)
    hashes = texts.hashes(texts.prefix_sums(), texts.starts, texts.ends)
    lengths = texts.ends - texts.starts
    per_text = lambda weights=None: np.bincount(owner, weights, minlength=len(texts)).astype(float)
    echo = np.zeros(len(hashes))
    echo[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    keys = np.sort((hashes >> np.uint64(24)) | (owner.astype(np.uint64) << np.uint64(40)))
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, dtype=np.int64)
    runs, run_owner = np.diff(new, append=len(keys)), (keys[new] >> np.uint64(40)).astype(np.int64)
    commonest = np.zeros(len(texts))
    np.maximum.at(commonest, run_owner, runs)
    columns = [
        np.log1p(n),
        np.log1p(per_text(lengths) / words),
        (np.bincount(run_owner, minlength=len(texts)) + 1) / np.sqrt(words + 1) / np.sqrt(np.sqrt(words + 1)),
        np.log(per_text(echo) / words + 0.01),
        np.log((commonest + 1) / (words + 8)),
        np.sqrt(per_text(lengths <= 2) / words),
    ]
    edges = texts.offsets
    for counted in _COUNTED:
        sums = np.concatenate([[0], np.cumsum(counted[texts.data])])
        columns.append(np.log((sums[edges[1:]] - sums[edges[:-1]]) / size + 0.003))
    out = np.stack(columns, axis=1)
    out[n == 0] = 0
    return out


@dataclass
class Discriminant:
    """Means, inverse Cholesky factors and log determinants of the classes 0 and 1, and the log odds."""

    means: list[np.ndarray]
    whitening: list[np.ndarray]
    log_volume: list[float]
    log_odds: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """For each row of statistics, how likely label 1 is, from 0 to 1."""
        density = []
        for mean, white, volume in zip(self.means, self.whitening, self.log_volume, strict=True):
            density.append(-0.5 * (((rows - mean) @ white.T) ** 2).sum(axis=1) - volume)
        return 1 / (1 + np.exp(-np.clip((density[1] - density[0] + self.log_odds) / TEMPERATURE, -30, 30)))


def fit(sums: dict[int, tuple[int, np.ndarray, np.ndarray]], size: int) -> Discriminant | None:
    """A discriminant from each class's count, sum and summed outer products; None without both classes."""
    if len(sums) < 2:
        return None
    means, whitening, volume = [], [], []
    pooled = sum(s[2] - np.outer(s[1], s[1]) / s[0] for s in sums.values()) / sum(s[0] for s in sums.values())
    for label in (0, 1):
        count, total, products = sums[label]
        mean = total / count
        weight = count / (count + size)  # a class with few rows leans on the pooled covariance
        own = weight * (products / count - np.outer(mean, mean)) + (1 - weight) * pooled
        shrunk = (1 - SHRINKAGE) * own + np.diag(SHRINKAGE * np.diag(own) + FLOOR)
        factor = np.linalg.cholesky(shrunk)
        means.append(mean)
        whitening.append(np.linalg.inv(factor))
        volume.append(float(np.log(np.diag(factor)).sum()))
    return Discriminant(means, whitening, volume, float(np.log(sums[1][0] / sums[0][0])))


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score every document; learn from the ``quality`` labels outside the held-out fifth.

    ``docs`` needs doc_id and text, ``labels`` doc_id and quality; other columns are ignored.
    Returns doc_id, held_out, score (0 to 1, higher: better) and predicted (1 from ``threshold``
    on).  A null or empty text is scored as a text without words.  If no label, or only one kind, is
    there to learn from, every score is 0.5.
    """
    size = len(STATISTICS)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch["text"], 500_000):
                rows = pa.FixedSizeListArray.from_arrays(pa.array(statistics(texts).reshape(-1)), size).cast(pa.list_(pa.float64()))
                yield pa.record_batch({"doc_id": batch["doc_id"].slice(at, len(texts)), "statistics": rows})

    measured = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(measure, "doc_id long, statistics array<double>"), "statistics")
    learned = measured.join(training_labels(labels, "quality"), "doc_id").select("label", "statistics")
    model = fit(class_sums(learned, size), size)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["statistics"].flatten().to_numpy().reshape(-1, size)
            scores = model.scores(rows) if model else np.full(len(rows), 0.5)
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    scored = measured.mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def class_sums(rows: DataFrame, size: int) -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """Per label the count, the sum and the summed outer products of the statistics, over all rows."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 + size + size * size))
        for batch in batches:
            x, label = batch["statistics"].flatten().to_numpy().reshape(-1, size), batch["label"].to_numpy()
            for k in (0, 1):
                own = x[label == k]
                totals[k] += np.concatenate([[len(own)], own.sum(axis=0), (own.T @ own).reshape(-1)])
        yield pa.record_batch({"label": np.repeat([0, 1], totals.shape[1]), "place": np.tile(np.arange(totals.shape[1]), 2), "value": totals.reshape(-1)})

    found = rows.mapInArrow(partial, "label long, place long, value double").groupBy("label", "place").agg(F.sum("value").alias("value"))
    totals = np.zeros((2, 1 + size + size * size))
    for row in found.collect():  # two classes of fixed size
        totals[row.label, row.place] = row.value
    return {k: (int(t[0]), t[1 : 1 + size], t[1 + size :].reshape(size, size)) for k, t in enumerate(totals) if t[0]}
