"""Hard negatives for training embeddings, found exactly with an inverted multi-index.

A hard negative of an anchor and a positive scores close to the positive but has another label.  Vectors are cut
in two halves with a codebook each, and a pair of codes is a cell.  A code's centre and radius bound what its half
can add to a score, so a heap over both halves' codes gives the cells by falling bound.  A search ends when no cell
left can change the best rows of any window of scores.

Codebooks come from a bounded sample; every row is indexed.  The sample is searched first, as the k-th score found
in it is a limit that holds everywhere.  Rows are stored by cell and stay where they are: anchors travel to them in
blocks of bounded size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.tables import stored

#: Rows that the codebooks are fitted on and that give the first limits.
SAMPLE = 16_384
#: Anchors that travel together, rows searched at once, and rows of a cell on average.
BLOCK_ANCHORS, CHUNK_ROWS, CELL_ROWS = 16_384, 65_536, 512
MOST_CODES = 512
#: Sums of products are exact in floating point below this.
EXACT = 2.0**53


@dataclass
class Half:
    """One codebook: centres of half vectors, and how far the rows of each code lie from its centre at most."""

    centres: np.ndarray
    radii: np.ndarray

    def codes(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centre of each point and the distance to it."""
        code = (points @ self.centres.T - (self.centres**2).sum(axis=1) / 2).argmax(axis=1)
        return code, np.linalg.norm(points - self.centres[code], axis=1)

    def bounds(self, anchor: np.ndarray, side: int) -> np.ndarray:
        """The most (side 1) or least (side -1) that each code's rows can add to the anchor's score."""
        middle, reach = self.centres @ anchor, np.linalg.norm(anchor) * self.radii
        return middle + side * (reach + 1e-9 * (np.abs(middle) + reach + 1))


def fitted(points: np.ndarray, count: int, turns: int = 10) -> Half:
    """A codebook by k-means."""
    half = Half(points[np.random.default_rng(7).permutation(len(points))[:count]].astype(float), np.zeros(count))
    for _ in range(turns):
        code, _ = half.codes(points)
        sums, sizes = np.zeros_like(half.centres), np.bincount(code, minlength=len(half.centres))
        np.add.at(sums, code, points)
        half.centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], half.centres)
    return half


@dataclass
class Rows:
    """Rows of the table with their cells, as (first code, second code): places."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    cells: dict[tuple[int, int], slice]


def by_cell(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, first: np.ndarray, second: np.ndarray) -> Rows:
    order = np.lexsort((second, first))
    first, second = first[order], second[order]
    edges = [0, *(np.flatnonzero((first[1:] != first[:-1]) | (second[1:] != second[:-1])) + 1), len(order)]
    cells = {(int(first[a]), int(second[a])): slice(int(a), int(b)) for a, b in zip(edges[:-1], edges[1:], strict=True) if b > a}
    return Rows(ids[order], labels[order], vectors[order], cells)


def falling_cells(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """All pairs of codes by falling sum of their bounds, each sum made only when its turn comes near."""
    rows, columns = np.argsort(-first, kind="stable").tolist(), np.argsort(-second, kind="stable").tolist()
    total = lambda i, j: -(first[rows[i]] + second[columns[j]])
    heap = [(total(0, 0), 0, 0)]
    while heap:
        bound, i, j = heapq.heappop(heap)
        yield -bound, rows[i], columns[j]
        if j + 1 < len(columns):
            heapq.heappush(heap, (total(i, j + 1), i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (total(i + 1, 0), i + 1, 0))


@dataclass
class Anchor:
    """A query: rows with the same label, or with others, whose scores lie in windows; ``least`` can't be beaten below."""

    vec_id: int
    label: int
    vector: np.ndarray
    low: np.ndarray
    high: np.ndarray
    least: np.ndarray


def best_in_windows(rows: Rows, halves: list[Half], anchor: Anchor, same: bool, k: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The limit of each window after the search, and (ids, scores) of its up to ``k`` best rows, ties by smaller id."""
    cut = halves[0].centres.shape[1]
    parts = anchor.vector[:cut].astype(float), anchor.vector[cut:].astype(float)
    present = [sorted({cell[side] for cell in rows.cells}) for side in (0, 1)]
    most, fewest = ([half.bounds(part, side)[codes] for half, part, codes in zip(halves, parts, present, strict=True)] for side in (1, -1))
    least, top = np.maximum(anchor.least, anchor.low), anchor.high.max()
    ids, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=rows.vectors.dtype)
    ranked = lambda high: np.flatnonzero(scores <= high)[:k]
    for bound, i, j in falling_cells(*most):
        if bound < least.min():
            break
        cell = rows.cells.get((present[0][i], present[1][j]))
        if cell is None or fewest[0][i] + fewest[1][j] > top:
            continue
        score = rows.vectors[cell] @ anchor.vector
        good = (score >= least.min()) & (score <= top) & ((rows.labels[cell] == anchor.label) == same) & (rows.ids[cell] != anchor.vec_id)
        if not good.any():
            continue
        ids, scores = np.concatenate([ids, rows.ids[cell][good]]), np.concatenate([scores, score[good]])
        order = np.lexsort((ids, -scores))
        ids, scores = ids[order], scores[order]
        places = [ranked(high) for high in anchor.high]
        least = np.array([max(old, float(scores[p[-1]])) if len(p) == k else old for old, p in zip(least, places, strict=True)])
        kept = np.unique(np.concatenate(places))
        ids, scores = ids[kept], scores[kept]
    found = [p[scores[p] >= limit] for p, limit in ((ranked(high), limit) for high, limit in zip(anchor.high, least, strict=True))]
    return least, [(ids[p], scores[p]) for p in found]


def exact(vectors: np.ndarray, largest: float) -> np.ndarray:
    """Whole numbers as floating point where their products stay exact, else as Python's integers."""
    return vectors if largest**2 * vectors.shape[1] < EXACT else np.array([[int(x) for x in row] for row in vectors], dtype=object).reshape(vectors.shape)


def as_matrix(batch: pa.RecordBatch | pa.Table, name: str = "vector") -> np.ndarray:
    return np.stack(batch[name].to_numpy(zero_copy_only=False)).astype(float) if batch.num_rows else np.zeros((0, 0))


def anchors_of(table: pa.RecordBatch | pa.Table, largest: float) -> list[Anchor]:
    """Anchors from rows with vec_id, label, vector and lists low, high and, if known, least."""
    vectors = exact(as_matrix(table), largest)
    lists = {name: table[name].to_pylist() if name in table.schema.names else None for name in ("low", "high", "least")}
    ids, labels = table["vec_id"].to_pylist(), table["label"].to_pylist()
    array = lambda name, i: np.array(lists[name][i], dtype=float)
    return [Anchor(ids[i], labels[i], vectors[i], array("low", i), array("high", i), array("least" if lists["least"] else "low", i)) for i in range(len(ids))]


class MultiIndex:
    """An index of all rows of ``points`` (vec_id, label, vector of whole numbers)."""

    def __init__(self, points: DataFrame):
        size = points.agg(F.count("*"), F.max(F.array_max(F.transform("vector", F.abs)))).first()
        self.largest = float(size[1] or 0)
        sample = points.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
        vectors = as_matrix(sample)
        count = max(1, min(MOST_CODES, len(vectors), round((size[0] / CELL_ROWS) ** 0.5)))
        cut = (vectors.shape[1] + 1) // 2
        self.halves = halves = [fitted(vectors[:, :cut], count), fitted(vectors[:, cut:], count)]

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    own = as_matrix(batch)
                    (first, near), (second, close) = halves[0].codes(own[:, :cut]), halves[1].codes(own[:, cut:])
                    yield pa.record_batch(dict(zip(batch.schema.names, batch.columns, strict=True)) | {"first": first, "second": second, "near": near, "close": close})

        placed = points.select("vec_id", "label", "vector").mapInArrow(place, "vec_id long, label long, vector array<double>, first long, second long, near double, close double")
        parts = max(1, -(-size[0] // (8 * CELL_ROWS)))
        self.cells = stored(placed.repartitionByRange(parts, "first", "second", "vec_id"), "cells")
        for half, code, apart in zip(halves, ("first", "second"), ("near", "close"), strict=True):
            half.radii = np.zeros(count)
            for row in self.cells.groupBy(code).agg(F.max(apart).alias("radius")).collect():
                half.radii[row[code]] = row["radius"]
        self.sample = by_cell(
            sample["vec_id"].to_numpy(), sample["label"].to_numpy(), exact(vectors, self.largest), halves[0].codes(vectors[:, :cut])[0], halves[1].codes(vectors[:, cut:])[0]
        )

    def search(self, anchors: DataFrame, same: bool, k: int) -> DataFrame:
        """(anchor_id, window, vec_id, score, rank): the ``k`` best rows in each window of each anchor.

        ``anchors`` has vec_id, label, vector and the lists low and high, a window for each place in them.
        """
        halves, sample, largest = self.halves, self.sample, self.largest

        def limit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                least = [best_in_windows(sample, halves, anchor, same, k)[0].tolist() for anchor in anchors_of(batch, largest)]
                yield pa.record_batch(dict(zip(batch.schema.names, batch.columns, strict=True)) | {"least": pa.array(least, type=pa.list_(pa.float64()))})

        columns = anchors.select("vec_id", "label", "vector", "low", "high")
        known = stored(columns.repartition("vec_id").mapInArrow(limit, "vec_id long, label long, vector array<double>, low array<double>, high array<double>, least array<double>"), "anchors")
        blocks = max(1, -(-known.count() // BLOCK_ANCHORS))
        found = [stored(self.found(known.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow(), same, k), "found") for block in range(blocks)]
        order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
        return reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    def found(self, block: pa.Table, same: bool, k: int) -> DataFrame:
        """What each task finds for a block of anchors among its own rows."""
        halves, largest = self.halves, self.largest

        def search(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(rows)
            number = lambda name: table[name].to_numpy()
            own = by_cell(number("vec_id"), number("label"), exact(as_matrix(table), largest), number("first"), number("second"))
            out: dict[str, list] = {"anchor_id": [], "window": [], "vec_id": [], "score": []}
            for anchor in anchors_of(block, largest):
                for window, (ids, scores) in enumerate(best_in_windows(own, halves, anchor, same, k)[1]):
                    out["anchor_id"] += [anchor.vec_id] * len(ids)
                    out["window"] += [window] * len(ids)
                    out["vec_id"] += ids.tolist()
                    out["score"] += [int(x) for x in scores]
            return pa.record_batch({name: pa.array(values, type=pa.int64()) for name, values in out.items()})

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, rows = [], 0
            for batch in batches:
                held, rows = [*held, batch], rows + batch.num_rows
                if rows >= CHUNK_ROWS:
                    yield search(held)
                    held, rows = [], 0
            if rows:
                yield search(held)

        return self.cells.select("vec_id", "label", "vector", "first", "second").mapInArrow(run, "anchor_id long, window long, vec_id long, score long")


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score ``low`` to ``high`` percent of it.

    ``vectors`` needs vec_id, label and embedding, all of one length; ``anchors`` chooses the anchor rows.  Components
    become floor(scale * x), a score is the inner product with the anchor, and equal scores go by smaller vec_id.
    Positives are the anchor's ``positives`` best other rows of its label.  Returns anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score.  Rows with a null label, a null vector or a null or non-finite
    component take no part; a positive without rows in its window gives none, as does one that scores below 0.
    Rows that share the anchor's vec_id are never its positives or negatives.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    points = vectors.where(F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    points = stored(points.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole.alias("vector")), "labelled-vectors")
    if points.isEmpty():
        return vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    index = MultiIndex(points)
    asked = points.where(anchors)
    anything = asked.withColumns({"low": F.array(F.lit(float("-inf"))), "high": F.array(F.lit(float("inf")))})
    near = index.search(anything, same=True, k=positives)
    bounded = near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).withColumns(
        {"low": F.ceil(F.col("positive_score") * low / F.lit(100).cast("decimal(3,0)")).cast("double"), "high": F.floor(F.col("positive_score") * high / F.lit(100).cast("decimal(3,0)")).cast("double")}
    )
    bounded = bounded.where("low <= high").withColumn("window", F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")).cast("long") - 1)
    bounded = stored(bounded, "positives")
    windows = bounded.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("window", "low", "high"))).alias("windows"))
    with_windows = asked.join(windows, asked["vec_id"] == windows["anchor_id"]).select("vec_id", "label", "vector", F.col("windows.low").alias("low"), F.col("windows.high").alias("high"))
    found = index.search(with_windows, same=False, k=negatives)
    return found.join(bounded, ["anchor_id", "window"]).select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
