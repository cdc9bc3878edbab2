"""k-nearest-neighbour classification without comparing all pairs.

Training rows are first reduced to labelled points with counts, and test
rows to their distinct positions, so repeated feature vectors (most films
share a few small award counts) are handled once.

Exact search uses a grid pyramid.  At level L the feature space is cut
into cells of side ``base * 2**L``.  For each query, the smallest level
whose cell around the query already holds at least k training rows fixes
a radius: every row in that cell lies within ``side * sqrt(d)``, so the k
nearest neighbours lie within that radius too.  All points within the
radius sit in the 3**d cells around the query one level up, so an
equi-join on cell ids finds every candidate, and nothing beyond a small
neighbourhood is ever paired.  The whole search is one plan of joins and
aggregates; only the data extent (a few numbers) reaches the driver.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.features import FEATURES, LABEL


def labelled_points(train: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Distinct (features, label) with the number of training rows holding them."""
    return train.groupBy(*features, label).agg(F.count(F.lit(1)).alias("cnt"))


def _extent(points: DataFrame, queries: DataFrame, features: Sequence[str]) -> tuple[list[float], float, int]:
    """Lower corner and largest side of the box holding all points and queries, and the row total.

    One aggregation over the union of both small tables.
    """
    both = points.select(*features, F.col("cnt").cast("bigint").alias("cnt")).unionByName(
        queries.select(*features, F.lit(0).cast("bigint").alias("cnt"))
    )
    row = both.agg(
        F.sum("cnt").alias("total"),
        *[F.min(f).alias(f"lo_{f}") for f in features],
        *[F.max(f).alias(f"hi_{f}") for f in features],
    ).first()
    lows, span = [], 0.0
    for f in features:
        lo = float(row[f"lo_{f}"]) if row[f"lo_{f}"] is not None else 0.0
        hi = float(row[f"hi_{f}"]) if row[f"hi_{f}"] is not None else 0.0
        lows.append(lo)
        span = max(span, hi - lo)
    return lows, span, int(row["total"] or 0)


def _cells(features: Sequence[str], lows: Sequence[float], size: Column) -> list[Column]:
    return [F.floor((F.col(f).cast("double") - lo) / size).alias(f"c{i}") for i, (f, lo) in enumerate(zip(features, lows))]


def _levels_column(n_levels: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_levels - 1))).alias("level")


def vote(candidates: DataFrame, qcols: Sequence[str], label: str, target: int) -> DataFrame:
    """Majority label among the ``target`` nearest candidates of each query.

    Candidates are ordered by squared distance and then by smaller label;
    a running count over that order admits rows until ``target`` is
    reached, clipping the last group's weight.  Ties in the vote go to the
    smallest label.
    """
    order = Window.partitionBy(*qcols).orderBy("d2", label).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = candidates.withColumn("_run", F.sum("cnt").over(order))
    weighted = ranked.withColumn(
        "w", F.greatest(F.lit(0), F.least(F.col("cnt"), F.lit(target) - (F.col("_run") - F.col("cnt"))))
    ).filter(F.col("w") > 0)
    per_label = weighted.groupBy(*qcols, label).agg(F.sum("w").alias("w"))
    best = per_label.groupBy(*qcols).agg(F.min_by(label, F.struct(-F.col("w"), F.col(label))).alias("prediction"))
    return best


def knn_positions(
    train: DataFrame,
    queries: DataFrame,
    k: int = 40,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    base: float = 1.0,
) -> DataFrame:
    """Exact k-NN predictions for each distinct query position.

    ``queries`` holds the feature columns; the result has them plus
    ``prediction``.  With fewer than k training rows, all of them vote.
    """
    d = len(features)
    qpos = queries.select(*features).distinct()
    points = labelled_points(train, features, label)
    lows, span, total = _extent(points, qpos, features)
    target = min(k, total)
    qcols = [f"q_{f}" for f in features]
    if target == 0:
        return qpos.withColumn("prediction", F.lit(None).cast(train.schema[label].dataType))

    # Levels 0..top: at the top level one cell holds everything.
    top = max(0, math.ceil(math.log2((span + 1.0) / base))) + 1
    lift = max(1, math.ceil(0.5 * math.log2(d)))  # next level's cells cover the radius side*sqrt(d)
    n_levels = top + lift + 1

    size = F.lit(base) * F.pow(F.lit(2.0), F.col("level"))
    pyramid = points.select("*", _levels_column(n_levels)).select("*", *_cells(features, lows, size))
    cell_keys = ["level"] + [f"c{i}" for i in range(d)]
    cell_counts = pyramid.groupBy(*cell_keys).agg(F.sum("cnt").alias("cell_total"))

    q_cells = qpos.select(*[F.col(f).alias(q) for f, q in zip(features, qcols)], *features).select(
        *qcols, *features, _levels_column(top + 1)
    ).select(*qcols, "level", *_cells(features, lows, size))
    level_of = (
        q_cells.join(cell_counts, cell_keys, "inner")
        .filter(F.col("cell_total") >= target)
        .groupBy(*qcols)
        .agg(F.min("level").alias("qlevel"))
    )

    # Neighbourhood search one level up (lift levels for d > 4).
    offsets = [list(o) for o in itertools.product((-1, 0, 1), repeat=d)]
    search = level_of.select(
        *qcols,
        (F.col("qlevel") + lift).alias("level"),
        (F.lit(base) * F.pow(F.lit(2.0), F.col("qlevel"))).alias("side"),
        F.explode(F.array(*[F.array(*[F.lit(v) for v in o]) for o in offsets])).alias("off"),
    )
    search_size = F.lit(base) * F.pow(F.lit(2.0), F.col("level"))
    search = search.select(
        *qcols,
        "level",
        (F.col("side") * F.col("side") * d).alias("r2"),
        *[
            (F.floor((F.col(q).cast("double") - lo) / search_size) + F.col("off")[i]).alias(f"c{i}")
            for i, (q, lo) in enumerate(zip(qcols, lows))
        ],
    )
    d2 = sum(((F.col(f).cast("double") - F.col(q).cast("double")) ** 2 for f, q in zip(features, qcols)), F.lit(0.0))
    candidates = (
        search.join(pyramid.select(*cell_keys, *features, label, "cnt"), cell_keys, "inner")
        .withColumn("d2", d2)
        .filter(F.col("d2") <= F.col("r2"))
        .select(*qcols, label, "cnt", "d2")
    )
    best = vote(candidates, qcols, label, target)
    return best.select(*[F.col(q).alias(f) for q, f in zip(qcols, features)], "prediction")


def approx_knn_positions(
    train: DataFrame,
    queries: DataFrame,
    k: int = 40,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    base: float = 1.0,
) -> DataFrame:
    """Approximate k-NN: vote among the nearest rows of the query's own pyramid cell only.

    The smallest cell around the query that holds k rows is searched
    without its neighbours, so each query meets one cell instead of
    3**d; neighbours just across a cell border can be missed.
    """
    d = len(features)
    qpos = queries.select(*features).distinct()
    points = labelled_points(train, features, label)
    lows, span, total = _extent(points, qpos, features)
    target = min(k, total)
    qcols = [f"q_{f}" for f in features]
    if target == 0:
        return qpos.withColumn("prediction", F.lit(None).cast(train.schema[label].dataType))
    top = max(0, math.ceil(math.log2((span + 1.0) / base))) + 1
    size = F.lit(base) * F.pow(F.lit(2.0), F.col("level"))
    pyramid = points.select("*", _levels_column(top + 1)).select("*", *_cells(features, lows, size))
    cell_keys = ["level"] + [f"c{i}" for i in range(d)]
    cell_counts = pyramid.groupBy(*cell_keys).agg(F.sum("cnt").alias("cell_total"))
    q_cells = qpos.select(*[F.col(f).alias(q) for f, q in zip(features, qcols)], *features).select(
        *qcols, *features, _levels_column(top + 1)
    ).select(*qcols, "level", *_cells(features, lows, size))
    chosen = (
        q_cells.join(cell_counts, cell_keys, "inner")
        .filter(F.col("cell_total") >= target)
        .groupBy(*qcols)
        .agg(F.min_by(F.struct(*cell_keys), F.col("level")).alias("cell"))
        .select(*qcols, *[F.col(f"cell.{c}").alias(c) for c in cell_keys])
    )
    d2 = sum(((F.col(f).cast("double") - F.col(q).cast("double")) ** 2 for f, q in zip(features, qcols)), F.lit(0.0))
    candidates = (
        chosen.join(pyramid.select(*cell_keys, *features, label, "cnt"), cell_keys, "inner")
        .withColumn("d2", d2)
        .select(*qcols, label, "cnt", "d2")
    )
    best = vote(candidates, qcols, label, target)
    return best.select(*[F.col(q).alias(f) for q, f in zip(qcols, features)], "prediction")


def predict_rows(rows: DataFrame, positions: DataFrame, features: Sequence[str] = FEATURES, name: str = "prediction") -> DataFrame:
    """Attach per-position predictions to rows by equal feature values.

    The position table is bounded by the number of distinct feature
    vectors; adaptive execution broadcasts it when its measured size is
    small and otherwise runs a shuffle join, splitting a hot position.
    """
    return rows.join(positions.withColumnRenamed("prediction", name), list(features), "left")


def knn_classify(train: DataFrame, test: DataFrame, k: int = 40, approximate: bool = False) -> DataFrame:
    """Per test row: id, features, truth and the k-NN prediction."""
    fn = approx_knn_positions if approximate else knn_positions
    pos = fn(train, test, k)
    return predict_rows(test, pos).select(
        "wikidata_id", *FEATURES, F.col(LABEL).alias("truth"), F.col("prediction").cast("bigint")
    )
