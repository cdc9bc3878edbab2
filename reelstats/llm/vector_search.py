"""Exact top-k inner products with one KD-tree per shard of the vectors.

A tree splits its shard at the median of the widest dimension and keeps a tight bounding box per leaf.  No
vector of a box can score higher with a query than the box's best corner, so leaves are visited from the
highest bound down until the bound falls below the k-th score found so far.  A query first searches the
shard it belongs to; that k-th score travels with it to all other shards and prunes there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.tables import changes, stored, whole_groups

SHARD_ROWS, BLOCK_QUERIES, LEAF_ROWS = 8192, 1024, 256
#: Products are exact in floating point while their sums stay below this.
EXACT = 2.0**53


def quantised(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, vector of floor(scale * x)) of the rows whose vector has finite components only."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return vectors.where(F.col("embedding").isNotNull() & finite).select(F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("vector"))


def tree_leaves(points: np.ndarray) -> list[np.ndarray]:
    """Row numbers of each leaf of a KD-tree with median splits."""
    todo, leaves = [np.arange(len(points))], []
    while todo:
        rows = todo.pop()
        own = points[rows]
        spread = own.max(axis=0) - own.min(axis=0) if len(rows) else np.zeros(0)
        if len(rows) <= LEAF_ROWS or not spread.any():
            leaves += [rows[at : at + LEAF_ROWS] for at in range(0, len(rows), LEAF_ROWS)]
            continue
        order = np.argpartition(own[:, spread.argmax()], len(rows) // 2)
        todo += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return leaves


def search(points: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query the ids and scores of its up to k best points that reach the given k-th score."""
    largest = np.abs(points).max(initial=0) * np.abs(queries).max(initial=0) * max(1, points.shape[1])
    if largest >= EXACT:  # Python's integers stay exact at any size
        points, queries = (np.array([[int(x) for x in row] for row in m], dtype=object).reshape(m.shape) for m in (points, queries))
    leaves = tree_leaves(points)
    low, high = np.array([points[r].min(axis=0) for r in leaves]), np.array([points[r].max(axis=0) for r in leaves])
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    boxes = [(points[r], ids[r]) for r in leaves]
    for q in range(len(queries)):
        limit, found, scores = least[q], np.zeros(0, dtype=np.int64), np.zeros(0, dtype=points.dtype)
        for leaf in np.argsort(-bounds[q], kind="stable"):
            if bounds[q, leaf] < limit:
                break
            inside, names = boxes[leaf]
            score = inside @ queries[q]
            good = (score >= limit) & (names != query_ids[q])
            if not good.any():
                continue
            found, scores = np.concatenate([found, names[good]]), np.concatenate([scores, score[good]])
            if len(found) > k:
                order = np.lexsort((found, -scores))[:k]
                found, scores = found[order], scores[order]
            if len(found) == k:
                limit = max(limit, scores.min())
        yield q, found, scores


def search_cells(cells: DataFrame, k: int) -> DataFrame:
    """Search every cell: the points of a shard and the queries that come to it.

    ``cells`` has cell, vec_id, vector, point (whether the row is searched) and least (for a query, the
    k-th score known, else null).  Returns query_id, vec_id and score.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            edges = [0, *changes(table, "cell"), table.num_rows]
            for start, end in zip(edges[:-1], edges[1:], strict=True):
                own = table.slice(start, end - start).combine_chunks()
                point = own["point"].to_numpy()
                vectors = own["vector"].combine_chunks().flatten().to_numpy().reshape(len(point), -1)
                ids, least = own["vec_id"].to_numpy(), own["least"].to_numpy()
                if point.all() or not point.any():
                    continue
                asked = ~point
                for q, found, scores in search(vectors[point], ids[point], vectors[asked], ids[asked], least[asked], k):
                    if len(found):
                        yield pa.record_batch({"query_id": np.full(len(found), ids[asked][q]), "vec_id": found, "score": np.array([int(x) for x in scores], dtype=np.int64)})

    dealt = cells.select("cell", "vec_id", "vector", "point", "least").repartition("cell").sortWithinPartitions("cell")
    return dealt.mapInArrow(merged(run), "query_id long, vec_id long, score long")


def merged(run):
    """Join the small results of a task into few batches."""

    def in_few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in run(batches):
            held.append(batch)
            if len(held) == 1000:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held = []
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    return in_few


def top_inner_products(vectors: DataFrame, queries: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The k rows with the highest integer inner product for every query row.

    ``vectors`` needs vec_id and embedding, all of one length; ``queries`` chooses the query rows.
    Components become floor(scale * x).  Every other row is a candidate; equal scores go to the smaller
    vec_id.  Returns query_id, rank (from 1), vec_id and score.  Rows whose vector is null or has a null or
    non-finite component take no part; with fewer than k others, all are returned.
    """
    points = stored(quantised(vectors, scale), "vectors")
    rows = points.count()
    shards = max(1, -(-rows // SHARD_ROWS))
    placed = points.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    asked = placed.where(queries)
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    no_score = F.lit(float("-inf"))
    home = placed.select(F.col("shard").alias("cell"), "vec_id", "vector", F.lit(True).alias("point"), no_score.alias("least")).unionByName(
        asked.select(F.col("shard").alias("cell"), "vec_id", "vector", F.lit(False).alias("point"), no_score.alias("least"))
    )
    near = stored(search_cells(home, k), "home-results")
    known = near.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("kth"))
    cell = lambda block, shard: block * shards + shard
    travelling = (
        asked.join(known, asked["vec_id"] == known["query_id"], "left")
        .withColumn("to", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
        .where("to <> shard")
        .select(cell(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)), F.col("to")).cast("int").alias("cell"), "vec_id", "vector", F.lit(False).alias("point"), F.coalesce("kth", no_score).alias("least"))
    )
    searched = placed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        cell(F.col("block"), F.col("shard")).cast("int").alias("cell"), "vec_id", "vector", F.lit(True).alias("point"), no_score.alias("least")
    )
    found = near if shards == 1 else near.unionByName(search_cells(searched.unionByName(travelling), k))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
