"""Approximate nearest neighbours by inner product: a neighbour graph built by NN-descent, and greedy search in it.

Whoever is near a neighbour of mine is likely near to me.  So every turn takes a few links of each node, in both
directions, brings the vectors at a node's links together by a join, and compares them with each other.  Each node
keeps the best it has met.  Turns end when few links are new.  A query then starts at its own links, follows those
of the best nodes in its beam, and ends when all of these were followed.

Vectors of unequal length get one more component that makes them equally long, so that the graph's measure orders
them as the inner product does.  Equal vectors are one node.  Graph and search use half-precision vectors; the
scores returned are computed from the original ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.tables import running_total, stored

#: Vectors are broadcast below this size in all, and joined by a shuffle above it.
BROADCAST_BYTES = 64 << 20
#: Hosts whose links are compared in one NumPy call.
HOSTS = 1000
#: Share of new links at which the graph is good enough to search.
SETTLED = 0.5


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) of the rows whose vector has finite components only, one of them not zero."""
    fit = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("embedding", lambda x: x != 0)
    return vectors.where(F.coalesce(fit, F.lit(False))).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))


def matrix(column: pa.Array, rows: int) -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def codes(column: pa.Array) -> np.ndarray:
    """Half-precision vectors, stored as bytes, as a matrix."""
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]].view(np.float16).reshape(len(column), -1).astype(np.float32)


def as_codes(values: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in values.astype(np.float16)], type=pa.binary())


def ragged(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row of each element of a list column, and the elements."""
    return np.repeat(np.arange(len(column)), column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)), column.flatten().to_numpy(zero_copy_only=False)


def lists(rows: np.ndarray, values: np.ndarray, count: int) -> pa.Array:
    """The inverse of ``ragged`` for sorted rows."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(count + 1)).astype(np.int32)), pa.array(values))


def best(rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores of each row, every id once, by row and falling score."""
    order = np.lexsort((-scores, ids, rows))
    r, i = rows[order], ids[order]
    order = order[np.r_[True, (r[1:] != r[:-1]) | (i[1:] != i[:-1])][: len(order)]]
    order = order[np.lexsort((ids[order], -scores[order], rows[order]))]
    return order[np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < most]


def as_nodes(vectors: DataFrame, members: int) -> tuple[DataFrame, DataFrame]:
    """Nodes (node, vector), numbered from 0, and (node, vec_id) of the first ``members`` rows that hold each vector."""
    same = Window.partitionBy("vector")
    first = vectors.withColumn("copy", F.row_number().over(same.orderBy("vec_id"))).where(F.col("copy") <= members)
    first = stored(first.withColumn("first_id", F.min("vec_id").over(same)), "distinct-vectors")
    numbered = running_total(first.where("copy = 1").select("first_id", F.lit(1).cast("long").alias("one")), "one", "first_id")
    numbered = stored(numbered.select("first_id", F.col("before").alias("node")), "numbered-vectors")
    nodes = first.where("copy = 1").join(numbered, "first_id").select("node", "vector")
    return nodes, first.join(numbered, "first_id").select("node", "vec_id")


def with_codes(nodes: DataFrame) -> DataFrame:
    """(node, code): the vectors, scaled alike, with a last component that makes each of length one."""
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    longest = nodes.agg(F.max(length)).first()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scaled = matrix(batch["vector"], batch.num_rows) / longest
                rest = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1, keepdims=True)))
                yield pa.record_batch({"node": batch["node"], "code": as_codes(np.hstack([scaled, rest]))})

    return nodes.select("node", "vector").mapInArrow(run, "node long, code binary")


def compared_pairs(links: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """All pairs of the links at each host that are good enough for the first of the two, at most ``links`` of each node."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, HOSTS):
                column = batch["members"].slice(at, HOSTS)
                rows = np.repeat(np.arange(len(column)), column.value_lengths().to_numpy())
                values = column.flatten()
                member, new, kth = (values.field(i).to_numpy(zero_copy_only=False) for i in range(3))
                place = np.arange(len(rows)) - np.searchsorted(rows, rows)
                shape = (len(column), place.max() + 1)
                ids, fresh, least = np.full(shape, -1), np.zeros(shape, dtype=bool), np.full(shape, np.inf, dtype=np.float32)
                own = codes(values.field(3))
                vectors = np.zeros((*shape, own.shape[1]), dtype=np.float32)
                ids[rows, place], fresh[rows, place], least[rows, place], vectors[rows, place] = member, new, kth, own
                score = vectors @ vectors.transpose(0, 2, 1)
                good = (score > least[:, :, None]) & (fresh[:, :, None] | fresh[:, None, :]) & (ids[:, None, :] >= 0) & (ids[:, :, None] != ids[:, None, :])
                host, a, b = np.nonzero(good)
                node, found, scores = ids[host, a], ids[host, b], score[host, a, b]
                top = best(node, found, scores, links)
                yield pa.record_batch({"node": node[top], "found": found[top], "score": scores[top]})

    return run


class Graph:
    """A neighbour graph over ``count`` coded nodes with ``links`` links each, of which a turn takes ``picks`` new and old ones."""

    STATE = "node long, near array<long>, score array<float>, fresh array<boolean>, new_picks array<long>, old_picks array<long>"

    def __init__(self, points: DataFrame, count: int, links: int = 32, picks: int = 10):
        self.points, self.count, self.links, self.picks = points, count, links, picks
        width = len(points.select("code").first()[0]) if count else 0
        self.small = count * (width + 24) <= BROADCAST_BYTES

    def looked_up(self, table: DataFrame) -> DataFrame:
        """One row per node, broadcast where the vectors of all nodes are small."""
        return F.broadcast(table) if self.small else table

    def build(self) -> DataFrame:
        """Turns of comparison until the share of new links falls under ``SETTLED``; returns the state."""
        own = F.sequence(F.lit(1), F.lit(min(self.links, self.count - 1)))
        ahead = F.transform(own, lambda i: (F.col("node") + i) % self.count)
        anywhere = F.transform(own, lambda i: F.pmod(F.xxhash64("node", i), F.lit(self.count)))
        start = ahead if self.count <= 2 * self.links else F.filter(anywhere, lambda x: x != F.col("node"))
        none = F.array().cast("array<long>")
        first = self.points.select("node", none.alias("near"), F.array().cast("array<float>").alias("score"), start.alias("found"), F.lit(None).cast("array<float>").alias("scores"))
        state = stored(self.merged(first, 0), "neighbours")
        turn = 0
        while True:
            turn += 1
            state = stored(self.merged(self.compared(state), turn), "neighbours")
            new = state.agg(F.sum(F.size(F.filter("fresh", lambda x: x)) + F.size("new_picks")), F.sum(F.size("near"))).first()
            if new[0] <= SETTLED * new[1] or turn >= 2 * self.count.bit_length():
                return state

    def compared(self, state: DataFrame) -> DataFrame:
        """The state with what each node has newly met: the links of its neighbours, compared where they come together."""
        flagged = lambda name, fresh: F.transform(name, lambda x: F.struct(x.alias("member"), F.lit(fresh).alias("new")))
        out = state.select(F.col("node").alias("host"), F.explode(F.concat(flagged("new_picks", True), flagged("old_picks", False))).alias("link")).select("host", "link.*")
        back = out.select(F.col("member").alias("host"), F.col("host").alias("member"), "new")
        some = Window.partitionBy("host", "new").orderBy(F.xxhash64("host", "member"))
        back = back.withColumn("place", F.row_number().over(some)).where(F.col("place") <= self.picks).drop("place")
        self_links = state.select(F.col("node").alias("host"), F.col("node").alias("member"), F.lit(True).alias("new"))
        members = out.unionByName(back).unionByName(self_links)
        worst = state.select(F.col("node").alias("member"), F.when(F.size("near") >= self.links, F.element_at("score", -1)).alias("kth"))
        points = self.points.select(F.col("node").alias("member"), "code")
        met = members.repartition("host").join(self.looked_up(worst), "member").join(self.looked_up(points), "member")
        hosts = met.groupBy("host").agg(F.collect_list(F.struct("member", "new", F.coalesce("kth", F.lit(-2.0)).cast("float").alias("kth"), "code")).alias("members"))
        pairs = hosts.select("members").mapInArrow(compared_pairs(self.links), "node long, found long, score float")
        news = pairs.groupBy("node").agg(F.collect_list("found").alias("found"), F.collect_list("score").alias("scores"))
        return state.select("node", "near", "score", "fresh").join(news, "node", "left")

    def merged(self, met: DataFrame, turn: int) -> DataFrame:
        """Each node's best links after a turn, and those that the next turn takes."""
        links, picks = self.links, self.picks

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                count = batch.num_rows
                (old_rows, old), (new_rows, new) = ragged(batch["near"]), ragged(batch["found"])
                _, old_scores = ragged(batch["score"])
                scores = ragged(batch["scores"])[1] if turn else np.full(len(new), -1.5, dtype=np.float32)
                fresh = np.r_[ragged(batch["fresh"])[1] if turn else old > 0, np.ones(len(new), dtype=bool)].astype(bool)
                rows, ids, scores = np.r_[old_rows, new_rows], np.r_[old, new], np.r_[old_scores, scores].astype(np.float32)
                top = best(rows, ids, scores, links)
                rows, ids, scores, fresh = rows[top], ids[top], scores[top], fresh[top]
                drawn = np.lexsort((np.random.default_rng(turn).random(len(ids)), ~fresh, rows))
                group = rows[drawn] * 2 + ~fresh[drawn]
                picked = np.zeros(len(ids), dtype=bool)
                picked[drawn[np.arange(len(ids)) - np.searchsorted(group, group) < picks]] = True
                chosen = {name: lists(rows[picked & of], ids[picked & of], count) for name, of in (("new_picks", fresh), ("old_picks", ~fresh))}
                yield pa.record_batch({"node": batch["node"], "near": lists(rows, ids, count), "score": lists(rows, scores, count), "fresh": lists(rows, fresh & ~picked, count)} | chosen)

        return met.mapInArrow(run, self.STATE)

    def search(self, state: DataFrame, asked: DataFrame, beam: int = 256, step: int = 64) -> DataFrame:
        """(query, near): the best nodes found for each query node of ``asked`` (query), its own among them.

        Every round follows the ``step`` best nodes not yet followed; a few links to anywhere in the graph
        lead out of groups that only link to each other.
        """
        forth = state.select("node", F.explode("near").alias("to"))
        nearest = Window.partitionBy("node").orderBy(F.xxhash64("node", "to"))
        back = forth.select(F.col("to").alias("node"), F.col("node").alias("to")).withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= self.links)
        anywhere = self.points.select("node", F.explode(F.transform(F.sequence(F.lit(1), F.lit(4)), lambda i: F.pmod(F.xxhash64("node", F.lit(7), i), F.lit(self.count)))).alias("to"))
        links = stored(forth.unionByName(back.drop("place")).unionByName(anywhere).groupBy("node").agg(F.collect_set("to").alias("links")), "links")
        points = self.points.select(F.col("node").alias("to"), "code")
        own = self.points.join(F.broadcast(asked) if self.small else asked, F.col("node") == F.col("query")).select("query", F.col("code").alias("query_code"))
        beams = stored(own.select("*", F.array("query").alias("near"), F.array(F.lit(2.0).cast("float")).alias("score"), F.array(F.lit(True)).alias("followed"), F.array("query").alias("next")), "beams")
        schema = beams.schema

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:  # the last component only serves the graph
                    scores = np.einsum("ij,ij->i", codes(batch["query_code"])[:, :-1], codes(batch["code"])[:, :-1])
                    good = scores > batch["kth"].to_numpy()
                    yield pa.record_batch({"query": batch["query"].to_numpy()[good], "to": batch["to"].to_numpy()[good], "found_score": scores[good]})

        def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                count = batch.num_rows
                (rows, ids), (new_rows, new) = ragged(batch["near"]), ragged(batch["found"])
                scores = np.r_[ragged(batch["score"])[1], ragged(batch["scores"])[1]].astype(np.float32)
                followed = np.r_[ragged(batch["followed"])[1], np.zeros(len(new), dtype=bool)].astype(bool)
                rows, ids = np.r_[rows, new_rows], np.r_[ids, new]
                top = best(rows, ids, scores, beam)
                rows, ids, scores, followed = rows[top], ids[top], scores[top], followed[top]
                left = np.flatnonzero(~followed)
                left = left[np.arange(len(left)) - np.searchsorted(rows[left], rows[left]) < step]
                followed[left] = True
                lasting = {"query": batch["query"], "query_code": batch["query_code"]}
                yield pa.record_batch(lasting | {"near": lists(rows, ids, count), "score": lists(rows, scores, count), "followed": lists(rows, followed, count), "next": lists(rows[left], ids[left], count)})

        while True:
            full = F.when(F.size("near") >= beam, F.element_at("score", -1)).otherwise(F.lit(-2.0)).cast("float")
            reached = beams.select("query", F.explode("next").alias("node")).join(links, "node").groupBy("query").agg(F.array_distinct(F.flatten(F.collect_list("links"))).alias("found"))
            fresh = reached.join(beams.select("query", "query_code", "near", full.alias("kth")), "query").select("query", "query_code", "kth", F.explode(F.array_except("found", "near")).alias("to"))
            scored = fresh.join(self.looked_up(points), "to").select("query", "to", "kth", "query_code", "code").mapInArrow(score, "query long, to long, found_score float")
            news = scored.groupBy("query").agg(F.collect_list("to").alias("found"), F.collect_list("found_score").alias("scores"))
            beams = stored(beams.drop("next").join(news, "query", "left").mapInArrow(merge, schema), "beams")
            if beams.where(F.size("next") > 0).isEmpty():
                return beams.select("query", "near")


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """The ``k`` rows found nearest to every query row by inner product: query_id, rank (from 1), vec_id and score.

    ``vectors`` needs vec_id and embedding, all of one length; other columns don't matter, and ``queries`` chooses
    the query rows.  Every other row is a candidate, equal scores go to the smaller vec_id, and with fewer than
    ``k`` others all are returned.  The search is approximate: on evenly spread vectors of 64 dimensions, the
    hardest case, it finds more than nine in ten of the true neighbours.  Rows whose vector is null, zero or has
    a null or non-finite component take no part.  A vec_id that is repeated stands for one row each time.
    """
    rows = stored(usable(vectors), "vectors")
    nodes, members = as_nodes(rows, k + 1)
    nodes, members = stored(nodes, "nodes"), stored(members, "members")
    count = nodes.count()
    schema = "query_id long, rank int, vec_id long, score double"
    if not count:
        return vectors.sparkSession.createDataFrame([], schema)
    asked_rows = rows.where(queries).join(nodes, "vector").select(F.col("vec_id").alias("query_id"), F.col("node").alias("query"))
    asked_rows = stored(asked_rows, "queries")
    asked = asked_rows.select("query").distinct()
    graph = Graph(stored(with_codes(nodes), "points"), count)
    found = graph.search(graph.build(), asked).select("query", F.explode(F.slice("near", 1, 3 * k)).alias("node"))
    ends = found.join(nodes.select(F.col("node").alias("query"), F.col("vector").alias("asked")), "query").join(nodes, "node")
    product = F.aggregate(F.zip_with("asked", "vector", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    each = ends.select("query", "node", product.alias("score")).join(members, "node")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    first = each.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    packed = first.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("near"))
    answers = asked_rows.join(packed, "query").select("query_id", F.filter("near", lambda x: x["vec_id"] != F.col("query_id")).alias("near"))
    ranked = answers.select("query_id", F.posexplode(F.slice("near", 1, k)).alias("place", "row"))
    return ranked.select("query_id", (F.col("place") + 1).cast("int").alias("rank"), "row.vec_id", "row.score")
