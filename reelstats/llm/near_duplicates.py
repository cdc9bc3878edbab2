"""Near-duplicate documents by SetSketch registers, with every link confirmed on full shingle sets.

1. Each text becomes its set of word shingles, the set's 128-bit digest and its SetSketch registers.
   Texts with equal sets are one node from here on, so exact copies cost nothing further.
2. Bands of registers put nodes into buckets.  At a similarity of 0.8 two sets miss every one of the
   32 bands of 4 registers with a probability of 5 in 100 million.
3. Inside a bucket the similarity of each pair is estimated by maximum likelihood from how many
   registers are larger, smaller and equal, given both set sizes.  Pairs more than five standard errors
   below the threshold are passed over; only members of the other pairs go on.
4. Those members' full sets meet bucket by bucket, and a pair is linked by its exact similarity.

A bucket above ``CELL`` members is cut into blocks, and each pair of blocks is a group of its own, so a
task never holds more than two blocks however large the bucket is, and no pair is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.components import connected_components
from reelstats.llm.setsketch import REGISTERS, shingle_sets, sketch
from reelstats.llm.tables import changes, stored, whole_groups
from reelstats.llm.words import slices

BAND_ROWS = 4
CELL = 1000
#: Standard errors by which an estimate may lie below the threshold.
MARGIN = 5.0


def near_duplicates(docs: DataFrame, shingle: int = 5, threshold: int = 80) -> DataFrame:
    """The near-duplicate group of every document.

    ``docs`` needs doc_id (long) and text; other columns are ignored.  Two documents are linked when
    100 * shared shingles >= ``threshold`` * all shingles of both, and a group is all that links reach.

    Returns doc_id, n_shingles (size of the set), component_id (smallest doc_id of the group) and
    kept (doc_id = component_id).  A null text counts as empty; a text without words has no
    shingles and is a group of its own; one with fewer words than a shingle has one element.  Rows
    that share a doc_id are in one group.  An empty table gives an empty result.
    """
    sketches = stored(sketched(docs, shingle), "sketches")
    filled = sketches.where("n_shingles > 0")
    nodes = stored(
        filled.groupBy("digest").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("registers").alias("registers")),
        "nodes",
    )
    members = stored(likely_members(nodes, threshold), "members")
    components = connected_components(confirmed_links(docs, members, shingle, threshold))
    groups = nodes.select("digest", "id").join(components, "id", "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    found = filled.select("doc_id", "n_shingles", "digest").join(groups, "digest").drop("digest")
    alone = sketches.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.unionByName(alone).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def sketched(docs: DataFrame, shingle: int) -> DataFrame:
    """Set size, set digest and registers of every document."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch["text"]):
                sets, offsets = shingle_sets(texts, shingle)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].slice(at, len(texts)),
                        "n_shingles": np.diff(offsets),
                        "digest": digests(sets, offsets),
                        "registers": pa.array([row.tobytes() for row in sketch(sets, offsets)], pa.binary()),
                    }
                )

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return source.mapInArrow(sketch_batches, "doc_id long, n_shingles long, digest binary, registers binary")


def digests(sets: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A 128-bit digest of each sorted set: two sums of differently scrambled elements."""
    from reelstats.llm.words import mix

    both = np.zeros((len(offsets) - 1, 2), dtype=np.uint64)
    for k, salt in enumerate((0x243F6A8885A308D3, 0x13198A2E03707344)):
        sums = np.zeros(len(sets) + 1, dtype=np.uint64)
        np.cumsum(mix(sets ^ np.uint64(salt)), out=sums[1:])
        both[:, k] = sums[offsets[1:]] - sums[offsets[:-1]]
    return pa.array([row.tobytes() for row in both], pa.binary())


def likely_members(nodes: DataFrame, threshold: int) -> DataFrame:
    """(cell, band, side, id) of the nodes with a likely partner in a bucket cell."""
    bands = REGISTERS // BAND_ROWS
    width = 2 * BAND_ROWS
    keys = F.expr(f"transform(sequence(0, {bands - 1}), b -> xxhash64(b, substring(registers, b * {width} + 1, {width})))")
    banded = nodes.select("id", F.posexplode(keys).alias("band", "bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / CELL).cast("int")
    placed = (
        banded.join(shared, "bucket")
        .withColumn("blocks", blocks)
        .withColumn("side", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("id", "band", "side", F.xxhash64("bucket", F.least("side", "other"), F.greatest("side", "other")).alias("cell"), (F.col("side") == F.col("other")).alias("inner"))
    )

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            chosen = np.zeros(table.num_rows, dtype=bool)
            for a, b in likely_pairs(table, threshold):
                chosen[a] = chosen[b] = True
            yield from table.select(["cell", "band", "side", "inner", "id", "n", "registers"]).filter(pa.array(chosen)).to_batches()

    dealt = placed.join(nodes.select("id", "n", "registers"), "id").repartition("cell").sortWithinPartitions("cell")
    return dealt.select("cell", "band", "side", "inner", "id", "n", "registers").mapInArrow(
        likely, "cell long, band int, side int, inner boolean, id long, n long, registers binary"
    )


def likely_pairs(table: pa.Table, threshold: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs of each cell that may reach the threshold and meet in no earlier band."""
    rows = table.num_rows
    registers = np.frombuffer(b"".join(table["registers"].to_pylist()), dtype=np.uint16).reshape(rows, REGISTERS)
    n, band, side, inner = (table[k].to_numpy() for k in ("n", "band", "side", "inner"))
    ends = np.append(changes(table, "cell"), rows)
    end = np.repeat(ends, np.diff(ends, prepend=0))
    first = np.arange(rows)
    step = 0
    while len(first):
        step += 1
        first = first[first + step < end[first]]
        a, b = first, first + step
        small, large = np.minimum(n[a], n[b]), np.maximum(n[a], n[b])
        fit = (band[a] == band[b]) & (100 * small >= threshold * large) & (inner[a] | (side[a] != side[b]))
        a, b = a[fit], b[fit]
        for at in range(0, len(a), 4096):
            yield from meeting(registers, n, band, a[at : at + 4096], b[at : at + 4096], threshold)


def meeting(registers: np.ndarray, n: np.ndarray, band: np.ndarray, a: np.ndarray, b: np.ndarray, threshold: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Of the given pairs, those that meet first in this band and whose estimate is high enough."""
    left, right = registers[a], registers[b]
    equal = left == right
    meets = equal.reshape(len(a), -1, BAND_ROWS).all(axis=2).argmax(axis=1) == band[a]
    likeness = likelihood_estimate((left > right).sum(axis=1), equal.sum(axis=1), n[a], n[b])
    limit = threshold / 100
    good = meets & (likeness >= limit - MARGIN * np.sqrt(limit * (1 - limit) / REGISTERS))
    if good.any():
        yield a[good], b[good]


def likelihood_estimate(above: np.ndarray, equal: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """The Jaccard similarity that best explains how two sets' registers compare.

    A register is equal with probability J, and the one or the other set has the higher exponent with
    u - v * J and v - u * J, where u and v are the sets' shares of the summed sizes.  The derivative of
    the log-likelihood falls with J, so bisection finds its root.
    """
    u = n_a / (n_a + n_b)
    v = 1 - u
    below = REGISTERS - above - equal
    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)
    for _ in range(20):
        j = (low + high) / 2
        with np.errstate(divide="ignore", invalid="ignore"):
            slope = equal / j - above * v / (u - v * j) - below * u / (v - u * j)
        rising = slope > 0
        low, high = np.where(rising, j, low), np.where(rising, high, j)
    return (low + high) / 2


def confirmed_links(docs: DataFrame, members: DataFrame, shingle: int, threshold: int) -> DataFrame:
    """Links (a, b) between members of a cell whose full sets are similar enough."""
    wanted = members.groupBy("id").agg(F.collect_list(F.struct("cell", "band", "side", "inner", "n", "registers")).alias("places"))
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(wanted, "id")

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in slices(batch["text"]):
                sets, offsets = shingle_sets(part, shingle)
                own = pa.array([sets[offsets[i] : offsets[i + 1]].tobytes() for i in range(len(part))], pa.large_binary())
                yield pa.record_batch({"id": batch["id"].slice(at, len(part)), "places": batch["places"].slice(at, len(part)), "elements": own.cast(pa.binary())})

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            yield pa.record_batch(dict(zip("ab", exact_links(table, threshold), strict=True)))

    place = members.drop("id").schema
    held = texts.mapInArrow(with_sets, f"id long, places array<{place.simpleString()}>, elements binary")
    placed = held.select("id", "elements", F.explode("places").alias("place")).select("id", "elements", "place.*")
    return placed.repartition("cell").sortWithinPartitions("cell").mapInArrow(confirm, "a long, b long")


def exact_links(table: pa.Table, threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of ids whose sets reach the threshold; pairs that others already connect are passed over."""
    sets = [np.frombuffer(x, dtype=np.uint64) for x in table["elements"].to_pylist()]
    ids = table["id"].to_numpy()
    parent = {int(i): int(i) for i in ids}

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    found = []
    for first, second in likely_pairs(table, threshold):
        for i, j in zip(first.tolist(), second.tolist(), strict=True):
            a, b = root(int(ids[i])), root(int(ids[j]))
            if a == b:
                continue
            x, y = sets[i], sets[j]
            shared = int(np.count_nonzero(y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x))
            if 100 * shared >= threshold * (len(x) + len(y) - shared):
                parent[max(a, b)] = min(a, b)
                found.append((ids[i], ids[j]))
    pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]
