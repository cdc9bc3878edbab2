"""Mix sources to target weights in fixed-length blocks of words.

The documents of a source, in a pseudorandom order, form one long run of words that is cut into blocks.
Each output shard draws how many of its slots go to each source from a multinomial distribution.  A
source's slots are numbered through all shards, and a pseudorandom permutation of its block numbers says
which block a slot gets; after the last block the permutation starts again.  Slots and blocks then meet in
a join by block number.  Nothing depends on how Spark deals out the rows, so reruns agree.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.tables import running_total, stored
from reelstats.llm.words import Texts, mix, slices

BLOCK_WORDS = 128
#: Slots of an output shard.
SHARD_SLOTS = 1 << 16


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Pseudorandom permutation of the numbers below ``size``: a Feistel network, walked until it is below."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> np.uint64(half), out[todo] & low
        for turn in range(4):
            salt = np.uint64((key * 4 + turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
            left, right = right, left ^ (mix(right + salt) & low)
        out[todo] = (left << np.uint64(half)) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def target_sizes(sizes: list[int], weights: list[float], total: float, most: float = 2.0) -> list[float]:
    """Share ``total`` by weight; no target is above ``most`` times its size, and what is over is shared anew."""
    targets = [0.0] * len(sizes)
    open_sources = [i for i, size in enumerate(sizes) if size]
    left = float(total)
    while open_sources:
        weight = sum(weights[i] for i in open_sources)
        full = [i for i in open_sources if left * weights[i] / weight > most * sizes[i]]
        if not full:
            for i in open_sources:
                targets[i] = left * weights[i] / weight
            break
        for i in full:
            targets[i] = most * sizes[i]
        left -= sum(targets[i] for i in full)
        open_sources = [i for i in open_sources if i not in set(full)]
    return targets


@dataclass
class Share:
    """What the mix takes of one source: its words, its blocks, its slots and the words that the last slot takes."""

    source: str | None
    size: int
    target: float
    #: Words of all sources before this one.
    start: int
    blocks: int
    slots: int
    last: int


def shares(sizes: list[tuple[str | None, int]], weights: tuple[float, ...], total_share: float, most: float) -> list[Share]:
    """The shares of the sources in order of their names by code point, a null name last."""
    ordered = sorted(sizes, key=lambda s: (s[0] is None, s[0] or ""))
    counts = [size for _, size in ordered]
    targets = target_sizes(counts, [weights[i % len(weights)] for i in range(len(counts))], total_share * sum(counts), most)
    out, start = [], 0
    for (source, size), target in zip(ordered, targets, strict=True):
        blocks = -(-size // BLOCK_WORDS)
        passes, rest = divmod(round(target), size) if size else (0, 0)
        more = -(-rest // BLOCK_WORDS)
        out.append(Share(source, size, target, start, blocks, passes * blocks + more, rest - (more - 1) * BLOCK_WORDS if more else BLOCK_WORDS))
        start += size
    return out


def shard_draws(slots: list[int], seed: int) -> list[tuple[int, int, int, int]]:
    """(shard, source, first slot of the source, slots) of every output shard.

    Each shard's counts are multinomial over what the sources still have to give.  A draw above that goes
    to the others, so that every source ends on its total.
    """
    rng = np.random.default_rng(seed)
    left, used = np.array(slots, dtype=np.int64), np.zeros(len(slots), dtype=np.int64)
    out, shard = [], 0
    while left.sum():
        wanted, counts = int(min(SHARD_SLOTS, left.sum())), np.zeros(len(left), dtype=np.int64)
        while (open_slots := wanted - counts.sum()) > 0:
            room = left - counts
            counts = np.minimum(counts + rng.multinomial(open_slots, room / room.sum()), left)
        out += [(shard, i, int(used[i]), int(n)) for i, n in enumerate(counts) if n]
        left, used, shard = left - counts, used + counts, shard + 1
    return out


def word_counts(docs: DataFrame) -> DataFrame:
    """doc_id, source and size in words of every document, with a row number that tells repeated rows apart."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch["text"], 500_000):
                own = batch.slice(at, len(texts))
                yield pa.record_batch({"doc_id": own["doc_id"], "source": own["source"], "size": np.diff(texts.first)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), "text").mapInArrow(count, "doc_id long, source string, size long")


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total_share: float = 1.5, most: float = 2.0, seed: int = 17
) -> tuple[DataFrame, DataFrame]:
    """The documents with their sources' targets, and the mix itself.

    ``docs`` needs doc_id, text and source; other columns are ignored.  ``weights`` go to the sources in
    order of their names, a null source last, and repeat.  All targets add up to ``total_share`` times all
    words, but none is above ``most`` times its source.

    Returns two tables.  Documents: doc_id, size (words), source_size, target, before (a key: the words of all
    earlier documents, and for documents without words not unique).  Mix: shard and place of each block, source
    number, block, and for each piece of a document in it doc_id, before, from_word and words.
    A null text has no words and is in no block.  An empty table gives an empty mix.
    """
    spark = docs.sparkSession
    counted = stored(word_counts(docs).withColumn("turn", F.xxhash64(F.lit(seed), "doc_id")), "word-counts")
    plan = shares([(r.source, r.size) for r in counted.groupBy("source").agg(F.sum("size").alias("size")).collect()], weights, total_share, most)
    table = spark.createDataFrame([(i, s.source, s.size, s.target, s.start) for i, s in enumerate(plan)], "number int, source string, source_size long, target double, start long")
    known = counted.join(F.broadcast(table), counted["source"].eqNullSafe(table["source"])).drop("source")
    placed = running_total(known, "size", "number", "turn", "doc_id", "size")

    length = F.lit(BLOCK_WORDS)
    inside = F.col("before") - F.col("start")
    pieces = (
        placed.where("size > 0")
        .withColumn("inside", inside)
        .withColumn("block", F.explode(F.sequence(F.expr(f"inside div {BLOCK_WORDS}"), F.expr(f"(inside + size - 1) div {BLOCK_WORDS}"))))
        .withColumn("offset", F.greatest(F.col("inside") - F.col("block") * length, F.lit(0)))
        .withColumn("from_word", F.greatest(F.col("block") * length - F.col("inside"), F.lit(0)))
        .withColumn("words", F.least(F.col("size") - F.col("from_word"), length - F.col("offset")))
        .select("number", "block", "doc_id", "before", "offset", "from_word", "words")
    )
    draws = spark.createDataFrame(shard_draws([s.slots for s in plan], seed), "shard int, number int, first long, slots long")
    slots = draws.select("shard", "number", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("slots") - 1)).alias("slot"))

    def with_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, slot = batch["number"].to_numpy(), batch["slot"].to_numpy()
            block, limit = np.zeros(len(slot), dtype=np.int64), np.full(len(slot), BLOCK_WORDS, dtype=np.int64)
            for i in np.unique(number):
                own, rows = plan[i], np.flatnonzero(number == i)
                block[rows] = slot[rows] % own.blocks
                whole = own.size // BLOCK_WORDS  # a shorter last block stays last in each pass
                moved = rows[block[rows] < whole]
                block[moved] = permuted(block[moved], whole, seed * 1000 + int(i))
                limit[rows[slot[rows] == own.slots - 1]] = own.last
            place = mix(slot.astype(np.uint64) + np.uint64(seed) * number.astype(np.uint64)).astype(np.int64)
            yield pa.record_batch({"shard": batch["shard"], "place": place, "number": batch["number"], "block": block, "limit": limit})

    filled = slots.mapInArrow(with_blocks, "shard int, place long, number int, block long, limit long").join(pieces, ["number", "block"])
    taken = filled.withColumn("words", F.least("words", F.col("limit") - F.col("offset"))).where("words > 0").drop("limit", "offset")
    return placed.select("doc_id", "size", "source_size", "target", "before"), taken


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total_share: float = 1.5, most: float = 2.0) -> DataFrame:
    """What the mix takes of every document: doc_id, size, source_size, target and taken, all in words but doc_id."""
    documents, taken = mix_sources(docs, weights, total_share, most)
    sums = taken.groupBy("doc_id", "before").agg(F.sum("words").alias("taken"))
    filled = documents.where("size > 0").join(sums, ["doc_id", "before"], "left")
    empty = documents.where("size = 0").withColumn("taken", F.lit(0).cast("long"))
    return filled.unionByName(empty).select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def taken_texts(docs: DataFrame, **how) -> DataFrame:
    """The documents of the mix, each with the text that the mix takes of it.

    Takes what ``mix_sources`` takes and returns the same columns as ``docs``.  A document taken whole keeps its
    text; of others only the taken stretches are left, one per line; what is taken twice follows once more.
    Documents that the mix leaves out are gone.  Of rows that share a doc_id each gets what is taken of all.
    """
    _, taken = mix_sources(docs, **how)
    pieces = taken.groupBy(F.col("doc_id").alias("taken_id")).agg(F.sort_array(F.collect_list(F.struct("from_word", "words"))).alias("taken_pieces"))
    joined = docs.join(pieces, docs["doc_id"] == F.col("taken_id")).select(*[docs[c] for c in docs.columns], "taken_pieces")
    names = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch["text"]):
                own = batch.slice(at, len(texts))
                cuts = [taken_text(texts, i, pieces) for i, pieces in enumerate(own["taken_pieces"].to_pylist())]
                columns = [pa.array(cuts, pa.string()) if n == "text" else own[n] for n in names]
                yield pa.RecordBatch.from_arrays(columns, names)

    return joined.mapInArrow(cut, docs.schema)


def taken_text(texts: Texts, i: int, pieces: list[dict]) -> str:
    """The taken stretches of a text: first every piece once, then those that are taken again."""
    turns: dict[int, list[list[int]]] = {}
    times: Counter[int] = Counter()
    for piece in pieces:
        start, end = piece["from_word"], piece["from_word"] + piece["words"]
        runs = turns.setdefault(times[start], [])
        times[start] += 1
        if runs and runs[-1][1] == start:
            runs[-1][1] = end
        else:
            runs.append([start, end])
    first, last = texts.first[i], texts.first[i + 1]
    out = []
    for start, end in (run for turn in sorted(turns) for run in turns[turn]):
        a = texts.offsets[i] if start == 0 else texts.starts[first + start]
        b = texts.offsets[i + 1] if first + end >= last else texts.ends[min(first + end, last) - 1]
        out.append(texts.data[a:b].tobytes().decode())
    return "\n".join(out)
