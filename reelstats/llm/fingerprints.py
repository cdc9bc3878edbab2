"""Document fingerprints that tell which paragraphs differ: invertible Bloom lookup tables.

A text's paragraphs (lines, long ones in stretches of eight words) are hashed, and every digest is added to
three cells of a small table.  Subtracting the table of another version cancels what both share; cells that
then hold a single digest give it up, which frees further cells, until all differing digests are recovered.
If some remain, both tables are built anew four times as large.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.tables import stored
from reelstats.llm.words import Texts, mix, slices

STRETCH_WORDS = 8
#: Cells of each of the three parts of a stored fingerprint.
WIDTH, PARTS, GROWTH = 6, 3, 4
#: Texts fingerprinted together.
CHUNK = 200


@dataclass
class Digests:
    """Distinct paragraph digests of several texts, with the text of each."""

    keys: np.ndarray
    owner: np.ndarray
    texts: int

    @property
    def counts(self) -> np.ndarray:
        return np.bincount(self.owner, minlength=self.texts)

    def of(self, chosen: np.ndarray) -> Digests:
        """The digests of the chosen texts, numbered anew."""
        place = np.full(self.texts, -1)
        place[chosen] = np.arange(len(chosen))
        keep = place[self.owner] >= 0
        return Digests(self.keys[keep], place[self.owner[keep]], len(chosen))


def paragraph_digests(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Digest and text of every distinct paragraph."""
    if not len(texts.starts):
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    line = np.cumsum(texts.data == 10)[texts.starts]
    owner = texts.owner
    opens = np.flatnonzero(np.concatenate([[True], (line[1:] != line[:-1]) | (owner[1:] != owner[:-1])]))
    position = np.arange(len(owner)) - np.repeat(opens, np.diff(opens, append=len(owner)))
    first = np.flatnonzero(position % STRETCH_WORDS == 0)
    last = np.append(first[1:], len(owner)) - 1
    keys = texts.hashes(texts.prefix_sums(folded=False), texts.starts[first], texts.ends[last])
    return distinct(keys, owner[first])


def distinct(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    return keys[new], owner[new]


def digests(texts: list[str]) -> Digests:
    keys, owner = [], []
    for at, part in slices(pa.array(texts, pa.large_string())):
        k, o = paragraph_digests(part)
        keys.append(k)
        owner.append(o + at)
    return Digests(np.concatenate(keys), np.concatenate(owner), len(texts)) if keys else Digests(np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), 0)


def check(keys: np.ndarray) -> np.ndarray:
    return mix(keys ^ np.uint64(0xA5A5_1234_5A5A_4321))


def cells(keys: np.ndarray, owner: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """The cell of each digest in each part of its text's table."""
    for part in range(PARTS):
        own = mix(keys + np.uint64(0x9E3779B97F4A7C15 * (part + 1) % (1 << 64)))
        yield (owner * PARTS + part) * width + ((own >> np.uint64(20)) % np.uint64(width)).astype(np.int64)


def tables(d: Digests, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count, digest sum and check sum of every cell of every text's table."""
    size = d.texts * PARTS * width
    count, total, checks = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.uint64), np.zeros(size, dtype=np.uint64)
    marks = check(d.keys)
    for at in cells(d.keys, d.owner, width):
        np.add.at(count, at, 1)
        np.add.at(total, at, d.keys)
        np.add.at(checks, at, marks)
    return count, total, checks


def differences(a: Digests, b: Digests, width: int = WIDTH) -> np.ndarray:
    """For each pair of texts, how many digests only one of them has."""
    found = np.zeros(a.texts, dtype=np.int64)
    todo = np.arange(a.texts)
    while len(todo):
        recovered, failed = peel(a.of(todo), b.of(todo), width)
        found[todo] = recovered
        todo, width = todo[failed], width * GROWTH
    return found


def peel(a: Digests, b: Digests, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Digests recovered from the difference of two tables, and the texts where some are left."""
    count, total, checks = (x - y for x, y in zip(tables(a, width), tables(b, width), strict=True))
    recovered, span = np.zeros(a.texts, dtype=np.int64), PARTS * width
    look = np.flatnonzero(np.abs(count) == 1)
    while len(look):
        sign = count[look]
        keys = np.where(sign > 0, total[look], np.uint64(0) - total[look])
        marks = np.where(sign > 0, checks[look], np.uint64(0) - checks[look])
        single = marks == check(keys)
        keys, owner, sign = keys[single], look[single] // span, sign[single]
        order = np.lexsort((keys, owner))
        keys, owner, sign = keys[order], owner[order], sign[order]
        new = np.ones(len(keys), dtype=bool)
        new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
        keys, owner, sign = keys[new], owner[new], sign[new]
        recovered += np.bincount(owner, minlength=a.texts)
        marks, touched = check(keys), []
        for at in cells(keys, owner, width):
            np.subtract.at(count, at, sign)
            np.subtract.at(total, at, np.where(sign > 0, keys, np.uint64(0) - keys))
            np.subtract.at(checks, at, np.where(sign > 0, marks, np.uint64(0) - marks))
            touched.append(at)
        look = np.unique(np.concatenate(touched)) if len(keys) else look[:0]
        look = look[np.abs(count[look]) == 1]
    left = ((count != 0) | (total != 0) | (checks != 0)).reshape(a.texts, span).any(axis=1)
    return recovered, np.flatnonzero(left)


def likeness(a: Digests, b: Digests) -> np.ndarray:
    """Shared digests by all digests of each pair of texts, from the tables' difference; 1 if both have none."""
    total, apart = a.counts + b.counts, differences(a, b)
    return np.where(total > 0, (total - apart) / np.maximum(total + apart, 1), 1.0)


def fingerprint_texts(d: Digests) -> list[str]:
    """Each text's table as text: the cells' counts, digest sums and half of the check sums."""
    count, total, checks = (x.reshape(d.texts, PARTS * WIDTH) for x in tables(d, WIDTH))
    count, checks = count.astype("<u4"), (checks >> np.uint64(32)).astype("<u4")
    return [base64.b64encode(count[i].tobytes() + total[i].tobytes() + checks[i].tobytes()).decode() for i in range(d.texts)]


def compare(ids: list[int], texts: list[str], following: list[str]) -> pa.RecordBatch:
    """Fingerprints of texts and of their edited forms, and how alike they are to those and to the next text."""
    edited = [t[: len(t) - len(t) // 4] + n[: len(t) // 4] for t, n in zip(texts, following, strict=True)]
    own, changed, after = digests(texts), digests(edited), digests(following)
    return pa.record_batch(
        {
            "doc_id": pa.array(ids, pa.int64()),
            "n_chars": pa.array([len(t) for t in texts], pa.int64()),
            "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
            "fingerprint": fingerprint_texts(own),
            "edited_fingerprint": fingerprint_texts(changed),
            "near_edited": likeness(own, changed),
            "near_next": likeness(own, after),
        }
    )


RESULT = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited form that ends like the next document begins.

    The edited text has its last quarter of characters (rounded down) replaced by the first as many of the
    next document by ascending doc_id; the first document follows the last.  ``docs`` needs doc_id
    and text; other columns are ignored.  A null text counts as empty; rows that share a doc_id are ordered by
    their text; a single document is its own successor.

    Documents are dealt out by ranges of doc_id, so almost every successor is in the same range.  The limits of the
    ranges are fixed before, so every read of a range gives the same documents.  The last document of each
    range meets the first one of the next range in a join of as many rows as there are ranges.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    limits = sorted(set(rows.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.1 / ranges))) or [0.0]
    placed = Bucketizer(splits=[float("-inf"), *limits, float("inf")], inputCol="at", outputCol="in_range").transform(
        rows.withColumn("at", F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf"))))
    )
    placed = placed.select(F.col("in_range").cast("int").alias("part"), "doc_id", "text")
    filled = [row.part for row in placed.select("part").distinct().orderBy("part").collect()]
    if not filled:
        return docs.sparkSession.createDataFrame([], RESULT)
    ordered = placed.repartitionById(len(limits) + 1, "part").sortWithinPartitions("doc_id", "text")

    def inner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts = [], []
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                part = batch.slice(at, CHUNK)
                ids += part["doc_id"].to_pylist()
                texts += part["text"].to_pylist()
                if len(texts) > 1:
                    yield compare(ids[:-1], texts[:-1], texts[1:])
                    ids, texts = ids[-1:], texts[-1:]

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = last = None
        for batch in batches:
            if batch.num_rows:
                head = batch["text"][0].as_py() if last is None else head
                last = batch.slice(batch.num_rows - 1)
        if last is not None:
            yield pa.record_batch({"part": last["part"], "head": [head], "doc_id": last["doc_id"], "text": last["text"]})

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield compare(*(batch.slice(row, 1)[c].to_pylist() for c in ("doc_id", "text", "following")))

    edges = stored(ordered.mapInArrow(ends, "part int, head string, doc_id long, text string"), "range-ends")
    turns = docs.sparkSession.createDataFrame(list(zip(filled, [*filled[1:], filled[0]], strict=True)), "part int, next int")
    heads = edges.select(F.col("part").alias("next"), F.col("head").alias("following"))
    joined = edges.join(F.broadcast(turns), "part").join(heads, "next").select("doc_id", "text", "following")
    return ordered.select("doc_id", "text").mapInArrow(inner, RESULT).unionByName(joined.mapInArrow(across, RESULT))
