"""Shards along a Hilbert curve, so that a filter on any of several columns skips most files.

Each column is cut into cells of about equally many rows, the cells' numbers become one position on a
Hilbert curve, and the rows in that order are cut into runs of equal length.  Neighbours on the curve are
neighbours in every column, so a shard covers a narrow range of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.tables import running_total

#: Bits per column: 32 cells each.
BITS = 5


def hilbert_index(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of each row of cell numbers (one column per dimension).

    Works on whole columns at once: from the highest bit down, each dimension either flips the lower
    bits of the first one or swaps them with its own; a Gray code then gives the bits of the position.
    """
    axes = [cells[:, k].astype(np.int64) for k in range(cells.shape[1])]
    for level in range(bits - 1, 0, -1):
        lower = (1 << level) - 1
        for k in range(len(axes)):
            high = (axes[k] >> level) & 1 == 1
            swap = np.where(high, 0, (axes[0] ^ axes[k]) & lower)
            axes[0] = np.where(high, axes[0] ^ lower, axes[0] ^ swap)
            if k:
                axes[k] = axes[k] ^ swap
    for k in range(1, len(axes)):
        axes[k] = axes[k] ^ axes[k - 1]
    turn = np.zeros(len(cells), dtype=np.int64)
    for level in range(bits - 1, 0, -1):
        turn = np.where((axes[-1] >> level) & 1 == 1, turn ^ ((1 << level) - 1), turn)
    index = np.zeros(len(cells), dtype=np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = (index << 1) | (((axis ^ turn) >> level) & 1)
    return index


def with_ordinal(df: DataFrame, name: str, ordinal: str) -> DataFrame:
    """Add a number that orders the column as its values do: for a text, how many rows have a smaller one; null is least.

    Texts are compared in full.  Each distinct one is counted, and joined back to its rows.
    """
    if dict(df.dtypes)[name] != "string":
        return df.withColumn(ordinal, F.coalesce(F.col(name).cast("double"), F.lit(float("-inf"))))
    counts = df.groupBy(F.col(name).alias("of_value")).agg(F.count("*").alias("rows_of_value"))
    ranks = running_total(counts, "rows_of_value", "of_value").select("of_value", F.col("before").cast("double").alias(ordinal))
    return df.join(ranks, F.col(name).eqNullSafe(F.col("of_value"))).drop("of_value")


def cell(name: str, cuts: list[float]) -> Column:
    """How many of the cuts lie below the column's value."""
    bounds = F.array(*[F.lit(float(x)) for x in sorted(set(cuts))])
    return F.size(F.filter(bounds, lambda bound: bound < F.col(name)))


def hilbert_shards(rows: DataFrame, columns: list[str], shards: int, *ties: str) -> DataFrame:
    """Add hilbert (curve position), shard and slot (from 0 within the shard) to every row.

    Shard sizes differ by one row at most.  ``ties`` order rows of one curve position and should end
    with a key.  Null values come before all others.  With fewer rows than shards some shards are empty.
    """
    numbered = rows
    for i, c in enumerate(columns):
        numbered = with_ordinal(numbered, c, f"_{i}")
    steps = [k / (1 << BITS) for k in range(1, 1 << BITS)]
    cuts = numbered.agg(*[F.percentile_approx(f"_{i}", steps, 10_000) for i in range(len(columns))]).first()
    cells = [cell(f"_{i}", c or [0.0]) for i, c in enumerate(cuts)]
    celled = numbered.select(*rows.columns, *[c.alias(f"cell_{i}") for i, c in enumerate(cells)])
    names, dims = rows.columns, [f"cell_{i}" for i in range(len(columns))]

    def on_curve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index = hilbert_index(np.stack([batch[d].to_numpy() for d in dims], axis=1))
            yield pa.record_batch({c: batch[c] for c in names} | {"hilbert": index, "one": np.ones(len(index), dtype=np.int64)})

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    placed = running_total(celled.mapInArrow(on_curve, f"{kinds}, hilbert long, one long"), "one", "hilbert", *ties)
    total = max(1, placed.count())
    shard = F.expr(f"before * {shards} div {total}")
    start = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("before") - start).drop("before", "one")


def document_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Put every document into a shard by source, language and length.

    ``docs`` needs doc_id, text, lang and source; other columns are ignored.  Returns doc_id, size (bytes
    of the text plus 16 for the record), text_crc32, law ('rows': shard sizes differ by one row at most),
    shard, slot, grown_shard (null: adding a shard deals out anew) and hilbert.  A null text counts as
    empty.  Equal texts with equal source and language lie side by side.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), "lang", "source")
    dealt = hilbert_shards(rows, ["source", "lang", "size"], shards, "text_crc32", "doc_id")
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "hilbert")
