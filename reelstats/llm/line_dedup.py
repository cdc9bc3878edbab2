"""Remove passages that occurred before, in this document or an earlier one, wherever in a text they begin.

Winnowing over line hashes.  Copies of a passage may be broken into lines differently, so a line here is a fixed
number of words, and one begins at every word.  NumPy chooses the fingerprints of each text; all else is
DataFrame operations:

1. Every text becomes an array of hashes of the words from each place on.  Of all lines in a window the one whose
   first words have the smallest hash is chosen, and the hash of that whole line is a fingerprint.  So a repeated
   passage as long as a window and a line is sure to share one with its earlier occurrence.
2. A fingerprint carries hashes of the words around it, a few words each, as far as the window reaches.  That
   leads to the next fingerprint or to the end of the passage.
3. A place is compared with the first one, by doc_id and word, that has the same fingerprint and enough of the same words
   around it, so a common line doesn't hide a passage that began to repeat later.
4. Matches that touch make one run.  Runs that are long enough go; the original stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.setsketch import multiplier
from reelstats.llm.tables import stored
from reelstats.llm.words import Texts, mix, slices

#: A cut where a word begins leaves each word with the white space after it.
WORD_START = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"
#: What tells documents apart: rows that repeat both are one document.
KEY = ["doc_id", "text_hash"]
#: A hash and its place share one number, the place in the lower bits.
PLACE = (1 << 28) - 1
#: Hashes of the steps around a line, four in each number, the nearest in the lowest bits.
AROUND = ["before", "far_before", "after", "far_after"]


@dataclass
class Lengths:
    """Words of a line and lines of a window, both powers of two."""

    line: int
    window: int

    @property
    def step(self) -> int:
        """Words of one step of an extension: eight steps reach as far as a window."""
        return max(1, self.window // 8)

    @property
    def sure(self) -> int:
        """Words of the shortest passage that always has a fingerprint."""
        return self.line + self.window - 1


def lengths(min_words: int) -> Lengths:
    """A line and a window that find every passage of ``min_words`` words, which are 12 at least."""
    below = lambda n: 1 << max(0, n.bit_length() - 1)
    line = below(min_words // 3)
    return Lengths(line, below(min_words - line + 1))


def summed(values: np.ndarray, size: int, apart: int = 1) -> np.ndarray:
    """One hash of the ``size`` values from each place on, taken ``apart`` places from each other."""
    out = values.copy()
    for k in range(1, size):
        out[: len(out) - k * apart] += values[k * apart :] * multiplier(k)
    return mix(out)


def window_minima(texts: Texts, n: Lengths) -> dict[str, np.ndarray]:
    """Text, place, fingerprint and surroundings of the chosen lines; places count words from 0.

    Zeros stand before and after each text's words, so that copies match up to their first and last word.
    """
    counts = np.diff(texts.first)
    margin = 2 * n.window + n.line
    owner = texts.owner
    words = np.zeros(len(owner) + (len(texts) + 1) * margin, dtype=np.uint64)
    at = np.arange(len(owner)) + owner * margin + n.window
    words[at] = texts.hashes(texts.prefix_sums(folded=False), texts.starts, texts.ends)
    steps = summed(words, n.step)
    least, size = (steps & ~np.uint64(PLACE)) | np.arange(len(steps), dtype=np.uint64), 1
    while size < n.window:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    whole = np.arange(len(owner)) - texts.first[owner] <= counts[owner] - n.sure
    chosen = np.unique(least[at[whole]] & np.uint64(PLACE)).astype(np.int64)
    text = owner[np.searchsorted(at, chosen)]
    lines = summed(steps, n.line // n.step, n.step)
    around = lambda first, apart: sum((steps[chosen + first + k * apart] & np.uint64(0xFFFF)) << np.uint64(16 * k) for k in range(4)).astype(np.int64)
    blank = texts.starts[texts.first[text]] > texts.offsets[text]  # white space before the first word is cut off as a word
    return {
        "text": text,
        "fingerprint": lines[chosen].astype(np.int64),
        "place": chosen - at[texts.first[text]] + blank,
        "left": np.minimum(at[texts.first[text]] + counts[text] - chosen, n.line + n.window).astype(np.int32),
        "before": around(-n.step, -n.step),
        "far_before": around(-5 * n.step, -n.step),
        "after": around(n.line, n.step),
        "far_after": around(n.line + 4 * n.step, n.step),
    }


def fingerprints(docs: DataFrame, n: Lengths) -> DataFrame:
    """(doc_id, text_hash, fingerprint, place, left) of every text's chosen lines, with 16 bits for each step around them.

    ``left`` counts the words from the place to the end of the text, as far as an extension may reach.
    """

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch["text"]):
                found = window_minima(texts, n) if len(texts.starts) else None
                if found:
                    rows = pa.array(found.pop("text") + at)
                    yield pa.record_batch({k: batch[k].take(rows) for k in KEY} | found)

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        choose, "doc_id long, text_hash long, fingerprint long, place long, left int, before long, far_before long, after long, far_after long"
    )


def steps_around(side: str, count: int) -> list[Column]:
    """The first ``count`` of the eight steps to a side."""
    near, far = min(count, 4), max(0, count - 4)
    first = lambda name, steps: F.col(name) if steps == 4 else F.col(name).bitwiseAND(F.lit((1 << 16 * steps) - 1))
    return [first(name, steps) for name, steps in ((side, near), (f"far_{side}", far)) if steps]


def extension(side: str, n: Lengths) -> Column:
    """Words by which a match extends to a side: all steps up to the first that differs."""

    def equal(name: str) -> Column:
        differs = F.col(name).bitwiseXOR(F.col(f"original.{name}"))
        found = F.when(differs == 0, 4)
        for steps in (3, 2, 1):
            found = found.when(differs.bitwiseAND(F.lit((1 << 16 * steps) - 1)) == 0, steps)
        return found.otherwise(0)

    return (equal(side) + F.when(equal(side) == 4, equal(f"far_{side}")).otherwise(0)) * n.step


def first_place(keys: list[str], *carried: str) -> Column:
    """The first place, by doc_id and word, of those with the same values of the keys."""
    return F.first(F.struct(*KEY, "place", *carried)).over(Window.partitionBy(*keys).orderBy(*KEY, "place"))


def ways_to_match(places: DataFrame, steps: int, compared: Column | None = None) -> DataFrame:
    """Places once for each way to deal ``steps`` equal steps to both sides, with a hash of these steps as ``way``.

    One side always has the larger part.  Where that is all four near steps or more, places whose near steps on that
    side are their own can't match and are left out.  Places that aren't ``compared`` stay once, without a way.
    """
    compared = F.lit(True) if compared is None else compared
    shares = {side: F.count_if(compared).over(Window.partitionBy("fingerprint", side)) > 1 for side in ("before", "after")}
    marked = places.withColumns({f"shares_{side}": shared for side, shared in shares.items()})
    ways = []
    for k in range(steps + 1):
        way = F.xxhash64("fingerprint", F.lit(k), *steps_around("before", k), *steps_around("after", steps - k))
        side = "before" if k >= steps - k else "after"
        ways.append(F.when(F.col(f"shares_{side}"), way) if max(k, steps - k) >= 4 else way)
    own = F.when(compared, F.array_compact(F.array(*ways))).otherwise(F.array(F.lit(None).cast("long")))
    return marked.withColumn("way", F.explode(own)).drop("shares_before", "shares_after")


def matches_of(found: DataFrame, n: Lengths, least: int) -> DataFrame:
    """(doc_id, text_hash, first, end) of what equals an earlier passage around a fingerprint, ``least`` words or more.

    The first place of a fingerprint may share only its line, and a later one the whole passage.  So places are
    compared with the first that has the same steps around the line, for every way to deal the steps that a
    passage has at least to both sides.  Places that are equal in all steps need one comparison.

    Fingerprints outweigh the texts, so they are dealt out once: all windows before the table is written have the
    fingerprint among their keys.
    """
    often = F.count("*").over(Window.partitionBy("fingerprint"))
    shared = found.withColumn("places", often).where("places > 1").drop("places")
    shared = shared.withColumn("original", first_place(["fingerprint", *AROUND]))
    alike = Window.partitionBy("fingerprint", *AROUND).orderBy(*KEY, "place")
    shared = shared.withColumn("turn", F.row_number().over(alike))
    ways = ways_to_match(shared, min(8, -(-(least - n.line) // n.step)), F.col("turn") == 1)
    # A place with a way needs the steps around it, and one without its original.
    needed = {c: F.when(F.col("way").isNotNull(), F.col(c)) for c in AROUND} | {"original": F.when(F.col("way").isNull(), F.col("original"))}
    places = stored(ways.withColumns(needed).drop("fingerprint", "turn"), "shared-places")
    copies = places.where("way IS NULL").withColumns({"back": F.lit(n.window), "onward": F.lit(n.line + n.window)})
    partly = places.where("way IS NOT NULL").withColumn("original", first_place(["way"], *AROUND))
    partly = partly.withColumns({"back": extension("before", n), "onward": extension("after", n) + n.line})
    columns = [*KEY, "place", "left", "original.doc_id", "original.text_hash", "original.place", "back", "onward"]
    names = [*KEY, "place", "left", "from_doc", "from_text", "from_place", "back", "onward"]
    both = copies.select(*columns).toDF(*names).unionByName(partly.select(*columns).toDF(*names))
    same = (F.col("doc_id") == F.col("from_doc")) & (F.col("text_hash") == F.col("from_text"))
    return (
        both.where(F.struct(*KEY, "place") > F.struct("from_doc", "from_text", "from_place"))
        .withColumn("onward", F.least("onward", "left"))
        .where(F.least("back", "place") + F.col("onward") >= least)
        .select(*KEY, F.greatest(F.col("place") - F.col("back"), F.when(same, F.col("from_place") + F.col("onward")), F.lit(0)).alias("first"), (F.col("place") + F.col("onward")).alias("end"))
        .where("end > first")
        .distinct()
    )


def repeated_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, text_hash, runs): the words to remove, as sorted (first, end), for documents that have any."""
    n = lengths(min_words)
    least = min_words - 2 * (n.step - 1)
    matches = matches_of(fingerprints(docs, n), n, min(least, n.line + n.window))
    document = Window.partitionBy(*KEY).orderBy("first", "end")
    reached = F.max("end").over(document.rowsBetween(Window.unboundedPreceding, -1))
    opened = matches.withColumn("opens", F.coalesce(F.col("first") > reached, F.lit(True)).cast("int")).withColumn("run", F.sum("opens").over(document))
    runs = opened.groupBy(*KEY, "run").agg(F.min("first").alias("first"), F.max("end").alias("end"))
    long_enough = runs.where(F.col("end") - F.col("first") >= least)
    return long_enough.groupBy(*KEY).agg(F.sort_array(F.collect_list(F.struct("first", "end"))).alias("runs"))


def without_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Documents without passages of at least ``min_words`` words that occurred before.

    ``docs`` needs doc_id and text; all columns are returned, with the text cut, and removed_words.  Earlier
    means a smaller doc_id, or further up in the same document.  Words are compared exactly, the white space between
    them isn't; a removed word takes the white space after it along.  Edges are found in steps of an eighth of
    ``min_words`` or less (4 words for 50): up to 3 words may stay at either end of a passage, and a passage
    may be shorter than ``min_words`` by as much.  A document that consists of earlier passages keeps its row with
    an empty text.  A null text stays null, texts without repetition stay as they are to the byte, and rows
    that repeat doc_id and text are one document.
    """
    keyed = [F.col("doc_id").cast("long").alias("doc_id"), "text"]
    found = repeated_runs(docs.select(*keyed).dropna(), min_words)
    marked = docs.select(F.struct("*").alias("row"), keyed[0], F.xxhash64("text").alias("text_hash")).join(found, KEY, "left")
    cut = marked.withColumn("words", F.when(F.col("runs").isNotNull(), F.split("row.text", WORD_START)))

    def between(i: Column) -> Column:
        start = F.coalesce(F.get("runs", i - 1)["end"], F.lit(0))
        return F.slice("words", start + 1, F.greatest(F.coalesce(F.get("runs", i)["first"], F.size("words")) - start, F.lit(0)))

    kept = cut.withColumn("kept", F.flatten(F.transform(F.sequence(F.lit(0), F.size("runs")), between)))
    text = F.when(F.col("runs").isNull(), F.col("row.text")).otherwise(F.array_join("kept", ""))
    own = [text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns if c != "removed_words"]
    return kept.select(*own, F.coalesce(F.size("words") - F.size("kept"), F.lit(0)).alias("removed_words"))
