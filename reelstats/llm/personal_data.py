"""Personal data in texts: strict patterns, and boosted trees that judge what looks alike.

Four strict patterns (e-mail addresses, IP addresses, payment cards, phone numbers) always count.  Beside them, a
generator for each kind proposes every span that may be one in a looser form, such as a number without its plus sign
or an address with its at sign spelled out; proposals may overlap.  Gradient-boosted trees for each kind score them by
format and context.  They learn from a sample of the corpus in which the strictly matched spans were rewritten into
looser forms, so what is right is known.  Of proposals above the kind's threshold, the best that don't overlap are added.
"""

from __future__ import annotations

import random
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Documents with a digit or an at sign that training looks at, at most.
SAMPLE = 4000
#: Proposals of these documents that training uses, at most, and examples of a kind that it needs.
PROPOSALS, LEAST_EXAMPLES = 100_000, 20
#: Least share of right ones among accepted spans of the texts kept aside; real data that isn't marked counts as wrong there.
PRECISION = 0.8

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_AT_SIGN = re.compile(r"\x20?(?:@|\(at\)|\[at\])\x20?")
_DIGITS = re.compile("[0-9]+")
#: What may stand between the digits of one number, and the forms that a dot in an IP address takes.
_GAP, _DOTS = re.compile(r"[\x20()./-]{1,3}"), (".", "[.]", " . ")
_BREAKS = frozenset(" \t\n\r\f\v@<>()[]")
_CONTEXT = ("mail", "phone", "tel", "call", "card", "contact", "ip")
#: Longest local part and domain of an e-mail address, and most groups of digits in one number.
_LOCAL_CHARS, _DOMAIN_CHARS, _GROUPS = 64, 255, 9
_MARKED = re.compile("[0-9@]")

Span = tuple[str, int, int]


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost e-mail addresses, found from each at sign outwards so that long runs of letters cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def strict_spans(text: str) -> list[Span]:
    """All spans of the strict patterns, by kind and start; spans of different kinds may overlap."""
    if not _MARKED.search(text):
        return []
    found: list[Span] = [("email", a, b) for a, b in emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def address_proposals(text: str) -> Iterator[Span]:
    """Whatever stands around an at sign, also a spelled-out one, as far as an address can reach."""
    for sign in _AT_SIGN.finditer(text):
        start, end = sign.span()
        while start > max(0, sign.start() - _LOCAL_CHARS) and text[start - 1] not in _BREAKS:
            start -= 1
        while end < min(len(text), sign.end() + _DOMAIN_CHARS) and text[end] not in _BREAKS:
            end += 1
        end = sign.end() + len(text[sign.end() : end].rstrip(".,;:!?'\""))
        if start < sign.start() and end > sign.end():
            yield "email", start, end


def number_proposals(text: str) -> Iterator[Span]:
    """Every run of neighbouring groups of digits that has as many digits as an IP address, a card or a phone number."""
    groups = [m.span() for m in _DIGITS.finditer(text)]
    for i, (start, _) in enumerate(groups):
        digits, dotted = 0, True
        for j in range(i, min(len(groups), i + _GROUPS)):
            a, end = groups[j]
            if j > i:
                gap = text[groups[j - 1][1] : a] if a - groups[j - 1][1] <= 3 else ""
                dotted = dotted and gap in _DOTS
                if not (dotted or _GAP.fullmatch(gap)):
                    break
            digits += end - a
            dotted = dotted and end - a <= 3
            if digits > 19:
                break
            if dotted and j == i + 3:
                yield "ip", start, end
            if digits >= 13:
                yield "card", start, end
            if 7 <= digits <= 15:
                yield "phone", start - (start > 0 and text[start - 1] in "+("), end


def proposals(text: str) -> list[Span]:
    """Spans that may be personal data; they may overlap.  Their number grows with the text's at signs and groups of digits."""
    return [*address_proposals(text), *number_proposals(text)]


def features(text: str, start: int, end: int) -> list[float]:
    """Format and context of a span."""
    own = text[start:end]
    groups = [len(g) for g in _DIGITS.findall(own[:400])] or [0]
    left, right = text[max(0, start - 3) : start], text[end : end + 3]
    around = text[max(0, start - 24) : start].lower()
    digits = "".join(c for c in own if "0" <= c <= "9")
    return [
        len(own), sum(groups), len(groups), max(groups), min(groups), groups[0], groups[-1], own.count("."), own.count("-"), own.count(" "), own.count("/"), own.count("("),
        float(len(digits) == sum(groups) and passes_luhn(digits)), float(digits[:1] == "0"), float(ord(digits[0]) - 48 if digits else -1), float("." in own[-8:]),
        float(left[-1:].isalnum()), float(right[:1].isalnum()), float(any("0" <= c <= "9" for c in left)), float(any("0" <= c <= "9" for c in right)),
        *[float(w in around) for w in _CONTEXT],
    ]


def loosened(kind: str, own: str, rng: random.Random) -> list[str]:
    """A strictly matched span in a form that the strict patterns don't know; two forms stand side by side."""
    if kind == "email":
        return [own.replace("@", rng.choice([" (at) ", "(at)", " [at] ", " @ "]))]
    if kind == "ip":
        return [own.replace(".", rng.choice(_DOTS[1:]))]
    if kind == "card":
        digits, mark = re.sub("[^0-9]", "", own), rng.choice("./ ")
        numbers = [digits]
        if mark == " ":  # a neighbour makes both look like one number too long for a card
            other = "".join(rng.choices("0123456789", k=len(digits) - 1))
            numbers.append(next(other + last for last in "0123456789" if passes_luhn(other + last)))
        width = rng.choice([4, 4, len(digits)])
        return [mark.join(n[at : at + width] for at in range(0, len(n), width)) for n in numbers]
    return [rng.choice(["", "00"]) + own[1:]]


def rewritten(text: str) -> tuple[str, set[Span]]:
    """The text with its strict spans in looser forms, and where these stand now."""
    rng = random.Random(zlib.crc32(text.encode()))
    out, size, free, where = [], 0, 0, set()
    for kind, start, end in sorted(strict_spans(text), key=lambda s: (s[1], -s[2])):
        if start >= free:
            out.append(text[free:start])
            size += start - free
            for i, new in enumerate(loosened(kind, text[start:end], rng)):
                out.append(" " * (i > 0) + new)
                size += len(out[-1])
                where.add((kind, size - len(new), size))
            free = end
    return "".join([*out, text[free:]]), where


@dataclass
class Trees:
    """Boosted trees of depth two over feature cuts: (feature, cut) of the root and both branches, four leaf values."""

    nodes: list[tuple[list[tuple[int, float]], np.ndarray]]
    start: float
    threshold: float = np.inf

    def odds(self, x: np.ndarray) -> np.ndarray:
        out = np.full(len(x), self.start)
        for splits, leaves in self.nodes:
            out += leaves[leaf_of(x, splits)]
        return out


def leaf_of(x: np.ndarray, splits: list[tuple[int, float]]) -> np.ndarray:
    (f, cut), left, right = splits
    high = x[:, f] > cut
    lower = np.where(high, x[:, right[0]] > right[1], x[:, left[0]] > left[1])
    return 2 * high + lower


def best_split(x: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> tuple[int, float]:
    """The feature and cut that lower the loss most."""
    best, found = -1.0, (0, np.inf)
    for f in range(x.shape[1]):
        for cut in np.unique(np.quantile(x[:, f], np.linspace(0, 1, 17), method="lower"))[:-1] if len(x) else ():
            high = x[:, f] > cut
            g, h = slope[high].sum(), curve[high].sum()
            gain = g * g / (h + 1) + (slope.sum() - g) ** 2 / (curve.sum() - h + 1)
            if gain > best:
                best, found = gain, (f, float(cut))
    return found


def boost(x: np.ndarray, y: np.ndarray, rounds: int = 30, rate: float = 0.3) -> Trees:
    """Fit trees to the logistic loss, each to what the ones before it leave."""
    mean = np.clip(y.mean(), 0.01, 0.99)
    trees = Trees([], float(np.log(mean / (1 - mean))))
    odds = trees.odds(x)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-odds))
        slope, curve = y - p, p * (1 - p)
        root = best_split(x, slope, curve)
        high = x[:, root[0]] > root[1]
        splits = [root, *(best_split(x[side], slope[side], curve[side]) for side in (~high, high))]
        leaf = leaf_of(x, splits)
        leaves = rate * np.bincount(leaf, slope, 4) / (np.bincount(leaf, curve, 4) + 1)
        trees.nodes.append((splits, leaves))
        odds += leaves[leaf]
    return trees


class Taken:
    """Stretches of a text that are taken, none overlapping another."""

    def __init__(self, spans: list[Span]):
        self.stretches: list[tuple[int, int]] = []
        for _, start, end in sorted(spans, key=lambda s: s[1]):
            if self.stretches and start < self.stretches[-1][1]:
                self.stretches[-1] = (self.stretches[-1][0], max(end, self.stretches[-1][1]))
            else:
                self.stretches.append((start, end))

    def touches(self, start: int, end: int) -> bool:
        at = bisect_left(self.stretches, (end,))
        return at > 0 and self.stretches[at - 1][1] > start

    def add(self, start: int, end: int) -> None:
        insort(self.stretches, (start, end))


def without_overlaps(texts: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Places of the spans that touch no earlier one in the same text."""
    taken: dict[int, Taken] = {}
    kept = []
    for i, (text, start, end) in enumerate(zip(texts.tolist(), starts.tolist(), ends.tolist(), strict=True)):
        own = taken.setdefault(text, Taken([]))
        if not own.touches(start, end):
            own.add(start, end)
            kept.append(i)
    return np.array(kept, dtype=int)


def learned_trees(docs: DataFrame, sample: int) -> dict[str, Trees]:
    """Trees and a threshold for each kind, fitted on proposals in a bounded sample of documents.

    A kind with few examples has none.  Tasks rewrite the texts and describe the proposals; only numbers are collected.
    """
    chosen = docs.where(F.col("text").rlike("[0-9@]")).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch["text"].to_pylist():
                text, where = rewritten(text)
                found = proposals(text)
                if found:
                    own = zlib.crc32(text.encode())
                    yield pa.record_batch(
                        {
                            "kind": [s[0] for s in found], "right": [s in where for s in found], "text_number": pa.array([own] * len(found), pa.int64()),
                            "place": pa.array([s[1] for s in found], pa.int64()), "end": pa.array([s[2] for s in found], pa.int64()), "x": pa.array([[float(v) for v in features(text, *s[1:])] for s in found], pa.list_(pa.float64())),
                        }
                    )

    described = docs.join(F.broadcast(chosen.distinct()), "doc_id").select("text").mapInArrow(describe, "kind string, right boolean, text_number long, place long, end long, x array<double>")
    rows = described.orderBy(F.xxhash64("text_number", "place"), "x", "kind").limit(PROPOSALS).toArrow()
    kinds, right, aside = np.array(rows["kind"].to_pylist()), np.array(rows["right"].to_pylist(), dtype=float), rows["text_number"].to_numpy() % 4 == 0
    texts, starts, ends = (rows[name].to_numpy() for name in ("text_number", "place", "end"))
    every = np.array(rows["x"].to_pylist(), dtype=float)
    out = {}
    for kind in KINDS:
        own = kinds == kind
        if right[own & ~aside].sum() < LEAST_EXAMPLES or not right[own & aside].any():
            continue
        trees = boost(every[own & ~aside], right[own & ~aside])
        order = np.flatnonzero(own & aside)
        odds = trees.odds(every[order])
        order, odds = order[np.argsort(-odds, kind="stable")], np.sort(odds)[::-1]
        best = without_overlaps(texts[order], starts[order], ends[order])
        odds, good = odds[best], right[order[best]]
        hits, accepted = np.cumsum(good), np.arange(1, len(good) + 1)
        last = np.r_[odds[1:] != odds[:-1], True]  # equal odds are accepted together
        # The best balance of what is found and what is right, by the harmonic mean of both shares.
        balance = np.where(last, 2 * hits / (accepted + right[own & aside].sum()), 0)
        cut = int(balance.argmax())
        trees.threshold = float(odds[cut]) if hits[cut] >= PRECISION * accepted[cut] else np.inf
        out[kind] = trees
    return out


def added_spans(text: str, strict: list[Span], trees: dict[str, Trees]) -> list[Span]:
    """The best proposals that the trees accept; none touches a strict span or another one."""
    taken = Taken(strict)
    by_kind: dict[str, list[Span]] = {kind: [] for kind in trees}
    for span in proposals(text) if trees else ():
        if span[0] in trees and not taken.touches(*span[1:]):
            by_kind[span[0]].append(span)
    accepted = []
    for kind, spans in by_kind.items():
        if spans:
            margins = trees[kind].odds(np.array([features(text, *s[1:]) for s in spans])) - trees[kind].threshold
            accepted += [(-margin, *span) for margin, span in zip(margins.tolist(), spans, strict=True) if margin >= 0]
    out = []
    for _, kind, start, end in sorted(accepted):
        if not taken.touches(start, end):
            taken.add(start, end)
            out.append((kind, start, end))
    return out


def personal_data(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """All personal data in every document.

    ``docs`` needs doc_id and text; other columns are ignored.  Returns doc_id, strict and added (arrays of kind,
    start and end; characters, end exclusive; by kind, then start) and redacted, the text with each span replaced
    by its kind in brackets.  A null text counts as empty and has no spans.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    trees = learned_trees(rows, sample)
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    as_rows = lambda spans: [dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                strict, added, redacted = [], [], []
                for text in part["text"].to_pylist():
                    base = strict_spans(text)
                    more = sorted(added_spans(text, base, trees), key=lambda s: (KINDS.index(s[0]), s[1]))
                    strict.append(as_rows(base))
                    added.append(as_rows(more))
                    redacted.append(redact(text, base + more))
                yield pa.record_batch({"doc_id": part["doc_id"], "strict": pa.array(strict, span), "added": pa.array(added, span), "redacted": pa.array(redacted, pa.string())})

    kind = "array<struct<kind:string,start:int,end:int>>"
    return rows.mapInArrow(find, f"doc_id long, strict {kind}, added {kind}, redacted string")


def redact(text: str, spans: list[Span]) -> str:
    """The text with spans replaced by their kind; of overlapping spans the first one names all they cover."""
    out, free = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= free:
            out += [text[free:start], f"[{kind}]"]
        free = max(free, end)
    return "".join([*out, text[free:]])


def personal_data_digests(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Counts and a digest of the strict spans, all spans as text, and the redacted text of every document."""
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    order = F.array(*[F.lit(k) for k in KINDS])
    found = personal_data(docs, sample)
    both = F.array_sort(F.transform(F.concat("strict", "added"), lambda s: F.struct(F.array_position(order, s["kind"]).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    counts = [F.expr(f"size(filter(strict, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(written(F.col("strict")), 256).alias("base_sha256"), written(both).alias("spans"), "redacted")
