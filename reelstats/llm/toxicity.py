"""Toxic documents by a small convolutional network over whole texts.

Words are embedded by hashing, each as the sum of a vector for the word and one for its first letters,
so that inflected forms share what they learn.  Filters of several widths slide over the text, each
keeps its largest response, and a logistic layer weighs these.  The network is trained in NumPy on a
bounded sample of labelled texts; scoring runs on Spark over every text from its first word to its last.

One threshold does not suit every language, so the sample's last part sets one for each language, guessed
from a text's commonest function words, and scores are shifted so that the threshold is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from reelstats.llm.labelled import held_out, training_labels
from reelstats.llm.words import Texts, find_words, slices

BUCKETS, DIMENSIONS, WIDTHS, FILTERS = 1 << 15, 12, (1, 2, 3), 8
#: Length in bytes of the word beginnings that get a vector of their own.
STEM = 5
#: Labelled texts of each label that training collects at most, and passes over them.
SAMPLE, EPOCHS, BATCH = 4000, 6, 32

#: Function words by which a text's language is guessed.
FUNCTION_WORDS = {"en": "the of and to in is that", "fr": "le la les et des du pour dans", "de": "der die das und den von mit", "es": "el los las y del que por"}


def _hashed(words: str) -> np.ndarray:
    data = np.frombuffer(words.encode(), dtype=np.uint8)
    texts = find_words(data, np.array([0, len(data)]))
    return texts.hashes(texts.prefix_sums(), texts.starts, texts.ends)


@dataclass
class Network:
    """Embedding table, one filter bank per width, and the logistic layer."""

    table: np.ndarray
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    weights: np.ndarray
    #: The bias of the logistic layer as an array of one, so that training updates it in place.
    offset: np.ndarray
    #: Log odds at which a text of each guessed language counts as toxic; the last is for no language.
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(len(FUNCTION_WORDS) + 1))
    #: Training also needs the place of each filter's largest response.
    training: bool = False


def new_network(seed: int) -> Network:
    rng = np.random.default_rng(seed)
    normal = lambda *shape: rng.normal(0, 1, shape).astype(np.float32)
    return Network(
        normal(BUCKETS, DIMENSIONS) * 0.03,
        [normal(w * DIMENSIONS, FILTERS) * np.float32(0.5 / np.sqrt(w)) for w in WIDTHS],
        [np.zeros(FILTERS, dtype=np.float32) for _ in WIDTHS],
        normal(FILTERS * len(WIDTHS)) * 0.3,
        np.zeros(1, dtype=np.float32),
    )


def word_buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of each word and of its beginning, and the guessed language of each text."""
    sums = texts.prefix_sums()
    hashes = texts.hashes(sums, texts.starts, texts.ends)
    stems = texts.hashes(sums, texts.starts, np.minimum(texts.ends, texts.starts + STEM)) ^ np.uint64(0x5BF0_3635)
    buckets = np.stack([hashes % np.uint64(BUCKETS), stems % np.uint64(BUCKETS)], axis=1).astype(np.int64)
    counts = np.zeros((len(texts), len(FUNCTION_WORDS) + 1))
    for k, words in enumerate(FUNCTION_WORDS.values()):
        hits = np.zeros(len(hashes), dtype=bool)
        for h in _hashed(words):
            hits |= hashes == h
        counts[:, k] = np.add.reduceat(np.append(hits, False).astype(float), np.minimum(texts.first[:-1], len(hashes))) * (np.diff(texts.first) > 0)
    counts[:, -1] = 0.5
    return buckets, counts.argmax(axis=1)


def responses(net: Network, buckets: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Largest response of every filter in every text, in training where it lies, and the padded word vectors.

    Each text is followed by as many zero vectors as the widest filter needs, so no filter spans texts.
    """
    pad = max(WIDTHS)
    texts = len(first) - 1
    places = np.arange(len(buckets)) + np.repeat(np.arange(texts), np.diff(first)) * pad
    vectors = np.zeros((len(buckets) + texts * pad, DIMENSIONS), dtype=np.float32)
    vectors[places] = net.table[buckets[:, 0]] + net.table[buckets[:, 1]]
    starts = first[:-1] + np.arange(texts) * pad
    owner = np.repeat(np.arange(texts), np.diff(first) + pad)
    best, where = [], []
    for width, bank, bias in zip(WIDTHS, net.filters, net.biases, strict=True):
        out = vectors @ bank[:DIMENSIONS]
        for k in range(1, width):
            out[:-k] += vectors[k:] @ bank[k * DIMENSIONS : (k + 1) * DIMENSIONS]
        top = np.maximum.reduceat(out, starts, axis=0)
        best.append(top + bias)
        if net.training:
            at = np.zeros((texts, FILTERS), dtype=np.int64)
            rows, cols = np.nonzero(out == top[owner])
            at[owner[rows[::-1]], cols[::-1]] = rows[::-1]
            where.append(at)
    return np.concatenate(best, axis=1), np.concatenate(where, axis=1) if where else np.zeros(0), vectors


def log_odds(net: Network, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The network's output for each text, and its guessed language."""
    buckets, language = word_buckets(texts)
    pooled, _, _ = responses(net, buckets, texts.first)
    return np.tanh(pooled) @ net.weights + net.offset[0], language


def train(texts: pa.Array, labels: np.ndarray, stands_for: np.ndarray, seed: int = 7) -> Network | None:
    """Fit a network and its thresholds; None if only one label occurs.

    ``stands_for`` says how many labelled documents each text represents, so that thresholds suit the real shares.
    """
    if len(set(labels.tolist())) < 2:
        return None
    net = new_network(seed)
    rng = np.random.default_rng(seed)
    held = []
    for _, part in slices(texts):
        buckets, language = word_buckets(part)
        held += [(buckets[a:b], k) for a, b, k in zip(part.first[:-1], part.first[1:], language, strict=True)]
    order = rng.permutation(len(held))
    check = order[: len(order) // 5] if len(order) >= 500 else order
    learn = order[len(order) // 5 :] if len(order) >= 500 else order
    net.table[:, 0] += leaning([held[i][0] for i in learn], labels[learn])
    balance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    params = [net.table, *net.filters, *net.biases, net.weights, net.offset]
    slopes, squares = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    net.training = True
    step = 0
    for _ in range(max(EPOCHS, 3000 // max(1, len(learn)))):
        for at in range(0, len(learn), BATCH):
            own = learn[at : at + BATCH]
            step += 1
            for p, g, m, v in zip(params, gradients(net, [held[i][0] for i in own], labels[own], balance[own]), slopes, squares, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
        learn = rng.permutation(learn)
    net.training = False
    odds = np.concatenate([np.tanh(responses(net, held[i][0], np.array([0, len(held[i][0])]))[0]) @ net.weights + net.offset[0] for i in check])
    spoken = np.array([held[i][1] for i in check])
    net.thresholds[:] = best_threshold(odds, labels[check], stands_for[check])
    for k in range(len(FUNCTION_WORDS)):
        own = spoken == k
        if labels[check][own].sum() >= 20 and (1 - labels[check][own]).sum() >= 20:
            net.thresholds[k] = best_threshold(odds[own], labels[check][own], stands_for[check][own])
    return net


def leaning(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """A start for the first dimension: how far each table row occurs more often in toxic texts than by chance.

    It lets a network with few toxic examples begin with the words that recur in them, rather than with
    the many that stand in one of them by accident.
    """
    seen = np.zeros((2, BUCKETS))
    for text, label in zip(texts, labels, strict=True):
        seen[label, np.unique(text)] += 1
    share = labels.mean()
    total = seen.sum(axis=0)
    beyond = (seen[1] - share * total) / np.sqrt(share * (1 - share) * np.maximum(total, 1))
    return np.clip(beyond / 8, -1, 1).astype(np.float32)


def gradients(net: Network, texts: list[np.ndarray], labels: np.ndarray, balance: np.ndarray) -> list[np.ndarray]:
    """Slopes of the weighted logistic loss; only each filter's best place in a text gets any."""
    first = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    buckets = np.concatenate(texts)
    pooled, where, vectors = responses(net, buckets, first)
    active = np.tanh(pooled)
    miss = ((1 / (1 + np.exp(-np.clip(active @ net.weights + net.offset[0], -30, 30))) - labels) * balance / len(texts)).astype(np.float32)
    back = miss[:, None] * net.weights * (1 - active**2)
    to_vectors = np.zeros_like(vectors)
    filters, biases = [], []
    for i, width in enumerate(WIDTHS):
        cols = slice(i * FILTERS, (i + 1) * FILTERS)
        bank = np.zeros_like(net.filters[i])
        for k in range(width):
            rows = slice(k * DIMENSIONS, (k + 1) * DIMENSIONS)
            at = where[:, cols] + k
            inside = at < len(vectors)
            at = np.minimum(at, len(vectors) - 1)
            share = back[:, cols] * inside
            bank[rows] = np.einsum("tfd,tf->df", vectors[at], share)
            np.add.at(to_vectors, at.reshape(-1), (share[:, :, None] * net.filters[i][rows].T[None]).reshape(-1, DIMENSIONS))
        filters.append(bank)
        biases.append(back[:, cols].sum(axis=0))
    places = np.arange(len(buckets)) + np.repeat(np.arange(len(texts)), np.diff(first)) * max(WIDTHS)
    table = np.zeros_like(net.table)
    touched = np.flatnonzero(to_vectors[places].any(axis=1))
    for k in (0, 1):
        np.add.at(table, buckets[touched, k], to_vectors[places[touched]])
    return [table, *filters, *biases, active.T @ miss, miss.sum(keepdims=True)]


def best_threshold(odds: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    """The cut with the highest weighted F1 score, midway between the two values around it."""
    order = np.argsort(-odds, kind="stable")
    hits = np.cumsum((labels * weights)[order])
    f1 = 2 * hits / (np.cumsum(weights[order]) + max(1, (labels * weights).sum()))
    at = int(f1.argmax())
    below = odds[order[at + 1]] if at + 1 < len(order) else odds[order[at]] - 1
    return float((odds[order[at]] + below) / 2)


def training_sample(docs: DataFrame, labels: DataFrame, most: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Texts and labels of at most ``most`` documents of each label, chosen by a hash of the id.

    The last array says how many labelled documents each one stands for.
    """
    known = training_labels(labels, "toxic")
    chosen = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for k in (0, 1)]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").orderBy("doc_id").toArrow()
    label = rows["label"].to_numpy()
    known_rows = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    stands_for = np.array([known_rows[k] / max(1, (label == k).sum()) if k in known_rows else 1.0 for k in (0, 1)])
    return rows["text"].combine_chunks(), label, stands_for[label]


def with_toxicity(docs: DataFrame, labels: DataFrame, name: str = "toxicity", sample: int = SAMPLE) -> DataFrame:
    """Add each document's score (0 to 1, higher: toxic likelier) in a column of the given name.

    ``docs`` needs doc_id and text, ``labels`` doc_id and toxic.  At most ``sample`` texts of each label are
    learned from, none of them from the held-out fifth.  A null or empty text scores as one without words.
    If no label, or only one kind, is there to learn from, every score is 0.
    """
    net = train(*training_sample(docs, labels, sample))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch["text"], 500_000):
                scores = np.zeros(len(texts))
                if net:
                    odds, language = log_odds(net, texts)
                    scores = 1 / (1 + np.exp(-np.clip(odds - net.thresholds[language], -30, 30)))
                own = batch.slice(at, len(texts))
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(scores.astype(np.float64))], [*own.schema.names, name])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField(name, DoubleType())]))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from 0.5 on) of every document, as ``with_toxicity`` scores it."""
    scored = with_toxicity(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), labels, "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
