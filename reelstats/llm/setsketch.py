"""Word shingles of whole texts and SetSketch registers over them.

A SetSketch keeps, per register, the smallest of exponentially distributed hash values of the
set's elements, stored as the exponent on a scale of powers of a base just above 1.  Registers of a
union are the larger ones of both sides, and two sets share a register about as often as their
Jaccard similarity, so the same registers serve locality-sensitive bands and a likelihood estimate.
"""

from __future__ import annotations

import numpy as np

from reelstats.llm.words import Texts, mix

REGISTERS = 128
BASE = 1.001
#: Rate of the exponential values, and the largest exponent that a register holds.
RATE, TOP = 20.0, 65_534

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3, 0x1D8E4E27C47D124F, 0xEB44ACCAB455D165], dtype=np.uint64)


def shingle_sets(texts: Texts, size: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``size``-word shingles of each text as sorted 64-bit hashes.

    Returns the hashes of all texts, one text after the other, and the offset of each text.  A
    text with fewer words than a shingle has its whole word sequence as its one element; a text
    without words has none.
    """
    hashes = texts.hashes(texts.prefix_sums(), texts.starts, texts.ends)
    counts = np.diff(texts.first)
    total = np.zeros(max(0, len(hashes) - size + 1), dtype=np.uint64)
    for k in range(size):
        total += hashes[k : k + len(total)] * multiplier(k)
    total = mix(total)
    sets, offsets = [], np.zeros(len(texts) + 1, dtype=np.int64)
    for i, n in enumerate(counts):
        at = texts.first[i]
        if n >= size:
            own = np.sort(total[at : at + n - size + 1])
            own = own[np.concatenate([[True], own[1:] != own[:-1]])]
        elif n:
            factors = np.array([multiplier(k) for k in range(n)], dtype=np.uint64)
            own = mix(np.sum(hashes[at : at + n] * factors, dtype=np.uint64, keepdims=True) + np.uint64(n))
        else:
            own = total[:0]
        sets.append(own)
        offsets[i + 1] = offsets[i] + len(own)
    return np.concatenate(sets) if sets else total[:0], offsets


def multiplier(k: int) -> np.uint64:
    """The odd factor of the k-th word of a shingle, so that word order counts."""
    return _MULTIPLIERS[k % len(_MULTIPLIERS)] ^ np.uint64(k // len(_MULTIPLIERS) << 1)


def sketch(hashes: np.ndarray, offsets: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """SetSketch registers of each set, one row per set; an empty set has zeros.

    Every element spreads over the registers in an order of its own (a random start and an odd
    stride) with ascending values, so an element is done as soon as its next value is above all
    minima of its set.
    """
    sets = len(offsets) - 1
    least = np.full((sets, registers), np.inf)
    flat = least.reshape(-1)
    owner = np.repeat(np.arange(sets), np.diff(offsets))
    seed = hashes.copy()
    other = mix(seed ^ _STEP)
    place = (other & np.uint64(registers - 1)).astype(np.int64)
    stride = ((other >> np.uint64(32)) & np.uint64(registers - 1)).astype(np.int64) | 1
    value = np.zeros(len(seed))
    for left in range(registers, 0, -1):
        if not len(seed):
            break
        seed = mix(seed + _STEP)
        value = value - np.log(((seed >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / (RATE * left)
        np.minimum.at(flat, owner * registers + place, value)
        place = (place + stride) & (registers - 1)
        alive = np.unique(owner) if len(owner) < sets else np.arange(sets)
        worst = np.zeros(sets)
        worst[alive] = least[alive].max(axis=1)
        keep = value < worst[owner]
        seed, value, place, stride, owner = seed[keep], value[keep], place[keep], stride[keep], owner[keep]
    with np.errstate(divide="ignore"):
        exponent = np.floor(1 - np.log(least) / np.log(BASE)) + TOP // 4
    exponent[np.isinf(least)] = 0
    return np.clip(exponent, 0, TOP).astype(np.uint16)
