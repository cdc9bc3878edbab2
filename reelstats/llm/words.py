"""Vectorised word spans and word hashes over Arrow text columns.

A word is a maximal run of bytes other than space and the ASCII controls 9 to 13.  Texts stay
in their Arrow buffer; NumPy finds every word of a batch and hashes it in a few passes, so no
Python object is made per word.  Words are hashed with A-Z folded to a-z unless asked otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Text bytes handled at once; a single longer text is handled on its own.
SLICE_BYTES = 500_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_EXACT = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]


class _Powers:
    """Powers of an odd number modulo 2**64, extended on demand."""

    def __init__(self, base: int):
        self.base, self.table = base, np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> np.ndarray:
        while len(self.table) < n:
            step = np.uint64(pow(self.base, len(self.table), 1 << 64))
            self.table = np.concatenate([self.table, self.table * step])
        return self.table[:n]


_POWERS, _INVERSES = _Powers(_BASE), _Powers(_INVERSE)


@dataclass
class Texts:
    """Some texts of a batch: their bytes, the offset of each text, and every word's span."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    #: Text i has the words first[i] to first[i + 1].
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def owner(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self)), np.diff(self.first))

    def prefix_sums(self, folded: bool = True) -> np.ndarray:
        """Running sums from which ``hashes`` takes the hash of any span."""
        table = _FOLDED if folded else _EXACT
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(table[self.data] * _POWERS.upto(len(self.data)), out=sums[1:])
        return sums

    def hashes(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span, the same wherever the span stands."""
        inverse = _INVERSES.upto(len(self.data) + 1)
        return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def as_binary(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """A text column as one binary array with 64-bit offsets; null becomes empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.cast(pa.large_binary()).fill_null(b"")


def slices(column: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES) -> Iterator[tuple[int, Texts]]:
    """The texts of a column in slices of bounded size, each with the row it starts at."""
    array = as_binary(column)
    if not len(array):
        return
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[array.offset : array.offset + len(array) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < len(array):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield at, find_words(data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
        at = end


def find_words(data: np.ndarray, offsets: np.ndarray) -> Texts:
    """Every word of the texts; a word never runs from one text into the next."""
    inside = ~_SPACE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Texts(data, offsets, starts, ends, np.searchsorted(starts, offsets))
