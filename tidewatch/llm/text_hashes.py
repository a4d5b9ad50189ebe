"""Rolling hashes over a batch of texts, computed for the whole batch at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15 | 1
CHUNK = 1 << 21
U = np.uint64

BLANK = np.zeros(256, bool)
BLANK[[32, *range(9, 14)]] = True
BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=U)
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of ``h`` over all 64."""
    h = (h ^ (h >> U(30))) * U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U(27))) * U(0x94D049BB133111EB)
    return h ^ (h >> U(31))


@lru_cache(maxsize=1)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse modulo 2^64."""
    make = lambda x: np.multiply.accumulate(np.concatenate([np.ones(1, U), np.full(n - 1, x, U)]))
    return make(BASE), make(pow(BASE, -1, 1 << 64))


class Rolling:
    """Hashes of any span of ``data`` from one running sum."""

    def __init__(self, data: np.ndarray, values: np.ndarray = BYTE_VALUES):
        self.up, self.down = powers(max(CHUNK, 1 << (len(data) + 1).bit_length()))
        self.sums = np.concatenate([np.zeros(1, U), np.cumsum(values[data] * self.up[:len(data)], dtype=U)])

    def span(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(U))


def utf8_chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` of about ``CHUNK`` bytes each; null is empty."""
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK, side="right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of non-blank bytes, and each text's first run."""
    inside = ~BLANK[data]
    full = offsets[:-1] < offsets[1:]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    starts[offsets[:-1][full]] = inside[offsets[:-1][full]]
    ends[offsets[1:][full] - 1] = inside[offsets[1:][full] - 1]
    at = np.flatnonzero(starts)
    return at, np.flatnonzero(ends) + 1, np.searchsorted(at, offsets)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``width`` words.

    ASCII case is folded.  A text with fewer words counts as one shingle, a
    text without words has none."""
    for _, data, offsets in utf8_chunks(column):
        starts, ends, first = words(data, offsets)
        word = Rolling(data, FOLDED_VALUES).span(starts, ends)
        together = np.zeros(max(0, len(word) - width + 1), U)
        for j in range(width):
            together = mix(together + word[j:j + len(together)])
        for a, b in zip(first[:-1], first[1:], strict=True):
            if b - a >= width:
                yield np.unique(together[a:b - width + 1])
            elif b > a:
                h = np.zeros(1, U)
                for w in word[a:b]:
                    h = mix(h + w)
                yield h ^ U(b - a)
            else:
                yield np.zeros(0, U)
