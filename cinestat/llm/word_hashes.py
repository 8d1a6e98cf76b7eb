"""Hashes of the words in many texts at once, with numpy.

Words are runs of digits, letters and non-ASCII characters, with A-Z in lower case. A word's hash is
a polynomial in its bytes, taken as the difference of two prefix sums modulo 2^64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text hashed in one go, unless a single text is longer.
CHUNK_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_WORD = np.zeros(256, dtype=bool)
IN_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    values = np.full(n, base, dtype=np.uint64)
    values[:1] = 1
    return np.multiply.accumulate(values)


class WordHasher:
    """Hashes words chunk by chunk; keeps the powers of the base between chunks."""

    def __init__(self):
        self.up = self.down = np.empty(0, dtype=np.uint64)

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words of ``texts``, and where each text's begin (one more for the end)."""
        if not len(texts):
            return np.empty(0, np.uint64), np.zeros(1, np.int64)
        texts = texts.cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        first, size = int(offsets[0]), int(offsets[-1] - offsets[0])
        if not size:
            return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
        data = LOWER[np.frombuffer(texts.buffers()[2], np.uint8)[first : first + size]]
        offsets = offsets - first
        if len(self.up) <= size:
            self.up, self.down = powers(BASE, 2 * size + 1), powers(INVERSE, 2 * size + 1)
        inside = IN_WORD[data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        # A text's edge ends a word too.
        edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < size)]
        begins[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[:size], out=sums[1:])
        return mix((sums[ends] - sums[begins]) * self.down[begins]), np.searchsorted(begins, offsets)


def shingles(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside a text, and where each text's begin."""
    counts = np.maximum(np.diff(starts) - size + 1, 0)
    shingle_starts = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(shingle_starts[-1]) + np.repeat(starts[:-1] - shingle_starts[:-1], counts)
    total = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(BASE) + words[at + k]
    return mix(total), shingle_starts


def text_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Slices of ``texts`` of about ``size`` bytes each, with the index of their first text."""
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, texts.slice(first, last - first)
        first = last
