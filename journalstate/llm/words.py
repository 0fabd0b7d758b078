"""Words of many texts at once, as flat numpy arrays.

Python workers receive texts in Arrow batches.  Splitting and hashing word by
word in Python would cost more than everything after it, so these helpers work
on the batch's UTF-8 bytes as a whole: one pass finds the words, and a rolling
polynomial gives the hash of any stretch of bytes by two look-ups.

A word is a run of bytes other than space and the ASCII controls 9 to 13;
``A-Z`` count as ``a-z``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in slices of about this many bytes, which bounds a
# worker's memory; a longer single text is a slice of its own.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of consecutive rows; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if len(texts) == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


class Words:
    """The words of a slice of texts: row, start and end of each, and hashes."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.rows = len(offsets) - 1
        kept = ~((data == 32) | ((data >= 9) & (data <= 13)))
        cut = offsets[(offsets > 0) & (offsets < len(data))]
        before = np.zeros(len(data), bool)
        before[1:] = kept[:-1]
        before[cut] = False
        after = np.zeros(len(data), bool)
        after[:-1] = kept[1:]
        after[cut - 1] = False
        self.start = np.flatnonzero(kept & ~before)
        self.end = np.flatnonzero(kept & ~after) + 1
        self.row = np.searchsorted(offsets, self.start, "right") - 1
        self.data = data

    def _rolling(self) -> None:
        lowered = self.data + np.uint8(32) * ((self.data >= 65) & (self.data <= 90))
        n = len(self.data) + 1
        powers = np.full(n, _BASE, np.uint64)
        powers[0] = 1
        np.cumprod(powers, out=powers)
        self._inverse = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
        self._inverse[0] = 1
        np.cumprod(self._inverse, out=self._inverse)
        self._sums = np.zeros(n, np.uint64)
        np.cumsum((lowered.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=self._sums[1:])

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """64-bit hash of each word, or of its first ``prefix`` bytes."""
        if not hasattr(self, "_sums"):
            self._rolling()
        end = self.end if prefix is None else np.minimum(self.end, self.start + prefix)
        return mix((self._sums[end] - self._sums[self.start]) * self._inverse[self.start])


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``size`` words per text: (row, hash), sorted by both.

    A text with fewer words has one shingle, its whole sequence; a text
    without words has none.
    """
    if not len(words.row):
        return words.row, np.zeros(0, np.uint64)
    hashed = words.hashes()
    count = np.bincount(words.row, minlength=words.rows)
    place = np.arange(len(hashed)) - np.repeat(np.cumsum(count) - count, count)
    length = np.minimum(count, size)[words.row]
    total = np.zeros(len(hashed), np.uint64)
    for k in range(min(size, len(hashed))):
        factor = np.uint64(mix(np.array([k + 1], np.uint64))[0] | np.uint64(1))
        total[: len(hashed) - k] += np.where(length[: len(hashed) - k] > k, hashed[k:], np.uint64(0)) * factor
    first = place <= count[words.row] - length
    row, shingle = words.row[first], mix(total[first] + length[first].astype(np.uint64))
    order = np.lexsort((shingle, row))
    row, shingle = row[order], shingle[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (shingle[1:] != shingle[:-1])
    return row[new], shingle[new]
