"""Texts as flat byte arrays: hashing of words, n-grams and windows for a whole Arrow batch at once.

Every operator that looks inside texts goes through these helpers inside its
Spark tasks. A batch is cut into slices of a quarter megabyte, so memory stays
bounded whatever the batch holds; only a single text longer than a slice makes
a larger one. Hashes are 64-bit polynomials over random byte values, which are
the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18

#: The bytes that separate words: space, and tab to carriage return.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTE_VALUES_LOWER = _BYTE_VALUES[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, at least ``size`` of them."""
    return _powers(base, max(SLICE_BYTES + 4096, 1 << (size - 1).bit_length()))[:size]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits, in place."""
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


class RangeHash:
    """Hashes of ranges of a sequence of 64-bit values, each in constant time."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * powers(_BASE, len(values)) if len(values) else values, out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for each range; equal ranges of values have equal hashes wherever they start."""
        inverse = powers(_BASE_INVERSE, len(self.sums))
        return mix((self.sums[ends] - self.sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))

    def grams(self, n: int) -> np.ndarray:
        """The hash of the ``n`` values from each position on."""
        count = len(self.sums) - n
        if count <= 0:
            return np.empty(0, dtype=np.uint64)
        return mix((self.sums[n:] - self.sums[:count]) * powers(_BASE_INVERSE, count))


class Texts:
    """A slice of texts as one byte array; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def parts(self, size: int = SLICE_BYTES) -> Iterator[Texts]:
        """The same texts in turn, in parts of about ``size`` bytes; at least one part, which may be empty."""
        at = 0
        while True:
            end = min(len(self), max(at + 1, int(np.searchsorted(self.offsets, self.offsets[at] + size, side="right")) - 1))
            offsets = self.offsets[at : end + 1]
            yield Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])
            at = end
            if at >= len(self):
                return

    def byte_hash(self, lower: bool = False) -> RangeHash:
        return RangeHash((_BYTE_VALUES_LOWER if lower else _BYTE_VALUES)[self.data])

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and for each text the number of words before it (one more entry at the end)."""
        solid = np.zeros(len(self.data) + 2, dtype=bool)
        solid[1:-1] = ~IS_SPACE[self.data]
        starts = solid[1:] & ~solid[:-1]
        ends = solid[:-1] & ~solid[1:]
        # A text's end also ends its last word, and the next text's first byte starts one.
        inner = self.offsets[1:-1]
        inner = inner[(inner > 0) & (inner < len(self.data))]
        joined = inner[solid[inner] & solid[inner + 1]]
        starts[joined] = ends[joined] = True
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
        return starts, ends, np.searchsorted(starts, self.offsets)


def as_texts(column: pa.Array) -> Texts:
    """The texts of an Arrow string column; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return Texts(np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    offsets = np.frombuffer(offsets, np.int64 if large else np.int32)[column.offset : column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.empty(0, np.uint8)
    return Texts(data, offsets - offsets[0])


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts hold about ``size`` bytes or are a single row."""
    for batch in batches:
        offsets, at = as_texts(batch.column(column)).offsets, 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def group_of(counts_before: np.ndarray) -> np.ndarray:
    """For each item the index of its text, given the number of items before each text."""
    return np.repeat(np.arange(len(counts_before) - 1), np.diff(counts_before))
