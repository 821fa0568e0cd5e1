"""Vectorised hashing of whole texts in Arrow batches.

Texts are handled as one byte array with offsets.  Rolling hashes are differences of
running polynomial sums modulo 2**64, so the hash of any span of bytes or words costs the
same whatever its length.  All functions are deterministic: a rerun task gives equal rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SEPARATORS = b" \t\n\x0b\x0c\r"
#: Texts are hashed in blocks of about this many bytes and at most so many rows, so memory does not follow the batch size.
BLOCK_BYTES, BLOCK_ROWS = 4 << 20, 2048
#: Hashing takes several 8-byte numbers for each byte, so words are hashed in slices of about this many bytes.
SLICE_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_RANDOM = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(SEPARATORS)] = False


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(31))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(32)
    return h


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash of two values, in this order."""
    return mix(a * np.uint64(0xD6E8FEB86659FD93) + mix(b.astype(np.uint64) + np.uint64(0xA0761D6478BD642F)))


@lru_cache(maxsize=4)
def _powers_to(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    out = []
    for base in (_BASE, inverse):
        p = np.full(size, base, dtype=np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers_to(1 << max(20, int(n).bit_length()))


class Rolling:
    """Hashes of spans of a sequence of 64-bit symbols."""

    def __init__(self, symbols: np.ndarray):
        power, self.inverse = _powers(len(symbols) + 1)
        self.sums = np.zeros(len(symbols) + 1, dtype=np.uint64)
        np.cumsum(symbols * power[:len(symbols)], out=self.sums[1:])

    def spans(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * self.inverse[start])

    def windows(self, length: int) -> np.ndarray:
        """The hash of every run of ``length`` symbols, by start."""
        n = max(0, len(self.sums) - length)
        return mix((self.sums[length:length + n] - self.sums[:n]) * self.inverse[:n])


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, bytes, offsets) of consecutive rows; a null text is empty."""
    if len(texts) == 0:
        return
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + block_bytes, "right")) - 1)
        stop = min(stop, row + BLOCK_ROWS)
        yield row, stop, data[bounds[row]:bounds[stop]], bounds[row:stop + 1] - bounds[row]
        row = stop


def byte_symbols(data: np.ndarray) -> np.ndarray:
    return _RANDOM[data]


def word_spans(data: np.ndarray, offsets: np.ndarray,
               cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words before each text (and after the last).

    ``cuts`` marks bytes inside words at which a new word starts as well.
    """
    inside = _IS_WORD[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    if cuts is not None:
        cut[:-1] |= cuts
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | cut[:-1]))
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_symbols(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A hash of each word; ``lower`` folds A-Z first.

    A word's hash does not depend on its place, so the words are hashed about SLICE_BYTES at a time.
    """
    out, table = np.empty(len(starts), dtype=np.uint64), _RANDOM[_LOWER] if lower else _RANDOM
    first = 0
    while first < len(starts):
        stop = max(first + 1, int(np.searchsorted(ends, starts[first] + SLICE_BYTES, "right")))
        low = starts[first]
        out[first:stop] = Rolling(table[data[low:ends[stop - 1]]]).spans(starts[first:stop] - low, ends[first:stop] - low)
        first = stop
    return out


def signed(h: np.ndarray) -> np.ndarray:
    """The same bits as Spark's LONG."""
    return h.view(np.int64)
