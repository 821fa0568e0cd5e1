"""Sampled anchors of passages, and the repeats between them.

Within every window of ``length`` symbols the k-gram with the smallest hash is the window's
anchor.  Equal windows have equal anchors at equal places, so a repeat is found by comparing
anchors, of which there are few, rather than windows.  Consecutive windows with one anchor
form a stretch, described by one row.
"""

from __future__ import annotations

import numpy as np

from memberflow.llm.hashing import Rolling, combine


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values, from block-wise running minima."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def stretches(symbols: np.ndarray, offsets: np.ndarray, length: int, gram: int):
    """Per stretch: anchor hash, hash of the whole stretch, text number, first window start, number of windows,
    distance from there to the anchor.

    ``offsets`` are the symbol positions where texts begin, with the total at the end.
    Starts are relative to the text.
    """
    rolling = Rolling(symbols)
    if len(symbols) < length:
        empty = np.zeros(0, np.int64)
        return empty.view(np.uint64), empty.view(np.uint64), empty, empty, empty, empty
    grams = rolling.windows(gram)
    place = np.arange(len(grams), dtype=np.uint64)
    bits = np.uint64(max(1, int(len(grams)).bit_length()))
    keyed = (grams >> bits << bits) | place
    anchor = (_sliding_min(keyed, length - gram + 1) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    fits = np.zeros(len(symbols) + 1, dtype=np.int8)
    sizes = np.diff(offsets)
    long = sizes >= length
    fits[offsets[:-1][long]] += 1
    fits[offsets[1:][long] - length + 1] -= 1
    starts = np.flatnonzero(np.cumsum(fits[:len(anchor)], dtype=np.int8))
    chosen = anchor[starts]
    new = np.ones(len(chosen), dtype=bool)
    new[1:] = chosen[1:] != chosen[:-1]
    heads = np.flatnonzero(new)
    count = np.diff(np.append(heads, len(chosen)))
    first, at = starts[heads], chosen[heads]
    whole = combine(rolling.spans(first, first + count - 1 + length), (at - first << 32) + count)
    text = np.searchsorted(offsets, first, "right") - 1
    return grams[at], whole, text, first - offsets[text], count, at - first
