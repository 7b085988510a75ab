"""Simple-8b: several small integers in each 64-bit word.

The top 4 bits of a word, its selector, say how many values share the other 60
bits. Values lie in blocks of ``BLOCK``; no word holds values of two blocks, and
the word at which each block starts is kept, so any range of blocks can be read
alone. Packing walks along all blocks at once, unpacking takes all words with
the same selector at once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Values in a word, by selector; they share 60 bits evenly. Selector 0 is the escape:
#: one value of over 60 bits, whose top 4 bits stand in a list of their own.
COUNTS = np.array([1, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
BITS = 60 // COUNTS
BLOCK = 1024


class Packed(NamedTuple):
    """Words, the number of words before each block, and the top bits of escaped values."""

    words: np.ndarray
    offsets: np.ndarray
    escapes: np.ndarray


def _widest(bits: np.ndarray) -> np.ndarray:
    """For each value, the selector that takes the most values from there on."""
    longest = {1: bits}
    best = (bits <= 60).astype(np.int8)
    for selector in range(2, len(COUNTS)):
        n = int(COUNTS[selector])
        half = next(h for h in longest if 2 * h >= n)
        shifted = np.full_like(bits, 255)
        shifted[:, : half - n or None] = longest[half][:, n - half :]
        longest[n] = np.maximum(longest[half], shifted)
        best[longest[n] <= BITS[selector]] = selector
    return best


def pack(values: np.ndarray) -> Packed:
    """Pack non-negative integers of up to 64 bits."""
    blocks = -(-len(values) // BLOCK)
    table = np.zeros((blocks, BLOCK + 60), np.uint64)  # room for a word's values behind the last
    held = np.clip(len(values) - BLOCK * np.arange(blocks), 0, BLOCK)
    there = np.arange(BLOCK + 60) < held[:, None]
    table[there] = values
    bits = np.where(there, np.frexp(table.astype(np.float64))[1], 255).astype(np.uint8)
    best = _widest(bits)
    begins = np.zeros(best.shape, bool)
    row, at = np.arange(blocks), np.zeros(blocks, np.int64)
    while row.size:
        begins[row, at] = True
        at = at + COUNTS[best[row, at]]
        row, at = row[on := at < held[row]], at[on]
    starts = np.flatnonzero(begins)
    selectors = best.ravel()[starts]
    words = selectors.astype(np.uint64) << np.uint64(60)
    flat = table.ravel()
    for selector in np.unique(selectors):
        mine, n = selectors == selector, int(COUNTS[selector])
        parts = flat[starts[mine][:, None] + np.arange(n)]
        if not selector:
            parts = parts & np.uint64((1 << 60) - 1)
        words[mine] |= np.bitwise_or.reduce(parts << (np.arange(n) * BITS[selector]).astype(np.uint64), axis=1)
    escaped = flat[starts[selectors == 0]] >> np.uint64(60)
    return Packed(words, np.cumsum(begins.sum(1)) - begins.sum(1), escaped.astype(np.uint8))


def unpack(packed: Packed, first: int = 0, stop: int | None = None) -> np.ndarray:
    """The values of blocks ``first`` to ``stop`` (not included), by default of all."""
    bounds = [*packed.offsets.tolist(), len(packed.words)]
    a, b = bounds[first], bounds[len(bounds) - 1 if stop is None else stop]
    words = packed.words[a:b]
    selectors = (words >> np.uint64(60)).astype(np.int8)
    counts = COUNTS[selectors]
    starts = np.cumsum(counts) - counts
    values = np.zeros(int(counts.sum()), np.uint64)
    for selector in np.unique(selectors):
        mine, bits = selectors == selector, int(BITS[selector])
        slots = np.arange(COUNTS[selector])
        parts = (words[mine][:, None] >> (slots * bits).astype(np.uint64)) & np.uint64((1 << bits) - 1)
        values[starts[mine][:, None] + slots] = parts
    before = int((packed.words[:a] >> np.uint64(60) == 0).sum())
    escaped = starts[selectors == 0]
    values[escaped] |= packed.escapes[before : before + len(escaped)].astype(np.uint64) << np.uint64(60)
    return values
