"""Signatures of weighted word shingles, and the shingles themselves, for many texts at once.

A shingle that occurs w times in a text has weight w. Each shingle owns Poisson
processes over the weights: one on [0, 1), one on [1, 2), then on [2, 4), [4, 8)
and so on. A text sees the points below the weights of its shingles, and each slot
of its signature keeps the earliest one. Two texts agree in a slot with a
probability of exactly their weighted Jaccard similarity. Few points come before
all slots are filled, however long the text is; later ones are never made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SHINGLE_WORDS = 5
#: Slots of a signature, in bands of some slots each: texts with a similarity of 0.8 share a band with a probability of 0.9998.
BANDS, BAND_SLOTS = 16, 4
SLOTS = BANDS * BAND_SLOTS

#: Text bytes that are hashed at a time.
STRETCH = 2 << 20

_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_BYTES = np.random.default_rng(11).integers(0, 1 << 63, (64, 256), np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit hashes in which every bit depends on all bits of ``x``."""
    for shift, factor in ((32, 0xD6E8FEB86659FD93), (32, 0xD6E8FEB86659FD93)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(32))


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word (a run of bytes other than ASCII white space), and where it starts."""
    white = _WHITE[data]
    inside = ~white
    starts = np.flatnonzero(inside & np.append(True, white[:-1]))
    if not starts.size:
        return np.zeros(0, np.uint64), starts
    number = np.cumsum(np.bincount(starts, minlength=data.size)) - 1
    place = np.arange(data.size) - starts[np.maximum(number, 0)]
    values = _BYTES[place & 63, data] * (2 * (place >> 6) + 1).astype(np.uint64)
    values[white] = 0
    return mixed(np.add.reduceat(values, starts)), starts


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each run of five words, and the number of its text; a shorter text is one shingle, one without words none."""
    hashes, of = [], []
    number, parts, size = [], [], 0

    def settle() -> None:
        data = np.frombuffer(b" ".join(parts), np.uint8)
        found, starts = word_hashes(data)
        ends = np.cumsum([len(p) + 1 for p in parts])
        hashes.append(found)
        of.append(np.array(number)[np.searchsorted(ends, starts, side="right")])

    for i, text in enumerate(texts):
        data = text.encode()
        at = 0
        while at < len(data):  # very long texts are hashed in parts, cut at a space
            cut = data.find(b" ", at + STRETCH) if len(data) - at > STRETCH else -1
            part = data[at : cut if cut >= 0 else len(data)]
            number.append(i)
            parts.append(part)
            size += len(part)
            at += len(part) + (cut >= 0)
            if size >= STRETCH:
                settle()
                number, parts, size = [], [], 0
    if parts:
        settle()
    words = np.concatenate([*hashes, np.zeros(0, np.uint64)])
    texts_of = np.concatenate([*of, np.zeros(0, np.int64)])
    counts = np.bincount(texts_of, minlength=len(texts))
    ends = np.cumsum(counts)[texts_of]
    at = np.arange(words.size)
    runs = np.zeros(words.size, np.uint64)
    for k in range(SHINGLE_WORDS):
        later = np.minimum(at + k, words.size - 1)
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + np.where(at + k < ends, words[later], np.uint64(k + 1))
    first = at == ends - counts[texts_of]
    whole = (at + SHINGLE_WORDS <= ends) | first
    return mixed(runs[whole]), texts_of[whole]


def bags(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles, their text numbers in ascending order, and their weights."""
    hashes, of = shingles(texts)
    order = np.lexsort((hashes, of))
    hashes, of = hashes[order], of[order]
    new = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (of[1:] != of[:-1])) if hashes.size else [])
    return hashes[new], of[new], np.diff(np.append(new, hashes.size))


def occurrences(texts: list[str]) -> list[np.ndarray]:
    """For each text the hashes of (shingle, n-th occurrence): two bags overlap in as many shingles as these sets share."""
    hashes, of, weights = bags(texts)
    nth = np.arange(int(weights.sum())) - np.repeat(np.cumsum(weights) - weights, weights)
    each = mixed(np.repeat(hashes, weights) + nth.astype(np.uint64)).view(np.int64)
    sizes = np.bincount(np.repeat(of, weights), minlength=len(texts))
    return np.split(each, np.cumsum(sizes)[:-1]) if len(texts) else []


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((mixed(x) >> np.uint64(11)) + 0.5) / 2.0**53


def signatures(texts: list[str]) -> np.ndarray:
    """One row of ``SLOTS`` 64-bit values for each text; zeros for a text without words."""
    hashes, of, weights = bags(texts)
    signs = np.zeros((len(texts), SLOTS), np.uint64)
    total = np.bincount(of, weights, len(texts))
    # one process for each shingle and stretch of weights that its weight reaches into
    levels = np.ceil(np.log2(weights)).astype(np.int64) + 1 if weights.size else weights
    pick = np.repeat(np.arange(hashes.size), levels)
    level = np.arange(pick.size) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.where(level > 0, low, 1.0)
    seed, of, weight = mixed(hashes[pick] + level.astype(np.uint64) * np.uint64(0xA0761D6478BD642F)), of[pick], weights[pick]
    until = (np.log(SLOTS) + 3) / np.maximum(total, 1)  # by then most texts have all slots filled
    open_texts = total > 0
    while open_texts.any():
        mine = np.flatnonzero(open_texts[of])
        when, best = np.zeros(mine.size), np.full(len(texts) * SLOTS, np.inf)
        draw = 0
        while mine.size:
            draws = seed[mine] + np.uint64(4 * draw * 0xE7037ED1A0B428DB % 2**64)
            when = when - np.log(_uniform(draws)) / (SLOTS * width[mine])
            soon = when < until[of[mine]]
            mine, when, draws = mine[soon], when[soon], draws[soon]
            seen = low[mine] + width[mine] * _uniform(draws + np.uint64(1)) < weight[mine]
            slot = of[mine] * SLOTS + (mixed(draws + np.uint64(2)) % np.uint64(SLOTS)).astype(np.int64)
            np.minimum.at(best, slot[seen], when[seen])
            draw += 1
        best = best.reshape(-1, SLOTS)
        full = open_texts & np.isfinite(best).all(1)
        signs[full] = best[full].view(np.uint64)  # the same point has the same time in every text
        open_texts &= ~full
        until = until * 2
    return signs


def stretches(texts: list[str]) -> Iterator[list[str]]:
    """The texts in order, in groups of about ``STRETCH`` characters, so that the arrays stay small."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= STRETCH:
            yield group
            group, size = [], 0
    if group:
        yield group


def bands(texts: list[str]) -> list[np.ndarray | None]:
    """For each text one key for each band of its signature; None for a text without words."""
    signs = signatures(texts)
    keys = np.zeros((len(texts), BANDS), np.uint64)
    for k in range(BAND_SLOTS):
        keys = mixed(keys * np.uint64(31) + signs[:, k::BAND_SLOTS])
    return [row if some else None for row, some in zip(keys.view(np.int64), signs.any(1), strict=True)]
