"""Byte-pair merging of many words at once in numpy arrays.

All words of a batch lie behind one another in flat arrays. In each round every
word merges its own lowest-ranked pair, wherever it occurs, in the same few array
operations; words without a pair to merge leave the arrays. The number of rounds
is that of the longest merge history in the batch, not the number of words.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np

NO_PAIR = np.iinfo(np.int32).max


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from code point 256 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class MergeTable:
    """The merges of a byte-level vocabulary, for whole batches of words.

    ``tokenizer_json`` is the text of a ``tokenizers`` file with a BPE model.
    Every merge must come after those that make its two parts, as training
    produces them; only then may all occurrences of a pair merge in one round.
    """

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        letters = byte_characters()
        self.inner = np.array([vocab[c] for c in letters], np.int32)
        self.final = np.array([vocab[c + suffix] for c in letters], np.int32)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left = np.array([vocab[a] for a, _ in pairs], np.int64)
        right = np.array([vocab[b] for _, b in pairs], np.int64)
        made = np.array([vocab[a + b] for a, b in pairs], np.int32)
        born = np.full(max(vocab.values()) + 1, -1, np.int64)
        born[made[::-1]] = np.arange(len(pairs))[::-1]
        rank = np.arange(len(pairs))
        if len(np.unique(made)) < len(made) or (np.maximum(born[left], born[right]) >= rank).any():
            raise ValueError("a merge comes before the merges that make its parts")
        self.made = made
        self.width = len(born)
        keys = left * self.width + right
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], rank[order].astype(np.int32)
        self.letter_pairs = self._ranks(*np.divmod(np.arange(self.LETTERS**2), self.LETTERS)).reshape(self.LETTERS, -1)

    #: Symbols below this id are single bytes, with or without a word end; their pairs have a table of their own.
    LETTERS = 512

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left.astype(np.int64) * self.width + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_PAIR).astype(np.int32)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words behind one another, and the number of ids of each word."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ids = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum(lengths)
        symbols = self.inner[ids]
        last = ends[lengths > 0] - 1
        symbols[last] = self.final[ids[last]]
        # what is still merging: symbols, the rank of each with its right neighbour, word numbers and lengths
        live = np.flatnonzero(lengths > 0)
        size = lengths[live]
        if symbols.size and symbols.max(initial=0) < self.LETTERS:
            rank = np.append(self.letter_pairs[symbols[:-1], symbols[1:]], NO_PAIR)
        else:
            rank = np.append(self._ranks(symbols[:-1], symbols[1:]), NO_PAIR)
        rank[last] = NO_PAIR
        counts = lengths.copy()
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while live.size:
            lowest = np.minimum.reduceat(rank, np.cumsum(size) - size)
            ready = lowest == NO_PAIR
            if ready.any():
                whole = np.repeat(ready, size)
                done.append((live[ready], size[ready], symbols[whole]))
                counts[live[ready]] = size[ready]
                symbols, rank = symbols[~whole], rank[~whole]
                live, size, lowest = live[~ready], size[~ready], lowest[~ready]
                if not live.size:
                    break
            hit = rank == np.repeat(lowest, size)
            if (hit[1:] & hit[:-1]).any():  # a run such as "aaaa": every second pair, from the left
                at = np.arange(hit.size)
                begun = np.maximum.accumulate(np.where(hit & ~np.append(False, hit[:-1]), at, 0))
                hit &= (at - begun) % 2 == 0
            symbols[hit] = self.made[rank[hit]]
            size = size - np.add.reduceat(hit, np.cumsum(size) - size, dtype=np.int64)
            keep = np.append(True, ~hit[:-1])
            merged = np.flatnonzero(hit[keep])
            symbols, rank = symbols[keep], rank[keep]
            # only pairs with a merged symbol have a new rank; the last symbol of a word pairs with none
            changed = np.zeros(symbols.size + 1, bool)
            changed[merged] = changed[merged - 1] = True
            changed[np.cumsum(size) - 1] = changed[-1] = False
            rank[merged] = NO_PAIR
            near = np.flatnonzero(changed)
            rank[near] = self._ranks(symbols[near], symbols[near + 1])
        ids = np.empty(int(counts.sum()), np.int32)
        starts = np.cumsum(counts) - counts
        for words_done, sizes, found in done:
            offset = np.arange(found.size) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            ids[np.repeat(starts[words_done], sizes) + offset] = found
        return ids, counts


@lru_cache(maxsize=2)
def merge_table(tokenizer_json: str) -> MergeTable:
    """The table of a tokenizer file's text, made once in each Python worker."""
    return MergeTable(tokenizer_json)
