"""Token counts of whole texts by rank-synchronous merging.

The words of many texts are held as ragged numpy arrays in which every word
merges its lowest-ranked pair at the same time (see ``bpe``). Only the number
of symbols that survive is kept, once for each distinct word.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from postwire.llm.bpe import merge_table

#: How byte-level vocabularies split a text before merging: endings, words, numbers, other signs, white space.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class TokenCounter:
    """Counts tokens; remembers the counts of up to ``remembered`` distinct words."""

    #: Characters that are split into words at a time, so that very long texts need little memory.
    STRETCH = 1 << 20

    def __init__(self, tokenizer_json: str, remembered: int = 400_000):
        settings = json.loads(tokenizer_json)
        before = settings["pre_tokenizer"] or {}
        if settings["normalizer"] or before.get("type") != "ByteLevel" or before["add_prefix_space"] or not before["use_regex"]:
            raise ValueError("only plain byte-level tokenizers can be counted")
        self.table = merge_table(tokenizer_json)
        self.words = regex.compile(BYTE_LEVEL_WORDS)
        self.gap = regex.compile(r"(?<=\S)(?=\s)")
        special = [regex.escape(t["content"]) for t in settings["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None
        self.known: dict[str, int] = {}
        self.remembered = remembered

    def stretches(self, text: str) -> Iterator[str]:
        """Parts of a text between special tokens, cut where no word can reach across."""
        for part in self.special.split(text) if self.special else [text]:
            start = 0
            while len(part) - start > self.STRETCH:
                cut = self.gap.search(part, start + self.STRETCH)
                if not cut:
                    break
                yield part[start : cut.start()]
                start = cut.start()
            yield part[start:]

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text; 0 for an empty one."""
        counts = np.zeros(len(texts), np.int64)
        waiting: list[tuple[int, list[str]]] = []
        size = 0
        for i, text in enumerate(texts):
            if self.special:
                counts[i] = len(self.special.findall(text))
            for part in self.stretches(text):
                waiting.append((i, self.words.findall(part)))
                size += len(part)
                if size >= self.STRETCH:
                    self._settle(counts, waiting)
                    waiting, size = [], 0
        self._settle(counts, waiting)
        return counts

    def _settle(self, counts: np.ndarray, waiting: list[tuple[int, list[str]]]) -> None:
        if len(self.known) > self.remembered:
            self.known.clear()
        new = list(set().union(*(words for _, words in waiting)).difference(self.known))
        if new:
            self.known.update(zip(new, self.table.encode([w.encode() for w in new])[1].tolist(), strict=True))
        for i, words in waiting:
            counts[i] += sum(map(self.known.__getitem__, words))


@lru_cache(maxsize=2)
def token_counter(tokenizer_json: str) -> TokenCounter:
    """One counter, with its memory of words, for each worker."""
    return TokenCounter(tokenizer_json)


def token_count(text: Column, tokenizer_json: str) -> Column:
    """Number of tokens of each text, without any that a tokenizer adds around it.

    Special tokens written out in a text count as one token each. A null or
    empty text has none. Needs no shuffle and no other column.
    """

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = token_counter(tokenizer_json)
        for texts in batches:
            yield pd.Series(counter.count(texts.fillna("").tolist()), dtype="int64")

    return counted(text)
