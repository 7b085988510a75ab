"""Tokenizer files in Spark tasks: read once by the driver, built once per worker."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache
from struct import pack

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from postwire.llm.bpe import byte_characters

#: Encoded words that a worker remembers (about 120 MB).
REMEMBERED_WORDS = 600_000


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file; ``folder`` defaults to ``$TOKENIZER_DIR``.

    The text travels to the tasks with their function, so that executors need
    no copy of the file. Vocabularies take one or two megabytes.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def tokenizer(text: str) -> Tokenizer:
    """The tokenizer of a file's text, without truncation and padding."""
    made = Tokenizer.from_str(text)
    made.no_truncation()
    made.no_padding()
    return made


@lru_cache(maxsize=2)
def word_merger(text: str) -> Callable[[str], list[int]] | None:
    """The ids of a single word by a tokenizer file's merges, several times as fast as the file's own tokenizer.

    None if ids don't follow the order of merges, which this way of merging needs.
    Where the last letter of a word has tokens of its own, a zero byte stands for the end.
    """
    model = json.loads(text)["model"]
    vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
    merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        return None
    bytes_of = {c: b for b, c in enumerate(byte_characters())}
    ranks = {}
    for token, number in vocab.items():
        last = bool(suffix) and token.endswith(suffix)
        letters = token.removesuffix(suffix) if last else token
        if all(c in bytes_of for c in letters):
            ranks[bytes(bytes_of[c] for c in letters) + b"\0" * last] = number
    merges = tiktoken.Encoding("words", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})
    end = "\0" if suffix else ""
    return lambda word: merges.encode_ordinary(word + end)


class WordIds(dict):
    """Ids of words as little-endian 32-bit integers; each word is encoded when first asked for.

    At most ``remembered`` words are kept: when half as many have come in, those
    not asked for since the last time are forgotten.

    A word of Latin letters goes straight to ``merge``, in the form that normalizing
    and splitting would give it. Signs behind letters and single
    newlines are pieces of their own, so ``word,`` is made of ``word`` and ``,``.
    """

    LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
    WORD = re.compile(rf"([{LETTERS}]+)([!-&(-/:-@\[-`{{-~]*)")
    SPELLED = {c: "".join(byte_characters()[b] for b in chr(c).encode()) for c in range(0xC0, 0x100)}

    def __init__(self, text: str, before: str, remembered: int, inside: WordIds | None = None):
        super().__init__()
        encoder, self.merge = tokenizer(text), word_merger(text)
        self.encoder, self.before, self.remembered = encoder, before, remembered
        self.inside = self if inside is None else inside  # for what follows no space
        self.older: dict[str, bytes] = {}
        self.newline = self._by_library("\n")
        sample = encoder.normalizer.normalize_str(before + "aÉ") if encoder.normalizer else before + "aÉ"
        (piece, _), *others = encoder.pre_tokenizer.pre_tokenize_str(sample)
        self.lower = piece.endswith("aé".translate(self.SPELLED))
        form = ("aé" if self.lower else "aÉ").translate(self.SPELLED)
        lead = piece.removesuffix(form)
        self.lead = " " if lead else ""
        self.direct = self.merge is not None and piece.endswith(form) and lead in ("", byte_characters()[ord(" ")]) and not others

    def _by_library(self, text: str) -> bytes:
        return np.array(self.encoder.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _encoded(self, word: str) -> bytes:
        if self.direct and (found := self.WORD.fullmatch(word)):
            letters, signs = found.groups()
            if signs:
                return self[letters] + self.inside[signs]
            ids = self.merge(self.lead + (word.lower() if self.lower else word))
            return pack(f"<{len(ids)}I", *ids)
        lines = word.split("\n")
        if len(lines) > 1 and all(x and not x[0].isspace() and not x[-1].isspace() for x in lines):
            return self[lines[0]] + b"".join(self.newline + self.inside[x] for x in lines[1:])
        return self._by_library(self.before + word)

    def __missing__(self, word: str) -> bytes:
        packed = self.older.get(word)
        if packed is None:
            packed = self._encoded(word)
        if 2 * len(self) >= self.remembered:
            self.older = dict(self)
            self.clear()
        self[word] = packed
        return packed


class TextEncoder:
    """Whole texts to ids, with every repeated word encoded once.

    A text is cut before each space that follows a visible character. Neither
    the split patterns nor the special tokens of the vocabularies used here reach
    across such a cut, so the ids of the parts are those of the whole text.
    """

    #: Here a cut before the space would part a run of white space.
    RUN = re.compile(r"\s ")
    CUT = re.compile(r"(?<=\S)(?=[ \t\n\r])")

    def __init__(self, text: str, remembered: int = REMEMBERED_WORDS):
        self.whole = WordIds(text, "", remembered)
        self.spaced = WordIds(text, " ", remembered, self.whole)

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self.RUN.search(text):
            return b"".join(map(self.whole.__getitem__, self.CUT.split(text)))
        first, *others = text.split(" ")
        return self.whole[first] + b"".join(map(self.spaced.__getitem__, others))


@lru_cache(maxsize=2)
def text_encoder(text: str) -> TextEncoder:
    """One encoder, with its memory of words, for each worker."""
    return TextEncoder(text)
