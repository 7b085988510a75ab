"""Byte-pair encoding with content-defined chunk reuse, and decoding.

A rolling hash over the bytes of a text picks the chunk ends, so passages that
documents share fall into the same chunks wherever they stand. A worker encodes
each distinct chunk once. Where two chunks meet, the ids on both sides may be
wrong; the text around the join is encoded again, outwards to the nearest points
at which the encodings must agree, over several chunks if need be.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from postwire.llm.bpe import byte_characters
from postwire.llm.tokenizers_in_tasks import TextEncoder

#: Bytes of a chunk on average, at least, and bytes that the rolling hash looks back on.
MEAN_CHUNK, LEAST_CHUNK, WINDOW = 1024, 256, 32
#: Text bytes that are cut at a time, and chunk bytes that a worker remembers.
BATCH_BYTES, REMEMBERED_BYTES = 2 << 20, 8 << 20
#: Texts answered at a time, and words that a worker remembers for encoding new chunks.
ROWS, REMEMBERED_WORDS = 256, 150_000


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Positions after which the content ends a chunk; they depend on the bytes just before only."""
    table = np.random.default_rng(7).integers(0, 1 << 32, 256, np.uint32)
    rolled = table[data]
    span = 1
    while span < WINDOW:  # the hash of 2n bytes from those of n
        longer = rolled.copy()
        longer[span:] += rolled[:-span] << np.uint32(span)
        rolled, span = longer, 2 * span
    hits = np.flatnonzero(rolled >> np.uint32(32 - MEAN_CHUNK.bit_length() + 1) == 0) + 1
    hits = hits[hits < data.size]
    hits = hits[(data[hits] & 0xC0) != 0x80]  # not within a character
    return hits[np.diff(hits, prepend=-LEAST_CHUNK) >= LEAST_CHUNK]


def split_chunks(text: bytes) -> list[bytes]:
    """The chunks of a text, in order; none for an empty one."""
    ends = [*chunk_ends(np.frombuffer(text, np.uint8)).tolist(), len(text)] if text else []
    return [text[a:b] for a, b in zip([0, *ends], ends, strict=False)]


class Chunk(NamedTuple):
    """Ids of a chunk, and its outermost agreement points as (bytes, ids) before them; None if it has none."""

    ids: bytes
    first: tuple[int, int] | None
    last: tuple[int, int] | None


class ChunkEncoder:
    """Encodes texts to ids as little-endian 32-bit integers; remembers chunks."""

    #: Before a space after a visible ASCII character no word, number or run of white space goes on,
    #: and no special token: what stands on one side doesn't change the ids of the other.
    FIRST = re.compile(rb"[!-~](?= )")
    LAST = re.compile(rb".*[!-~](?= )", re.DOTALL)

    def __init__(self, tokenizer_json: str):
        settings = json.loads(tokenizer_json)
        if settings["normalizer"] or (settings["pre_tokenizer"] or {}).get("type") != "ByteLevel":
            raise ValueError("only plain byte-level tokenizers can be used")
        self.tokenizer_json = tokenizer_json
        byte = {c: bytes([b]) for b, c in enumerate(byte_characters())}
        tokens = {i: b"".join(byte[c] for c in t) for t, i in settings["model"]["vocab"].items()}
        tokens |= {t["id"]: t["content"].encode() for t in settings["added_tokens"]}
        self.tokens = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.widths = np.fromiter(map(len, self.tokens), np.int64)
        self.known: dict[bytes, Chunk] = {}
        self.size = 0

    @cached_property
    def encode_text(self) -> TextEncoder:
        """Made by the first text to encode; decoding needs none."""
        return TextEncoder(self.tokenizer_json, REMEMBERED_WORDS)

    def _ids(self, texts: list[bytes]) -> list[np.ndarray]:
        return [np.frombuffer(self.encode_text(t.decode()), "<u4") for t in texts]

    def _learn(self, chunks: list[bytes]) -> None:
        if self.size > REMEMBERED_BYTES:
            self.known.clear()
            self.size = 0
        new = list(set(chunks).difference(self.known))
        for chunk, ids in zip(new, self._ids(new), strict=True):
            first, last = self.FIRST.search(chunk), self.LAST.match(chunk)
            points = [None, None]
            if first and last:
                ends = np.cumsum(self.widths[ids])
                points = [(m.end(), int(np.searchsorted(ends, m.end(), side="right"))) for m in (first, last)]
            self.known[chunk] = Chunk(ids.tobytes(), *points)
            self.size += len(chunk)

    def _join(self, chunks: list[bytes]) -> bytes:
        if not chunks:
            return b""
        out: list[bytes] = []
        text, ids = b"", None  # behind the last agreement point; ids only while one chunk holds all of the text
        for n, chunk in enumerate(chunks):
            found, first, last = self.known[chunk]
            if n and first is None:
                text, ids = text + chunk, None
                continue
            at = (0, 0)
            if n:
                out.append(self._ids([text + chunk[: first[0]]])[0].tobytes())
                at = first
            if last is not None:
                out.append(found[4 * at[1] : 4 * last[1]])
                at = last
            text, ids = chunk[at[0] :], found[4 * at[1] :]
        return b"".join(out) + (self._ids([text])[0].tobytes() if ids is None else ids)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text."""
        start = 0
        while start < len(texts):
            stop, size, data = start, 0, []
            while stop < len(texts) and size < BATCH_BYTES:
                data.append(texts[stop].encode())
                size += len(data[-1])
                stop += 1
            cut = [split_chunks(d) for d in data]
            self._learn([c for chunks in cut for c in chunks])
            yield from map(self._join, cut)
            start = stop

    def decode(self, ids: bytes) -> str:
        """The text of ids, special tokens included; bytes that form no character become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def chunk_encoder(tokenizer_json: str) -> ChunkEncoder:
    """One encoder, with its memory of chunks, for each worker."""
    return ChunkEncoder(tokenizer_json)


def encoded(text: Column, tokenizer_json: str) -> Column:
    """Token ids of each whole text, as binary: little-endian unsigned 32-bit integers.

    No tokens are added around a text; special tokens written out in it count as
    such. A null or empty text gives no ids (an empty binary).
    """

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = chunk_encoder(tokenizer_json)
        for texts in batches:
            for at in range(0, len(texts), ROWS):  # small answers: neither side holds all ids of a batch
                yield pd.Series(list(encoder.encode(texts[at : at + ROWS].fillna("").tolist())), dtype=object)

    return encode(text)


def decoded(ids: Column, tokenizer_json: str) -> Column:
    """The text of ids as ``encoded`` gives them; null ids give an empty text."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = chunk_encoder(tokenizer_json)
        for packed in batches:
            for at in range(0, len(packed), ROWS):
                yield pd.Series([encoder.decode(x or b"") for x in packed[at : at + ROWS]], dtype=object)

    return decode(ids)
