"""Packing documents into fixed-length sequences with a grouping genetic algorithm.

The algorithm's genes are whole sequences. A child takes well-filled sequences of
one parent, keeps those of the other that share no piece with them, and places
the pieces of the dissolved ones anew by best fit. Pieces are dealt at random into
shards of bounded size; several islands evolve packings of each shard as Spark
tasks of their own, exchange their best ones, and the best of all is kept.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwire.llm.tokenizers_in_tasks import text_encoder
from postwire.session import checkpoint_root

#: Pieces of a shard on average, islands for each shard, packings on an island, children in each round.
SHARD_PIECES, ISLANDS, PACKINGS, CHILDREN = 4096, 3, 4, 12

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int) -> DataFrame:
    """Each document's ids with an end id, cut into pieces of ``capacity``; the first takes what is left over.

    A null or empty text gives one piece with the end id alone.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = text_encoder(tokenizer_json), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            numbers = [None if pd.isna(x) else int(x) for x in batch.doc_id]
            for doc_id, text in zip(numbers, batch.text, strict=True):
                ids = encode(text) + end
                n = len(ids) // 4
                bounds = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                for piece, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b])))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(cut, PIECES)


def best_fit(lengths: np.ndarray, order: np.ndarray, bins: np.ndarray, free: np.ndarray, capacity: int) -> np.ndarray:
    """Put pieces, in the given order, where they leave least room; ``bins`` changes, the room left comes back."""
    room = free.tolist()
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    some = 0  # bit r: there is a sequence with room r
    for b, r in enumerate(room):
        by_room[r].append(b)
        some |= 1 << r
    for i, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        fits = some >> length
        if fits:
            r = length + (fits & -fits).bit_length() - 1
            b = by_room[r].pop()
            if not by_room[r]:
                some &= ~(1 << r)
        else:
            r, b = capacity, len(room)
            room.append(r)
        bins[i] = b
        room[b] = r - length
        by_room[r - length].append(b)
        some |= 1 << (r - length)
    return np.array(room, np.int64)


class Shard:
    """Packings of one shard's pieces; a packing gives each piece the number of its sequence."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: int):
        self.lengths, self.capacity = lengths, capacity
        self.random = np.random.default_rng(seed)
        self.least = max(-(-int(lengths.sum()) // capacity), int((2 * lengths > capacity).sum()))

    def start(self, noise: float) -> np.ndarray:
        """Best fit from the longest piece on; with noise, in a disturbed order."""
        order = np.argsort(-self.lengths * (1 + noise * self.random.random(len(self.lengths))), kind="stable")
        bins = np.empty(len(self.lengths), np.int64)
        best_fit(self.lengths, order, bins, np.empty(0, np.int64), self.capacity)
        return bins

    def fitness(self, bins: np.ndarray) -> tuple[int, float]:
        """Fewer sequences first, then uneven ones: a nearly empty sequence is soon dissolved."""
        loads = np.bincount(bins, self.lengths)
        return -len(loads), float(np.square(loads / self.capacity).sum())

    def child(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Inject well-filled sequences of ``one`` into ``other``."""
        loads = np.bincount(one, self.lengths)
        share = self.random.uniform(0.2, 0.6)
        chosen = (loads >= np.quantile(loads, 1 - share)) & (self.random.random(len(loads)) < 0.8)
        injected = chosen[one]
        broken = np.zeros(int(other.max()) + 1, bool)
        broken[other[injected]] = True
        # a few of the emptiest go as well, so that their pieces can fill gaps
        left = np.bincount(other, self.lengths)
        broken |= left <= np.quantile(left, 0.02)
        stay = ~injected & ~broken[other]
        displaced = np.flatnonzero(~injected & ~stay)
        mixed = np.where(injected, one, other + len(loads))
        kept = injected | stay
        bins = np.empty(len(one), np.int64)
        _, bins[kept] = np.unique(mixed[kept], return_inverse=True)
        free = self.capacity - np.bincount(bins[kept], self.lengths[kept]).astype(np.int64)
        best_fit(self.lengths, displaced[np.argsort(-self.lengths[displaced], kind="stable")], bins, free, self.capacity)
        return bins

    def evolve(self, packings: list[np.ndarray]) -> np.ndarray:
        """The best packing after a round; never worse than those given."""
        packings = packings or [self.start(0)]
        while len(packings) < PACKINGS:
            packings.append(self.start(0.3))
        packings = sorted(packings, key=self.fitness, reverse=True)
        for _ in range(CHILDREN):
            if self.fitness(packings[0])[0] == -self.least:
                break
            a, b = self.random.choice(len(packings), 2, replace=False)
            packings = sorted([*packings, self.child(packings[a], packings[b])], key=self.fitness, reverse=True)[:-1]
        return packings[0]


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give each piece a ``sequence_id`` and an ``offset`` in its sequence.

    ``pieces`` needs a ``length`` from 1 to ``capacity``; other columns stay.
    Offsets leave no gaps. Pieces of full length have a sequence of their own.
    """
    checkpoint_root(pieces.sparkSession)
    pieces = pieces.withColumn("item", F.monotonically_increasing_id()).checkpoint()  # numbers must not change any more
    short = F.col("length") < capacity
    shards = max(1, -(-pieces.filter(short).count() // SHARD_PIECES))
    given = pieces.columns
    columns = [*given, "shard", "island", "bin"]
    dealt = pieces.filter(short).withColumns({"shard": F.pmod(F.xxhash64("item"), F.lit(shards)), "bin": F.lit(-1).cast("long")})

    def evolve(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """One round on an island, or on all packings of a shard: rows hold a packing for each island they come from."""
        rows = rows.sort_values(["island", "item"], kind="stable")
        elites = [x for _, x in rows.groupby("island")]
        found = elites[0].copy()
        shard = Shard(found["length"].to_numpy(), capacity, abs(hash(tuple(map(int, key)))))
        found["bin"] = shard.evolve([x["bin"].to_numpy() for x in elites if x["bin"].iat[0] >= 0])
        found["island"] = int(key[1]) if len(key) > 1 else 0
        return found[columns]

    islands = dealt.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1)))).select(columns)
    schema = islands.schema
    alone = islands.groupBy("shard", "island").applyInPandas(evolve, schema)
    # the best packing of each island also goes to the next one
    visits = F.explode(F.array(F.col("island"), (F.col("island") + 1) % ISLANDS))
    visited = alone.withColumn("host", visits).groupBy("shard", "host").applyInPandas(evolve, schema)

    def settle(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        best = evolve(key, rows).sort_values(["bin", "item"])
        best["offset"] = best.groupby("bin")["length"].cumsum() - best["length"]
        best["sequence_id"] = best["shard"].astype("int64") * (1 << 24) + best["bin"]
        return best[[*given, "sequence_id", "offset"]]

    full = pieces.filter(~short).withColumns({"sequence_id": -1 - F.col("item"), "offset": F.lit(0).cast("long")})
    packed = visited.groupBy("shard").applyInPandas(settle, full.schema)
    return packed.unionByName(full).drop("item")


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack the texts of ``docs`` into as few sequences of ``capacity`` tokens as can be found.

    Reads ``doc_id`` and ``text`` only. Gives a row for each piece: ``doc_id``,
    ``piece``, ``start`` (ids of the document before it), ``length``, ``ids_crc32``,
    ``sequence_id``, ``offset``. Repeated documents are packed as often as they
    occur; an empty table gives no rows.
    """
    return pack_pieces(token_pieces(docs, tokenizer_json, capacity, end_id), capacity)
