"""Groups of documents whose SimHash fingerprints differ in few bits.

Two fingerprints that differ in at most ``DIFFERENCES`` bits differ in at most ``t``
bits of some part, if the parts' allowances ``t``, each plus one, add up to
``DIFFERENCES + 1``. Correlated bits share a part, and dynamic programming gives each
part the allowance that costs the fewest keys and expected candidates; a part may
also get none. Both fingerprints then have a key in common: the bits set in both,
which each reaches by clearing at most ``t`` of its own. One shuffle brings the
fingerprints with a common key together, where they are compared. Keys that very many
share are refined by the bits outside the part.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_digest

from postwire.llm.near_duplicates import linked_groups
from postwire.session import checkpoint_root

BITS, DIFFERENCES = 64, 3
#: Words of a shingle, and the seed of its hash.
WORDS, SEED = 3, 42
#: Bytes of a text that are hashed at a time.
STRETCH = 1 << 20
#: Fingerprints with a common key, above which the key is refined, unless fewer bits than this are left.
CROWD, LEAST_BITS = 16384, 16
#: Keys that cost as much as a candidate: keys are moved and sorted, candidates only compared where they already are.
CANDIDATE = 0.1


# -------------------------------------------------------------- fingerprints


def _shingles(text: bytes) -> Iterator[list[bytes]]:
    """Runs of ``WORDS`` words, or the only, shorter one; in lists that hold a stretch of the text each."""
    text, start, before, several = text.lower(), 0, [], False
    while start < len(text):
        gap = re.compile(rb"\s").search(text, start + STRETCH)
        end = gap.start() if gap else len(text)
        words = before + text[start:end].split()
        if len(words) >= WORDS:
            several = True
            yield [b" ".join(run) for run in zip(*(words[i:] for i in range(WORDS)), strict=False)]
        start, before = end, words[1 - WORDS :]
    if before and not several:
        yield [b" ".join(before)]


def fingerprint(text: str | None) -> int:
    """A bit is set if it is set in over half of the shingles' hashes; 0 for a text without words."""
    ones, shingles = np.zeros(BITS, np.int64), 0
    for some in _shingles((text or "").encode()):
        hashes = b"".join([xxh64_digest(x, SEED) for x in some])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
        shingles += len(some)
    return int.from_bytes(np.packbits(2 * ones > shingles).tobytes(), "big", signed=True)


@F.arrow_udf(LongType())
def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array([fingerprint(x.as_py()) for x in texts], pa.int64())


# --------------------------------------------------------------------- parts


class Part(NamedTuple):
    """Bits of a fingerprint, and in how many of them two may differ."""

    bits: list[int]
    allowed: int


def _at_most(chances: np.ndarray) -> np.ndarray:
    """Expected ways to choose 0, up to 1, ... up to ``DIFFERENCES`` things that each can be chosen with a chance."""
    ways = np.eye(1, DIFFERENCES + 1)[0]
    for chance in chances:
        ways[1:] += chance * ways[:-1]
    return np.cumsum(ways)


def _allotted(costs: np.ndarray) -> tuple[float, list[int]]:
    """The least total cost, and allowances that reach it; ``costs`` has a row per part, for allowances from -1 on."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for row in costs:
        options = [(used + i, (cost + row[i], [*chosen, i - 1])) for used, (cost, chosen) in best.items() for i in range(len(row)) if used + i < len(row)]
        best = {used: min(o for u, o in options if u == used) for used in {u for u, _ in options}}
    return best[DIFFERENCES + 1]


class Bits:
    """How often each bit is set among ``n`` fingerprints, and each two together."""

    def __init__(self, n: int, together: np.ndarray):
        self.n = n
        share = together / max(n, 1)
        self.set = np.diag(share)
        spread = np.sqrt(self.set * (1 - self.set)) + 1e-9
        self.alike = np.abs(share - np.outer(self.set, self.set)) / np.outer(spread, spread)

    def grouped(self, bits: list[int], parts: int) -> list[list[int]]:
        """Bits in parts of about equal size; each takes the bits most correlated with those it has."""
        left, groups = list(bits), []
        for i in range(parts, 0, -1):
            group = [max(left, key=lambda b: self.alike[b, left].sum())]
            left.remove(group[0])
            while len(group) < (len(left) + len(group)) // i:
                group.append(max(left, key=lambda b: self.alike[b, group].sum()))
                left.remove(group[-1])
            groups.append(group)
        return groups

    def planned(self, bits: list[int], numbers: range) -> list[Part]:
        """Parts of ``bits`` with allowances, in the cheapest of several ``numbers`` of parts."""
        plans = []
        for parts in numbers:
            groups = self.grouped(bits, parts)
            costs = np.zeros((parts, DIFFERENCES + 2))
            for row, group in zip(costs, groups, strict=True):
                p = self.set[group]
                differ = 2 * p * (1 - p)
                candidates = self.n * np.prod(1 - differ) * _at_most(differ / (1 - differ))
                row[1:] = _at_most(p) + CANDIDATE * candidates
            cost, allowed = _allotted(costs)
            plans.append((cost, [Part(g, a) for g, a in zip(groups, allowed, strict=True) if a >= 0]))
        return min(plans, key=lambda plan: plan[0])[1]


def _bits(prints: DataFrame) -> Bits:
    """Statistics of all fingerprints (column ``print``)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        together, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch["print"].to_numpy(zero_copy_only=False)
            rows = (values[:, None] >> np.arange(BITS) & 1).astype(np.float32)
            together += rows.T @ rows
            n += len(rows)
        counts = np.append(together.astype(np.int64).ravel(), n)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(counts.size)), pa.array(counts)], ["at", "n"])

    counts = np.zeros(BITS * BITS + 1, np.int64)
    for at, n in prints.mapInArrow(counted, "at bigint, n bigint").groupBy("at").agg(F.sum("n")).collect():
        counts[at] = n
    return Bits(int(counts[-1]), counts[:-1].reshape(BITS, BITS))


# --------------------------------------------------------------------- links


def _mixed(key: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Hashes of pairs of 64-bit numbers."""
    x = key * np.uint64(0x9E3779B97F4A7C15) + value
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


KEYS = "print bigint, way int, key bigint"


def _keys(rows: DataFrame, ways: list[list[tuple[int, Part]]]) -> DataFrame:
    """All keys of each row's fingerprint, below the ``key`` it has; ``ways`` gives numbered parts for each ``way``."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, way, key = (batch[c].to_numpy() for c in ("print", "way", "key"))
            for at, parts in enumerate(ways):
                chosen, above = prints[way == at].view(np.uint64), key[way == at].view(np.uint64)
                for number, part in parts:
                    inside = np.uint64(sum(1 << b for b in part.bits))
                    for cleared in (c for n in range(part.allowed + 1) for c in combinations(part.bits, n)):
                        clear = np.uint64(sum(1 << b for b in cleared))
                        able = (chosen & clear) == clear
                        keys = _mixed(above[able] + np.uint64(number), chosen[able] & inside & ~clear)
                        columns = [chosen[able].view(np.int64), np.full(keys.size, number, np.int32), keys.view(np.int64)]
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["print", "way", "key"])

    return rows.mapInArrow(found, KEYS)


def _near(key: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
    """Links between fingerprints of one key, enough to join all that are near each other; rows are sorted by key."""
    label = np.arange(key.size)
    left, apart, found = np.arange(key.size), 0, []
    while left.size:
        apart += 1
        left = left[left + apart < key.size]
        left = left[key[left] == key[left + apart]]
        one, other = left, left + apart
        near = (np.bitwise_count((prints[one] ^ prints[other]).view(np.uint64)) <= DIFFERENCES) & (label[one] != label[other])
        one, other = one[near], other[near]
        # equal labels are joined by links already found
        least = np.minimum(label[one], label[other])
        np.minimum.at(label, one, least)
        np.minimum.at(label, other, least)
        found.append((prints[one], prints[other]))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate([x[i] for x in found] or [prints[:0]])) for i in (0, 1)], ["a", "b"])


#: A near pair ``a, b``; or, with a ``way``, a fingerprint ``a`` and its key ``b`` that is to be refined.
COMPARED = "a bigint, b bigint, way int"


def _compared(keys: DataFrame, refined: list[int]) -> DataFrame:
    """Links between the fingerprints of each key, or all its fingerprints if it is crowded and its way is in ``refined``."""
    most = CROWD

    def links(prints: np.ndarray, key: np.ndarray) -> pa.RecordBatch:
        near = _near(key, prints)
        return near.append_column("way", pa.nulls(len(near), pa.int32()))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints, key, way = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        crowded = None
        for batch in filter(len, batches):  # sorted by key; the last one may go on in the next batch
            prints, key, way = (np.append(x, batch[c].to_numpy()) for x, c in ((prints, "print"), (key, "key"), (way, "way")))
            latest = key[-1]
            starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            sizes = np.diff(starts, append=key.size)
            crowds = ((sizes > most) | (key[starts] == crowded)) & np.isin(way[starts], refined)
            if crowds.any():
                crowded = key[starts[crowds][-1]]  # what follows of it goes the same way
                apart = np.repeat(crowds, sizes)
                yield pa.RecordBatch.from_arrays([pa.array(x[apart]) for x in (prints, key, way)], ["a", "b", "way"])
                prints, key, way = (x[~apart] for x in (prints, key, way))
            last = np.searchsorted(key, latest)
            yield links(prints[:last], key[:last])
            prints, key, way = (x[last:] for x in (prints, key, way))
        yield links(prints, key)

    return keys.repartition("key").sortWithinPartitions("key").mapInArrow(found, COMPARED)


def _links(prints: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of distinct fingerprints (column ``print``) that join all near ones."""
    bits = _bits(prints)
    rows = prints.select("print", F.lit(0).alias("way"), F.lit(0).cast("long").alias("key"))
    left, links = [list(range(BITS))], []
    numbers = range(2, DIFFERENCES + 2)
    while True:
        planned = [(way, part) for way, rest in enumerate(left) for part in bits.planned(rest, numbers)]
        ways = [[(n, part) for n, (way, part) in enumerate(planned) if way == at] for at in range(len(left))]
        left = [[b for b in left[way] if b not in part.bits] for way, part in planned]
        compared = _compared(_keys(rows, ways), [way for way, rest in enumerate(left) if len(rest) >= LEAST_BITS]).checkpoint()
        links.append(compared.filter("way IS NULL").select("a", "b"))
        rows = compared.filter("way IS NOT NULL").select(F.col("a").alias("print"), "way", F.col("b").alias("key"))
        if rows.isEmpty():
            break
        numbers = range(2, 3)  # halves leave the fewest bits
    every = links[0]
    for more in links[1:]:
        every = every.union(more)
    return every


def fingerprint_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each row of ``docs``.

    Fingerprints that differ in at most ``DIFFERENCES`` bits are linked, and so are
    all that links lead to; ``component_id`` is the smallest ``doc_id`` among these
    (null if they have none). Shingles are runs of three words between ASCII white
    space, A-Z in lower case, counted as often as they occur; a text of fewer words
    is one shingle. Null, empty and blank texts have the fingerprint 0.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select("doc_id", _fingerprints("text").alias("print")).checkpoint()
    prints = rows.groupBy("print").agg(F.min("doc_id").alias("least_id")).checkpoint()
    groups = linked_groups(_links(prints.select("print"))).toDF("print", "label")
    labelled = prints.join(groups, "print", "left").withColumn("label", F.coalesce("label", "print"))
    heads = labelled.groupBy("label").agg(F.min("least_id").alias("component_id"))
    found = labelled.join(heads, "label").select("print", "component_id")
    return rows.join(found, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
