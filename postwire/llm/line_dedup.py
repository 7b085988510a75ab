"""Dropping lines that many documents share, by probing a minimal perfect hash.

A first pass over the corpus counts in how many documents each long line occurs.
The lines to drop go into an index of bounded shards: a minimal perfect hash
numbers the lines of a shard without gaps, and plain arrays hold a fingerprint, the
count and the document that keeps the line under that number. The documents then
probe these arrays with the hashes of their lines; no line is joined or shuffled
with its text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwire.session import checkpoint_root, run_folder

WHITE_SPACE = " \t\n\x0b\f\r"

#: Lines in a shard on average (about 20 MB), shards that a worker holds at a time, and lines probed at a time.
SHARD_LINES, HELD_SHARDS, PROBED_LINES = 1_000_000, 3, 2_000_000

SHARD = "shard bigint, sizes array<bigint>, bits binary, fingerprints binary, counts binary, keepers binary"


def _mixed(hashes: np.ndarray, level: int) -> np.ndarray:
    """The hashes anew for each level, every bit depending on all others."""
    x = hashes.view(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Numbers distinct 64-bit hashes from 0 without gaps, in about 3 bits each.

    Each level has two slots for each hash left over. Hashes alone in their slot
    set its bit, the others go on to the next level. A hash's number is the count
    of bits set before its own.
    """

    def __init__(self, sizes: list[int], bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.before = np.cumsum(np.bitwise_count(bits), dtype=np.int64) - np.bitwise_count(bits)

    @classmethod
    def build(cls, hashes: np.ndarray) -> PerfectHash:
        sizes, levels = [], []
        while hashes.size:
            if len(sizes) == 64:
                raise ValueError("the hashes are not distinct")
            size = 64 * -(-2 * hashes.size // 64)
            slots = (_mixed(hashes, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(slots, minlength=size) == 1
            sizes.append(size)
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            hashes = hashes[~alone[slots]]
        return cls(sizes, np.concatenate([*levels, np.zeros(0, "<u8")]))

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash. One that isn't indexed gets -1 or any number."""
        numbers = np.full(hashes.size, -1, np.int64)
        left, start = np.arange(hashes.size), 0
        for level, size in enumerate(self.sizes):
            slots = (_mixed(hashes[left], level) % np.uint64(size)).astype(np.int64) + start
            word, bit = self.bits[slots >> 6], (slots & 63).astype(np.uint64)
            found = (word >> bit) & np.uint64(1) == 1
            below = word & ((np.uint64(1) << bit) - np.uint64(1))
            numbers[left[found]] = (self.before[slots >> 6] + np.bitwise_count(below))[found]
            left, start = left[~found], start + size
        return numbers


def line_keys(text: Column, least: int) -> Column:
    """A hash and a fingerprint of each line, in order; null for lines of fewer than ``least`` characters.

    White space around a line and the case of A to Z don't matter.
    """
    key = F.transform(F.split(text, "\n"), lambda x: F.translate(F.btrim(x, F.lit(WHITE_SPACE)), ascii_uppercase, ascii_lowercase))
    return F.transform(key, lambda x: F.when(F.length(x) >= least, F.struct(F.xxhash64(x).alias("line"), F.hash(x).alias("print"))))


def build_index(docs: DataFrame, least_length: int, least_documents: int) -> tuple[str, int]:
    """Write the index of the lines in at least ``least_documents`` documents; its folder and number of shards."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    lines = docs.select("doc_id", F.explode(F.array_distinct(line_keys(F.coalesce("text", F.lit("")), least_length))).alias("key"))
    counted = lines.filter("key IS NOT NULL").groupBy("key.line", "key.print").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper"))
    common = counted.filter(F.col("n") >= least_documents).checkpoint()
    shards = max(1, -(-common.count() // SHARD_LINES))

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        hashes = rows["line"].to_numpy(np.int64)
        numbering = PerfectHash.build(hashes)
        order = np.argsort(numbering.number(hashes))
        columns = [rows[c].fillna(-1).to_numpy(t)[order].tobytes() for c, t in (("print", "<i4"), ("n", "<i8"), ("keeper", "<i8"))]
        row = [int(key[0]), numbering.sizes, numbering.bits.tobytes(), *columns]
        return pd.DataFrame([row], columns=[c.split()[0] for c in SHARD.split(", ")])

    path = run_folder(spark, "line-index")
    sharded = common.withColumn("shard", F.pmod("line", F.lit(shards)))
    sharded.groupBy("shard").applyInPandas(build, SHARD).write.partitionBy("shard").parquet(path)
    return path, shards


@lru_cache(maxsize=HELD_SHARDS)
def _shard(path: str, shard: int) -> tuple[PerfectHash, np.ndarray, np.ndarray] | None:
    """A shard from the shared folder; None if no line is in it."""
    files, folder = FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (None, path)
    try:
        row = pq.read_table(f"{folder}/shard={shard}", filesystem=files, partitioning=None).to_pylist()[0]
    except FileNotFoundError:
        return None
    numbering = PerfectHash(row["sizes"], np.frombuffer(row["bits"], "<u8"))
    return numbering, np.frombuffer(row["fingerprints"], "<i4"), np.frombuffer(row["keepers"], "<i8")


def _dropped(path: str, shards: int, doc_ids: np.ndarray, hashes: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Which lines are indexed and kept by another document; each shard is read once."""
    drop = np.zeros(hashes.size, bool)
    of = hashes % shards
    for shard in np.unique(of).tolist():
        if held := _shard(path, shard):
            numbering, fingerprints, keepers = held
            mine = np.flatnonzero(of == shard)
            number = numbering.number(hashes[mine])
            known = (number >= 0) & (fingerprints[number] == prints[mine])
            drop[mine] = known & (keepers[number] != doc_ids[mine])
    return drop


def drop_common_lines(docs: DataFrame, least_length: int = 20, least_documents: int = 3) -> DataFrame:
    """Drop lines that occur in several documents from all but the one with the largest ``doc_id``.

    Lines are parted by newlines and compared as ``line_keys`` says. All columns of
    ``docs`` stay, with the lines left in ``text``; ``n_lines`` and ``n_dropped`` are
    added, in place of columns of these names. A null text counts as one empty
    line and stays null; a text without any line left is empty. Rows with the same
    ``doc_id`` count as documents of their own and keep or drop a line alike.
    """
    path, shards = build_index(docs, least_length, least_documents)

    @F.pandas_udf("array<boolean>")
    def probe(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        waiting: list[tuple[np.ndarray, ...]] = []

        def answers() -> Iterator[pd.Series]:
            doc_ids, hashes, prints = (np.concatenate(x) for x in list(zip(*waiting, strict=True))[:3])
            flags = np.zeros(hashes.size, bool)
            long = np.flatnonzero(hashes != 0)
            flags[long] = _dropped(path, shards, doc_ids[long], hashes[long], prints[long])
            at = 0
            for *_, sizes in waiting:
                ends = at + np.cumsum(sizes)
                yield pd.Series([flags[b - n : b] for b, n in zip(ends.tolist(), sizes.tolist(), strict=True)], dtype=object)
                at += int(sizes.sum())

        for doc_ids, hashes, prints in batches:
            sizes = hashes.map(len).to_numpy(np.int64)
            ids = np.repeat(doc_ids.fillna(-1).to_numpy(np.int64), sizes)
            waiting.append((ids, np.concatenate([*hashes, np.zeros(0, np.int64)]), np.concatenate([*prints, np.zeros(0, np.int32)]), sizes))
            if sum(len(x[1]) for x in waiting) >= PROBED_LINES:
                yield from answers()
                waiting.clear()
        if waiting:
            yield from answers()

    given = [c for c in docs.columns if c not in ("n_lines", "n_dropped", "text")]
    keys = line_keys(F.coalesce("text", F.lit("")), least_length)
    probed = docs.select(F.struct(*given).alias("row"), "text", keys.alias("keys")).select(
        "row",
        "text",
        probe(
            F.col("row.doc_id"),
            F.transform("keys", lambda k: F.coalesce(k["line"], F.lit(0).cast("long"))),
            F.transform("keys", lambda k: F.coalesce(k["print"], F.lit(0))),
        ).alias("drop"),
    )
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.get("drop", i))
    result = probed.select(
        "row.*",
        F.array_join(kept, "\n").alias("text"),
        F.size("drop").cast("long").alias("n_lines"),
        F.size(F.filter("drop", lambda x: x)).cast("long").alias("n_dropped"),
    )
    return result.select(*docs.drop("n_lines", "n_dropped").columns, "n_lines", "n_dropped")
