"""Vectors as four bytes: the nearest entry of a learned codebook for each quarter.

Components are integers, so that the same vectors give the same codebooks on any
cluster. Spark assigns and sums the vectors of each partition; only sums for each
codebook entry come together. The nearest entry is found by Orchard's search: every
entry has a list of the others by distance. A search follows the list of the nearest
entry so far and jumps to the list of each nearer one that it meets. No entry beyond
twice the current distance can be nearer, so there the search stops.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

#: Parts of a vector, entries of a codebook, rounds of learning, and steps between neighbouring integers of a component.
PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
#: Largest component in size; beyond it, sums of squares would leave 64 bits.
LARGEST = float(2**27)
#: Vectors that are searched for at a time.
TOGETHER = 4096


class Codebook:
    """Finds the nearest of some entries, all being rows of integers."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        apart = np.square(entries[:, None] - entries).sum(2)
        self.others = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.sqrt(np.take_along_axis(apart, self.others, 1).astype(float))
        # searches start at the entry with the nearest component sum
        self.by_sum = np.argsort(entries.sum(1), kind="stable")
        self.sums = entries.sum(1)[self.by_sum]

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each point's nearest entry, the lower number on a tie."""
        found = self.by_sum[np.minimum(np.searchsorted(self.sums, points.sum(1)), len(self.sums) - 1)]
        error = np.square(points - self.entries[found]).sum(1)
        visited = np.zeros((len(points), len(self.entries)), bool)
        visited[np.arange(len(points)), found] = True
        at = np.zeros(len(points), np.int64)  # place in the list of the entry found so far
        search = np.arange(len(points))
        while search.size:
            # the margin covers the rounding of square roots
            near = self.apart[found[search], at[search]] <= 2 * np.sqrt(error[search]) * (1 + 1e-12)
            search = search[near]
            entry = self.others[found[search], at[search]]
            at[search] += 1
            new = ~visited[search, entry]
            asked, entry = search[new], entry[new]
            visited[asked, entry] = True
            squares = np.square(points[asked] - self.entries[entry]).sum(1)
            better = (squares < error[asked]) | ((squares == error[asked]) & (entry < found[asked]))
            asked = asked[better]
            found[asked], error[asked], at[asked] = entry[better], squares[better], 0
            search = search[at[search] < len(self.entries)]
        return found, error


def _parts(column: pa.Array) -> np.ndarray:
    """Integer vectors by part: part, vector, component."""
    return column.flatten().to_numpy().reshape(len(column), PARTS, -1).transpose(1, 0, 2)


def _whole(vectors: DataFrame) -> Column:
    """``embedding`` in integers; null for vectors that take no part."""
    fits = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double") * SCALE) <= LARGEST))
    return F.when(fits, F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)))


def _moved(points: DataFrame, entries: np.ndarray) -> np.ndarray:
    """The entries (part, entry, component), each moved to the mean of its parts, rounded down."""
    books = [Codebook(x) for x in entries]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(entries), np.zeros(entries.shape[:2], np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, TOGETHER):
                for part, rows in enumerate(_parts(batch["point"].slice(start, TOGETHER))):
                    found, _ = books[part].nearest(rows)
                    np.add.at(total[part], found, rows)
                    np.add.at(count[part], found, 1)
        part, entry = np.nonzero(count)
        columns = [*map(pa.array, (part, entry, count[part, entry])), pa.array(total[part, entry].tolist(), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["part", "entry", "n", "total"])

    each = points.select("point").mapInArrow(sums, "part bigint, entry bigint, n bigint, total array<bigint>")
    totals = [F.sum(F.get("total", F.lit(i))).alias(f"sum_{i}") for i in range(entries.shape[2])]
    moved = entries.copy()
    for part, entry, n, *total in each.groupBy("part", "entry").agg(F.sum("n"), *totals).collect():  # one row for each entry
        moved[part, entry] = [x // n for x in total]
    return moved


def learned_codebooks(vectors: DataFrame) -> np.ndarray:
    """The codebooks of all ``vectors`` (``vec_id``, ``embedding``): part, entry, component.

    They start as the parts of the vectors with the smallest ids; fewer vectors than
    ``ENTRIES`` make fewer entries. An entry that no part is nearest to stays. Vectors
    take no part that are null, hold null or non-finite components or larger ones than
    ``LARGEST / SCALE``, or are not of the commonest length, which must divide by
    ``PARTS``. Without any vector there are no entries.
    """
    points = vectors.select("vec_id", _whole(vectors).alias("point")).filter(F.size("point") > 0)
    lengths = points.groupBy(F.size("point").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return np.zeros((PARTS, 0, 0), np.int64)
    if lengths["n"] % PARTS:
        raise ValueError(f"vectors of {lengths['n']} components have no {PARTS} equal parts")
    points = points.filter(F.size("point") == lengths["n"])
    first = points.orderBy("vec_id", "point").limit(ENTRIES).collect()
    entries = np.array([r["point"] for r in first], np.int64).reshape(len(first), PARTS, -1).transpose(1, 0, 2)
    for _ in range(ROUNDS):
        entries = _moved(points, entries)
    return entries


CODE = StructType([StructField("code", StringType()), StructField("error", LongType())])


def encoded_vectors(vectors: DataFrame, entries: np.ndarray) -> DataFrame:
    """``vectors`` with ``code`` and ``error``, in place of columns of these names.

    ``code`` has two hex digits for each part, the number of its nearest entry;
    ``error`` is the sum of the squared distances, in integers. Vectors that can't be
    encoded (see ``learned_codebooks``) are left out; repeated rows stay.
    """
    books = [Codebook(x) for x in entries if len(x)]

    @F.arrow_udf(CODE)
    def code(column: pa.Array) -> pa.Array:
        numbers, errors = np.zeros((len(column), PARTS), np.uint8), np.zeros(len(column), np.int64)
        for start in range(0, len(column), TOGETHER):
            for part, rows in enumerate(_parts(column.slice(start, TOGETHER))):
                numbers[start : start + TOGETHER, part], error = books[part].nearest(rows)
                errors[start : start + TOGETHER] += error
        return pa.StructArray.from_arrays([pa.array([x.tobytes().hex() for x in numbers], pa.string()), pa.array(errors)], CODE.names)

    given = F.struct(*vectors.drop(*CODE.names).columns)
    points = vectors.select(given.alias("row"), _whole(vectors).alias("point")).filter(F.size("point") == (entries.shape[0] * entries.shape[2] or -2))
    return points.select("row", code("point").alias("coded")).select("row.*", "coded.*")


def decoded_vector(code: Column, entries: np.ndarray) -> Column:
    """The vector that ``code`` stands for: the middle of its entries' steps; null for a null code."""

    @F.arrow_udf(ArrayType(DoubleType()))
    def vector(codes: pa.Array) -> pa.Array:
        numbers = [None if c is None else np.frombuffer(bytes.fromhex(c), np.uint8) for c in codes.to_pylist()]
        return pa.array([None if n is None else ((entries[np.arange(PARTS), n] + 0.5) / SCALE).ravel() for n in numbers], pa.list_(pa.float64()))

    return vector(code)
