"""Nearest neighbours of many query vectors by shifted space-filling curves.

Several Hilbert curves run through random projections of the vectors. Spark
range-partitions all vectors by their place on each curve, and each query is
ranked against its neighbours there; the merged windows give its neighbours and
bound the distance of the last. The first curve also cuts the vectors into blocks of
near ones. A query then goes to just those blocks that can hold a vector within its
bound, and what is nearer there is added, which makes the result exact. Where the data have structure most blocks drop out;
vectors that are random in all directions leave none to drop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postwire.session import checkpoint_root

#: Curves, dimensions and bits of each that a place on a curve has, and neighbours ranked on either side.
CURVES, DIMENSIONS, BITS, REACH = 4, 8, 7, 64
#: Vectors that the spread of the projections is taken from, and vectors and queries in a block, at most.
FIT_ROWS, BLOCK_VECTORS, BLOCK_QUERIES = 2000, 4096, 512


def hilbert_place(cells: np.ndarray) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``DIMENSIONS`` cell numbers of ``BITS`` bits."""
    x = cells.T.astype(np.int64).copy()
    for q in (1 << b for b in range(BITS - 1, 0, -1)):  # undo the turns of each finer cube
        for i in range(len(x)):
            turned = (x[i] & q) != 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(turned, q - 1, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for q in (1 << b for b in range(BITS - 1, 0, -1)):
        flip ^= np.where(x[-1] & q, q - 1, 0)
    x ^= flip
    place = np.zeros_like(x[0])
    for b in range(BITS - 1, -1, -1):
        for i in range(len(x)):
            place = place << 1 | (x[i] >> b & 1)
    return place


def _distances(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    gaps = vectors - query
    gaps *= gaps
    return np.sqrt(gaps.sum(1))


def _within(queries: np.ndarray, bounds: np.ndarray, vectors: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Whether each vector may lie within the bound of each query; ``squares`` has the vectors' squared lengths.

    One matrix product gives all distances but for rounding errors, which the margin covers.
    """
    lengths = np.square(queries).sum(1)
    most = np.square(bounds) - lengths + 1e-9 * (lengths + squares.max())
    # numbers too large to be squared give no answer, and stay
    return ~(squares - 2 * queries @ vectors.T > most[:, None])


def _matrix(vectors: pa.Array) -> np.ndarray:
    """A row for each of some vectors of one length."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


FOUND = "id bigint, near bigint, apart double"


def _found(rows: list[tuple[int, int, float]]) -> pa.RecordBatch:
    kinds = {"id": pa.int64(), "near": pa.int64(), "apart": pa.float64()}
    return pa.RecordBatch.from_pydict({name: pa.array([row[i] for row in rows], kind) for i, (name, kind) in enumerate(kinds.items())})


def _on_curves(vectors: DataFrame, fitted: np.ndarray) -> DataFrame:
    """Each row once for every curve, with its ``curve`` and ``place``."""
    random = np.random.default_rng(3)
    lenses = random.normal(size=(CURVES, fitted.shape[1], DIMENSIONS)) / np.sqrt(fitted.shape[1])
    centres = np.array([(fitted @ lens).mean(0) for lens in lenses])
    spreads = np.array([(fitted @ lens).std(0) + 1e-9 for lens in lenses])
    shifts = random.random((CURVES, DIMENSIONS))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in filter(len, batches):
            points = _matrix(rows["vector"])
            for curve in range(CURVES):
                cells = ((points @ lenses[curve] - centres[curve]) / spreads[curve] / 6 + 0.5) * 2**BITS + shifts[curve]
                place = hilbert_place(np.clip(cells, 0, 2**BITS - 1).astype(np.int64))
                yield rows.append_column("curve", pa.array(np.full(len(place), curve, np.int32))).append_column("place", pa.array(place))

    return vectors.mapInArrow(places, f"id bigint, is_query boolean, vector {vectors.schema['vector'].dataType.simpleString()}, curve int, place bigint")


def curve_neighbours(placed: DataFrame, k: int) -> DataFrame:
    """``id, near, apart``: the ``k + 1`` nearest vectors to each query in its windows on all curves."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before: list[pa.RecordBatch] = []
        for batch in filter(len, batches):  # in order along the curves
            rows = pa.concat_batches([*before, batch])
            points = _matrix(rows["vector"])
            curve, ids, is_query = (rows[c].to_numpy(zero_copy_only=False) for c in ("curve", "id", "is_query"))
            found = []
            for i in np.flatnonzero(is_query).tolist():
                near = np.arange(max(0, i - REACH), min(len(ids), i + REACH + 1))
                near = near[(curve[near] == curve[i]) & ~is_query[near] & (ids[near] != ids[i])]
                apart = _distances(points[i], points[near])
                best = np.argsort(apart)[: k + 1]
                found += [(ids[i], n, d) for n, d in zip(ids[near[best]].tolist(), apart[best].tolist(), strict=True)]
            yield _found(found)
            before = [rows.slice(max(0, len(ids) - REACH))]

    ordered = placed.repartitionByRange("curve", "place").sortWithinPartitions("curve", "place")
    merged = ordered.mapInArrow(windows, FOUND).groupBy("id", "near").agg(F.min("apart").alias("apart"))
    nearest = F.row_number().over(Window.partitionBy("id").orderBy("apart", "near"))
    return merged.withColumn("n", nearest).filter(F.col("n") <= k + 1).drop("n")


BLOCK = "ids binary, points binary, bounds binary, centre array<double>, radius double, reach double"


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Rows packed into blocks of neighbours on the first curve, each with a ball around it."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                points = _matrix(part["vector"])
                centre = points.mean(0)
                ids, bounds = part["id"].to_numpy(), part["bound"].to_numpy()
                row = [ids.tobytes(), points.tobytes(), bounds.tobytes(), centre, _distances(centre, points).max(), bounds.max()]
                yield pa.RecordBatch.from_pydict({c.split()[0]: [value] for c, value in zip(BLOCK.split(", "), row, strict=True)})

    return rows.repartitionByRange("place").sortWithinPartitions("place").select("id", "vector", "bound").mapInArrow(pack, BLOCK)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest of ``vectors`` to each of ``queries`` by Euclidean distance, itself excepted.

    Both have a ``vec_id`` and an ``embedding``. Gives ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the distance in double precision; equal distances go by
    ``vec_id``, and a query with fewer others gets all. Vectors that are null, zero,
    or hold null or non-finite components take no part, nor do those whose length
    is not the commonest. Many copies of a vector cost no more than one: only its
    ``k + 1`` smallest ids can be in a result.
    """
    checkpoint_root(vectors.sparkSession)
    limit = F.lit(float("inf"))

    def usable(rows: DataFrame) -> DataFrame:
        # NaN counts as the largest number
        least, most = F.array_min("embedding"), F.array_max("embedding")
        finite = F.forall("embedding", lambda x: x.isNotNull()) & (least > -limit) & (most < limit)
        exact = "array<float>" if rows.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
        return rows.filter(finite & ((least != 0) | (most != 0))).select("vec_id", F.col("embedding").cast(exact).alias("vector"))

    found = usable(vectors)
    lengths = found.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = "query_id bigint, rank int, vec_id bigint, score double"
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], result)
    same_length = F.size("vector") == lengths["n"]
    width = lengths["n"]
    # Vectors are grouped by a digest: arrays are slow to sort by. 0.0 and -0.0 may stay apart, as equal vectors only cost time.
    digest = F.sha2(F.col("vector").cast("string").cast("binary"), 256)
    copy = Window.partitionBy("digest").orderBy("vec_id")
    few = found.filter(same_length).withColumn("digest", digest).withColumn("n", F.row_number().over(copy)).filter(F.col("n") <= k + 1)
    copies = few.groupBy("digest").agg(F.first("vector").alias("vector"), F.min("vec_id").alias("id"), F.sort_array(F.collect_list("vec_id")).alias("copies"))
    distinct = copies.drop("digest").checkpoint()
    asked = usable(queries).filter(same_length).select(F.col("vec_id").alias("id"), F.lit(True).alias("is_query"), "vector")
    both = distinct.select("id", F.lit(False).alias("is_query"), "vector").union(asked)
    fitted = np.array([r[0] for r in distinct.select("vector").limit(FIT_ROWS).collect()], np.float64)
    placed = _on_curves(both, fitted).checkpoint()
    first = placed.filter("curve = 0")
    neighbours = curve_neighbours(placed, k).checkpoint()
    # the distance of a query's k-th other vector is no more than its bound
    bounds = neighbours.groupBy("id").agg(F.when(F.count("*") > k, F.max("apart")).alias("bound"))
    query_blocks = _blocks(first.filter("is_query").join(bounds, "id", "left").withColumn("bound", F.coalesce("bound", limit)), BLOCK_QUERIES)
    vector_blocks = _blocks(first.filter("NOT is_query").withColumn("bound", F.lit(0.0)), BLOCK_VECTORS)
    q, v = query_blocks.alias("q"), vector_blocks.alias("v")
    between = F.sqrt(F.aggregate(F.zip_with("q.centre", "v.centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda a, x: a + x))
    # a query without enough neighbours yet has an infinite bound and goes everywhere
    reachable = between <= (F.col("q.radius") + F.col("v.radius") + F.col("q.reach")) * (1 + 1e-9)
    met = q.join(v, reachable).select(*(F.col(f"{t}.{c}").alias(f"{t}_{c}") for t in "qv" for c in ("ids", "points", "bounds")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in range(batch.num_rows):
                block = {name: batch[name][pair].as_py() for name in batch.schema.names}
                queries, others = np.frombuffer(block["q_ids"], np.int64), np.frombuffer(block["v_ids"], np.int64)
                points, near = (np.frombuffer(block[c]).reshape(-1, width) for c in ("q_points", "v_points"))
                bounds, squares, rows = np.frombuffer(block["q_bounds"]), np.square(near).sum(1), []
                for start in range(0, len(points), width):  # a stretch takes no more memory than the vectors
                    within = _within(points[start : start + width], bounds[start : start + width], near, squares)
                    for i, may in enumerate(within, start):
                        close = np.flatnonzero(may)
                        apart = _distances(points[i], near[close])
                        best = np.lexsort((others[close], apart))[: k + 1]
                        best = best[apart[best] <= bounds[i]]
                        rows += [(queries[i], n, d) for n, d in zip(others[close[best]].tolist(), apart[best].tolist(), strict=True)]
                yield _found(rows)

    nearest = Window.partitionBy("query_id").orderBy("score", "id")
    nearer = met.mapInArrow(search, FOUND)
    both_ways = neighbours.union(nearer).toDF("query_id", "id", "score").groupBy("query_id", "id").agg(F.min("score").alias("score"))
    candidates = both_ways.withColumn("n", F.row_number().over(nearest)).filter(F.col("n") <= k + 1)
    every_copy = candidates.join(distinct.select("id", "copies"), "id").select("query_id", F.explode("copies").alias("vec_id"), "score")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    others = every_copy.filter("vec_id != query_id").withColumn("rank", rank).filter(F.col("rank") <= k)
    return others.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
