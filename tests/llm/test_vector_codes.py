"""Vector codes against brute force; all vectors are made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest

from postwire.llm.vector_codes import Codebook, decoded_vector, encoded_vectors, learned_codebooks


@pytest.mark.parametrize("spread", [2, 50, 10**6])
def test_search_equals_brute_force_with_ties(spread):
    rng = np.random.default_rng(spread)
    entries, points = rng.integers(-spread, spread, (60, 3)), rng.integers(-2 * spread, 2 * spread, (3000, 3))
    entries[7] = entries[3]
    apart = np.square(points[:, None] - entries).sum(2)
    found, error = Codebook(entries).nearest(points)
    assert (found == apart.argmin(1)).all() and (error == apart.min(1)).all()


def brute_force(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    parts = points.reshape(len(points), 4, -1).transpose(1, 0, 2)
    books = parts[:, :256].copy()
    for step in range(5):
        apart = np.array([np.square(p[:, None] - b).sum(2) for p, b in zip(parts, books, strict=True)])
        found = apart.argmin(2)
        if step < 4:
            for part, entry in {(p, e) for p in range(4) for e in found[p].tolist()}:
                books[part, entry] = parts[part][found[part] == entry].sum(0) // (found[part] == entry).sum()
    return books, found, apart.min(2).sum(0)


@pytest.mark.parametrize("n", [3, 700])
def test_codes_equal_brute_force(spark, n):
    rng = np.random.default_rng(n)
    vectors = rng.normal(size=(n, 8)).astype(np.float32)
    vectors[-1] = vectors[0]
    odd = [None, [float("nan")] * 8, [None] * 8, [float("inf")] * 8, [1e30] * 8, [1.0, 2.0], []]
    # a column "error" of the table itself gives way to the result's
    rows = [(i, v.tolist(), "own") for i, v in enumerate(vectors)] + [(-1, v, "own") for v in odd]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, error string").repartition(3)
    books, found, errors = brute_force(np.floor(vectors.astype(float) * 1024).astype(np.int64))
    entries = learned_codebooks(table)
    assert (entries == books).all()
    coded = encoded_vectors(table, entries)
    got = {r.vec_id: r for r in coded.withColumn("back", decoded_vector(coded["code"], entries)).collect()}
    assert got.keys() == set(range(n))
    for i, r in got.items():
        assert (r.code, r.error) == (found[:, i].astype(np.uint8).tobytes().hex(), errors[i])
        # the half step that decoding adds keeps the error near the integers' own
        assert np.abs(np.square(np.array(r.back) - vectors[i]).sum() - errors[i] / 1024**2) < 0.05


def test_tables_without_vectors_give_no_codes(spark):
    table = spark.createDataFrame([(1, None)], "vec_id bigint, embedding array<float>")
    entries = learned_codebooks(table)
    assert entries.size == 0 and encoded_vectors(table, entries).count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        learned_codebooks(spark.createDataFrame([(1, [1.0] * 7)], "vec_id bigint, embedding array<float>"))
