"""Columns that the jobs over corpus tables add to their operators' results; all rows are made up."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest

from postwire.llm import queries
from postwire.llm.vector_codes import encoded_vectors, learned_codebooks

TEXTS = [None, "", "One line", "naïve 😀 text " * 60, "word " * 600, "shared line of the three texts\nown a", "Shared line of the three texts \nown b", "shared line of the three texts"]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string").write.parquet(f"{folder}/documents.parquet")
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=8).tolist(), None if i % 3 == 0 else i % 3) for i in range(40)]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def test_token_counts_know_bytes_and_the_context(spark, tables):
    for r in queries.document_token_counts(spark, tables).collect():
        assert r.n_bytes == len((TEXTS[r.doc_id] or "").encode()) and r.over_limit == (r.n_tokens > 512)


def test_kept_text_is_digested_without_common_lines(spark, tables):
    kept = {5: "own a", 6: "own b"}
    for r in queries.documents_without_common_lines(spark, tables).collect():
        assert r.kept_sha256 == sha256(kept.get(r.doc_id, TEXTS[r.doc_id] or ""))


def test_rearranged_texts_are_restored(spark, tables):
    for r in queries.rearranged_documents(spark, tables).collect():
        text = TEXTS[r.doc_id] or ""
        assert r.restored_sha256 == sha256(text) and r.n == len(text)
        assert (r.output_sha256 == r.restored_sha256) == (r.form == "plain")


def test_packed_pieces_follow_each_other(spark, tables):
    pieces, tokens = defaultdict(dict), {r.doc_id: r for r in queries.encoding_roundtrip(spark, tables).collect()}
    for r in queries.packed_documents(spark, tables).collect():
        pieces[r.doc_id][r.piece] = r
    assert pieces.keys() == tokens.keys()
    for doc_id, parts in pieces.items():
        at = 0
        for i in range(len(parts)):
            assert parts[i].start == at
            at += parts[i].length
        assert at == tokens[doc_id].n_tokens + 1
    assert pieces[0][0].ids_crc32 == crc32((2).to_bytes(4, "little"))


def test_codes_sum_errors_by_label(spark, tables):
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    entries = learned_codebooks(vectors)
    of_label = defaultdict(int)
    coded = {r.vec_id: r for r in encoded_vectors(vectors.filter("vec_id < 40"), entries).collect()}
    for r in coded.values():
        of_label[r.label] += r.error
    digest = sha256(",".join(str(x) for part in entries for entry in part for x in entry))
    got = queries.embedding_codes(spark, tables).collect()
    assert {tuple(r) for r in got} == {(i, r.code, r.error, of_label[r.label], digest) for i, r in coded.items()}
