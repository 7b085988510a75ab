"""Rearranged texts against a plain version; all texts are made up for these tests."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from postwire.llm.fill_in_middle import CodePoints, fill_in_middle, restored

TEXTS = [None, "", "a", "é", "ab", "Σ😀", "with <M> inside", "<P", "a<b<S", "x" * 7 + "é", "\x00\n", "日本語テキスト " * 3000, *(f"text {i} – naïve 😀{'é' * i}" for i in range(200))]


def plain(doc_id, text):
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    text = text or ""
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", None, None, text
    if h[3] % 100 < 20:
        return "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_rearranged_texts_equal_a_plain_version_and_can_be_restored(spark):
    # "cut" and "form" clash with names that the operator uses
    rows = [(i, t, "kept", "gone") for i, t in enumerate(TEXTS)] + [(None, "no id", "kept", "gone"), (3, TEXTS[3], "kept", "gone")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, cut string, form string").repartition(3)
    made = fill_in_middle(docs)
    assert made.columns == ["doc_id", "text", "cut", "n", "form", "prefix_chars", "middle_chars", "output"]
    got = made.withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.form, r.prefix_chars, r.middle_chars, r.output) == plain(r.doc_id, r.text)
        assert (r.n, r.back, r.cut) == (len(r.text or ""), r.text or "", "kept")
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text", ["", "a", "é", "abcdefgh", "abcdefgé", "日本語テキスト", "😀" * 9, "a😀é" * 40])
def test_code_points_are_found_by_number(text):
    points = CodePoints(np.frombuffer(text.encode(), np.uint8))
    ends = [len(text[:i].encode()) for i in range(len(text) + 1)]
    assert points.end_of(np.arange(len(text) + 1)).tolist() == ends
    assert points.before(np.array(ends)).tolist() == list(range(len(text) + 1))
