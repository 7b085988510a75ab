"""Corpus operators against plain versions, on small tables with odd rows.

All texts, addresses and insults are made up for these tests.
"""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from postwire.llm import bag_minhash, near_duplicates, simple8b
from postwire.llm.bpe import merge_table
from postwire.llm.chunked_bpe import decoded, encoded
from postwire.llm.line_dedup import drop_common_lines
from postwire.llm.near_duplicates import near_duplicate_groups, one_of_each_group
from postwire.llm.nearest_vectors import nearest_vectors
from postwire.llm.packing import pack_documents
from postwire.llm.quality_rules import good_documents, judged
from postwire.llm.token_counts import token_count
from postwire.llm.token_files import read_token_files, write_token_files
from postwire.llm.tokenizers_in_tasks import tokenizer, tokenizer_text
from postwire.llm.toxicity import Lexicon, WordMatches, fit, toxicity
from postwire.llm.url_templates import UrlRule, judged_urls

BYTE_LEVEL, LOWER_CASE = tokenizer_text("byte_bpe_50k.json"), tokenizer_text("word_bpe_49k.json")
#: ``kept``, ``score``, ``keys`` and ``row`` clash with names that operators use.
SCHEMA = "doc_id bigint, text string, kept string, score string, keys string, row string, n_lines string"

_random = random.Random(4)
WORDS = ["".join(_random.choices("abcdeéß中", k=_random.randint(2, 9))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(_random.choices(WORDS, k=n))


SHARED = "This notice stands in several documents."
LONG = prose(30000)
BASE = prose(300)
TEXTS = [
    None, "", " ", "\n\n", "word", "<|endoftext|> and  <|endoftext|>", "a" * 5000, "   \t\n x  \r\n y", "Σ İ é \x1c \xa0 \x85 ’s",
    f"{prose(80)}\n{SHARED}\n{prose(9)}", f"{prose(80)}\n  {SHARED.upper()}  ", f"{SHARED}\n{SHARED}\n{prose(90)}",
    "go on now " * 60, LONG, LONG + " end", BASE, BASE, BASE.replace(BASE.split()[0], "changed"), BASE + " " + prose(10), prose(1023), prose(400),
    "Yes, it's so; DON'T!, é, 3. (a), x?! end: <|endoftext|>a, <|endoftext|>.",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "a", "b", "c", "d", "e") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def ids(text: str | None, file: str = BYTE_LEVEL) -> list[int]:
    return tokenizer(file).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("file", [BYTE_LEVEL, LOWER_CASE])
def test_merging_many_words_at_once_equals_the_library(file):
    words = [w for w in {*WORDS, "aaaa", "aaaaaaa", "x" * 3000, "1"} if file is BYTE_LEVEL or w.isalpha()]
    found, counts = merge_table(file).encode([w.encode() for w in words])
    assert [x.tolist() for x in np.split(found, np.cumsum(counts)[:-1])] == [ids(w, file) for w in words]


def test_token_counts_equal_the_library(docs, nothing):
    got = docs.select("doc_id", token_count(F.col("text"), BYTE_LEVEL).alias("n")).collect()
    assert {r.doc_id: r.n for r in got} == {i: len(ids(t)) for i, t in enumerate(TEXTS)}
    assert nothing.select(token_count(F.col("text"), BYTE_LEVEL)).count() == 0


def test_chunked_encoding_equals_the_library_and_decodes_to_the_text(docs):
    packed = docs.select("doc_id", encoded(F.col("text"), BYTE_LEVEL).alias("ids"))
    for r in packed.select("*", decoded(F.col("ids"), BYTE_LEVEL).alias("text")).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == ids(TEXTS[r.doc_id])
        assert r.text == (TEXTS[r.doc_id] or "")


@pytest.mark.parametrize("values", [[], [0], [2**64 - 1, 3, 2**60], [0] * 3000, list(range(5000)), [1, 2**40] * 900])
def test_simple8b_round_trip(values):
    packed = simple8b.pack(np.array(values, np.uint64))
    assert simple8b.unpack(packed).tolist() == values
    assert simple8b.unpack(packed, 1, 2).tolist() == values[1024:2048] if len(values) > 1024 else True


def test_token_files_hold_all_documents_in_order(spark, docs, nothing, tmp_path):
    write_token_files(docs, f"{tmp_path}/some", LOWER_CASE, 2)
    start = 0
    for r in sorted(read_token_files(spark, f"{tmp_path}/some").collect(), key=lambda r: r.doc_id):
        expected = [*ids(TEXTS[r.doc_id], LOWER_CASE), 2]
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, expected)
        start += len(expected)
    write_token_files(nothing, f"{tmp_path}/none", LOWER_CASE, 2)
    assert read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_packing_places_every_token_once_without_gaps(docs, nothing):
    rows = pack_documents(docs.union(docs.filter("doc_id = 4")), BYTE_LEVEL, 256).collect()
    lengths, sequences = defaultdict(int), defaultdict(list)
    for r in rows:
        lengths[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.piece == 0 or r.length == 256
    assert lengths == {i: (len(ids(t)) + 1) * (2 if i == 4 else 1) for i, t in enumerate(TEXTS)}
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)]).tolist()
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(sequences) <= -(-sum(lengths.values()) // 256) + 1
    assert pack_documents(nothing, BYTE_LEVEL).count() == 0


def test_common_lines_stay_in_the_last_document_only(docs, nothing):
    result = drop_common_lines(docs)
    assert result.columns == [*[c for c in docs.columns if c != "n_lines"], "n_lines", "n_dropped"]
    got = {r.doc_id: r for r in result.collect()}
    holders = {i for i, t in enumerate(TEXTS) if t and SHARED.lower() in t.lower()}
    for i, text in enumerate(TEXTS):
        lines = (text or "").split("\n")
        stay = [x for x in lines if i == max(holders) or x.strip().lower() != SHARED.lower()]
        assert (got[i].text, got[i].n_lines, got[i].n_dropped) == (None if text is None else "\n".join(stay), len(lines), len(lines) - len(stay))
    assert drop_common_lines(nothing).count() == 0


def test_quality_measures_equal_a_plain_count(docs, nothing):
    for r in judged(docs).collect():
        text = TEXTS[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:], strict=False))
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert not (r.kept and (len(words) < 50 or 2 * len(covered) > len(words)))
    good = good_documents(docs)
    assert good.columns == docs.columns and {9, 13, 15, 20} <= {r.doc_id for r in good.collect()}
    assert good_documents(nothing).count() == 0


def test_signatures_estimate_the_weighted_similarity():
    true, estimated = [], []
    for changes in range(0, 60, 2):
        one = ("ab cd " * 40 + prose(300)).split()
        other = list(one)
        for at in _random.sample(range(len(one)), changes):
            other[at] = "new"
        pair = [" ".join(one), " ".join(other)]
        a, b = map(set, (x.tolist() for x in bag_minhash.occurrences(pair)))
        signs = bag_minhash.signatures(pair)
        true.append(len(a & b) / len(a | b))
        estimated.append(float((signs[0] == signs[1]).mean()))
    assert abs(np.mean(true) - np.mean(estimated)) < 0.03


def test_near_copies_form_groups(docs, nothing):
    groups = {r.doc_id: r.class_id for r in near_duplicate_groups(docs).collect()}
    expected = {i: i for i in range(len(TEXTS))} | {1: 0, 2: 2, 14: 13, 16: 15, 17: 15, 18: 15}
    # texts of white space have no words; only equal texts are copies then
    assert groups == expected
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(expected.values())
    assert near_duplicate_groups(nothing).count() == 0


def test_documents_with_missing_or_repeated_ids_stay(spark):
    one, other, third, fourth = (prose(60) for _ in range(4))
    rows = [(None, one), (None, one), (None, other), (5, other), (7, third), (7, fourth), (None, fourth + " end")]
    kept = one_of_each_group(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(0, one), (5, other), (7, third), (7, fourth)])


def test_near_copies_without_a_common_leader_form_groups(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_TEXTS", 16)
    words = prose(150).split()
    texts = []
    for _ in range(150):  # most are too far from each other, some are not
        changed = list(words)
        for at in _random.sample(range(len(words)), _random.randint(1, 6)):
            changed[at] = f"new{_random.randint(0, 10**9)}"
        texts.append(" ".join(changed))
    bags = [set(x.tolist()) for x in bag_minhash.occurrences(texts)]
    bands = [set(enumerate(x.tolist())) for x in bag_minhash.bands(texts)]
    expected = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if bands[i] & bands[j] and len(bags[i] & bags[j]) >= 0.8 * len(bags[i] | bags[j]):
            low, high = sorted((expected[i], expected[j]))
            expected = [low if x == high else x for x in expected]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.doc_id: r.class_id for r in near_duplicate_groups(table).collect()} == dict(enumerate(expected))


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    points = [*rng.normal(size=(300, 12)).tolist(), *[[1.0] * 12] * 40]
    odd = [None, [0.0] * 12, [float("nan")] * 12, [None] * 12, [1.0, 2.0]]
    rows = [(i, p) for i, p in enumerate([*points, *odd])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = defaultdict(list)
    for r in nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"), 5).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, round(r.score, 9)))
    table = np.array(points, np.float32).astype(float)
    for q in range(0, len(points), 20):
        apart = np.sqrt(np.square(table - table[q]).sum(1))
        near = [i for i in np.lexsort((np.arange(len(apart)), apart)).tolist() if i != q][:5]
        assert got[q] == [(i, round(apart[i], 9)) for i in near]
    assert len(got) == len(points) // 20
    assert nearest_vectors(vectors.limit(0), vectors.limit(0)).count() == 0


def test_nearest_vectors_by_length_type_and_sign_of_zero(spark):
    """Very large and very small numbers, repeated rows, and vectors that are equal but for the sign of a zero."""
    rng = np.random.default_rng(5)
    points = [*(rng.normal(size=(60, 3)) * 10.0 ** rng.integers(-9, 9, size=(60, 1))).tolist(), [1e200, 1.0, 1.0], [0.0, 5.0, 1.0], [-0.0, 5.0, 1.0], [0.0, 5.0, 1.0]]
    rows = [*enumerate(points), (3, points[3])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = defaultdict(list)
    for r in nearest_vectors(vectors, spark.createDataFrame([*enumerate(points)][::7] + [(62, points[62])], vectors.schema), 4).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    table = np.array([p for _, p in rows])
    for q in {*range(0, len(points), 7), 62}:
        apart = np.sqrt(np.square(table - points[q]).sum(1)).tolist()
        assert got[q] == [(i, d) for d, i in sorted((d, i) for (i, _), d in zip(rows, apart, strict=True) if i != q)][:4]


def test_equal_vectors_are_grouped_in_one_shuffle(spark, monkeypatch):
    plans, kind = [], type(spark.range(1))
    checkpoint = kind.checkpoint
    monkeypatch.setattr(kind, "checkpoint", lambda self: plans.append(self._jdf.queryExecution().executedPlan().toString()) or checkpoint(self))
    vectors = spark.createDataFrame([(i, [float(i % 7), 1.0]) for i in range(50)], "vec_id bigint, embedding array<float>")
    assert nearest_vectors(vectors, vectors.filter("vec_id < 5"), 3).count() == 15
    assert "WindowGroupLimit" in plans[0] and plans[0].count("Exchange hashpartitioning") == 1


def test_curves_alone_find_most_neighbours(spark):
    """Held against brute force before the exact step: vectors in loose groups, as trained embeddings are."""
    from postwire.llm import nearest_vectors as search

    rng = np.random.default_rng(4)
    table = np.repeat(rng.normal(size=(60, 24)), 50, axis=0) + 0.3 * rng.normal(size=(3000, 24))
    asked = [i for i in range(len(table)) if i % 20 == 0]
    rows = [(i, q, table[i].tolist()) for i in range(len(table)) for q in ([False, True] if i % 20 == 0 else [False])]
    placed = search._on_curves(spark.createDataFrame(rows, "id bigint, is_query boolean, vector array<double>"), table)
    found = defaultdict(set)
    for r in search.curve_neighbours(placed, 10).collect():
        found[r.id].add(r.near)
    hits = 0
    for q in asked:
        apart = np.square(table - table[q]).sum(1)
        apart[q] = np.inf
        hits += len(found[q] & set(np.argsort(apart)[:10].tolist()))
    assert hits >= 0.9 * 10 * len(asked)


def test_url_rules_and_templates(spark):
    rules = [UrlRule("allow", "org", "/"), UrlRule("block", "shop.org", "/ads/"), UrlRule("block", "com", "/ads/")]
    urls = [None, "", "no-scheme.org/x", "http://A.ORG/x?y", "http://www.shop.org/ads/1#z", "http://shop.org", "http://xorg/a", "x://org/a"]
    learned = [f"http://h{i}.com/ads/{i}" for i in range(30)] + [f"http://h{i}.org/news/{i}" for i in range(30)]
    asked = ["http://new.net/ads/77", "http://new.net/news/77"]
    rows = list(enumerate([*urls, *learned, *asked]))
    got = [(r.host, r.path, r.rule, r.verdict) for r in judged_urls(spark.createDataFrame(rows, "page_id bigint, url string"), rules).orderBy("page_id").collect()]
    assert [x[:3] for x in got[:8]] == [
        ("", "", None), ("", "", None), ("", "", None), ("a.org", "/x", "org/"), ("www.shop.org", "/ads/1", "shop.org/ads/"),
        ("shop.org", "", None), ("xorg", "/a", None), ("org", "/a", "org/"),
    ]
    assert len(got) == len(rows) and got[4][3] == "block" and got[3][3] == "allow"
    assert [x[3] for x in got[-2:]] == ["block", "allow"]  # learned on other hosts


def test_templates_tell_pages_apart_by_a_deep_segment(spark):
    # made-up shops: only the fourth segment tells advertisements from help pages
    rules = [UrlRule("allow", "com", "/"), *(UrlRule("block", "com", f"/en/{i}/area/ads/") for i in range(60))]
    urls = [f"http://shop{i % 12}.com/en/{i}/area/{kind}/{i}" for i in range(60) for kind in ("ads", "help")]
    asked = ["http://new.net/en/99/area/ads/7", "http://new.net/en/99/area/help/7", "http://new.net/en/99", "http://new.net/" + "x/" * 3000]
    # these columns clash with names that the operator uses
    rows = [(i, url, "own", "own") for i, url in enumerate([*urls, *urls, *asked])]
    table = spark.createDataFrame(rows, "page_id bigint, url string, rejected string, found string")
    got = judged_urls(table, rules)
    assert got.columns == [*table.columns, "host", "path", "rule", "verdict"]
    rows = got.orderBy("page_id").collect()
    assert [r.verdict for r in rows[-4:]] == ["block", "allow", "allow", "allow"]
    assert len(rows) == table.count() and {(r.rejected, r.found) for r in rows} == {("own", "own")}
    assert judged_urls(table.limit(0), rules).count() == 0


def test_lexicon_finds_misspelled_words():
    lexicon = Lexicon(["grumbler", "oaf"])
    words = ["grumbler", "grumblers", "grumbbler", "grombler", "grumler", "gromblir", "rumbler", "oaf", "oef", ""]
    assert [lexicon.match(w) for w in words] == [2, 2, 1, 1, 1, 0, 0, 2, 0, 0]


def test_words_disguised_by_digits_and_signs_match():
    matches = WordMatches(["grumbler", "nitwit"])  # made-up insults and disguises
    words = ["gr1mbler", "gr*mbler!", '"n1twit"', "*itwit", "qrumbler", "(grumbler)", "bitwit", '"rumbler"', "n1tw1t", "12", "--"]
    assert [matches[w] for w in words] == [1, 1, 1, 1, 1, 2, 0, 0, 0, 0, 0]


def test_toxicity_on_held_out_texts(spark):
    rude = ["grumbler", "nitwitted", "blockhead"]
    rows = [(prose(40) + (f" you {_random.choice(rude)} " if i % 3 == 0 else " ") + prose(9), int(i % 3 == 0)) for i in range(400)]
    rows = [(i, *row) for i, row in enumerate([*rows, (None, 0), ("", 0), (prose(5), None)])]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    labels = table.select("doc_id", "toxic").union(spark.createDataFrame([(-1, 1), (None, 1)], "doc_id bigint, toxic int"))
    model = fit(table, labels)
    assert {e[:4] for e in model.entries} == {w[:4] for w in rude}
    new = [f"{prose(30)} you blockhed {prose(3)}", f"{prose(20)} grumbler", prose(50), "", None]
    scores = [r.s for r in spark.createDataFrame([(t,) for t in new], "text string").select(toxicity(F.col("text"), model).alias("s")).collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[1] > 0.5 > max(scores[2:])
    assert fit(table.limit(0), labels).entries == []


def test_rare_insults_enter_the_lexicon(spark):
    rude = ["grumbler", "nitwitted", "blockhead"]  # made up; the last stands in 12 of 1,510 toxic texts
    rows = [(i, f"you {rude[2] if i < 12 else rude[i % 2]}" if i < 1510 else "a fine day", int(i < 1510)) for i in range(5000)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    assert {e[:4] for e in fit(table, table.select("doc_id", "toxic")).entries} == {w[:4] for w in rude}


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    clean = [prose(120) for _ in range(40)]
    junk = ["buy " * 90, "| " * 100, None, ""]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate([*clean, clean[0], *junk])]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(9)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == set(range(40))




def test_tables_keep_their_own_columns_of_clashing_names(spark):
    rows = [(i, f"{prose(60)}\nthe same closing line in every text", "mine") for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, note string")
    docs = docs.select("doc_id", "text", *(F.col("note").alias(c) for c in ("n_lines", "n_dropped", "found_words", "row", "drop", "copy")))
    changed = corpus_pipeline.common_lines(spark, docs, "")
    assert changed.columns == docs.columns
    assert {tuple(r)[2:] for r in changed.collect()} == {("mine",) * 6}
    assert sum("closing line" in r.text for r in changed.collect()) == 1
    scored = judged(docs).collect()
    assert {(r.found_words, r.n_words) for r in scored} == {("mine", 67)}


def test_pipeline_of_an_empty_table_is_empty(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
