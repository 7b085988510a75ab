"""Rule-based quality filtering as a short-circuit cascade.

Every rule is a Spark expression over the text. A bounded sample of the documents
tells what each rule costs and how many documents it rejects; the rules then run
in the order of rejections per second, and a document that one rejects skips the
others. The order changes the run time only, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"

#: Documents on which the rules are timed.
SAMPLE_ROWS = 1000


def words(text: Column) -> Column:
    """The runs of characters between ASCII white space."""
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda x: x != "")


def symbols(text: Column) -> Column:
    """Number of characters that stand for markup, tables or placeholders rather than prose."""
    return (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).cast("long")


def repeated_lines(text: Column) -> Column:
    """Number of lines that hold a word and equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(WHITE_SPACE))) > 0)
    return _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` with a value that is worked out once, however often it is named."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(found: Column) -> Column:
    """Number of words that lie in a window of three words that the text holds twice or more.

    Windows are hashed; the low bits of each hash give way to its position, so that
    sorting plain integers brings equal windows together and tells where they are.
    """

    def covered(w: Column) -> Column:
        return _bound(F.ceil(F.log2(F.size(w) + 1)).cast("int"), lambda bits: _bound(F.pow(F.lit(2.0), bits).cast("long") - 1, lambda low: of(w, low)))

    def of(w: Column, low: Column) -> Column:
        windows = F.transform(
            F.sequence(F.lit(0), F.size(w) - 3),
            lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("long")),
        )

        def same(a: Column, b: Column) -> Column:
            return F.coalesce(a.bitwiseXOR(b) <= low, F.lit(False)) & F.coalesce(a.bitwiseXOR(b) >= 0, F.lit(False))

        def repeats(ordered: Column) -> Column:
            return F.filter(ordered, lambda x, i: same(x, F.get(ordered, i + 1)) | same(x, F.get(ordered, i - 1)))

        at = F.sort_array(F.transform(_bound(F.sort_array(windows), repeats), lambda x: x.bitwiseAND(low)))
        # each window covers three words, or as many as there are before the next one
        return _bound(at, lambda p: F.aggregate(F.transform(p, lambda x, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get(p, i + 1) - x, F.lit(3).cast("long")))), F.lit(0).cast("long"), lambda a, x: a + x))

    return F.when(F.size(found) < 4, F.lit(0).cast("long")).otherwise(_bound(found, covered))


def measures(docs: DataFrame) -> DataFrame:
    """``docs`` with the measures that the rules use, in place of columns of the same names.

    A null text has no words. ``word_chars`` are the characters within words.
    """
    text = F.coalesce("text", F.lit(""))
    found = "found_words"
    while found in docs.columns:
        found += "_"
    return docs.withColumn(found, words(text)).withColumns({
        "n_words": F.size(found).cast("long"),
        "word_chars": F.length(F.array_join(found, "")).cast("long"),
        "n_symbols": symbols(text),
        "n_dup_lines": repeated_lines(text),
        "n_repeat_words": repeated_words(F.col(found)),
    }).drop(found)


class Rule(NamedTuple):
    """A name, and an expression over the measures or the text that is true for documents to reject."""

    name: str
    rejects: Column


def default_rules() -> list[Rule]:
    """Too short, too repetitive, or not prose: tables, markup, shouting, unusual word lengths."""
    capitals = F.length(F.regexp_replace("text", r"\P{Lu}", ""))
    n = F.col("n_words")
    return [
        Rule("few_words", n < 50),
        Rule("repeated_words", 100 * F.col("n_repeat_words") > 50 * n),
        Rule("symbols", F.col("n_symbols") > 0.1 * n),
        Rule("repeated_lines", (F.col("n_dup_lines") > 2) & (F.col("n_dup_lines") > 0.3 * F.size(F.split("text", "\n")))),
        Rule("word_length", ~F.col("word_chars").between(2 * n, 15 * n)),
        Rule("capitals", capitals > 0.5 * F.col("word_chars")),
    ]


def ordered_by_yield(docs: DataFrame, rules: list[Rule], rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules, those that reject most documents of a sample per second first."""
    total = docs.count()
    texts = docs.select("text").sample(min(1.0, 2 * rows / max(1, total)), seed=1).limit(rows).persist()

    def seconds(value: Column) -> tuple[float, float]:
        began = time.perf_counter()
        share = measures(texts).agg(F.avg(value.cast("int"))).first()[0]
        return time.perf_counter() - began, share or 0.0

    idle, _ = seconds(F.col("text").isNull())  # also reads the sample
    idle = min(idle, seconds(F.col("text").isNull())[0])
    rated = []
    for rule in rules:
        cost, share = seconds(rule.rejects)
        rated.append((share / max(cost - idle, 1e-3), rule))
    texts.unpersist()
    return [rule for _, rule in sorted(rated, key=lambda x: -x[0])]


def passes(rules: list[Rule]) -> Column:
    """True unless a rule rejects; the rules after the first that does are not evaluated."""
    verdict = F.when(F.coalesce(rules[0].rejects, F.lit(False)), False)
    for rule in rules[1:]:
        verdict = verdict.when(F.coalesce(rule.rejects, F.lit(False)), False)
    return verdict.otherwise(True)


def judged(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """``docs`` with the measures and ``kept``, false for documents that a rule rejects.

    Added columns replace those of the same names. Null and empty texts have no
    words and are rejected as too short. An empty table gives no rows.
    """
    rules = ordered_by_yield(docs, rules or default_rules())
    return measures(docs).withColumn("kept", passes(rules))


def good_documents(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """The documents that no rule rejects, with their own columns only."""
    rules = ordered_by_yield(docs, rules or default_rules())
    row = docs.select(F.struct("*").alias("row"), "text")
    return measures(row).filter(passes(rules)).select("row.*")
