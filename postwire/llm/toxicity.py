"""Toxicity scores from a learned lexicon, misspellings and quotations included.

The lexicon holds word beginnings that occur in toxic documents far more often
than in others. It forms a trie; a Levenshtein automaton walks it letter by letter,
so that a word matches an entry in spite of one wrong, missing or extra letter.
Matches between quotation marks or near a word of reporting count apart from the
others. A logistic model turns the counts into a score.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that the lexicon and the model are fitted on, at most; a random sample beyond.
FIT_ROWS = 20_000
#: Letters of lexicon entries, and the least length of an entry that may be misspelled.
SHORTEST, LONGEST, MISSPELLABLE = 4, 12, 5
#: The least length of an entry whose first letter may be another one; a digit or sign may stand there in any that may be misspelled.
OTHER_FIRST = 7
#: Toxic documents that an entry needs, how much more often it must occur in them, and its least log-likelihood ratio (chance: one in a million).
LEAST_TOXIC, LEAST_LIFT, LEAST_RATIO = 6, 15, 24.0
#: Words to either side of a match that tell whether it is quoted.
CONTEXT = 4
#: Distinct words that a worker remembers.
REMEMBERED_WORDS = 400_000

#: Words of reporting: what stands near them is someone else's speech.
REPORTING = frozenset("said says called wrote quoted quote accused reported alleged word term slur insult".split())
QUOTES = re.compile("[\"“”„«»‹›]")
LETTERS = re.compile(r"[^\W\d_]+")
#: What surrounds words; other signs may stand for a letter.
PUNCTUATION = "\"'“”„«»‹›‘’()[]{}<>.,:;?…-–—_"


class Lexicon:
    """A trie of word beginnings, walked with up to one edit.

    The first letter may be wrong or follow an extra one, but not be missing: what is left is mostly another word.
    A state is a set of (trie node, edits); another first letter counts as two edits, which only long entries
    allow. States and their steps are kept as they
    are met, so a word costs one lookup for each letter, and most end after a few.
    """

    STATES = 50_000

    def __init__(self, entries: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[int] = [0]  # 0: no entry ends here, else one more than the edits it allows
        for entry in entries:
            node = 0
            for letter in entry:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append(0)
                node = self.children[node][letter]
            self.ends[node] = 1 + (len(entry) >= MISSPELLABLE) + (len(entry) >= OTHER_FIRST)
        self.steps: dict[tuple[frozenset, str], tuple[frozenset, int]] = {}

    def _step(self, state: frozenset, letter: str) -> tuple[frozenset, int]:
        """The next state, and 2 if an entry has been read exactly, 1 if with an edit."""
        after = set()
        for node, edits in state:
            if letter in self.children[node]:
                after.add((self.children[node][letter], edits))
            if not edits:
                cost = 1 if node or not letter.isalpha() else 2
                after.add((node, cost))  # an extra letter
                for child in self.children[node].values():
                    after.add((child, cost))  # a wrong letter
                    if node and letter in self.children[child]:
                        after.add((self.children[child][letter], 1))  # a missing letter
        found = max((1 if edits else 2 for node, edits in after if self.ends[node] > edits), default=0)
        return frozenset(after), found

    def match(self, word: str) -> int:
        """2 if the word begins with an entry, 1 if it does so but for one edit, else 0."""
        state, best = frozenset([(0, 0)]), 0
        for letter in word:
            step = self.steps.get((state, letter))
            if step is None:
                if len(self.steps) > self.STATES:
                    self.steps.clear()
                step = self.steps[state, letter] = self._step(state, letter)
            state, found = step
            best = max(best, found)
            if best == 2 or not state:
                break
        return best


class WordMatches(dict):
    """How each word as written matches the lexicon; worked out when first asked for."""

    def __init__(self, entries: list[str]):
        super().__init__()
        self.lexicon = Lexicon(entries)

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        lower = word.lower()
        # as a whole too, where a digit or sign inside counts as a wrong or extra letter
        found = self[word] = max(self.lexicon.match(x) for x in {*LETTERS.findall(lower), lower.strip(PUNCTUATION)})
        return found


def match_counts(text: str, matches: WordMatches) -> list[float]:
    """Exact, misspelled and quoted matches of a text, and all of them for each hundred words."""
    words = text.split()
    found = [(i, m) for i, m in enumerate(map(matches.__getitem__, words)) if m]
    counts = [0, 0, 0]
    for i, match in found:
        before, after = words[max(0, i - CONTEXT) : i + 1], words[i : i + CONTEXT + 1]
        marked = QUOTES.search(" ".join(before)) and QUOTES.search(" ".join(after))
        reported = any(w.lower().strip(",.:;") in REPORTING for w in before[:-1])
        counts[2 if marked or reported else 2 - match] += 1
    return [*np.log1p(counts), 100 * len(found) / max(1, len(words)), float(bool(found))]


FEATURES = 5


class ToxicityModel(NamedTuple):
    """Lexicon entries, and the weights of the features and the constant."""

    entries: list[str]
    weights: list[float]


def _entries(sample: DataFrame, toxic: int, clean: int) -> list[str]:
    """Word beginnings that set toxic documents apart; the longest that still stand for as many documents."""
    words = sample.select("toxic", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1))).alias("word"))
    counted = words.groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
    lengths = F.sequence(F.lit(SHORTEST), F.least(F.length("word"), F.lit(LONGEST)))
    begun = counted.filter(F.length("word") >= SHORTEST).select("t", "c", F.explode(F.transform(lengths, lambda n: F.left("word", n))).alias("entry"))
    lift = (F.sum("t") + 0.5) / (toxic + 1) / ((F.sum("c") + 0.5) / (clean + 1))
    t, c = F.col("t"), F.col("c")
    share = toxic / (toxic + clean)
    ratio = 2 * (t * F.log(t / ((t + c) * share)) + F.when(c > 0, c * F.log(c / ((t + c) * (1 - share)))).otherwise(0.0))
    often = begun.groupBy("entry").agg(F.sum("t").alias("t"), F.sum("c").alias("c"), lift.alias("lift")).filter((F.col("lift") > LEAST_LIFT) & (t >= LEAST_TOXIC))
    counts = {r["entry"]: r["t"] for r in often.filter(ratio >= LEAST_RATIO).collect()}  # the bounded sample bounds them
    longer = defaultdict(list)
    for entry in counts:
        longer[entry[:-1]].append(entry)
    chosen: list[str] = []
    for entry in sorted(counts, key=len):
        if any(counts.get(entry[:n]) for n in range(SHORTEST, len(entry))):
            continue  # a shorter one was dealt with
        while same := [e for e in longer[entry] if counts[e] >= 0.9 * counts[entry]]:
            entry = same[0]
        chosen.append(entry)
    return sorted(chosen)


def fit(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> ToxicityModel:
    """Learn from the ``text`` of ``docs`` and ``toxic`` (0 or 1) of up to about ``rows`` labels, joined by ``doc_id``.

    Null labels are left out. Labels are sampled before the join, so that they fit
    into each task and no text but the chosen ones leaves its own. Without examples of
    both kinds the model gives every text the same score.
    """
    known = labels.filter(F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = known.sample(min(1.0, rows / max(1, known.count())), seed=5).checkpoint()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sample = texts.join(F.broadcast(chosen), "doc_id").select("text", "toxic").checkpoint()
    kinds = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = kinds.get(1, 0), kinds.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel([], [0.0] * FEATURES + [np.log((toxic + 0.5) / (clean + 0.5))])
    entries = _entries(sample, toxic, clean)
    found = sample.select("toxic", _features(entries)("text").alias("x")).groupBy("toxic", "x").count().toPandas()
    x = np.column_stack([np.array(found["x"].tolist()), np.ones(len(found))])
    y, n = found["toxic"].to_numpy(float), found["count"].to_numpy(float)
    weights, penalty = np.zeros(x.shape[1]), np.diag([0.1] * FEATURES + [0.0])
    for _ in range(50):  # Newton steps of a logistic regression
        p = 1 / (1 + np.exp(-x @ weights))
        step = np.linalg.solve((x * (n * p * (1 - p) + 1e-9)[:, None]).T @ x + penalty, x.T @ (n * (y - p)) - penalty @ weights)
        weights = weights + step * min(1.0, 4 / max(1e-9, np.abs(step).max()))
    return ToxicityModel(entries, weights.tolist())


_MATCHES: dict[tuple[str, ...], WordMatches] = {}


def _matches(entries: list[str]) -> WordMatches:
    """One memory of words for each worker."""
    if tuple(entries) not in _MATCHES:
        _MATCHES.clear()
        _MATCHES[tuple(entries)] = WordMatches(entries)
    return _MATCHES[tuple(entries)]


def _features(entries: list[str]):
    @F.pandas_udf("array<double>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matches = _matches(entries)
        for texts in batches:
            yield pd.Series([match_counts(t, matches) for t in texts], dtype=object)

    return features


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """A score from 0 to 1 for each whole text; a null text is scored as an empty one."""
    *weights, constant = model.weights
    features = _features(model.entries)(F.coalesce(text, F.lit("")))
    total = F.aggregate(F.zip_with(features, F.array(*map(F.lit, weights)), lambda x, w: x * w), F.lit(float(constant)), lambda a, x: a + x)
    return 1 / (1 + F.exp(-total))
