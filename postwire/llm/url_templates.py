"""URL filtering by host and path rules, and by learned path templates elsewhere.

The paths of each host form a tree. Segments that vary, such as numbers and names
that hardly repeat, become wildcards, so each node stands for a template. URLs that
a rule decides are the labelled examples. What is expected of a node comes from the
same template on all hosts, shifted by how the node above it differs on its host.
Branches below one node that don't differ from it by more than chance merge with it,
the others with those that have a similar share of blocked examples. URLs whose template is
mostly blocked are blocked. A branch ends where its examples agree.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwire.session import checkpoint_root

#: URLs, and share of its siblings' URLs, that a segment needs on its host or on all hosts together to stand in a template as it is.
LEAST_URLS, LEAST_SHARE = 5, 0.02
#: Examples that the expected share weighs as much as, and examples and deviations by which a branch must differ from it.
PRIOR, LEAST_EXAMPLES, DEVIATIONS = 2.0, 3, 2.0
#: Share of blocked examples from which a template is rejected.
REJECTED = 0.7


class UrlRule(NamedTuple):
    """Allow or block a host with its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL; both empty for null or without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def matching_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The longest rule that fits, as ``verdict`` and ``rule`` (host and path); null if none does."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.host + rule.path).alias("rule"))).otherwise(found)
    return found


def _frequent(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """``parent`` and ``segment`` of the segments that hold enough of the URLs below their parent."""
    counted = nodes.groupBy(*parent, "segment").agg(F.sum("n").alias("urls"))
    siblings = counted.groupBy(*parent).agg(F.sum("urls").alias("all"))
    often = counted.filter(F.col("urls") >= LEAST_URLS).join(siblings, parent).filter(F.col("urls") >= LEAST_SHARE * F.col("all"))
    return often.select(*parent, "segment")


COUNTS = ["urls", "examples", "blocked"]


def _sums() -> list[Column]:
    return [F.sum(c).alias(c) for c in COUNTS]


def _judged(branches: DataFrame, parent: list[str], name: str) -> DataFrame:
    """``branches`` with the share of blocked URLs to go by as ``name``, in place of ``expected``."""
    share = F.col("blocked") / F.greatest("examples", F.lit(1))
    spread = F.sqrt(F.col("expected") * (1 - F.col("expected")) / F.greatest("examples", F.lit(1)))
    differs = (F.col("examples") >= LEAST_EXAMPLES) & (F.abs(share - F.col("expected")) > DEVIATIONS * spread)
    # branches that differ are alike if their shares lie in the same fifth
    sided = branches.withColumn("side", F.when(differs, F.least(F.floor(5 * share), F.lit(4))).otherwise(-1))
    alike = sided.filter("side >= 0").groupBy(*parent, "side").agg(F.sum("examples").alias("all"), F.sum("blocked").alias("bad"))
    merged = (F.col("bad") + PRIOR * F.col("expected")) / (F.col("all") + PRIOR)
    return sided.join(alike, [*parent, "side"], "left").withColumn(name, F.coalesce(merged, "expected")).drop("side", "all", "bad", "expected")


def _odds(share: Column) -> Column:
    inside = F.least(F.greatest(share, F.lit(0.001)), F.lit(0.999))
    return F.log(inside / (1 - inside))


def _grown(rows: DataFrame, level: int) -> DataFrame:
    """Paths one segment further down the tree: with a longer ``template`` and the shares of its nodes.

    ``everywhere`` is the share of the template on all hosts, ``here`` that on the
    path's own. ``mixed`` tells if the template has examples of both kinds.
    """
    rows = rows.withColumn("segment", F.get("segments", F.lit(level)))
    nodes = rows.groupBy("host", "template", "segment", "everywhere", "here").agg(*_sums()).checkpoint()
    counted = nodes.select("host", "template", "segment", F.col("urls").alias("n"))
    own = _frequent(counted, ["host", "template"]).withColumn("own", F.lit(True))
    # what is common elsewhere means the same on a host with few URLs
    common = _frequent(counted, ["template"]).withColumn("common", F.lit(True))
    literal = nodes.join(own, ["host", "template", "segment"], "left").join(common, ["template", "segment"], "left")
    part = F.when(F.col("own") | F.col("common"), F.col("segment")).otherwise("*")
    named = literal.withColumn("part", part).drop("own", "common").checkpoint()
    of_all = named.groupBy("template", "part", F.col("everywhere").alias("expected")).agg(*_sums())
    of_all = _judged(of_all, ["template"], "share").select("template", "part", "share", F.expr("blocked > 0 AND blocked < examples").alias("mixed"))
    of_host = named.groupBy("host", "template", "part", "everywhere", "here").agg(*_sums()).join(of_all, ["template", "part"])
    shifted = 1 / (1 + F.exp(-(_odds(F.col("share")) + _odds(F.col("here")) - _odds(F.col("everywhere")))))
    of_host = _judged(of_host.withColumn("expected", shifted).drop("everywhere", "here", "share"), ["host", "template"], "own_share")
    below = named.select("host", "template", "segment", "part").join(of_host.drop(*COUNTS), ["host", "template", "part"]).join(of_all.drop("mixed"), ["template", "part"])
    grown = rows.drop("everywhere", "here", "mixed").join(below, ["host", "template", "segment"])
    longer = F.concat("template", F.lit("/"), "part")
    return grown.select("host", "path", "segments", *COUNTS, longer.alias("template"), F.col("share").alias("everywhere"), F.col("own_share").alias("here"), "mixed").checkpoint()


def _learned(paths: DataFrame) -> DataFrame:
    """``host, path, here``: the share of blocked URLs to expect of each of ``paths`` (host, path and counts)."""
    examples, blocked = paths.agg(F.sum("examples"), F.sum("blocked")).first()
    root = F.lit(blocked / examples if examples else 0.0)
    hosts = _judged(paths.groupBy("host").agg(*_sums()).withColumn("expected", root), [], "here").select("host", "here")
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    mixed = F.lit(bool(examples and 0 < blocked < examples))
    rows = paths.withColumns({"segments": segments, "template": F.lit(""), "everywhere": root, "mixed": mixed}).join(hosts, "host").checkpoint()
    level, ended = 0, []
    while True:
        goes_on = F.col("mixed") & (F.size("segments") > level)
        ended.append(rows.filter(~goes_on).select("host", "path", "here"))
        rows = rows.filter(goes_on)
        if rows.isEmpty():
            break
        rows = _grown(rows, level)
        level += 1
    every = ended[0]
    for more in ended[1:]:
        every = every.union(more)
    return every


def judged_urls(pages: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` for each ``url``, in place of columns of these names.

    ``verdict`` is ``allow`` or ``block``: that of the longest fitting rule, or else
    of the URL's template. Null, empty and unusual URLs have an empty host and path
    and are judged alike. Without any rule every URL is allowed.
    """
    checkpoint_root(pages.sparkSession)
    given = pages.drop("host", "path", "rule", "verdict").columns
    host, path = host_and_path(F.col("url"))
    parsed = pages.select(F.struct(*given).alias("row"), host.alias("host"), path.alias("path"))
    parsed = parsed.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    blocks = F.count(F.when(F.col("found.verdict") == "block", 1))
    paths = parsed.groupBy("host", "path").agg(F.count("*").alias("urls"), F.count("found").alias("examples"), blocks.alias("blocked")).checkpoint()
    learned = F.when(F.col("here") >= REJECTED, "block").otherwise("allow")
    return parsed.join(_learned(paths), ["host", "path"]).select(
        "row.*", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", learned).alias("verdict")
    )
