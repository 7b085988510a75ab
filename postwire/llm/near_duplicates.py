"""Groups of documents whose texts are near copies of each other.

Signatures (see ``bag_minhash``) propose pairs, the bags of word shingles decide:
texts are linked if their weighted Jaccard similarity is at least 0.8, and links
join documents into groups. Copies of one text are represented by a single
document. In a band's bucket each text is first compared with a few leaders, which
puts most near copies into one group. Where a bucket still holds several groups,
all its texts of different groups are compared, in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from postwire.llm import bag_minhash
from postwire.session import checkpoint_root

LEAST_SIMILARITY = 0.8
#: Texts, and their bytes, on each side of a tile, about; and shingles that are counted at a time.
TILE_TEXTS, TILE_BYTES, TILE_SHINGLES = 1000, 8 << 20, 4096


@F.pandas_udf(ArrayType(LongType()))
def _bands(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([x for part in bag_minhash.stretches(texts.tolist()) for x in bag_minhash.bands(part)], dtype=object)


@F.pandas_udf(ArrayType(LongType()))
def _occurrences(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([x for part in bag_minhash.stretches(texts.tolist()) for x in bag_minhash.occurrences(part)], dtype=object)


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs ``a, b`` whose bags overlap enough."""
    one = sets.select(F.col("doc").alias("a"), F.col("shingles").alias("in_a"))
    other = sets.select(F.col("doc").alias("b"), F.col("shingles").alias("in_b"))
    sizes = F.size("in_a") + F.size("in_b")
    both = F.size(F.array_intersect("in_a", "in_b"))
    alike = pairs.join(one, "a").join(other, "b").filter(F.least(F.size("in_a"), F.size("in_b")) >= LEAST_SIMILARITY * F.greatest(F.size("in_a"), F.size("in_b")))
    return alike.filter(both >= LEAST_SIMILARITY * (sizes - both)).select("a", "b")


def _with_leaders(buckets: DataFrame, leaders: list) -> DataFrame:
    """Pairs ``a < b`` of each text and its bucket's leaders, in all buckets with several texts."""
    chosen = buckets.groupBy("band", "key").agg(F.count("*").alias("texts"), *(x.alias(f"leader_{i}") for i, x in enumerate(leaders)))
    each = F.explode(F.array_distinct(F.array(*(f"leader_{i}" for i in range(len(leaders))))))
    met = buckets.select("band", "key", "doc").join(chosen.filter("texts > 1"), ["band", "key"]).select("doc", each.alias("leader")).filter("doc != leader")
    return met.select(F.least("doc", "leader").alias("a"), F.greatest("doc", "leader").alias("b")).distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """``doc, label`` for each linked text: the smallest number among all that links lead to."""
    edges = links.union(links.select("b", "a")).toDF("doc", "next").distinct().checkpoint()
    labels = edges.groupBy("doc").agg(F.least(F.min("next"), F.first("doc")).alias("label")).checkpoint()
    while True:
        heard = edges.join(labels.withColumnRenamed("doc", "next"), "next").groupBy("doc").agg(F.min("label").alias("heard"))
        # the label's own label takes long chains in fewer steps
        beyond = labels.select(F.col("doc").alias("label"), F.col("label").alias("beyond"))
        newer = labels.join(heard, "doc").join(beyond, "label", "left").select("doc", F.least("label", "heard", "beyond").alias("newer"), "label").checkpoint()
        if newer.filter("newer < label").isEmpty():
            return labels
        labels = newer.select("doc", F.col("newer").alias("label"))


def _linked_labels(tile: pa.Table) -> pa.Table:
    """Labels of different groups that a link joins, among the texts of a tile (``part``, ``label``, ``shingles``)."""
    part, label = (tile[c].to_numpy() for c in ("part", "label"))
    lists = tile["shingles"].combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    text = np.repeat(np.arange(sizes.size), sizes)
    _, shingle = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    # only shingles that several groups hold can link them
    of = label[text]
    least, most = np.full(shingle.size, np.iinfo(np.int64).max), np.full(shingle.size, np.iinfo(np.int64).min)
    np.minimum.at(least, shingle, of)
    np.maximum.at(most, shingle, of)
    shared = (least < most)[shingle]
    text, (_, shingle) = text[shared], np.unique(shingle[shared], return_inverse=True)
    order = np.argsort(shingle, kind="stable")
    text, shingle = text[order], shingle[order]
    rows, columns = (np.flatnonzero(part == p) for p in (part.min(), part.max()))
    both = np.zeros((rows.size, columns.size))
    for start in range(0, int(shingle[-1]) + 1 if shingle.size else 0, TILE_SHINGLES):
        some = slice(*np.searchsorted(shingle, [start, start + TILE_SHINGLES]))
        holds = np.zeros((sizes.size, TILE_SHINGLES), np.float32)
        holds[text[some], shingle[some] - start] = 1
        both += holds[rows] @ holds[columns].T
    alike = both >= LEAST_SIMILARITY * (sizes[rows][:, None] + sizes[columns] - both)
    a, b = np.nonzero(alike & (label[rows][:, None] != label[columns]))
    found = np.unique(np.sort(np.column_stack([label[rows[a]], label[columns[b]]]), axis=1), axis=0)
    return pa.table({"a": found[:, 0], "b": found[:, 1]})


def _links_between_groups(buckets: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of groups with a link between them, from all texts that share a bucket but no group."""
    labelled = buckets.join(groups, "doc", "left").withColumn("label", F.coalesce("label", "doc"))
    parts = F.ceil(F.greatest(F.count("*") / TILE_TEXTS, F.sum("bytes") / TILE_BYTES)).cast("int")
    several = labelled.groupBy("band", "key").agg(parts.alias("parts"), F.min("label").alias("least"), F.max("label").alias("most")).filter("least < most")
    part = F.pmod(F.xxhash64("doc"), "parts").cast("int")
    dealt = labelled.join(several.select("band", "key", "parts"), ["band", "key"]).withColumn("part", part)
    tiles = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    tiles = tiles.select("band", "key", F.least("part", "other").alias("row"), F.greatest("part", "other").alias("column"), "part", "label", "doc")
    return tiles.join(sets, "doc").drop("doc").groupBy("band", "key", "row", "column").applyInArrow(_linked_labels, "a bigint, b bigint").distinct()


def _copy(text: Column) -> Column:
    """What tells texts apart."""
    return F.struct(F.xxhash64(text).alias("one"), F.hash(text).alias("two"))


def _grouped_texts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``doc_id, copy`` of each row, and for each text ``copy``, its smallest ``doc_id``, that of its group, and if it is the ``first`` there."""
    checkpoint_root(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", _copy(text).alias("copy"), F.octet_length(text).alias("bytes"), _bands(text).alias("bands")).checkpoint()
    distinct = texts.groupBy("copy").agg(F.min("doc_id").alias("least_id"), F.first("bytes").alias("bytes"), F.first("bands").alias("bands"))
    # ids may be missing or repeated, so texts have numbers of their own, which the checkpoint keeps
    distinct = distinct.withColumn("doc", F.monotonically_increasing_id()).checkpoint()
    buckets = distinct.select("doc", "bytes", F.posexplode("bands").alias("band", "key"))
    mixed = F.xxhash64("doc", "band")
    pairs = _with_leaders(buckets, [F.min("doc"), F.max("doc"), F.min_by("doc", mixed), F.max_by("doc", mixed)]).checkpoint()
    members = pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct()
    chosen = distinct.select("doc", "copy", "least_id").join(members, "doc", "left_semi")
    rows = docs.select("doc_id", text.alias("text"), _copy(text).alias("copy")).join(chosen, "copy").filter(F.col("doc_id").eqNullSafe(F.col("least_id")))
    sets = rows.select("doc", _occurrences("text").alias("shingles")).dropDuplicates(["doc"]).checkpoint()
    groups = linked_groups(_compared(pairs, sets))
    merged = linked_groups(_links_between_groups(buckets, sets, groups)).toDF("label", "merged")
    alone = merged.join(groups.select(F.col("doc").alias("label")), "label", "left_anti")  # texts that had no link before
    groups = groups.join(merged, "label", "left").select("doc", F.coalesce("merged", "label").alias("label")).union(alone)
    own = F.struct(F.isnull("least_id").alias("missing"), "least_id", "doc")
    heads = groups.join(distinct.select("doc", "least_id"), "doc").groupBy("label").agg(F.min(own).alias("head"))
    of_text = distinct.select("copy", "doc", "least_id").join(groups.join(heads, "label").select("doc", "head"), "doc", "left").withColumn("head", F.coalesce("head", own))
    return texts.select("doc_id", "copy"), of_text.select("copy", "least_id", F.col("head.least_id").alias("class_id"), (F.col("head.doc") == F.col("doc")).alias("first"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id`` for each row of ``docs``: the smallest ``doc_id`` in its group.

    A document without near copies is its own group. Shingles are runs of five
    words between ASCII white space, with their number of occurrences; a text of
    fewer words is one shingle. Null and empty texts are copies of each other.
    Rows are grouped by their texts alone; ``class_id`` is null if no row of a group has a ``doc_id``.
    """
    rows, of_text = _grouped_texts(docs)
    return rows.join(of_text, "copy").select("doc_id", "class_id")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group of near copies, with all its columns; one without an id if none has any."""
    _, of_text = _grouped_texts(docs)
    stay = of_text.filter("first").select("copy", "least_id")
    rows = docs.select(F.struct("*").alias("row"), _copy(F.coalesce("text", F.lit(""))).alias("copy")).join(stay, "copy")
    return rows.filter(F.col("row.doc_id").eqNullSafe(F.col("least_id"))).dropDuplicates(["copy"]).select("row.*")
