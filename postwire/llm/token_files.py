"""Token ids of a corpus as compact binary files, in the order of the documents.

Documents are split into ranges of their ids, and each range becomes one shard:
a file of pages that hold the ids of consecutive documents as Simple-8b words
(see ``simple8b``). Spark's own writer commits the files, so a lost executor or
a repeated task leaves no half-written or doubled page, and any store that Spark
writes to will do. A page is a Parquet row; its words can be read without Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postwire.llm import simple8b
from postwire.llm.tokenizers_in_tasks import text_encoder

#: Ids after which a page is full; a document is never split.
PAGE_IDS = 1 << 18

PAGES = (
    "shard int, page int, first bigint, n_ids bigint, doc_ids array<bigint>, lengths array<int>, "
    "words binary, offsets binary, escapes binary"
)


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Encode each ``text`` of ``docs``, end it with ``end_id``, and write the ids in ascending ``doc_id`` order.

    A null or empty text has the end id alone. Documents with the same ``doc_id``
    all stay, one behind the other. ``path`` must not exist.
    """

    def pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = text_encoder(tokenizer_json), np.array([end_id], "<u4").tobytes()
        shard, page, first = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int | None] = []
        ids: list[bytes] = []

        def full() -> pd.DataFrame:
            packed = simple8b.pack(np.frombuffer(b"".join(ids), "<u4"))
            lengths = [len(x) // 4 for x in ids]
            row = [shard, page, first, sum(lengths), doc_ids, lengths]
            row += [packed.words.astype("<u8").tobytes(), packed.offsets.astype("<u4").tobytes(), packed.escapes.tobytes()]
            return pd.DataFrame([row], columns=[c.split()[0] for c in PAGES.split(", ")])

        held = 0
        for batch in batches:
            numbers = [None if pd.isna(x) else int(x) for x in batch.doc_id]
            for doc_id, text in zip(numbers, batch.text, strict=True):
                doc_ids.append(doc_id)
                ids.append(encode(text) + end)
                held += len(ids[-1]) // 4
                if held >= PAGE_IDS:
                    yield full()
                    page, first, held, doc_ids, ids = page + 1, first + held, 0, [], []
        if ids:
            yield full()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(pages, PAGES).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents in the files of ``path``: ``doc_id``, ``start`` (ids of all documents before), ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers. An empty corpus gives no rows.
    """
    pages = spark.read.schema(PAGES).parquet(path)
    shards = pages.groupBy("shard").agg(F.sum("n_ids").alias("total"))  # one row for each file
    before = F.coalesce(F.sum("total").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = pages.join(shards.select("shard", before.alias("before")), "shard")

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for page in batch.itertuples():
                packed = simple8b.Packed(*(np.frombuffer(x, t) for x, t in ((page.words, "<u8"), (page.offsets, "<u4"), (page.escapes, "u1"))))
                ids = simple8b.unpack(packed).astype("<u4").tobytes()
                ends = np.cumsum(page.lengths, dtype=np.int64)
                starts = ends - page.lengths
                parts = [ids[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                numbers = pd.array(page.doc_ids, dtype="Int64")
                yield pd.DataFrame({"doc_id": numbers, "start": starts + page.first, "ids": parts})

    columns = ["doc_ids", "lengths", "words", "offsets", "escapes", (F.col("first") + F.col("before")).alias("first")]
    return placed.select(*columns).mapInPandas(documents, "doc_id bigint, start bigint, ids binary")
