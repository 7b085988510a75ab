"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame that is
written as Parquet and read again as the next one's ``docs``. All but the last
return the columns of ``docs``.

An empty table gives an empty one. Null and empty texts have too few words and go
with the first stage. Rows that repeat a document are near copies of each other, so
only one with the smallest ``doc_id`` stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwire.llm.line_dedup import drop_common_lines
from postwire.llm.near_duplicates import one_of_each_group
from postwire.llm.packing import pack_documents
from postwire.llm.quality_rules import good_documents
from postwire.llm.queries import BYTE_LEVEL, END_ID
from postwire.llm.tokenizers_in_tasks import tokenizer_text
from postwire.llm.toxicity import fit, toxicity
from postwire.session import checkpoint_root, run_folder


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that pass all quality rules."""
    return good_documents(docs)


def toxic_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that score below 0.5; the model learns from the labelled ones among them."""
    checkpoint_root(spark)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic")
    model = fit(docs, labels)
    scored = docs.select(F.struct("*").alias("row"), toxicity(F.col("text"), model).alias("score"))
    return scored.filter(F.col("score") < 0.5).select("row.*")


def common_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that several documents share from all but one; ``n_chars`` follows the text."""
    # the counts of lines that are added must not replace columns of the table
    row = F.struct(*(c for c in docs.columns if c != "text")).alias("row")
    changed = drop_common_lines(docs.select("doc_id", "text", row))
    kept = changed.select(*(c if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each_group(docs)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1,024 tokens."""
    return pack_documents(docs, tokenizer_text(BYTE_LEVEL), 1024, END_ID)


STAGES = [
    ("quality_rules", quality_rules),
    ("toxic_documents", toxic_documents),
    ("common_lines", common_lines),
    ("near_duplicates", near_duplicates),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; the results lie in a new folder below the checkpoint folder."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
