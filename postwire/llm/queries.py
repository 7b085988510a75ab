"""Jobs over a folder of corpus tables, one per function.

Each takes ``(spark, tables_dir)`` and applies one operator of this package to a
whole table. Tokenizer files come from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwire.llm.chunked_bpe import decoded, encoded
from postwire.llm.fill_in_middle import fill_in_middle, restored
from postwire.llm.line_dedup import drop_common_lines
from postwire.llm.near_duplicates import near_duplicate_groups
from postwire.llm.nearest_vectors import nearest_vectors
from postwire.llm.packing import pack_documents
from postwire.llm.quality_rules import judged
from postwire.llm.simhash import fingerprint_groups
from postwire.llm.token_counts import token_count
from postwire.llm.token_files import read_token_files, write_token_files
from postwire.llm.tokenizers_in_tasks import tokenizer_text
from postwire.llm.toxicity import FIT_ROWS, fit, toxicity
from postwire.llm.url_templates import UrlRule, judged_urls
from postwire.llm.vector_codes import encoded_vectors, learned_codebooks
from postwire.session import checkpoint_root, run_folder

BYTE_LEVEL, LOWER_CASE = "byte_bpe_50k.json", "word_bpe_49k.json"
#: The id that ends each document in files and packed sequences.
END_ID = 2
#: Tokens that fit into a training context.
CONTEXT_TOKENS = 512


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the context."""
    text = F.coalesce("text", F.lit(""))
    counted = _table(spark, tables_dir, "documents").select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_count(F.col("text"), tokenizer_text(BYTE_LEVEL)).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def token_file_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and report each one as the files hold it."""
    path = run_folder(spark, "token-files")
    write_token_files(_table(spark, tables_dir, "documents"), path, tokenizer_text(LOWER_CASE), END_ID)
    ids = read_token_files(spark, path)
    return ids.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens."""
    return pack_documents(_table(spark, tables_dir, "documents"), tokenizer_text(BYTE_LEVEL), 1024, END_ID)


def encoding_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode each document; digests of its ids and of the text they give."""
    tokenizer = tokenizer_text(BYTE_LEVEL)
    ids = _table(spark, tables_dir, "documents").select("doc_id", encoded(F.col("text"), tokenizer).alias("ids"))
    return ids.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decoded(F.col("ids"), tokenizer).cast("binary"), 256).alias("decoded_sha256"),
    )


def documents_without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of each document, how many others keep for it, and a digest of the text that is left."""
    kept = drop_common_lines(_table(spark, tables_dir, "documents"))
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return kept.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of each document and the verdict of the rules."""
    n = F.col("n_words")
    failed = (n < 50) | (100 * F.col("n_repeat_words") > 50 * n)
    return judged(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), "kept"
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicate_groups(_table(spark, tables_dir, "documents"))


#: Hosts and paths with a known verdict.
URL_RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
]


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block the URL of each page."""
    judged_pages = judged_urls(_table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged_pages.select("page_id", "host", "path", "rule", "verdict")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document; every fifth one, by a hash of its id, is held out from learning."""
    checkpoint_root(spark)
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = _table(spark, tables_dir, "labels").select("doc_id", "toxic")
    model = fit(docs, labels.filter(~held_out), FIT_ROWS)
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, searched among all."""
    vectors = _table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.filter(F.col("vec_id") % 100 == 0), 10)


def fingerprint_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document, and the first document that links of near fingerprints lead to."""
    return fingerprint_groups(_table(spark, tables_dir, "documents"))


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document is rearranged for gap filling; digests of the result and of the text restored from it."""
    made = fill_in_middle(_table(spark, tables_dir, "documents"))
    text = restored(F.col("output"), F.col("form"))
    digests = [F.sha2(c.cast("binary"), 256).alias(name) for name, c in (("output_sha256", F.col("output")), ("restored_sha256", text))]
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of each embedding, its error and that of its label, and a digest of the codebooks."""
    vectors = _table(spark, tables_dir, "embeddings")
    entries = learned_codebooks(vectors)
    coded = encoded_vectors(vectors, entries).select("vec_id", "label", "code", "error")
    of_label = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "same")
    digest = F.sha2(F.lit(",".join(map(str, entries.ravel().tolist()))).cast("binary"), 256)
    joined = coded.join(of_label, F.col("label").eqNullSafe(F.col("same")))
    return joined.select("vec_id", "code", "error", "label_error", digest.alias("codebooks_sha256"))
