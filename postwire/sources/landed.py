"""Landed message tables: read as a batch (backfills) or as a file stream.

Three tables are landed from the transports, with payloads kept as raw text:

- ``post_messages`` and ``profile_messages``: one row per delivery of a
  publish/subscribe message (``message_id``, ``publish_time``,
  ``received_at``, ``ordering_key``, ``delivery_attempt``, ``data``).
  A redelivery repeats the message id, data and publish time.
- ``tweet_records``: one row per landed Kafka record (``topic``,
  ``kafka_partition``, ``record_offset``, ``key``, ``value``, ``ts``,
  ``timestamp_type``).  A record landed twice is an identical row.

Schemas are declared, never inferred, so a stream can start on an empty folder
and a batch scan reads only the columns a job selects.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession

POSTS = "post_messages"
PROFILES = "profile_messages"
KAFKA_RECORDS = "tweet_records"

MESSAGE_SCHEMA = (
    "message_id STRING, publish_time TIMESTAMP, received_at TIMESTAMP, "
    "ordering_key STRING, delivery_attempt INT, data STRING"
)
KAFKA_RECORD_SCHEMA = (
    "topic STRING, kafka_partition INT, record_offset BIGINT, key STRING, "
    "value STRING, ts TIMESTAMP, timestamp_type INT"
)
SCHEMAS = {POSTS: MESSAGE_SCHEMA, PROFILES: MESSAGE_SCHEMA, KAFKA_RECORDS: KAFKA_RECORD_SCHEMA}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch scan of one landed table under ``tables_dir``, read in the splits it is stored in."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def _is_local_file(path: str) -> bool:
    local = path[len("file:") :] if path.startswith("file:") else path
    return "://" not in path and os.path.isfile(local)


def stream_landed(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
    files: list[str] | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """File stream over one landed table.

    A table may be a folder of parquet files (new files are picked up as they
    land) or, on the local file system, a single ``<name>.parquet`` file,
    which is streamed from its folder with a file-name filter.  Files are
    taken oldest first, so a landing that writes files in arrival order is
    replayed in arrival order.  With ``files`` only files of these names are read.
    A limit on files goes before one on bytes.
    """
    path = table_path(tables_dir, name)
    # a file counts as new however much older it is than those read before
    reader = spark.readStream.schema(SCHEMAS[name]).options(latestFirst="false", maxFileAge="36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes_per_trigger))
    if _is_local_file(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    if files is not None:
        names = [re.sub(r"([][{}*?,\\])", r"\\\1", file.rsplit("/", 1)[-1]) for file in files]
        reader = reader.option("pathGlobFilter", "{" + ",".join(names or ["no file"]) + "}")
    return reader.parquet(path)


def messages_view(landed: DataFrame) -> DataFrame:
    """Pub/sub deliveries as ``message_id, ts, received_at, data`` (ts = publish time)."""
    return landed.select("message_id", landed.publish_time.alias("ts"), "received_at", "data")
