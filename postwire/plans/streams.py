"""Streaming jobs over landed tables, run to completion and read back.

Each function streams the landed tables under ``tables_dir`` (a folder of
parquet files; new files are picked up as they land), writes its sinks and
quarantines with checkpoints under ``output`` (default: a fresh folder of the
session's checkpoint directory), runs with an ``availableNow`` trigger, and
returns what the sink holds, read back as a batch.  Running the same function
again with the same ``output`` resumes from the checkpoints: already
processed files are not read again and nothing is written twice.

Message tables are read in order of arrival, whatever order their files were
written in: a large backlog, or one with ``max_files_per_trigger``, is read slice by
slice (``postwire.streaming.arrival``).  Files that land with messages older
than those of a finished run are late: windows that are written don't change, and
a warning tells how many rows came after them.

For an always-on deployment, build the same streams with
``postwire.streaming.jobs`` and start them without ``availableNow``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postwire.functions.windows import check_seconds
from postwire.operators import records
from postwire.session import run_folder
from postwire.sources.kafka import read_kafka, write_kafka
from postwire.sources.landed import KAFKA_RECORDS, POSTS, PROFILES, messages_view, stream_landed
from postwire.sources.message_table import read_message_table, write_message_table
from postwire.sources.text_files import read_windowed_text, stream_windowed_text
from postwire.streaming import arrival, copies, jobs
from postwire.streaming.flat_topics import FlatTopics, split_posts

log = logging.getLogger(__name__)

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


@contextmanager
def _state_partitions(spark: SparkSession, partitions: int | None, backlog: int = 0):
    """Start queries with ``partitions`` state partitions (default: the cluster's cores).

    A stream fixes its number of state partitions from the session's shuffle
    partitions when it first starts and keeps it in its checkpoint.  Unless
    the session names a state store, queries start with RocksDB, which keeps
    message-id and window state off the JVM heap.  A micro-batch of ``backlog``
    bytes that is more than a small part for each of these partitions gets more
    tasks to choose first copies in.  The session settings are restored once the queries have
    started.
    """
    wanted = partitions or spark.sparkContext.defaultParallelism
    settings = {"spark.sql.shuffle.partitions": str(int(wanted))}
    if spark.conf.get(_STATE_PROVIDER, None) is None:
        settings[_STATE_PROVIDER] = _ROCKSDB_PROVIDER
        # Commit each batch as a change log instead of uploading state snapshots.
        settings[_CHANGELOG] = "true"
    tasks = -(-backlog * arrival.TASKS_PER_CORE // arrival.BYTES_PER_CORE)
    if tasks > wanted and spark.conf.get(copies.TASKS_SETTING, None) is None:
        settings[copies.TASKS_SETTING] = str(tasks)
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _run(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        dropped = sum(op["numRowsDroppedByWatermark"] for p in q.recentProgress for op in p["stateOperators"])
        if dropped:
            log.warning("%d rows came after their windows were written: their files landed after later ones had been read", dropped)


def _parquet_sink(df: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return write_message_table(df, path, checkpoint, available_now=available_now)


def _replay(
    spark: SparkSession,
    tables_dir: str,
    names: list[str],
    out: str,
    max_files: int | None,
    state_partitions: int | None,
    start: Callable[..., list[StreamingQuery]],
) -> None:
    """Run the queries that ``start`` makes of the landed message tables, in order of arrival."""
    for parts in arrival.arrival_order(spark, tables_dir, names, f"{out}/_checkpoints/read", max_files):
        landed = [stream_landed(spark, tables_dir, name, files=part.files) for name, part in zip(names, parts, strict=True)]
        with _state_partitions(spark, state_partitions, max(part.size for part in parts)):
            queries = start(*landed)
        _run(queries)


def _landed_records(spark: SparkSession, tables_dir: str, max_files: int | None) -> DataFrame:
    """The landed Kafka records; a backlog comes in micro-batches that the cluster's tasks can hold.

    Copies of a record are identical, so it doesn't matter which batch holds the first.
    """
    max_bytes = arrival.BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return stream_landed(spark, tables_dir, KAFKA_RECORDS, max_files, max_bytes_per_trigger=max_bytes)


def word_count_text_files(
    spark: SparkSession,
    tables_dir: str,
    seconds: int = 60,
    shards: int = 2,
    slack_seconds: int = 60,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Stream post messages into ``word:count`` text shards per closed window.

    Writes ``<output>/lines/window_start=<epoch s>/`` (at most ``shards``
    files per window) and ``<output>/quarantine`` (payloads that are not JSON
    objects); returns ``window_start, value`` read back from the shards.
    """
    check_seconds(seconds)
    out = output or run_folder(spark, "word_count_text_files")

    def start(landed: DataFrame) -> list[StreamingQuery]:
        posts = messages_view(landed)
        lines = jobs.word_count_stream(posts, seconds, slack_seconds)
        rejected = jobs.rejected_stream(posts, records.parse_post_texts)
        return [
            stream_windowed_text(lines, f"{out}/lines", shards, f"{out}/_checkpoints/lines"),
            _parquet_sink(rejected, f"{out}/quarantine", f"{out}/_checkpoints/quarantine"),
        ]

    _replay(spark, tables_dir, [POSTS], out, max_files_per_trigger, state_partitions, start)
    return read_windowed_text(spark, f"{out}/lines")


def source_digest_topic(
    spark: SparkSession,
    tables_dir: str,
    source: str = "android",
    seconds: int = 60,
    slack_seconds: int = 60,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Stream profiles and posts into per-user digests published once per closed window.

    Writes ``<output>/digests`` (``window_start, user_id, ts, value``; ts is
    the window end) and ``<output>/quarantine/topic={profiles,posts}``; returns
    ``window_start, user_id, value`` read back from the digest table.
    """
    check_seconds(seconds)
    out = output or run_folder(spark, "source_digest_topic")

    def start(*landed: DataFrame) -> list[StreamingQuery]:
        profs, posts = map(messages_view, landed)
        digests = jobs.source_digest_stream(profs, posts, source, seconds, slack_seconds).select(
            "window_start",
            "user_id",
            (F.col("window_start") + F.make_dt_interval(secs=F.lit(float(seconds)))).alias("ts"),
            "value",
        )
        rejected = (
            jobs.rejected_stream(profs, records.parse_profiles)
            .withColumn("topic", F.lit("profiles"))
            .unionByName(jobs.rejected_stream(posts, records.parse_posts).withColumn("topic", F.lit("posts")))
        )
        return [
            _parquet_sink(digests, f"{out}/digests", f"{out}/_checkpoints/digests"),
            write_message_table(
                rejected, f"{out}/quarantine", f"{out}/_checkpoints/quarantine", partition_by=["topic"]
            ),
        ]

    _replay(spark, tables_dir, [PROFILES, POSTS], out, max_files_per_trigger, state_partitions, start)
    table = read_message_table(spark, f"{out}/digests", schema="window_start TIMESTAMP, user_id STRING, ts TIMESTAMP, value STRING")
    return table.select("window_start", "user_id", "value")


def user_window_cogroup_stream(
    spark: SparkSession,
    tables_dir: str,
    seconds: int = 60,
    slack_seconds: int = 60,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Stream both topics; per closed window and user, profiles and posts that arrived in time."""
    check_seconds(seconds)
    out = output or run_folder(spark, "user_window_cogroup_stream")

    def start(*landed: DataFrame) -> list[StreamingQuery]:
        counts = jobs.cogroup_stream(*map(messages_view, landed), seconds, slack_seconds)
        return [_parquet_sink(counts, f"{out}/counts", f"{out}/_checkpoints/counts")]

    _replay(spark, tables_dir, [PROFILES, POSTS], out, max_files_per_trigger, state_partitions, start)
    return read_message_table(
        spark, f"{out}/counts", schema="window_start TIMESTAMP, user_id STRING, profiles BIGINT, posts BIGINT"
    )


def popular_profile_windows_stream(
    spark: SparkSession,
    tables_dir: str,
    threshold: int = 200,
    seconds: int = 60,
    slack_seconds: int = 60,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Stream profiles; per closed window, each account with at least ``threshold`` followers."""
    check_seconds(seconds)
    out = output or run_folder(spark, "popular_profile_windows_stream")

    def start(landed: DataFrame) -> list[StreamingQuery]:
        rows = jobs.popular_profile_windows_stream(messages_view(landed), threshold, seconds, slack_seconds)
        return [_parquet_sink(rows, f"{out}/windows", f"{out}/_checkpoints/windows")]

    _replay(spark, tables_dir, [PROFILES], out, max_files_per_trigger, state_partitions, start)
    return read_message_table(
        spark,
        f"{out}/windows",
        schema="window_start TIMESTAMP, user_id STRING, messages BIGINT, max_followers DOUBLE",
    )


def popular_profiles_topic(
    spark: SparkSession,
    tables_dir: str,
    threshold: int = 200,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Stream flat profiles with at least ``threshold`` followers into a message table.

    Writes ``<output>/messages`` (``ts, value``) and ``<output>/quarantine``;
    returns the message table read back.
    """
    out = output or run_folder(spark, "popular_profiles_topic")

    def start(landed: DataFrame) -> list[StreamingQuery]:
        messages, rejected = jobs.popular_profiles_stream(messages_view(landed), threshold)
        return [
            _parquet_sink(messages, f"{out}/messages", f"{out}/_checkpoints/messages"),
            _parquet_sink(rejected, f"{out}/quarantine", f"{out}/_checkpoints/quarantine"),
        ]

    _replay(spark, tables_dir, [PROFILES], out, max_files_per_trigger, state_partitions, start)
    return read_message_table(spark, f"{out}/messages")


def popular_authors_kafka(
    spark: SparkSession,
    tables_dir: str,
    threshold: int = 200,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
    kafka_servers: str | None = None,
    kafka_topic: str | None = None,
    input_servers: str | None = None,
    input_topic: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Stream full posts and publish authors with more than ``threshold`` followers as keyed records.

    Reads the live topic ``input_topic`` from its earliest offset if
    ``input_servers`` are given, else the landed Kafka records under ``tables_dir``.  With
    ``kafka_servers`` and ``kafka_topic`` the records also go to that topic;
    they always go to the keyed message table ``<output>/records`` (``ts,
    key, value``), which is returned read back.  Bad records go to
    ``<output>/quarantine``.
    """
    out = output or run_folder(spark, "popular_authors_kafka")
    live = bool(input_servers and input_topic)
    if live:
        posts = read_kafka(spark, input_servers, input_topic)
    else:
        posts = _landed_records(spark, tables_dir, max_files_per_trigger)
    keyed, rejected = jobs.popular_authors_stream(posts, threshold, landed_copies=not live)
    with _state_partitions(spark, state_partitions):
        queries = [
            _parquet_sink(keyed, f"{out}/records", f"{out}/_checkpoints/records"),
            _parquet_sink(rejected, f"{out}/quarantine", f"{out}/_checkpoints/quarantine"),
        ]
        if kafka_servers and kafka_topic:
            queries.append(write_kafka(keyed, kafka_servers, kafka_topic, f"{out}/_checkpoints/kafka"))
    _run(queries)
    return read_message_table(spark, f"{out}/records", schema="ts TIMESTAMP, key STRING, value STRING")


def flat_topics_from_kafka(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
    input_servers: str | None = None,
    input_topic: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Split each full post into a flat post and a flat profile message, in two tables that grow together.

    Reads the live topic ``input_topic`` from its earliest offset if ``input_servers``
    are given, else the landed Kafka records.  Records without a post or an author go to
    the quarantine.  Returns both messages of each record, read back from
    ``<output>/tables``.
    """
    out = output or run_folder(spark, "flat_topics_from_kafka")
    if input_servers and input_topic:
        posts = read_kafka(spark, input_servers, input_topic)
    else:
        posts = jobs.distinct_records(_landed_records(spark, tables_dir, max_files_per_trigger))
    tables = FlatTopics(f"{out}/tables")
    with _state_partitions(spark, state_partitions):
        query = split_posts(posts).writeStream.foreachBatch(tables.append).option("checkpointLocation", f"{out}/_checkpoints/split")
        queries = [query.trigger(availableNow=True).start()]
    _run(queries)
    profiles = tables.read(spark, "profiles").withColumnRenamed("value", "profile").drop("ts")
    return tables.read(spark, "posts").withColumnRenamed("value", "post").join(profiles, records.KAFKA_KEY)


def message_table_roundtrip(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Publish each distinct profile message once into a message table and read it back."""
    out = output or run_folder(spark, "message_table_roundtrip")

    def start(landed: DataFrame) -> list[StreamingQuery]:
        return [_parquet_sink(jobs.message_copies(landed), f"{out}/messages", f"{out}/_checkpoints/messages")]

    _replay(spark, tables_dir, [PROFILES], out, max_files_per_trigger, state_partitions, start)
    return read_message_table(spark, f"{out}/messages")


def latest_profiles_upsert(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Merge the profile stream into a current-profile table (one row per account)."""
    out = output or run_folder(spark, "latest_profiles_upsert")
    table = jobs.ProfileTable(f"{out}/table")

    def start(landed: DataFrame) -> list[StreamingQuery]:
        profs = jobs.parsed_profiles_stream(messages_view(landed)).writeStream.foreachBatch(table.merge)
        return [profs.option("checkpointLocation", f"{out}/_checkpoints/merge").trigger(availableNow=True).start()]

    _replay(spark, tables_dir, [PROFILES], out, max_files_per_trigger, state_partitions, start)
    return table.read(spark)
