"""Batch jobs over a folder of landed tables.

Each function takes ``(spark, tables_dir, **parameters)`` and returns a
DataFrame; ``tables_dir`` holds ``post_messages.parquet``,
``profile_messages.parquet`` and ``tweet_records.parquet``.  Jobs that
publish results (text shards, message tables, quarantines) write them under
a fresh folder of the session's checkpoint directory (or ``output``), never
into an existing one, and return what they wrote: the digests read back, the
word counts as computed (re-listing thousands of window folders costs more
than recounting).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwire.functions.windows import check_seconds
from postwire.operators import audience, deletions, delivery, digest, influence, profiles, records, sketches, words
from postwire.session import run_folder
from postwire.sources.landed import KAFKA_RECORDS, POSTS, PROFILES, messages_view, read_landed
from postwire.sources.message_table import read_message_table
from postwire.sources.text_files import write_windowed_text

# ------------------------------------------------------------------ inputs


def _messages(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return messages_view(read_landed(spark, tables_dir, name))


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landed(spark, tables_dir, KAFKA_RECORDS)


def load_keyed_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.keyed_posts(_messages(spark, tables_dir, POSTS))


def load_keyed_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.keyed_profiles(_messages(spark, tables_dir, PROFILES))


def load_post_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.post_texts(_messages(spark, tables_dir, POSTS))


# ------------------------------------------------------------ parsed records


def kafka_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed Kafka records without broker metadata: ``ts, value``."""
    return records.kafka_payloads(_records(spark, tables_dir))


def nested_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Author fields of each full post on the Kafka topic."""
    return records.nested_authors(_records(spark, tables_dir))


def flat_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Author fields of each flat profile message."""
    return records.flat_authors(_messages(spark, tables_dir, PROFILES))


def post_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text of each post message (``''`` when absent or null)."""
    return load_post_texts(spark, tables_dir)


def keyed_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed profile rows keyed by user id."""
    return load_keyed_profiles(spark, tables_dir)


def keyed_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed post rows keyed by the author's user id."""
    return load_keyed_posts(spark, tables_dir)


def bad_profile_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile messages the typed profile parse rejects."""
    return records.bad_profile_messages(_messages(spark, tables_dir, PROFILES))


def bad_post_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post messages the typed post parse rejects."""
    return records.bad_post_messages(_messages(spark, tables_dir, POSTS))


def bad_word_count_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post messages that are not JSON objects, which the word counts skip."""
    return records.bad_post_text_messages(_messages(spark, tables_dir, POSTS))


def bad_tweet_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kafka records without an extractable author."""
    return records.bad_kafka_records(_records(spark, tables_dir))


# ----------------------------------------------------------------- followers


def authors_above_threshold(spark: SparkSession, tables_dir: str, threshold: int = 200) -> DataFrame:
    """Kafka post authors with strictly more than ``threshold`` followers."""
    return audience.followers_above(nested_authors(spark, tables_dir), threshold)


def profiles_at_least_threshold(spark: SparkSession, tables_dir: str, threshold: int = 200) -> DataFrame:
    """Flat profiles with at least ``threshold`` followers."""
    return audience.followers_at_least(flat_authors(spark, tables_dir), threshold)


def popular_author_windows(
    spark: SparkSession, tables_dir: str, threshold: int = 200, seconds: int = 5
) -> DataFrame:
    """Each author above ``threshold`` once per short window, with the latest record's fields."""
    popular = audience.followers_above(records.nested_authors(_records(spark, tables_dir), keep_record_key=True), threshold)
    return audience.author_windows(popular, seconds)


def first_popular_crossing(spark: SparkSession, tables_dir: str, threshold: int = 200) -> DataFrame:
    """For each author, the first record showing more than ``threshold`` followers."""
    return audience.first_crossings(authors_above_threshold(spark, tables_dir, threshold))


def cross_topic_follower_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest Kafka follower count against highest profile count, per account."""
    return audience.follower_gap(nested_authors(spark, tables_dir), load_keyed_profiles(spark, tables_dir))


# --------------------------------------------------------------------- words


def split_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw tokens of each post text, empty pieces kept (trailing ones dropped)."""
    return words.split_tokens(load_post_texts(spark, tables_dir))


def word_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty words of each post message, with positions."""
    return words.word_tokens(load_post_texts(spark, tables_dir))


def windowed_word_counts(spark: SparkSession, tables_dir: str, seconds: int = 60) -> DataFrame:
    """Occurrences of each word per tumbling window."""
    return words.count_words(words.word_occurrences(load_post_texts(spark, tables_dir)), seconds)


def word_count_backfill(
    spark: SparkSession, tables_dir: str, seconds: int = 60, shards: int = 2, output: str | None = None
) -> DataFrame:
    """Recount words per window over the whole history and write ``word:count`` shards.

    Writes ``<output>/lines`` (at most ``shards`` text files per window, read
    back with ``postwire.sources.text_files.read_word_counts``) and
    ``<output>/quarantine`` (payloads that are not JSON objects), and returns
    the counts the shards were written from.  Listing thousands of window
    folders back costs more than recounting, so the counts are not re-read.
    """
    check_seconds(seconds)
    out = output or run_folder(spark, "word_count_backfill")
    # Both outputs read the parsed first copies; keep them rather than parse twice.
    first = records.first_post_texts(_messages(spark, tables_dir, POSTS)).persist(StorageLevel.MEMORY_AND_DISK)
    counts = words.count_words(words.word_occurrences(first.where("good")), seconds)
    write_windowed_text(words.word_count_lines(counts), f"{out}/lines", shards)
    records.rejected_messages(first).write.mode("errorifexists").parquet(f"{out}/quarantine")
    first.unpersist()
    return counts


def top_words_per_window(spark: SparkSession, tables_dir: str, seconds: int = 3600, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each window."""
    return words.top_words(windowed_word_counts(spark, tables_dir, seconds), k)


def trending_words(spark: SparkSession, tables_dir: str, seconds: int = 3600, past_windows: int = 24, k: int = 20) -> DataFrame:
    """Per window, the ``k`` words that jump most above their level in the ``past_windows`` windows before."""
    return words.trending(windowed_word_counts(spark, tables_dir, seconds), seconds, past_windows, k)


def user_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's word counts over the whole post history."""
    return words.user_word_counts(load_keyed_posts(spark, tables_dir))


def source_word_counts(spark: SparkSession, tables_dir: str, source: str = "android", seconds: int = 60) -> DataFrame:
    """Word counts per window over posts sent from ``source``."""
    posts = digest.posts_from_source(load_keyed_posts(spark, tables_dir), source)
    return words.count_words(words.word_occurrences(posts), seconds)


# -------------------------------------------------------------------- digest


def posts_from_source(spark: SparkSession, tables_dir: str, source: str = "android") -> DataFrame:
    """Typed posts whose client source contains ``source``, ignoring case."""
    return digest.posts_from_source(load_keyed_posts(spark, tables_dir), source)


def user_window_cogroup(spark: SparkSession, tables_dir: str, seconds: int = 60) -> DataFrame:
    """Profiles and posts per user and window, one-sided groups kept."""
    return digest.cogroup_counts(load_keyed_profiles(spark, tables_dir), load_keyed_posts(spark, tables_dir), seconds)


def first_profiles(spark: SparkSession, tables_dir: str, seconds: int = 60) -> DataFrame:
    """The earliest profile per user and window."""
    return digest.first_profiles(load_keyed_profiles(spark, tables_dir), seconds)


def source_texts_sorted(spark: SparkSession, tables_dir: str, source: str = "android", seconds: int = 60) -> DataFrame:
    """Texts of posts from ``source`` per user and window, in UTF-16 order."""
    return digest.source_texts(load_keyed_posts(spark, tables_dir), source, seconds)


def orphan_source_posts(spark: SparkSession, tables_dir: str, source: str = "android", seconds: int = 60) -> DataFrame:
    """Users and windows with matching posts but no profile."""
    return digest.orphan_posts(load_keyed_profiles(spark, tables_dir), load_keyed_posts(spark, tables_dir), source, seconds)


def source_digest_unwindowed(spark: SparkSession, tables_dir: str, source: str = "android") -> DataFrame:
    """One digest per user over the whole input: ``user_id, username, tweets, value``."""
    digests = digest.source_digests(
        load_keyed_profiles(spark, tables_dir), load_keyed_posts(spark, tables_dir), source, None
    )
    return digest.digest_messages(digests)


def source_digest_backfill(
    spark: SparkSession, tables_dir: str, source: str = "android", seconds: int = 60, output: str | None = None
) -> DataFrame:
    """Windowed source digests over all landed messages, published to a message table.

    Writes ``<output>/digests`` (``window_start, user_id, ts, value``, with ts
    the window's end) and ``<output>/quarantine/{profiles,posts}``, and returns
    the digests read back from the message table.  Outputs must not exist
    yet, so a re-run after a failure never appends a second copy.
    """
    check_seconds(seconds)
    out = output or run_folder(spark, "source_digest_backfill")
    # Digests and quarantines read the same parsed first copies; keep them
    # rather than parse each input once per output.
    profile_rows = records.first_profiles_parsed(_messages(spark, tables_dir, PROFILES)).persist(StorageLevel.MEMORY_AND_DISK)
    post_rows = records.first_posts_parsed(_messages(spark, tables_dir, POSTS)).persist(StorageLevel.MEMORY_AND_DISK)
    good_profiles = profile_rows.where("good").select(*records.PROFILE_COLUMNS)
    good_posts = post_rows.where("good").select(*records.POST_COLUMNS)
    digests = digest.digest_messages(digest.source_digests(good_profiles, good_posts, source, seconds))
    published = digests.select(
        "window_start",
        "user_id",
        (F.col("window_start") + F.make_dt_interval(secs=F.lit(float(seconds)))).alias("ts"),
        "value",
    )
    published.write.mode("errorifexists").parquet(f"{out}/digests")
    records.rejected_messages(profile_rows).write.mode("errorifexists").parquet(f"{out}/quarantine/profiles")
    records.rejected_messages(post_rows).write.mode("errorifexists").parquet(f"{out}/quarantine/posts")
    profile_rows.unpersist()
    post_rows.unpersist()
    table = read_message_table(spark, f"{out}/digests", schema="window_start TIMESTAMP, user_id STRING, ts TIMESTAMP, value STRING")
    parsed = F.from_json("value", "username STRING, tweets ARRAY<STRING>")
    return table.select("window_start", "user_id", parsed.getField("username").alias("username"), parsed.getField("tweets").alias("tweets"))


# ------------------------------------------------------------------ profiles


def follower_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follower change between each account's first and last profile."""
    return profiles.follower_changes(load_keyed_profiles(spark, tables_dir))


def renamed_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts seen under more than one screen name."""
    return profiles.renames(load_keyed_profiles(spark, tables_dir))


def posts_by_popular_profiles(spark: SparkSession, tables_dir: str, threshold: int = 200, seconds: int = 60) -> DataFrame:
    """Posts whose author has a profile with at least ``threshold`` followers in the same window."""
    return profiles.posts_by_popular(load_keyed_profiles(spark, tables_dir), load_keyed_posts(spark, tables_dir), threshold, seconds)


def posts_with_author_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post with the latest profile that its author had when posting."""
    return profiles.posts_with_profiles(load_keyed_profiles(spark, tables_dir), load_keyed_posts(spark, tables_dir))


def quote_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts by their influence among those who quote each other."""
    return influence.influence(influence.quotes(_records(spark, tables_dir)))


# ----------------------------------------------------------------- deletions


def deleted_posts_purge(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the post history without the posts that delete notices name, and return it read back.

    Writes each message once below ``<output>/outcome=...``: ``remaining``,
    ``deleted`` (without its payload) or ``unchecked`` (no id to check).
    """
    out = output or run_folder(spark, "deleted_posts_purge")
    checked = deletions.checked_posts(_messages(spark, tables_dir, POSTS), deletions.deleted_post_ids(_records(spark, tables_dir)))
    checked.write.mode("errorifexists").partitionBy("outcome").parquet(out)
    history = spark.read.schema("message_id STRING, publish_time TIMESTAMP, data STRING, outcome STRING").parquet(out)
    return history.where(F.col("outcome") == deletions.REMAINING).drop("outcome")


# ------------------------------------------------------------------ delivery


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message ids landed more than once on either subscription."""
    posts = delivery.duplicate_ids(read_landed(spark, tables_dir, POSTS), "posts")
    profs = delivery.duplicate_ids(read_landed(spark, tables_dir, PROFILES), "profiles")
    return posts.unionByName(profs)


def late_messages(spark: SparkSession, tables_dir: str, seconds: int = 60, slack_seconds: int = 60) -> DataFrame:
    """Per table and window, messages the streaming jobs ignore as late."""
    posts = delivery.late_counts(read_landed(spark, tables_dir, POSTS), "posts", seconds, slack_seconds)
    profs = delivery.late_counts(read_landed(spark, tables_dir, PROFILES), "profiles", seconds, slack_seconds)
    return posts.unionByName(profs)


def source_post_counts(spark: SparkSession, tables_dir: str, seconds: int = 60) -> DataFrame:
    """Posts and distinct users per window and exact source value."""
    return delivery.source_counts(load_keyed_posts(spark, tables_dir), seconds)


def source_share_per_window(spark: SparkSession, tables_dir: str, source: str = "android", seconds: int = 60) -> DataFrame:
    """Per window, all posts against posts from ``source``."""
    return delivery.source_share(load_keyed_posts(spark, tables_dir), source, seconds)


# ------------------------------------------------------------------ sketches


def approx_distinct_authors(spark: SparkSession, tables_dir: str, seconds: int = 3600) -> DataFrame:
    """Posts and estimated distinct authors per window."""
    return sketches.distinct_authors(load_keyed_posts(spark, tables_dir), seconds)


def approx_follower_quantiles(spark: SparkSession, tables_dir: str, seconds: int = 3600) -> DataFrame:
    """Median and 99th percentile of profile follower counts per window."""
    return sketches.follower_quantiles(load_keyed_profiles(spark, tables_dir), seconds)


def approx_heavy_words(
    spark: SparkSession, tables_dir: str, seconds: int = 3600, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Words holding at least ``share`` of their window's occurrences.

    Counts are exact, so the result meets any ``error`` >= 0: every word at
    or above the share is listed, with its exact count.
    """
    if error < 0 or error > share:
        raise ValueError("error must be in [0, share]")
    return sketches.heavy_words(windowed_word_counts(spark, tables_dir, seconds), share)
