"""Typed records parsed out of raw message payloads, and their quarantines.

Each parser adds a boolean ``good`` column beside the parsed fields, so the
typed rows and the quarantine of rejected payloads come from one expression
and together cover every message exactly once.

A message id (or Kafka record key) counts once: the copy that arrived first
decides, both its fields and whether it is good.  Payloads are parsed once,
before the de-duplicating shuffle, and a good row's raw payload is dropped
there, so the shuffle carries a few narrow fields instead of the raw JSON.
The first copy is picked with one ``row_number()`` window per key (each task
keeps its own first copy per key before the shuffle), and the good/bad split
is applied above that window.

Record shapes:

- nested author: ``user`` object of a full Kafka post -> id, screen name, count
- flat author: the same three fields under dotted top-level keys
- post text: top-level ``text`` of a post message, ``''`` when absent or null
- keyed profile: ``user.id``, name, screen name and two 32-bit counts
- keyed post: ``user.id``, ``id``, ``source`` and ``text``

Every parser takes ``on_error``: ``"drop"`` (the default) leaves bad
payloads out of the typed rows and to the quarantines, ``"fail"`` stops the
job at the first one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postwire.functions.json_fields import (
    is_absent_or_int32,
    is_decimal,
    is_json_object,
    parse_object,
    whole_int32_value,
)

KAFKA_KEY = ["topic", "kafka_partition", "record_offset"]
MESSAGE_KEY = ["message_id"]

_USER_OBJECT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("followers_count", T.StringType()),
    ]
)
_FLAT_AUTHOR_KEYS = ["user.id", "user.screen_name", "user.followers_count"]
_PROFILE_KEYS = ["user.id", "user.name", "user.screen_name", "user.friends_count", "user.followers_count"]
_POST_KEYS = ["id", "source", "text", "user.id"]


_PARSED = "_parsed"


def _with_parsed(rows: DataFrame, payload: str, fields) -> tuple[DataFrame, Column]:
    """Add the parsed payload as one struct column, so each payload is parsed once.

    Deriving several fields straight from one ``from_json`` expression lets
    the optimizer copy the parse into each of them; a struct column that the
    next projection reads field by field is parsed a single time.
    """
    return rows.withColumn(_PARSED, parse_object(F.col(payload), fields)), F.col(_PARSED)


def _all_present(*cols: Column) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & c.isNotNull()
    return F.coalesce(cond, F.lit(False))


def first_copies(rows: DataFrame, key: list[str], arrival: str) -> DataFrame:
    """One row per key: the copy with the earliest ``arrival``, ties by payload hash."""
    order = Window.partitionBy(*key).orderBy(F.col(arrival).asc(), F.col("_tie").asc())
    # ``row_number() = 1`` lets Spark keep each task's first copy per key before
    # the shuffle (window group limit), so even a redelivery storm of one
    # message reaches the final sort as one row per task.
    return rows.withColumn("_copy", F.row_number().over(order)).where(F.col("_copy") == 1).drop("_copy", "_tie")


def _narrow(parsed: DataFrame, payload: str) -> DataFrame:
    """Keep a payload only where the parse rejected it (for the quarantine)."""
    return parsed.withColumn(payload, F.when(~F.col("good"), F.col(payload)))


def check_errors(parsed: DataFrame, on_error: str, what: str) -> DataFrame:
    """Apply the bad-payload policy: ``"drop"`` keeps the ``good`` flag for the
    quarantine, ``"fail"`` stops the job at the first bad payload.

    The failing check is a filter, so column pruning cannot remove it.
    """
    if on_error == "drop":
        return parsed
    if on_error != "fail":
        raise ValueError("on_error must be 'drop' or 'fail'")
    return parsed.where(F.when(F.col("good"), F.lit(True)).otherwise(F.raise_error(F.lit(f"bad {what} payload"))))


def _first_parsed(messages: DataFrame, parse, on_error: str = "drop") -> DataFrame:
    """Parse pub/sub deliveries and keep each message id's first-arriving copy."""
    rows = messages.select("message_id", "ts", "received_at", "data", F.xxhash64("data").alias("_tie"))
    parsed = check_errors(parse(rows), on_error, "message")
    return first_copies(_narrow(parsed, "data"), MESSAGE_KEY, "received_at")


def _first_parsed_records(records: DataFrame, on_error: str = "drop") -> DataFrame:
    """Parse Kafka records and keep one copy per (topic, partition, offset)."""
    rows = records.select(*KAFKA_KEY, "ts", "value", F.xxhash64("value").alias("_tie"))
    parsed = check_errors(parse_nested_authors(rows), on_error, "Kafka record")
    return first_copies(_narrow(parsed, "value"), KAFKA_KEY, "ts")


def rejected_messages(first: DataFrame) -> DataFrame:
    """Messages a parser rejected: ``message_id, publish_time, data``."""
    return first.where(~F.col("good")).select("message_id", F.col("ts").alias("publish_time"), "data")


# ---------------------------------------------------------------- Kafka posts


def parse_nested_authors(records: DataFrame, value: str = "value") -> DataFrame:
    """Add ``good, user_id, screen_name, followers_count`` from a nested post.

    Good: a JSON object whose top-level ``user`` object has non-null ``id``,
    ``screen_name`` and ``followers_count``, the count reading as a decimal
    number.  A quoted or replied-to post's author is never read.
    """
    rows, parsed = _with_parsed(records, value, [("user", _USER_OBJECT)])
    user = parsed.getField("user")
    uid, name, count = user.getField("id"), user.getField("screen_name"), user.getField("followers_count")
    good = is_json_object(parsed) & _all_present(uid, name, count) & is_decimal(count)
    return rows.withColumns(
        {"good": good, "user_id": uid, "screen_name": name, "followers_count": count}
    ).drop(_PARSED)


def nested_authors(records: DataFrame, keep_record_key: bool = False, on_error: str = "drop") -> DataFrame:
    """Author of each distinct good Kafka record: ``ts, user_id, screen_name, followers_count``.

    Rows are not de-duplicated by author: an author appears once per record.
    With ``keep_record_key`` the topic, partition and offset stay as columns.
    """
    keys = KAFKA_KEY if keep_record_key else []
    first = _first_parsed_records(records, on_error)
    return first.where("good").select(*keys, "ts", "user_id", "screen_name", "followers_count")


def bad_kafka_records(records: DataFrame) -> DataFrame:
    """Distinct Kafka records from which no author can be extracted."""
    return _first_parsed_records(records).where(~F.col("good")).select(*KAFKA_KEY, "value")


def kafka_payloads(records: DataFrame) -> DataFrame:
    """Drop broker metadata: one ``ts, value`` message per distinct record, unparsed."""
    rows = records.select(*KAFKA_KEY, "ts", "value", F.xxhash64("value").alias("_tie"))
    return first_copies(rows, KAFKA_KEY, "ts").select("ts", "value")


# -------------------------------------------------------------- flat authors


def parse_flat_authors(messages: DataFrame, data: str = "data") -> DataFrame:
    """Add ``good, user_id, screen_name, followers_count`` from dotted keys.

    Good: a JSON object with non-null ``user.id``, ``user.screen_name`` and
    ``user.followers_count``, the count reading as a decimal number.
    """
    rows, parsed = _with_parsed(messages, data, _FLAT_AUTHOR_KEYS)
    uid, name, count = (parsed.getField(k) for k in _FLAT_AUTHOR_KEYS)
    good = is_json_object(parsed) & _all_present(uid, name, count) & is_decimal(count)
    return rows.withColumns(
        {"good": good, "user_id": uid, "screen_name": name, "followers_count": count}
    ).drop(_PARSED)


def flat_authors(messages: DataFrame, on_error: str = "drop") -> DataFrame:
    """``ts, user_id, screen_name, followers_count`` of each distinct good profile message."""
    first = _first_parsed(messages, parse_flat_authors, on_error)
    return first.where("good").select("ts", "user_id", "screen_name", "followers_count")


# ----------------------------------------------------------------- post texts


def parse_post_texts(messages: DataFrame, data: str = "data") -> DataFrame:
    """Add ``good, text``: any JSON object is good; absent or null text is ``''``."""
    rows, parsed = _with_parsed(messages, data, ["text"])
    return rows.withColumns(
        {"good": is_json_object(parsed), "text": F.coalesce(parsed.getField("text"), F.lit(""))}
    ).drop(_PARSED)


def first_post_texts(messages: DataFrame, on_error: str = "drop") -> DataFrame:
    """Post messages parsed for their text, one first-arriving copy per message id."""
    return _first_parsed(messages, parse_post_texts, on_error)


def post_texts(messages: DataFrame, on_error: str = "drop") -> DataFrame:
    """``message_id, ts, text`` of each distinct post message that is a JSON object."""
    return first_post_texts(messages, on_error).where("good").select("message_id", "ts", "text")


# ------------------------------------------------------------ keyed profiles


def parse_profiles(messages: DataFrame, data: str = "data") -> DataFrame:
    """Add ``good`` and the typed profile fields.

    Good: a JSON object with a non-null ``user.id`` whose two counts are each
    absent, null, or a whole number within 32 bits (as a number or a numeric
    string).  ``user_id`` is the id's text, so ``'01'`` stays ``'01'``.
    """
    rows, parsed = _with_parsed(messages, data, _PROFILE_KEYS)
    uid, name, screen, friends, followers = (parsed.getField(k) for k in _PROFILE_KEYS)
    good = (
        is_json_object(parsed)
        & F.coalesce(uid.isNotNull(), F.lit(False))
        & is_absent_or_int32(friends)
        & is_absent_or_int32(followers)
    )
    return rows.withColumns(
        {
            "good": good,
            "user_id": uid,
            "name": name,
            "screen_name": screen,
            "friends_count": whole_int32_value(friends),
            "followers_count": whole_int32_value(followers),
        }
    ).drop(_PARSED)


PROFILE_COLUMNS = ["message_id", "ts", "user_id", "name", "screen_name", "friends_count", "followers_count"]


def first_profiles_parsed(messages: DataFrame, on_error: str = "drop") -> DataFrame:
    """Profile messages parsed, one first-arriving copy per message id (good and bad)."""
    return _first_parsed(messages, parse_profiles, on_error)


def keyed_profiles(messages: DataFrame, on_error: str = "drop") -> DataFrame:
    """Typed profile rows of the distinct good profile messages."""
    return first_profiles_parsed(messages, on_error).where("good").select(*PROFILE_COLUMNS)


# --------------------------------------------------------------- keyed posts


def parse_posts(messages: DataFrame, data: str = "data") -> DataFrame:
    """Add ``good, user_id, id, source, text``: good is a JSON object with ``user.id``."""
    rows, parsed = _with_parsed(messages, data, _POST_KEYS)
    uid = parsed.getField("user.id")
    good = is_json_object(parsed) & F.coalesce(uid.isNotNull(), F.lit(False))
    return rows.withColumns(
        {
            "good": good,
            "user_id": uid,
            "id": parsed.getField("id"),
            "source": parsed.getField("source"),
            "text": parsed.getField("text"),
        }
    ).drop(_PARSED)


POST_COLUMNS = ["message_id", "ts", "user_id", "id", "source", "text"]


def first_posts_parsed(messages: DataFrame, on_error: str = "drop") -> DataFrame:
    """Post messages parsed, one first-arriving copy per message id (good and bad)."""
    return _first_parsed(messages, parse_posts, on_error)


def keyed_posts(messages: DataFrame, on_error: str = "drop") -> DataFrame:
    """Typed post rows of the distinct good post messages."""
    return first_posts_parsed(messages, on_error).where("good").select(*POST_COLUMNS)


# ---------------------------------------------------------------- quarantine


def bad_profile_messages(messages: DataFrame) -> DataFrame:
    return rejected_messages(first_profiles_parsed(messages))


def bad_post_messages(messages: DataFrame) -> DataFrame:
    return rejected_messages(first_posts_parsed(messages))


def bad_post_text_messages(messages: DataFrame) -> DataFrame:
    """Post messages that are not JSON objects (what the word counts skip)."""
    return rejected_messages(first_post_texts(messages))
