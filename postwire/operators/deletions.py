"""Removing posts that their authors deleted from the landed history.

The Kafka topic carries notices such as ``{"delete": {"status": {"id": 1, ...}}}``
between its posts.  A post can have been published under several message ids; one
notice removes them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postwire.functions.json_fields import is_json_object, parse_object
from postwire.operators.records import MESSAGE_KEY, first_copies

REMAINING, DELETED, UNCHECKED = "remaining", "deleted", "unchecked"

_NOTICE = T.StructType([T.StructField("status", T.StructType([T.StructField("id", T.StringType())]))])


def deleted_post_ids(kafka_records: DataFrame) -> DataFrame:
    """``id`` of each post that a delete notice names, once."""
    notice = kafka_records.where(F.contains("value", F.lit("delete"))).select(parse_object("value", [("delete", _NOTICE)]).alias("notice"))
    post_id = F.col("notice").getField("delete").getField("status").getField("id")
    return notice.where(is_json_object(F.col("notice"))).select(post_id.alias("id")).where("id IS NOT NULL").distinct()


def checked_posts(messages: DataFrame, deleted_ids: DataFrame) -> DataFrame:
    """Each message once (its first-arriving copy), with its ``outcome``: ``message_id, publish_time, data, outcome``.

    ``deleted`` messages lose their ``data``.  ``unchecked`` ones are not JSON objects
    or have no ``id``, so no notice could name them.
    """
    rows = messages.select("message_id", "ts", "received_at", "data", F.xxhash64("data").alias("_tie"))
    parsed = first_copies(rows, MESSAGE_KEY, "received_at").withColumn("post", parse_object("data", ["id"]))
    post_id = F.when(is_json_object(F.col("post")), F.col("post").getField("id"))
    # messages without an id get a join key of their own, so that they don't all meet in one task
    key = F.coalesce(post_id, F.concat(F.lit("no id "), "message_id"))
    named = parsed.select("message_id", "ts", "data", post_id.isNotNull().alias("has_id"), key.alias("id")).join(
        deleted_ids.select("id", F.lit(True).alias("named")), "id", "left"
    )
    outcome = F.when(~F.col("has_id"), UNCHECKED).when(F.col("named"), DELETED).otherwise(REMAINING)
    routed = named.select("message_id", F.col("ts").alias("publish_time"), "data", outcome.alias("outcome"))
    return routed.withColumn("data", F.when(F.col("outcome") != DELETED, F.col("data")))
