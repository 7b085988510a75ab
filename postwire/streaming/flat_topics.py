"""Full posts split into the flat posts and flat profiles that the other jobs read.

Both tables grow by the same micro-batches.  A batch is written to new folders of both
and then recorded once in ``_batches``; readers take recorded batches only.  A stop
between the two writes thus leaves neither table with a part of a batch: the restarted
stream writes the batch again, into other folders.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postwire.functions.json_fields import is_json_object, parse_object
from postwire.operators.records import KAFKA_KEY

_USER_KEYS = ["id", "name", "screen_name", "friends_count", "followers_count"]
_USER = T.StructType([T.StructField(key, T.StringType()) for key in _USER_KEYS])


def split_posts(kafka_records: DataFrame) -> DataFrame:
    """Add ``good``, ``post`` and ``profile``: flat JSON of strings, without null fields.

    Good: a JSON object with a non-null ``id`` and a ``user`` object with one.
    """
    rows = kafka_records.withColumn("_parsed", parse_object("value", ["id", "source", "text", ("user", _USER)]))
    parsed = F.col("_parsed")
    user = parsed.getField("user")
    good = is_json_object(parsed) & parsed.getField("id").isNotNull() & F.coalesce(user.getField("id").isNotNull(), F.lit(False))
    post = F.struct(*(parsed.getField(c).alias(c) for c in ("id", "source", "text")), user.getField("id").alias("user.id"))
    profile = F.struct(*(user.getField(c).alias(f"user.{c}") for c in _USER_KEYS))
    return rows.withColumns({"good": good, "post": F.to_json(post), "profile": F.to_json(profile)}).drop("_parsed")


class FlatTopics:
    """The tables ``posts``, ``profiles`` and ``quarantine`` below one folder."""

    BATCHES = "batch_id BIGINT, attempt STRING"
    MESSAGES = "topic STRING, kafka_partition INT, record_offset BIGINT, ts TIMESTAMP, value STRING"

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def append(self, batch: DataFrame, batch_id: int) -> None:
        """Write a micro-batch of ``split_posts`` rows to all tables; for ``foreachBatch``."""
        spark = batch.sparkSession
        attempt = f"{batch_id:020d}-{uuid.uuid4().hex[:12]}"
        # written first, so that the micro-batch is computed once
        batch.select(*KAFKA_KEY, "ts", "value", "good", "post", "profile").write.parquet(f"{self.path}/_split/{attempt}")
        split = spark.read.parquet(f"{self.path}/_split/{attempt}")
        for table, rows, value in (("posts", "good", "post"), ("profiles", "good", "profile"), ("quarantine", "NOT good", "value")):
            split.where(rows).select(*KAFKA_KEY, "ts", F.col(value).alias("value")).write.parquet(f"{self.path}/{table}/{attempt}")
        spark.createDataFrame([(batch_id, attempt)], self.BATCHES).write.mode("append").parquet(f"{self.path}/_batches")

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """All recorded rows of ``table``: the record's key and time, and the message as ``value``."""
        try:
            # a batch recorded twice, by a stop right after its record, counts once
            batches = spark.read.schema(self.BATCHES).parquet(f"{self.path}/_batches").groupBy("batch_id").agg(F.max("attempt")).collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], self.MESSAGES)
        return spark.read.schema(self.MESSAGES).parquet(*(f"{self.path}/{table}/{attempt}" for _, attempt in batches))
