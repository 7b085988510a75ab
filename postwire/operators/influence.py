"""Influence of accounts in the network of who quotes whom.

Influence flows from each account to those that it quotes, in proportion to how often,
and fades by ``DAMPING`` with each step.  Accounts that quote nobody pass theirs on
to everyone alike, which only changes the scale, so it is left to the last division.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postwire.functions.json_fields import is_json_object, parse_object
from postwire.operators.records import KAFKA_KEY
from postwire.session import checkpoint_root

DAMPING = 0.85
#: Largest relative error of an account's influence.
PRECISION = 5e-4
#: Steps between two writes of what still flows.
STEPS = 4

_USER = T.StructType([T.StructField("id", T.StringType())])
_QUOTED = T.StructType([T.StructField("user", _USER)])


def quotes(kafka_records: DataFrame) -> DataFrame:
    """``user_id, quoted_id, n``: how often each account quotes each other one; each record counts once."""
    rows = kafka_records.where(F.contains("value", F.lit("quoted_status"))).select(*KAFKA_KEY, parse_object("value", [("user", _USER), ("quoted_status", _QUOTED)]).alias("post"))
    post = F.col("post")
    user, quoted = post.getField("user").getField("id"), post.getField("quoted_status").getField("user").getField("id")
    pairs = rows.where(is_json_object(post)).select(*KAFKA_KEY, user.alias("user_id"), quoted.alias("quoted_id")).where("user_id != quoted_id")
    return pairs.dropDuplicates(KAFKA_KEY).groupBy("user_id", "quoted_id").agg(F.count(F.lit(1)).alias("n"))


def influence(quoted: DataFrame) -> DataFrame:
    """``user_id, quoted_by, influence`` of all accounts in ``quoted`` (``user_id, quoted_id, n``); influences sum to 1."""
    checkpoint_root(quoted.sparkSession)
    quoted = quoted.checkpoint()
    totals = quoted.groupBy("user_id").agg(F.sum("n").alias("total"))
    shares = quoted.join(totals, "user_id").select("user_id", "quoted_id", (DAMPING * F.col("n") / F.col("total")).alias("share")).checkpoint()
    flow = quoted.select(F.explode(F.array("user_id", "quoted_id")).alias("user_id")).distinct().withColumn("flow", F.lit(1.0))
    gathered = [flow]
    while True:
        for _ in range(STEPS):
            flow = flow.join(shares, "user_id").groupBy(F.col("quoted_id").alias("user_id")).agg(F.sum(F.col("flow") * F.col("share")).alias("flow"))
            gathered.append(flow)
        before = gathered[0]
        for more in gathered[1:]:
            before = before.unionByName(more)
        # all that will still flow is less than this sum; every account already has 1 or more
        reached = before.groupBy("user_id").agg(F.sum("flow").alias("flow")).checkpoint()
        flow = flow.checkpoint()
        left = flow.agg(F.sum("flow")).first()[0] or 0.0
        if left * DAMPING / (1 - DAMPING) < PRECISION:
            break
        gathered = [reached]
    quoted_by = quoted.groupBy(F.col("quoted_id").alias("user_id")).agg(F.count(F.lit(1)).alias("quoted_by"))
    total = reached.agg(F.sum("flow")).scalar()
    return reached.join(quoted_by, "user_id", "left").select("user_id", F.coalesce("quoted_by", F.lit(0)).alias("quoted_by"), (F.col("flow") / total).alias("influence"))
