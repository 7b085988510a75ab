"""Operators on small hand-built inputs, including odd rows.

All payloads here are made up for the tests.
"""

from __future__ import annotations

import json
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from postwire.operators import  records

T0 = datetime(2026, 3, 2, 0, 0, 0)


def msgs(spark, payloads, ts=T0):
    rows = [(f"m{i:04d}", ts, ts, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "message_id STRING, ts TIMESTAMP, received_at TIMESTAMP, data STRING")


def kafka(spark, values, ts=T0):
    rows = [("t", 0, i, None, v, ts, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "topic STRING, kafka_partition INT, record_offset BIGINT, key STRING, value STRING, ts TIMESTAMP, timestamp_type INT"
    )


# --------------------------------------------------------------- golden cases


# ------------------------------------------------------------------ edge cases


def test_bad_payloads_are_quarantined(spark):
    payloads = ['{"user.id": "1", "user.followers_count": 5', "", "null", "[]", "not json", '{"id": tbd}',
                '{"user.name": "no id"}', '{"user.id": "2", "user.followers_count": "abc"}',
                '{"user.id": "3", "user.followers_count": 3000000000}', '{"user.id": "4", "user.friends_count": "1,024"}',
                '{"user":{"id":"5"}}',
                "{'user.id':'6','user.followers_count':'201.0'}", '{"user.id": 7, "user.followers_count": " 12 "} trailing']
    m = msgs(spark, payloads)
    good = {r.user_id: r.followers_count for r in records.keyed_profiles(m).collect()}
    assert good == {"6": 201, "7": 12}
    assert records.bad_profile_messages(m).count() == len(payloads) - 2


def test_nested_post_and_flat_profile_swapped_topics(spark):
    nested = '{"user":{"id":"1","screen_name":"a","followers_count":500}}'
    flat = '{"user.id":"1","user.screen_name":"a","user.followers_count":500}'
    assert records.flat_authors(msgs(spark, [nested])).count() == 0
    assert records.nested_authors(kafka(spark, [flat, None, '{"delete":{}}'])).count() == 0
    assert records.bad_kafka_records(kafka(spark, [flat, None, '{"delete":{}}'])).count() == 3


def test_fail_policy_stops_at_a_bad_payload(spark):
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    good = ['{"user.id":"1","text":"ok"}']
    assert records.keyed_posts(msgs(spark, good), on_error="fail").count() == 1
    with pytest.raises((PySparkException, Py4JJavaError)):
        records.keyed_posts(msgs(spark, good + ["not json"]), on_error="fail").count()
    with pytest.raises((PySparkException, Py4JJavaError)):
        # Even a job that needs no parsed column checks every payload.
        records.keyed_profiles(msgs(spark, ['{"user.id":"1","user.followers_count":"abc"}']), on_error="fail").select("message_id").count()
    with pytest.raises(ValueError):
        records.keyed_posts(msgs(spark, good), on_error="ignore")


def test_number_spellings_follow_java(spark):
    from postwire.functions.json_fields import decimal_value, whole_int32_value

    texts = ["NaN", "-Infinity", "+Infinity", " 12 ", "inf", "-inf", "nan", "INFINITY", "1e3", "201.0", "abc", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = {r.t: r.d for r in df.select("t", decimal_value(F.col("t")).alias("d")).collect()}
    assert [t for t in texts if got[t] is None] == ["inf", "-inf", "nan", "INFINITY", "abc", ""]
    ints = {r.t: r.i for r in df.select("t", whole_int32_value(F.col("t")).alias("i")).collect()}
    assert ints["1e3"] == 1000 and ints["201.0"] == 201 and ints[" 12 "] == 12 and ints["NaN"] is None


def test_command_line_runs_a_job(spark, data_root, tmp_path):
    from postwire.__main__ import find_job, job_parameters, main

    job = find_job("windowed_word_counts")
    assert job_parameters(job, ["seconds=120"]) == {"seconds": 120}
    with pytest.raises(SystemExit):
        job_parameters(job, ["windows=3"])
    with pytest.raises(SystemExit):
        find_job("no_such_job")
    out = str(tmp_path / "counts")
    assert main(["windowed_word_counts", f"{data_root}/sf0.001", "--out", out, "seconds=3600"], spark) == 0
    written = spark.read.parquet(out)
    expected = job(spark, f"{data_root}/sf0.001", seconds=3600)
    assert sorted(tuple(r) for r in written.collect()) == sorted(tuple(r) for r in expected.collect())


def test_numbers_keep_their_spelling(spark):
    # Made-up payloads: bare fractions and exponents, also inside a text that looks like a field.
    text = 'he wrote \\"user.id\\":1.50, twice'
    profile = '{"user.id":1E2,"user.name":1.50,"user.screen_name":-0.10,"user.followers_count": 2.50e2 ,"user.friends_count":3.0}'
    post = '{"text":"' + text + '","id":7.00,"source":1.5e+3,"user.id":1E2}'
    single = "{'user.id':1.50,'text':2.50}"
    broken = '{"user.id":1.50.2,"text":"x"}'
    nested = '{"user":{"id":1E2,"screen_name":1.50,"followers_count":2.50e2},"text":"x"}'

    author = records.flat_authors(msgs(spark, [profile])).first()
    assert (author.user_id, author.screen_name, author.followers_count) == ("1E2", "-0.10", "2.50e2")
    typed = records.keyed_profiles(msgs(spark, [profile])).first()
    assert (typed.user_id, typed.name, typed.friends_count, typed.followers_count) == ("1E2", "1.50", 3, 250)
    rows = {(r.user_id, r.id, r.source, r.text) for r in records.keyed_posts(msgs(spark, [post, single, broken])).collect()}
    assert rows == {("1E2", "7.00", "1.5e+3", 'he wrote "user.id":1.50, twice'), ("1.50", None, None, "2.50")}
    assert {r.text for r in records.post_texts(msgs(spark, [single])).collect()} == {"2.50"}
    author = records.nested_authors(kafka(spark, [nested])).first()
    assert (author.user_id, author.screen_name, author.followers_count) == ("1E2", "1.50", "2.50e2")


def test_a_long_text_before_a_fraction_is_read(spark):
    text = 'a \\"b\\" ' * 20_000
    row = records.keyed_posts(msgs(spark, ['{"text":"' + text + '","user.id":1.50}'])).first()
    assert row.user_id == "1.50" and len(row.text) == 6 * 20_000
