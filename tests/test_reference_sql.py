"""Jobs that SQL can state exactly, compared with their reference SQL on DuckDB."""

from __future__ import annotations

import datetime
from collections import Counter

import duckdb
import pytest

from postwire.plans import batch, reference_sql

JOBS = {
    "duplicate_deliveries": batch.duplicate_deliveries,
    "late_messages": batch.late_messages,
    "kafka_payloads": batch.kafka_payloads,
}


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_root, scale, name):
    d = f"{data_root}/{scale}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("post_messages", "profile_messages", "tweet_records"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{d}/{table}.parquet')")
    expected = Counter(tuple(_norm(v) for v in r) for r in con.execute(reference_sql(name)).fetchall())
    got = Counter(tuple(_norm(v) for v in r) for r in JOBS[name](spark, d).collect())
    assert got == expected
