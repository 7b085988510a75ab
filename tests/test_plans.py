"""Physical plans: no Python evaluation, pruned scans, and the expected shuffles."""

from __future__ import annotations

import pytest

from postwire.plans import batch


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(text: str) -> int:
    return text.count("Exchange hashpartitioning") + text.count("Exchange rangepartitioning")


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize(
    "name", ["authors_above_threshold", "profiles_at_least_threshold", "windowed_word_counts", "source_digest_unwindowed", "user_word_counts"]
)
def test_no_python_in_the_plan(spark, tables, name):
    text = plan(getattr(batch, name)(spark, tables))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_scans_read_only_needed_columns(spark, tables):
    text = plan(batch.keyed_posts(spark, tables))
    assert "ReadSchema: struct<message_id:string,publish_time:timestamp,received_at:timestamp,data:string>" in text
    text = plan(batch.nested_authors(spark, tables))
    assert "key:string" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_follower_filters_shuffle_once_for_copies(spark, tables):
    # One exchange: dropping landed copies; the filter itself is narrow.
    assert exchanges(plan(batch.authors_above_threshold(spark, tables))) == 1
    assert exchanges(plan(batch.profiles_at_least_threshold(spark, tables))) == 1


def test_word_count_and_digest_shuffles(spark, tables):
    # Copies, then (window, word): partial counts combine before the second exchange.
    text = plan(batch.windowed_word_counts(spark, tables))
    assert exchanges(text) == 2 and "partial_count" in text
    # Copies of each input, then one exchange on (window, user id) for the union.
    assert exchanges(plan(batch.source_digest_unwindowed(spark, tables))) == 3


def test_first_copy_is_kept_per_task_before_the_shuffle(spark, tables):
    text = plan(batch.keyed_posts(spark, tables))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_tables_are_read_in_the_splits_they_are_stored_in(spark, data_root):
    from postwire.plans import batch

    for job in (batch.kafka_payloads, batch.nested_authors, batch.keyed_posts):
        plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
        assert "RoundRobinPartitioning" not in plan
