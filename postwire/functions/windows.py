"""Tumbling time windows.

Windows are ``[start, start + W)``, aligned to the Unix epoch, on the event
time column.  ``F.window`` is used (rather than arithmetic) so that the same
expression carries a watermark in a streaming aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_seconds(seconds: int, what: str = "window length") -> int:
    if int(seconds) != seconds or seconds < 1:
        raise ValueError(f"{what} must be a whole number of seconds >= 1, got {seconds!r}")
    return int(seconds)


def check_slack(seconds: int) -> int:
    if int(seconds) != seconds or seconds < 0:
        raise ValueError(f"slack must be a whole number of seconds >= 0, got {seconds!r}")
    return int(seconds)


def tumbling(ts: Column | str, seconds: int) -> Column:
    """The ``window`` struct (start, end) of a row's event time."""
    return F.window(ts, f"{check_seconds(seconds)} seconds")


def window_start(ts: Column | str, seconds: int) -> Column:
    """The start of the row's tumbling window, as a timestamp."""
    return tumbling(ts, seconds).getField("start")


def with_window(df: DataFrame, seconds: int, ts: str = "ts") -> DataFrame:
    """Add ``window_start`` for a tumbling window of ``seconds`` on ``ts``."""
    return df.withColumn("window_start", window_start(ts, seconds))


def tumbling_windows(df: DataFrame, seconds: int, ts: str = "ts") -> DataFrame:
    """Add the ``window`` struct of a tumbling window of ``seconds`` on ``ts``."""
    return df.withColumn("window", tumbling(ts, seconds))
