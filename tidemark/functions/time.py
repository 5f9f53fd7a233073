"""Epoch-time helpers: units, calendar buckets and event-time columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def bucket_start(ts: Column | str, size: int) -> Column:
    """Start of the ``[size*k, size*k + size)`` bucket holding epoch value ``ts``."""
    ts = _c(ts)
    return ts - F.pmod(ts, F.lit(size).cast("bigint"))


def hour_start(ts: Column | str) -> Column:
    return bucket_start(ts, 3600)


def epoch_to_timestamp(ts: Column | str, unit: str = "s") -> Column:
    """Epoch number to ``TimestampType``; ``unit`` is ``"s"``, ``"ms"`` or ``"us"``."""
    ts = _c(ts)
    if unit == "s":
        return F.timestamp_seconds(ts)
    if unit == "ms":
        return F.timestamp_millis(ts)
    if unit == "us":
        return F.timestamp_micros(ts)
    raise ValueError(f"unknown unit {unit!r}")


def with_event_time(df: DataFrame, col: str, unit: str = "s", out: str = "event_ts") -> DataFrame:
    """Add the event-time column ``out`` taken from the epoch field ``col``."""
    return df.withColumn(out, epoch_to_timestamp(col, unit))


def utc_day(ts_ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond value, whatever the session time zone."""
    ts_ms = _c(ts_ms)
    return F.date_from_unix_date(((ts_ms - F.pmod(ts_ms, F.lit(86_400_000))) / F.lit(86_400_000)).cast("int"))
