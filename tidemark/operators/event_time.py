"""Event time in batch replay: watermarks, late rows and tumbling windows.

A streaming watermark trails the greatest event time seen so far by a
delay.  Replayed over a stored log in arrival order, a row's watermark is
the greatest event time among rows that arrived before it, minus the delay.
That is a global running maximum, computed over blocks of ``seq`` so that no
single task scans the whole log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import bucket_start
from tidemark.operators import scan


def with_watermark_column(df: DataFrame, time: str, delay: int, span: int, seq: str = "seq",
                          keys: Sequence[str] = (), out: str = "watermark") -> DataFrame:
    """Add ``out``: greatest ``time`` among earlier arrivals (of the same keys, if given) minus ``delay``.

    The first arrival has no watermark (null).  Also adds ``_seen_max``, the
    greatest earlier time itself.
    """
    seen = scan.running_aggregate(df, list(keys), [seq], time, "max", "_seen_max", span, inclusive=False)
    return seen.withColumn(out, F.col("_seen_max") - F.lit(delay))


def drop_late(df: DataFrame, time: str, delay: int, span: int, seq: str = "seq") -> DataFrame:
    """Rows whose event time is not behind the watermark of a ``delay``-bounded stream."""
    marked = with_watermark_column(df, time, delay, span, seq)
    keep = F.col("watermark").isNull() | (F.col(time) >= F.col("watermark"))
    return marked.filter(keep).drop("watermark", "_seen_max")


def late_summary(df: DataFrame, time: str, delay: int, span: int, seq: str = "seq") -> DataFrame:
    """One row: ``rows``, ``late_rows`` and ``max_lateness_s`` under a ``delay`` watermark."""
    marked = with_watermark_column(df, time, delay, span, seq)
    late = F.col("watermark").isNotNull() & (F.col(time) < F.col("watermark"))
    return marked.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, F.lit(1))).alias("late_rows"),
        F.coalesce(F.max(F.when(late, F.col("_seen_max") - F.col(time))), F.lit(0)).cast("bigint").alias(
            "max_lateness_s"
        ),
    )


def tumbling_sum(df: DataFrame, keys: Sequence[str], ts: str, col: str, size: int, delay: int, span: int,
                 seq: str = "seq") -> DataFrame:
    """Per key and ``[size*k, size*k + size)`` window: sum, count and the last-arrived row's ``ts``.

    A row is dropped when its window had already closed on arrival: window
    end at most the watermark (greatest earlier ``ts`` over all keys minus
    ``delay``).  The remaining rows are aggregated with partial aggregation.
    """
    keys = list(keys)
    marked = with_watermark_column(df, ts, delay, span, seq)
    start = bucket_start(ts, size)
    kept = marked.withColumn("window_start", start).withColumn("window_end", start + F.lit(size)).filter(
        F.col("watermark").isNull() | (F.col("window_end") > F.col("watermark"))
    )
    return kept.groupBy(*keys, "window_start", "window_end").agg(
        F.sum(col).alias("total"),
        F.max_by(F.col(ts), F.col(seq)).alias("last_ts"),
        F.count(F.lit(1)).alias("readings"),
    )


def watermark_bounded(df: DataFrame, time: str, delay: int, unit: str = "s", span: int | None = None,
                      seq: str = "seq") -> DataFrame:
    """A watermark trailing the greatest event time by ``delay`` (in ``unit``).

    On a stream this declares Spark's watermark on an event-time column
    ``event_ts``; in batch it adds the replayed ``watermark`` column (greatest
    earlier time minus ``delay``) in ``seq`` order.
    """
    from tidemark.functions.time import epoch_to_timestamp

    if df.isStreaming:
        seconds = delay / 1000 if unit == "ms" else delay
        return df.withColumn("event_ts", epoch_to_timestamp(time, unit)).withWatermark(
            "event_ts", f"{seconds} seconds"
        )
    return with_watermark_column(df, time, delay, span or scan.block_span(df, seq), seq)


def watermark_monotonic(df: DataFrame, time: str, unit: str = "s", span: int | None = None,
                        seq: str = "seq") -> DataFrame:
    """A watermark for input already in time order: no delay."""
    return watermark_bounded(df, time, 0, unit, span, seq)
