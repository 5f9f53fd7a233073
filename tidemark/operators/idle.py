"""Tumbling windows closed by an idle-aware watermark, replayed per key in arrival order.

The watermark of a key trails its greatest event time by ``delay``.  When
the key receives nothing for ``idle`` of arrival time, the watermark jumps to
the greatest event time plus ``size``, which closes every open window, so the
last window of a sensor that goes quiet is emitted instead of waiting for
more input.  Rows whose window already closed when they arrive are dropped.

So the watermark is the higher of two running maxima, one over the readings
and one over the silences between them, and a window closes at the first
reading or silence that lifts the watermark to its end.  Both are
block-wise scans (:mod:`tidemark.operators.scan`); no task holds a whole key.

Each closed window is reported with how it closed (``watermark`` or
``idle``) and when (the arrival time at which it closed); the end of input
counts as silence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import scan


def tumbling_idle_flush(df: DataFrame, keys: Sequence[str], span: int, ts: str = "ts", col: str = "value",
                        clock: str = "arrived_at", size: int = 5, delay: int = 3, idle_s: int = 50,
                        seq: str = "seq") -> DataFrame:
    """Per key and window: sum, number of readings, and how and when the window closed."""
    keys, idle = list(keys), F.make_dt_interval(secs=F.lit(idle_s))
    rows = df.select(*keys, F.col(seq).alias("_seq"), F.col(ts).alias("_ts"), F.col(col).alias("_value"), F.col(clock).alias("_at"))
    seen = [("_ts", "max", "_before"), (F.struct("_seq", "_at"), "max", "_prior")]
    rows = scan.running_aggregates(rows, keys, ["_seq"], seen, span, inclusive=False)
    silent = F.when(F.col("_at") - F.col("_prior._at") > idle, F.col("_before") + size)
    rows = scan.running_aggregate(rows.withColumn("_silent", silent), keys, ["_seq"], "_silent", "max", "_flushed", span)
    end_at = lambda time: time - F.pmod(time, F.lit(size))  # the last window end that ``time`` has reached
    end = end_at(F.col("_ts")) + size
    on_time = F.coalesce(end > F.greatest(F.col("_before") - delay, "_flushed"), F.lit(True))
    # A row adds to its window and may lift the watermark, each time with its place in the order of events.
    event = lambda place, how, at: F.struct((F.col("_seq") * 2 + place).alias("place"), F.lit(how).alias("how"), at.alias("at"))
    kinds = {"value": df.schema[col].dataType, "reading": "int",
             "event": f"struct<place: bigint, how: string, at: {df.schema[clock].dataType.simpleString()}>"}
    part = lambda when, end, **values: F.when(when, F.struct(end.alias("end"), *[
        values.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in kinds.items()]))
    parts = F.array(
        part(on_time, end, value=F.col("_value"), reading=F.lit(1)),
        part(F.col("_silent").isNotNull(), end_at(F.col("_silent")), event=event(0, "idle", F.col("_prior._at") + idle)),
        part(F.expr("_before is null or _ts > _before"), end_at(F.col("_ts") - delay), event=event(1, "watermark", F.col("_at"))),
    )
    ends = rows.select(*keys, F.explode(F.array_compact(parts)).alias("_part")).groupBy(*keys, F.col("_part.end").alias("window_end")).agg(
        F.sum("_part.value").alias("total"), F.count("_part.reading").alias("readings"), F.min("_part.event").alias("_event"))
    last = df.groupBy(*keys).agg((F.max_by(clock, seq) + idle).alias("_last"))
    marks = ends.unionByName(last, allowMissingColumns=True)
    # From the end of input and the highest mark down, the earliest event so far is the first to reach a window's end.
    marks = marks.withColumns({"_down": -F.col("window_end"), "_asks": F.coalesce(F.col("readings") > 0, F.lit(False))})
    closing = [("_event", "min", "_closed"), ("_last", "max", "_ended")]
    closed = scan.running_aggregates(marks, keys, ["_down", "_asks"], closing, scan.block_span(df, ts)).where("_asks")
    return closed.select(
        *keys, (F.col("window_end") - size).alias("window_start"), "window_end", "total", "readings",
        F.coalesce("_closed.how", F.lit("idle")).alias("closed_by"), F.coalesce("_closed.at", "_ended").alias("closed_at"),
    )
