"""Alerts that depend on earlier alerts: dead bands and rising values with a deadline.

The state after each row depends on the exact history (a baseline moved only
by alerts, a pending deadline set and cancelled by rises and falls), so no
window expression computes them.  None confines a key to one task: the dead
band and the 10-second rises are folded in blocks
(:mod:`tidemark.operators.block_folds`), the 5-second rise run by run.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators import scan
from tidemark.operators.block_folds import DeadBand, HeldRise, fold_in_blocks


def deadband_alert(df: DataFrame, keys: Sequence[str], span: int, col: str = "value", threshold: float = 10.0,
                   seq: str = "seq", ts: str = "ts") -> DataFrame:
    """Rows moving more than ``threshold`` from a baseline that only the first row and alerts set."""
    kinds = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    output = ", ".join(f"`{c}` {kinds[c]}" for c in (col, seq, ts)) + ", baseline double"
    alerts = fold_in_blocks(df, keys, seq, [col, seq, ts], DeadBand(threshold), output, span)
    return alerts.select(seq, *keys, ts, col, "baseline")


def _held_rises(df: DataFrame, keys: Sequence[str], span: int, clock: Column, col: str, duration: int, seq: str) -> DataFrame:
    """``keys, _deadline, _start`` of each deadline that was not cancelled; ``clock`` is a whole number."""
    timed = df.select(*keys, seq, col, clock.cast("long").alias("_time"))
    timed = scan.running_aggregate(timed, keys, [seq], "_time", "max", "_high", span)
    return fold_in_blocks(timed, keys, seq, [col, "_time", "_high", seq], HeldRise(duration), "_deadline long, _start long", span,
                          arranged=True)


def rising_alert_processing_time(df: DataFrame, keys: Sequence[str], span: int, clock: str = "arrived_at",
                                 col: str = "value", duration_s: int = 10, seq: str = "seq",
                                 out: str = "alert_at", start: str = "start_seq") -> DataFrame:
    """Alert ``duration_s`` of arrival time after a rise, with the processing-time rules.

    A higher value sets the deadline (if none pending) and is stored; a lower
    value cancels a pending deadline and is stored; a lower value with nothing
    pending, or an equal value, changes nothing.  A deadline fires before the
    first row arriving after it, or at the end of input.
    """
    alerts = _held_rises(df, keys, span, F.unix_micros(clock), col, duration_s * 1_000_000, seq)
    return alerts.select(*keys, F.timestamp_micros("_deadline").alias(out), F.col("_start").alias(start))


def rising_alert_watermark(df: DataFrame, keys: Sequence[str], span: int, ts: str = "ts", col: str = "value",
                           duration: int = 10, delay: int = 2, seq: str = "seq", out: str = "alert_ts",
                           start: str = "start_seq") -> DataFrame:
    """The held-rise rule on event time, with deadlines measured against a watermark ``delay`` behind.

    The deadline of a rise at ``ts`` is ``ts - delay + duration``; it fires
    before a row whose watermark (greatest ``ts`` so far, this row included,
    minus ``delay``) is above it, or at the end of input.
    """
    alerts = _held_rises(df, keys, span, F.col(ts), col, duration, seq)
    return alerts.select(*keys, (F.col("_deadline") - delay).alias(out), F.col("_start").alias(start))


def rising_alert(df: DataFrame, keys: Sequence[str], span: int, ts: str = "ts", col: str = "value",
                      duration: int = 5, seq: str = "seq", out: str = "alert_ts",
                      start: str = "start_seq") -> DataFrame:
    """Alert ``duration`` after a rise unless an equal or lower value comes first (event time).

    Per key in ``seq`` order, the stored value starts at 0.  Before each row,
    a pending deadline fires when the greatest ``ts`` so far (this row
    included) exceeds it.  A value above the stored one sets ``ts + duration``
    if nothing is pending; an equal or lower value cancels; every row stores
    its value.  Pending deadlines fire at the end of input.

    Every row stores its value, so a row *rises* exactly when its value is
    above the previous row's (0 before the first).  A non-rising row cancels
    any pending deadline, which cuts each key's rows into independent runs of
    rising rows.  Inside a run deadlines chain: a pending deadline fires at the
    first later row whose key-wide greatest ``ts`` so far exceeds it, and that
    row starts the next deadline.  The run's pending deadline is then checked
    against the row that ends the run (it fires if that row's greatest ``ts``
    exceeds it) or fires at the end of input.  Previous values, greatest
    times and run numbers come from block scans; runs are hash-partitioned by
    (key, run) and folded in parallel.
    """
    keys = list(keys)
    base = df.select(*keys, seq, ts, col)
    prev = scan.with_neighbors(base, keys, [seq], [col], [-1], span)
    rising = prev.withColumn("_rises", F.col(col) > F.coalesce(F.col(f"{col}_m1"), F.lit(0.0)))
    runs = scan.running_aggregates(
        rising, keys, [seq], [(ts, "max", "_high"), ((~F.col("_rises")).cast("int"), "sum", "_run")], span
    )
    members = runs.filter("_rises").select(*keys, "_run", F.col(seq).alias("_seq"), F.col(ts).alias("_ts"),
                                           "_high", F.lit(False).alias("_ends"))
    enders = runs.filter(~F.col("_rises")).select(
        *keys, (F.col("_run") - 1).alias("_run"), F.col(seq).alias("_seq"), F.col(ts).alias("_ts"), "_high",
        F.lit(True).alias("_ends"),
    )
    fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    schema = ", ".join(f"`{k}` {fields[k]}" for k in keys) + f", `{out}` bigint, `{start}` bigint"
    group = [*keys, "_run"]
    ordered = members.unionByName(enders).repartition(*group).sortWithinPartitions(*group, "_seq")

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        deadline = started = None
        rows: list[tuple] = []
        for batch in batches:
            group_values = list(zip(*[batch[c].tolist() for c in group]))
            for g, s, t, high, ends in zip(group_values, batch["_seq"].tolist(), batch["_ts"].tolist(),
                                           batch["_high"].tolist(), batch["_ends"].tolist()):
                if g != current:
                    if deadline is not None:
                        rows.append((*current[:-1], deadline, started))
                    current, deadline, started = g, None, None
                if deadline is not None and high > deadline:
                    rows.append((*g[:-1], deadline, started))
                    deadline = None
                if ends:
                    deadline = None
                elif deadline is None:
                    deadline, started = t + duration, s
            if rows:
                yield pd.DataFrame(rows, columns=[*keys, out, start])
                rows = []
        if deadline is not None:
            rows.append((*current[:-1], deadline, started))
        if rows:
            yield pd.DataFrame(rows, columns=[*keys, out, start])

    return ordered.mapInPandas(fold, schema)
