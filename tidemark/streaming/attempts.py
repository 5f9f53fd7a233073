"""Sequence attempts on a stream, decided anew whenever one of their rows lands.

An attempt starts at one row and is decided by the rows of its key that follow
within a bound.  Rows are therefore gathered per key and sliding window: each
window holds the rows that start in it plus those up to one bound after its
end, so it decides its own attempts without any other window, and a busy key is
spread over as many groups as it has windows.  A late row only changes the
windows it falls in; their attempts are replaced in the output tables.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.streaming import runner


def rows_by_window(stream: DataFrame, keys: Sequence[str], time_col: str, payload: Sequence[str], width_s: int,
                   within_s: int, watermark_s: int | None = None) -> DataFrame:
    """Per key and window of ``width_s`` seconds, the array ``rows`` of (time, seq, payload) in order.

    Rows up to ``within_s`` after the window's end are in it too.  Without
    ``watermark_s`` windows are kept for ever and no row is late; with it,
    windows that far behind the greatest time are closed.
    """
    timed = stream.withColumn("_clock", F.timestamp_seconds(time_col))
    if watermark_s is not None:
        timed = timed.withWatermark("_clock", f"{watermark_s} seconds")
    window = F.window("_clock", f"{width_s + within_s} seconds", f"{width_s} seconds")
    rows = F.sort_array(F.collect_list(F.struct(F.col(time_col).alias("time"), "seq", *payload)))
    grouped = timed.groupBy(*keys, window.alias("_window")).agg(rows.alias("rows"))
    return grouped.select(*keys, F.unix_seconds("_window.start").alias("window_start"), "rows")


def find_attempts(windows: DataFrame, width_s: int, starts: Callable[[Column], Column],
                  decide: Callable[[Column, Column], Column]) -> DataFrame:
    """The attempts of each window: ``decide(row, following rows)`` for its own rows that meet ``starts``.

    ``decide`` gives a struct with a ``status``, null where the attempt ends
    without a result.  Windows in which no attempt starts are left out.
    """
    own = F.filter(
        F.transform("rows", lambda row, i: F.struct(row.alias("row"), i.alias("at"))),
        lambda x: (x["row"]["time"] < F.col("window_start") + width_s) & F.coalesce(starts(x["row"]), F.lit(False)),
    )
    decided = F.transform("own", lambda x: F.struct(
        x["row"]["time"].alias("time"), decide(x["row"], F.slice("rows", x["at"] + 2, F.size("rows"))).alias("found")))
    latest = F.element_at("rows", -1)["time"].alias("latest")
    rest = [c for c in windows.columns if c != "rows"]
    return windows.withColumn("own", own).filter(F.size("own") > 0).select(*rest, latest, decided.alias("attempts"))


def run_attempts(found: DataFrame, keys: Sequence[str], statuses: Sequence[str], work: str,
                 open_s: dict[str, int] | None = None) -> DataFrame:
    """Keep one table per status under ``work``; returns all attempts: keys and the fields of ``found``.

    By default open attempts are reported as if no further row came; nothing
    is closed by that, and later rows revise them.  ``open_s`` instead holds
    back attempts of a status until the greatest time seen is so many seconds
    past their start.
    """
    spark = found.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        for status in statuses:
            mine = F.filter("attempts", lambda a: a["found"]["status"] == status)
            runner.merge_rows(batch.withColumn("attempts", mine), [*keys, "window_start"], f"{work}/{status}", batch_id)
        batch.unpersist()

    runner.run_available(found.writeStream.outputMode("update").foreachBatch(write), f"{work}/checkpoint")
    out = None
    for status in statuses:
        table = runner.read_table_rows(spark, f"{work}/{status}", found.schema)
        rows = table.select(*keys, F.explode("attempts").alias("_a"))
        if open_s and status in open_s:
            latest = table.agg(F.max("latest")).first()[0]
            rows = rows.filter(F.col("_a.time") + open_s[status] <= F.lit(latest))
        rows = rows.select(*keys, "_a.found.*")
        out = rows if out is None else out.unionByName(rows)
    return out
