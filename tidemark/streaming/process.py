"""Running stateful processors until they have caught up."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StatefulProcessor

from tidemark.streaming import runner

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_processor(stream: DataFrame, keys: Sequence[str], processor: StatefulProcessor, output: str, work: str,
                  clock: str | None = None) -> DataFrame:
    """Run ``processor`` per key over everything landed; returns all rows it has emitted so far.

    With ``clock``, a timestamp column that rises with the stream, the
    processor's timers run on it, and keys without new rows get theirs too.
    The processor itself does not get that column: it is dear to convert row by
    row, and Spark would leave out rows that are not later than the last run's.
    Each key costs a call, so group keys of few rows into larger ones, as
    :class:`tidemark.streaming.processors.PaymentMatcher` does.
    """
    conf = stream.sparkSession.conf
    before = conf.get(PROVIDER)
    conf.set(PROVIDER, ROCKSDB)  # the only store that holds several kinds of state; a query keeps the one it started with
    try:
        timed = stream.withWatermark(clock, "0 seconds").drop(clock) if clock else stream
        rows = timed.groupBy(*keys).transformWithStateInPandas(processor, output, "Append", "eventTime" if clock else "None")
        return runner.append_rows(rows, work)
    finally:
        conf.set(PROVIDER, before)
