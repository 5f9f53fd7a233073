"""Approximate aggregates with mergeable, bounded-size summaries.

Each summary is built inside the map tasks and merged after the shuffle, so
its cost does not depend on how many rows share a key.

* distinct counts -- HyperLogLog sketches (``hll_sketch_agg``); at
  ``lg_k = 14`` the relative standard error is about 0.8 %, and small sets
  are counted exactly (the sketch keeps exact coupons until it fills).
* quantiles -- Greenwald-Khanna summaries (``percentile_approx``).
* heavy hitters -- Misra-Gries frequent-item summaries, one per map task,
  merged by adding counters: every count is under-estimated by at most
  ``N / (counters + 1)``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, keys: Sequence[str], col: str, out: str, lg_k: int = 14) -> DataFrame:
    """Estimated number of distinct ``col`` values per key."""
    return df.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).alias(out))


def approx_quantiles_by(df: DataFrame, keys: Sequence[str], col: str, quantiles: Sequence[float],
                        names: Sequence[str], accuracy: int = 10_000, count: str = "readings") -> DataFrame:
    """Exact count and approximate quantiles of ``col`` per key (rank error about ``1/accuracy``)."""
    qs = F.percentile_approx(F.col(col), list(quantiles), accuracy)
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count), qs.alias("_q"))
    return agg.select(*keys, count, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, col: str, support: float, out: str, counters: int | None = None,
                  report_at: float = 0.75) -> DataFrame:
    """Values holding at least ``support`` of all rows, with estimated counts, in one pass over the values.

    With ``counters = ceil(20 / support)`` the count error is at most
    ``support / 20`` of all rows.  A value is reported when its estimate
    reaches ``report_at * support`` of the rows: every value at or above the
    support is reported and none below ``support / 2``.  The row count comes
    from a separate count (answered from Parquet footers when ``df`` is a
    plain scan), so the merged summaries are filtered in parallel.
    """
    k = counters or math.ceil(20 / support)
    dtype = df.schema[col].dataType.simpleString()
    schema = f"`{col}` {dtype}, _c long"

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch[col].value_counts(dropna=True)
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > k:
                cut = summary.nlargest(k + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        if len(summary):
            yield pd.DataFrame({col: summary.index, "_c": summary.to_numpy()})

    total = df.count()
    partial = df.select(col).mapInPandas(summarize, schema)
    merged = partial.groupBy(col).agg(F.sum("_c").alias(out))
    return merged.filter(F.col(out) >= F.lit(report_at * support * total))
