"""Order-dependent building blocks that do not confine a key to one task.

A window ``PARTITION BY key ORDER BY seq`` sends every row of a key to one
task.  When one sensor, word or (province, ad) pair holds a large share of
the log, that task holds it all.  The helpers here split each key's rows into
*blocks* of consecutive order values (``floor(order / span)``), compute within
``(key, block)`` in parallel, and carry each block's summary forward with a
window over the much smaller table of block summaries:

* :func:`running_aggregate` -- running sum / count / max / min, inclusive or
  exclusive of the current row;
* :func:`keyed_ordinal` -- 1-based position of each row within its key;
* :func:`with_neighbors` -- values of the rows ``k`` positions before or after
  within the key (lag / lead): each block borrows the few rows beyond its
  edges from the blocks next to it;
* :func:`keyed_fold` -- a sequential fold over each key's ordered rows, for
  recurrences no window can express.

``span`` is chosen by :func:`block_span` so that a block holds about
``rows_per_block`` rows.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROWS_PER_BLOCK = 1 << 20
_BLK = "_blk"


def block_span(df: DataFrame, order: str, rows_per_block: int = ROWS_PER_BLOCK) -> int:
    """Width, in units of ``order``, of blocks holding about ``rows_per_block`` rows.

    It comes from the middle half of the rows, so values far off the rest do
    not widen the blocks; such rows get blocks of their own.
    """
    row = df.agg(F.count(F.col(order)).alias("n"), F.percentile_approx(order, [0.25, 0.75], 1000).alias("middle")).first()
    if row is None or not row["n"]:
        return 1
    low, high = row["middle"]
    blocks_between = -(-int(row["n"]) // (2 * rows_per_block))
    return -(-(int(high) - int(low) + 1) // blocks_between)


def block_of(order: str, span: int) -> Column:
    return F.floor(F.col(order) / F.lit(span)).cast("bigint")


def join_null_safe(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``on`` where null keys match each other; keeps the left key columns."""
    renamed = right
    for k in on:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in on]
    out = left.join(renamed, cond, how)
    return out.drop(*[f"_r_{k}" for k in on])


_AGG = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
_COMBINE = {"sum": "sum", "count": "sum", "max": "max", "min": "min"}


def running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    specs: Sequence[tuple[Column | str, str, str]],
    span: int,
    inclusive: bool = True,
) -> DataFrame:
    """Add several running aggregates in one pass: ``specs`` is ``[(value, how, out), ...]``.

    ``how`` is ``sum``, ``count``, ``max`` or ``min``; each ``out`` is that
    aggregate of ``value`` over the key's rows up to this one in ``order``
    (its first column defines the blocks).  With ``inclusive=False`` the
    current row is left out, and the first row gets null (0 for count).
    Ordering must be total for a deterministic result.  The rows of a key's
    block come out in one partition, one after another in ``order``.
    """
    keys, order = list(keys), list(order)
    blocked = df.withColumn(_BLK, block_of(order[0], span))
    values = []
    for i, (value, _, _) in enumerate(specs):
        blocked = blocked.withColumn(f"_v{i}", F.col(value) if isinstance(value, str) else value)
        values.append(f"_v{i}")
    totals = blocked.groupBy(*keys, _BLK).agg(*[_AGG[how](values[i]).alias(f"_t{i}") for i, (_, how, _) in
                                                enumerate(specs)])
    carry_w = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(_BLK).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = totals.select(
        *keys, _BLK, F.lit(True).alias("_carry"),
        *[_AGG[_COMBINE[how]](f"_t{i}").over(carry_w).alias(f"_c{i}") for i, (_, how, _) in enumerate(specs)]
    )
    # Each block gets its carry as one more row without values, so that no join moves the rows once more.
    rows = blocked.withColumn("_carry", F.lit(False)).unionByName(carry, allowMissingColumns=True)
    block_w = Window.partitionBy(*keys, _BLK).orderBy(*order)
    local_w = block_w.rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    whole_w = block_w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    scanned = {f"_l{i}": _AGG[how](values[i]).over(local_w) for i, (_, how, _) in enumerate(specs)}
    scanned |= {f"_c{i}": F.max(f"_c{i}").over(whole_w) for i in range(len(specs))}
    found = rows.withColumns(scanned).filter(~F.col("_carry"))
    results = {}
    for i, (_, how, out) in enumerate(specs):
        lc, cc = F.col(f"_l{i}"), F.col(f"_c{i}")
        if how in ("sum", "count"):
            results[out] = F.coalesce(lc, F.lit(0)) + F.coalesce(cc, F.lit(0))
            if how == "sum":
                results[out] = F.when(lc.isNull() & cc.isNull(), F.lit(None)).otherwise(results[out])
        elif how == "max":
            results[out] = F.greatest(lc, cc)
        else:
            results[out] = F.least(lc, cc)
    helpers = [f"_{x}{i}" for i in range(len(specs)) for x in "vlc"]
    return found.withColumns(results).drop(_BLK, "_carry", *helpers)


def running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column | str,
    how: str,
    out: str,
    span: int,
    inclusive: bool = True,
) -> DataFrame:
    """Add ``out``: ``how`` (sum, count, max, min) of ``value`` over the key's rows up to this one."""
    return running_aggregates(df, keys, order, [(value, how, out)], span, inclusive)


def keyed_ordinal(df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str, span: int) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its key, in ``order``."""
    return running_aggregate(df, keys, order, F.lit(1), "count", out, span)


def with_neighbors(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cols: Sequence[str],
    offsets: Sequence[int],
    span: int,
) -> DataFrame:
    """Add ``<col>_<k>`` (``k`` > 0: the k-th next row) and ``<col>_m<k>`` (the k-th previous row).

    Missing neighbours give nulls.
    """
    keys, order = list(keys), list(order)
    blocked = df.withColumn(_BLK, block_of(order[0], span))
    rows = blocked.withColumn("_lent", F.lit(False))
    for count, ahead in ((max(offsets), True), (-min(offsets), False)):
        if count > 0:
            lent = _rows_beyond(blocked, keys, order, cols, count, ahead).withColumn("_lent", F.lit(True))
            rows = rows.unionByName(lent, allowMissingColumns=True)
    w = Window.partitionBy(*keys, _BLK).orderBy(*order)
    near = {f"{c}_{k}" if k > 0 else f"{c}_m{-k}": F.lead(c, k).over(w) for k in offsets for c in cols}
    return rows.withColumns(near).filter(~F.col("_lent")).drop(_BLK, "_lent")


def _rows_beyond(blocked: DataFrame, keys: list[str], order: list[str], cols: Sequence[str], count: int,
                 ahead: bool) -> DataFrame:
    """For each block, the key's ``count`` rows that follow it (or precede it), labelled with that block."""

    def sorted_by(names: list[str]) -> list[Column]:
        return [F.asc(c) if ahead else F.desc(c) for c in names]

    edge = F.row_number().over(Window.partitionBy(*keys, _BLK).orderBy(*sorted_by(order)))
    carried = [c for c in dict.fromkeys([*order, *cols]) if c not in keys]
    edges = blocked.select(*keys, _BLK, *carried).withColumn("_n", edge).filter(F.col("_n") <= count)
    blocks = edges.groupBy(*keys, _BLK).agg(F.sort_array(F.collect_list(F.struct("_n", *carried))).alias("_rows"))
    # Each block of a key holds a row at least, so the next ``count`` blocks hold all that is needed.
    others = Window.partitionBy(*keys).orderBy(*sorted_by([_BLK])).rowsBetween(1, count)
    beyond = blocks.withColumn("_beyond", F.flatten(F.collect_list("_rows").over(others)))
    rows = beyond.select(*keys, _BLK, F.explode(F.slice("_beyond", 1, count)).alias("_row"))
    return rows.select(*keys, _BLK, *[f"_row.{c}" for c in carried])


def keyed_fold(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    fold: Callable[[tuple, Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
    schema: T.StructType | str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Run ``fold(key, chunks)`` over each key's rows in ``order``.

    Rows are hash-partitioned by key and sorted within partitions; the Arrow
    batches of a partition are cut at key boundaries and handed to ``fold`` as
    an iterator of consecutive chunks of one key, so memory holds a batch and
    the fold's own state, never a whole key.  This is the fallback for true
    recurrences (the state after a row depends on the exact history); every
    row of a key still goes through one task.
    """
    keys, order = list(keys), list(order)
    parts = df.repartition(num_partitions, *keys) if num_partitions else df.repartition(*keys)
    ordered = parts.sortWithinPartitions(*keys, *order)

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[tuple, pd.DataFrame]]:
        for batch in batches:
            if batch.empty:
                continue
            batch = batch.reset_index(drop=True)
            key_frame = batch[keys]
            change = (key_frame != key_frame.shift()).any(axis=1)
            change.iloc[0] = True
            starts = list(change[change].index) + [len(batch)]
            for start, stop in zip(starts, starts[1:]):
                chunk = batch.iloc[start:stop]
                yield tuple(chunk.iloc[0][k] for k in keys), chunk

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for key, group in itertools.groupby(chunks(batches), key=lambda kc: kc[0]):
            for out in fold(key, (chunk for _, chunk in group)):
                if out is not None and len(out):
                    yield out

    return ordered.mapInPandas(run, schema)
