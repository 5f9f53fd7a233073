"""Top-k per key, final and running."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidemark.operators import scan


def top_k(df: DataFrame, keys: Sequence[str], col: str, k: int = 3, tie: str = "seq",
          rank: str = "rank") -> DataFrame:
    """The ``k`` highest ``col`` values per key, duplicates each taking a place.

    ``row_number() <= k`` is planned as a window group limit, which keeps at
    most ``k`` rows per key inside each map task before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(col).desc(), F.col(tie))
    return (
        df.withColumn(rank, F.row_number().over(w))
        .filter(F.col(rank) <= k)
        .withColumn(rank, F.col(rank).cast("int"))
    )


def _with_highest_before(df: DataFrame, window: WindowSpec, col: str, k: int) -> DataFrame:
    """Add ``_before1`` to ``_before{k}``: the highest ``col`` values of the window's earlier rows, and ``_top1`` to ``_top{k}`` with this row's.

    The lower one of a value and the highest before it is what may still take
    the second place, so the second highest value is the running maximum of
    those lower ones, and so on.
    """
    earlier, rest = window.rowsBetween(Window.unboundedPreceding, -1), "_rest"
    df = df.withColumn(rest, F.col(col))
    for i in range(1, k + 1):
        before = F.col(f"_before{i}")
        df = df.withColumn(f"_before{i}", F.max(rest).over(earlier)).withColumns({
            f"_top{i}": F.greatest(before, rest),
            rest: F.when(before.isNotNull(), F.least(rest, before)),
        })
    return df.drop(rest)


def running_top_k(df: DataFrame, keys: Sequence[str], col: str, k: int, span: int, seq: str = "seq",
                  out: str = "top") -> DataFrame:
    """For every row, the key's ``k`` highest ``col`` values so far, descending.

    The scan runs block-wise, so that a hot key is spread over many tasks.
    Each ``(key, block)`` starts with the ``k`` highest values of the key's
    earlier blocks as rows of their own, which come from the ``k`` highest of each block.
    """
    keys = list(keys)
    block = [*keys, "_blk"]
    rows = df.select(*keys, scan.block_of(seq, span).alias("_blk"), seq, F.col(col).cast("double").alias("_value"))
    highest = top_k(rows.drop(seq), block, "_value", k, tie="_value", rank="_place")
    carried = _with_highest_before(highest, Window.partitionBy(*keys).orderBy("_blk", "_place"), "_value", k)
    befores = F.array_compact(F.array(*[f"_before{i}" for i in range(1, k + 1)]))
    carried = carried.filter("_place = 1").select(*block, F.explode(befores).alias("_value"), F.lit(True).alias("_carried"))
    both = rows.withColumn("_carried", F.lit(False)).unionByName(carried, allowMissingColumns=True)
    found = _with_highest_before(both, Window.partitionBy(*block).orderBy(F.desc("_carried"), seq), "_value", k)
    tops = F.array_compact(F.array(*[f"_top{i}" for i in range(1, k + 1)]))
    return found.filter(~F.col("_carried")).select(*keys, seq, tops.alias(out))
