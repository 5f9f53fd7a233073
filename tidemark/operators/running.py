"""Per-row running results in arrival order: counts, sums, averages, distinct visitors, jumps.

Every function orders rows by an explicit arrival column (``seq``), never by
partition order, and uses the block decomposition of
:mod:`tidemark.operators.scan` so a hot key is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import scan


def running_count(df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str, span: int) -> DataFrame:
    """Number of rows of the same key up to and including this one."""
    return scan.running_aggregate(df, keys, order, F.lit(1), "count", out, span)


def running_sum(df: DataFrame, keys: Sequence[str], col: str, out: str, span: int, seq: str = "seq") -> DataFrame:
    """Sum of ``col`` over the key's rows up to and including this one, in ``seq`` order."""
    return scan.running_aggregate(df, keys, [seq], col, "sum", out, span)


def running_avg(df: DataFrame, keys: Sequence[str], col: str, out: str, span: int, seq: str = "seq") -> DataFrame:
    """Average of ``col`` over the key's rows so far, as running sum over running count."""
    both = scan.running_aggregates(df, keys, [seq], [(col, "sum", "_rs"), (F.lit(1), "count", "_rc")], span)
    return both.withColumn(out, F.col("_rs") / F.col("_rc")).drop("_rs", "_rc")


def running_distinct(df: DataFrame, col: str, out: str, span: int, seq: str = "seq") -> DataFrame:
    """Number of distinct ``col`` values among rows with ``seq`` at most this row's.

    A value's first row is found with a partial aggregate (``min(seq)`` per
    value), attached back by a join on the unique ``seq`` -- not on the value,
    so a very active value does not land in one task -- and counted with a
    global running sum over blocks of ``seq``.
    """
    firsts = df.groupBy(col).agg(F.min(seq).alias(seq)).select(seq, F.lit(1).alias("_first"))
    flagged = df.join(firsts, seq, "left").withColumn("_first", F.coalesce("_first", F.lit(0)))
    return scan.running_aggregate(flagged, [], [seq], "_first", "sum", out, span).drop("_first")


def jump_alert(df: DataFrame, keys: Sequence[str], col: str, threshold: float, span: int,
               seq: str = "seq", prev: str = "prev_value") -> DataFrame:
    """Rows whose ``col`` differs from the key's previous row by more than ``threshold``."""
    paired = scan.with_neighbors(df, keys, [seq], [col], [-1], span)
    return paired.withColumnRenamed(f"{col}_m1", prev).filter(F.abs(F.col(col) - F.col(prev)) > F.lit(threshold))
