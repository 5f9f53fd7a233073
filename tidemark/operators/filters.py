"""Row filters, routing and key projection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly (no case folding or trimming)."""
    return df.filter(F.col(col) == F.lit(value))


def filter_not_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` is not exactly ``value``; rows with a null ``col`` are kept."""
    return df.filter(~F.col(col).eqNullSafe(F.lit(value)))


def filter_not_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Rows whose ``col`` does not start with ``prefix``; rows with a null ``col`` are kept."""
    return df.filter(~F.coalesce(F.col(col).startswith(prefix), F.lit(False)))


def split_by_threshold(df: DataFrame, col: str = "value", threshold: float = 50.0,
                       above: str = "main", below: str = "low_temp", out: str = "output") -> DataFrame:
    """Tag each row ``above`` when ``col > threshold`` and ``below`` otherwise.

    NaN is never above the threshold (Spark orders NaN above every number, so
    it is tested explicitly).  Filtering on ``out`` recovers each route.
    """
    value = F.col(col)
    return df.withColumn(out, F.when((value > F.lit(threshold)) & ~F.isnan(value), above).otherwise(below))


def project_key(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ("seq",), sep: str = "-",
                key: str = "key", one: str = "one") -> DataFrame:
    """Each row as ``(key, 1)`` where ``key`` joins ``cols`` with ``sep`` as text."""
    return df.select(
        *keep,
        F.concat_ws(sep, *[F.col(c).cast("string") for c in cols]).alias(key),
        F.lit(1).cast("int").alias(one),
    )
