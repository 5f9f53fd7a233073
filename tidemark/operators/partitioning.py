"""Redistributing rows across partitions, unchanged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def partition_by_key(df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Hash-partition by ``keys`` into ``n`` partitions: equal keys share a partition."""
    return df.repartition(n, *keys)


def shuffle_rows(df: DataFrame, n: int) -> DataFrame:
    """Spread rows evenly over ``n`` partitions regardless of key.

    Round-robin repartitioning balances partitions to within one row whatever
    the key skew, and Spark sorts rows before assigning them so the
    assignment is the same when a task is retried.
    """
    return df.repartition(n)
