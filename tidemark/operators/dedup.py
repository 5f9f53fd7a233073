"""Keeping the first arrival of each distinct value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_first(df: DataFrame, keys: Sequence[str], fields: Sequence[str], seq: str = "seq") -> DataFrame:
    """One row per distinct ``keys`` (e.g. sensor and value): the one with the smallest ``seq``.

    Doubles are grouped numerically (-0.0 with 0.0).  ``min_by`` is a
    partial aggregate, so repeats collapse inside each map task before the
    shuffle.
    """
    row = F.struct(*[F.col(c) for c in fields])
    return (
        df.groupBy(*keys)
        .agg(F.min_by(row, F.col(seq)).alias("_r"))
        .select(*[F.col(f"_r.{c}").alias(c) for c in fields])
    )
