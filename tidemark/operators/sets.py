"""Combining streams or tables: union with duplicates, and side-tagged pairing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union by column name, keeping duplicates."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def connect_tagged(a: DataFrame, b: DataFrame, tags: tuple[str, str] = ("a", "b"), side: str = "side") -> DataFrame:
    """One dataset holding both inputs, each row tagged with its side.

    Columns missing on one side are null there; filtering on ``side`` and
    selecting that side's columns gives back the input unchanged.
    """
    return a.withColumn(side, F.lit(tags[0])).unionByName(
        b.withColumn(side, F.lit(tags[1])), allowMissingColumns=True
    )
