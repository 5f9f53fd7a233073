"""Writing results: labelled output, replaceable tables, and read-back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_label(df: DataFrame, label: str, col: str = "label") -> DataFrame:
    """Prefix every row with a constant label column."""
    return df.select(F.lit(label).alias(col), *df.columns)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Write ``df`` to ``path``, replacing what a previous run wrote there.

    Overwrite mode makes a rerun idempotent: the same input leaves the same
    content, never a second copy.
    """
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_and_read(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to ``path`` and return the written rows read back."""
    write_table(df, path, fmt)
    return df.sparkSession.read.format(fmt).load(path)


def sink_labelled(df: DataFrame, label: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` under a constant ``label`` column to ``path``; returns the written rows."""
    return write_and_read(with_label(df, label), path, fmt)
