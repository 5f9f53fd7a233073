"""Line-oriented sources: text files, headerless comma-separated logs, literal rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text file(s) at ``path`` (column ``value``)."""
    return spark.read.text(path)


def scan_log(spark: SparkSession, path: str, schema: str | T.StructType, mode: str = "FAILFAST") -> DataFrame:
    """A headerless comma-separated log read with a fixed schema.

    ``FAILFAST`` rejects a malformed line instead of silently nulling it, as a
    typed parser would.  Text comes back as written: blanks and quote marks
    stay, and an empty field is empty text.
    """
    log = spark.read.schema(schema).options(header=False, mode=mode, quote="\0", escape="\0").csv(path)
    texts = [f.name for f in log.schema if isinstance(f.dataType, T.StringType)]
    return log.withColumns({name: F.coalesce(name, F.lit("")) for name in texts})


def stream_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """An unbounded stream of text lines (column ``line``) from files landing in ``path``."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).withColumnRenamed("value", "line")


def source_elements(spark: SparkSession, rows: Iterable, schema: str | T.StructType) -> DataFrame:
    """A small dataset from literal values."""
    return spark.createDataFrame(list(rows), schema)
