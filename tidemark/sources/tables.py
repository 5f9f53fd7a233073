"""Reading the stored log tables, as batch or as a stream of landed files.

A table lives in ``<folder>/<name>.parquet`` (a file or a folder of files).
Batch reads go through the Parquet scan so that column pruning and filter
pushdown reach the files; streams read the same files with the table's
declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark import schemas
from tidemark.session import is_file


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one stored table, with its declared schema when it is a known log."""
    reader = spark.read
    if name in schemas.TABLES:
        reader = reader.schema(schemas.TABLES[name])
    return reader.parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read one table as a stream of landed Parquet files.

    ``folder`` may hold the table as a single file ``<name>.parquet`` next to
    other tables, or as a landing folder ``<name>.parquet/`` of part files; a
    file stream source cannot point at a single file, so the single-file form
    is read through its folder with a glob filter.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)
