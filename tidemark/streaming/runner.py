"""Running streaming queries until they have caught up, and reading back what they keep.

* :func:`run_available` processes everything landed so far (``availableNow``)
  and returns once the query has caught up; calling it again with the same
  checkpoint resumes where it stopped.
* :func:`keep_table` maintains a table with one current row per key.  The
  table is split by key hash, and a micro-batch rewrites only the parts that it
  changes.  Each part has two slots: the new version goes to the one that does
  not hold the current version, so a batch that fails half way can be retried
  and the table never grows beyond its keys.
* :func:`append_rows` adds each finished row once.
* :func:`land_records` lands records that may be delivered again, without
  remembering every one of them.
* :func:`read_state` shows what a query still holds in its state store.  A
  job reports open windows and pending deadlines from there, so stopping a
  job never ends its input: rows landed later are processed as if it had run on.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidemark.session import path_exists


def run_available(writer: DataStreamWriter, checkpoint: str, timeout_s: float | None = None) -> StreamingQuery:
    """Process all available input from ``checkpoint``'s last position, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query


#: Parts of a state table.  More of them suit tables with many keys of which a batch changes few.
TABLE_PARTS = 16


def merge_rows(rows: DataFrame, keys: Sequence[str], path: str, batch_id: int, parts: int = TABLE_PARTS) -> None:
    """Put ``rows``, one per key, in the state table at ``path``, replacing the rows of the same keys."""
    spark = rows.sparkSession
    changed = rows.withColumn("part", F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")).repartition("part").persist()
    heads = _heads(spark, path, batch_id)
    merged, slot = changed, F.lit(0)
    if heads:
        slots = F.create_map(*[F.lit(x) for part, head in heads.items() for x in (part, 1 - head)])
        slot = F.coalesce(slots[F.col("part")], F.lit(0))
        touched = [row.part for row in changed.select("part").distinct().collect()]
        same = [F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")) for key in keys]
        current = _current(spark, path, {part: heads[part] for part in touched if part in heads}, rows.schema)
        merged = changed.unionByName(current.alias("old").join(changed.alias("new"), same, "left_anti"))
    merged.withColumns({"version": F.lit(batch_id).cast("long"), "slot": slot}).repartition("part").write.partitionBy(
        "slot", "part").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)
    changed.unpersist()


def _heads(spark: SparkSession, path: str, before: int | None = None) -> dict[int, int]:
    """For each part of a state table, the slot that holds its newest version (of a batch earlier than ``before``)."""
    if not path_exists(spark, path):
        return {}
    versions = spark.read.schema("version long, slot int, part int").parquet(path)
    if before is not None:
        versions = versions.where(F.col("version") < before)
    return {row.part: row.slot for row in versions.groupBy("part").agg(F.max_by("slot", "version").alias("slot")).collect()}


def _current(spark: SparkSession, path: str, heads: dict[int, int], schema: T.StructType) -> DataFrame:
    """The rows, with their part, of the given slots."""
    rows = spark.read.schema(T.StructType([*schema.fields, *T.StructType.fromDDL("slot int, part int").fields])).parquet(path)
    chosen = [(F.col("slot") == slot) & F.col("part").isin([p for p in heads if heads[p] == slot]) for slot in (0, 1)]
    return rows.where(chosen[0] | chosen[1]).drop("slot")


def read_table_rows(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The rows of a state table: one per key."""
    heads = _heads(spark, path, before)
    return _current(spark, path, heads, schema).drop("part") if heads else spark.createDataFrame([], schema)


def read_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows written under ``path``; none if nothing has been written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def keep_table(rows: DataFrame, keys: Sequence[str], work: str) -> DataFrame:
    """Run an update-mode stream into a state table under ``work``; returns the table."""

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_rows(batch, keys, f"{work}/table", batch_id)

    run_available(rows.writeStream.outputMode("update").foreachBatch(write), f"{work}/checkpoint")
    return read_table_rows(rows.sparkSession, f"{work}/table", rows.schema)


def append_rows(rows: DataFrame, work: str) -> DataFrame:
    """Run an append-mode stream into a table under ``work``; returns the table."""
    writer = rows.writeStream.format("parquet").option("path", f"{work}/output").outputMode("append")
    run_available(writer, f"{work}/checkpoint")
    return read_rows(rows.sparkSession, f"{work}/output", rows.schema)


def read_state(spark: SparkSession, work: str, variable: str | None = None, join_side: str | None = None) -> DataFrame | None:
    """What the query under ``work`` holds in state (``key``, ``value``); None before its first micro-batch.

    ``variable`` names one state of a stateful processor, ``join_side`` the
    ``left`` or ``right`` rows that a join of two streams holds.
    """
    if not path_exists(spark, f"{work}/checkpoint/state"):
        return None
    options = {"stateVarName": variable, "joinSide": join_side}
    return spark.read.format("statestore").options(**{k: v for k, v in options.items() if v}).load(f"{work}/checkpoint")


def land_records(records: DataFrame, log: Sequence[str], offset: str, work: str, routes: dict[str, str]) -> DataFrame:
    """Land each record once, in the first table of ``routes`` (name and condition) that takes it; returns all tables' rows.

    Copies of a record share its ``log`` columns and ``offset``.  All that is
    remembered is the range of offsets landed per log.  A record outside it
    is new.  One inside it is looked up among the landed records near it,
    so records may also come late, in any order.
    """
    spark, coordinates = records.sparkSession, [*log, offset]
    ranges = records.select(*log, F.col(offset).alias("low"), F.col(offset).alias("high")).schema

    def landed() -> DataFrame:
        tables = [read_rows(spark, f"{work}/{name}", T.StructType([*records.schema.fields, T.StructField("batch", T.LongType())])) for name in routes]
        return reduce(DataFrame.unionByName, tables)

    def write(batch: DataFrame, batch_id: int) -> None:
        known = read_table_rows(spark, f"{work}/ranges", ranges, batch_id)
        rows = batch.dropDuplicates(coordinates).join(known, [*log], "left").persist()
        within = F.coalesce(F.col(offset).between(F.col("low"), F.col("high")), F.lit(False))
        low, high = rows.where(within).agg(F.min(offset), F.max(offset)).first()
        fresh = rows.drop("low", "high")
        if low is not None:
            near = landed().where(F.col(offset).between(low, high) & (F.col("batch") != batch_id))
            fresh = fresh.join(near.select(*coordinates), coordinates, "left_anti")
        taken = F.lit(False)
        for name, condition in routes.items():
            takes = F.coalesce(F.expr(condition), F.lit(False)) & ~taken
            fresh.where(takes).select(*records.columns).write.mode("overwrite").parquet(f"{work}/{name}/batch={batch_id}")
            taken = taken | takes
        spans = rows.groupBy(*log).agg(F.min(F.least("low", offset)).alias("low"), F.max(F.greatest("high", offset)).alias("high"))
        merge_rows(spans, log, f"{work}/ranges", batch_id, parts=1)
        rows.unpersist()

    run_available(records.writeStream.foreachBatch(write), f"{work}/checkpoint")
    return landed().select(*records.columns)
