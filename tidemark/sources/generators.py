"""Seeded, distributed generators of sensor readings and app events.

Rows are derived from the row number by hashing with a seed, so every
partition generates its own slice independently and a rerun (or a retried
task) produces exactly the same rows.  Times increase with the row number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# App promotion channels and behaviours produced by the app-event generator.
APP_CHANNELS = ["campaign", "partner", "preinstall", "referral", "store", "web"]
APP_BEHAVIORS = ["install", "uninstall", "update", "download"]


def _uniform(seed: int, salt: int) -> F.Column:
    """A value in [0, 1) from the row number, the seed and a per-field salt."""
    h = F.xxhash64(F.col("id"), F.lit(seed), F.lit(salt))
    return F.pmod(h, F.lit(1_000_000_007)).cast("double") / F.lit(1_000_000_007.0)


def generate_sensors(spark: SparkSession, n: int, n_ids: int = 15, prefix: str = "sensor", seed: int = 0,
                     start_ts: int = 1_780_272_000, per_second: int = 5, partitions: int | None = None) -> DataFrame:
    """``n`` readings ``(seq, id, ts, value)``: ids ``prefix1..prefix<n_ids>``, values in [0, 100) with one decimal."""
    rows = spark.range(0, n, 1, partitions) if partitions else spark.range(0, n)
    return rows.select(
        (F.col("id") + 1).alias("seq"),
        F.concat(F.lit(prefix), (F.floor(_uniform(seed, 1) * n_ids) + 1).cast("string")).alias("id"),
        (F.lit(start_ts) + F.floor(F.col("id") / F.lit(per_second))).cast("bigint").alias("ts"),
        (F.floor(_uniform(seed, 2) * 1000) / F.lit(10.0)).alias("value"),
    )


def generate_app_logs(spark: SparkSession, n: int, seed: int = 0, users: int = 10_000,
                      start_ms: int = 1_780_272_000_000, partitions: int | None = None) -> DataFrame:
    """``n`` app events ``(seq, user_id, behavior, channel, ts_ms)`` spread over every listed channel."""
    rows = spark.range(0, n, 1, partitions) if partitions else spark.range(0, n)
    behaviors = F.array(*[F.lit(b) for b in APP_BEHAVIORS])
    channels = F.array(*[F.lit(c) for c in APP_CHANNELS])
    return rows.select(
        (F.col("id") + 1).alias("seq"),
        (F.floor(_uniform(seed, 1) * users) + 1).cast("bigint").alias("user_id"),
        F.element_at(behaviors, (F.floor(_uniform(seed, 2) * len(APP_BEHAVIORS)) + 1).cast("int")).alias("behavior"),
        F.element_at(channels, (F.floor(_uniform(seed, 3) * len(APP_CHANNELS)) + 1).cast("int")).alias("channel"),
        (F.lit(start_ms) + F.col("id") * F.lit(200)).cast("bigint").alias("ts_ms"),
    )
