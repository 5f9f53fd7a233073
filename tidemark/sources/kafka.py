"""Message-topic records: subscribing, and decoding records in the broker's shape.

A topic read by Spark's Kafka source has the columns ``key``, ``value``
(binary), ``topic``, ``partition``, ``offset``, ``timestamp`` and
``timestampType``.  :func:`decode_records` works on any DataFrame with that
shape, whether it came from a broker or from a stored copy of the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def source_kafka(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting: str = "latest",
    group_id: str | None = None,
) -> DataFrame:
    """Subscribe to ``topic`` as a stream.

    Offsets are tracked in the query's checkpoint (Spark's exactly-once
    guarantee), so ``group_id`` only names the consumer group for monitoring.
    Needs the ``spark-sql-kafka`` package on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .option("failOnDataLoss", "true")
    )
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    return reader.load()


def decode_records(df: DataFrame) -> DataFrame:
    """Decode key and value bytes as UTF-8 text, keeping the record's coordinates."""
    return df.select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("broker_time"),
    )


def distinct_records(df: DataFrame, coordinates: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """One row per record coordinate: redelivered copies are identical, so any copy will do."""
    return df.dropDuplicates(list(coordinates))
