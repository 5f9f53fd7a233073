"""Jobs with user-defined parts: generic sequences and labelled sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import sinks
from tidemark.operators import patterns, scan
from tidemark.plans import orders, security, sensors
from tidemark.session import checkpoint_root
from tidemark.sources import read_table


MATCH_COLUMNS = ["pattern", "key", "status", "matched", "first_seq", "last_seq", "first_time", "last_time"]


def _summarise(attempts: DataFrame, pattern: str, key: str, time: str, steps: int) -> DataFrame:
    last_seq = F.coalesce(*[F.col(f"seq_{i}") for i in reversed(range(steps))])
    last_time = F.coalesce(*[F.col(f"{time}_{i}") for i in reversed(range(steps))])
    return attempts.select(
        F.lit(pattern).alias("pattern"),
        F.col(key).cast("string").alias("key"),
        "status",
        F.col("matched").cast("int").alias("matched"),
        F.col("seq_0").alias("first_seq"),
        last_seq.alias("last_seq"),
        F.col(f"{time}_0").alias("first_time"),
        last_time.alias("last_time"),
    )


def match_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Matches and timeouts of three user-defined sequences, one row per attempt.

    * ``login_fail_twice`` -- two adjacent logins of a user, both failures, within 2 s;
    * ``order_create_pay`` -- a creation directly followed by a payment within 15 minutes;
    * ``sensor_hot_three`` -- three readings of a sensor above 30 within 10 s, lower ones skipped.
    """
    logins = read_table(spark, folder, "login_log").select("seq", "user_id", "event_type", "event_time")
    fail = F.col("event_type") == security.FAIL
    login_attempts = patterns.match_sequence(
        logins, ["user_id"], [fail, fail], scan.block_span(logins, "event_time"), ts="event_time",
        within=security.FAIL_WITHIN,
    )
    order_attempts = orders.order_watch(spark, folder)
    hot = sensors.readings(spark, folder).filter(sensors.hot_condition()).select("seq", "id", "ts")
    hot_attempts = patterns.match_sequence(
        hot, ["id"], [F.lit(True)] * sensors.HOT_COUNT, scan.block_span(hot, "ts"), ts="ts",
        within=sensors.HOT_WITHIN,
    )
    return (
        _summarise(login_attempts, "login_fail_twice", "user_id", "event_time", 2)
        .unionByName(_summarise(order_attempts, "order_create_pay", "order_id", "event_time", 2))
        .unionByName(_summarise(hot_attempts, "sensor_hot_three", "id", "ts", sensors.HOT_COUNT))
    )


SINK_LABELLED_SQL = """
SELECT 'fail' AS label, seq, user_id, ip, event_type, event_time FROM login_log WHERE event_type = 'fail'
"""


def sink_labelled(spark: SparkSession, folder: str, label: str = "fail", path: str | None = None) -> DataFrame:
    """Failed logins written under a constant label; a rerun replaces the written rows.

    The default destination is fixed per label under the session's checkpoint
    folder, so running the job again overwrites its previous output.
    """
    failures = read_table(spark, folder, "login_log").filter(F.col("event_type") == security.FAIL)
    target = path or f"{checkpoint_root(spark).rstrip('/')}/labelled/{label}"
    return sinks.sink_labelled(failures.select("seq", "user_id", "ip", "event_type", "event_time"), label, target)
