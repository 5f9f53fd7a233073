"""Login security jobs: repeated failures, alert messages, late logins, shared addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.formatting import as_json, login_alert_message
from tidemark.operators import event_time, graph, patterns, scan
from tidemark.sources import read_table

FAIL = "fail"
FAIL_WITHIN = 2
LATE_DELAY = 2


def login_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "login_log")


LOGIN_FAILURE_ALERTS_SQL = """
SELECT user_id, seq AS first_seq, next_seq AS second_seq, event_time AS first_time, next_time AS second_time
FROM (
  SELECT *, lead(seq) OVER w AS next_seq, lead(event_type) OVER w AS next_type,
         lead(event_time) OVER w AS next_time
  FROM login_log WINDOW w AS (PARTITION BY user_id ORDER BY event_time, seq)
) WHERE event_type = 'fail' AND next_type = 'fail' AND next_time - event_time < 2
"""


def failure_pairs(logins: DataFrame, within: int = FAIL_WITHIN) -> DataFrame:
    """Adjacent failed logins of one user less than ``within`` seconds apart (all rows count for adjacency)."""
    logins = logins.select("seq", "user_id", "event_type", "event_time")
    pairs = patterns.consecutive_pairs(
        logins, ["user_id"], F.col("event_type") == FAIL, within, scan.block_span(logins, "event_time"),
        ts="event_time",
    )
    return pairs.select(
        "user_id",
        F.col("seq_0").alias("first_seq"),
        F.col("seq_1").alias("second_seq"),
        F.col("event_time_0").alias("first_time"),
        F.col("event_time_1").alias("second_time"),
    )


def login_failure_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Two adjacent failed logins of one user less than 2 seconds apart."""
    return failure_pairs(login_log(spark, folder))


RENDER_ALERT_TEXT_SQL = f"""
SELECT first_seq,
       'user ' || user_id || ' failed to log in twice: ' || first_time || ' to ' || second_time AS message,
       json_object('user_id', user_id, 'first_time', first_time, 'second_time', second_time)::VARCHAR AS json
FROM ({LOGIN_FAILURE_ALERTS_SQL})
"""


def render_alert_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each login-failure alert as a one-line message and as a JSON object."""
    alerts = login_failure_alerts(spark, folder)
    return alerts.select(
        "first_seq",
        login_alert_message().alias("message"),
        as_json("user_id", "first_time", "second_time").alias("json"),
    )


DROP_LATE_LOGINS_SQL = """
SELECT seq, user_id, ip, event_type, event_time FROM (
  SELECT *, max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm
  FROM login_log
) WHERE wm IS NULL OR event_time >= wm
"""


def drop_late_logins(spark: SparkSession, folder: str, delay: int = LATE_DELAY) -> DataFrame:
    """Logins not behind a watermark trailing the latest earlier event time by 2 seconds."""
    logins = login_log(spark, folder)
    return event_time.drop_late(logins, "event_time", delay, scan.block_span(logins, "seq"))


SHARED_IP_ACCOUNT_GROUPS_SQL = """
WITH RECURSIVE ue AS (
  SELECT DISTINCT user_id, ip FROM login_log WHERE ip IS NOT NULL
), star AS (
  SELECT user_id AS u, min(user_id) OVER (PARTITION BY ip) AS v FROM ue
), e AS (
  SELECT u, v FROM star WHERE u <> v UNION SELECT v, u FROM star WHERE u <> v
), walk(u, lbl) AS (
  SELECT DISTINCT user_id, user_id FROM login_log
  UNION
  SELECT e.v, walk.lbl FROM walk JOIN e ON walk.u = e.u
), g AS (
  SELECT u AS user_id, min(lbl) AS group_id FROM walk GROUP BY u
)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g
"""


def account_groups(logins: DataFrame) -> DataFrame:
    """Accounts of a login log connected through shared addresses, with group id and size."""
    logins = logins.select("user_id", "ip")
    users = logins.select("user_id").distinct()
    edges = graph.star_edges(logins, "user_id", "ip")
    groups = graph.connected_components(users, edges, "user_id", "group_id")
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select("user_id", "group_id", "group_size")


def shared_ip_account_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts connected through shared login addresses, with group id and size."""
    return account_groups(login_log(spark, folder))
