"""Visits, ad conversions and retention: what users do after they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import utc_day
from tidemark.operators import scan
from tidemark.sources import read_table

VISIT_GAP_S = 1_800

#: Rows whose visits one task counts.
ROWS_PER_TASK = 1 << 18

VISITOR_SESSIONS_SQL = """
WITH s AS (
  SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) AS before FROM user_behavior
), n AS (
  SELECT *, sum(CASE WHEN before IS NULL OR ts - before > 1800 THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS visit
  FROM s
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       count(*) FILTER (behavior = 'pv') AS page_views, count(*) FILTER (behavior = 'buy') AS purchases,
       count(DISTINCT item_id) AS items
FROM n GROUP BY user_id, visit
"""


def visitor_sessions(spark: SparkSession, folder: str, gap_s: int = VISIT_GAP_S) -> DataFrame:
    """Each user's visits: rows no more than ``gap_s`` apart, with length, page views, purchases and items."""
    log = read_table(spark, folder, "user_behavior")
    span, order = scan.block_span(log, "ts"), ["ts", "seq"]
    log = log.select("user_id", *order, "item_id", "behavior")
    rows = scan.running_aggregate(log, ["user_id"], order, "ts", "max", "before", span, inclusive=False)
    starts = F.when(F.col("before").isNull() | (F.col("ts") - F.col("before") > gap_s), F.col("ts"))
    visits = scan.running_aggregate(rows, ["user_id"], order, starts, "max", "session_start", span)
    # A task counts the items of so many rows, however many there are, and apart from the sorting above.
    visits = visits.repartition(-(-log.count() // ROWS_PER_TASK) or 1, "user_id", "session_start")
    return visits.groupBy("user_id", "session_start").agg(
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("behavior") == "pv", 1)).alias("page_views"),
        F.count(F.when(F.col("behavior") == "buy", 1)).alias("purchases"),
        F.count_distinct("item_id").alias("items"),
    )


AD_CONVERSION_REPORT_SQL = """
WITH credited AS (
  SELECT b.seq, b.user_id, arg_max(c.ad_id, (c.ts, c.seq)) AS ad_id
  FROM user_behavior b JOIN ad_click_log c ON b.user_id = c.user_id AND c.ts <= b.ts
  WHERE b.behavior = 'buy' GROUP BY b.seq, b.user_id
), p AS (
  SELECT ad_id, count(*) AS purchases, count(DISTINCT user_id) AS buyers FROM credited GROUP BY ad_id
), k AS (
  SELECT ad_id, count(*) AS clicks, count(DISTINCT user_id) AS clickers FROM ad_click_log GROUP BY ad_id
)
SELECT ad_id, clicks, clickers, coalesce(purchases, 0) AS purchases, coalesce(buyers, 0) AS buyers
FROM k LEFT JOIN p USING (ad_id)
"""


def ad_conversion_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per ad: clicks, and purchases credited to it as the buyer's latest ad click before them.

    Clicks and purchases are merged per user in time order, so each purchase
    takes the latest click from a running maximum instead of a range join.
    """
    clicks = read_table(spark, folder, "ad_click_log").select(
        "user_id", "ts", F.lit(0).alias("side"), "seq", F.struct("ts", "seq", "ad_id").alias("click"))
    purchases = read_table(spark, folder, "user_behavior").filter(
        (F.col("behavior") == "buy") & F.col("user_id").isNotNull()).select("user_id", "ts", F.lit(1).alias("side"), "seq")
    both = clicks.unionByName(purchases, allowMissingColumns=True)
    latest = scan.running_aggregate(both, ["user_id"], ["ts", "side", "seq"], "click", "max", "latest",
                                    scan.block_span(both, "ts"))
    owner = F.when(F.col("side") == 0, F.col("click")).otherwise(F.col("latest"))
    per_user = latest.withColumn("owner", owner).filter("owner IS NOT NULL").groupBy(
        F.col("owner.ad_id").alias("ad_id"), "user_id").agg(
        F.count(F.when(F.col("side") == 0, 1)).alias("clicks"), F.count(F.when(F.col("side") == 1, 1)).alias("purchases"))
    return per_user.groupBy("ad_id").agg(
        F.sum("clicks").alias("clicks"),
        F.count(F.when(F.col("clicks") > 0, F.col("user_id"))).alias("clickers"),
        F.sum("purchases").alias("purchases"),
        F.count(F.when(F.col("purchases") > 0, F.col("user_id"))).alias("buyers"),
    )


CHANNEL_RETENTION_SQL = """
WITH a AS (
  SELECT *, CAST(to_timestamp(ts_ms / 1000) AT TIME ZONE 'UTC' AS DATE) AS day FROM app_log
), i AS (
  SELECT DISTINCT ON (user_id) user_id, day AS install_day, channel FROM a
  WHERE behavior = 'install' ORDER BY user_id, ts_ms, seq
), c AS (
  SELECT install_day, channel, count(*) AS cohort_users FROM i GROUP BY ALL
), r AS (
  SELECT install_day, i.channel, CAST(day - install_day AS INTEGER) AS day_n, count(DISTINCT user_id) AS users
  FROM i JOIN a USING (user_id)
  WHERE a.behavior IS DISTINCT FROM 'uninstall' AND day >= install_day GROUP BY ALL
)
SELECT r.install_day, r.channel, day_n, users, cohort_users
FROM r JOIN c ON r.install_day = c.install_day AND r.channel IS NOT DISTINCT FROM c.channel
"""


def channel_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel and install day, how many of the new users were active on each later day."""
    log = read_table(spark, folder, "app_log").withColumn("day", utc_day("ts_ms"))
    installs = log.filter(F.col("behavior") == "install").groupBy("user_id").agg(
        F.min_by(F.struct(F.col("day").alias("install_day"), "channel"), F.struct("ts_ms", "seq")).alias("cohort"))
    active = log.filter(~F.col("behavior").eqNullSafe("uninstall")).select("user_id", "day").distinct()
    users = active.join(installs, "user_id").select("cohort.*", F.datediff("day", "cohort.install_day").alias("day_n"))
    counts = users.filter("day_n >= 0").groupBy("install_day", "channel", "day_n").agg(F.count(F.lit(1)).alias("users"))
    # A user is active on the day they install, so day 0 counts the whole cohort.
    whole = F.struct("install_day", "channel")
    cohorts = counts.filter("day_n = 0").select(whole.alias("cohort"), F.col("users").alias("cohort_users"))
    return counts.join(cohorts, whole == F.col("cohort")).drop("cohort")
