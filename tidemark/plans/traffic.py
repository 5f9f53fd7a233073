"""Traffic and marketing jobs: page views, visitors, ad clicks, app channels, word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import sinks
from tidemark.functions.time import hour_start, utc_day
from tidemark.functions.tokens import explode_tokens as _explode_tokens
from tidemark.operators import aggregates, approx, filters, partitioning, running, scan
from tidemark.operators.topk import top_k
from tidemark.session import work_dir
from tidemark.sources import read_table

PAGE_VIEW = "pv"


def _page_views(spark: SparkSession, folder: str) -> DataFrame:
    return filters.filter_equals(read_table(spark, folder, "user_behavior"), "behavior", PAGE_VIEW)


# -- whole-log counts -------------------------------------------------------

AD_CLICKS_BY_PROVINCE_SQL = """
SELECT province, ad_id, count(*) AS clicks
FROM ad_click_log
GROUP BY province, ad_id
"""


def ad_clicks_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per (province, ad) over the whole click log, written to a table and read back."""
    clicks = read_table(spark, folder, "ad_click_log")
    totals = aggregates.count_by(clicks, ["province", "ad_id"], "clicks")
    return sinks.write_and_read(totals, f"{work_dir(spark, 'ad_clicks_by_province')}/totals")


APP_CHANNEL_COUNTS_SQL = """
SELECT channel, behavior, count(*) AS events
FROM app_log
GROUP BY channel, behavior
"""


def app_channel_counts(spark: SparkSession, folder: str) -> DataFrame:
    """App promotion events per channel and behaviour, exactly as stored."""
    return aggregates.count_by(read_table(spark, folder, "app_log"), ["channel", "behavior"], "events")


PAGE_VIEWS_SQL = """
SELECT count(*) AS page_views FROM user_behavior WHERE behavior = 'pv'
"""


def page_views(spark: SparkSession, folder: str) -> DataFrame:
    """Number of page-view rows (behaviour exactly ``pv``)."""
    return aggregates.count_rows(_page_views(spark, folder), "page_views")


UNIQUE_VISITORS_SQL = """
SELECT count(DISTINCT user_id) AS unique_visitors FROM user_behavior WHERE behavior = 'pv'
"""


def unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct users with a page view."""
    return aggregates.count_distinct_exact(_page_views(spark, folder), "user_id", "unique_visitors")


FILTER_EQUALS_SQL = """
SELECT seq, user_id, item_id, category_id, behavior, ts FROM user_behavior WHERE behavior = 'pv'
"""


def filter_equals(spark: SparkSession, folder: str) -> DataFrame:
    """The page-view rows of the behaviour log, unchanged."""
    return _page_views(spark, folder)


PROJECT_KEY_SQL = """
SELECT seq, province || '-' || CAST(ad_id AS VARCHAR) AS key, 1 AS one FROM ad_click_log
"""


def project_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each click as ``("<province>-<ad_id>", 1)``."""
    return filters.project_key(read_table(spark, folder, "ad_click_log"), ["province", "ad_id"])


def shuffle_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The behaviour log spread evenly over the session's shuffle partition count."""
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return partitioning.shuffle_rows(read_table(spark, folder, "user_behavior"), n)


# -- words ------------------------------------------------------------------

# Tokens split at single spaces; trailing empty tokens dropped, others kept;
# a line of only spaces gives none and an empty line gives one empty token.
TOKENS_SQL = """
WITH t AS (
  SELECT seq,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM text_lines
)
SELECT seq, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, unnest(toks) AS token FROM t
"""

EXPLODE_TOKENS_SQL = TOKENS_SQL

WORD_COUNT_SQL = f"""
SELECT token AS word, count(*) AS n FROM ({TOKENS_SQL}) GROUP BY token
"""

RUNNING_WORD_COUNT_SQL = f"""
SELECT seq, pos, token AS word,
       count(*) OVER (PARTITION BY token ORDER BY seq, pos ROWS UNBOUNDED PRECEDING) AS n
FROM ({TOKENS_SQL})
"""


def explode_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per space-separated token of each text line, with its position."""
    return _explode_tokens(read_table(spark, folder, "text_lines"), "line", " ")


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every word over all text lines (case-sensitive, exact strings)."""
    return aggregates.word_count(read_table(spark, folder, "text_lines"), "line", " ")


def running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """For every word occurrence, that word's count so far in (seq, position) order."""
    lines = read_table(spark, folder, "text_lines")
    tokens = _explode_tokens(lines, "line", " ", token="word")
    span = scan.block_span(lines, "seq")
    return running.running_count(tokens, ["word"], ["seq", "pos"], "n", span)


# -- running clicks and visitors ---------------------------------------------

RUNNING_AD_CLICKS_SQL = """
SELECT seq, province, ad_id,
       count(*) OVER (PARTITION BY province, ad_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS clicks
FROM ad_click_log
"""


def running_ad_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """For every click, the running click count of its (province, ad) in arrival order."""
    clicks = read_table(spark, folder, "ad_click_log").select("seq", "province", "ad_id")
    span = scan.block_span(clicks, "seq")
    return running.running_count(clicks, ["province", "ad_id"], ["seq"], "clicks", span)


RUNNING_UNIQUE_VISITORS_SQL = """
WITH pv AS (SELECT seq, user_id FROM user_behavior WHERE behavior = 'pv'),
firsts AS (SELECT min(seq) AS seq FROM pv GROUP BY user_id)
SELECT pv.seq, pv.user_id,
       count(firsts.seq) OVER (ORDER BY pv.seq ROWS UNBOUNDED PRECEDING) AS unique_visitors
FROM pv LEFT JOIN firsts ON pv.seq = firsts.seq
"""


def running_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """For every page view in arrival order, the distinct visitors so far."""
    views = _page_views(spark, folder).select("seq", "user_id")
    span = scan.block_span(views, "seq")
    return running.running_distinct(views, "user_id", "unique_visitors", span)


# -- hourly and daily series -------------------------------------------------

HOURLY_PV_UV_SQL = """
SELECT ts - (ts % 3600) AS hour_start, count(*) AS page_views, count(DISTINCT user_id) AS unique_visitors
FROM user_behavior WHERE behavior = 'pv'
GROUP BY 1
"""


def hourly_pv_uv(spark: SparkSession, folder: str) -> DataFrame:
    """Page views and exact distinct visitors per event-time hour.

    Distinct users are counted as distinct (hour, user) pairs, each a partial
    aggregate, and then counted per hour: no hour's user set is gathered in
    one place.
    """
    views = _page_views(spark, folder).select(hour_start("ts").alias("hour_start"), "user_id")
    per_user = views.groupBy("hour_start", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_user.groupBy("hour_start").agg(
        F.sum("_n").alias("page_views"), F.count(F.lit(1)).alias("unique_visitors")
    )


HOURLY_TOP_ITEMS_SQL = """
WITH v AS (
  SELECT ts - (ts % 3600) AS hour_start, item_id, count(*) AS views
  FROM user_behavior WHERE behavior = 'pv' GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY views DESC, item_id) AS rank FROM v
)
SELECT hour_start, CAST(rank AS INTEGER) AS rank, item_id, views FROM r WHERE rank <= 3
"""


def hourly_top_items(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` most viewed items of each event-time hour (ties to the smaller item id)."""
    views = (
        _page_views(spark, folder)
        .groupBy(hour_start("ts").alias("hour_start"), "item_id")
        .agg(F.count(F.lit(1)).alias("views"))
    )
    return top_k(views, ["hour_start"], "views", k, tie="item_id").select("hour_start", "rank", "item_id", "views")


HOURLY_AD_CLICKS_BY_PROVINCE_SQL = """
SELECT ts - (ts % 3600) AS hour_start, province, count(*) AS clicks,
       count(DISTINCT user_id) AS users, count(DISTINCT ad_id) AS ads
FROM ad_click_log GROUP BY 1, 2
"""


def hourly_ad_clicks_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks, distinct users and distinct ads per (hour, province)."""
    clicks = read_table(spark, folder, "ad_click_log").withColumn("hour_start", hour_start("ts"))
    return clicks.groupBy("hour_start", "province").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("ad_id").alias("ads"),
    )


DAILY_APP_CHANNEL_COUNTS_SQL = """
SELECT CAST(to_timestamp(ts_ms / 1000) AT TIME ZONE 'UTC' AS DATE) AS day, channel, behavior,
       count(*) AS events, count(DISTINCT user_id) AS users
FROM app_log GROUP BY 1, 2, 3
"""


def daily_app_channel_counts(spark: SparkSession, folder: str) -> DataFrame:
    """App events and distinct users per UTC day, channel and behaviour."""
    apps = read_table(spark, folder, "app_log").withColumn("day", utc_day("ts_ms"))
    return apps.groupBy("day", "channel", "behavior").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
    )


# -- approximate ---------------------------------------------------------------


def approx_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct page-view visitors per hour from mergeable HLL sketches."""
    views = _page_views(spark, folder).select(hour_start("ts").alias("hour_start"), "user_id")
    return approx.approx_distinct_by(views, ["hour_start"], "user_id", "approx_visitors")


def approx_heavy_hitter_ads(spark: SparkSession, folder: str) -> DataFrame:
    """Ads with a large share of all clicks, from mergeable frequent-item summaries."""
    clicks = read_table(spark, folder, "ad_click_log").select("ad_id")
    return approx.heavy_hitters(clicks, "ad_id", support=0.01, out="approx_clicks")
