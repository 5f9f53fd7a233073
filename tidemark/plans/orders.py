"""Order and payment jobs: payment timeouts, reconciliation with receipts, settlement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import utc_day
from tidemark.operators import patterns, reconcile, scan
from tidemark.operators.sets import connect_tagged as _connect_tagged
from tidemark.sources import read_table

PAY_WITHIN = 900
SIDES = ("payment", "receipt")


def order_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_log")


def payments(spark: SparkSession, folder: str) -> DataFrame:
    """Order events of type exactly ``pay``."""
    return order_log(spark, folder).filter(F.col("event_type") == "pay").select(
        "seq", "order_id", "tx_id", "event_time"
    )


def receipts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "receipt_log").select("seq", "tx_id", "pay_channel", "event_time")


# -- create -> pay within 15 minutes ---------------------------------------------------

_NEXT = """
SELECT *, lead(seq) OVER w AS next_seq, lead(event_type) OVER w AS next_type,
       lead(event_time) OVER w AS next_time, lead(tx_id) OVER w AS next_tx
FROM order_log WINDOW w AS (PARTITION BY order_id ORDER BY event_time, seq)
"""

ORDERS_PAID_IN_TIME_SQL = f"""
SELECT order_id, seq AS create_seq, next_seq AS pay_seq, event_time AS create_time, next_time AS pay_time,
       next_tx AS tx_id
FROM ({_NEXT})
WHERE event_type = 'create' AND next_type = 'pay' AND next_time - event_time < 900
"""

ORDER_TIMEOUTS_SQL = f"""
SELECT order_id, seq AS create_seq, event_time AS create_time
FROM ({_NEXT})
WHERE event_type = 'create' AND (next_seq IS NULL OR next_time - event_time >= 900)
"""


def order_watch(spark: SparkSession, folder: str, within: int = PAY_WITHIN) -> DataFrame:
    """Every ``create`` attempt: ``paid`` in time, or ``timeout``; attempts cut short by another event are dropped."""
    orders = order_log(spark, folder).select("seq", "order_id", "event_type", "tx_id", "event_time")
    steps = [F.col("event_type") == "create", F.col("event_type") == "pay"]
    return patterns.match_sequence(
        orders, ["order_id"], steps, scan.block_span(orders, "event_time"), ts="event_time", within=within,
        payload=["tx_id"],
    )


def orders_paid_in_time(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose creation is directly followed by a payment less than 15 minutes later."""
    return order_watch(spark, folder).filter(F.col("status") == "match").select(
        "order_id",
        F.col("seq_0").alias("create_seq"),
        F.col("seq_1").alias("pay_seq"),
        F.col("event_time_0").alias("create_time"),
        F.col("event_time_1").alias("pay_time"),
        F.col("tx_id_1").alias("tx_id"),
    )


def order_timeouts(spark: SparkSession, folder: str) -> DataFrame:
    """Created orders with no further event within 15 minutes (or ever)."""
    return order_watch(spark, folder).filter(F.col("status") == "timeout").select(
        "order_id", F.col("seq_0").alias("create_seq"), F.col("event_time_0").alias("create_time")
    )


# -- payments and receipts ---------------------------------------------------------------

RECONCILE_PAYMENTS_SQL = """
WITH u AS (
  SELECT tx_id, 0 AS side, event_time AS t, seq, order_id, NULL::VARCHAR AS pay_channel
  FROM order_log WHERE event_type = 'pay'
  UNION ALL
  SELECT tx_id, 1 AS side, event_time AS t, seq, NULL::BIGINT AS order_id, pay_channel FROM receipt_log
), l AS (  -- rows without an id match nothing
  SELECT *, lag(side) OVER w AS p_side, lag(seq) OVER w AS p_seq, lag(t) OVER w AS p_t,
         lag(order_id) OVER w AS p_order, lag(pay_channel) OVER w AS p_channel, row_number() OVER w AS ord
  FROM u WHERE tx_id IS NOT NULL WINDOW w AS (PARTITION BY tx_id ORDER BY t, side, seq)
), s AS (
  SELECT *, max(CASE WHEN p_side IS NULL OR p_side = side THEN ord END)
              OVER (PARTITION BY tx_id ORDER BY t, side, seq ROWS UNBOUNDED PRECEDING) AS run_start
  FROM l
)
SELECT tx_id,
       CASE WHEN side = 0 THEN seq ELSE p_seq END AS pay_seq,
       CASE WHEN side = 1 THEN seq ELSE p_seq END AS receipt_seq,
       CASE WHEN side = 0 THEN order_id ELSE p_order END AS order_id,
       CASE WHEN side = 1 THEN pay_channel ELSE p_channel END AS pay_channel,
       CASE WHEN side = 0 THEN t ELSE p_t END AS pay_time,
       CASE WHEN side = 1 THEN t ELSE p_t END AS receipt_time
FROM s WHERE (ord - run_start + 1) % 2 = 0
"""


def reconcile_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payments matched to receipts by transaction id, whichever arrives first."""
    pays = payments(spark, folder)
    recs = receipts(spark, folder)
    span = scan.block_span(pays.select("event_time").unionByName(recs.select("event_time")), "event_time")
    pairs = reconcile.reconcile_pairs(pays, recs, "tx_id", "event_time", span)
    return pairs.select(
        "tx_id",
        F.col("pay_seq"),
        F.col("receipt_seq"),
        F.col("pay_order_id").alias("order_id"),
        F.col("receipt_pay_channel").alias("pay_channel"),
        F.col("pay_event_time").alias("pay_time"),
        F.col("receipt_event_time").alias("receipt_time"),
    )


RECONCILE_UNMATCHED_SQL = """
SELECT 'payment' AS side, seq, tx_id, event_time FROM order_log p
WHERE event_type = 'pay' AND NOT EXISTS (SELECT 1 FROM receipt_log r WHERE r.tx_id = p.tx_id)
UNION ALL
SELECT 'receipt' AS side, seq, tx_id, event_time FROM receipt_log r
WHERE NOT EXISTS (SELECT 1 FROM order_log p WHERE p.event_type = 'pay' AND p.tx_id = r.tx_id)
"""


def reconcile_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    """Payments whose id no receipt carries, and receipts whose id no payment carries."""
    pays = payments(spark, folder).select("seq", "tx_id", "event_time")
    recs = receipts(spark, folder).select("seq", "tx_id", "event_time")
    return reconcile.reconcile_unmatched(pays, recs, "tx_id", SIDES).select("side", "seq", "tx_id", "event_time")


CONNECT_TAGGED_SQL = """
SELECT 'payment' AS side, seq, tx_id, order_id, NULL::VARCHAR AS pay_channel, event_time
FROM order_log WHERE event_type = 'pay'
UNION ALL
SELECT 'receipt' AS side, seq, tx_id, NULL::BIGINT AS order_id, pay_channel, event_time FROM receipt_log
"""


def connect_tagged(spark: SparkSession, folder: str) -> DataFrame:
    """Payments and receipts in one dataset, each row tagged with its side."""
    both = _connect_tagged(payments(spark, folder), receipts(spark, folder), SIDES)
    return both.select("side", "seq", "tx_id", "order_id", "pay_channel", "event_time")


ORDER_SETTLEMENT_STATUS_SQL = """
WITH o AS (
  SELECT order_id,
         min(CASE WHEN event_type = 'create' THEN event_time END) AS created_at,
         min(CASE WHEN event_type = 'pay' THEN event_time END) AS paid_at
  FROM order_log GROUP BY order_id
), r AS (
  SELECT DISTINCT order_id FROM order_log
  WHERE event_type = 'pay' AND tx_id IN (SELECT tx_id FROM receipt_log)
)
SELECT o.order_id, created_at, paid_at, paid_at - created_at AS pay_delay_s,
       coalesce(paid_at - created_at < 900, false) AS in_time, r.order_id IS NOT NULL AS receipted
FROM o LEFT JOIN r ON o.order_id = r.order_id
"""


def order_settlement_status(spark: SparkSession, folder: str, within: int = PAY_WITHIN) -> DataFrame:
    """Per order: creation and payment times, payment delay, the 15-minute rule and receipt presence."""
    orders = order_log(spark, folder)
    times = orders.groupBy("order_id").agg(
        F.min(F.when(F.col("event_type") == "create", F.col("event_time"))).alias("created_at"),
        F.min(F.when(F.col("event_type") == "pay", F.col("event_time"))).alias("paid_at"),
    )
    receipt_ids = receipts(spark, folder).select("tx_id").distinct()
    receipted = (
        payments(spark, folder).select("order_id", "tx_id").join(receipt_ids, "tx_id", "left_semi")
        .select("order_id").distinct().withColumn("receipted", F.lit(True))
    )
    delay = F.col("paid_at") - F.col("created_at")
    return times.join(receipted, "order_id", "left").select(
        "order_id",
        "created_at",
        "paid_at",
        delay.alias("pay_delay_s"),
        F.coalesce(delay < F.lit(within), F.lit(False)).alias("in_time"),
        F.coalesce(F.col("receipted"), F.lit(False)).alias("receipted"),
    )


DAILY_RECONCILIATION_REPORT_SQL = f"""
WITH e AS (
  SELECT event_time AS t, 'payments' AS kind FROM order_log WHERE event_type = 'pay'
  UNION ALL SELECT event_time, 'receipts' FROM receipt_log
  UNION ALL SELECT pay_time, 'matches' FROM ({RECONCILE_PAYMENTS_SQL})
  UNION ALL SELECT event_time, 'payments_open' FROM order_log o
    WHERE event_type = 'pay' AND NOT EXISTS (SELECT 1 FROM receipt_log r WHERE r.tx_id = o.tx_id)
  UNION ALL SELECT event_time, 'receipts_open' FROM receipt_log r
    WHERE NOT EXISTS (SELECT 1 FROM order_log o WHERE event_type = 'pay' AND o.tx_id = r.tx_id)
)
SELECT CAST(to_timestamp(t) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) FILTER (kind = 'payments') AS payments, count(*) FILTER (kind = 'receipts') AS receipts,
       count(*) FILTER (kind = 'matches') AS matches, count(*) FILTER (kind = 'payments_open') AS payments_open,
       count(*) FILTER (kind = 'receipts_open') AS receipts_open
FROM e GROUP BY 1
"""


def daily_reconciliation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: payments, receipts, matches (on the payment's day) and what is left open on either side."""
    pays, recs = payments(spark, folder), receipts(spark, folder)
    lonely = reconcile.reconcile_unmatched(pays.select("tx_id", "event_time"), recs.select("tx_id", "event_time"), "tx_id")
    events = {
        "payments": pays.select("event_time"),
        "receipts": recs.select("event_time"),
        "matches": reconcile_payments(spark, folder).select(F.col("pay_time").alias("event_time")),
        "payments_open": lonely.filter(F.col("side") == "payment").select("event_time"),
        "receipts_open": lonely.filter(F.col("side") == "receipt").select("event_time"),
    }
    rows = None
    for kind, times in events.items():
        times = times.select((F.col("event_time") * 1000).alias("ms"), F.lit(kind).alias("kind"))
        rows = times if rows is None else rows.unionByName(times)
    return rows.groupBy(utc_day("ms").alias("day")).agg(
        *[F.count(F.when(F.col("kind") == kind, 1)).alias(kind) for kind in events])
