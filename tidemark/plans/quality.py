"""Data-quality jobs over the logs: how many rows a watermark would drop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import event_time, scan
from tidemark.sources import read_table

AUDITED = (("login_log", "event_time"), ("order_log", "event_time"), ("sensor_readings", "ts"))


def _audit_sql(table: str, time: str, delay: int = 2) -> str:
    return f"""
SELECT '{table}' AS source, count(*) AS rows,
       count(*) FILTER (WHERE seen - {delay} > {time}) AS late_rows,
       coalesce(max(seen - {time}) FILTER (WHERE seen - {delay} > {time}), 0) AS max_lateness_s
FROM (
  SELECT {time}, max({time}) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM {table}
)"""


LATE_ROW_AUDIT_SQL = "\nUNION ALL\n".join(_audit_sql(t, c) for t, c in AUDITED)


def late_row_audit(spark: SparkSession, folder: str, delay: int = 2) -> DataFrame:
    """Per log: rows, rows a ``delay``-second watermark would drop, and the worst lateness."""
    parts = []
    for table, time in AUDITED:
        data = read_table(spark, folder, table).select("seq", time)
        summary = event_time.late_summary(data, time, delay, scan.block_span(data, "seq"))
        parts.append(summary.select(F.lit(table).alias("source"), "*"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
