"""Sensor-monitoring jobs over ``sensor_readings``.

Readings with a null or NaN value are left out of every job that computes
with the value; the filter jobs keep all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import sinks
from tidemark.operators import aggregates, approx, block_folds, dedup, event_time, filters, idle, partitioning, patterns
from tidemark.operators import recurrences
from tidemark.operators import running, scan, topk
from tidemark.session import work_dir
from tidemark.sources import read_table

KEY = ["id"]
HOT_THRESHOLD = 30.0
HOT_COUNT = 3
HOT_WITHIN = 10
JUMP_THRESHOLD = 10.0


def valid_value(col: str = "value") -> Column:
    return F.col(col).isNotNull() & ~F.isnan(F.col(col))


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """All stored readings."""
    return read_table(spark, folder, "sensor_readings")


def valid_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose value is a number (not null, not NaN)."""
    return readings(spark, folder).filter(valid_value())


# NaN is tested on the value's text form so that no engine can fold the test
# away from file statistics, which leave NaN out.
IS_NAN = "isnan(CAST(CAST(value AS VARCHAR) AS DOUBLE))"
VALID = f"SELECT * FROM sensor_readings WHERE value IS NOT NULL AND NOT {IS_NAN}"

# -- filters and routing --------------------------------------------------------

DROP_SENSOR1_SQL = "SELECT seq, id, ts, value, arrived_at FROM sensor_readings WHERE id <> 'sensor1'"


def drop_sensor1(spark: SparkSession, folder: str) -> DataFrame:
    """All readings except those of the sensor named exactly ``sensor1``."""
    return filters.filter_not_equals(readings(spark, folder), "id", "sensor1")


DROP_SENSOR1_PREFIX_SQL = (
    "SELECT seq, id, ts, value, arrived_at FROM sensor_readings WHERE NOT starts_with(id, 'sensor1')"
)


def drop_sensor1_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """All readings except those of sensors whose id starts with ``sensor1``."""
    return filters.filter_not_prefix(readings(spark, folder), "id", "sensor1")


SENSOR_LARGEST_RISE_SQL = f"""
SELECT id, count(*) AS readings, arg_min(value, seq) AS first_value, arg_max(value, seq) AS last_value,
       max(value - low) AS largest_rise
FROM (SELECT *, min(value) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS low
      FROM ({VALID}) WHERE abs(value) < 'Infinity'::DOUBLE)
GROUP BY id
"""


def _join_rises(earlier: tuple, later: tuple) -> tuple:
    """Readings, first and last value, lowest and highest value and largest rise of two neighbouring stretches."""
    n, first, _, low, high, rise = earlier
    more, _, last, later_low, later_high, later_rise = later
    return n + more, first, last, min(low, later_low), max(high, later_high), max(rise, later_rise, later_high - low)


def sensor_largest_rise(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, the largest rise from any reading to a later one, folded with a function that joins stretches."""
    finite = valid_readings(spark, folder).where("abs(value) < double('Infinity')")
    return block_folds.merge_in_order(
        finite, KEY, "seq", ["value"], lambda row: (1, *row * 4, 0.0), _join_rises, lambda x: (*x[:3], x[5]),
        "readings long, first_value double, last_value double, largest_rise double", scan.block_span(finite, "seq"))


def partition_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Readings hash-partitioned by sensor id into the session's shuffle partition count."""
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return partitioning.partition_by_key(readings(spark, folder), KEY, n)


SPLIT_BY_THRESHOLD_SQL = f"""
SELECT seq, id, ts, value,
       CASE WHEN {IS_NAN} THEN 'low_temp' WHEN value > 50 THEN 'main' ELSE 'low_temp' END AS output
FROM sensor_readings WHERE value IS NOT NULL
"""


def split_by_threshold(spark: SparkSession, folder: str, threshold: float = 50.0) -> DataFrame:
    """Route readings above ``threshold`` to ``main`` and the rest to ``low_temp``.

    One read feeds both sinks: the tagged rows are written once, partitioned
    by route, so ``output=main`` and ``output=low_temp`` are two separate
    folders.  Returns the rows read back from both.
    """
    tagged = filters.split_by_threshold(
        readings(spark, folder).filter(F.col("value").isNotNull()).select("seq", "id", "ts", "value"),
        "value",
        threshold,
    )
    path = f"{work_dir(spark, 'split_by_threshold')}/routes"
    sinks.write_table(tagged, path, partition_by=["output"])
    back = spark.read.parquet(path)
    return back.select("seq", "id", "ts", "value", "output")


# -- keyed aggregates -------------------------------------------------------------

KEYED_REDUCE_SQL = f"""
SELECT id, CAST(sum(CAST(value AS DECIMAL(38, 6))) AS DOUBLE) AS total, count(*) AS readings,
       max(seq) AS last_seq
FROM ({VALID}) GROUP BY id
"""


def keyed_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: sum of values, number of readings and the last arrival's seq."""
    return aggregates.keyed_reduce(valid_readings(spark, folder), KEY, "value")


KEYED_MIN_MAX_SQL = f"""
SELECT id, max(value) AS max_value, min(value) AS min_value, min(seq) AS first_seq,
       arg_min(ts, seq) AS first_ts
FROM ({VALID}) GROUP BY id
"""


def keyed_min_max(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: maximum and minimum value, and the seq and ts of its first reading."""
    return aggregates.keyed_min_max(valid_readings(spark, folder), KEY, "value")


KEYED_MIN_MAX_BY_SQL = f"""
WITH v AS ({VALID}),
mx AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY value DESC, seq) AS r FROM v),
mn AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY value ASC, seq) AS r FROM v)
SELECT id, 'max' AS which, seq, ts, value FROM mx WHERE r = 1
UNION ALL
SELECT id, 'min' AS which, seq, ts, value FROM mn WHERE r = 1
"""


def keyed_min_max_by(spark: SparkSession, folder: str, first: bool = True) -> DataFrame:
    """Per sensor: the whole reading holding the maximum and the one holding the minimum."""
    return aggregates.keyed_min_max_by(valid_readings(spark, folder), KEY, "value", ["seq", "ts", "value"],
                                       first=first)


UDAF_AGGREGATE_SQL = f"""
SELECT id, avg(value) AS avg_value, count(*) AS n FROM ({VALID}) GROUP BY id
"""


def udaf_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor average through a user aggregate kept as (sum, count)."""
    return aggregates.udaf_aggregate(valid_readings(spark, folder), KEY, "value", aggregates.MeanAggregate())


APPROX_QUANTILES = (0.5, 0.95)


def approx_sensor_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: exact count, approximate median and 95th percentile."""
    return approx.approx_quantiles_by(valid_readings(spark, folder), KEY, "value", APPROX_QUANTILES,
                                      ["p50", "p95"])


SENSOR_DEDUP_FIRST_SQL = f"""
SELECT seq, id, ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY id, value + 0.0 ORDER BY seq) AS r FROM ({VALID})
) WHERE r = 1
"""


def sensor_dedup_first(spark: SparkSession, folder: str) -> DataFrame:
    """The first arrival of each (sensor, value); later repeats are dropped whenever they come."""
    return dedup.dedup_first(valid_readings(spark, folder), ["id", "value"], ["seq", "id", "ts", "value"])


SENSOR_TOP3_SQL = f"""
SELECT id, CAST(r AS INTEGER) AS rank, value FROM (
  SELECT id, value, row_number() OVER (PARTITION BY id ORDER BY value DESC, seq) AS r FROM ({VALID})
) WHERE r <= 3
"""


def sensor_top3(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The three highest readings per sensor, duplicates kept."""
    return topk.top_k(valid_readings(spark, folder), KEY, "value", k).select("id", "rank", "value")


# -- running results ------------------------------------------------------------------

SENSOR_RUNNING_SUM_SQL = f"""
SELECT seq, id, value,
       CAST(sum(CAST(value AS DECIMAL(38, 6))) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING)
            AS DOUBLE) AS running_sum
FROM ({VALID})
"""


def sensor_running_sum(spark: SparkSession, folder: str) -> DataFrame:
    """For every reading, the sum of its sensor's values so far in arrival order."""
    valid = valid_readings(spark, folder).select("seq", "id", "value")
    return running.running_sum(valid, KEY, "value", "running_sum", scan.block_span(valid, "seq"))


SENSOR_RUNNING_AVG_SQL = f"""
SELECT seq, id, value,
       CAST(avg(CAST(value AS DECIMAL(38, 6))) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING)
            AS DOUBLE) AS running_avg
FROM ({VALID})
"""


def sensor_running_avg(spark: SparkSession, folder: str) -> DataFrame:
    """For every reading, the average of its sensor's values so far in arrival order."""
    valid = valid_readings(spark, folder).select("seq", "id", "value")
    return running.running_avg(valid, KEY, "value", "running_avg", scan.block_span(valid, "seq"))


SENSOR_RUNNING_TOP3_SQL = f"""
SELECT seq, id,
       list_slice(list_sort(list(value) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING), 'DESC'),
                  1, 3) AS top3
FROM ({VALID})
"""


def sensor_running_top3(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """For every reading, its sensor's three highest values so far, descending."""
    valid = valid_readings(spark, folder).select("seq", "id", "value")
    return topk.running_top_k(valid, KEY, "value", k, scan.block_span(valid, "seq"), out="top3")


JUMP_ALERT_SQL = f"""
SELECT seq, id, ts, value, prev_value FROM (
  SELECT *, lag(value) OVER (PARTITION BY id ORDER BY seq) AS prev_value FROM ({VALID})
) WHERE abs(value - prev_value) > 10
"""


def _jump_alerts(valid: DataFrame) -> DataFrame:
    data = valid.select("seq", "id", "ts", "value")
    return running.jump_alert(data, KEY, "value", JUMP_THRESHOLD, scan.block_span(data, "seq"))


def jump_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Readings more than 10 away from their sensor's previous reading."""
    return _jump_alerts(valid_readings(spark, folder)).select("seq", "id", "ts", "value", "prev_value")


def deadband_alert(spark: SparkSession, folder: str, threshold: float = JUMP_THRESHOLD) -> DataFrame:
    """Readings more than 10 from a baseline moved only by the first reading and by alerts."""
    valid = valid_readings(spark, folder)
    return recurrences.deadband_alert(valid, KEY, scan.block_span(valid, "seq"), "value", threshold)


# -- event-time windows and timers ----------------------------------------------------------

TUMBLING_SUM_SQL = f"""
WITH v AS ({VALID}),
w AS (
  SELECT *, ts - (ts % 5) AS window_start, ts - (ts % 5) + 5 AS window_end,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS watermark
  FROM v
)
SELECT id, window_start, window_end, CAST(sum(CAST(value AS DECIMAL(38, 6))) AS DOUBLE) AS total,
       arg_max(ts, seq) AS last_ts, count(*) AS readings
FROM w WHERE watermark IS NULL OR window_end > watermark
GROUP BY id, window_start, window_end
"""


def tumbling_sum(spark: SparkSession, folder: str, size: int = 5, delay: int = 2) -> DataFrame:
    """Five-second per-sensor sums; rows arriving after their window closed are dropped."""
    valid = valid_readings(spark, folder).select("seq", "id", "ts", "value")
    return event_time.tumbling_sum(valid, KEY, "ts", "value", size, delay, scan.block_span(valid, "seq"))


def rising_alert(spark: SparkSession, folder: str, duration: int = 5) -> DataFrame:
    """Alerts when a sensor keeps rising for 5 s of event time, worked out run by run in parallel."""
    valid = valid_readings(spark, folder).select("seq", "id", "ts", "value")
    return recurrences.rising_alert(valid, KEY, scan.block_span(valid, "seq"), "ts", "value", duration)


def rising_alert_processing_time(spark: SparkSession, folder: str, duration_s: int = 10) -> DataFrame:
    """Alerts when a sensor keeps rising for 10 s of arrival time."""
    valid = valid_readings(spark, folder)
    return recurrences.rising_alert_processing_time(valid, KEY, scan.block_span(valid, "seq"), duration_s=duration_s)


def rising_alert_watermark(spark: SparkSession, folder: str, duration: int = 10, delay: int = 2) -> DataFrame:
    """The 10 s rising alert on event time against a watermark 2 s behind."""
    valid = valid_readings(spark, folder)
    return recurrences.rising_alert_watermark(valid, KEY, scan.block_span(valid, "seq"), duration=duration, delay=delay)


def tumbling_idle_flush(spark: SparkSession, folder: str, size: int = 5, delay: int = 3, idle_s: int = 50
                        ) -> DataFrame:
    """Five-second sums per sensor whose last window is flushed once the sensor is quiet for 50 s."""
    valid = valid_readings(spark, folder)
    return idle.tumbling_idle_flush(valid, KEY, scan.block_span(valid, "seq"), size=size, delay=delay, idle_s=idle_s)


# -- hot-reading patterns ----------------------------------------------------------------------

HOT = f"value > 30 AND NOT {IS_NAN}"

HOT_READINGS_WITHIN_SQL = f"""
SELECT id, seq AS seq1, s2 AS seq2, s3 AS seq3, ts AS ts1, t3 AS ts3 FROM (
  SELECT *, lead(seq, 1) OVER w AS s2, lead(seq, 2) OVER w AS s3, lead(ts, 2) OVER w AS t3
  FROM sensor_readings WHERE {HOT}
  WINDOW w AS (PARTITION BY id ORDER BY ts, seq)
) WHERE s3 IS NOT NULL AND t3 - ts < 10
"""

HOT_READINGS_SQL = HOT_READINGS_WITHIN_SQL.replace(" AND t3 - ts < 10", "")

HOT_READINGS_TIMEOUTS_SQL = f"""
WITH l AS (
  SELECT *, lead(seq, 1) OVER w AS s2, lead(ts, 1) OVER w AS t2, lead(seq, 2) OVER w AS s3,
         lead(ts, 2) OVER w AS t3
  FROM sensor_readings WHERE {HOT}
  WINDOW w AS (PARTITION BY id ORDER BY ts, seq)
), k AS (
  SELECT *, CASE WHEN s2 IS NOT NULL AND t2 - ts < 10
                 THEN CASE WHEN s3 IS NOT NULL AND t3 - ts < 10 THEN 3 ELSE 2 END
                 ELSE 1 END AS kept
  FROM l
)
SELECT id, seq AS start_seq, list_slice([seq, s2, s3], 1, kept) AS seqs, list_slice([ts, t2, t3], 1, kept) AS ts_list
FROM k WHERE kept < 3
"""


def hot_condition() -> Column:
    return (F.col("value") > F.lit(HOT_THRESHOLD)) & ~F.isnan(F.col("value"))


def _hot_attempts(spark: SparkSession, folder: str, within: int | None) -> DataFrame:
    hot = readings(spark, folder).filter(hot_condition()).select("seq", "id", "ts")
    steps = [F.lit(True)] * HOT_COUNT
    return patterns.match_sequence(hot, KEY, steps, scan.block_span(hot, "ts"), ts="ts", within=within)


def _hot_matches(attempts: DataFrame) -> DataFrame:
    return attempts.filter(F.col("status") == "match").select(
        "id", F.col("seq_0").alias("seq1"), F.col("seq_1").alias("seq2"), F.col("seq_2").alias("seq3"),
        F.col("ts_0").alias("ts1"), F.col("ts_2").alias("ts3"),
    )


def hot_readings_within(spark: SparkSession, folder: str) -> DataFrame:
    """Three readings of one sensor above 30 within 10 s, lower readings in between skipped."""
    return _hot_matches(_hot_attempts(spark, folder, HOT_WITHIN))


def hot_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Three readings of one sensor above 30, however far apart."""
    return _hot_matches(_hot_attempts(spark, folder, None))


def hot_readings_timeouts(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts at three hot readings within 10 s that expired with one or two readings."""
    attempts = _hot_attempts(spark, folder, HOT_WITHIN).filter(F.col("status") == "timeout")
    seqs = F.filter(F.array("seq_0", "seq_1", "seq_2"), lambda x: x.isNotNull())
    times = F.filter(F.array("ts_0", "ts_1", "ts_2"), lambda x: x.isNotNull())
    return attempts.select("id", F.col("seq_0").alias("start_seq"), seqs.alias("seqs"), times.alias("ts_list"))


WATERMARK_MONOTONIC_SQL = """
SELECT seq, id, ts, watermark, coalesce(ts < watermark, false) AS late FROM (
  SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
  FROM sensor_readings
)
"""


def watermark_monotonic(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading with the watermark of a log taken to be in time order, and whether the reading breaks it."""
    marked = event_time.watermark_monotonic(readings(spark, folder), "ts")
    late = F.coalesce(F.col("ts") < F.col("watermark"), F.lit(False))
    return marked.select("seq", "id", "ts", "watermark", late.alias("late"))


# -- roll-up ----------------------------------------------------------------------------------


def sensor_alert_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: readings sent and alerts raised by the jump, dead-band, hot and rising rules."""
    valid = valid_readings(spark, folder)
    base = valid.groupBy("id").agg(F.count(F.lit(1)).alias("readings"))
    parts = {
        "jump_alerts": _jump_alerts(valid),
        "deadband_alerts": recurrences.deadband_alert(valid, KEY, scan.block_span(valid, "seq")),
        "hot_matches": hot_readings_within(spark, folder),
        "rising_alerts": recurrences.rising_alert(valid, KEY, scan.block_span(valid, "seq"), "ts", "value", 5),
    }
    out = base
    for name, alerts in parts.items():
        counts = alerts.groupBy("id").agg(F.count(F.lit(1)).alias(name))
        out = out.join(counts, "id", "left")
    return out.select("id", "readings", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in parts])
