"""Ingesting device lines and topic records into typed readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions.parsing import parse_reading
from tidemark.functions.tokens import split_tokens
from tidemark.operators import sets, udf
from tidemark.sources import read_table
from tidemark.sources.kafka import decode_records, distinct_records
from tidemark.sources.text import scan_log

# Device-line parsing rules in SQL: blanks and tabs trimmed at both ends; split on
# commas when the line has one, else on single spaces; at least three fields; a
# non-empty id, an integer timestamp and a decimal or NaN value.
PARSED_LINES_SQL = r"""
WITH t AS (
  SELECT seq, line, regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g') AS s FROM sensor_lines
), f AS (
  SELECT seq, line, CASE WHEN contains(s, ',') THEN string_split(s, ',') ELSE string_split(s, ' ') END AS fs FROM t
), p AS (
  SELECT seq, line, fs[1] AS id,
         CASE WHEN regexp_full_match(fs[2], '[+-]?[0-9]+') THEN TRY_CAST(fs[2] AS BIGINT) END AS ts,
         CASE WHEN regexp_full_match(fs[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)|NaN') THEN TRY_CAST(fs[3] AS DOUBLE)
         END AS value,
         len(fs) AS n
  FROM f
)
SELECT seq, line, ok AS valid,
       CASE WHEN ok THEN id END AS id, CASE WHEN ok THEN ts END AS ts, CASE WHEN ok THEN value END AS value
FROM (SELECT *, coalesce(n >= 3 AND length(id) > 0 AND ts IS NOT NULL AND value IS NOT NULL, false) AS ok FROM p)
"""

PARSE_SENSOR_LINES_SQL = f"SELECT seq, id, ts, value FROM ({PARSED_LINES_SQL}) WHERE valid"


def parsed_lines(lines: DataFrame, col: str = "line") -> DataFrame:
    """Every line with its parse: ``valid`` and the typed ``id``, ``ts``, ``value`` (null when invalid)."""
    return lines.withColumn("_p", parse_reading(col)).select(
        *lines.columns, "_p.valid", "_p.id", "_p.ts", "_p.value"
    )


def parse_sensor_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings from the device lines that parse."""
    parsed = parsed_lines(read_table(spark, folder, "sensor_lines"))
    return parsed.filter("valid").select("seq", "id", "ts", "value")


TOPIC_SENSOR_READINGS_SQL = r"""
WITH d AS (
  SELECT DISTINCT ON (topic, "partition", "offset") "partition", "offset", decode(value) AS line,
         "timestamp" AS broker_time
  FROM topic_records
), t AS (
  SELECT *, regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g') AS s FROM d
), f AS (
  SELECT *, CASE WHEN contains(s, ',') THEN string_split(s, ',') ELSE string_split(s, ' ') END AS fs FROM t
), p AS (
  SELECT "partition", "offset", fs[1] AS id,
         CASE WHEN regexp_full_match(fs[2], '[+-]?[0-9]+') THEN TRY_CAST(fs[2] AS BIGINT) END AS ts,
         CASE WHEN regexp_full_match(fs[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)|NaN') THEN TRY_CAST(fs[3] AS DOUBLE)
         END AS value,
         len(fs) AS n, broker_time
  FROM f
)
SELECT "partition", "offset", id, ts, value, broker_time FROM p
WHERE n >= 3 AND length(id) > 0 AND ts IS NOT NULL AND value IS NOT NULL
"""


def topic_sensor_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings from the topic's records: one per distinct record whose text parses."""
    records = decode_records(distinct_records(read_table(spark, folder, "topic_records")))
    return records.withColumn("_p", parse_reading("value")).filter("_p.valid").select(
        "partition", "offset", "_p.id", "_p.ts", "_p.value", "broker_time"
    )


UNION_ALL_SQL = r"""
WITH lines AS (
  SELECT 'lines' AS source, id, ts, value FROM (__LINES__) WHERE valid
), topic_lines AS (
  SELECT row_number() OVER () AS seq, decode(value) AS line FROM topic_records
)
SELECT * FROM lines
UNION ALL
SELECT 'topic' AS source, id, ts, value FROM (__TOPIC__) WHERE valid
""".replace("__LINES__", PARSED_LINES_SQL).replace(
    "__TOPIC__", PARSED_LINES_SQL.replace("FROM sensor_lines", "FROM topic_lines")
)


def union_all(spark: SparkSession, folder: str) -> DataFrame:
    """Readings parsed from landed lines and from every topic record, duplicates kept."""
    lines = read_table(spark, folder, "sensor_lines").withColumn("_p", parse_reading("line"))
    topic = read_table(spark, folder, "topic_records").withColumn("_p", parse_reading(F.col("value").cast("string")))

    def readings(df: DataFrame, source: str) -> DataFrame:
        return df.filter("_p.valid").select(F.lit(source).alias("source"), "_p.id", "_p.ts", "_p.value")

    return sets.union_all(readings(lines, "lines"), readings(topic, "topic"))


UDTF_PROCESS_SQL = """
WITH t AS (
  SELECT seq,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ','), ',') END AS fs
  FROM sensor_lines
), e AS (
  SELECT seq, CAST(generate_subscripts(fs, 1) AS INTEGER) AS pos, unnest(fs) AS field FROM t
)
SELECT seq, pos, field, CASE WHEN pos = 1 THEN 'first' ELSE 'rest' END AS tag FROM e
"""


def comma_fields(df: DataFrame):
    """User function: one tagged struct per comma-separated field of ``line``."""
    fields = split_tokens("line", ",")
    return F.transform(
        fields,
        lambda field, i: F.struct(
            (i + 1).cast("int").alias("pos"),
            field.alias("field"),
            F.when(i == 0, F.lit("first")).otherwise(F.lit("rest")).alias("tag"),
        ),
    )


def udtf_process(spark: SparkSession, folder: str) -> DataFrame:
    """Each device line's comma-separated fields as tagged rows."""
    return udf.flat_map(read_table(spark, folder, "sensor_lines"), comma_fields, keep=("seq",))


UDF_MAP_FILTER_SQL = f"SELECT * FROM ({PARSE_SENSOR_LINES_SQL}) WHERE id <> 'sensor1'"


def udf_map_filter(spark: SparkSession, folder: str) -> DataFrame:
    """A user's own mapping and predicate: device lines become readings, those of ``sensor1`` are dropped."""
    reading = parse_reading("line")
    return udf.udf_map_filter(
        read_table(spark, folder, "sensor_lines"),
        {"seq": F.col("seq"), **{name: reading[name] for name in ("id", "ts", "value")}},
        keep=reading["valid"] & (reading["id"] != "sensor1"),
    )


def load_text_logs(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Load the text logs ``<folder>/<log>`` into typed tables ``<target>/log=<log>``; returns all of them.

    A malformed line fails the load.
    """
    for log, schema in schemas.TEXT_LOGS.items():
        scan_log(spark, f"{folder}/{log}", schema).write.mode("overwrite").parquet(f"{target}/log={log}")
    names = [field.split()[0] for field in schemas.LOADED_LOG.split(", ")]
    return spark.read.schema(schemas.LOADED_LOG).parquet(target).select(*names)
