"""Library operators on small hand-built rows: tokenising, generators, folds, watermarks, joins."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions.parsing import parse_reading, parse_records
from tidemark.functions.tokens import explode_tokens, split_tokens
from tidemark.operators import aggregates, event_time, filters, patterns, reconcile, running, topk
from tidemark.sources.generators import APP_CHANNELS, generate_app_logs, generate_sensors


def test_split_tokens_java_rules(spark):
    df = spark.createDataFrame([(",a,,b,,",), (",,",), ("",), ("x",)], "line string")
    got = [r.t for r in df.select(split_tokens("line", ",").alias("t")).collect()]
    assert got == [["", "a", "", "b"], [], [""], ["x"]]


def test_explode_positions(spark):
    df = spark.createDataFrame([(1, " a  b "), (2, "   "), (3, "")], "seq long, line string")
    got = sorted((r.seq, r.pos, r.token) for r in explode_tokens(df).collect())
    assert got == [(1, 1, ""), (1, 2, "a"), (1, 3, ""), (1, 4, "b"), (3, 1, "")]


def test_filters_on_prefix_ids(spark):
    df = spark.createDataFrame([("sensor1",), ("sensor12",), ("sensor2",)], "id string")
    assert sorted(r.id for r in filters.filter_not_equals(df, "id", "sensor1").collect()) == ["sensor12", "sensor2"]
    assert [r.id for r in filters.filter_not_prefix(df, "id", "sensor1").collect()] == ["sensor2"]


def test_split_threshold_boundaries(spark):
    df = spark.createDataFrame([(50.0,), (50.01,), (float("nan"),)], "value double")
    got = [r.output for r in filters.split_by_threshold(df).collect()]
    assert got == ["low_temp", "main", "low_temp"]


HAND = [(1, "s", 1, 10.0), (2, "s", 2, 18.0), (3, "s", 3, 26.0), (4, "s", 4, 26.0), (5, "s", 5, 12.0),
        (6, "s", 6, 40.0)]
SCHEMA = "seq long, id string, ts long, value double"


def test_hand_worked_running_results(spark):
    df = spark.createDataFrame(HAND, SCHEMA)
    sums = [r.s for r in running.running_sum(df, ["id"], "value", "s", 2).orderBy("seq").collect()]
    assert sums == [10, 28, 54, 80, 92, 132]
    avgs = [round(r.a, 6) for r in running.running_avg(df, ["id"], "value", "a", 2).orderBy("seq").collect()]
    assert avgs == [10, 14, 18, 20, 18.4, 22]
    tops = [r.top for r in topk.running_top_k(df, ["id"], "value", 3, 2).orderBy("seq").collect()]
    assert tops == [[10], [18, 10], [26, 18, 10], [26, 26, 18], [26, 26, 18], [40, 26, 26]]
    jumps = [r.seq for r in running.jump_alert(df, ["id"], "value", 10, 2).collect()]
    assert sorted(jumps) == [5, 6]


def test_tumbling_hand_cases(spark):
    df = spark.createDataFrame(HAND, SCHEMA)
    got = {r.window_start: (r.total, r.last_ts) for r in event_time.tumbling_sum(df, ["id"], "ts", "value", 5, 2, 2)
           .collect()}
    assert got == {0: (80.0, 4), 5: (52.0, 6)}
    late = spark.createDataFrame([(1, "s", 4, 1.0), (2, "s", 3, 2.0)], SCHEMA)
    got = [(r.total, r.last_ts) for r in event_time.tumbling_sum(late, ["id"], "ts", "value", 5, 2, 1).collect()]
    assert got == [(3.0, 3)]


def test_login_pattern_edges(spark):
    rows = [(i, 7, "fail", t) for i, t in enumerate([1, 2, 3, 5], start=1)]
    df = spark.createDataFrame(rows, "seq long, user_id long, event_type string, event_time long")
    m = patterns.consecutive_pairs(df, ["user_id"], F.col("event_type") == "fail", 2, 4, ts="event_time")
    assert sorted((r.event_time_0, r.event_time_1) for r in m.collect()) == [(1, 2), (2, 3)]


def test_hot_readings_keyed_and_unkeyed(spark):
    rows = [(1, "a", 1, 31.0), (2, "b", 2, 35.0), (3, "a", 3, 20.0), (4, "a", 4, 40.0), (5, "a", 12, 50.0)]
    df = spark.createDataFrame(rows, SCHEMA).filter("value > 30")
    steps = [F.lit(True)] * 3
    keyed = patterns.match_sequence(df, ["id"], steps, 4, within=10)
    assert keyed.filter("status = 'match'").count() == 0
    unkeyed = patterns.match_sequence(df, [], steps, 4, within=10)
    assert [(r.ts_0, r.ts_1, r.ts_2) for r in unkeyed.filter("status = 'match'").collect()] == [(1, 2, 4)]
    timeouts = sorted(tuple(t for t in (r.ts_0, r.ts_1, r.ts_2) if t is not None)
                      for r in unkeyed.filter("status = 'timeout'").collect())
    assert timeouts == [(2, 4), (4, 12), (12,)]
    no_bound = patterns.match_sequence(df, ["id"], steps, 4)
    assert [(r.ts_0, r.ts_2) for r in no_bound.filter("status = 'match'").collect()] == [(1, 12)]


def test_order_pattern_edges(spark):
    rows = [(1, 1, "create", 0), (2, 1, "pay", 900), (3, 2, "create", 0), (4, 2, "modify", 5), (5, 2, "pay", 10)]
    df = spark.createDataFrame(rows, "seq long, order_id long, event_type string, event_time long")
    steps = [F.col("event_type") == "create", F.col("event_type") == "pay"]
    m = {r.order_id: r.status for r in patterns.match_sequence(df, ["order_id"], steps, 100, ts="event_time",
                                                                within=900).collect()}
    assert m == {1: "timeout"}


def test_reconcile_unmatched_sides(spark):
    pays = spark.createDataFrame([(1, "x", 1), (2, "y", 2)], "seq long, tx_id string, event_time long")
    recs = spark.createDataFrame([(3, "x", 1), (4, "z", 2)], "seq long, tx_id string, event_time long")
    got = sorted((r.side, r.tx_id) for r in reconcile.reconcile_unmatched(pays, recs, "tx_id").collect())
    assert got == [("payment", "y"), ("receipt", "z")]


def test_min_max_by_ties(spark):
    rows = [(1, "s", 1, 10.0), (2, "s", 2, 18.0), (3, "s", 3, 26.0), (4, "s", 4, 26.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    first = {r.which: r.seq for r in aggregates.keyed_min_max_by(df, ["id"], "value", ["seq"]).collect()}
    last = {r.which: r.seq for r in aggregates.keyed_min_max_by(df, ["id"], "value", ["seq"], first=False).collect()}
    assert first == {"max": 3, "min": 1} and last == {"max": 4, "min": 1}


def test_top_k_true_numeric_order(spark):
    df = spark.createDataFrame([(i, "s", i, v) for i, v in enumerate([1.1, 1.2, 1.3, 1.9])], SCHEMA)
    assert [r.value for r in topk.top_k(df, ["id"], "value", 3).orderBy("rank").collect()] == [1.9, 1.3, 1.2]


def test_generators_are_repeatable(spark):
    a = generate_sensors(spark, 1000, seed=7).collect()
    assert a == generate_sensors(spark, 1000, seed=7, partitions=3).collect()
    assert all(0 <= r.value < 100 for r in a)
    apps = generate_app_logs(spark, 5000, seed=1)
    assert {r.channel for r in apps.select("channel").distinct().collect()} == set(APP_CHANNELS)


def test_parse_records_ignores_extra_fields(spark):
    df = spark.createDataFrame([("s1,5,1.5,x",), ("s2,bad,2",)], "line string")
    got = [tuple(r) for r in parse_records(df, "line", schemas.T.StructType(
        [schemas.T.StructField("id", schemas.T.StringType()), schemas.T.StructField("ts", schemas.T.LongType()),
         schemas.T.StructField("value", schemas.T.DoubleType())])).collect()]
    assert got == [("s1", 5, 1.5), ("s2", None, 2.0)]


def test_line_ends_belong_to_the_last_field(spark):
    rows = [("a \r",), ("a \n",), ("s,17,5\r",), ("s,17,5\n",), ("s,17,5",)]
    df = spark.createDataFrame(rows, "line string")
    got = [(r.t, r.v) for r in df.select(split_tokens("line").alias("t"), parse_reading("line")["valid"].alias("v")).collect()]
    assert got == [(["a", "\r"], False), (["a", "\n"], False), (["s,17,5\r"], False), (["s,17,5\n"], False), (["s,17,5"], True)]
