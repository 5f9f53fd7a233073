"""Streaming jobs: replay agrees with the batch jobs, across stops and restarts."""

from __future__ import annotations

import datetime
import glob
import os
import shutil
import tempfile
import time
from functools import partial

import pytest

from tests.conftest import assert_rows_equal, rows_of
from tidemark import schemas
from tidemark.plans import orders, security, sensors, traffic
from tidemark.plans.ingest import parsed_lines, topic_sensor_readings
from tidemark.sources import read_table
from tidemark.sources.text import scan_text, stream_lines
from tidemark.streaming import jobs, runner


TABLES = ("text_lines", "ad_click_log", "sensor_readings", "order_log", "receipt_log", "login_log", "sensor_lines",
          "topic_records")


@pytest.fixture(scope="module")
def pieces(spark, odd_folder):
    """The odd tables cut into four files each, in arrival order."""
    root = tempfile.mkdtemp(prefix="pieces-")
    found = {}
    for name in TABLES:
        df = read_table(spark, odd_folder, name)
        order = "seq" if "seq" in df.columns else "offset"
        edges = [-1, *df.approxQuantile(order, [0.25, 0.5, 0.75], 0.0), float("inf")]
        for i in range(4):
            part = df.filter((df[order] > edges[i]) & (df[order] <= edges[i + 1]))
            part.coalesce(1).write.parquet(f"{root}/{name}/{i}")
            found.setdefault(name, []).extend(glob.glob(f"{root}/{name}/{i}/*.parquet"))
    return found


def _resumed(job, spark, pieces, order=(0, 1, 2, 3), **kw):
    """Run ``job`` before anything has landed, then after each half of the files; the last result.

    Each run resumes from the one before and sees files that landed in between.
    """
    root = tempfile.mkdtemp(prefix="landing-")
    for name in TABLES:
        os.makedirs(f"{root}/{name}.parquet")
    run = partial(job, spark, root, work=f"file://{root}/work", max_files_per_trigger=1, **kw)
    assert run().count() == 0
    for half in (order[:2], order[2:]):
        for i in half:
            for name in TABLES:
                landed = shutil.copy(pieces[name][i], f"{root}/{name}.parquet/{i}.parquet")
                os.utime(landed, (time.time(), 1_000_000_000 + order.index(i)))  # streams read files by age
        got = run()
    return got


LATE = (3, 1, 2, 0)


def test_word_count_stream_equals_batch(spark, pieces, odd_folder):
    got = _resumed(jobs.stream_word_count, spark, pieces)
    assert_rows_equal(rows_of(got), rows_of(traffic.word_count(spark, odd_folder)))


def test_ad_clicks_stream_equals_batch(spark, pieces, odd_folder):
    got = _resumed(jobs.stream_ad_clicks, spark, pieces)
    want = traffic.ad_clicks_by_province(spark, odd_folder)
    assert_rows_equal(rows_of(got, ["province", "ad_id", "clicks"]), rows_of(want, ["province", "ad_id", "clicks"]))


def test_sensor_dedup_stream_equals_batch(spark, pieces, odd_folder):
    got = _resumed(jobs.stream_sensor_dedup, spark, pieces)
    assert_rows_equal(rows_of(got, ["seq", "id", "ts", "value"]),
                      rows_of(sensors.sensor_dedup_first(spark, odd_folder), ["seq", "id", "ts", "value"]))


def test_latest_states(spark, pieces, odd_folder):
    from pyspark.sql import functions as F

    got = _resumed(jobs.sensor_latest_state, spark, pieces)
    valid = sensors.valid_readings(spark, odd_folder)
    want = valid.groupBy("id").agg(
        F.max_by(F.struct("ts", "value", "seq"), F.struct("ts", "seq")).alias("r"), F.count("*").alias("readings")
    ).select("id", "r.ts", "r.value", "r.seq", "readings")
    assert_rows_equal(rows_of(got, ["id", "ts", "value", "seq", "readings"]), rows_of(want))
    got = _resumed(jobs.order_current_state, spark, pieces)
    assert got.count() == read_table(spark, odd_folder, "order_log").select("order_id").distinct().count()


def test_tumbling_stream_within_bounds(spark, pieces, odd_folder):
    got = {(r.id, r.window_start): r for r in _resumed(jobs.stream_tumbling_sum, spark, pieces).collect()}
    batch = {(r.id, r.window_start): r for r in sensors.tumbling_sum(spark, odd_folder).collect()}
    for key, row in batch.items():
        assert key in got
        assert got[key].readings >= row.readings


@pytest.mark.parametrize("order", [(0, 1, 2, 3), LATE])
def test_order_watch_stream_equals_batch(spark, pieces, odd_folder, order):
    got = _resumed(jobs.stream_order_watch, spark, pieces, order)
    assert_rows_equal(rows_of(got.filter("status = 'paid'"), ["order_id", "create_seq", "pay_seq"]),
                      rows_of(orders.orders_paid_in_time(spark, odd_folder), ["order_id", "create_seq", "pay_seq"]))
    assert_rows_equal(rows_of(got.filter("status = 'timeout'"), ["order_id", "create_seq"]),
                      rows_of(orders.order_timeouts(spark, odd_folder), ["order_id", "create_seq"]))


def test_open_orders_are_no_timeouts_yet(spark, tmp_path):
    def land(*rows):
        columns = [f.name for f in schemas.ORDER_LOG.fields]
        made = [dict.fromkeys(columns) | dict(zip(("seq", "order_id", "event_type", "event_time"), row)) for row in rows]
        spark.createDataFrame(made, schemas.ORDER_LOG).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "order_log.parquet"))

    def run(**kw):
        return rows_of(jobs.stream_order_watch(spark, str(tmp_path), work=str(tmp_path / "work"), **kw),
                       ["create_seq", "status", "pay_seq"])

    land((1, 1, "create", 0), (2, 2, "create", 5_000))
    assert run(ended=False) == [(1, "timeout", None)]
    assert run() == [(1, "timeout", None), (2, "timeout", None)]
    land((3, 2, "pay", 5_899), (4, 1, "pay", 899))
    assert run() == [(1, "paid", 4), (2, "paid", 3)]


@pytest.mark.parametrize("order", [(0, 1, 2, 3), LATE])
def test_hot_reading_stream_equals_batch(spark, pieces, odd_folder, order):
    got = _resumed(jobs.stream_hot_readings, spark, pieces, order)
    want = sensors.hot_readings_within(spark, odd_folder).selectExpr("id", "seq1", "array(seq1, seq2, seq3)")
    assert_rows_equal(rows_of(got.filter("status = 'match'"), ["id", "start_seq", "seqs"]), rows_of(want))
    want = sensors.hot_readings_timeouts(spark, odd_folder)
    assert_rows_equal(rows_of(got.filter("status = 'timeout'"), want.columns), rows_of(want))


def test_login_alert_stream_equals_batch(spark, pieces, odd_folder):
    got = _resumed(jobs.stream_login_failure_alerts, spark, pieces)
    want = security.login_failure_alerts(spark, odd_folder)
    assert_rows_equal(rows_of(got, want.columns), rows_of(want))


@pytest.mark.parametrize("order", [(0, 1, 2, 3), LATE])
def test_reconcile_stream_equals_batch(spark, pieces, odd_folder, order):
    got = _resumed(jobs.stream_reconcile_payments, spark, pieces, order)
    assert_rows_equal(rows_of(got), rows_of(orders.reconcile_payments(spark, odd_folder), got.columns))


def test_ingest_lines_once_per_line(spark, pieces, odd_folder):
    got = _resumed(jobs.ingest_sensor_lines, spark, pieces)
    want = parsed_lines(read_table(spark, odd_folder, "sensor_lines"))
    assert_rows_equal(rows_of(got), rows_of(want, got.columns))


def test_topic_ingest_once_per_record(spark, pieces, odd_folder):
    got = _resumed(jobs.kafka_topic_ingest, spark, pieces)
    records = read_table(spark, odd_folder, "topic_records")
    assert got.count() == records.select("topic", "partition", "offset").distinct().count()
    assert got.select("topic", "partition", "offset").distinct().count() == got.count()


def test_topic_readings_once_per_record(spark, pieces, odd_folder):
    got = _resumed(jobs.stream_topic_readings, spark, pieces)
    records = read_table(spark, odd_folder, "topic_records").select("topic", "partition", "offset").distinct()
    assert_rows_equal(rows_of(got, records.columns), rows_of(records))
    want = topic_sensor_readings(spark, odd_folder)
    assert_rows_equal(rows_of(got.filter("valid"), want.columns), rows_of(want))


def test_split_stream_two_sinks(spark, pieces, odd_folder):
    got = _resumed(jobs.stream_split_by_threshold, spark, pieces)
    want = sensors.split_by_threshold(spark, odd_folder)
    assert_rows_equal(rows_of(got), rows_of(want, got.columns))


def test_page_view_stream_equals_batch(spark, odd_folder, tmp_path):
    got = jobs.stream_page_views(spark, odd_folder, work=str(tmp_path)).first()
    assert got.page_views == traffic.page_views(spark, odd_folder).first().page_views
    assert got.unique_visitors == traffic.unique_visitors(spark, odd_folder).first().unique_visitors


def test_app_channel_stream_equals_batch(spark, odd_folder, tmp_path):
    got = jobs.stream_app_channel_counts(spark, odd_folder, work=str(tmp_path))
    assert_rows_equal(rows_of(got), rows_of(traffic.app_channel_counts(spark, odd_folder), got.columns))


def test_partition_by_key_law(spark, odd_folder):
    df = sensors.partition_by_key(spark, odd_folder)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = df.rdd.mapPartitionsWithIndex(lambda i, rows: ((r.id, i) for r in rows)).distinct().collect()
    homes: dict = {}
    for sid, i in parts:
        homes.setdefault(sid, set()).add(i)
    assert all(len(v) == 1 for v in homes.values())
    assert df.rdd.getNumPartitions() <= n
    assert df.count() == read_table(spark, odd_folder, "sensor_readings").count()


def test_sensor_processors_stream_equal_batch(spark, pieces, odd_folder):
    cols = ["id", "alert_ts", "start_seq"]
    got = _resumed(jobs.stream_rising_alert, spark, pieces)
    assert_rows_equal(rows_of(got, cols), rows_of(sensors.rising_alert(spark, odd_folder), cols))
    got = _resumed(jobs.stream_deadband_alert, spark, pieces)
    want = sensors.deadband_alert(spark, odd_folder)
    assert_rows_equal(rows_of(got, want.columns), rows_of(want))
    got = _resumed(jobs.stream_running_top3, spark, pieces)
    assert_rows_equal(rows_of(got, ["seq", "id", "top3"]),
                      rows_of(sensors.sensor_running_top3(spark, odd_folder), ["seq", "id", "top3"]))


def test_live_matcher_equals_batch(spark, pieces, odd_folder):
    got = _resumed(jobs.matched_payments, spark, pieces, (0, 1, 2, 3))
    want = orders.reconcile_payments(spark, odd_folder)
    assert got.count() > 0.9 * want.count()  # files of the two logs do not land in step, so a few rows find other partners
    whole = jobs.matched_payments(spark, odd_folder)
    assert_rows_equal(rows_of(whole), rows_of(want.where("tx_id is not null"), whole.columns))


def test_unmatched_stream_equals_batch(spark, pieces, odd_folder):
    month = 31 * 86_400
    got = _resumed(jobs.stream_reconcile_unmatched, spark, pieces, bound_s=month, delay_s=month)
    want = orders.reconcile_unmatched(spark, odd_folder)
    assert_rows_equal(rows_of(got, want.columns), rows_of(want))


def test_unmatched_rows_are_reported_once_their_time_is_up(spark, pieces, odd_folder):
    got = _resumed(jobs.stream_reconcile_unmatched, spark, pieces)
    pays, receipts = [x.toPandas() for x in (orders.payments(spark, odd_folder), orders.receipts(spark, odd_folder))]
    both = pays.merge(receipts.dropna(subset="tx_id"), on="tx_id", suffixes=("_pay", "_receipt"))
    near = both[(both.event_time_pay - both.event_time_receipt).abs() <= 1_800]
    want = [("payment", x) for x in set(pays.seq) - set(near.seq_pay)] + [("receipt", x) for x in set(receipts.seq) - set(near.seq_receipt)]
    assert rows_of(got, ["side", "seq"]) == sorted(want, key=repr)


def test_idle_flush_stream_equals_batch(spark, pieces, odd_folder):
    got = _resumed(jobs.stream_tumbling_idle_flush, spark, pieces)
    want = sensors.tumbling_idle_flush(spark, odd_folder)
    want = want.withColumn("idle", want.closed_by == "idle")
    cols = ["id", "window_start", "total", "readings", "idle"]
    assert_rows_equal(rows_of(got, cols), rows_of(want, cols))


def test_silent_sensor_is_flushed_without_another_reading(spark, tmp_path):
    rows = [(1, "quiet", 7, 1.0, 7), (2, "busy", 8, 2.0, 8), (3, "busy", 90, 3.0, 90)]
    made_up = [(seq, sensor, ts, value, datetime.datetime(2026, 6, 1) + datetime.timedelta(seconds=at)) for seq, sensor, ts, value, at in rows]
    columns = schemas.TABLES["sensor_readings"]
    spark.createDataFrame(made_up, columns).coalesce(1).write.parquet(str(tmp_path / "sensor_readings.parquet"))
    settled = jobs.stream_tumbling_idle_flush(spark, str(tmp_path), work=str(tmp_path / "work"), ended=False)
    assert rows_of(settled, ["id", "window_start", "readings", "idle"]) == [("busy", 5, 1, True), ("quiet", 5, 1, True)]


def test_readings_that_arrive_no_later_than_the_last_run_count(spark, tmp_path):
    runs = [[(1, "a", 100, 1.0, 10), (2, None, 100, 1.0, 20)],
            [(3, "a", 101, 2.0, 20), (4, None, 101, 4.0, 15), (5, None, 102, 8.0, 21), (6, None, 90, 9.0, 21)]]
    for rows in runs:
        made_up = [(*row, datetime.datetime(2026, 6, 1) + datetime.timedelta(seconds=at)) for *row, at in rows]
        landed = spark.createDataFrame(made_up, "seq long, id string, ts long, value double, arrived_at timestamp")
        landed.coalesce(1).write.mode("append").parquet(str(tmp_path / "sensor_readings.parquet"))
        got = jobs.stream_tumbling_idle_flush(spark, str(tmp_path), work=str(tmp_path / "work"))
    assert rows_of(got, ["id", "window_start", "total", "readings", "idle"]) == [("a", 100, 3.0, 2, True), (None, 100, 13.0, 3, True)]


def test_running_totals_stream_equals_batch(spark, pieces, odd_folder):
    got = _resumed(jobs.stream_sensor_running_totals, spark, pieces)
    for name in ("sum", "avg"):
        want = getattr(sensors, f"sensor_running_{name}")(spark, odd_folder)
        cols = ["seq", "id", f"running_{name}"]
        assert_rows_equal(rows_of(got, cols), rows_of(want, cols))


def test_sensor_alert_stream_equals_batch(spark, pieces, odd_folder):
    got = _resumed(jobs.stream_sensor_alerts, spark, pieces)
    for kind, job, seq, at in [
        ("jump", sensors.jump_alert, "seq", "timestamp_seconds(ts)"),
        ("deadband", sensors.deadband_alert, "seq", "timestamp_seconds(ts)"),
        ("rising", sensors.rising_alert, "start_seq", "timestamp_seconds(alert_ts)"),
        ("rising_arrival", sensors.rising_alert_processing_time, "start_seq", "alert_at"),
        ("rising_watermark", sensors.rising_alert_watermark, "start_seq", "timestamp_seconds(alert_ts)"),
    ]:
        want = job(spark, odd_folder).selectExpr("id", seq, at)
        assert_rows_equal(rows_of(got.filter(got.kind == kind), ["id", "seq", "alert_at"]), rows_of(want))


def test_state_table_holds_one_row_per_key(spark, pieces):
    root = tempfile.mkdtemp(prefix="table-")
    os.makedirs(f"{root}/ad_click_log.parquet")
    for i in range(4):
        shutil.copy(pieces["ad_click_log"][i], f"{root}/ad_click_log.parquet/{i}.parquet")
        live = jobs.stream_ad_clicks(spark, root, work=f"{root}/work")
    keys = live.select("province", "ad_id").distinct().count()
    assert live.count() == keys
    assert spark.read.parquet(f"{root}/work/table").count() <= 2 * keys  # the current and the last version of each part


def test_half_written_batch_can_be_retried(spark, tmp_path):
    path, rows = str(tmp_path / "table"), lambda n: spark.range(20).selectExpr("id", f"id * {n} AS n")
    runner.merge_rows(rows(1), ["id"], path, 0)
    runner.merge_rows(rows(2).where("id < 10"), ["id"], path, 1)
    runner.merge_rows(rows(3).where("id < 15"), ["id"], path, 1)  # the retry replaces what the first attempt wrote
    assert rows_of(runner.read_table_rows(spark, path, rows(1).schema)) == rows_of(rows(3).where("id < 15").union(rows(1).where("id >= 15")))


@pytest.mark.parametrize("order", [(0, 1, 2, 3), LATE])
def test_topic_ranges_stay_small_and_lose_nothing(spark, pieces, odd_folder, order):
    root = tempfile.mkdtemp(prefix="topic-")
    os.makedirs(f"{root}/topic_records.parquet")
    for n, i in enumerate([*order, *order]):  # every file is delivered twice
        landed = shutil.copy(pieces["topic_records"][i], f"{root}/topic_records.parquet/{n}.parquet")
        os.utime(landed, (time.time(), 1_000_000_000 + n))
    got = jobs.kafka_topic_ingest(spark, root, work=f"{root}/work", max_files_per_trigger=1)
    records = read_table(spark, odd_folder, "topic_records").select("topic", "partition", "offset").distinct()
    assert_rows_equal(rows_of(got, records.columns), rows_of(records))
    ranges = runner.read_table_rows(spark, f"{root}/work/ranges", records.drop("offset").schema)
    assert ranges.count() == records.select("topic", "partition").distinct().count()


def test_words_of_landed_text_files(spark, tmp_path):
    lines = ["one two two", "", " three"]  # made-up text
    (tmp_path / "texts").mkdir()
    (tmp_path / "texts" / "a.txt").write_text("\n".join(lines) + "\n")
    count = lambda: jobs.stream_word_count(spark, "", str(tmp_path / "work"), lines=stream_lines(spark, str(tmp_path / "texts")))
    assert rows_of(count()) == [("", 2), ("one", 1), ("three", 1), ("two", 2)]
    (tmp_path / "texts" / "b.txt").write_text("two\n")
    assert rows_of(count()) == [("", 2), ("one", 1), ("three", 1), ("two", 3)]
    assert [row.value for row in scan_text(spark, str(tmp_path / "texts" / "a.txt")).collect()] == lines
