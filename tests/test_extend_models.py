"""User-logic jobs, idle flushing and learned scores."""

from __future__ import annotations

import datetime
import math

import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tests.conftest import assert_rows_equal, rows_of
from tidemark.operators.idle import tumbling_idle_flush
from tidemark.plans import extend, models, orders, security, sensors
from tidemark.sources import read_table


def test_match_sequence_agrees_with_dedicated_jobs(spark, odd_folder):
    m = extend.match_sequence(spark, odd_folder)
    logins = m.filter("pattern = 'login_fail_twice' AND status = 'match'")
    assert sorted(r.first_seq for r in logins.collect()) == sorted(
        r.first_seq for r in security.login_failure_alerts(spark, odd_folder).collect())
    paid = m.filter("pattern = 'order_create_pay' AND status = 'match'")
    assert sorted(r.first_seq for r in paid.collect()) == sorted(
        r.create_seq for r in orders.orders_paid_in_time(spark, odd_folder).collect())
    hot = m.filter("pattern = 'sensor_hot_three' AND status = 'timeout'")
    assert hot.count() == sensors.hot_readings_timeouts(spark, odd_folder).count()


def test_sink_labelled_rerun_replaces(spark, small_folder, tmp_path):
    path = str(tmp_path / "labelled")
    first = extend.sink_labelled(spark, small_folder, path=path).count()
    again = extend.sink_labelled(spark, small_folder, path=path)
    assert again.count() == first
    assert {r.label for r in again.select("label").distinct().collect()} == {"fail"}


def test_idle_flush_closes_quiet_sensor(spark):
    base = pd.Timestamp("2026-06-01", tz="UTC").to_pydatetime()
    # made-up readings: sensor a sends ts 1, 2, 7 then goes quiet; b keeps sending
    rows = [
        (1, "a", 1, 1.0, base + datetime.timedelta(seconds=1)),
        (2, "a", 2, 2.0, base + datetime.timedelta(seconds=2)),
        (3, "a", 7, 3.0, base + datetime.timedelta(seconds=7)),
        (4, "a", 3, 4.0, base + datetime.timedelta(seconds=8)),
        (5, "a", 200, 5.0, base + datetime.timedelta(seconds=200)),
    ]
    df = spark.createDataFrame(rows, "seq long, id string, ts long, value double, arrived_at timestamp")
    got = {(r.window_start, r.closed_by): (r.total, r.readings) for r in tumbling_idle_flush(df, ["id"], span=3).collect()}
    # [0,5) closes when ts 7 arrives (watermark 4 < 5): stays open, then ts 3 joins it; silence after
    # arrival 8 pushes the watermark to 7 + 5 and closes [0,5) and [5,10) as idle.
    assert got[(0, "idle")] == (7.0, 3)
    assert got[(5, "idle")] == (3.0, 1)
    assert got[(200, "idle")] == (5.0, 1)


def test_payment_model_beats_base_rate_on_later_orders(spark, folder):
    attempts = models.order_attempts(orders.order_log(spark, folder))
    attempts = models.with_recent_receipts(attempts, read_table(spark, folder, "receipt_log")).checkpoint()
    cutoff = int(attempts.approxQuantile("created_at", [0.8], 0.001)[0])
    model, _ = models.fit_payment_model(attempts, cutoff)
    scored = model.transform(attempts.where(F.col("created_at") > cutoff)).select("label", vector_to_array("probability")[1]).collect()
    base = attempts.where(F.col("created_at") + 900 <= cutoff).agg(F.avg("label")).first()[0]
    loss = lambda pairs: -sum(math.log(p if y else 1 - p) for y, p in pairs) / len(scored)
    assert loss(scored) <= loss((y, base) for y, _ in scored) + 0.01


def test_open_orders_are_scored(spark, folder):
    attempts = models.order_attempts(orders.order_log(spark, folder)).toPandas()
    for as_of in (None, int(attempts["created_at"].quantile(0.9))):
        now = as_of or attempts["created_at"].max()
        still_open = attempts[(attempts["created_at"] > now - 900) & (attempts["created_at"] <= now) & ~(attempts["paid_at"] <= now)]
        found = models.order_payment_model(spark, folder, as_of=as_of).toPandas()
        assert sorted(found["create_seq"]) == sorted(still_open["create_seq"])
        assert found["p_paid_in_time"].between(0, 1).all()


def test_recent_receipts_come_before_the_order(spark):
    attempts = spark.createDataFrame([(1, 900), (2, 1799), (3, 1800), (4, None)], "order_id long, created_at long")
    receipts = spark.createDataFrame([(0,), (899,), (900,), (None,)], "event_time long")
    found = {row.order_id: round(math.expm1(row.recent_receipts)) for row in models.with_recent_receipts(attempts, receipts).collect()}
    assert found == {1: 2, 2: 2, 3: 1, 4: 0}


def test_anomaly_scores_flag_spikes(spark):
    # made-up history around 50 and a current window with two spikes
    history = [(i, "s", i, 50.0 + (i % 5) * 0.5) for i in range(200)]
    current = [(1000, "s", 1000, 50.5), (1001, "s", 1001, 95.0), (1002, "s", 1002, 51.0), (1003, "s", 1003, 3.0)]
    schema = "seq long, id string, ts long, value double"
    flagged = models.anomaly_scores(spark.createDataFrame(history, schema), spark.createDataFrame(current, schema),
                                    ["id"], "value")
    assert sorted(r.seq for r in flagged.collect()) == [1001, 1003]


def test_login_risk_scores_bounded(spark, folder):
    scores = models.login_risk_scores(spark, folder).toPandas()
    assert scores["risk_score"].between(0, 1).all()
    assert scores["user_id"].is_unique
    top = scores.sort_values("alert_pairs").iloc[-1]
    assert top["risk_score"] >= scores["risk_score"].median()


def test_users_who_failed_before_score_higher(spark):
    """Made-up logins: every third user fails twice in a row now and then, in both halves of the log."""
    rows = []
    for user in range(60):
        for day in range(10):
            kinds = ["fail", "fail"] if user % 3 == 0 and (user + day) % 2 else ["success", "success"]
            rows += [(len(rows) + i, user, f"10.0.0.{user}", kind, day * 86_400 + user * 100 + i) for i, kind in enumerate(kinds)]
    logins = spark.createDataFrame(rows, "seq long, user_id long, ip string, event_type string, event_time long")
    scores = {row.user_id: row.risk_score for row in models.risk_scores(logins).collect()}
    assert len(scores) == 60
    assert min(scores[u] for u in range(0, 60, 3)) > 0.5 > max(scores[u] for u in range(60) if u % 3)
    assert models.risk_scores(logins.limit(0)).collect() == []
