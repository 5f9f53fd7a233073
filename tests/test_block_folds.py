"""Rules folded in blocks give what one pass over each key gives, for any block width and with one hot key."""

import datetime
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import _sorted, assert_rows_equal, rows_of
from tests.test_sensors import model_deadband, model_held
from tidemark.operators import block_folds, recurrences
from tidemark.operators.block_folds import DeadBand, HeldRise
from tidemark.operators.idle import tumbling_idle_flush

START = datetime.datetime(2026, 6, 1)


def made_up_readings(n=1500):
    """Readings of 20 made-up sensors, one of which sends a third of them; some come late, some sensors fall silent."""
    rng, rows, arrived = random.Random(7), [], 0
    for seq in range(0, 3 * n, 3):
        arrived += rng.choice([0, 1, 1, 2, 90 if rng.random() < 0.05 else 1])
        sensor = "hot" if rng.random() < 0.34 else f"s{rng.randrange(19)}"
        late = rng.choice([0] * 9 + [rng.randrange(30)])
        rows.append((seq, sensor, 1000 + arrived - late, float(rng.randrange(40)), START + datetime.timedelta(seconds=arrived)))
    return pd.DataFrame(rows, columns=["seq", "id", "ts", "value", "arrived_at"])


def plain_idle_windows(frame, size=5, delay=3, idle=pd.Timedelta(seconds=50)):
    closed = []
    for sensor, rows in frame.groupby("id"):
        windows, high, mark, last = {}, None, None, None

        def close(upto, how, at):
            for start in [x for x in windows if x + size <= upto]:
                closed.append((sensor, start, start + size, *windows.pop(start), how, at))

        for row in rows.itertuples():
            if last is not None and row.arrived_at - last > idle:
                mark = max(mark, high + size)
                close(mark, "idle", last + idle)
            start = row.ts - row.ts % size
            if mark is None or start + size > mark:
                total, n = windows.get(start, (0.0, 0))
                windows[start] = (total + row.value, n + 1)
            high = max(high or row.ts, row.ts)
            mark = max(mark or high - delay, high - delay)
            close(mark, "watermark", row.arrived_at)
            last = row.arrived_at
        close(float("inf"), "idle", last + idle)
    return _sorted([(*x[:-1], x[-1].to_pydatetime()) for x in closed])


@pytest.mark.parametrize("span", [10, 400, 1 << 20])
def test_alerts_do_not_depend_on_the_block_width(spark, span):
    frame = made_up_readings()
    df = spark.createDataFrame(frame).repartition(5)
    assert_rows_equal(rows_of(recurrences.deadband_alert(df, ["id"], span)), _sorted(model_deadband(frame)))
    assert_rows_equal(rows_of(recurrences.rising_alert_watermark(df, ["id"], span)), _sorted(model_held(frame, "ts", 10, 2)))
    held = model_held(frame, "arrived_at", pd.Timedelta(seconds=10), pd.Timedelta(0))
    held = _sorted([(sensor, at.to_pydatetime(), seq) for sensor, at, seq in held])
    assert_rows_equal(rows_of(recurrences.rising_alert_processing_time(df, ["id"], span)), held)


@pytest.mark.parametrize("span", [30, 1 << 20])
def test_idle_windows_equal_one_pass_without_python_in_the_plan(spark, span):
    frame = made_up_readings()
    windows = tumbling_idle_flush(spark.createDataFrame(frame).repartition(5), ["id"], span)
    assert_rows_equal(rows_of(windows), plain_idle_windows(frame))
    plan = windows._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan and "InArrow" not in plan


def test_summaries_lead_where_the_rows_lead():
    rng = random.Random(1)
    for _ in range(3000):
        n, top, high, rows = rng.randint(1, 14), rng.choice([3, 6, 30]), -99, []
        for i in range(n):
            time = 3 * i - rng.choice([0, 0, 0, rng.randint(0, 9)])
            high = max(high, time)
            rows.append((float(rng.randint(-1, top)), time, high, i))
        cuts = sorted({0, n, *(rng.randint(1, n) for _ in range(4))})
        for rule in (DeadBand(rng.choice([0, 1, 2, 10])), HeldRise(rng.choice([0, 2, 5]))):
            state, found = rule.start, []
            for low, end in zip(cuts, cuts[1:]):
                found += rule.fold(iter(rows[low:end]), state)
                state = rule.advance(rule.summarize(iter(rows[low:end])), state)
            assert found == list(rule.fold(iter(rows), rule.start))


@pytest.mark.parametrize("span", [10, 1 << 20])
def test_user_fold_keeps_the_order_of_rows(spark, monkeypatch, span):
    monkeypatch.setattr(block_folds, "FAN_IN", 7)
    frame = made_up_readings()
    got = block_folds.merge_in_order(spark.createDataFrame(frame).repartition(5), ["id"], "seq", ["seq"], list,
                                     lambda a, b: a + b, lambda x: (x,), "seqs array<long>", span)
    assert {row.id: row.seqs for row in got.collect()} == {sensor: rows["seq"].tolist() for sensor, rows in frame.groupby("id")}


def test_alerts_of_an_empty_table(spark):
    empty = spark.createDataFrame(made_up_readings(1)).limit(0)
    for alerts in (recurrences.deadband_alert, recurrences.rising_alert_watermark, tumbling_idle_flush):
        assert alerts(empty, ["id"], 10).collect() == []


def test_idle_windows_are_closed_without_joins(spark):
    frame = pd.DataFrame({"seq": [1, 2], "id": "a", "ts": [1, 9], "value": 1.0, "arrived_at": pd.to_datetime([1, 9], unit="s")})
    windows = tumbling_idle_flush(spark.createDataFrame(frame), ["id"], 10)
    assert "Join" not in windows._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("span", [10, 1 << 20])
def test_held_rises_of_a_sensor_without_id_and_of_repeated_rows(spark, span):
    frame = made_up_readings(300)
    named = spark.createDataFrame(pd.concat([frame, frame[frame["id"] == "s1"]]))
    unnamed = named.withColumn("id", F.expr("nullif(id, 'hot')"))
    for alerts in (recurrences.rising_alert_watermark, recurrences.rising_alert_processing_time):
        want = [("hot" if sensor is None else sensor, *alert) for sensor, *alert in rows_of(alerts(unnamed, ["id"], span))]
        assert_rows_equal(rows_of(alerts(named, ["id"], span)), _sorted(want))
        assert any(sensor == "hot" for sensor, *_ in want)


def test_held_rises_are_summarised_without_moving_the_rows_again(spark):
    alerts = recurrences.rising_alert_processing_time(spark.createDataFrame(made_up_readings(10)), ["id"], 10)
    plan = alerts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 2  # the summaries, and the rows with the states that enter their blocks
