"""Sensor jobs against SQL statements and row-at-a-time models."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from tests.conftest import _sorted, assert_rows_equal, assert_same, duck, rows_of
from tidemark.plans import sensors

CASES = [
    ("drop_sensor1", sensors.DROP_SENSOR1_SQL),
    ("drop_sensor1_prefix", sensors.DROP_SENSOR1_PREFIX_SQL),
    ("split_by_threshold", sensors.SPLIT_BY_THRESHOLD_SQL),
    ("keyed_reduce", sensors.KEYED_REDUCE_SQL),
    ("keyed_min_max", sensors.KEYED_MIN_MAX_SQL),
    ("keyed_min_max_by", sensors.KEYED_MIN_MAX_BY_SQL),
    ("udaf_aggregate", sensors.UDAF_AGGREGATE_SQL),
    ("sensor_dedup_first", sensors.SENSOR_DEDUP_FIRST_SQL),
    ("sensor_top3", sensors.SENSOR_TOP3_SQL),
    ("sensor_running_sum", sensors.SENSOR_RUNNING_SUM_SQL),
    ("sensor_running_avg", sensors.SENSOR_RUNNING_AVG_SQL),
    ("sensor_running_top3", sensors.SENSOR_RUNNING_TOP3_SQL),
    ("jump_alert", sensors.JUMP_ALERT_SQL),
    ("sensor_largest_rise", sensors.SENSOR_LARGEST_RISE_SQL),
    ("tumbling_sum", sensors.TUMBLING_SUM_SQL),
    ("hot_readings_within", sensors.HOT_READINGS_WITHIN_SQL),
    ("hot_readings", sensors.HOT_READINGS_SQL),
    ("hot_readings_timeouts", sensors.HOT_READINGS_TIMEOUTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["folder", "odd_folder"])
def test_matches_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    df = getattr(sensors, name)(spark, folder)
    assert_same(df, duck(folder), sql)


def _valid(folder: str) -> pd.DataFrame:
    frame = pd.read_parquet(f"{folder}/sensor_readings.parquet")
    frame = frame[frame["value"].notna() & ~frame["value"].isna()]
    return frame.sort_values("seq")


def model_deadband(frame: pd.DataFrame, threshold: float = 10.0) -> list[tuple]:
    out = []
    for sid, g in frame.groupby("id"):
        base = None
        for r in g.itertuples():
            if base is None:
                base = r.value
            elif abs(r.value - base) > threshold:
                out.append((r.seq, sid, r.ts, r.value, base))
                base = r.value
    return out


def model_rising(frame: pd.DataFrame, duration: int = 5) -> list[tuple]:
    out = []
    for sid, g in frame.groupby("id"):
        stored, deadline, start, high = 0.0, None, None, None
        for r in g.itertuples():
            high = r.ts if high is None else max(high, r.ts)
            if deadline is not None and high > deadline:
                out.append((sid, deadline, start))
                deadline = None
            if r.value > stored:
                if deadline is None:
                    deadline, start = r.ts + duration, r.seq
            else:
                deadline = None
            stored = r.value
        if deadline is not None:
            out.append((sid, deadline, start))
    return out


def model_held(frame: pd.DataFrame, clock: str, duration, lag) -> list[tuple]:
    out = []
    for sid, g in frame.groupby("id"):
        stored, deadline, start, high = 0.0, None, None, None
        for r in g.itertuples():
            t = getattr(r, clock)
            high = t if high is None else max(high, t)
            if deadline is not None and deadline < high - lag:
                out.append((sid, deadline, start))
                deadline = None
            if r.value > stored:
                if deadline is None:
                    deadline, start = t - lag + duration, r.seq
                stored = r.value
            elif r.value < stored and deadline is not None:
                deadline = None
                stored = r.value
        if deadline is not None:
            out.append((sid, deadline, start))
    return out


@pytest.mark.parametrize("which", ["folder", "odd_folder"])
def test_deadband_matches_model(spark, request, which):
    folder = request.getfixturevalue(which)
    got = rows_of(sensors.deadband_alert(spark, folder), ["seq", "id", "ts", "value", "baseline"])
    want = _sorted(model_deadband(_valid(folder)))
    assert_rows_equal(got, want)


@pytest.mark.parametrize("which", ["folder", "odd_folder"])
def test_rising_alert_matches_model(spark, request, which):
    folder = request.getfixturevalue(which)
    got = rows_of(sensors.rising_alert(spark, folder), ["id", "alert_ts", "start_seq"])
    assert_rows_equal(got, _sorted(model_rising(_valid(folder))))
    assert got


@pytest.mark.parametrize("which", ["folder", "odd_folder"])
def test_rising_alert_watermark_matches_model(spark, request, which):
    folder = request.getfixturevalue(which)
    got = rows_of(sensors.rising_alert_watermark(spark, folder), ["id", "alert_ts", "start_seq"])
    assert_rows_equal(got, _sorted(model_held(_valid(folder), "ts", 10, 2)))


@pytest.mark.parametrize("which", ["folder", "odd_folder"])
def test_rising_alert_processing_time_matches_model(spark, request, which):
    folder = request.getfixturevalue(which)
    df = sensors.rising_alert_processing_time(spark, folder)
    got = sorted(((r.id, pd.Timestamp(r.alert_at).tz_localize(None) if pd.Timestamp(r.alert_at).tzinfo is None
                   else pd.Timestamp(r.alert_at).tz_convert(None), r.start_seq) for r in df.collect()), key=repr)
    frame = _valid(folder)
    frame["arrived_at"] = pd.to_datetime(frame["arrived_at"], utc=True).dt.tz_convert(None)
    want = sorted(model_held(frame, "arrived_at", pd.Timedelta(seconds=10), pd.Timedelta(0)), key=repr)
    assert got == want


def test_quantiles_within_rank_error(spark, folder):
    got = {r.id: r for r in sensors.approx_sensor_quantiles(spark, folder).collect()}
    frame = _valid(folder)
    for sid, g in frame.groupby("id"):
        values = sorted(g["value"].tolist())
        n = len(values)
        row = got[sid]
        assert row.readings == n
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, row.p50), (0.95, row.p95)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - slack <= target <= hi + slack


def test_rollup_counts(spark, folder):
    roll = {r.id: r for r in sensors.sensor_alert_rollup(spark, folder).collect()}
    jumps = sensors.jump_alert(spark, folder).groupBy("id").count().collect()
    for r in jumps:
        assert roll[r.id].jump_alerts == r["count"]
    assert sum(r.readings for r in roll.values()) == len(_valid(folder))
