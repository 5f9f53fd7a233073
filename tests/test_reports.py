"""Visit, conversion, retention, settlement and loading jobs against SQL and small rows."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same, duck, rows_of
from tidemark import schemas
from tidemark.plans import ingest, marketing, orders, sensors

CASES = [
    (marketing.visitor_sessions, marketing.VISITOR_SESSIONS_SQL),
    (marketing.ad_conversion_report, marketing.AD_CONVERSION_REPORT_SQL),
    (marketing.channel_retention, marketing.CHANNEL_RETENTION_SQL),
    (orders.daily_reconciliation_report, orders.DAILY_RECONCILIATION_REPORT_SQL),
    (ingest.udf_map_filter, ingest.UDF_MAP_FILTER_SQL),
    (sensors.watermark_monotonic, sensors.WATERMARK_MONOTONIC_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("which", ["folder", "odd_folder"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder), sql)


def test_visits_and_conversions_by_hand(spark, tmp_path):
    visits = [(1, 7, 1, 1, "pv", 0), (2, 7, 2, 1, "buy", 1_800), (3, 7, 1, 1, "buy", 3_601)]
    clicks = [(1, 7, 10, "p", "c", 100), (2, 7, 20, "p", "c", 1_800)]
    spark.createDataFrame(visits, schemas.USER_BEHAVIOR).write.parquet(str(tmp_path / "user_behavior.parquet"))
    spark.createDataFrame(clicks, schemas.AD_CLICK_LOG).write.parquet(str(tmp_path / "ad_click_log.parquet"))
    sessions = rows_of(marketing.visitor_sessions(spark, str(tmp_path)), ["session_start", "session_end", "items"])
    assert sessions == [(0, 1_800, 2), (3_601, 3_601, 1)]
    report = rows_of(marketing.ad_conversion_report(spark, str(tmp_path)), ["ad_id", "clicks", "purchases", "buyers"])
    assert report == [(10, 1, 0, 0), (20, 1, 2, 1)]


def test_text_logs_come_back_as_written(spark, tmp_path):
    # made-up lines with blanks, quote marks and empty fields
    lines = {"login_log": ["7,10.0.0.5,fail ,100", "7,10.0.0.5,fail ,100"], "receipt_log": ['"a,,5', " b\\,x y,6"],
             "ad_click_log": ["1,2,,City,3"], "order_log": [], "user_behavior": ["1,2,3,#pv,4"]}
    for log, text in lines.items():
        (tmp_path / "text" / log).mkdir(parents=True)
        (tmp_path / "text" / log / "part.txt").write_text("".join(f"{line}\n" for line in text))
    got = ingest.load_text_logs(spark, str(tmp_path / "text"), str(tmp_path / "tables"))
    assert rows_of(got.filter("log = 'login_log'"), ["user_id", "ip", "event_type", "event_time"]) == [
        (7, "10.0.0.5", "fail ", 100)] * 2
    assert rows_of(got.filter("log = 'receipt_log'"), ["tx_id", "pay_channel", "event_time"]) == [
        (" b\\", "x y", 6), ('"a', "", 5)]
    assert rows_of(got.filter("log = 'ad_click_log'"), ["province", "city", "tx_id"]) == [("", "City", None)]
    assert got.count() == 6


def test_visits_are_cut_without_joins(spark, tmp_path):
    rows = [(1, 7, 1, 1, "pv", 0), (2, 7, 2, 1, "buy", 1_800)]
    spark.createDataFrame(rows, schemas.USER_BEHAVIOR).write.parquet(str(tmp_path / "user_behavior.parquet"))
    plan = marketing.visitor_sessions(spark, str(tmp_path))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
