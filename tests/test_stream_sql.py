"""Streaming jobs replayed to the end against SQL statements of their final results."""

from __future__ import annotations

import tempfile

import pytest

from tests.conftest import assert_same, duck
from tidemark.plans import extend, orders
from tidemark.streaming import jobs

CASES = [
    (jobs.stream_word_count, jobs.STREAM_WORD_COUNT_SQL),
    (jobs.stream_ad_clicks, jobs.STREAM_AD_CLICKS_SQL),
    (jobs.stream_sensor_dedup, jobs.STREAM_SENSOR_DEDUP_SQL),
    (jobs.stream_reconcile_payments, jobs.STREAM_RECONCILE_PAYMENTS_SQL),
    (jobs.matched_payments, orders.RECONCILE_PAYMENTS_SQL),
    (jobs.stream_order_watch, jobs.STREAM_ORDER_WATCH_SQL),
    (jobs.ingest_sensor_lines, jobs.INGEST_SENSOR_LINES_SQL),
    (jobs.kafka_topic_ingest, jobs.KAFKA_TOPIC_INGEST_SQL),
    (jobs.order_current_state, jobs.ORDER_CURRENT_STATE_SQL),
    (jobs.sensor_latest_state, jobs.SENSOR_LATEST_STATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_sql(spark, folder, job, sql):
    df = job(spark, folder, work=tempfile.mkdtemp(prefix="sql-"))
    assert_same(df, duck(folder), sql)


def test_batch_extensions_match_sql(spark, folder):
    assert_same(extend.sink_labelled(spark, folder, path=tempfile.mkdtemp() + "/out"), duck(folder),
                extend.SINK_LABELLED_SQL)
