"""Physical plans: built-in jobs stay in the JVM, scans are pruned and filtered at the source."""

from __future__ import annotations

import pytest

from tidemark.plans import ingest, orders, security, sensors, traffic

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

JVM_ONLY = [
    traffic.app_channel_counts, traffic.page_views, traffic.unique_visitors, traffic.word_count,
    traffic.running_word_count, traffic.running_ad_clicks, traffic.running_unique_visitors, traffic.hourly_pv_uv,
    traffic.hourly_top_items, traffic.hourly_ad_clicks_by_province, traffic.daily_app_channel_counts,
    traffic.approx_unique_visitors, sensors.keyed_reduce, sensors.keyed_min_max, sensors.keyed_min_max_by,
    sensors.sensor_dedup_first, sensors.sensor_top3, sensors.sensor_running_sum, sensors.sensor_running_avg,
    sensors.sensor_running_top3,
    sensors.jump_alert, sensors.tumbling_sum, sensors.hot_readings_within, sensors.hot_readings_timeouts,
    sensors.approx_sensor_quantiles, orders.orders_paid_in_time, orders.order_timeouts,
    orders.reconcile_payments, orders.reconcile_unmatched, orders.order_settlement_status,
    security.login_failure_alerts, security.render_alert_text, security.drop_late_logins,
    ingest.parse_sensor_lines, ingest.topic_sensor_readings, ingest.union_all, ingest.udtf_process,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_in_builtin_jobs(spark, small_folder, job):
    plan = plan_of(job(spark, small_folder))
    assert not [node for node in PYTHON_NODES if node in plan]


def test_page_views_scan_is_pruned_and_filtered(spark, small_folder):
    plan = plan_of(traffic.page_views(spark, small_folder))
    assert "ReadSchema: struct<behavior:string>" in plan
    assert "EqualTo(behavior,pv)" in plan


def test_sensor_scan_prunes_columns(spark, small_folder):
    plan = plan_of(sensors.sensor_running_sum(spark, small_folder))
    assert "arrived_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_running_scans_are_not_single_partition_over_rows(spark, small_folder):
    plan = plan_of(traffic.running_unique_visitors(spark, small_folder))
    # the only single-partition exchange feeds the window over block totals, after an aggregate
    for part in plan.split("Exchange SinglePartition")[1:]:
        assert "HashAggregate" in part.split("Exchange")[0]


def test_split_writes_two_route_folders(spark, small_folder):
    import glob

    from tidemark.session import checkpoint_root

    sensors.split_by_threshold(spark, small_folder).count()
    root = checkpoint_root(spark).removeprefix("file:")
    routes = {p.rsplit("=", 1)[1] for p in glob.glob(f"{root}/split_by_threshold-*/routes/output=*")}
    assert routes == {"main", "low_temp"}
