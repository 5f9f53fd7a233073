"""Traffic and marketing jobs against SQL statements of the same results."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same, duck, rows_of
from tidemark.plans import traffic

CASES = [
    ("ad_clicks_by_province", traffic.AD_CLICKS_BY_PROVINCE_SQL),
    ("app_channel_counts", traffic.APP_CHANNEL_COUNTS_SQL),
    ("page_views", traffic.PAGE_VIEWS_SQL),
    ("unique_visitors", traffic.UNIQUE_VISITORS_SQL),
    ("filter_equals", traffic.FILTER_EQUALS_SQL),
    ("project_key", traffic.PROJECT_KEY_SQL),
    ("explode_tokens", traffic.EXPLODE_TOKENS_SQL),
    ("word_count", traffic.WORD_COUNT_SQL),
    ("running_word_count", traffic.RUNNING_WORD_COUNT_SQL),
    ("running_ad_clicks", traffic.RUNNING_AD_CLICKS_SQL),
    ("running_unique_visitors", traffic.RUNNING_UNIQUE_VISITORS_SQL),
    ("hourly_pv_uv", traffic.HOURLY_PV_UV_SQL),
    ("hourly_top_items", traffic.HOURLY_TOP_ITEMS_SQL),
    ("hourly_ad_clicks_by_province", traffic.HOURLY_AD_CLICKS_BY_PROVINCE_SQL),
    ("daily_app_channel_counts", traffic.DAILY_APP_CHANNEL_COUNTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["folder", "odd_folder"])
def test_matches_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    df = getattr(traffic, name)(spark, folder)
    assert_same(df, duck(folder), sql)


def test_shuffle_rows_is_balanced_and_unchanged(spark, folder):
    df = traffic.shuffle_rows(spark, folder)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sizes = df.rdd.glom().map(len).collect()
    assert len(sizes) <= n
    mean = sum(sizes) / len(sizes)
    assert max(sizes) <= 1.5 * mean
    con = duck(folder)
    assert rows_of(df) == sorted(con.sql("SELECT * FROM user_behavior").fetchall(), key=repr)


def test_approx_unique_visitors_within_error(spark, folder):
    got = {r.hour_start: r.approx_visitors for r in traffic.approx_unique_visitors(spark, folder).collect()}
    con = duck(folder)
    exact = dict(con.sql(
        "SELECT ts - ts % 3600, count(DISTINCT user_id) FROM user_behavior WHERE behavior = 'pv' GROUP BY 1"
    ).fetchall())
    assert set(got) == set(exact)
    for hour, n in exact.items():
        if n <= 100:
            assert got[hour] == n
        else:
            assert abs(got[hour] - n) <= 0.05 * n


def test_heavy_hitters_bounds(spark, folder):
    got = {r.ad_id: r.approx_clicks for r in traffic.approx_heavy_hitter_ads(spark, folder).collect()}
    con = duck(folder)
    total = con.sql("SELECT count(*) FROM ad_click_log").fetchall()[0][0]
    exact = dict(con.sql("SELECT ad_id, count(*) FROM ad_click_log GROUP BY 1").fetchall())
    for ad, n in exact.items():
        if n >= 0.01 * total:
            assert ad in got
        if n < 0.005 * total:
            assert ad not in got
    for ad, est in got.items():
        assert abs(est - exact[ad]) <= 0.001 * total
