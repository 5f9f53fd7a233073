"""Block-wise scans equal plain ordered computations for any block width."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from tidemark.operators import running, scan, topk


def _random_rows(seed: int, n: int = 300):
    rnd = random.Random(seed)
    # made-up readings: one hot key with about a third of the rows, others sparse
    keys = ["hot"] * 3 + [f"k{i}" for i in range(6)]
    return [(i * 7 + rnd.randint(0, 3) * 0, rnd.choice(keys), rnd.randint(0, 50), float(rnd.randint(0, 40)))
            for i in range(1, n + 1)]


@pytest.mark.parametrize("seed,span", [(1, 1), (2, 5), (3, 37), (4, 10_000)])
def test_scans_match_pandas(spark, seed, span):
    rows = _random_rows(seed)
    df = spark.createDataFrame(rows, "seq long, id string, ts long, value double")
    frame = pd.DataFrame(rows, columns=["seq", "id", "ts", "value"]).sort_values("seq")
    want_sum = frame.groupby("id")["value"].cumsum()
    want_max = frame.groupby("id")["ts"].cummax()
    got = running.running_sum(df, ["id"], "value", "s", span)
    got = scan.running_aggregate(got, ["id"], ["seq"], "ts", "max", "m", span).toPandas().set_index("seq")
    assert (got.loc[frame["seq"], "s"].to_numpy() == want_sum.to_numpy()).all()
    assert (got.loc[frame["seq"], "m"].to_numpy() == want_max.to_numpy()).all()
    ordinals = scan.keyed_ordinal(df, ["id"], ["seq"], "o", span).toPandas().set_index("seq")
    want_ord = frame.groupby("id").cumcount() + 1
    assert (ordinals.loc[frame["seq"], "o"].to_numpy() == want_ord.to_numpy()).all()
    tops = topk.running_top_k(df, ["id"], "value", 3, span).toPandas().set_index("seq")
    for sid, g in frame.groupby("id"):
        seen: list[float] = []
        for r in g.itertuples():
            seen = sorted(seen + [r.value], reverse=True)[:3]
            assert list(tops.loc[r.seq, "top"]) == seen
    distinct = running.running_distinct(df, "id", "u", span).toPandas().set_index("seq")
    first_seen = set()
    for r in frame.itertuples():
        first_seen.add(r.id)
        assert distinct.loc[r.seq, "u"] == len(first_seen)


@pytest.mark.parametrize("span", [1, 5, 37, 10_000])
def test_neighbours_match_pandas(spark, span):
    rows = _random_rows(span)
    df = spark.createDataFrame(rows, "seq long, id string, ts long, value double")
    got = scan.with_neighbors(df, ["id"], ["seq"], ["seq"], [-2, 1, 3], span).toPandas().set_index("seq").sort_index()
    order = pd.DataFrame(rows, columns=["seq", "id", "ts", "value"]).set_index("seq", drop=False)
    for name, shift in (("seq_m2", 2), ("seq_1", -1), ("seq_3", -3)):
        want = order.groupby("id")["seq"].shift(shift)
        pd.testing.assert_series_equal(got[name], want, check_names=False, check_dtype=False)


def test_far_off_times_keep_blocks_narrow(spark):
    times = spark.range(10_000).union(spark.createDataFrame([(10**12,), (-(10**12),)], "id long"))
    span = scan.block_span(times, "id", rows_per_block=100)
    assert times.groupBy(scan.block_of("id", span)).count().agg({"count": "max"}).first()[0] <= 200


def test_running_aggregates_move_rows_once(spark):
    rows = spark.range(50).selectExpr("id % 3 AS k", "id AS seq", "id * 7 % 11 AS v")
    plan = scan.running_aggregate(rows, ["k"], ["seq"], "v", "max", "high", 10)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan


@pytest.mark.parametrize("span", [2, 10_000])
def test_running_top_k_of_unnamed_sensors_and_repeated_rows(spark, span):
    rows = [(1, None, 5.0), (1, None, 5.0), (2, "a", -1.0), (3, None, 7.0), (4, "a", float("-inf")), (5, None, 5.0), (6, None, 6.0)]
    df = spark.createDataFrame(rows, "seq long, id string, value double")
    tops = [(r.seq, r.id, r.top) for r in topk.running_top_k(df, ["id"], "value", 3, span).orderBy("seq", "top").collect()]
    assert tops == [(1, None, [5]), (1, None, [5, 5]), (2, "a", [-1]), (3, None, [7, 5, 5]), (4, "a", [-1, float("-inf")]),
                    (5, None, [7, 5, 5]), (6, None, [7, 6, 5])]
    assert topk.running_top_k(df.limit(0), ["id"], "value", 3, span).collect() == []
