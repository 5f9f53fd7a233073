"""Order, payment and login jobs against SQL statements and a row-at-a-time matcher."""

from __future__ import annotations

import pandas as pd
import pytest

from tests.conftest import _sorted, assert_rows_equal, assert_same, duck, rows_of
from tidemark.plans import orders, quality, security

CASES = [
    (orders, "orders_paid_in_time", orders.ORDERS_PAID_IN_TIME_SQL),
    (orders, "order_timeouts", orders.ORDER_TIMEOUTS_SQL),
    (orders, "reconcile_payments", orders.RECONCILE_PAYMENTS_SQL),
    (orders, "reconcile_unmatched", orders.RECONCILE_UNMATCHED_SQL),
    (orders, "connect_tagged", orders.CONNECT_TAGGED_SQL),
    (orders, "order_settlement_status", orders.ORDER_SETTLEMENT_STATUS_SQL),
    (security, "login_failure_alerts", security.LOGIN_FAILURE_ALERTS_SQL),
    (security, "render_alert_text", security.RENDER_ALERT_TEXT_SQL),
    (security, "drop_late_logins", security.DROP_LATE_LOGINS_SQL),
    (security, "shared_ip_account_groups", security.SHARED_IP_ACCOUNT_GROUPS_SQL),
    (quality, "late_row_audit", quality.LATE_ROW_AUDIT_SQL),
]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("which", ["folder", "odd_folder"])
def test_matches_sql(spark, request, which, module, name, sql):
    folder = request.getfixturevalue(which)
    df = getattr(module, name)(spark, folder)
    assert_same(df, duck(folder), sql)


def model_reconcile(folder: str) -> list[tuple]:
    """Walk each id's rows, one waiting row at most, as the two-stream matcher does."""
    log = pd.read_parquet(f"{folder}/order_log.parquet")
    pays = log[log["event_type"] == "pay"]
    recs = pd.read_parquet(f"{folder}/receipt_log.parquet")
    rows = [(r.tx_id, r.event_time, 0, r.seq) for r in pays.itertuples()]
    rows += [(r.tx_id, r.event_time, 1, r.seq) for r in recs.itertuples()]
    by_id: dict = {}
    for tx, t, side, seq in rows:
        by_id.setdefault(tx, []).append((t, side, seq))
    out = []
    for tx, events in by_id.items():
        waiting = None
        for t, side, seq in sorted(events):
            if waiting is None or waiting[1] == side:
                waiting = (t, side, seq)
            else:
                pay, rec = (waiting, (t, side, seq)) if side == 1 else ((t, side, seq), waiting)
                out.append((tx, pay[2], rec[2], pay[0], rec[0]))
                waiting = None
    return out


@pytest.mark.parametrize("which", ["folder", "odd_folder"])
def test_reconcile_matches_walk(spark, request, which):
    folder = request.getfixturevalue(which)
    got = rows_of(orders.reconcile_payments(spark, folder), ["tx_id", "pay_seq", "receipt_seq", "pay_time",
                                                             "receipt_time"])
    assert_rows_equal(got, _sorted(model_reconcile(folder)))


def test_reconcile_repeat_patterns(spark):
    from tidemark.operators import reconcile

    # made-up ids: one per pattern, P = payment, R = receipt, in time order
    patterns = {"ppr": "PPR", "prr": "PRR", "pprr": "PPRR", "prpr": "PRPR", "prrp": "PRRP"}
    pays, recs = [], []
    seq = 0
    for tx, pattern in patterns.items():
        for t, side in enumerate(pattern):
            seq += 1
            (pays if side == "P" else recs).append((seq, tx, t))
    p = spark.createDataFrame(pays, "seq long, tx_id string, event_time long")
    r = spark.createDataFrame(recs, "seq long, tx_id string, event_time long")
    got = reconcile.reconcile_pairs(p, r, "tx_id", "event_time", 4).groupBy("tx_id").count().collect()
    counts = {row.tx_id: row["count"] for row in got}
    assert counts == {"ppr": 1, "prr": 1, "pprr": 1, "prpr": 2, "prrp": 2}
