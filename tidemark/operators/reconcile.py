"""Two-input matching of payments and receipts on a shared id.

The matcher walks each id's rows from both sides in time order (ties:
payments first, then arrival).  At most one row waits: a row from the other
side matches it and both are consumed; a row from the same side replaces it;
with nothing waiting the row waits.

That walk has a closed form.  Cut the id's sequence into *runs*, starting a
new run whenever a row has the same side as the row before it.  Inside a run
the sides alternate, the run's first row always ends up waiting alone, and
rows 1-2, 3-4, ... of the run match.  So a row whose side differs from that of
its run's first row matches the row just before it.  Runs come from block
scans, so no id, however frequent, is confined to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import scan
from tidemark.operators.sets import connect_tagged


def reconcile_pairs(payments: DataFrame, receipts: DataFrame, key: str, time: str, span: int,
                    seq: str = "seq") -> DataFrame:
    """Matched (payment, receipt) pairs, one row per match.

    ``payments`` and ``receipts`` must each have ``key``, ``time`` and ``seq``;
    their other columns come through prefixed ``pay_`` and ``receipt_``.  Rows
    without an id match nothing.
    """
    pay_cols = [c for c in payments.columns if c not in (key,)]
    rec_cols = [c for c in receipts.columns if c not in (key,)]
    p = payments.select(key, F.lit(0).alias("_side"), F.col(time).alias("_t"), F.col(seq).alias("_s"),
                        F.struct(*[F.col(c) for c in pay_cols]).alias("_pay"),
                        F.lit(None).cast(receipts.select(F.struct(*rec_cols)).schema[0].dataType).alias("_rec"))
    r = receipts.select(key, F.lit(1).alias("_side"), F.col(time).alias("_t"), F.col(seq).alias("_s"),
                        F.lit(None).cast(payments.select(F.struct(*pay_cols)).schema[0].dataType).alias("_pay"),
                        F.struct(*[F.col(c) for c in rec_cols]).alias("_rec"))
    both = p.unionByName(r).where(F.col(key).isNotNull())
    order = ["_t", "_side", "_s"]
    prev = scan.with_neighbors(both, [key], order, ["_side", "_pay", "_rec"], [-1], span)
    starts = F.col("_side_m1").isNull() | (F.col("_side_m1") == F.col("_side"))
    latest_start = F.when(starts, F.struct(*order))
    runs = scan.running_aggregate(prev, [key], order, latest_start, "max", "_run_start", span)
    matched = runs.filter(F.col("_run_start._side") != F.col("_side"))
    pay = F.when(F.col("_side") == 0, F.col("_pay")).otherwise(F.col("_pay_m1"))
    rec = F.when(F.col("_side") == 1, F.col("_rec")).otherwise(F.col("_rec_m1"))
    return matched.select(
        key,
        *[pay[c].alias(f"pay_{c}") for c in pay_cols],
        *[rec[c].alias(f"receipt_{c}") for c in rec_cols],
    )


def reconcile_unmatched(payments: DataFrame, receipts: DataFrame, key: str,
                        sides: tuple[str, str] = ("payment", "receipt")) -> DataFrame:
    """Rows of either side whose id never appears on the other side (time plays no part)."""
    pay_keys = payments.select(key).distinct()
    rec_keys = receipts.select(key).distinct()
    lonely_pay = payments.join(rec_keys, key, "left_anti")
    lonely_rec = receipts.join(pay_keys, key, "left_anti")
    return connect_tagged(lonely_pay, lonely_rec, sides)
