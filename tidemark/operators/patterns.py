"""Fixed-length sequence patterns per key: matches, timeouts and killed attempts.

A pattern is a list of step conditions.  Rows of a key are ordered by event
time, ties by arrival (``seq``).  An attempt starts at every row meeting the
first step; step ``i`` must hold on the ``i``-th following row (strict
contiguity).  To skip rows that cannot take part -- "three readings above 30,
lower ones in between ignored" -- pass ``where``: rows are filtered first and
contiguity then applies among the remaining rows.

With a bound ``within``, every row of a match must lie less than ``within``
after the first.  The status of an attempt is

* ``match``   -- all steps hold on rows inside the bound;
* ``timeout`` -- the steps so far hold, and the next row is absent or outside
  the bound (the end of input closes every open attempt);
* ``killed``  -- a row inside the bound fails its step; no output.

Neighbouring rows are fetched by position within the key
(:func:`tidemark.operators.scan.with_neighbors`), so matches overlap freely
and a hot key is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators import scan


def match_sequence(
    df: DataFrame,
    keys: Sequence[str],
    steps: Sequence[Column],
    span: int,
    ts: str = "ts",
    seq: str = "seq",
    within: int | None = None,
    where: Column | None = None,
    payload: Sequence[str] = (),
) -> DataFrame:
    """One row per attempt with status ``match`` or ``timeout``.

    Columns: the keys; ``matched``, the number of leading steps that held
    inside the bound; ``status``; and for each step ``i`` (0-based) the
    columns ``{seq}_{i}``, ``{ts}_{i}`` and ``{p}_{i}`` for each payload
    column, null beyond the rows taken.
    """
    keys = list(keys)
    n = len(steps)
    src = df.filter(where) if where is not None else df
    flags = [f"_step{i}" for i in range(n)]
    src = src.select(*keys, seq, ts, *payload, *[F.coalesce(c, F.lit(False)).alias(f) for c, f in zip(steps, flags)])
    carried = [seq, ts, *payload, *flags]
    ahead = scan.with_neighbors(src, keys, [ts, seq], carried, list(range(1, n)), span)
    ahead = ahead.filter(F.col(flags[0]))

    def col(name: str, i: int) -> Column:
        return F.col(name) if i == 0 else F.col(f"{name}_{i}")

    def inside(i: int) -> Column:
        present = col(seq, i).isNotNull()
        if within is None:
            return present
        return present & ((col(ts, i) - F.col(ts)) < F.lit(within))

    # matched = number of consecutive steps holding inside the bound; killed if
    # the first failing step lies inside the bound.
    matched = F.lit(n)
    status = F.lit("match")
    for i in range(n - 1, 0, -1):
        ok = inside(i) & col(flags[i], i)
        matched = F.when(ok, matched).otherwise(F.lit(i))
        status = F.when(ok, status).otherwise(F.when(inside(i), F.lit("killed")).otherwise(F.lit("timeout")))
    out = ahead.withColumn("matched", matched).withColumn("status", status).filter(F.col("status") != "killed")
    cols = [*keys, "matched", "status"]
    for i in range(n):
        for c in [seq, ts, *payload]:
            cols.append(F.when(F.col("matched") > i, col(c, i)).alias(f"{c}_{i}"))
    return out.select(*cols)


def consecutive_pairs(df: DataFrame, keys: Sequence[str], condition: Column, within: int, span: int,
                      ts: str, seq: str = "seq") -> DataFrame:
    """Pairs of adjacent rows (all rows take part in adjacency) both meeting ``condition``, less than ``within`` apart."""
    m = match_sequence(df, keys, [condition, condition], span, ts=ts, seq=seq, within=within)
    return m.filter(F.col("status") == "match")
