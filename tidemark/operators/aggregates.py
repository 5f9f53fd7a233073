"""Keyed aggregations: counts, folds, extremes and user aggregates.

All of them aggregate with Spark's two-phase hash aggregate, so a hot key is
pre-aggregated inside every map task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.tokens import split_tokens


def count_by(df: DataFrame, keys: Sequence[str], out: str = "n") -> DataFrame:
    """Number of rows per distinct ``keys`` (nulls form their own group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def word_count(df: DataFrame, col: str = "line", sep: str = " ", word: str = "word", out: str = "n") -> DataFrame:
    """Occurrences of each token of ``col`` split at ``sep`` (case-sensitive, exact strings)."""
    return (
        df.select(F.explode(split_tokens(col, sep)).alias(word))
        .groupBy(word)
        .agg(F.count(F.lit(1)).alias(out))
    )


def count_rows(df: DataFrame, out: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(out))


def count_distinct_exact(df: DataFrame, col: str, out: str) -> DataFrame:
    """Exact number of distinct non-null ``col`` values, as one row.

    Written as distinct-then-count so the distinct step is a partial hash
    aggregate on every map task rather than one task collecting all values.
    """
    return df.select(col).where(F.col(col).isNotNull()).distinct().agg(F.count(F.lit(1)).alias(out))


def keyed_reduce(df: DataFrame, keys: Sequence[str], col: str, seq: str = "seq") -> DataFrame:
    """Sum of ``col`` per key (a fold with addition seeded by the first row), its count and last ``seq``."""
    return df.groupBy(*keys).agg(
        F.sum(col).alias("total"),
        F.count(F.lit(1)).alias("readings"),
        F.max(seq).alias("last_seq"),
    )


def keyed_min_max(df: DataFrame, keys: Sequence[str], col: str, seq: str = "seq", ts: str = "ts") -> DataFrame:
    """Maximum and minimum of ``col`` per key; the other fields come from the key's first row."""
    return df.groupBy(*keys).agg(
        F.max(col).alias(f"max_{col}"),
        F.min(col).alias(f"min_{col}"),
        F.min(seq).alias(f"first_{seq}"),
        F.min_by(F.col(ts), F.col(seq)).alias(f"first_{ts}"),
    )


def keyed_min_max_by(df: DataFrame, keys: Sequence[str], col: str, fields: Sequence[str],
                     seq: str = "seq", first: bool = True) -> DataFrame:
    """The whole row holding the maximum and the one holding the minimum of ``col`` per key.

    Ties between equal values go to the smallest ``seq`` when ``first`` is
    true, the largest otherwise.  One row per key and ``which`` in
    (``max``, ``min``).
    """
    tie = -F.col(seq) if first else F.col(seq)
    row = F.struct(*[F.col(c) for c in fields])
    wide = df.groupBy(*keys).agg(
        F.max_by(row, F.struct(F.col(col), tie)).alias("_max"),
        F.min_by(row, F.struct(F.col(col), -tie)).alias("_min"),
    )
    pairs = F.array(
        F.struct(F.lit("max").alias("which"), F.col("_max").alias("r")),
        F.struct(F.lit("min").alias("which"), F.col("_min").alias("r")),
    )
    return wide.select(*keys, F.inline(pairs)).select(*keys, "which", *[F.col(f"r.{c}").alias(c) for c in fields])


class UserAggregate:
    """A user aggregate in four steps: create a state, add values, merge states, finish.

    ``state_schema`` lists the state's fields (a flat tuple of simple types).
    ``add`` receives a pandas Series of values for one key, so the aggregate
    is applied a batch at a time, not a row at a time.
    """

    state_schema: str = ""

    def create(self) -> tuple:
        raise NotImplementedError

    def add(self, state: tuple, values: pd.Series) -> tuple:
        raise NotImplementedError

    def merge(self, a: tuple, b: tuple) -> tuple:
        raise NotImplementedError

    result_schema: str = ""

    def finish(self, state: tuple) -> tuple:
        """The result fields, in the order of ``result_schema``."""
        raise NotImplementedError


class MeanAggregate(UserAggregate):
    """Average kept as (sum, count): starts at (0, 0), adds values, merges by addition."""

    state_schema = "s double, c long"

    def create(self) -> tuple:
        return (0.0, 0)

    def add(self, state: tuple, values: pd.Series) -> tuple:
        return (state[0] + float(values.sum()), state[1] + int(values.count()))

    def merge(self, a: tuple, b: tuple) -> tuple:
        return (a[0] + b[0], a[1] + b[1])

    result_schema = "avg_value double, n long"

    def finish(self, state: tuple) -> tuple:
        return (state[0] / state[1] if state[1] else None, state[1])


def udaf_aggregate(df: DataFrame, keys: Sequence[str], col: str, agg: UserAggregate) -> DataFrame:
    """Apply a :class:`UserAggregate` per key, with partial aggregation before the shuffle.

    Map side: each task folds its rows into one state per key (create + add).
    Reduce side: the partial states of a key (at most one per map task) are
    merged and finished.  A hot key therefore ships one small state per task.
    """
    keys = list(keys)
    key_fields = [f for f in df.schema.fields if f.name in keys]
    key_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in key_fields)
    state_names = [p.strip().split()[0] for p in agg.state_schema.split(",")]
    partial_schema = f"{key_ddl}, {agg.state_schema}"

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states: dict = {}
        for batch in batches:
            for key, group in batch.groupby(keys, sort=False, dropna=False):
                key = key if isinstance(key, tuple) else (key,)
                states[key] = agg.add(states.get(key, agg.create()), group[col])
        if states:
            rows = [list(k) + list(s) for k, s in states.items()]
            yield pd.DataFrame(rows, columns=keys + state_names)

    out_schema = f"{key_ddl}, {agg.result_schema}"
    result_names = [p.strip().split()[0] for p in agg.result_schema.split(",")]

    def final(frame: pd.DataFrame) -> pd.DataFrame:
        state = agg.create()
        for row in frame[state_names].itertuples(index=False):
            state = agg.merge(state, tuple(row))
        result = frame[keys].iloc[:1].reset_index(drop=True)
        for name, value in zip(result_names, agg.finish(state)):
            result[name] = [value]
        return result

    return (
        df.select(*keys, col)
        .mapInPandas(partial, partial_schema)
        .groupBy(*keys)
        .applyInPandas(final, out_schema)
    )
