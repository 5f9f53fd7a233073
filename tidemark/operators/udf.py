"""User logic as DataFrame operators: row maps, filters and row-to-rows functions.

Logic given as ``Column`` expressions stays inside Spark's generated code;
Python callables are applied a whole Arrow batch at a time (pandas in,
pandas out), never row by row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def udf_map_filter(df: DataFrame, project: dict[str, Column] | None = None, keep: Column | None = None) -> DataFrame:
    """Apply a user row predicate and then a user projection (name -> expression)."""
    out = df.filter(keep) if keep is not None else df
    if project:
        out = out.select(*[expr.alias(name) for name, expr in project.items()])
    return out


def flat_map(df: DataFrame, emit: Callable[[DataFrame], Column], keep: tuple[str, ...] = ()) -> DataFrame:
    """Zero or more output rows per input row.

    ``emit`` builds, from the input's columns, an ``array<struct>`` column;
    each struct becomes one output row (an empty array gives none).
    """
    return df.select(*keep, F.inline(emit(df)))


def flat_map_pandas(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
                    schema: T.StructType | str) -> DataFrame:
    """Zero or more output rows per input row from a vectorised Python function over batches."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = fn(batch)
            if out is not None and len(out):
                yield out

    return df.mapInPandas(run, schema)
