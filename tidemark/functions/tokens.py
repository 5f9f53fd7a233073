"""Splitting text the way the original line-oriented jobs did.

The jobs split with a literal separator and then drop *trailing* empty tokens
while keeping leading and inner ones (so ``",a,,b,,"`` on ``","`` gives
``"", "a", "", "b"``).  A line made only of separators gives no token and an
empty line gives one empty token.  Spark's ``split`` keeps trailing empties,
so the trailing run of separators is stripped first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _quoted(sep: str) -> str:
    """A Java regular expression matching ``sep`` literally."""
    return "\\Q" + sep + "\\E"


def split_tokens(line: Column | str, sep: str = " ") -> Column:
    """Array of tokens of ``line`` split at every ``sep``, trailing empty tokens dropped."""
    line = F.col(line) if isinstance(line, str) else line
    quoted = _quoted(sep)
    stripped = F.regexp_replace(line, f"(?:{quoted})+\\z", "")
    return (
        F.when(line.isNull(), F.lit(None))
        .when(line == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, quoted, -1))
    )


def explode_tokens(df: DataFrame, col: str = "line", sep: str = " ", keep: tuple[str, ...] = ("seq",),
                   token: str = "token") -> DataFrame:
    """One row per token of ``col``, with its 1-based position ``pos``."""
    return df.select(
        *keep,
        F.posexplode(split_tokens(col, sep)).alias("_p", token),
    ).select(*keep, (F.col("_p") + 1).cast("int").alias("pos"), token)
