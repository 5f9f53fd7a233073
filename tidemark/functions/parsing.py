"""Parsing device text lines into typed sensor readings.

Rules, applied with built-in expressions so parsing stays in generated code:

* blanks and tabs are removed at both ends of the line;
* the line is split on commas if it holds one, otherwise on single spaces;
* it parses if it has at least three fields: a non-empty id, an optionally
  signed base-10 integer timestamp (kept in whatever unit it was written),
  and a decimal number or ``NaN``; further fields are ignored and fields are
  not trimmed any further.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)|NaN)\z"


def trim_blanks(line: Column) -> Column:
    return F.regexp_replace(line, r"^[ \t]+|[ \t]+\z", "")


def line_fields(line: Column) -> Column:
    """The fields of a trimmed line: comma-separated if it has a comma, else space-separated."""
    return F.when(F.instr(line, ",") > 0, F.split(line, ",", -1)).otherwise(F.split(line, " ", -1))


def parse_reading(line: Column | str) -> Column:
    """A struct ``(valid, id, ts, value)``; the fields are null when the line does not parse."""
    line = F.col(line) if isinstance(line, str) else line
    fields = line_fields(trim_blanks(line))
    raw_id = F.try_element_at(fields, F.lit(1))
    raw_ts = F.try_element_at(fields, F.lit(2))
    raw_value = F.try_element_at(fields, F.lit(3))
    ts = F.when(raw_ts.rlike(INTEGER_PATTERN), raw_ts.try_cast("bigint"))
    value = F.when(raw_value.rlike(DECIMAL_PATTERN), raw_value.try_cast("double"))
    valid = (
        line.isNotNull()
        & (F.size(fields) >= 3)
        & (F.length(raw_id) > 0)
        & ts.isNotNull()
        & value.isNotNull()
    )
    valid = F.coalesce(valid, F.lit(False))
    return F.struct(
        valid.alias("valid"),
        F.when(valid, raw_id).alias("id"),
        F.when(valid, ts).alias("ts"),
        F.when(valid, value).alias("value"),
    )


def parse_records(df, col: str, schema, sep: str = ",", keep: tuple[str, ...] = ()):
    """Split ``col`` at ``sep`` and cast the leading fields to ``schema``'s types; extra fields are ignored.

    A field that does not convert becomes null (``try_cast``), as do missing
    fields.  ``schema`` is a ``StructType``.
    """
    fields = F.split(F.col(col), "\\Q" + sep + "\\E", -1)
    return df.select(
        *keep,
        *[
            F.try_element_at(fields, F.lit(i + 1)).try_cast(f.dataType).alias(f.name)
            for i, f in enumerate(schema.fields)
        ],
    )
