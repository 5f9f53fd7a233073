"""Credentials in texts, also those whose parts stand apart, found with SQL functions alone.

Three kinds are secrets on their own: values assigned to a telling name, access
key ids and long hexadecimal strings.  Three more are weak: a login name, a
bare key of mixed letters and digits, and the address of a service say little
alone.  They are linked by an interval join within each document: a weak part
is reported only if the parts that complete it lie within ``REACH`` characters.

* a login name needs a secret or a bare key near it,
* a bare key needs an access key id or a login name,
* an address needs both an identifier and a secret.

A null or empty text has no spans.  Every row is judged by itself, so repeated
rows give repeated results.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import spans

#: Most code points between parts of one credential.
REACH = 200

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

#: Secrets on their own, in order of rank, with what a match must fulfil.
STRONG = {
    "assign": (ASSIGNED, lambda found: F.length(F.regexp_extract(found, ASSIGNED, 1)) >= 6),
    "access": (r"AKIA[A-Z0-9]{16,}+", None),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}+", None),
}

WEAK = {
    "login": (r"(?i:\b(?:user(?:name)?|login|client_?id|account)\x20?[:=]\x20?[\"']?)[A-Za-z0-9._@-]{3,64}+", None),
    "key": (
        r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}+",
        lambda found: found.rlike("[0-9]") & found.rlike("[a-z]") & found.rlike("[A-Z]"),
    ),
    "endpoint": (r"\b(?:https?|postgres|mysql|mongodb|redis|amqp|ftp)://[A-Za-z0-9.-]{3,253}+", None),
}

#: For each weak kind, the groups of which one member each must be near.
COMPLETED_BY = {
    "login": [("assign", "hex", "key")],
    "key": [("access", "login")],
    "endpoint": [("access", "login"), ("assign", "hex", "key")],
}


def _linked(found: Column, reach: int) -> Column:
    """The weak spans that are completed and are no part of a secret by itself."""

    def is_linked(groups: list[tuple[str, ...]]) -> Callable[[Column, Column], Column]:
        def test(part: Column, near: Column) -> Column:
            overlaps = lambda s: (s["start"] < part["end"]) & (part["start"] < s["end"])
            close = lambda s: (s["start"] - part["end"] <= reach) & (part["start"] - s["end"] <= reach)
            inside = reduce(or_, (F.exists(near[kind], overlaps) for kind in STRONG))
            return ~inside & reduce(and_, (reduce(or_, (F.exists(near[kind], close) for kind in kinds)) for kinds in groups))

        return test

    weak = {kind: (found[kind], is_linked(groups)) for kind, groups in COMPLETED_BY.items()}
    return spans.filter_beside(weak, {kind: found[kind] for kind in (*STRONG, "login", "key")}, reach)


def find_secrets(docs: DataFrame, text_col: str = "text", reach: int = REACH, found_col: str = "secrets") -> DataFrame:
    """``docs`` with the struct ``found_col``, which replaces a column of that name.

    It has one array of spans for each strong kind, and ``linked``, the weak parts that are completed.
    """
    found = spans.with_spans(docs, text_col, STRONG | WEAK, found_col)
    strong = [F.col(found_col)[kind].alias(kind) for kind in STRONG]
    linked = spans.let(F.col(found_col), lambda all_kinds: _linked(all_kinds, reach))
    return found.withColumn(found_col, F.struct(*strong, linked.alias("linked")))
