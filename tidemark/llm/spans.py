"""Pattern matches as spans, found with SQL functions alone.

A span is a struct ``(start, rank, end, kind, value)`` in code points, the end
exclusive.  Sorting spans orders them by start, then by the rank of their kind.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Matches that are walked together.
TOGETHER = 256

#: Neighbouring spans that are compared with others, or written, together.
BLOCK = 64

SPAN = "struct<start: int, rank: int, end: int, kind: string, value: string>"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once.

    The optimizer may put a column's expression wherever the column is used,
    for instance when a later filter moves down; inside a lambda it would then
    run once for every element.
    """
    return F.transform(F.array(value), use)[0]


def _matches_to_spans(found: Column, between: Column, rank: int, kind: str) -> Column:
    """Spans from the matched strings and the texts around them, adding up their lengths.

    An array that grows by one is copied each time, so matches are walked in
    stretches of ``TOGETHER``, whose starts come from their total lengths.
    """

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["before"])
        end = start + F.length(pair["value"])
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), pair["value"].alias("value")
        )
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    # the text after the last match has no partner
    pairs = F.zip_with(found, F.slice(between, 1, F.size(found)), lambda value, before: F.struct(before.alias("before"), value.alias("value")))
    walked = lambda some, at: F.aggregate(some, F.struct(at.alias("at"), none.alias("spans")), add, lambda done: done["spans"])

    def stretches(pairs: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(pairs), F.lit(TOGETHER))
        parts = F.transform(firsts, lambda first: F.slice(pairs, first, TOGETHER))
        length = lambda some: F.aggregate(some, F.lit(0), lambda n, pair: n + F.length(pair["before"]) + F.length(pair["value"]))
        starts = F.aggregate(parts, F.array(F.lit(0)), lambda so_far, some: F.concat(so_far, F.array(F.element_at(so_far, -1) + length(some))))
        return let(F.struct(parts.alias("parts"), starts.alias("starts")),
                   lambda x: F.flatten(F.transform(x["parts"], lambda some, i: walked(some, F.get(x["starts"], i)))))

    many = let(pairs, stretches)
    return F.when(F.size(found) > TOGETHER, many).when(F.size(found) > 0, walked(pairs, F.lit(0))).otherwise(none)


def with_spans(docs: DataFrame, text_col: str, kinds: dict[str, tuple[str | Column, Callable[[Column], Column] | None]],
               found_col: str) -> DataFrame:
    """``docs`` with the struct ``found_col``, which replaces a column of that name: one array of spans per kind.

    ``kinds`` maps each kind to its pattern, whose leftmost non-overlapping
    matches are taken, and a test of the matched string that they must pass.
    A pattern may be a column; where it is null, nothing matches.
    """
    text = F.col(text_col)
    found = docs.withColumns({f"__{kind}": F.regexp_extract_all(text, F.lit(p), F.lit(0)) for kind, (p, _) in kinds.items()})
    # most documents have no match of a kind, and need no second look
    found = found.withColumns({
        f"__{kind}_between": F.when(F.size(f"__{kind}") > 0, F.split(text, pattern, -1)) for kind, (pattern, _) in kinds.items()
    })
    spans = []
    for rank, (kind, (_, test)) in enumerate(kinds.items()):
        column = _matches_to_spans(F.col(f"__{kind}"), F.col(f"__{kind}_between"), rank, kind)
        spans.append((F.filter(column, lambda s: test(s["value"])) if test else column).alias(kind))
    working = [name for kind in kinds for name in (f"__{kind}", f"__{kind}_between")]
    return found.withColumn(found_col, F.struct(*spans)).drop(*working)


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, ordered and joined by commas."""
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _blocks(spans: Column) -> Column:
    """Sorted spans in blocks of ``BLOCK``, each with its lowest start and highest end."""

    def block(some: Column) -> Column:
        return F.struct(some[0]["start"].alias("low"), F.array_max(F.transform(some, lambda s: s["end"])).alias("high"), some.alias("spans"))

    firsts = F.sequence(F.lit(1), F.size(spans), F.lit(BLOCK))
    cut = F.transform(firsts, lambda first: let(F.slice(spans, first, BLOCK), block))
    return F.when(F.size(spans) > 0, cut).otherwise(F.array().cast(f"array<struct<low: int, high: int, spans: array<{SPAN}>>>"))


def filter_beside(parts: dict[str, tuple[Column, Callable[[Column, Column], Column]]], others: dict[str, Column], reach: int) -> Column:
    """The spans of ``parts`` that pass their test, given the other spans near them.

    ``parts`` maps names to sorted spans and a test of a span and the struct of
    ``others`` near it: at least those within ``reach``.  Blocks of neighbours
    are compared only with blocks that they touch, so the work grows with the
    number of spans and not with its square.
    """

    def passed(blocks: Column, name: str) -> Column:
        def beside(block: Column) -> Column:
            touches = lambda other: (other["low"] <= block["high"] + reach) & (other["high"] >= block["low"] - reach)
            spans_near = lambda kind: F.flatten(F.transform(F.filter(blocks[kind], touches), lambda other: other["spans"]))
            near = F.struct(*(spans_near(kind).alias(kind) for kind in others))
            return let(near, lambda near: F.filter(block["spans"], lambda part: parts[name][1](part, near)))

        return F.flatten(F.transform(_blocks(parts[name][0]), beside))

    blocked = F.struct(*(_blocks(spans).alias(kind) for kind, spans in others.items()))
    found = let(blocked, lambda blocks: F.concat(*(passed(blocks, name) for name in parts)))
    some = sum((F.size(spans) for spans, _ in parts.values()), F.lit(0)) > 0
    return F.when(some, found).otherwise(F.array().cast(f"array<{SPAN}>"))


def replaced(text: Column, spans: Column) -> Column:
    """``text`` with each span's characters replaced by its kind in angle brackets; overlapping spans become one."""

    def in_block(block: Column, at: Column) -> Column:
        """The text from ``at``, where the blocks before end, to the end of this one."""

        def write(piece: Column) -> Column:
            def add(done: Column, span: Column) -> Column:
                before = F.substring(piece, done["at"] - at + 1, span["start"] - done["at"])
                written = F.concat(done["parts"], F.array(F.concat(before, F.lit("<"), F.upper(span["kind"]), F.lit(">"))))
                return F.struct(
                    F.greatest(done["at"], span["end"]).alias("at"),
                    F.when(span["start"] >= done["at"], written).otherwise(done["parts"]).alias("parts"),
                )

            start = F.struct(at.alias("at"), F.array().cast("array<string>").alias("parts"))
            return F.aggregate(block["spans"], start, add, lambda done: F.array_join(done["parts"], ""))

        return let(F.substring(text, at + 1, block["high"] - at), write)

    def write_all(blocks: Column) -> Column:
        ends = F.aggregate(blocks, F.array(F.lit(0)), lambda ends, block: F.concat(ends, F.array(F.greatest(F.element_at(ends, -1), block["high"]))))
        rest = lambda ends: F.substring(text, F.element_at(ends, -1) + 1, F.length(text))
        return let(ends, lambda ends: F.concat(F.array_join(F.transform(blocks, lambda block, i: in_block(block, F.get(ends, i))), ""), rest(ends)))

    return F.when(F.size(spans) > 0, let(let(F.sort_array(spans), _blocks), write_all)).otherwise(text)
