"""Sequential rules over a key's ordered rows, worked out in many tasks even for one key.

Some rules cannot be stated as a window: what a row does depends on a state
that earlier rows have set.  Folding a key from its first row to its last keeps
one task busy for as long as the key is large.  :func:`fold_in_blocks` cuts
each key's rows into blocks of consecutive order values instead and makes three passes:

1. every block is summarised on its own: what it makes of any state that may enter it;
2. the summaries of a key are chained in order, which gives each block the state that enters it;
3. every block is folded from that state and emits its rows.

Only the second pass sees a key as a whole, and it reads one short summary per
block.  A :class:`BlockRule` says how to summarise, chain and fold.
"""

from __future__ import annotations

import pickle
from abc import ABC, abstractmethod
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from heapq import heappop, heappush
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidemark.operators.scan import block_of

_BLK = "_blk"

#: Blocks whose partial results one task merges.
FAN_IN = 1000

#: Output rows handed to Spark at once.
ROWS_AT_ONCE = 10_000


class BlockRule(ABC):
    """A rule over rows, given as tuples; states and summaries can be any picklable values."""

    start: object = None

    @abstractmethod
    def summarize(self, rows: Iterator[tuple]) -> object:
        """What a block makes of any state that may enter it."""

    @abstractmethod
    def advance(self, summary: object, state: object) -> object:
        """The state after a block, given the state before it."""

    @abstractmethod
    def fold(self, rows: Iterator[tuple], state: object) -> Iterator[tuple]:
        """The output rows of a block that ``state`` enters; returns the state after it."""

    def finish(self, state: object) -> Iterator[tuple]:
        """The output rows at the end of a key's input."""
        return iter(())


def _by_group(df: DataFrame, n_keys: int, work: Callable[[tuple, Iterator[tuple]], Iterator[tuple]], schema: T.StructType) -> DataFrame:
    """``work(key, rows)`` for each run of rows that agree in the first ``n_keys`` columns; rows are streamed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = to_arrow_schema(schema)
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found = (out for key, group in groupby(rows, lambda row: row[:n_keys]) for out in work(key, (x[n_keys:] for x in group)))
        while some := list(islice(found, ROWS_AT_ONCE)):
            yield pa.record_batch([pa.array(x, kind.type) for x, kind in zip(zip(*some), kinds)], schema=kinds)

    return df.mapInArrow(run, schema)


def fold_in_blocks(df: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str], rule: BlockRule,
                   output: str, span: int, arranged: bool = False) -> DataFrame:
    """The rows that ``rule`` emits per key: the keys, then the columns that ``output`` declares.

    ``rule`` sees ``columns`` of each key's rows in ascending ``order``, in
    blocks ``span`` wide.  ``df`` is read twice.  With ``arranged``, ``df`` is
    what :func:`tidemark.operators.scan.running_aggregates` returned for the
    same keys, ``order`` and ``span``, so its blocks are summarised where they lie.
    """
    keys, order_by = list(keys), [*keys, _BLK]
    rows = df.select(*keys, block_of(order, span).alias(_BLK), F.col(order).alias("_order"), F.struct(*columns).alias("_row"))
    named = lambda fields: T.StructType([*rows.select(*keys).schema.fields, *T.StructType.fromDDL(fields).fields])

    def summarized(key: tuple, group: Iterator[tuple]) -> Iterator[tuple]:
        yield (*key, pickle.dumps(rule.summarize(tuple(row.values()) for _, row in group)))

    def chained(key: tuple, group: Iterator[tuple]) -> Iterator[tuple]:
        state, block = rule.start, 0
        for block, summary in group:
            yield (*key, block, pickle.dumps(state))
            state = rule.advance(pickle.loads(summary), state)
        yield (*key, block + 1, pickle.dumps((state,)))  # a block of its own, without rows

    def folded(key: tuple, group: Iterator[tuple]) -> Iterator[tuple]:
        _, state, _ = next(group)
        state = pickle.loads(state)
        first = next(group, None)
        if first is None:
            found = rule.finish(*state)
        else:
            found = rule.fold((tuple(row.values()) for row in _chain(first, group)), state)
        return ((*key[:-1], *out) for out in found)

    def _chain(first: tuple, others: Iterator[tuple]) -> Iterator[dict]:
        yield first[2]
        for _, _, row in others:
            yield row

    blocks = rows if arranged else rows.repartition(*order_by).sortWithinPartitions(*order_by, "_order")
    summaries = _by_group(blocks, len(order_by), summarized, named(f"{_BLK} long, _summary binary"))
    summaries = summaries.repartition(*keys).sortWithinPartitions(*order_by)
    states = _by_group(summaries, len(keys), chained, named(f"{_BLK} long, _state binary"))
    both = states.unionByName(rows, allowMissingColumns=True).select(*order_by, "_order", "_state", "_row")
    both = both.repartition(*order_by).sortWithinPartitions(*order_by, F.col("_state").isNull(), "_order")
    return _by_group(both, len(order_by), folded, named(output))


def merge_in_order(df: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str], lift: Callable[[tuple], object],
                   merge: Callable[[object, object], object], finish: Callable[[object], tuple], output: str,
                   span: int) -> DataFrame:
    """Fold each key's rows, in ascending ``order``, with a function of the caller's: the keys, then what ``output`` declares.

    ``lift`` turns a row (its ``columns``) into a partial result, ``merge``
    joins two neighbouring ones, the earlier first, and ``finish`` gives the
    output.  ``merge`` must be associative but need not be commutative.  Blocks
    of rows are merged in parallel, then groups of ``FAN_IN`` blocks, then the
    groups, so no task ever sees all rows of a key.
    """
    keys, group = list(keys), [*keys, "_group"]
    schema = lambda fields: T.StructType([*df.select(*keys).schema.fields, *T.StructType.fromDDL(fields).fields])
    rows = df.select(*keys, block_of(order, span).alias(_BLK), F.col(order).alias("_order"), F.struct(*columns).alias("_row"))

    def joined(key: tuple, parts: Iterator[tuple]) -> Iterator[tuple]:
        yield (*key, pickle.dumps(reduce(merge, (pickle.loads(part) for *_, part in parts))))

    def lifted(key: tuple, parts: Iterator[tuple]) -> Iterator[tuple]:
        yield (*key, pickle.dumps(reduce(merge, (lift(tuple(row.values())) for _, row in parts))))

    def finished(key: tuple, parts: Iterator[tuple]) -> Iterator[tuple]:
        yield (*key, *finish(reduce(merge, (pickle.loads(part) for *_, part in parts))))

    blocks = rows.repartition(*keys, _BLK).sortWithinPartitions(*keys, _BLK, "_order")
    blocks = _by_group(blocks, len(keys) + 1, lifted, schema(f"{_BLK} long, _part binary"))
    blocks = blocks.select(*keys, F.floor(F.col(_BLK) / FAN_IN).alias("_group"), _BLK, "_part")
    groups = _by_group(blocks.repartition(*group).sortWithinPartitions(*group, _BLK), len(group), joined, schema("_group long, _part binary"))
    return _by_group(groups.repartition(*keys).sortWithinPartitions(*group), len(keys), finished, schema(output))


class DeadBand(BlockRule):
    """Rows ``(value, ...)`` that lie more than ``threshold`` from a baseline; emits the row and that baseline.

    The first row sets the baseline, and each emitted row moves it.  A state is
    the baseline.  The first row of a block that an entering baseline emits is
    higher or lower than all before it in the block, and from there on the
    baseline no longer depends on what entered.  A summary therefore lists
    these record rows, each with the baseline it leads to at the block's end.
    """

    def __init__(self, threshold: float):
        self.threshold = threshold

    def summarize(self, rows: Iterator[tuple]) -> list[tuple[float, float]]:
        threshold, records, low, high = self.threshold, [], None, None
        live: list[tuple[float, list[int]]] = []  # possible baselines in order, and the records that lead to each
        for value, *_ in rows:
            led: list[int] = []
            while live and abs(value - live[0][0]) > threshold:
                led += live.pop(0)[1]
            while live and abs(value - live[-1][0]) > threshold:
                led += live.pop()[1]
            if low is None or value < low or value > high:
                led.append(len(records))
                records.append(value)
                low, high = min(value, value if low is None else low), max(value, value if high is None else high)
            if led:
                at = bisect_left(live, value, key=lambda x: x[0])
                if at < len(live) and live[at][0] == value:
                    live[at][1].extend(led)
                else:
                    live.insert(at, (value, led))
        ends = {record: baseline for baseline, led in live for record in led}
        return [(value, ends[i]) for i, value in enumerate(records)]

    def advance(self, summary: list[tuple[float, float]], state: float | None) -> float:
        if state is None:
            return summary[0][1]
        return next((end for value, end in summary if abs(value - state) > self.threshold), state)

    def fold(self, rows: Iterator[tuple], state: float | None) -> Iterator[tuple]:
        for row in rows:
            if state is None:
                state = row[0]
            elif abs(row[0] - state) > self.threshold:
                yield (*row, state)
                state = row[0]
        return state


class HeldRise(BlockRule):
    """Deadlines that rising values set and a fall cancels, over rows ``(value, time, highest time so far, number)``.

    The stored value starts at 0.  A higher value is stored and, if no deadline
    is pending, sets one ``duration`` after its time.  A lower value cancels a
    pending deadline and is stored; without one, it changes nothing.  A
    deadline is emitted, with the number of the row that set it, before the
    first row whose highest time has passed it, or at the end of input.

    A state is the stored value and the pending deadline, if any, with its
    row.  While a deadline is pending, the stored value is the last row's; so
    all states that may be live at a row are pending ones, which differ in
    their deadline only, and idle ones, which wait for a value above their own.
    Rising values collect idle states in ascending order, falls and
    deadlines turn pending states into one idle state, and each row turns all
    idle states below it into one pending state.  States that have become equal stay so.
    """

    start = (0.0, None, None)

    def __init__(self, duration: int):
        self.duration = duration

    def summarize(self, rows: Iterator[tuple]) -> dict:
        """Where each state that may enter leads.

        ``records`` are the values above all before them, where an idle state
        may set its deadline.  A pending state ends within the block's first rising run:
        at one of ``passed``, the highest times that grow in that run; at the
        first row, if it falls at once (``fallen``); or where the run ends (``ended``).
        """
        idle: list[tuple[float, list[int]]] = []  # highest value first
        pending: list[tuple[int, int, list[int]]] = []
        names = iter(range(1 << 62))
        records, passed, fallen, ended = [], [], None, None
        first = last = last_high = None

        def wait(value: float, led: list[int]) -> None:
            if idle and idle[-1][0] == value:
                idle[-1][1].extend(led)
            elif led:
                idle.append((value, led))

        for value, time, high, number in rows:
            if first is None:
                first = (value, high)
            else:
                led = []
                while pending and pending[0][0] < high:
                    led += heappop(pending)[2]
                if ended is None and high > last_high:
                    passed.append((high, name := next(names)))
                    led.append(name)
                wait(last, led)
            led = []
            while idle and idle[-1][0] < value:
                led += idle.pop()[1]
            if not records or value > records[-1][0]:
                records.append((value, name := next(names)))
                led.append(name)
            falls = last is not None and value < last
            cancelled = [name for *_, own in pending for name in own] if falls else []
            if falls:
                pending.clear()
                if ended is None:
                    ended = next(names)
                    cancelled.append(ended)
            if last is None:
                fallen = next(names)
                cancelled.append(fallen)
            if led:
                heappush(pending, (time + self.duration, number, led))
            wait(value, cancelled)
            last, last_high = value, high
        ends = {name: (value, None, None) for value, led in idle for name in led}
        ends |= {name: (last, deadline, number) for deadline, number, led in pending for name in led}
        at = lambda found: [(x, ends[name]) for x, name in found]
        return {"first": first, "last": last, "records": at(records), "passed": at(passed),
                "fallen": ends[fallen], "ended": ends.get(ended)}

    def advance(self, summary: dict, state: tuple) -> tuple:
        stored, deadline, _ = state
        value, high = summary["first"]
        if deadline is None or deadline < high:
            idle = (stored, None, None)
            return next((end for record, end in summary["records"] if record > stored), idle)
        if value < stored:
            return summary["fallen"]
        for high, end in summary["passed"]:
            if deadline < high:
                return end
        return summary["ended"] or (summary["last"], *state[1:])

    def fold(self, rows: Iterator[tuple], state: tuple) -> Iterator[tuple]:
        stored, deadline, started = state
        for value, time, high, number in rows:
            if deadline is not None and deadline < high:
                yield deadline, started
                deadline = None
            if value > stored:
                if deadline is None:
                    deadline, started = time + self.duration, number
                stored = value
            elif value < stored and deadline is not None:
                deadline, stored = None, value
        return stored, deadline, started

    def finish(self, state: tuple) -> Iterator[tuple]:
        if state[1] is not None:
            yield state[1:]
