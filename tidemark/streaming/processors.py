"""User logic per key on live rows, written as Spark stateful processors.

Spark keeps each key's state (values, lists, maps) and timers in its state
store; a processor only says what a row does.  Rows of a micro-batch are taken
in the order of their first column.  :func:`tidemark.streaming.process.run_processor`
runs a processor; the ones here serve the sensor and payment jobs, and show
how to write others.
"""

from __future__ import annotations

from collections.abc import Generator, Iterator, Sequence
from itertools import accumulate, groupby

import numpy as np
import pandas as pd
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tidemark.operators.block_folds import DeadBand, HeldRise

MICROS = 1_000_000


#: Rows of a key that a processor takes, and hands to Spark, at once.
ROWS_AT_ONCE = 10_000


def ordered(frames: Iterator[pd.DataFrame], columns: Sequence[str]) -> Iterator[list[tuple]]:
    """A key's rows of one micro-batch, ascending, some at a time; all that is held of the others is packed numbers."""
    packed = [np.concatenate(parts) for parts in zip(*([frame[c].to_numpy(copy=True) for c in columns] for frame in frames))]
    order = np.lexsort(packed[::-1])
    for at in range(0, len(order), ROWS_AT_ONCE):
        yield list(zip(*(column[order[at : at + ROWS_AT_ONCE]].tolist() for column in packed)))


class Rise(HeldRise):
    """As :class:`HeldRise`, but every row stores its value and an equal value cancels too."""

    def fold(self, rows: Iterator[tuple], state: tuple) -> Iterator[tuple]:
        stored, deadline, started = state
        for value, time, high, number in rows:
            if deadline is not None and deadline < high:
                yield deadline, started
                deadline = None
            if value <= stored:
                deadline = None
            elif deadline is None:
                deadline, started = time + self.duration, number
            stored = value
        return stored, deadline, started


#: Rising rules by alert kind: the rule, the clock it runs on, and how many microseconds its alerts are dated back.
RISES = {
    "rising": (Rise(5 * MICROS), "ts", 0),
    "rising_arrival": (HeldRise(10 * MICROS), "arrived_us", 0),
    "rising_watermark": (HeldRise(10 * MICROS), "ts", 2 * MICROS),
}


class SensorAlerts(StatefulProcessor):
    """Alerts on a sensor's readings, of the given kinds: ``jump``, ``deadband`` and those of :data:`RISES`.

    Each kind keeps its own value state.  For jumps and dead bands, an alert
    holds the reading's number, time and value and the value it was compared
    with; for rises, the number of the reading that set the deadline, and the deadline.
    """

    output = "kind string, id string, seq long, alert_us long, value double, baseline double"
    rise_state = "stored double, deadline long, started long, high long"

    def __init__(self, kinds: Sequence[str] = ("jump", "deadband", *RISES), threshold: float = 10.0):
        self.kinds, self.threshold = kinds, threshold

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.states = {kind: handle.getValueState(kind, self.rise_state if kind in RISES else "value double") for kind in self.kinds}

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        current = {kind: state.get() if state.exists() else None for kind, state in self.states.items()}
        for readings in ordered(rows, ["seq", "ts", "value", "arrived_us"]):
            found = []
            for kind, before in current.items():
                alerts: list[tuple] = []
                if kind in RISES:
                    current[kind] = self._rises(kind, readings, before or (0.0, None, None, None), alerts)
                else:
                    current[kind] = (self._moves(kind, readings, before and before[0], alerts),)
                found += [(kind, key[0], *alert) for alert in alerts]
            yield pd.DataFrame(found, columns=["kind", "id", "seq", "alert_us", "value", "baseline"])
        for kind, state in self.states.items():
            state.update(current[kind])

    def _moves(self, kind: str, readings: list[tuple], last: float | None, alerts: list[tuple]) -> float:
        rows = [(value, seq, ts * MICROS) for seq, ts, value, _ in readings]
        if kind == "deadband":
            far, last = drained(DeadBand(self.threshold).fold(iter(rows), last))
            alerts += [(seq, at, value, baseline) for value, seq, at, baseline in far]
            return last
        for value, seq, at in rows:
            if last is not None and abs(value - last) > self.threshold:
                alerts.append((seq, at, value, last))
            last = value
        return last

    def _rises(self, kind: str, readings: list[tuple], state: tuple, alerts: list[tuple]) -> tuple:
        rule, clock, back = RISES[kind]
        *state, high = state
        times = [ts * MICROS if clock == "ts" else arrived for _, ts, _, arrived in readings]
        highs = list(accumulate(times, max, initial=times[0] if high is None else high))[1:]
        rows = [(value, time, top, seq) for (seq, _, value, _), time, top in zip(readings, times, highs)]
        due, state = drained(rule.fold(iter(rows), tuple(state)))
        alerts += [(seq, at - back, None, None) for at, seq in due]
        return (*state, highs[-1])

    def close(self) -> None:
        pass


def drained(fold: Generator[tuple, None, object]) -> tuple[list[tuple], object]:
    """All rows of a fold, and the state it ends in."""
    rows = []
    while True:
        try:
            rows.append(next(fold))
        except StopIteration as end:
            return rows, end.value


class RunningFigures(StatefulProcessor):
    """Every reading with its sensor's sum, average (value state) and ``k`` highest values so far (list state)."""

    output = "seq long, id string, value double, running_sum double, running_avg double, top array<double>"

    def __init__(self, k: int = 3):
        self.k = k

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.total = handle.getValueState("total", "total double, n long")
        self.top = handle.getListState("top", "value double")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        total, n = self.total.get() if self.total.exists() else (0.0, 0)
        top = [x[0] for x in self.top.get()]
        for readings in ordered(rows, ["seq", "value"]):
            found = []
            for seq, value in readings:
                total, n = total + value, n + 1
                if len(top) < self.k or value > top[-1]:
                    top = sorted([*top, value], reverse=True)[: self.k]
                found.append((seq, key[0], value, total, total / n, top))
            yield pd.DataFrame(found, columns=["seq", "id", "value", "running_sum", "running_avg", "top"])
        self.total.update((total, n))
        self.top.put([(x,) for x in top])

    def close(self) -> None:
        pass


class IdleWindows(StatefulProcessor):
    """Sums per window of ``ts``, closed by the sensor's watermark or by ``idle_s`` of silence.

    Open windows are in map state.  A timer on the stream's arrival clock
    closes them once the sensor has been silent for long enough, whether or
    not it ever sends again.
    """

    output = "id string, window_start long, window_end long, total double, readings long, idle boolean"

    def __init__(self, size: int = 5, delay: int = 3, idle_s: int = 50):
        self.size, self.delay, self.idle_us = size, delay, idle_s * MICROS

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.seen = handle.getValueState("seen", "high long, watermark long, last_us long")
        self.open = handle.getMapState("open", "window_start long", "total double, readings long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        known = self.seen.exists()
        high, watermark, last = self.seen.get() if known else (None, None, None)
        stored = {start[0]: window for start, window in self.open.iterator()} if known else {}
        windows, found = dict(stored), []

        def close(idle: bool) -> None:
            for start in [x for x in windows if x + self.size <= watermark]:
                found.append((key[0], start, start + self.size, *windows.pop(start), idle))

        for readings in ordered(rows, ["seq", "ts", "value", "arrived_us"]):
            for _, ts, value, arrived in readings:
                if last is not None and arrived - last > self.idle_us:
                    watermark = max(watermark, high + self.size)
                    close(True)
                start = ts - ts % self.size
                if watermark is None or start + self.size > watermark:
                    total, n = windows.get(start, (0.0, 0))
                    windows[start] = (total + value, n + 1)
                if high is None or ts > high:
                    high = ts
                    watermark = high - self.delay if watermark is None else max(watermark, high - self.delay)
                    close(False)
                last = arrived
            if found:
                yield self._frame(found)
                found.clear()
        for start in stored.keys() - windows.keys():
            self.open.removeKey((start,))
        for start, window in windows.items():
            if stored.get(start) != window:
                self.open.updateValue((start,), tuple(window))
        self.seen.update((high, watermark, last))
        for timer in list(self.handle.listTimers()) if known else ():
            self.handle.deleteTimer(timer)
        if windows:
            self.handle.registerTimer((last + self.idle_us) // 1000 + 1)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        high, watermark, last = self.seen.get()
        self.seen.update((high, max(watermark, high + self.size), last))
        windows = sorted((start[0], *window) for start, window in self.open.iterator())
        self.open.clear()
        yield self._frame([(key[0], start, start + self.size, total, n, True) for start, total, n in windows])

    def _frame(self, rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["id", "window_start", "window_end", "total", "readings", "idle"])

    def close(self) -> None:
        pass


class PaymentMatcher(StatefulProcessor):
    """Payments (side 0) and receipts (side 1) of one id: one row waits, the next of the other side matches it.

    Most ids have two rows, far fewer than a call of the processor is worth, so
    a call takes all ids of one ``share``; map state holds the row that waits for each.
    ``detail`` is a payment's order or a receipt's channel.
    """

    columns = ["tx_id", "event_time", "side", "seq", "detail"]
    output = ("tx_id string, pay_seq long, receipt_seq long, order_id string, pay_channel string, "
              "pay_time long, receipt_time long")

    #: Groups of ids.  A saved state belongs to its number of shares.
    shares = 512

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.waiting = handle.getMapState("waiting", "tx_id string", "event_time long, side int, seq long, detail string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        found, stored = [], self.waiting.exists()
        arrived = pd.concat(rows)[self.columns].sort_values(self.columns[:4]).astype(object)
        arrived = arrived.where(arrived.notna(), None).itertuples(index=False, name=None)
        for tx_id, own in groupby(arrived, lambda row: row[0]):
            before = waiting = self.waiting.getValue((tx_id,)) if stored and self.waiting.containsKey((tx_id,)) else None
            for _, *row in own:
                if waiting is None or waiting[1] == row[1]:
                    waiting = row
                    continue
                pay, receipt = sorted((waiting, row), key=lambda x: x[1])
                found.append((tx_id, pay[2], receipt[2], pay[3], receipt[3], pay[0], receipt[0]))
                waiting = None
            if waiting is not None and waiting is not before:
                self.waiting.updateValue((tx_id,), tuple(waiting))
            elif waiting is None and before is not None:
                self.waiting.removeKey((tx_id,))
        yield pd.DataFrame(found, columns=["tx_id", "pay_seq", "receipt_seq", "order_id", "pay_channel", "pay_time", "receipt_time"])

    def close(self) -> None:
        pass
