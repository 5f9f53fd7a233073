"""Stateful processors by themselves, on a state store that is a dict."""

import tracemalloc

import pandas as pd
import pytest

from tidemark.streaming import processors


class Store:
    """A processor's handle and every kind of state that it gives out."""

    def __init__(self):
        self.value, self.map = None, {}

    def getValueState(self, *_):
        return Store()

    getListState = getMapState = getValueState

    def exists(self):
        return self.value is not None or bool(self.map)

    def get(self):
        return self.value or ()

    def update(self, value):
        self.value = value

    put = update

    def containsKey(self, key):
        return key in self.map

    def getValue(self, key):
        return self.map[key]

    def updateValue(self, key, value):
        self.map[key] = value

    def removeKey(self, key):
        del self.map[key]


def started(processor):
    processor.init(Store())
    return processor


def test_one_call_matches_the_payments_of_many_ids():
    matcher = started(processors.PaymentMatcher())

    def call(*rows):
        frames = matcher.handleInputRows((0,), iter([pd.DataFrame(rows, columns=matcher.columns)]), None)
        return [tuple(row) for frame in frames for row in frame.to_numpy(object).tolist()]

    big = str(2**60 + 1)
    assert call(("a", 1, 0, 1, big), ("b", 2, 1, 2, "card"), ("a", 3, 1, 3, None), ("c", 4, 0, 4, big)) == [("a", 1, 3, big, None, 1, 3)]
    assert matcher.waiting.map.keys() == {("b",), ("c",)}
    assert call(("c", 5, 1, 5, "cash"), ("b", 6, 1, 6, "cash")) == [("c", 4, 5, big, "cash", 4, 5)]
    assert matcher.waiting.map == {("b",): (6, 1, 6, "cash")}


@pytest.mark.parametrize("processor", [
    processors.SensorAlerts(), processors.SensorAlerts(["rising"]), processors.RunningFigures()], ids=["alerts", "rising", "figures"])
def test_a_busy_sensor_takes_little_memory(processor):
    size, n = 5_000, 30

    def frames():
        for i in reversed(range(n)):
            seq = pd.Series(range(i * size, (i + 1) * size))
            yield pd.DataFrame({"seq": seq, "ts": seq, "value": (seq * 37 % 101).astype(float), "arrived_us": seq * 1_000_000})

    started(processor)
    tracemalloc.start()
    frames_out = sum(1 for _ in processor.handleInputRows(("s",), frames(), None))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert frames_out > 1
    assert peak < 150 * size * n
