"""State in memory, with the calls that the stateful processors make."""

from __future__ import annotations


class Value:
    def __init__(self):
        self.value = None

    def exists(self):
        return self.value is not None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value


class Values(Value):
    def get(self):
        return iter(self.value or ())

    def put(self, values):
        assert values
        self.value = list(values)

    def appendList(self, values):
        self.value = [*(self.value or ()), *values]

    def clear(self):
        self.value = None


class Map(dict):
    def containsKey(self, key):
        return key in self

    def getValue(self, key):
        return self.get(key)

    def updateValue(self, key, value):
        self[key] = value

    def removeKey(self, key):
        del self[key]

    def iterator(self):
        return iter(list(self.items()))


class Handle:
    """One key's state, its timers and the clock."""

    def __init__(self, processor):
        self.states, self.timers, self.clock_ms = {}, set(), 0
        self.processor = processor
        processor.init(self)

    def getValueState(self, name, _schema):
        return self.states.setdefault(name, Value())

    def getListState(self, name, _schema):
        return self.states.setdefault(name, Values())

    def getMapState(self, name, _key, _value):
        return self.states.setdefault(name, Map())

    def registerTimer(self, ms):
        self.timers.add(ms)

    def getCurrentWatermarkInMs(self):
        return self.clock_ms

    def getExpiryTimeInMs(self):
        return self.expired

    def send(self, key, rows):
        frames = self.processor.handleInputRows((key,), iter([rows]), self)
        return [row for frame in frames for row in frame.itertuples(index=False)]

    def move_clock(self, ms):
        """Let time pass; what the timers that run out give."""
        self.clock_ms, out = ms, []
        for self.expired in sorted(t for t in self.timers if t <= ms):
            self.timers.remove(self.expired)
            for frame in self.processor.handleExpiredTimer((1,), self, self):
                out += frame.itertuples(index=False)
        return out
