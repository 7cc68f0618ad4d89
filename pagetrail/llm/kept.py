"""Results of slow functions, kept for reuse in a Python worker."""

from __future__ import annotations

from collections.abc import Callable
from sys import getsizeof

#: Larger entries are not kept; and what an entry takes in a dictionary besides its key and value.
MOST, ENTRY = 500, 100
_NOTHING = object()


class Kept(dict):
    """Results of a function by its argument, within a number of bytes.

    When half of them are used up, results not asked for since the last time are dropped.
    """

    def __init__(self, function: Callable, most_bytes: int):
        super().__init__()
        self._function, self._half = function, most_bytes // 2
        self._older, self._bytes = {}, 0

    def __missing__(self, key):
        result = self._older.get(key, _NOTHING)
        if result is _NOTHING:
            result = self._function(key)
        size = getsizeof(key) + getsizeof(result) + ENTRY
        if size <= MOST:
            if self._bytes + size > self._half:
                self._older, self._bytes = self.copy(), 0
                self.clear()
            self[key] = result
            self._bytes += size
        return result
