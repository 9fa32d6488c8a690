"""Tables of results that were computed before, within a bound on their memory."""

from __future__ import annotations

import weakref
from collections.abc import Callable

# What a key and its result take besides their own characters and bytes: two objects and their place in the table.
ENTRY_BYTES = 190

_TABLES: list[weakref.ref] = []


class Remembered(dict):
    """``table[key]`` is ``compute(key)``, computed once; results have a length, as keys do. When the
    table outgrows ``max_bytes`` it is emptied and fills up anew."""

    def __init__(self, compute: Callable, max_bytes: int) -> None:
        super().__init__()
        self.compute, self.max_bytes, self.held_bytes = compute, max_bytes, 0
        _TABLES.append(weakref.ref(self, _TABLES.remove))

    def __missing__(self, key):
        value = self.compute(key)
        self.held_bytes += ENTRY_BYTES + len(key) + len(value)
        if self.held_bytes > self.max_bytes:
            self.clear()
            self.held_bytes = ENTRY_BYTES + len(key) + len(value)
        if self.held_bytes <= self.max_bytes:
            self[key] = value
        return value


def forget_tables() -> None:
    """Empty all tables of this process. Spark reuses Python workers, so a task that needs much memory
    and none of the tables calls this to be rid of those that earlier tasks filled."""
    for reference in list(_TABLES):
        table = reference()
        if table:
            table.clear()
            table.held_bytes = 0
