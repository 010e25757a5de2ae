"""Results that a worker keeps for the next time it needs them."""

from __future__ import annotations

from collections.abc import Callable


class Kept(dict):
    """Results of a function by its argument. Beyond ``most`` of them it starts afresh."""

    def __init__(self, work: Callable, most: int):
        super().__init__()
        self.work, self.most = work, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        found = self[key] = self.work(key)
        return found
