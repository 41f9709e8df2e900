"""A cache that forgets what has not been used lately."""

from __future__ import annotations

from collections.abc import Hashable, Iterable


class RecentValues:
    """Values by key, in two generations of about ``limit`` keys.

    Once the younger generation is full it becomes the older one, and what was the older
    one is dropped. A key that is asked for moves to the younger, so frequent keys stay
    however many rare ones pass by.
    """

    def __init__(self, limit: int):
        self.limit = limit
        self.known: dict = {}
        self.older: dict = {}

    def missing(self, keys: set[Hashable]) -> set[Hashable]:
        """The keys without a value; all others are in ``known`` until the next call."""
        if len(self.known) > self.limit:
            self.known, self.older = {}, self.known
        new = keys.difference(self.known)
        again = new.intersection(self.older)
        self.known.update((key, self.older[key]) for key in again)
        return new - again

    def learn(self, pairs: Iterable[tuple]) -> None:
        self.known.update(pairs)
