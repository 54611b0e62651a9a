"""A segment tree supporting range addition and range minimum queries in O(log n) time."""

import math
from collections.abc import Sequence


class RangeTree:
    """An array-backed segment tree rooted at node 1.

    An update covering a node's whole range is stored on that node and never pushed down. Each node also stores its
    subtree's minimum, including updates to itself and its descendants but not to its ancestors.
    """

    def __init__(self, values: Sequence[int]):
        self._size = len(values)
        self._width = 1 << max(len(values) - 1, 0).bit_length()
        self._added = [0] * (2 * self._width)
        self._least = [
            *[math.inf] * self._width,
            *values,
            *[math.inf] * (self._width - self._size),
        ]
        for node in range(self._width - 1, 0, -1):
            self._refresh(node)

    def __len__(self) -> int:
        return self._size

    def add(self, start: int, stop: int, delta: int) -> None:
        """Add ``delta`` to every value in ``[start, stop)``."""

        def update(node: int, low: int, high: int) -> None:
            if start <= low and high <= stop:
                self._added[node] += delta
                self._least[node] += delta
            elif start < high and low < stop:
                update(2 * node, low, (low + high) // 2)
                update(2 * node + 1, (low + high) // 2, high)
                self._refresh(node)

        update(1, 0, self._width)

    def minimum(self, start: int, stop: int) -> int | float:
        """Return the minimum value in ``[start, stop)``, or infinity if the range is empty."""

        def query(node: int, low: int, high: int) -> int | float:
            if start <= low and high <= stop:
                return self._least[node]
            if stop <= low or high <= start:
                return math.inf
            middle = (low + high) // 2
            return self._added[node] + min(
                query(2 * node, low, middle), query(2 * node + 1, middle, high)
            )

        return query(1, 0, self._width)

    def values(self) -> list[int]:
        """Return the values with all updates applied."""
        ancestor_deltas = [0] * (2 * self._width)
        for node in range(2, 2 * self._width):
            ancestor_deltas[node] = ancestor_deltas[node // 2] + self._added[node // 2]
        return [
            self._least[leaf] + ancestor_deltas[leaf]
            for leaf in range(self._width, self._width + self._size)
        ]

    def _refresh(self, node: int) -> None:
        self._least[node] = self._added[node] + min(
            self._least[2 * node], self._least[2 * node + 1]
        )
