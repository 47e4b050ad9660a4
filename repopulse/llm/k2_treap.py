"""A K2-treap: a sparse grid as a compressed quadtree that knows the greatest value of each cell.

A cell covers a square whose side is a power of two.  Only cells that hold a value are
kept, level by level from the whole grid down to single values.  A cell above the lowest level is
two bytes: which of its four quarters hold values, and its greatest value, rounded up
to a multiple of ``STEP``.  Where a cell's quarters are follows from the number of quarters
before it, so no pointers are stored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

STEP = 4096  # values below 255 * STEP fit

_BITS = np.array([bin(mask).count("1") for mask in range(16)], np.int64)
_BELOW = np.array([[bin(mask & ((1 << quarter) - 1)).count("1") for quarter in range(4)] for mask in range(16)])


def encode(rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> tuple[int, bytes, bytes, bytes]:
    """Depth, quarters, greatest values and single values of a grid with one value in each place at most."""
    side = int(max(rows.max(initial=0), columns.max(initial=0))) + 1
    depth = max(1, (side - 1).bit_length())
    cells = _spread(rows) << np.uint64(1) | _spread(columns)
    order = np.argsort(cells, kind="stable")
    cells, greatest = cells[order], values[order].astype(np.int64)
    singles, quarters, tops = greatest.astype("<u4"), [], []
    for _ in range(depth if len(cells) else 0):
        above = cells >> np.uint64(2)
        first = np.flatnonzero(np.r_[True, above[1:] != above[:-1]])
        quarters.append(np.bitwise_or.reduceat((1 << (cells & np.uint64(3)).astype(np.int64)), first).astype(np.uint8))
        greatest = np.maximum.reduceat(greatest, first)
        tops.append((-(-greatest // STEP)).astype(np.uint8))
        cells = above[first]
    joined = [np.concatenate(levels[::-1]).tobytes() if levels else b"" for levels in (quarters, tops)]
    return depth, *joined, singles.tobytes()


def _spread(numbers: np.ndarray) -> np.ndarray:
    """The bits of 32-bit numbers with a zero before each."""
    wide = numbers.astype(np.uint64)
    for shift, mask in (
        (16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
        (2, 0x3333333333333333), (1, 0x5555555555555555),
    ):
        wide = (wide | wide << np.uint64(shift)) & np.uint64(mask)
    return wide


@dataclass
class Frontier:
    """Ranges of columns still to be searched, each with one cell for every row asked for."""

    level: np.ndarray
    column: np.ndarray
    cells: np.ndarray
    bound: np.ndarray

    def take(self, chosen: np.ndarray) -> Frontier:
        return Frontier(self.level[chosen], self.column[chosen], self.cells[chosen], self.bound[chosen])

    def join(self, other: Frontier) -> Frontier:
        pairs = zip(vars(self).values(), vars(other).values())
        return Frontier(*(np.concatenate(pair) for pair in pairs))


class K2Treap:
    """An encoded grid, ready for searches."""

    def __init__(self, depth: int, quarters: bytes, tops: bytes, singles: bytes):
        values = np.frombuffer(singles, "<u4").astype(np.int64)
        self.depth = depth
        self.quarters = np.zeros(len(quarters) + len(values) + 1, np.uint8)
        self.quarters[: len(quarters)] = np.frombuffer(quarters, np.uint8)
        held = _BITS[self.quarters]
        self.first = np.cumsum(held) - held + 1
        self.greatest = np.r_[np.frombuffer(tops, np.uint8).astype(np.int64) * STEP, values, 0]
        self.nothing = len(self.greatest) - 1  # a cell without values

    def best_columns(
        self, rows: np.ndarray, weights: np.ndarray, n: int, floor: int = 0, at_once: int = 64
    ) -> tuple[np.ndarray, np.ndarray]:
        """Columns and their weighted sums over ``rows``: the ``n`` greatest sums, with all
        columns that equal the last of them, and without sums of 0 or below ``floor``.

        The rows' paths go down the tree together.  Ranges of columns with the highest bounds
        are halved first, until no bound reaches the ``n``-th best sum found.
        """
        root = np.zeros((1, len(rows)), np.int64)
        start = self.greatest[root] @ weights
        open_ranges = Frontier(np.array([self.depth]), np.zeros(1, np.int64), root, start)
        columns, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
        floor = max(floor, 1)
        while True:
            open_ranges = open_ranges.take(open_ranges.bound >= floor)
            if not len(open_ranges.bound):
                return columns[sums >= floor], sums[sums >= floor]
            first = np.zeros(len(open_ranges.bound), bool)
            first[np.argsort(-open_ranges.bound, kind="stable")[:at_once]] = True
            halves = self._halve(open_ranges.take(first), rows, weights)
            single = halves.level == 0
            columns, sums = np.r_[columns, halves.column[single]], np.r_[sums, halves.bound[single]]
            if len(sums) >= n:
                floor = max(floor, int(np.partition(sums, len(sums) - n)[len(sums) - n]))
            open_ranges = open_ranges.take(~first).join(halves.take(~single))

    def _halve(self, ranges: Frontier, rows: np.ndarray, weights: np.ndarray) -> Frontier:
        level = ranges.level - 1
        lower_row = rows[None, :] >> level[:, None] & 1
        held = self.quarters[ranges.cells]
        halves = []
        for right in (0, 1):
            quarter = 2 * lower_row + right
            cells = np.where(held >> quarter & 1, self.first[ranges.cells] + _BELOW[held, quarter], self.nothing)
            halves.append(Frontier(level, ranges.column | right << level, cells, self.greatest[cells] @ weights))
        return halves[0].join(halves[1])
