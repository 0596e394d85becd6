"""Split a sequence of indivisible groups into contiguous partitions, minimising the largest.

The sequence is too large to collect to the driver, so the search runs on a summary: cells that
record only their first and last group boundary. A cut that falls between the two is assumed to be
valid and recorded as unverified. The cells around such cuts are then refined by a Spark
aggregation, and the search repeats until no cut is unverified. The assumption is optimistic (it can
only make a capacity look feasible), so the final result is the exact optimum.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Sequence
from heapq import nsmallest
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each refinement splits this many cells per partition, each into at most 2**_SPLIT_BITS subcells.
_CELLS_PER_PART = 12
_SPLIT_BITS = 6


class Cell(NamedTuple):
    """The first and last group boundary in an aligned range of `2**scale` bytes."""

    first: int
    last: int
    scale: int


class BoundarySummary:
    """The known group boundaries from 0 to `total`. Records unverified offsets in `trusted`."""

    def __init__(self, cells: Sequence[Cell], total: int) -> None:
        self.total = total
        self.trusted: list[int] = []
        self._edges = [
            edge for cell in sorted(cells) for edge in (cell.first, cell.last)
        ]
        self._edges += [total, total]

    def at_most(self, offset: int) -> int:
        """Return the last boundary at or before `offset`."""
        return self._around(offset)[0]

    def at_least(self, offset: int) -> int:
        """Return the first boundary at or after `offset`."""
        return self._around(offset)[1]

    def _around(self, offset: int) -> tuple[int, int]:
        offset = min(max(offset, 0), self.total)
        index = bisect_left(self._edges, offset)
        if self._edges[index] == offset:
            return offset, offset
        if index % 2:
            self.trusted.append(offset)
            return offset, offset
        return self._edges[index - 1], self._edges[index]


def find_min_capacity(summary: BoundarySummary, num_partitions: int) -> int:
    """Binary search for the smallest capacity at which greedy packing fits all groups."""

    def is_feasible(capacity: int) -> bool:
        offset = 0
        for _ in range(num_partitions):
            offset = summary.at_most(offset + capacity)
        return offset == summary.total

    return bisect_left(range(summary.total), True, key=is_feasible)


def find_balanced_cuts(
    summary: BoundarySummary, num_partitions: int, capacity: int
) -> list[int]:
    """Return the start offsets of partitions 1 and up, balanced within a feasible `capacity`.

    Plain greedy packing would leave the last partitions small or empty. Here a partition is empty
    only if there are fewer groups than partitions.
    """
    earliest = [summary.total]
    latest = [summary.total]
    for _ in range(num_partitions - 1):
        earliest.append(summary.at_least(earliest[-1] - capacity))
        latest.append(summary.at_most(latest[-1] - 1))

    cuts = [0]
    for remaining in range(num_partitions - 1, 0, -1):
        start = cuts[-1]
        ideal = start + (summary.total - start) // (remaining + 1)
        below = summary.at_most(ideal)
        above = summary.at_least(ideal)
        nearest = below if ideal - below <= above - ideal else above
        capped = min(nearest, latest[remaining], summary.at_most(start + capacity))
        cuts.append(max(capped, earliest[remaining], summary.at_least(start + 1)))
    return cuts[1:]


def find_minimax_cuts(
    boundaries: DataFrame, total: int, num_partitions: int
) -> list[int]:
    """Return the optimal cut offsets for `total` bytes, given the `start` offset of each group."""
    cells = _collect_cells(
        boundaries, F.lit((total // (num_partitions << _SPLIT_BITS)).bit_length())
    )
    while True:
        capacity = find_min_capacity(BoundarySummary(cells, total), num_partitions)
        summary = BoundarySummary(cells, total)
        cuts = find_balanced_cuts(summary, num_partitions, capacity)
        if not summary.trusted:
            return cuts
        coarse_cells = _nearest(
            cells, sorted(summary.trusted), _CELLS_PER_PART * num_partitions
        )
        cells = [
            *(set(cells) - set(coarse_cells)),
            *_collect_cells(boundaries, _refinement_scale(coarse_cells)),
        ]


def _nearest(cells: Sequence[Cell], offsets: Sequence[int], count: int) -> list[Cell]:
    """Return the splittable cells at or nearest the sorted `offsets`, as cuts may shift nearby."""

    def distance(cell: Cell) -> int:
        index = bisect_right(offsets, cell.first)
        neighbours = offsets[max(index - 1, 0) : index + 1]
        return min(
            max(cell.first - offset, offset - cell.last) for offset in neighbours
        )

    return nsmallest(
        count, (cell for cell in cells if cell.first < cell.last), distance
    )


def _refinement_scale(cells: Sequence[Cell]) -> Column:
    """Return the scale at which to split a boundary's cell, or null if it is not in `cells`."""
    cell_ids_by_scale = defaultdict(list)
    for cell in cells:
        cell_ids_by_scale[cell.scale].append(str(cell.first >> cell.scale))
    cases = [
        f"WHEN shiftright(start, {scale}) IN ({', '.join(cell_ids)}) THEN {scale - _SPLIT_BITS}"
        for scale, cell_ids in cell_ids_by_scale.items()
    ]
    return F.expr(f"CASE {' '.join(cases)} END")


def _collect_cells(boundaries: DataFrame, scale: Column) -> list[Cell]:
    selected = boundaries.withColumn("scale", scale).filter(F.isnotnull("scale"))
    selected = selected.withColumn("scale", F.greatest("scale", F.lit(0)))
    cell_bounds = selected.groupBy("scale", F.expr("shiftright(start, scale)"))
    cell_bounds = cell_bounds.agg(
        F.min("start").alias("first"), F.max("start").alias("last")
    )
    return [Cell(*row) for row in cell_bounds.select(*Cell._fields).collect()]
