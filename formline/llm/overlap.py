"""Exact Jaccard similarity matching among the sets in one tile."""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from formline.llm.words import RaggedIntArray, concatenated_ranges, find_run_starts


class _InvertedIndex:
    """Maps each element that occurs in more than one set to the sets that contain it."""

    def __init__(self, sets: RaggedIntArray) -> None:
        order = np.argsort(sets.values)
        elements = sets.values[order]
        run_lengths = np.diff(find_run_starts(elements), append=len(order))
        is_shared = np.repeat(run_lengths > 1, run_lengths)
        self.elements = elements[is_shared]
        self.holders = sets.owners[order[is_shared]]
        self._visits = 0

    def overlaps(self, elements: np.ndarray, is_active: np.ndarray) -> np.ndarray:
        """Count how many of `elements` each active set contains.

        Inactive sets are periodically pruned from the index, so they must never be reactivated.
        """
        if self._visits > len(self.holders):
            mask = is_active[self.holders]
            self.elements, self.holders, self._visits = (
                self.elements[mask],
                self.holders[mask],
                0,
            )
        starts = np.searchsorted(self.elements, elements)
        lengths = np.searchsorted(self.elements, elements, "right") - starts
        hits = self.holders[concatenated_ranges(starts, lengths)]
        self._visits += len(hits)
        return np.bincount(hits, minlength=len(is_active))


def find_spanning_links(sets: RaggedIntArray, threshold: Fraction) -> np.ndarray:
    """Return a spanning forest of the pairs that meet the Jaccard threshold, as set index pairs.

    Each set is compared only with unvisited sets, so a group of near duplicates takes roughly
    linear time and yields one edge per member.
    """
    index = _InvertedIndex(sets)
    set_elements = sets.lists()
    sizes = sets.sizes
    numerator, denominator = threshold.as_integer_ratio()
    shared_counts = np.bincount(index.holders, minlength=len(sizes))
    unvisited = (shared_counts > 0) & (shared_counts * denominator >= numerator * sizes)
    edges = []
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        unvisited[root] = False
        while frontier:
            node = frontier.pop()
            overlaps = index.overlaps(set_elements[node], unvisited)
            is_similar = overlaps * denominator >= numerator * (
                sizes + sizes[node] - overlaps
            )
            neighbours = np.flatnonzero(unvisited & is_similar)
            unvisited[neighbours] = False
            frontier.extend(neighbours)
            edges.extend((node, neighbour) for neighbour in neighbours)
    return np.array(edges, np.int64).reshape(-1, 2)
