"""A k-d tree over count vectors that finds all points within an L1 distance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


class Tree:
    """Points are halved at the median of the coordinate that spreads most, down to
    ``leaf`` points; equal points stay together.  ``boxes`` says how far each node's
    points reach or, in a tree that ``fills`` the space, where the borders to its
    neighbours are; ``rows`` says which points a leaf holds.  No coordinate is negative."""

    def __init__(self, points: np.ndarray, leaf: int = 48, fills: bool = False):
        self.points, self.fills, self.boxes, self.children, self.rows = points, fills, [], [], []
        if len(points):
            self._grow(np.arange(len(points)), leaf, np.zeros_like(points[0]), np.full_like(points[0], np.iinfo(points.dtype).max))

    def _grow(self, rows: np.ndarray, leaf: int, *borders: np.ndarray) -> int:
        held = self.points[rows]
        low, high = held.min(axis=0), held.max(axis=0)
        node = len(self.boxes)
        self.boxes.append(borders if self.fills else (low, high))
        self.children.append(())
        self.rows.append(rows)
        if len(rows) > leaf and (high > low).any():
            at = held.var(axis=0).argmax()
            cut = min(int(np.median(held[:, at])), high[at] - 1)
            left = held[:, at] <= cut
            below, above = borders[1].copy(), borders[0].copy()
            below[at], above[at] = cut, cut + 1
            self.rows[node] = rows[:0]
            self.children[node] = self._grow(rows[left], leaf, borders[0], below), self._grow(rows[~left], leaf, above, borders[1])
        return node

    def leaves(self, queries: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the queries whose distance from its box is at most ``radius``."""
        waiting = [(0, np.arange(len(queries)))] if self.boxes else []
        while waiting:
            node, asking = waiting.pop()
            low, high = self.boxes[node]
            q = queries[asking]
            asking = asking[(np.maximum(low - q, 0) + np.maximum(q - high, 0)).sum(axis=1) <= radius]
            if not len(asking):
                continue
            if self.children[node]:
                waiting += [(child, asking) for child in self.children[node]]
            else:
                yield node, asking

    def near(self, queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(query, point) numbers of all pairs at most ``radius`` apart, leaf by leaf."""
        for node, asking in self.leaves(queries, radius):
            rows = self.rows[node]
            block = max(1, (1 << 22) // (len(rows) * self.points.shape[1]))
            for at in range(0, len(asking), block):
                part = asking[at:at + block]
                q, p = np.nonzero(np.abs(queries[part, None] - self.points[rows]).sum(axis=2) <= radius)
                yield part[q], rows[p]
