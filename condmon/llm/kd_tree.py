"""K-d trees over vectors of small counts, searched for many vectors at once."""

from __future__ import annotations

import numpy as np

#: A node may part its vectors by "more than" any of these counts.
CUTS = range(4)


class KdTree:
    """A tree of ``depth`` levels; every node parts its vectors as evenly as one
    coordinate and one of ``CUTS`` allow.

    ``order`` lists the vectors leaf by leaf; leaf ``i`` holds
    ``order[edges[i] : edges[i + 1]]``.
    """

    def __init__(self, vectors: np.ndarray, depth: int):
        n, size = vectors.shape
        self.order, self.edges = np.arange(n), np.array([0, n])
        self.levels: list[tuple[np.ndarray, ...]] = []
        low, high = np.zeros((1, size), np.int64), np.full((1, size), np.iinfo(np.int32).max, np.int64)
        for _ in range(depth):
            nodes = np.arange(len(low))
            even = np.empty((len(nodes), len(CUTS), size), np.int64)
            for cut in CUTS:
                above = np.zeros((n + 1, size), np.int32)
                np.cumsum(vectors[self.order] > cut, axis=0, out=above[1:])
                above = above[self.edges[1:]] - above[self.edges[:-1]]
                even[:, cut] = np.minimum(above, np.diff(self.edges)[:, None] - above)
            cut, axis = np.divmod(even.reshape(len(nodes), -1).argmax(axis=1), size)
            self.levels.append((axis, cut, low[nodes, axis], high[nodes, axis]))
            node = np.repeat(nodes, np.diff(self.edges))
            child = 2 * node + (vectors[self.order, axis[node]] > cut[node])
            self.order = self.order[np.argsort(child, kind="stable")]
            self.edges = np.concatenate([[0], np.cumsum(np.bincount(child, minlength=2 * len(nodes)))])
            low, high = np.repeat(low, 2, axis=0), np.repeat(high, 2, axis=0)
            high[2 * nodes, axis] = np.minimum(high[2 * nodes, axis], cut)
            low[2 * nodes + 1, axis] = np.maximum(low[2 * nodes + 1, axis], cut + 1)

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf each vector belongs to."""
        node, rows = np.zeros(len(vectors), np.int64), np.arange(len(vectors))
        for axis, cut, _, _ in self.levels:
            node = 2 * node + (vectors[rows, axis[node]] > cut[node])
        return node

    def search(self, vectors: np.ndarray, more: int, fewer: int) -> tuple[np.ndarray, np.ndarray]:
        """``(row, leaf)`` for every leaf whose box holds a vector that a row of
        ``vectors`` becomes by adding at most ``more`` and taking away at most
        ``fewer`` counts."""
        row, node = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
        added, taken = np.zeros(len(vectors), np.int64), np.zeros(len(vectors), np.int64)
        for axis, cut, low, high in self.levels:
            value = vectors[row, axis[node]].astype(np.int64)
            edge = cut[node]
            # A box's distance on this axis replaces that of the box around it.
            left = taken + np.maximum(value - edge, 0) - np.maximum(value - high[node], 0)
            right = added + np.maximum(edge + 1 - value, 0) - np.maximum(low[node] - value, 0)
            a, b = np.flatnonzero(left <= fewer), np.flatnonzero(right <= more)
            row = np.concatenate([row[a], row[b]])
            added, taken = np.concatenate([added[a], right[b]]), np.concatenate([left[a], taken[b]])
            node = np.concatenate([2 * node[a], 2 * node[b] + 1])
        return row, node
