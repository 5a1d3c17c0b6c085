"""A ball tree over sparse vectors of whole numbers, searched for the largest inner products.

Each node is a ball round its vectors: a query's inner product with any of them
is at most that with the centre plus the query's length times the radius. A
search opens the most promising node first and stops when no open node can
reach the results it has. Bounds are rounded up by more than floating-point
error can take away; products themselves are sums of whole numbers. So results
are exact.
"""

from __future__ import annotations

import heapq

import numpy as np

LEAF_SIZE = 64
ROUNDING = 1e-9


class BallTree:
    """``rows`` and ``columns`` place each of the ``values``; rows are numbered from 0 in ascending order and none is empty."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, width: int):
        self.depth = max(0, int(np.ceil(np.log2(max(1, len(ids)) / LEAF_SIZE))))
        self.centres, self.radii = [], []
        self._first = np.searchsorted(rows, np.arange(len(ids) + 1))
        order = self._split(len(ids), rows, columns, values.astype(float), width)
        sizes = np.diff(self._first)[order]
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        take = np.repeat(self._first[order] - self.starts[:-1], sizes) + np.arange(len(values))
        self.ids, self.columns, self.values = ids[order], columns[take], values[take]

    def _split(self, n: int, rows, columns, values, width: int) -> np.ndarray:
        """Halve all balls of a level at once, between two vectors that lie far apart; returns the rows in leaf order."""
        order, ends = np.arange(n), np.array([0, n])
        lengths = np.bincount(rows, values * values, n)
        for level in range(self.depth + 1):
            node, sizes = np.empty(n, np.int64), np.diff(ends)
            node[order] = np.repeat(np.arange(len(sizes)), sizes)
            cell = node[rows] * width + columns
            dot = lambda points: np.bincount(rows, values * points.ravel()[cell], n)
            centres = np.bincount(cell, values, len(sizes) * width).reshape(-1, width) / sizes[:, None]
            around = (centres * centres).sum(axis=1)[node]
            apart = lengths - 2 * dot(centres) + around + ROUNDING * (lengths + around) + 1
            self.centres.append(centres)
            self.radii.append(np.sqrt(np.maximum.reduceat(apart[order], ends[:-1])))
            if level < self.depth:
                one = self._dense(self._farthest(apart, order, ends), columns, values, width)
                to_one = dot(one)
                other = self._dense(self._farthest(lengths - 2 * to_one, order, ends), columns, values, width)
                order = order[np.lexsort(((to_one - dot(other))[order], node[order]))]
                ends = np.sort(np.concatenate([ends, (ends[:-1] + ends[1:]) // 2]))
        self.ends = ends
        return order

    @staticmethod
    def _farthest(distance: np.ndarray, order: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return np.array([order[a + np.argmax(distance[order[a:b]])] for a, b in zip(ends[:-1], ends[1:])])

    def _dense(self, chosen: np.ndarray, columns, values, width: int) -> np.ndarray:
        points = np.zeros((len(chosen), width))
        for point, row in zip(points, chosen):
            entries = slice(self._first[row], self._first[row + 1])
            point[columns[entries]] = values[entries]
        return points

    def search(self, queries: np.ndarray, top: int, least: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each row of ``queries``, the ids and products of its ``top`` best vectors, none below its ``least``.

        Equal products go by ascending id. Queries are whole numbers, 0 or more.
        """
        lengths = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
        reach = [(c @ queries.T.astype(float) + r[:, None] * lengths) * (1 + ROUNDING) + 1 for c, r in zip(self.centres, self.radii)]
        return [self._best(q, top, int(least[i]), [level[:, i].tolist() for level in reach]) for i, q in enumerate(queries)]

    def _best(self, query: np.ndarray, top: int, least: int, reach: list[list[float]]) -> tuple[np.ndarray, np.ndarray]:
        ids, products = np.empty(0, np.int64), np.empty(0, np.int64)
        balls = [(-reach[0][0], 0, 0)]
        while balls and -balls[0][0] >= least:
            _, level, node = heapq.heappop(balls)
            if level < self.depth:
                for child in (2 * node, 2 * node + 1):
                    if reach[level + 1][child] >= least:
                        heapq.heappush(balls, (-reach[level + 1][child], level + 1, child))
                continue
            a, b = self.ends[node], self.ends[node + 1]
            entries = slice(self.starts[a], self.starts[b])
            found = np.add.reduceat(query[self.columns[entries]] * self.values[entries], self.starts[a:b] - self.starts[a])
            good = found >= least
            if good.any():
                ids, products = np.concatenate([ids, self.ids[a:b][good]]), np.concatenate([products, found[good]])
                if len(ids) >= top:
                    best = np.lexsort((ids, -products))[:top]
                    ids, products = ids[best], products[best]
                    least = int(products[-1])
        return ids, products
