"""How far two places of a sequence go on alike, answered at once for many pairs.

Only places in a difference cover are sorted by what follows them: of any two
places, some equal shift of fewer than ``PERIOD`` steps leads both into the
cover. So a question compares those few items one by one and then looks up the
smallest common length between two sorted neighbours in a sparse table.
"""

from __future__ import annotations

import numpy as np

# Every remainder by 13 is a difference of two of these.
COVER = (0, 1, 3, 9)
PERIOD = 13
SHIFT = np.array([[min(s for s in range(PERIOD) if {(a + s) % PERIOD, (b + s) % PERIOD} <= set(COVER)) for b in range(PERIOD)] for a in range(PERIOD)])


def matching(x: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int = 1) -> np.ndarray:
    """How many items from ``a`` and ``b`` on are equal, up to ``most`` of each pair; ``step`` -1 goes backwards."""
    count = np.zeros(len(a), np.int64)
    going, done = np.flatnonzero(most > 0), 0
    while len(going):
        going = going[x[a[going] + step * done] == x[b[going] + step * done]]
        done += 1
        count[going] = done
        going = going[most[going] > done]
    return count


class SharedPrefixes:
    """``x`` holds numbers; its last one must occur nowhere else, and no part longer than ``longest`` twice."""

    def __init__(self, x: np.ndarray, longest: int):
        self.x, n = x, len(x)
        places = np.flatnonzero(np.isin(np.arange(n) % PERIOD, COVER))
        m = len(places)
        self.index = np.full(n + 1, m)
        self.index[places] = np.arange(m)
        columns = [x[np.minimum(places + t, n - 1)] for t in range(PERIOD)]
        order = np.lexsort(columns[::-1])
        differs = np.any([c[order[1:]] != c[order[:-1]] for c in columns], axis=0)
        levels, span = [(self._ranks(order, differs), PERIOD)], PERIOD
        while span <= longest and not differs.all():
            ranks = levels[-1][0]
            key = ranks[:m] * (m + 1) + ranks[self.index[np.minimum(places + span, n)]] + 1
            order = np.argsort(key, kind="stable")
            differs = key[order[1:]] != key[order[:-1]]
            span *= 2
            levels.append((self._ranks(order, differs), span))
        self.ranks = levels[-1][0]
        self.least = self._table(self._common(places[order[:-1]], places[order[1:]], levels))

    @staticmethod
    def _ranks(order: np.ndarray, differs: np.ndarray) -> np.ndarray:
        """The place of each sampled suffix among the sorted ones, equal ones alike; -1 beyond the last."""
        ranks = np.full(len(order) + 1, -1)
        ranks[order] = np.concatenate([[0], np.cumsum(differs)])
        return ranks

    def _common(self, a: np.ndarray, b: np.ndarray, levels: list[tuple[np.ndarray, int]]) -> np.ndarray:
        """Common lengths of pairs of sampled places, by halving steps."""
        length = np.zeros(len(a), np.int64)
        for ranks, span in reversed(levels):
            length += span * (ranks[self.index[a + length]] == ranks[self.index[b + length]])
        return length + matching(self.x, a + length, b + length, np.full(len(a), PERIOD))

    @staticmethod
    def _table(common: np.ndarray) -> np.ndarray:
        """Row ``k`` holds the least of each 2**k neighbours."""
        rows = [common]
        while 2 ** len(rows) <= len(common):
            half = 2 ** (len(rows) - 1)
            row = rows[-1].copy()
            np.minimum(row[:-half], rows[-1][half:], out=row[:-half])
            rows.append(row)
        return np.array(rows)

    def lengths(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many items from ``a`` and from ``b`` on are equal; ``a`` and ``b`` differ in each pair."""
        shift = SHIFT[a % PERIOD, b % PERIOD]
        length = matching(self.x, a, b, shift)
        on = np.flatnonzero(length == shift)
        one, other = (self.ranks[self.index[p[on] + shift[on]]] for p in (a, b))
        low, high = np.minimum(one, other), np.maximum(one, other)
        k = np.frexp(high - low)[1] - 1
        length[on] += np.minimum(self.least[k, low], self.least[k, high - (1 << k)])
        return length
