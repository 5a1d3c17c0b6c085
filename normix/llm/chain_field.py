"""A linear-chain conditional random field that marks each item of a sequence or leaves it.

The score of a marking adds a weight for every sign of each marked item, and
one for each pair of neighbours, which depends on whether the two belong
together. Training raises the probability of the given markings; decoding finds
the best marking as a whole by the Viterbi algorithm.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np

PASSES = 80
STEP = 0.2
PENALTY = 0.02
LEAST_USES = 5


@dataclass
class ChainField:
    weights: dict[str, float]
    pairs: list  # [belong together?][mark before][mark]

    def mark(self, signs: list[set[str]], together: list[bool]) -> list[bool]:
        """The most probable marking of a sequence."""
        rest, marked, back = 0.0, 0.0, []
        for i, (own, same) in enumerate(zip(signs, together)):
            own = sum(self.weights.get(s, 0.0) for s in own)
            if i:
                pairs = self.pairs[same]
                to_rest, to_marked = (rest + pairs[0][0], marked + pairs[1][0]), (rest + pairs[0][1], marked + pairs[1][1])
                back.append((to_rest[1] > to_rest[0], to_marked[1] > to_marked[0]))
                rest, marked = max(to_rest), max(to_marked)
            marked += own
        best = [marked > rest] if signs else []
        for step in reversed(back):
            best.append(step[best[-1]])
        return best[::-1]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def learn(sequences: list[tuple[list[set[str]], list[bool], list[bool]]]) -> ChainField:
    """Fit a field to sequences of signs, whether each item belongs with the one before, and marks."""
    sequences = [s for s in sequences if s[0]]
    uses = Counter(sign for signs, _, _ in sequences for own in signs for sign in own)
    names = sorted(s for s, n in uses.items() if n >= LEAST_USES)
    column = {s: i for i, s in enumerate(names)}
    n, longest = len(sequences), max((len(s[0]) for s in sequences), default=0)
    x = np.zeros((n, longest, len(names)), np.float32)
    same, marks, real = np.zeros((n, longest), int), np.zeros((n, longest), int), np.zeros((n, longest), bool)
    for i, (signs, together, marked) in enumerate(sequences):
        for j, own in enumerate(signs):
            x[i, j, [column[s] for s in own if s in column]] = 1
        same[i, : len(signs)], marks[i, : len(signs)], real[i, : len(signs)] = together, marked, True
    given = np.zeros((2, 2, 2))
    np.add.at(given, (same[:, 1:][real[:, 1:]], marks[:, :-1][real[:, 1:]], marks[:, 1:][real[:, 1:]]), 1)
    theta = np.zeros(len(names) + 8)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, PASSES + 1 if n else 1):
        own, pairs = x @ theta[:-8].astype(np.float32), theta[-8:].reshape(2, 2, 2)
        own = np.stack([np.zeros_like(own), own], axis=2).astype(float)
        forward, backward = [own[:, 0]], [np.zeros((n, 2))]
        for t in range(1, longest):
            on = _log_sum(forward[-1][:, :, None] + pairs[same[:, t]], 1) + own[:, t]
            forward.append(np.where(real[:, t, None], on, forward[-1]))
        for t in range(longest - 1, 0, -1):
            on = _log_sum(pairs[same[:, t]] + (own[:, t] + backward[-1])[:, None, :], 2)
            backward.append(np.where(real[:, t, None], on, backward[-1]))
        backward.reverse()
        total = _log_sum(forward[-1], 1)
        likely = np.exp(np.stack(forward, 1) + np.stack(backward, 1) - total[:, None, None])[:, :, 1]
        expected = np.zeros((2, 2, 2))
        for t in range(1, longest):
            both = forward[t - 1][:, :, None] + pairs[same[:, t]] + (own[:, t] + backward[t])[:, None, :] - total[:, None, None]
            np.add.at(expected, same[:, t][real[:, t]], np.exp(both[real[:, t]]))
        slope = np.concatenate([np.einsum("ijk,ij->k", x, np.where(real, marks - likely, 0)), (given - expected).ravel()]) / n - PENALTY * theta / 10
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta += STEP * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return ChainField(dict(zip(names, theta.tolist())), theta[-8:].reshape(2, 2, 2).tolist())
