"""Plain NumPy versions of the mixture computations, used to check the Spark jobs.

Everything here follows the textbook definitions directly: per-row densities,
responsibilities, and the variance taken in a second pass around the new mean.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np

LN_2PI = math.log(2 * math.pi)


def log_terms(x, means, stds, weights):
    x = np.asarray(x, float)[:, None]
    m, s, w = (np.asarray(v, float)[None, :] for v in (means, stds, weights))
    return np.log(w) - np.log(s) - 0.5 * LN_2PI - 0.5 * ((x - m) / s) ** 2


def log_likelihood(x, means, stds, weights):
    lt = log_terms(x, means, stds, weights)
    top = lt.max(axis=1)
    return float(np.sum(top + np.log(np.exp(lt - top[:, None]).sum(axis=1))))


def responsibilities(x, means, stds, weights):
    lt = log_terms(x, means, stds, weights)
    e = np.exp(lt - lt.max(axis=1)[:, None])
    return e / e.sum(axis=1)[:, None]


def em_step(x, means, stds, weights):
    """One M-step from the given parameters; the std is taken in a second pass."""
    x = np.asarray(x, float)
    g = responsibilities(x, means, stds, weights)
    a = g.sum(axis=0)
    with np.errstate(divide="ignore", invalid="ignore"):
        means = np.asarray(means, float)
        new_m = means + (g * (x[:, None] - means[None, :])).sum(axis=0) / a  # exact on one repeated value
        new_s = np.sqrt((g * (x[:, None] - new_m[None, :]) ** 2).sum(axis=0) / a)
    return new_m, new_s, a / len(x)


def fit(x, means, stds, weights, tol, max_iter=1000, t0=0):
    """EM with the stop rule of the library; None when a component collapses."""
    m, s, w = (np.asarray(v, float) for v in (means, stds, weights))
    prev = None
    t = t0
    while True:
        L = log_likelihood(x, m, s, w)
        if prev is not None and abs(L - prev) <= tol:
            return dict(n_iter=t, log_likelihood=L, means=m, stds=s, weights=w, converged=True)
        if t >= max_iter:
            return dict(n_iter=t, log_likelihood=L, means=m, stds=s, weights=w, converged=False)
        m2, s2, w2 = em_step(x, m, s, w)
        if not (np.all(w2 > 0) and np.all(s2 > 0) and np.all(np.isfinite(m2))):
            return None
        m, s, w, prev, t = m2, s2, w2, L, t + 1


def md5_key(*parts) -> str:
    return hashlib.md5(":".join(str(p) for p in parts).encode()).hexdigest()


def first_distinct(values, keys, k):
    """The first ``k`` distinct values when rows are ordered by ``keys``."""
    order = np.argsort(np.asarray(keys))
    seen: list[float] = []
    for v in np.asarray(values, float)[order]:
        v = 0.0 if v == 0 else float(v)
        if v not in seen:
            seen.append(v)
            if len(seen) == k:
                break
    return seen
