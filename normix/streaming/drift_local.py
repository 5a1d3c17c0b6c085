"""All refits that the measurements of one series call for, worked out in one task.

Each refit decides under which model later hours are judged, so a series' refits
follow one another. Series don't depend on each other, and a task holds all
measurements of a series of bounded size.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle

from normix.operators.em_local import KIND_FIT, fit_one

# Shipped to executors by value, like the fit itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HOUR = 3_600_000_000  # in microseconds, as all times here


def first_drift(at: np.ndarray, x: np.ndarray, models: list[tuple], since: int, until: float, hours: int, tolerance: float) -> tuple[int, tuple] | None:
    """The end of the first hour from ``since`` on that ends ``hours`` of drift under one model, and that model.

    ``at`` ascends. ``models`` are ``(valid_from, usable, means, stds, weights)`` in the order in which they take over.
    """
    for i, (begin, _, m, s, w) in enumerate(models):
        end = models[i + 1][0] if i + 1 < len(models) else np.inf
        # A model that takes over within an hour judges from the next hour on.
        begin = max(-(-begin // HOUR) * HOUR, since)
        end = min(-(-end // HOUR) * HOUR, until // HOUR * HOUR)
        present = (s > 0) & (w > 0)
        lo, hi = np.searchsorted(at, [begin, end])
        if begin >= end or lo == hi or not present.any():
            continue
        m, s, w = m[present], s[present], w[present]
        hour, first, n = np.unique(at[lo:hi] // HOUR, return_index=True, return_counts=True)
        drifts = np.add.reduceat(log_densities(x[lo:hi], m, s, w), first) / n < np.sum(w * np.log(w / s)) - tolerance
        start = None
        for h, drift in zip(hour.tolist(), drifts.tolist()):
            if not drift:
                start = None
                continue
            start = h if start is None else start
            if h >= start + hours - 1:
                return (h + 1) * HOUR, models[i]
    return None


def log_densities(x: np.ndarray, m: np.ndarray, s: np.ndarray, w: np.ndarray) -> np.ndarray:
    terms = np.log(w / s)[:, None] - 0.5 * np.log(2 * np.pi) - 0.5 * ((x - m[:, None]) / s[:, None]) ** 2
    return np.logaddexp.reduce(terms, axis=0)


def make_follower(slots: int, max_iter: int, hours: int, tolerance: float) -> Callable:
    """A co-grouped map function: the rows of a series, and its models with the time from which to judge."""

    def follow(rows: pd.DataFrame, versions: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rows) and len(versions):
            rows = rows.sort_values("at", kind="stable")
            at, x = rows["at"].to_numpy(), rows["value"].to_numpy(dtype=float)
            versions = versions.sort_values(["begin", "version"])
            m, s, w = (versions[[f"{p}{j}" for j in range(slots)]].to_numpy(dtype=float) for p in "msw")
            models = [(int(b), bool(u), m[i, :k], s[i, :k], w[i, :k]) for i, (b, u, k) in enumerate(zip(versions["begin"], versions["usable"], versions["k"]))]
            series_id, tol, since, until = versions[["series_id", "tol", "since", "until"]].iloc[0]
            due = first_drift(at, x, models, int(since), until, hours, tolerance)
            while due:
                end, (_, usable, *start) = due
                known = x[: np.searchsorted(at, end)]
                enough = usable and len(np.unique(known)) >= len(start[0])
                fit = [r for r in fit_one(known, *start, 0, tol, np.nan, max_iter) if r[0] == KIND_FIT] if enough else []
                out += [(series_id, end, j, mean, std, weight, t, n, L, converged) for _, t, j, mean, std, weight, L, n, converged, _ in fit]
                if fit:
                    made = tuple(np.array([r[i] for r in fit]) for i in (3, 4, 5))
                    models = [v for v in models if v[0] <= end] + [(end, True, *made)] + [v for v in models if v[0] > end]
                else:
                    out.append((series_id, end, *[None] * 8))
                due = first_drift(at, x, models, end, until, hours, tolerance)
        names = ["series_id", "end", "component", "mean", "std", "weight", "n_iter", "n_rows", "log_likelihood", "converged"]
        return pd.DataFrame(out, columns=names)

    return follow
