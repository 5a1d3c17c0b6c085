"""Small summaries of many values, and mixtures fitted from them.

A summary is a table of entries: ``n`` values with their ``mean`` and their
variance ``var`` around it. A single value is an entry with ``n = 1`` and no
variance, a published component one with the component's share of the rows.
Summaries merge by union, so nothing has to be read again. Where a group has
more entries than allowed, neighbours are joined: the number of values in an
entry times its width is about the same everywhere, so that dense and sparse
parts both keep their shape, and far outliers stay alone. Counts, mean and
variance of the whole group are kept.

In a fit, an entry's log density under a component is the mean over its values.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Sequence
from itertools import count

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normix.session import broadcast_if_small, stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need only NumPy and pandas

MAX_ENTRIES = 2000
# Entries that one task joins at a time.
ENTRIES_PER_TASK = 1_000_000
HALF_LN_2PI = 0.5 * math.log(2 * math.pi)
ENTRY = ["n", "mean", "var"]


def join_neighbours(entries: pd.DataFrame, size: int) -> pd.DataFrame:
    """At most ``size`` entries for the same values; equal means always become one entry."""
    n, mean, var = entries.sort_values("mean", kind="stable")[ENTRY].to_numpy(float).T
    step = np.sqrt(np.diff(mean)) * np.sqrt(n[1:] + n[:-1])
    if np.count_nonzero(step) < size:
        cell = np.cumsum(np.append(0, step > 0))
    else:
        # The widest gaps each end an entry; the others share what is left.
        widest = np.sort(step)[::-1][: size - 1]
        left = step.sum() - np.cumsum(widest) + widest
        width = left / np.arange(size - 1, 0, -1)
        width = width[np.argmax(widest <= width)]
        cell = np.floor(np.cumsum(np.append(0, np.minimum(step, width) / width)))
    first = np.flatnonzero(np.diff(cell, prepend=-1))
    rows = np.add.reduceat(n, first)
    of = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(n))))
    centre = mean[first] + np.add.reduceat(n * (mean - mean[first][of]), first) / rows
    spread = np.add.reduceat(n * (var + (mean - centre[of]) ** 2), first) / rows
    return pd.DataFrame({"n": rows, "mean": centre, "var": spread})


def _join_in_tasks(entries: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    def join(key: tuple, own: pd.DataFrame) -> pd.DataFrame:
        return join_neighbours(own, size).assign(**dict(zip(keys, key)))

    schema = entries.select(*keys, *ENTRY).schema
    return entries.groupBy(*keys).applyInPandas(lambda key, own: join(key, own)[schema.names], schema)


def summarise(entries: DataFrame, keys: Sequence[str], size: int = MAX_ENTRIES, per_task: int = ENTRIES_PER_TASK) -> DataFrame:
    """The entries of each group, joined to at most ``size`` where there are more.

    Equal values are counted first. A group with very many different ones is
    joined in parts, then the parts are.
    """
    entries = stored(entries.groupBy(*keys, "mean", "var").agg(F.sum("n").cast("double").alias("n")))
    large = stored(entries.groupBy(*keys).agg(F.count(F.lit(1)).alias("entries")).where(F.col("entries") > size))
    most = large.agg(F.max("entries")).first()[0]
    if most is None:
        return entries.select(*keys, *ENTRY)
    groups = broadcast_if_small(large.select(*keys))
    joined = entries.join(groups, list(keys), "left_semi")
    while most > per_task:
        parts = math.ceil(most / per_task)
        part = F.pmod(F.xxhash64("mean", "var"), F.lit(parts)).alias("part")
        joined = stored(_join_in_tasks(joined.select("*", part), [*keys, "part"], size).drop("part"))
        most = parts * size if parts * size < most else 0
    return entries.join(groups, list(keys), "left_anti").select(*keys, *ENTRY).unionByName(_join_in_tasks(joined, keys, size))


def component_sums(n: np.ndarray, mean: np.ndarray, var: np.ndarray, means: np.ndarray, stds: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Log-likelihood, and per component the sums of shares, distances and squared distances, as rows of one array."""
    away = mean - means[:, None]
    squares = away * away + var
    share = (np.log(weights) - np.log(stds) - HALF_LN_2PI)[:, None] - squares / (2 * stds * stds)[:, None]
    top = share.max(axis=0)
    share = np.exp(share - top)
    total = share.sum(axis=0)
    share *= n / total
    likelihood = np.full(len(means), np.sum(n * (top + np.log(total))))
    return np.array([likelihood, share.sum(axis=1), (share * away).sum(axis=1), (share * squares).sum(axis=1)])


def fit_entries(sums: Callable, start: Sequence[np.ndarray], tol: float, max_iter: int) -> tuple[np.ndarray, int, float, bool] | None:
    """Improve ``start`` (means, stds, weights) until a step changes the log-likelihood by at most ``tol``.

    ``sums`` gives the :func:`component_sums` of all entries. Returns the
    parameters, steps, log-likelihood and whether it converged; None where a
    component loses its weight or spread.
    """
    params, before = np.array(start, float), math.nan
    for t in count():
        (likelihood, *_), shares, away, squares = sums(*params)
        converged = abs(likelihood - before) <= tol
        if converged or t == max_iter:
            return params, t, float(likelihood), bool(converged)
        with np.errstate(divide="ignore", invalid="ignore"):
            shift = away / shares
            params = np.array([params[0] + shift, np.sqrt(np.maximum(squares / shares - shift * shift, 0)), shares / shares.sum()])
        if not (np.isfinite(params).all() and (params[1:] > 0).all()):
            return None
        before = likelihood
