"""In-task EM for groups with a proven small row count.

A group whose row count is at most ``local_max_rows`` (counted by a Spark
aggregate first) is fitted inside one task: its rows are gathered there once
and every iteration runs there in NumPy, together with those of other groups,
instead of one Spark job per iteration. Larger groups take the distributed
passes of :mod:`normix.operators.em`. Both use the same formulas, stop rule and
collapse test, so a group's result does not depend on the path (up to the
order of floating-point sums).
"""

from __future__ import annotations

import json
import math
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import types as T

# The kernel below is shipped to executors by value, so they need only NumPy
# and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HALF_LN_2PI = 0.5 * math.log(2.0 * math.pi)

KIND_FIT = "fit"
KIND_REJECT = "reject"
KIND_COARSE = "coarse"  # the bins are too wide for this state; the fit goes on from it elsewhere

RESULT_FIELDS = [
    T.StructField("kind", T.StringType()),
    T.StructField("iteration", T.IntegerType()),
    T.StructField("component", T.IntegerType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("std", T.DoubleType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("log_likelihood", T.DoubleType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("converged", T.BooleanType()),
    T.StructField("reason", T.StringType()),
    T.StructField("tol", T.DoubleType()),
]


# Points per bin. Sums over the rows of a bin that is narrow enough (see Bins.resolve)
# then equal sums over its points up to the rounding of doubles.
POINTS = 14
# Groups take their steps together while their rows times components are at most so many.
BLOCK_SIZE = 65_536
# A variance that is a smaller part than this of the squared distance from the group's mean has lost digits.
KEEPS_DIGITS = 1e-5


class Bins:
    """The rows of one large group as sums per bin, which stand for the rows in every step of a fit.

    A step sums smooth functions of the value. Within a narrow bin such a
    function is a polynomial, up to rounding, so its sum over the bin's rows
    follows from its values at ``POINTS`` Chebyshev points. ``sums[:, i]`` is the
    sum of the i-th Chebyshev polynomial over the rows of each bin.
    """

    def __init__(self, number: np.ndarray, sums: np.ndarray, mid: float, width: float, n_rows: int):
        angle = np.pi * (np.arange(POINTS) + 0.5) / POINTS
        basis = np.cos(np.arange(POINTS)[:, None] * angle[None, :]) * 2 / POINTS
        basis[0] /= 2
        self.half, self.n_rows = width / 2, n_rows
        self.centres = mid + width * (number + 0.5)
        self.points = (self.centres[:, None] + self.half * np.cos(angle)[None, :]).ravel()
        self.weights = (sums @ basis).ravel()

    def resolve(self, m: np.ndarray, s: np.ndarray, w: np.ndarray) -> bool:
        """Whether the bins are narrow enough for this state.

        Responsibilities change fast where one component takes over from
        another; ``turn`` says by how much their log ratio changes over half a
        bin. It matters only where both have a share near the bin.
        """
        if not self.half <= s.min() / 4:
            return False
        d = self.centres[None, :] - m[:, None]
        terms = (np.log(w) - np.log(s))[:, None] - 0.5 * np.square(d / s[:, None])
        slope = -d / np.square(s)[:, None]
        top = terms.argmax(axis=0)[None, :]
        turn = np.abs(slope - np.take_along_axis(slope, top, 0)) * self.half
        below = np.take_along_axis(terms, top, 0) - terms
        return not np.any((turn > 0.25) & (below <= 35 + 7 * turn))


def e_step(x: np.ndarray, m: np.ndarray, s: np.ndarray, w: np.ndarray, counts: np.ndarray | None = None):
    """Log-likelihood and responsibilities (shape ``(k, n)``) of one group under ``(m, s, w)``.

    With ``counts`` each value counts so many times, in both.

    Components run along the first axis so that every reduction over rows
    reads contiguous memory; the work is done in place in one ``(k, n)`` array.
    """
    g = x[None, :] - m[:, None]
    g /= s[:, None]
    np.square(g, out=g)
    g *= -0.5
    g += (np.log(w) - np.log(s) - HALF_LN_2PI)[:, None]
    top = g.max(axis=0)
    g -= top[None, :]
    np.exp(g, out=g)
    tot = g.sum(axis=0)
    g /= tot[None, :]
    if counts is not None:
        g *= counts[None, :]
        return float(np.sum(counts * (top + np.log(tot)))), g
    return float(np.sum(top) + np.sum(np.log(tot))), g


def fit_one(x: np.ndarray, m, s, w, t0: int, tol: float, prev: float, max_iter: int, note: Callable | None = None, bins: Bins | None = None, noted: Callable | None = None):
    """EM for one group; yields result tuples without the group columns and ``tol``.

    ``note(t, m, s, w, L)`` is called with every state, then ``noted()``, before the next step starts.
    With ``bins``, ``x`` are their points, and the fit stops at a state that they are too wide for.
    """
    m, s, w = (np.asarray(v, float).copy() for v in (m, s, w))
    n = bins.n_rows if bins else len(x)
    t = int(t0)
    k = len(m)
    while True:
        if bins and not bins.resolve(m, s, w):
            for j in range(k):
                yield (KIND_COARSE, t, j, m[j], s[j], w[j], prev, n, None, None)
            return
        L, g = e_step(x, m, s, w, bins.weights if bins else None)
        A = g.sum(axis=1)
        if note:
            note(t, m, s, w, L)
        if noted:
            noted()
        conv = not math.isnan(prev) and abs(L - prev) <= tol
        if conv or t >= max_iter:
            for j in range(k):
                yield (KIND_FIT, t, j, m[j], s[j], w[j], L, n, bool(conv), None)
            return
        with np.errstate(divide="ignore", invalid="ignore"):
            # Centred on the current mean, so that a component on one repeated value lands exactly on it.
            d = x[None, :] - m[:, None]
            new_m = np.where(A > 0, m + np.einsum("kn,kn->k", g, d) / A, np.nan)
            np.subtract(x[None, :], new_m[:, None], out=d)
            np.square(d, out=d)
            var = np.where(A > 0, np.einsum("kn,kn->k", g, d) / A, np.nan)
            new_s = np.sqrt(np.maximum(var, 0.0))
            new_w = A / n
        ok = (new_w > 0) & (new_s > 0) & np.isfinite(new_m) & np.isfinite(new_s) & np.isfinite(new_w)
        if not ok.all():
            yield (KIND_REJECT, t + 1, None, None, None, None, None, n, None, "collapsed_component")
            return
        m, s, w, prev, t = new_m, new_s, new_w, L, t + 1


def fit_many(xs: Sequence[np.ndarray], starts: Sequence[tuple], max_iter: int, notes: Sequence[Callable] | None = None, noted: Callable | None = None) -> Iterator[tuple[int, tuple]]:
    """:func:`fit_one` for many groups, with the arguments ``m, s, w, t0, tol, prev`` of each in ``starts``.

    Yields the position of the group with each of its result tuples. Groups of
    like size take their steps together, so that a step of a small group costs
    little more than its arithmetic; ``noted()`` is called once for the states of all of them.
    """
    block: list[int] = []
    for i in sorted(range(len(xs)), key=lambda i: (len(starts[i][0]), len(xs[i]))):
        k, n = len(starts[i][0]), len(xs[i])
        if block and (k != len(starts[block[0]][0]) or n > 1.2 * len(xs[block[0]]) + 8 or (len(block) + 1) * k * n > BLOCK_SIZE):
            yield from _fit_block(block, xs, starts, max_iter, notes, noted)
            block = []
        block.append(i)
    if block:
        yield from _fit_block(block, xs, starts, max_iter, notes, noted)


def _fit_block(block: Sequence[int], xs, starts, max_iter: int, notes, noted) -> Iterator[tuple[int, tuple]]:
    """Fits of groups with equally many components, their rows padded to one length.

    The sums of a step are taken around each group's mean. Where they would lose
    digits, as with a very narrow component, the group goes on alone in :func:`fit_one`.
    """
    own = np.array(block)
    m, s, w = (np.array([starts[i][p] for i in block], dtype=float) for p in range(3))
    t, tol, prev = (np.array([starts[i][p] for i in block]) for p in (3, 4, 5))
    n = np.array([len(xs[i]) for i in block])
    mid = np.array([np.mean(xs[i]) for i in block])
    powers = np.zeros((len(block), 3, n.max()))  # 1, d and d^2 of each row's distance d from the mean; 0 in the padding
    for row, i in enumerate(block):
        powers[row, 0, : n[row]] = 1
        powers[row, 1, : n[row]] = xs[i] - mid[row]
    np.square(powers[:, 1], out=powers[:, 2])
    with np.errstate(all="ignore"):
        while len(own):
            g = powers[:, 1][:, None, :] - (m - mid[:, None])[:, :, None]
            g *= (math.sqrt(0.5) / s)[:, :, None]
            np.square(g, out=g)
            np.subtract((np.log(w) - np.log(s) - HALF_LN_2PI)[:, :, None], g, out=g)
            top = g.max(axis=1)
            g -= top[:, None, :]
            np.exp(g, out=g)
            tot = g.sum(axis=1)
            L = np.einsum("gn,gn->g", top + np.log(tot), powers[:, 0])
            A, B, C = np.moveaxis(g @ (powers / tot[:, None, :]).transpose(0, 2, 1), 2, 0)
            shift = B / A
            var = C / A - np.square(shift)
            conv = np.abs(L - prev) <= tol
            stop = conv | (t >= max_iter)
            alone = ~np.isfinite(L) | ~(stop | np.all((A > 0) & (var > KEEPS_DIGITS * np.square(shift)) & np.isfinite(var), axis=1))
            for r in np.flatnonzero(~alone) if notes else ():
                notes[own[r]](int(t[r]), m[r], s[r], w[r], float(L[r]))
            if noted:
                noted()
            for r in np.flatnonzero(alone):
                i = int(own[r])
                for rec in fit_one(xs[i], m[r], s[r], w[r], t[r], tol[r], prev[r], max_iter, notes[i] if notes else None, None, noted):
                    yield i, rec
            for r in np.flatnonzero(stop & ~alone):
                for j in range(m.shape[1]):
                    yield int(own[r]), (KIND_FIT, int(t[r]), j, m[r, j], s[r, j], w[r, j], float(L[r]), int(n[r]), bool(conv[r]), None)
            m, s, w, prev, t = mid[:, None] + shift, np.sqrt(var), A / n[:, None], L, t + 1
            if np.any(stop | alone):
                go = ~(stop | alone)
                own, m, s, w, t, tol, prev, n, mid, powers = (v[go] for v in (own, m, s, w, t, tol, prev, n, mid, powers))


def make_binned_fitter(group_cols: Sequence[str], slots: int, max_iter: int, log_folder: str | None = None):
    """As :func:`make_group_fitter`, for one start and the bins of its rows."""
    cols = [*group_cols, *(f.name for f in RESULT_FIELDS)]
    log = None

    def fit_bins(pdf: pd.DataFrame, starts: pd.DataFrame) -> pd.DataFrame:
        nonlocal log
        if log_folder and log is None:
            log = StateLog(log_folder)
        out = []
        for start in starts.to_dict("records") if len(pdf) else []:
            key = {c: start[c] for c in group_cols}
            sums = pdf[[f"_t{i}" for i in range(POINTS)]].to_numpy(dtype=float)
            bins = Bins(pdf["_bin"].to_numpy(dtype=float), sums, start["_mid"], start["_width"], int(start["_rows"]))
            m, s, w = (np.array([start[f"_{p}{j}"] for j in range(int(start["_k"]))], dtype=float) for p in "msw")
            prev = math.nan if pd.isna(start["_prev"]) else float(start["_prev"])
            note = partial(log.write, key) if log else None
            fit = fit_one(bins.points, m, s, w, int(start["_t0"]), float(start["_tol"]), prev, max_iter, note, bins, log and log.flush)
            out += [(*key.values(), *rec, float(start["_tol"])) for rec in fit]
        return pd.DataFrame(out, columns=cols)

    return fit_bins


class StateLog:
    """A file in a shared folder to which one task appends the states of its fits, a line each.

    The lines of a step are handed to the file system together by ``flush``, before
    the next step starts, so a task that is lost leaves all its states behind, and
    at most one broken line.
    """

    def __init__(self, folder: str):
        from pyarrow import fs

        local = folder.removeprefix("file:") if folder.startswith("file:") else folder
        store, path = fs.FileSystem.from_uri("/" + local.lstrip("/") if local.startswith("/") else local)
        store.create_dir(path)
        self.file = store.open_output_stream(f"{path}/{uuid.uuid4().hex}.json")
        self.lines: list[str] = []

    def write(self, key: dict, t: int, m, s, w, L: float) -> None:
        state = {"iteration": t, "log_likelihood": L, "mean": m.tolist(), "std": s.tolist(), "weight": w.tolist()}
        self.lines.append(json.dumps(key | state, default=str) + "\n")

    def flush(self) -> None:
        if self.lines:
            self.file.write("".join(self.lines).encode())
            self.file.flush()
            self.lines.clear()


def make_group_fitter(group_cols: Sequence[str], slots: int, max_iter: int, log_folder: str | None = None):
    """A map function over batches of starts, each with the rows that it reads in the array ``_x``.

    Results carry the group columns, then ``RESULT_FIELDS``. With a
    ``log_folder`` each task logs its states there.
    """
    cols = [*group_cols, *(f.name for f in RESULT_FIELDS)]

    def fit_batches(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        log = None
        for batch in batches:
            if log_folder and log is None and len(batch):
                log = StateLog(log_folder)
            keys = list(batch[list(group_cols)].itertuples(index=False, name=None))
            notes = [partial(log.write, dict(zip(group_cols, key))) for key in keys] if log else None
            m, s, w = (batch[[f"_{p}{j}" for j in range(slots)]].to_numpy(dtype=float) for p in "msw")
            k, t0 = (batch[c].to_numpy(dtype=int) for c in ("_k", "_t0"))
            tol, prev = (batch[c].to_numpy(dtype=float) for c in ("_tol", "_prev"))
            starts = [(m[i, : k[i]], s[i, : k[i]], w[i, : k[i]], t0[i], tol[i], prev[i]) for i in range(len(keys))]
            fits = fit_many(batch["_x"].tolist(), starts, max_iter, notes, log and log.flush)
            yield pd.DataFrame([(*keys[i], *rec, tol[i]) for i, rec in fits], columns=cols)

    return fit_batches
