"""Column expressions for univariate normal mixtures.

A mixture with ``k`` components is laid out *wide*: one scalar column per
component and parameter (``m0..m{k-1}`` means, ``s0..`` standard deviations,
``w0..`` weights). Components that a smaller set does not have are NULL, so one
expression serves sets of different sizes. Scalar columns keep every per-row
formula inside whole-stage code generation, unlike array lambdas.

Scores are computed in log space. For row ``x`` and component ``j``::

    l_j = ln w_j - ln s_j - ln(2*pi)/2 - ((x - m_j) / s_j)^2 / 2

``l_j`` is the log of the weighted density ``w_j * N(x; m_j, s_j)``. The row's
log density is ``M + ln(sum_j exp(l_j - M))`` with ``M = max_j l_j``, and the
responsibilities are ``exp(l_j - M) / sum``. The sum is at least 1, so a value
hundreds of standard deviations from every mean still gets a finite log density
and responsibilities that sum to 1, where the plain densities would all
underflow to 0.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

HALF_LN_2PI = 0.5 * math.log(2.0 * math.pi)
SQRT_2PI = math.sqrt(2.0 * math.pi)


def mean_col(j: int) -> str:
    return f"m{j}"


def std_col(j: int) -> str:
    return f"s{j}"


def weight_col(j: int) -> str:
    return f"w{j}"


def log_weighted_density(x: Column, mean: Column, std: Column, weight: Column) -> Column:
    """``ln(weight * N(x; mean, std))``; NULL where the component is absent."""
    z = (x - mean) / std
    return F.log(weight) - F.log(std) - F.lit(HALF_LN_2PI) - F.lit(0.5) * z * z


def weighted_density(x: Column, mean: Column, std: Column, weight: Column) -> Column:
    """Plain ``weight / (std * sqrt(2 pi)) * exp(-(x - mean)^2 / (2 std^2))``.

    This is the value as a double: it underflows to 0 far from the mean.
    """
    d = x - mean
    return weight / (std * F.lit(SQRT_2PI)) * F.exp(-(d * d) / (F.lit(2.0) * std * std))


def component_log_terms(x: Column, k: int, prefix: str = "") -> list[Column]:
    """``l_j`` for ``j < k`` from the wide parameter columns ``m{j}, s{j}, w{j}``."""
    return [
        log_weighted_density(
            x,
            F.col(prefix + mean_col(j)),
            F.col(prefix + std_col(j)),
            F.col(prefix + weight_col(j)),
        )
        for j in range(k)
    ]


def row_max(cols: Sequence[Column]) -> Column:
    """Greatest non-NULL value across columns (``greatest`` needs two or more)."""
    return cols[0] if len(cols) == 1 else F.greatest(*cols)


def shifted_sum(log_terms: Sequence[Column], top: Column) -> Column:
    """``sum_j exp(l_j - top)`` over present components (absent ones add 0)."""
    total = None
    for lj in log_terms:
        term = F.coalesce(F.exp(lj - top), F.lit(0.0))
        total = term if total is None else total + term
    return total


def argmax_label(log_terms: Sequence[Column], top: Column) -> Column:
    """Index of the first component whose log term equals the maximum.

    Ties go to the lowest index; the result is an INT.
    """
    return F.coalesce(*[F.when(lj == top, F.lit(j)) for j, lj in enumerate(log_terms)]).cast("int")


@dataclass(frozen=True)
class LogScores:
    """Names of the per-row columns written by :func:`with_log_scores`."""

    terms: list[str]
    top: str
    total: str
    log_density: str


def with_log_scores(df, x: str, k: int, prefix: str = "", out: str = "_ls"):
    """Add log terms ``{out}_l{j}``, their max, the shifted sum and the log density.

    Returns ``(df, LogScores)``. Each expression is named once so later
    projections (responsibilities, labels, sums) reuse it instead of
    recomputing it.
    """
    names = [f"{out}_l{j}" for j in range(k)]
    terms = component_log_terms(F.col(x), k, prefix)
    df = df.select("*", *[t.alias(n) for t, n in zip(terms, names)])
    top = f"{out}_top"
    df = df.withColumn(top, row_max([F.col(n) for n in names]))
    total = f"{out}_sum"
    df = df.withColumn(total, shifted_sum([F.col(n) for n in names], F.col(top)))
    logd = f"{out}_logd"
    df = df.withColumn(logd, F.col(top) + F.log(F.col(total)))
    return df, LogScores(names, top, total, logd)


def responsibility(scores: LogScores, j: int) -> Column:
    """``g_j = exp(l_j - max) / sum``; NULL for an absent component."""
    return F.exp(F.col(scores.terms[j]) - F.col(scores.top)) / F.col(scores.total)


def responsibilities_array(scores: LogScores, k_col: Column) -> Column:
    """Responsibilities of components ``0 .. k-1`` as an array, in order."""
    k = len(scores.terms)
    arr = F.array(*[responsibility(scores, j) for j in range(k)])
    return F.slice(arr, 1, k_col)


def floor3(v: Column) -> Column:
    """Floor to 3 decimals as ``floor(v * 1000) / 1000`` in double arithmetic.

    Unlike ``floor(v, 3)``, which works in decimal, this keeps the binary value's
    behaviour: 1.005 becomes 1.004.
    """
    return F.floor(v * F.lit(1000.0)).cast("double") / F.lit(1000.0)


def is_finite(x: Column) -> Column:
    """True for a number that is neither NaN nor infinite; NULL stays NULL."""
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def start_order_key(seed: int | Column, *parts: Column) -> Column:
    """Lowercase hex MD5 of ``'<seed>:<part1>:<part2>...'`` used to order rows.

    Integer parts are written in plain decimal. The key depends only on the
    row's identity, so a sample drawn by it does not depend on partitioning.
    """
    seed_text = F.lit(str(seed)) if isinstance(seed, int) else seed.cast("string")
    pieces = [seed_text]
    for p in parts:
        pieces.append(p.cast("string"))
    return F.md5(F.concat_ws(":", *pieces))
