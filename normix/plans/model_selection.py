"""Choosing how many components each series needs.

A mixture with more components always fits at least as well, so the number of
sub-populations is chosen by the Bayesian information criterion
``BIC = -2 L + p ln n`` with ``p = 3k - 1`` free parameters (k means, k stds and
k - 1 free weights). Every series is fitted for each ``k`` from 1 to
``k_max`` (capped by its number of distinct values) and the fit with the
lowest BIC wins; ties go to the smaller ``k``.

All candidate fits of all series run in the same EM passes and read one copy
of the data: a candidate's start is the seeded start of the series cut to its
first ``k`` components (the first ``k`` distinct values in MD5 order as means,
the population std, weights ``1/k``), so the starts come from one
start-selection pass. Candidates that collapse drop out; the choice is made on
a table of ``series x k_max`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from normix.functions.mixture import is_finite, mean_col, start_order_key, std_col, weight_col
from normix.operators.em import MAX_ITER, fit_groups
from normix.operators.sampling import seeded_starts, series_k
from normix.session import broadcast_if_small, durable, output_dir, write_table
from normix.sources.tables import load, non_null_values

K_MAX = 6
DEFAULT_TOL = 0.1


def bic(log_likelihood: F.Column, k: F.Column, n_rows: F.Column) -> F.Column:
    """``-2 L + (3k - 1) ln n``."""
    return F.lit(-2.0) * log_likelihood + (F.lit(3) * k - F.lit(1)).cast("double") * F.log(n_rows.cast("double"))


def candidate_fits(measurements: DataFrame, series: DataFrame, *, k_max: int = K_MAX, seed: int = 0, max_iter: int = MAX_ITER):
    """Fit every series for each ``k`` in ``1..min(k_max, distinct values)``.

    Returns ``(candidates, components, rejects)``: one row per series and
    ``k`` with its log-likelihood, row count, convergence and BIC; the fitted
    components of every candidate; and the series that cannot be fitted.
    """
    tols = series_k(series, K_MAX, DEFAULT_TOL).select("series_id", "tol")
    values = (
        non_null_values(measurements, columns=("series_id", "value"))
        .join(broadcast_if_small(tols), "series_id")
        .withColumn("k_req", F.lit(k_max))
    )
    vals = durable(values)
    try:
        order = start_order_key(seed, F.col("measurement_id"))
        starts, rejects = seeded_starts(vals, ["series_id"], order, "k_req", k_max, allow_fewer=True)
        j_cols = []
        for j in range(k_max):
            inside = F.lit(j) < F.col("k_try")
            j_cols += [
                F.when(inside, F.col(mean_col(j))).alias(mean_col(j)),
                F.when(inside, F.col(std_col(j))).alias(std_col(j)),
                F.when(inside, F.lit(1.0) / F.col("k_try")).alias(weight_col(j)),
            ]
        cands = (
            starts.withColumn("k_try", F.explode(F.sequence(F.lit(1), F.col("k"))))
            .select("series_id", F.col("k_try").cast("int").alias("k_try"), *j_cols)
            .withColumn("k", F.col("k_try"))
            .join(vals.groupBy("series_id").agg(F.first("tol").alias("tol")), "series_id")
            .withColumn("t0", F.lit(0))
        )
        data = vals.where(is_finite(F.col("value"))).select("series_id", "value")
        out = fit_groups(data, cands, ["series_id", "k_try"], ["series_id"], k_max, value="value", max_iter=max_iter)
        comps = durable(out.components.withColumnRenamed("k_try", "k"))
    finally:
        vals.unpersist()
    candidates = (
        comps.groupBy("series_id", "k")
        .agg(F.first("log_likelihood").alias("log_likelihood"), F.first("n_rows").alias("n_rows"), F.first("converged").alias("converged"))
        .withColumn("bic", bic(F.col("log_likelihood"), F.col("k"), F.col("n_rows")))
    )
    return candidates, comps, rejects


def choose(candidates: DataFrame, comps: DataFrame) -> DataFrame:
    """The components of each series' lowest-BIC candidate (ties: smaller ``k``)."""
    best = Window.partitionBy("series_id").orderBy(F.col("bic").asc(), F.col("k").asc())
    winners = candidates.withColumn("_r", F.row_number().over(best)).where("_r = 1").select("series_id", "k", "bic")
    return comps.join(winners, ["series_id", "k"]).select(
        "series_id", "k", "bic", "component", "mean", "std", "weight", "n_iter", "n_rows", "log_likelihood", "converged"
    )


def select_k_by_bic(measurements: DataFrame, series: DataFrame, **kw) -> DataFrame:
    """The chosen fit of every series: one row per component of the winning
    candidate, with its ``k``, ``bic``, iteration count, row count,
    log-likelihood and convergence flag.
    """
    candidates, comps, _ = candidate_fits(measurements, series, **kw)
    return choose(candidates, comps)


def run_select_k_by_bic(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit k = 1..6 for every series; write all candidates and return the chosen fits."""
    measurements, series = load(spark, tables_dir, "measurements", "series")
    folder = output_dir(spark, "select_k_by_bic", out_dir)
    candidates, comps, rejects = candidate_fits(measurements, series)
    write_table(rejects, f"{folder}/rejects")
    cands = write_table(candidates, f"{folder}/candidates")
    return write_table(choose(cands, comps), f"{folder}/chosen")
