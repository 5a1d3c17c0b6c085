"""Mixtures for series with few values, which lean on the shape that series have in common.

All series are brought to mean 0 and spread 1, and mixtures are fitted to them
together: the typical shape. Each series is then fitted to its own values and
to a few more in the typical shape, at the series' own level and spread. They
decide where a series has hardly any values, and hardly count where it has many.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from normix.operators.em import MAX_ITER
from normix.operators.sampling import series_k
from normix.operators.summaries import ENTRY, component_sums, fit_entries, summarise
from normix.plans.summary_fits import MODEL, PARAMETERS
from normix.session import broadcast_if_small, output_dir, stored, write_table
from normix.sources.tables import finite_values, load

TRAINING_END = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
# How many values the typical shape counts as.
SHARED_ROWS = 4.0


def spread_over(entries: np.ndarray, k: int) -> np.ndarray:
    """A start with ``k`` means at equal shares of the values."""
    n, mean, var = entries
    centre = np.average(mean, weights=n)
    std = np.sqrt(np.average(var + (mean - centre) ** 2, weights=n))
    upto = np.cumsum(n) / n.sum()
    means = mean[np.minimum(np.searchsorted(upto, (np.arange(k) + 0.5) / k), len(n) - 1)]
    return np.array([means, np.full(k, std / k), np.full(k, 1 / k)])


def typical_shapes(summaries: DataFrame, sizes: DataFrame, k_max: int, max_iter: int = MAX_ITER) -> DataFrame:
    """A mixture of each number of components up to ``k_max`` for all series together, at mean 0 and spread 1.

    A series counts by the square root of its rows, so that neither the
    largest nor the many sparse ones decide alone.
    """
    scaled = summaries.join(broadcast_if_small(sizes), "series_id").select(
        F.explode(F.sequence(F.lit(1), F.lit(k_max))).alias("k"),
        (F.col("n") / F.sqrt("n_train")).alias("n"),
        ((F.col("mean") - F.col("centre")) / F.col("spread")).alias("mean"),
        (F.col("var") / (F.col("spread") * F.col("spread"))).alias("var"),
    )

    def fit(key: tuple, own: pd.DataFrame) -> pd.DataFrame:
        entries = own.sort_values("mean")[ENTRY].to_numpy(float).T
        start = spread_over(entries, key[0])
        found = fit_entries(partial(component_sums, *entries), start, 1e-6 * entries[0].sum(), max_iter)
        rows = pd.DataFrame((found[0] if found else start).T, columns=PARAMETERS)
        return rows.assign(k=key[0], component=np.arange(len(rows)))[["k", "component", *PARAMETERS]]

    return summarise(scaled, ["k"]).groupBy("k").applyInPandas(fit, f"k int, {MODEL}")


def fit_sparse_series(measurements: DataFrame, series: DataFrame, shared_rows: float = SHARED_ROWS, max_iter: int = MAX_ITER) -> DataFrame:
    """A mixture with the series' own number of components for each series with two distinct values or more."""
    values = finite_values(measurements, columns=("series_id", "value"))
    summaries = stored(summarise(values.select("series_id", F.lit(1.0).alias("n"), F.col("value").alias("mean"), F.lit(0.0).alias("var")), ["series_id"]))
    centres = summaries.groupBy("series_id").agg(F.sum("n").alias("n_train"), F.count(F.lit(1)).alias("entries"), (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("centre"))
    centres = stored(centres.where("entries > 1").drop("entries"))
    away = F.col("mean") - F.col("centre")
    squares = F.sum(F.col("n") * (F.col("var") + away * away))
    sizes = summaries.join(broadcast_if_small(centres), "series_id").groupBy("series_id", "n_train", "centre").agg(F.sqrt(squares / (F.col("n_train") - 1)).alias("spread"))
    sizes = stored(sizes.where("spread > 0"))
    wanted = stored(series_k(series).join(sizes, "series_id"))
    k_max = wanted.agg(F.max("k_req")).first()[0] or 1
    shapes = stored(typical_shapes(summaries, sizes, k_max, max_iter))
    priors = wanted.join(F.broadcast(shapes), F.col("k") == F.col("k_req")).select(
        "series_id", "tol", "component", (F.col("centre") + F.col("spread") * F.col("mean")).alias("mean"), (F.col("spread") * F.col("std")).alias("std"), "weight"
    )

    def fit(key: tuple, own: pd.DataFrame, prior: pd.DataFrame) -> pd.DataFrame:
        shape = prior.sort_values("component")[PARAMETERS].to_numpy(float).T
        if shape.size:
            entries = own.sort_values("mean")[ENTRY].to_numpy(float).T
            shared = np.array([shared_rows * shape[2], shape[0], shape[1] ** 2])
            sums = partial(component_sums, *np.hstack([entries, shared]))
            fits = [fit_entries(sums, start, prior["tol"].iloc[0], max_iter) for start in (shape, spread_over(entries, shape.shape[1]))]
            shape = max((f for f in fits if f), key=lambda f: f[2], default=[shape])[0]
        rows = pd.DataFrame(shape.T, columns=PARAMETERS)
        return rows.assign(series_id=key[0], component=np.arange(len(rows)), n_train=int(own["n"].sum()))[["series_id", "component", *PARAMETERS, "n_train"]]

    return summaries.groupBy("series_id").cogroup(priors.groupBy("series_id")).applyInPandas(fit, f"series_id long, {MODEL}, n_train long")


def run_fit_sparse_series(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit every series on its measurements before ``TRAINING_END`` and write the models."""
    measurements, series = load(spark, tables_dir, "measurements", "series")
    training = measurements.where(F.col("measured_at") < F.lit(TRAINING_END))
    return write_table(fit_sparse_series(training, series), f"{output_dir(spark, 'fit_sparse_series', out_dir)}/models")
