"""Fits that need no old rows: from summaries of daily batches, and from the published fits of other data."""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from normix.functions.mixture import start_order_key
from normix.operators.em import MAX_ITER
from normix.operators.summaries import ENTRIES_PER_TASK, ENTRY, MAX_ENTRIES, component_sums, fit_entries, join_neighbours, summarise
from normix.session import output_dir, stored, write_table
from normix.sources.tables import finite_values, load

DEFAULT_TOL = 0.1
MODEL = "component int, mean double, std double, weight double"
PARAMETERS = ["mean", "std", "weight"]


def add_batches(summaries: DataFrame | None, measurements: DataFrame, size: int = MAX_ENTRIES) -> DataFrame:
    """The stored ``summaries`` of all series (None at first) with the measurements of one or more new days.

    Every UTC day of receipt is summarised on its own, and the days are then
    added in order. So a backlog gives the same summaries as its days one by one.
    """
    new = finite_values(measurements, columns=("series_id", "value", "received_at"))
    values = new.select("series_id", F.to_date("received_at").alias("day"), F.lit(1.0).alias("n"), F.col("value").alias("mean"), F.lit(0.0).alias("var"))
    days = summarise(values, ["series_id", "day"], size)
    if summaries is not None:
        days = days.unionByName(summaries.withColumn("day", F.lit(None).cast("date")))

    def add_in_order(key: tuple, own: pd.DataFrame) -> pd.DataFrame:
        known = [own[own["day"].isna()]]
        for _, day in own.groupby("day"):
            known.append(day)
            if sum(map(len, known)) > size:  # fewer entries are kept as they are
                known = [join_neighbours(pd.concat(known), size)]
        return join_neighbours(pd.concat(known), size).assign(series_id=key[0])[["series_id", *ENTRY]]

    return days.groupBy("series_id").applyInPandas(add_in_order, "series_id long, n double, mean double, var double")


def fit_summaries(summaries: DataFrame, models: DataFrame, series: DataFrame, max_iter: int = MAX_ITER) -> DataFrame:
    """Fit every series that has a published model from its summary alone, starting from the greatest version.

    Series with fewer distinct values than components have no fit, nor have
    those where a component loses its weight or spread.
    """
    latest = models.groupBy("series_id").agg(F.max("version").alias("version"))
    tols = series.select("series_id", F.coalesce("tol", F.lit(DEFAULT_TOL)).alias("tol"))
    starts = models.join(latest, ["series_id", "version"]).join(tols, "series_id").select("series_id", "tol", "component", *PARAMETERS)

    def fit(key: tuple, own: pd.DataFrame, start: pd.DataFrame) -> pd.DataFrame:
        start = start.drop_duplicates("component").sort_values("component")
        found = None
        if len(start) and len(own) >= len(start):
            entries = own[ENTRY].to_numpy(float).T
            found = fit_entries(partial(component_sums, *entries), start[PARAMETERS].to_numpy(float).T, start["tol"].iloc[0], max_iter)
        rows = pd.DataFrame(found[0].T if found else np.empty((0, 3)), columns=PARAMETERS)
        return rows.assign(series_id=key[0], component=np.arange(len(rows)), n_rows=int(own["n"].sum()))[["series_id", "component", *PARAMETERS, "n_rows"]]

    return summaries.groupBy("series_id").cogroup(starts.groupBy("series_id")).applyInPandas(fit, f"series_id long, {MODEL}, n_rows long")


def pool_fits(models: DataFrame, k: int = 4, tol: float = DEFAULT_TOL, max_iter: int = MAX_ITER, per_task: int = ENTRIES_PER_TASK) -> DataFrame:
    """One mixture of ``k`` components for all data that the published fits ``models`` stand for.

    Each published component counts as the rows it holds, with its mean and
    spread. More than ``per_task`` of them are fitted by passes over all tasks.
    There is no row if there are fewer than ``k`` distinct means, or if a
    component loses its weight or spread.
    """
    spark = models.sparkSession
    hashed = start_order_key(0, F.col("model_id"), F.col("component"))
    entries = stored(models.select("model_id", (F.col("n_rows") * F.col("weight")).alias("n"), "mean", (F.col("std") * F.col("std")).alias("var"), hashed.alias("order")))
    means = [r["mean"] for r in entries.groupBy("mean").agg(F.min("order").alias("order")).orderBy("order").limit(k).collect()]
    schema = f"{MODEL}, n_iter int, converged boolean"
    if len(means) < k:
        return spark.createDataFrame([], schema).withColumn("n_fits", F.lit(0).cast("long"))
    total = entries.agg((F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("mean"), F.count_distinct("model_id").alias("fits"), F.count(F.lit(1)).alias("entries")).first()
    away = F.col("mean") - F.lit(total["mean"])
    std = entries.agg(F.sqrt(F.sum(F.col("n") * (F.col("var") + away * away)) / F.sum("n"))).first()[0]
    start = np.array([means, [std] * k, [1 / k] * k])

    def as_rows(found: tuple | None) -> pd.DataFrame:
        rows = pd.DataFrame(found[0].T if found else np.empty((0, 3)), columns=PARAMETERS)
        rows.insert(0, "component", np.arange(len(rows)))
        return rows.assign(n_iter=found[1] if found else 0, converged=bool(found and found[3]))

    if total["entries"] <= per_task:
        def fit(own: pd.DataFrame) -> pd.DataFrame:
            return as_rows(fit_entries(partial(component_sums, *own[ENTRY].to_numpy(float).T), start, tol, max_iter))

        fitted = entries.withColumn("pool", F.lit(0)).groupBy("pool").applyInPandas(fit, schema)
    else:
        fitted = spark.createDataFrame(as_rows(fit_entries(partial(_sums_of_tasks, entries), start, tol, max_iter)), schema)
    return fitted.withColumn("n_fits", F.lit(total["fits"]).cast("long"))


def _sums_of_tasks(entries: DataFrame, *params: np.ndarray) -> np.ndarray:
    """The :func:`component_sums` of all entries, summed by each task and then by Spark."""

    def add(batches):
        for own in batches:
            if len(own):
                sums = component_sums(*own[ENTRY].to_numpy(float).T, *params)
                yield pd.DataFrame({"place": np.arange(sums.size), "part": sums.ravel()})

    sums = entries.mapInPandas(add, "place int, part double").groupBy("place").agg(F.sum("part").alias("part")).toPandas()
    return sums.sort_values("place")["part"].to_numpy().reshape(4, -1)


def run_fit_series_from_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Summarise all days, store the summaries and fit the series from them; write the models."""
    measurements, models, series = load(spark, tables_dir, "measurements", "published_models", "series")
    folder = output_dir(spark, "fit_series_from_summary", out_dir)
    summaries = write_table(add_batches(None, measurements), f"{folder}/summaries")
    return write_table(fit_summaries(summaries, models, series), f"{folder}/models")


def run_pool_folder_fits(spark: SparkSession, tables_dir: str) -> DataFrame:
    (models,) = load(spark, tables_dir, "folder_models")
    return pool_fits(models).select("component", *PARAMETERS, "n_iter", "n_fits", "converged")
