"""How well published models fit, how their sub-populations develop, and which refits replace them."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from normix.functions.mixture import mean_col, std_col, weight_col, with_log_scores
from normix.functions.time import utc_month
from normix.operators.models import attach_model_in_force, component_slots, published_versions, widen
from normix.operators.scoring import score_in_force
from normix.plans.fit_from_params import append_versions, fit_from_sets
from normix.session import broadcast_if_small, output_dir, stored, write_table
from normix.sources.tables import finite_values, load

RELEASE_CUTOFF = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
REASON_NOT_BETTER = "not_better"


@F.pandas_udf(DoubleType())
def normal_cdf(z: pd.Series) -> pd.Series:
    """The standard normal distribution function, which Spark has no function for."""
    return pd.Series([0.5 * math.erfc(-v / math.sqrt(2)) for v in z], dtype="float64")


def goodness_of_fit(measurements: DataFrame, published_models: DataFrame) -> DataFrame:
    """The Kolmogorov-Smirnov distance of each published version from the rows it was in force for.

    Distinct values are sorted across tasks, so the rows of a hot series are
    ranked in chunks: a value's rank is its place in its chunk plus the rows of
    the version's earlier chunks.
    """
    slots = component_slots(published_models)
    versions = stored(published_versions(published_models, slots))
    rows = attach_model_in_force(finite_values(measurements, columns=("series_id", "value", "measured_at")), versions)
    steps = rows.groupBy("model_id", "value").agg(F.count(F.lit(1)).alias("n"))
    steps = stored(steps.repartitionByRange("model_id", "value").withColumn("chunk", F.spark_partition_id()))

    version = Window.partitionBy("model_id")
    earlier = version.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = steps.groupBy("model_id", "chunk").agg(F.sum("n").alias("rows"))
    chunks = stored(chunks.select("model_id", "chunk", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"), F.sum("rows").over(version).alias("n_rows")))

    in_chunk = Window.partitionBy("model_id", "chunk").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = steps.withColumn("upto", F.sum("n").over(in_chunk)).join(broadcast_if_small(chunks), ["model_id", "chunk"])
    ranked = ranked.join(broadcast_if_small(versions.drop("version", "valid_from", "valid_to")), "model_id")
    weights = [F.coalesce(F.col(weight_col(j)), F.lit(0.0)) for j in range(slots)]
    below = [F.coalesce(F.col(weight_col(j)) * normal_cdf((F.col("value") - F.col(mean_col(j))) / F.col(std_col(j))), F.lit(0.0)) for j in range(slots)]
    ranked = ranked.withColumn("expected", sum(below, F.lit(0.0)) / sum(weights, F.lit(0.0)))
    after = (F.col("before") + F.col("upto")) / F.col("n_rows")
    ahead = (F.col("before") + F.col("upto") - F.col("n")) / F.col("n_rows")
    gap = F.greatest(F.abs(after - F.col("expected")), F.abs(ahead - F.col("expected")))
    return ranked.groupBy("series_id", "model_id").agg(F.first("n_rows").alias("n_rows"), F.max(gap).alias("max_gap"))


def follow_populations(models: pd.DataFrame) -> pd.DataFrame:
    """The ``population`` of each component in the versions of one series.

    Each version's components take over the populations of the nearest means
    of the version before; components left over found new populations.
    """
    found, before, unused = [], {}, 0
    for _, version in models.drop_duplicates(["version", "component"]).sort_values(["version", "component"]).groupby("version"):
        means = dict(zip(version["component"], version["mean"]))
        if not found:
            now = {c: c for c in means}
            unused = max(means) + 1
        else:
            now, taken = {}, set()
            for _, old, new in sorted((abs(mean - old_mean), old, new) for old, (old_mean, _) in before.items() for new, mean in means.items()):
                if old not in taken and new not in now:
                    taken.add(old)
                    now[new] = before[old][1]
            for new in sorted(means.keys() - now.keys(), key=lambda c: (means[c], c)):
                now[new] = unused
                unused += 1
        before = {c: (means[c], now[c]) for c in means}
        found.append(version[["model_id", "component"]].assign(population=version["component"].map(now)))
    return pd.concat(found)


def population_history(measurements: DataFrame, published_models: DataFrame) -> DataFrame:
    """Rows, share and mean of each sub-population per series and UTC month, across model versions."""
    models = published_models.select("series_id", "model_id", "version", "component", "mean")
    populations = models.groupBy("series_id").applyInPandas(follow_populations, "model_id long, component int, population int")
    s = score_in_force(measurements, published_models)
    counts = s.df.groupBy("series_id", "model_id", s.label().alias("component"), utc_month(F.col("measured_at")).alias("month")).agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"))
    merged = counts.join(populations, ["model_id", "component"]).groupBy("series_id", "population", "month").agg(F.sum("n").alias("n_rows"), F.sum("total").alias("total"))
    of_month = F.sum("n_rows").over(Window.partitionBy("series_id", "month"))
    return merged.select("series_id", "population", "month", "n_rows", (F.col("n_rows") / of_month).alias("share"), (F.col("total") / F.col("n_rows")).alias("mean"))


def compare_refits(measurements: DataFrame, series: DataFrame, published_models: DataFrame, cutoff: dt.datetime = RELEASE_CUTOFF, **kw) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Refit each series on its rows before ``cutoff`` and compare the refit on the later ones with the model then in force.

    Returns the comparison (with ``last_at``, the latest measurement seen), the
    refitted components and the series that could not be refitted.
    """
    slots = component_slots(published_models)
    latest = published_models.where(F.col("valid_from") <= F.lit(cutoff)).groupBy("series_id").agg(F.max(F.struct("valid_from", "version", "model_id")).model_id.alias("model_id"))
    sets = stored(published_models.join(latest, ["series_id", "model_id"]).select("series_id", "model_id", F.lit(0).alias("t0"), "component", "mean", "std", "weight"))
    training = measurements.where(F.col("measured_at") < F.lit(cutoff))
    refit = fit_from_sets(training, series, sets.drop("model_id"), reject_non_finite=False, require_k_distinct=True, **kw)

    new = widen(refit.components, ["series_id"], slots)
    new = new.select("series_id", *(F.col(name(j)).alias(f"new_{name(j)}") for j in range(slots) for name in (mean_col, std_col, weight_col)))
    both = stored(widen(sets, ["series_id", "model_id"], slots).join(new, "series_id", "left"))
    rows = finite_values(measurements, columns=("series_id", "value", "measured_at")).join(broadcast_if_small(both), "series_id")
    rows, old_scores = with_log_scores(rows, "value", slots)
    rows, new_scores = with_log_scores(rows, "value", slots, prefix="new_", out="_new")
    later = F.col("measured_at") >= F.lit(cutoff)
    compared = rows.groupBy("series_id", "model_id").agg(
        F.count(F.when(~later, True)).alias("n_train"),
        F.count(F.when(later, True)).alias("n_test"),
        F.avg(F.when(later, F.col(old_scores.log_density))).alias("old_score"),
        F.avg(F.when(later, F.col(new_scores.log_density))).alias("new_score"),
        F.max("measured_at").alias("last_at"),
    )
    compared = compared.where("n_train > 0 AND n_test > 0")
    return compared.withColumn("released", F.coalesce(F.col("new_score") > F.col("old_score"), F.lit(False))), refit.components, refit.rejects


def run_goodness_of_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return goodness_of_fit(*load(spark, tables_dir, "measurements", "published_models"))


def run_population_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return population_history(*load(spark, tables_dir, "measurements", "published_models"))


def run_release_better_models(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append refits that explain later measurements better to the model table; write why the others were held back.

    A released version is in force from the latest measurement that it was compared on.
    """
    measurements, series, published = load(spark, tables_dir, "measurements", "series", "published_models")
    folder = output_dir(spark, "release_better_models", out_dir)
    compared, components, rejects = compare_refits(measurements, series, published)
    compared = write_table(compared, f"{folder}/comparison", mode="overwrite")
    following = published.groupBy("series_id").agg((F.max("version") + 1).cast("int").alias("version"))
    released = compared.where("released").select("series_id", F.col("last_at").alias("valid_from")).join(following, "series_id")
    models = components.join(released, "series_id").select(F.xxhash64("series_id", "version").alias("model_id"), "valid_from", "series_id", "version", "component", "mean", "std", "weight")
    append_versions(models, f"{folder}/model_versions")
    held = compared.where("NOT released").join(rejects.select("series_id", "reason"), "series_id", "left")
    write_table(held.select("series_id", F.coalesce("reason", F.lit(REASON_NOT_BETTER)).alias("reason")), f"{folder}/held_back", mode="overwrite")
    return compared.drop("last_at")
