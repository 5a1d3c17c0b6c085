"""From when a published model no longer holds, how sure its parameters are, and which values get which label."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from normix.functions.mixture import mean_col, responsibility, std_col, weight_col, with_log_scores
from normix.operators.models import attach_model_in_force, component_slots, published_versions, widen
from normix.operators.running import sum_before
from normix.operators.scoring import score_in_force
from normix.plans.fit_from_params import refit_from_published
from normix.plans.scoring import IN_FORCE_COMPONENTS_SQL
from normix.session import broadcast_if_small, output_dir, stored, write_table
from normix.sources.tables import finite_values, load

# Parameters whose scaled information matrix has a smaller eigenvalue aren't determined by the data.
LEAST_EIGENVALUE = 1e-6
# Log densities that are equal but for rounding errors count as equal.
DENSITY_DIGITS = 9


def model_departures(measurements: DataFrame, published_models: DataFrame) -> DataFrame:
    """The moment from which each published version explained its measurements worse than before.

    For every cut of a version's measurements in time, ``U`` counts the pairs of
    an earlier and a later one in which the earlier has the greater log density,
    less those in which the later has. It is a running sum of each measurement's
    rank, so two sorts find the cut with the greatest ``U``, whatever the size of
    a series. ``p_value`` is how often chance alone would give such a ``U``.
    """
    s = score_in_force(measurements, published_models)
    scored = stored(s.df.select("model_id", "series_id", "measured_at", "measurement_id", F.round(s.log_density(), DENSITY_DIGITS).alias("y")))
    levels = sum_before(scored.groupBy("model_id", "y").agg(F.count("*").alias("n")), "model_id", ["y"], {"n": "below"})
    # Measurements with a smaller y, less those with a greater one.
    levels = levels.select("model_id", "y", (2 * F.col("below") + F.col("n") - F.col("below_all")).alias("lead"), F.lit(1).alias("one"))
    in_time = sum_before(scored.join(levels, ["model_id", "y"]), "model_id", ["measured_at", "measurement_id"], {"lead": "u", "one": "n_before"})
    cut = F.max(F.struct("u", (-F.col("n_before")).alias("at"), "measured_at", F.col("n_before_all").alias("n"))).alias("cut")
    found = in_time.where("n_before > 0").groupBy("model_id", "series_id").agg(cut).select("model_id", "series_id", "cut.*")
    u, n, before = F.col("u").cast("double"), F.col("n").cast("double"), -F.col("at")
    return found.select(
        "model_id", "series_id", F.col("measured_at").alias("changed_at"), before.alias("n_before"), (F.col("n") - before).alias("n_after"),
        (u / (before * (F.col("n") - before))).alias("effect"), F.when(u > 0, F.exp(-6 * u * u / (n * n * n + n * n))).otherwise(1.0).alias("p_value"),
    )


def _errors(k: int, sums: np.ndarray, slots: int) -> np.ndarray:
    """Standard errors of ``k`` means, stds and weights from the sums of gradient products; NaN where undetermined."""
    upper = np.zeros((3 * slots - 1,) * 2)
    upper[np.triu_indices(len(upper))] = sums
    used = [*range(k), *range(slots, slots + k), *range(2 * slots, 2 * slots + k - 1)]
    information = (upper + np.triu(upper, 1).T)[np.ix_(used, used)]
    scale = np.sqrt(np.diag(information))
    if not (np.isfinite(information).all() and (scale > 0).all()):
        return np.full(3 * k, np.nan)
    scaled = information / np.outer(scale, scale)
    if np.linalg.eigvalsh(scaled)[0] < LEAST_EIGENVALUE:
        return np.full(3 * k, np.nan)
    variance = np.linalg.inv(scaled) / np.outer(scale, scale)
    return np.sqrt([*np.diag(variance), max(0.0, variance[2 * k :, 2 * k :].sum())])


def parameter_errors(values: DataFrame, models: DataFrame) -> DataFrame:
    """``mean_error``, ``std_error`` and ``weight_error`` of every component of fitted ``models``, from all their ``values``.

    They come from the information matrix: one aggregate sums the products of
    each value's gradient of the log density, and a small matrix per series is
    inverted.
    """
    slots = component_slots(models)
    rows, scores = with_log_scores(values.join(broadcast_if_small(stored(widen(models, ["series_id"], slots))), "series_id"), "value", slots)
    g = [responsibility(scores, j) for j in range(slots)]
    far = [(F.col("value") - F.col(mean_col(j))) / F.col(std_col(j)) for j in range(slots)]
    per_weight = [g[j] / F.col(weight_col(j)) for j in range(slots)]
    last = F.coalesce(*(F.when(F.col("k") == j + 1, per_weight[j]) for j in range(slots)))
    slopes = [g[j] * far[j] / F.col(std_col(j)) for j in range(slots)]
    slopes += [g[j] * (far[j] * far[j] - 1) / F.col(std_col(j)) for j in range(slots)]
    slopes += [per_weight[j] - last for j in range(slots - 1)]
    rows = rows.select("series_id", "k", *(F.coalesce(c, F.lit(0.0)).alias(f"d{i}") for i, c in enumerate(slopes)))
    pairs = [(a, b) for a in range(len(slopes)) for b in range(a, len(slopes))]
    sums = rows.groupBy("series_id", "k").agg(*(F.sum(F.col(f"d{a}") * F.col(f"d{b}")).alias(f"s{a}_{b}") for a, b in pairs))

    @F.pandas_udf("array<double>")
    def errors(ks: pd.Series, sums: pd.Series) -> pd.Series:
        return pd.Series([_errors(k, np.asarray(s), slots) for k, s in zip(ks, sums)])

    found = sums.select("series_id", "k", errors("k", F.array(*(f"s{a}_{b}" for a, b in pairs))).alias("e"))
    place = lambda part: F.nanvl(F.element_at("e", (F.col("component") + part * F.col("k") + 1).cast("int")), F.lit(None))
    return models.join(found, "series_id").select(
        *models.columns, place(0).alias("mean_error"), place(1).alias("std_error"), place(2).alias("weight_error")
    )


def fit_series_with_errors(measurements: DataFrame, series: DataFrame, published_models: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Refit each series from its latest published version; the components with standard errors, and the rejected series."""
    out, _ = refit_from_published(measurements, series, published_models)
    fitted = stored(out.components.select("series_id", "component", "mean", "std", "weight", "n_rows"))
    return parameter_errors(finite_values(measurements, columns=("series_id", "value")), fitted), out.rejects


def _ranges(means, stds, weights) -> list[tuple[float | None, float | None, int]]:
    """Ends and label of the longest intervals in which one component is the most probable, ascending."""
    m, s, c = np.asarray(means), np.asarray(stds), np.log(weights) - np.log(stds)
    ends = set()
    for i in range(len(m)):
        for j in range(i):
            # Two components are equally probable at the roots of a parabola, taken round the first one's mean.
            a, d = (1 / s[j] - 1 / s[i]) * (1 / s[j] + 1 / s[i]) / 2, m[j] - m[i]
            b, e = -d / s[j] ** 2, (d / s[j]) ** 2 / 2 + c[i] - c[j]
            if a == 0:
                ends |= {m[i] - e / b} if b else set()
            elif b * b >= 4 * a * e:
                q = -(b + np.copysign(np.sqrt(b * b - 4 * a * e), b)) / 2
                ends |= {m[i] + q / a} | ({m[i] + e / q} if q else set())
    ends = sorted(x for x in ends if np.isfinite(x))
    inner = [(x + y) / 2 for x, y in zip(ends, ends[1:])]
    probes = np.array([ends[0] - s.max(), *inner, ends[-1] + s.max()]) if ends else np.array([0.0])
    labels = np.argmax(c[:, None] - ((probes - m[:, None]) / s[:, None]) ** 2 / 2, axis=0)
    kept = [i for i in range(len(ends)) if labels[i] != labels[i + 1]]
    starts = [None, *(float(ends[i]) for i in kept)]
    return list(zip(starts, [*starts[1:], None], [int(labels[i]) for i in (*kept, len(ends))]))


RANGE = "array<struct<from_value: double, to_value: double, label: int>>"


def label_ranges(measurements: DataFrame, published_models: DataFrame) -> DataFrame:
    """The value ranges in which each component of a published version is the most probable, with their measurements.

    A measurement on an end counts for the neighbour with the lower label.
    """
    slots = component_slots(published_models)

    @F.pandas_udf(RANGE)
    def ranges(components: pd.Series) -> pd.Series:
        return pd.Series([_ranges(*zip(*((c["mean"], c["std"], c["weight"]) for c in sorted(cs, key=lambda c: c["component"])))) for cs in components])

    distinct = published_models.select("model_id", "component", "mean", "std", "weight").distinct()
    found = distinct.groupBy("model_id").agg(F.collect_list(F.struct("component", "mean", "std", "weight")).alias("components"))
    versions = published_versions(published_models, slots).select("model_id", "series_id", "version", "valid_from", "valid_to")
    versions = stored(versions.join(found.select("model_id", ranges("components").alias("ranges")), "model_id"))
    rows = attach_model_in_force(finite_values(measurements, columns=("series_id", "value", "measured_at")), versions)
    x, end = F.col("value"), lambda r: r["from_value"]
    label_before = lambda i: F.get("ranges", i - 1)["label"]
    passed = F.filter("ranges", lambda r, i: (end(r) < x) | (end(r) == x) & (r["label"] < label_before(i)))
    counts = rows.groupBy("model_id", F.size(passed).alias("range_no")).agg(F.count("*").alias("n_rows"))
    listed = versions.select("model_id", "series_id", F.posexplode("ranges").alias("range_no", "r"))
    return listed.join(counts, ["model_id", "range_no"], "left").select(
        "model_id", "range_no", "series_id", "r.from_value", "r.to_value", "r.label", F.coalesce("n_rows", F.lit(0)).alias("n_rows")
    )


def run_model_departures(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return model_departures(*load(spark, tables_dir, "measurements", "published_models"))


def run_fit_series_with_errors(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refit every series, write the rejected ones, and the models with their errors."""
    folder = output_dir(spark, "fit_series_with_errors", out_dir)
    models, rejects = fit_series_with_errors(*load(spark, tables_dir, "measurements", "series", "published_models"))
    write_table(rejects, f"{folder}/rejects")
    columns = ["series_id", "component", "mean", "std", "weight", "mean_error", "std_error", "weight_error", "n_rows"]
    return write_table(models.select(*columns), f"{folder}/models")


def run_label_ranges(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    folder = output_dir(spark, "label_ranges", out_dir)
    return write_table(label_ranges(*load(spark, tables_dir, "measurements", "published_models")), f"{folder}/ranges")


# Expected-result SQL (DuckDB): ranks within each version, then their running sum in time.
MODEL_DEPARTURES_SQL = IN_FORCE_COMPONENTS_SQL + """,
y AS (
  SELECT measurement_id, any_value(model_id) AS model_id, any_value(series_id) AS series_id, any_value(measured_at) AS measured_at,
         round(any_value(top) + ln(any_value(tot)), 9) AS y
  FROM lts GROUP BY measurement_id
),
r AS (
  SELECT *, rank() OVER (PARTITION BY model_id ORDER BY y) - rank() OVER (PARTITION BY model_id ORDER BY y DESC) AS lead,
         count(*) OVER (PARTITION BY model_id) AS n
  FROM y
),
cuts AS (
  SELECT *, sum(lead) OVER w AS u, count(*) OVER w AS n_before FROM r
  WINDOW w AS (PARTITION BY model_id ORDER BY measured_at, measurement_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
best AS (SELECT * FROM cuts WHERE n_before > 0 QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY u DESC, n_before) = 1)
SELECT model_id, series_id, measured_at AS changed_at, n_before, n - n_before AS n_after,
       CAST(u AS DOUBLE) / (n_before * (n - n_before)) AS effect,
       CASE WHEN u > 0 THEN exp(-6 * pow(u, 2) / (pow(n, 3) + pow(n, 2))) ELSE 1 END AS p_value
FROM best
"""
