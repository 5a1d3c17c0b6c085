"""Fits that start from explicit parameter sets.

Sources of starts: caller-supplied sets (``start_params`` iteration 0), saved
states of interrupted fits (the latest ``start_params`` iteration per series)
and the latest published model version. Every set is checked first (see
:mod:`normix.operators.paramsets`); failing sets are rejected with their
status and never fitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from normix.functions.mixture import is_finite, with_log_scores
from normix.operators.em import LOCAL_MAX_ROWS, MAX_ITER, FitOutput, fit_groups, read_states
from normix.operators.models import component_slots, widen
from normix.operators.paramsets import valid_sets
from normix.operators.sampling import REASON_FEW_DISTINCT, REASON_NOT_FINITE
from normix.session import broadcast_if_small, durable, output_dir, read_if_written, stored, write_table
from normix.sources.tables import load, non_null_values

DEFAULT_TOL = 0.1


def _series_tol(series: DataFrame) -> DataFrame:
    return series.select("series_id", F.coalesce(F.col("tol"), F.lit(DEFAULT_TOL)).cast("double").alias("tol"))


def few_distinct(values: DataFrame) -> DataFrame:
    """The series with fewer than ``k`` distinct finite values.

    Each value sets one of 64 bits by its hash, so ``k`` bits prove ``k`` distinct values
    without sending the values on. Only those of the other series are counted.
    """
    value = F.col("value")
    x = F.when(is_finite(value), F.when(value == 0, F.lit(0.0)).otherwise(value))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.xxhash64(x), F.lit(64)).cast("int"))
    bits = F.coalesce(F.bit_count(F.bit_or(F.when(x.isNotNull(), bit))), F.lit(0))
    unproven = stored(values.groupBy("series_id").agg(F.first("k").alias("k"), bits.alias("bits")).where("bits < k").select("series_id"))
    counted = values.join(broadcast_if_small(unproven), "series_id").groupBy("series_id").agg(F.first("k").alias("k"), F.count_distinct(x).alias("n_distinct"))
    return counted.where("n_distinct < k").select("series_id")


def fit_from_sets(
    measurements: DataFrame,
    series: DataFrame,
    sets: DataFrame,
    *,
    reject_non_finite: bool = True,
    require_k_distinct: bool = False,
    max_iter: int = MAX_ITER,
    trace: str | None = None,
    local_max_rows: int = LOCAL_MAX_ROWS,
) -> FitOutput:
    """Fit each series from its set in ``sets``.

    ``sets`` has ``series_id``, ``t0`` (iteration of the set), ``component``,
    ``mean``, ``std`` and ``weight``, one set per series, and optionally
    ``prev_log_likelihood``. Series with a NaN or infinite value are rejected
    when ``reject_non_finite`` (else those values are skipped); with
    ``require_k_distinct`` a series needs at least ``k`` distinct values.
    """
    slots = component_slots(sets)
    good_rows, bad_sets = valid_sets(sets, ["series_id", "t0"])
    extra = [F.first("prev_log_likelihood").alias("prev_log_likelihood")] if "prev_log_likelihood" in sets.columns else []
    if extra:
        good_rows = good_rows.join(sets.select("series_id", "t0", "prev_log_likelihood").distinct(), ["series_id", "t0"])
    wide = widen(good_rows, ["series_id", "t0"], slots, extra=extra)
    tol = _series_tol(series)
    starts = stored(
        wide.join(broadcast_if_small(tol), "series_id", "left").withColumn("tol", F.coalesce(F.col("tol"), F.lit(DEFAULT_TOL)))
    )
    values = durable(non_null_values(measurements, columns=("series_id", "value")).join(broadcast_if_small(starts.select("series_id", "k")), "series_id"))
    try:
        fin = is_finite(F.col("value"))
        profile = values.groupBy("series_id").agg(F.first("k").alias("k"), F.count(F.when(~fin, True)).alias("n_bad"))
        reason = F.lit(None).cast("string")
        if reject_non_finite:
            reason = F.when(F.col("n_bad") > 0, F.lit(REASON_NOT_FINITE))
        if require_k_distinct:
            profile = profile.join(few_distinct(values).withColumn("few", F.lit(True)), "series_id", "left")
            reason = F.coalesce(reason, F.when(F.col("few"), F.lit(REASON_FEW_DISTINCT)))
        judged = stored(profile.withColumn("reason", reason))
        pre_rejects = judged.where(F.col("reason").isNotNull()).select("series_id", "reason")
        ok_series = judged.where(F.col("reason").isNull()).select("series_id")
        data = values.where(fin).join(broadcast_if_small(ok_series), "series_id").select("series_id", "value")
        out = fit_groups(
            data,
            starts.join(ok_series, "series_id"),
            ["series_id"],
            ["series_id"],
            slots,
            value="value",
            max_iter=max_iter,
            trace=trace,
            local_max_rows=local_max_rows,
        )
        set_rejects = bad_sets.select("series_id", F.concat(F.lit("invalid_set_"), F.col("status")).alias("reason"))
        rejects = (
            set_rejects.unionByName(pre_rejects)
            .withColumn("iteration", F.lit(None).cast("int"))
            .unionByName(out.rejects)
        )
        return FitOutput(out.components, rejects)
    finally:
        values.unpersist()


def initial_sets(start_params: DataFrame) -> DataFrame:
    """Caller-supplied starts: ``start_params`` rows of iteration 0."""
    return start_params.where(F.col("iteration") == 0).select(
        "series_id", F.lit(0).alias("t0"), "component", "mean", "std", "weight"
    )


def latest_saved_states(start_params: DataFrame) -> DataFrame:
    """Per series, the saved state (iteration > 0) with the greatest iteration."""
    saved = start_params.where(F.col("iteration") > 0)
    latest = saved.groupBy("series_id").agg(F.max("iteration").alias("iteration"))
    return saved.join(latest, ["series_id", "iteration"]).select(
        "series_id", F.col("iteration").alias("t0"), "component", "mean", "std", "weight"
    )


def latest_published_sets(published_models: DataFrame) -> DataFrame:
    """Per series, the components of its greatest published version."""
    newest = published_models.groupBy("series_id").agg(F.max("version").alias("version"))
    return published_models.join(newest, ["series_id", "version"]).select(
        "series_id", F.lit(0).alias("t0"), "component", "mean", "std", "weight", "version", "model_id"
    )


def fit_series_from_start(measurements, series, start_params, **kw) -> FitOutput:
    """Fit each series that has a caller-supplied start from exactly that start."""
    return fit_from_sets(measurements, series, initial_sets(start_params), **kw)


def resume_fit(measurements, series, start_params, **kw) -> FitOutput:
    """Continue each interrupted fit from its latest saved state.

    The saved state's log-likelihood is recomputed on the current data, and
    iterations count on from the saved iteration, so the result is what an
    uninterrupted run would have given.
    """
    return fit_from_sets(measurements, series, latest_saved_states(start_params), **kw)


def refit_from_published(measurements, series, published_models, **kw) -> tuple[FitOutput, DataFrame]:
    """Refit each series from its latest published version; NaN and infinities are skipped.

    Returns the fit and each series' current greatest version.
    """
    sets = latest_published_sets(published_models)
    out = fit_from_sets(
        measurements,
        series,
        sets.drop("version", "model_id"),
        reject_non_finite=False,
        require_k_distinct=True,
        **kw,
    )
    current = sets.groupBy("series_id").agg(F.max("version").alias("current_version"))
    return out, current


def em_step(measurements: DataFrame, start_params: DataFrame) -> DataFrame:
    """One EM iteration per series from its explicit start.

    Returns, per series and component, the updated weight, mean and std (NULL
    mean and std where a component takes no responsibility), the start's
    log-likelihood and the row count. Invalid starts and series with a NaN or
    infinite value give no rows. Two aggregates: the first gives the weights,
    the new means and the likelihood; the second the spread around the new
    means, so the std is exact even when a component sits on one value.
    """
    sets = initial_sets(start_params)
    slots = component_slots(sets)
    good_rows, _ = valid_sets(sets, ["series_id", "t0"])
    wide = broadcast_if_small(stored(widen(good_rows, ["series_id"], slots)))
    rows = durable(non_null_values(measurements, columns=("series_id", "value")).join(wide, "series_id"))
    try:
        bad = rows.where(~is_finite(F.col("value"))).select("series_id").distinct()
        clean = rows.join(broadcast_if_small(stored(bad)), "series_id", "left_anti")
        scored, sc = with_log_scores(clean, "value", slots)
        g = [F.exp(F.col(sc.terms[j]) - F.col(sc.top)) / F.col(sc.total) for j in range(slots)]
        first = [F.count(F.lit(1)).alias("n"), F.sum(sc.log_density).alias("L"), F.first("k").alias("k")]
        for j in range(slots):
            first += [F.sum(g[j]).alias(f"A{j}"), F.sum(g[j] * F.col("value")).alias(f"S{j}")]
        means = [F.when(F.col(f"A{j}") > 0, F.col(f"S{j}") / F.col(f"A{j}")).alias(f"nm{j}") for j in range(slots)]
        sums = stored(scored.groupBy("series_id").agg(*first).select("*", *means))
        new_means = broadcast_if_small(sums.select("series_id", *[f"nm{j}" for j in range(slots)]))
        rescored, sc2 = with_log_scores(rows.join(new_means, "series_id"), "value", slots)
        second = []
        for j in range(slots):
            gj = F.exp(F.col(sc2.terms[j]) - F.col(sc2.top)) / F.col(sc2.total)
            dev = F.col("value") - F.col(f"nm{j}")
            second.append(F.sum(gj * dev * dev).alias(f"C{j}"))
        spread = rescored.groupBy("series_id").agg(*second)
        both = sums.join(spread, "series_id")
        comps = []
        for j in range(slots):
            a = F.col(f"A{j}")
            comps.append(
                F.struct(
                    F.lit(j).alias("component"),
                    F.col(f"nm{j}").alias("mean"),
                    F.when(a > 0, F.sqrt(F.greatest(F.col(f"C{j}") / a, F.lit(0.0)))).alias("std"),
                    (a / F.col("n")).alias("weight"),
                )
            )
        out = both.select("series_id", "n", "L", F.explode(F.slice(F.array(*comps), 1, F.col("k"))).alias("c")).select(
            "series_id",
            F.col("c.component").cast("int").alias("component"),
            "c.mean",
            "c.std",
            "c.weight",
            F.col("L").alias("log_likelihood_start"),
            F.col("n").alias("n_rows"),
        )
        return stored(out)
    finally:
        rows.unpersist()


def fit_trace(measurements, series, start_params, trace_path: str, **kw) -> DataFrame:
    """Fit from the explicit starts, recording ``(P_t, L(P_t))`` for every iteration.

    The states are written below ``trace_path`` as the fit runs. If that folder
    already holds states (a run that stopped), each series resumes from its
    latest recorded state instead of starting over.
    """
    spark = measurements.sparkSession
    sets = initial_sets(start_params)
    keys = {"series_id": "BIGINT"}
    done = read_states(spark, trace_path, keys)
    if done is not None and not done.isEmpty():
        last = done.groupBy("series_id").agg(F.max("iteration").alias("t0"))
        latest = done.join(last.withColumnRenamed("t0", "iteration"), ["series_id", "iteration"])
        before = done.select("series_id", (F.col("iteration") + 1).alias("iteration"), F.col("log_likelihood").alias("prev_log_likelihood")).distinct()
        resumed = latest.join(before, ["series_id", "iteration"], "left").select(
            "series_id", F.col("iteration").alias("t0"), "component", "mean", "std", "weight", "prev_log_likelihood"
        )
        fresh = sets.join(last.select("series_id"), "series_id", "left_anti").withColumn(
            "prev_log_likelihood", F.lit(None).cast("double")
        )
        sets = resumed.unionByName(fresh)
    out = fit_from_sets(measurements, series, sets, trace=trace_path, **kw)
    fitted = out.components.select("series_id").distinct()
    trace = read_states(spark, trace_path, keys)
    if trace is None:  # no series could be fitted
        return out.components.select("series_id", F.lit(0).alias("iteration"), "component", "mean", "std", "weight", "log_likelihood")
    return trace.join(fitted, "series_id", "left_semi")


MODEL_OUTPUT = ["series_id", "component", "mean", "std", "weight", "n_iter", "n_rows", "tol", "log_likelihood", "converged"]


def _write_fit(spark, name, out: FitOutput, out_dir):
    folder = output_dir(spark, name, out_dir)
    write_table(out.rejects, f"{folder}/rejects")
    return write_table(out.components.select(*MODEL_OUTPUT), f"{folder}/models")


def run_fit_series_from_start(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit from caller-supplied starts; write rejected sets and the fitted models."""
    m, s, p = load(spark, tables_dir, "measurements", "series", "start_params")
    return _write_fit(spark, "fit_series_from_start", fit_series_from_start(m, s, p), out_dir)


def run_resume_fit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Resume interrupted fits from their latest saved states; write rejects and models."""
    m, s, p = load(spark, tables_dir, "measurements", "series", "start_params")
    return _write_fit(spark, "resume_fit", resume_fit(m, s, p), out_dir)


def run_fit_trace(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit from explicit starts, writing every iteration's state; rerun to resume."""
    m, s, p = load(spark, tables_dir, "measurements", "series", "start_params")
    folder = output_dir(spark, "fit_trace", out_dir)
    return write_table(fit_trace(m, s, p, f"{folder}/trace"), f"{folder}/fit_trace", mode="overwrite")


def run_em_step(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    m, p = load(spark, tables_dir, "measurements", "start_params")
    return em_step(m, p)


def append_versions(models: DataFrame, path: str) -> DataFrame:
    """Append to the model table at ``path`` the versions of ``models`` that it lacks; return the table.

    Running an append again adds nothing, and no earlier version is touched.
    """
    earlier = read_if_written(models.sparkSession, path)
    if earlier is not None:
        models = models.join(earlier.select("series_id", "version").distinct(), ["series_id", "version"], "left_anti")
    return write_table(models, path, mode="append")


def run_refit_from_published(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refit from the latest published versions and append them as the next versions.

    The model table has the columns of ``published_models`` too, so scoring jobs
    can read it: a new version is in force from the latest measurement it was
    fitted on. Rejected series keep their current version.
    """
    m, s, pm = load(spark, tables_dir, "measurements", "series", "published_models")
    out, current = refit_from_published(m, s, pm)
    until = m.groupBy("series_id").agg(F.max("measured_at").alias("valid_from"))
    version = (F.col("current_version") + 1).cast("int").alias("version")
    models = out.components.join(current.select("series_id", version), "series_id").join(until, "series_id").select(
        F.xxhash64("series_id", "version").alias("model_id"), "valid_from",
        "series_id", "version", "component", "mean", "std", "weight", "n_iter", "log_likelihood", "converged",
    )
    folder = output_dir(spark, "refit_from_published", out_dir)
    write_table(out.rejects, f"{folder}/rejects", mode="overwrite")
    versions = append_versions(models, f"{folder}/model_versions")
    return versions.join(current.select("series_id", version), ["series_id", "version"], "left_semi").drop("model_id", "valid_from")


# Expected-result SQL (DuckDB) for one EM iteration from the explicit starts; the
# new std is taken in a second pass around the new mean.
EM_STEP_SQL = """
WITH m AS (SELECT DISTINCT measurement_id, series_id, value FROM measurements WHERE value IS NOT NULL),
bad AS (SELECT DISTINCT series_id FROM m WHERE NOT isfinite(value)),
sp AS (SELECT DISTINCT series_id, component, mean, std, weight FROM start_params WHERE iteration = 0),
sets AS (
  SELECT series_id, count(*) AS n, count(DISTINCT component) AS k, min(component) AS cmin, max(component) AS cmax,
         bool_or(std IS NULL OR NOT isfinite(std) OR std <= 0) AS bs,
         bool_or(weight IS NULL OR NOT isfinite(weight) OR weight <= 0) AS bw
  FROM sp GROUP BY series_id
),
ok AS (SELECT series_id FROM sets WHERE n = k AND cmin = 0 AND cmax = k - 1 AND NOT bs AND NOT bw),
d AS (
  SELECT m.series_id, m.measurement_id, m.value AS x FROM m JOIN ok USING (series_id)
  WHERE m.series_id NOT IN (SELECT series_id FROM bad)
),
lt AS (
  SELECT d.*, sp.component,
         ln(sp.weight) - ln(sp.std) - 0.5 * ln(2 * pi()) - 0.5 * pow((d.x - sp.mean) / sp.std, 2) AS l
  FROM d JOIN sp USING (series_id)
),
t AS (SELECT measurement_id, max(l) AS top FROM lt GROUP BY ALL),
g AS (
  SELECT lt.*, exp(l - top) / sum(exp(l - top)) OVER (PARTITION BY measurement_id) AS g,
         top + ln(sum(exp(l - top)) OVER (PARTITION BY measurement_id)) AS logd
  FROM lt JOIN t USING (measurement_id)
),
rowll AS (SELECT series_id, measurement_id, any_value(logd) AS logd FROM g GROUP BY ALL),
ll AS (SELECT series_id, sum(logd) AS L, count(*) AS n FROM rowll GROUP BY ALL),
s1 AS (SELECT series_id, component, sum(g) AS a, sum(g * x) AS b FROM g GROUP BY ALL),
nm AS (SELECT series_id, component, a, CASE WHEN a > 0 THEN b / a END AS mean FROM s1),
s2 AS (
  SELECT g.series_id, g.component, sum(g.g * pow(g.x - nm.mean, 2)) AS c
  FROM g JOIN nm USING (series_id, component) GROUP BY ALL
)
SELECT series_id, CAST(component AS INTEGER) AS component, nm.mean,
       CASE WHEN a > 0 THEN sqrt(c / a) END AS std, a / n AS weight, L AS log_likelihood_start, n AS n_rows
FROM nm JOIN s2 USING (series_id, component) JOIN ll USING (series_id)
"""
