"""EM fitting: exact small cases, edge cases, and both execution paths against NumPy."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from normix.functions.mixture import floor3
from normix.operators.em import fit_groups
from normix.operators.models import widen
from normix.plans import fit_from_params as FP
from normix.plans.columns import fit_column

from small_tables import measurement_rows

PATHS = {"in_task": 1_000_000, "distributed": 0}

# Six points in two tight clusters; the start and every iterate below were
# computed by hand-checked NumPy.
SIX = [1.0, 2.0, 3.0, 10.0, 11.0, 12.0]
SIX_STD = 4.573474244670748


def _fit_six(spark, *, tol=0.1, max_iter=1000, local_max_rows=1_000_000, extra=()):
    data = spark.createDataFrame([(1, float(v)) for v in list(SIX) + list(extra)], "g INT, x DOUBLE")
    start = spark.createDataFrame(
        [(1, 0, 1.0, SIX_STD, 0.5), (1, 1, 12.0, SIX_STD, 0.5)], "g INT, component INT, mean DOUBLE, std DOUBLE, weight DOUBLE"
    )
    starts = widen(start, ["g"], 2).withColumn("t0", F.lit(0)).withColumn("tol", F.lit(float(tol)))
    out = fit_groups(data, starts, ["g"], ["g"], 2, max_iter=max_iter, local_max_rows=local_max_rows)
    return out.components.orderBy("component").collect(), out.rejects.collect()


@pytest.mark.parametrize("path", PATHS)
def test_six_points_converge_to_cluster_moments(spark, path):
    rows, rejects = _fit_six(spark, local_max_rows=PATHS[path])
    assert not rejects
    assert [r.n_iter for r in rows] == [4, 4]
    assert rows[0].mean == pytest.approx(2.0, abs=1e-6) and rows[1].mean == pytest.approx(11.0, abs=1e-6)
    assert rows[0].std == pytest.approx(0.81649658, abs=1e-6)
    assert rows[0].weight == pytest.approx(0.5, abs=1e-9)
    assert rows[0].log_likelihood == pytest.approx(-11.456118958, abs=1e-6)
    assert rows[0].converged and rows[0].n_rows == 6


@pytest.mark.parametrize("path", PATHS)
def test_loose_tolerance_stops_after_one_step(spark, path):
    rows, _ = _fit_six(spark, tol=1e9, local_max_rows=PATHS[path])
    assert rows[0].n_iter == 1
    assert rows[0].mean == pytest.approx(2.76949847, abs=1e-7)
    assert rows[1].mean == pytest.approx(10.23050153, abs=1e-7)
    assert rows[0].std == pytest.approx(2.64575604, abs=1e-7)


@pytest.mark.parametrize("path", PATHS)
def test_iteration_cap_reports_unconverged(spark, path):
    rows, _ = _fit_six(spark, max_iter=2, local_max_rows=PATHS[path])
    assert rows[0].n_iter == 2 and not rows[0].converged


def test_collapse_onto_one_value_is_rejected(spark):
    # One component ends up alone on a repeated value: its std reaches 0.
    data = spark.createDataFrame([(1, v) for v in [5.0] * 20 + [100.0, 120.0, 140.0, 160.0]], "g INT, x DOUBLE")
    start = spark.createDataFrame([(1, 0, 5.0, 1.0, 0.5), (1, 1, 130.0, 30.0, 0.5)], "g INT, component INT, mean DOUBLE, std DOUBLE, weight DOUBLE")
    starts = widen(start, ["g"], 2).withColumn("t0", F.lit(0)).withColumn("tol", F.lit(0.1))
    for lmr in PATHS.values():
        out = fit_groups(data, starts, ["g"], ["g"], 2, local_max_rows=lmr)
        assert out.components.count() == 0
        assert [r.reason for r in out.rejects.collect()] == ["collapsed_component"]


def _brute_force_series(tables_dir, seed=0):
    import duckdb

    con = duckdb.connect()
    df = con.execute(
        f"""SELECT m.series_id, measurement_id, value, coalesce(s.k, 4) AS k, coalesce(s.tol, 0.1) AS tol
            FROM (SELECT DISTINCT measurement_id, series_id, value FROM '{tables_dir}/measurements.parquet') m
            JOIN '{tables_dir}/series.parquet' s USING (series_id) WHERE value IS NOT NULL"""
    ).fetchdf()
    fits = {}
    for sid, g in df.groupby("series_id"):
        x = g.value.to_numpy()
        k, tol = int(g.k.iloc[0]), float(g.tol.iloc[0])
        if not np.isfinite(x).all():
            continue
        means = bf.first_distinct(x, [bf.md5_key(seed, i) for i in g.measurement_id], k)
        if len(means) < k or x.std() == 0:
            continue
        r = bf.fit(x, means, [x.std()] * k, [1.0 / k] * k, tol)
        if r is not None:
            fits[sid] = r
    return fits


def _assert_matches(components: pd.DataFrame, fits: dict, rel=1e-7):
    assert set(components.series_id) == set(fits)
    for sid, r in fits.items():
        c = components[components.series_id == sid].sort_values("component")
        assert int(c.n_iter.iloc[0]) == r["n_iter"], sid
        np.testing.assert_allclose(c["mean"].to_numpy(), r["means"], rtol=rel, atol=rel * r["stds"].max())
        np.testing.assert_allclose(c["std"].to_numpy(), r["stds"], rtol=rel)
        np.testing.assert_allclose(c["weight"].to_numpy(), r["weights"], rtol=rel, atol=1e-12)
        assert c.log_likelihood.iloc[0] == pytest.approx(r["log_likelihood"], rel=1e-9)


def test_resume_equals_uninterrupted_run(spark, sf01):
    m = spark.read.parquet(os.path.join(sf01, "measurements.parquet"))
    s = spark.read.parquet(os.path.join(sf01, "series.parquet"))
    p = spark.read.parquet(os.path.join(sf01, "start_params.parquet"))
    full = FP.fit_series_from_start(m, s, p).components.toPandas()
    states = FP.fit_trace(m, s, p, os.path.join(_scratch(), "trace-a")).toPandas()
    # The state saved after iteration 3 of every fit that ran longer, resumed.
    # (Resuming from a final state takes at least one more step, since the
    # stop test needs the likelihood before it.)
    longer = states.groupby("series_id").iteration.transform("max") > 3
    saved = states[longer & (states.iteration == 3)]
    full = full[full.series_id.isin(saved.series_id)]
    saved_df = spark.createDataFrame(saved.assign(iteration=saved.iteration.astype(int))[
        ["series_id", "iteration", "component", "mean", "std", "weight"]
    ])
    resumed = FP.fit_from_sets(m, s, saved_df.withColumnRenamed("iteration", "t0")).components.toPandas()
    merged = full.merge(resumed, on=["series_id", "component"], suffixes=("", "_r"))
    assert len(merged) == len(full)
    assert (merged.n_iter == merged.n_iter_r).all()
    np.testing.assert_allclose(merged["mean"], merged["mean_r"], rtol=1e-9, atol=1e-9)
    np.testing.assert_allclose(merged["log_likelihood"], merged["log_likelihood_r"], rtol=1e-12)


@pytest.mark.parametrize("rows_in_a_task", [0, 1_000_000])
def test_trace_resumes_after_a_stop(spark, sf001, rows_in_a_task):
    m = spark.read.parquet(os.path.join(sf001, "measurements.parquet"))
    s = spark.read.parquet(os.path.join(sf001, "series.parquet"))
    p = spark.read.parquet(os.path.join(sf001, "start_params.parquet"))
    whole = FP.fit_trace(m, s, p, os.path.join(_scratch(), "trace-whole")).toPandas()
    path = os.path.join(_scratch(), f"trace-stopped-{rows_in_a_task}")
    FP.fit_trace(m, s, p, path, max_iter=2, local_max_rows=rows_in_a_task)
    if rows_in_a_task:
        with open(f"{path}/by_task/lost.json", "w") as lost:  # made up: the last line of a task that was killed
            lost.write('{"series_id":1,"iteration":900,"log_likelihood":-1.0,"mean":[1.0')
    resumed = FP.fit_trace(m, s, p, path, local_max_rows=rows_in_a_task).toPandas()
    key = ["series_id", "iteration", "component"]
    merged = whole.merge(resumed, on=key, suffixes=("", "_r"))
    assert len(merged) == len(whole) == len(resumed)
    np.testing.assert_allclose(merged["mean"], merged["mean_r"], rtol=1e-9, atol=1e-9)


_SCRATCH = []


def _scratch():
    import tempfile

    if not _SCRATCH:
        _SCRATCH.append(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return _SCRATCH[0]


def _scoring_fixture(spark):
    # Components with means (8, 10, 5), stds (2, 3, 1) and weights (1, 2, 1),
    # which do not sum to 1 and are used as given.
    models = spark.createDataFrame(
        [
            (90, 7, 1, dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), j, float(m), float(s), float(w))
            for j, (m, s, w) in enumerate([(8, 2, 1), (10, 3, 2), (5, 1, 1)])
        ],
        "model_id BIGINT, series_id BIGINT, version INT, valid_from TIMESTAMP, component INT, mean DOUBLE, std DOUBLE, weight DOUBLE",
    )
    return measurement_rows(spark, [4.0, 5.0, 6.0, 7.0]), models


def test_floor_to_three_decimals(spark):
    vals = spark.createDataFrame([(0.9999,), (-1.2341,), (1.005,)], "v DOUBLE").select(floor3(F.col("v")).alias("f"))
    assert [r.f for r in vals.collect()] == [0.999, -1.235, 1.004]


@pytest.mark.parametrize("path", PATHS)
def test_collapse_onto_a_value_that_rounds_badly_is_rejected(spark, path):
    data = [10000000.1] * 101 + [9999000.0, 9999500.0, 10000400.0, 10000900.0, 10001300.0, 10002000.0]
    frame = spark.createDataFrame([(1, v) for v in data], "g INT, x DOUBLE")
    start = spark.createDataFrame([(1, 0, 10000000.1, 500.0, 0.5), (1, 1, 10000400.0, 500.0, 0.5)], "g INT, component INT, mean DOUBLE, std DOUBLE, weight DOUBLE")
    starts = widen(start, ["g"], 2).withColumn("t0", F.lit(0)).withColumn("tol", F.lit(0.1))
    out = fit_groups(frame, starts, ["g"], ["g"], 2, local_max_rows=PATHS[path])
    assert out.components.count() == 0
    assert [r.reason for r in out.rejects.collect()] == ["collapsed_component"]


def test_refits_keep_every_version_once(spark, scratch):
    path = f"{scratch}/versions"
    rows = lambda *sv: spark.createDataFrame([(s, v, 0, float(v)) for s, v in sv], "series_id BIGINT, version INT, component INT, mean DOUBLE")
    FP.append_versions(rows((1, 2), (2, 3)), path)
    for _ in range(2):  # the second time is a rerun
        FP.append_versions(rows((1, 3), (2, 4)), path)
    assert sorted((r.series_id, r.version) for r in spark.read.parquet(path).collect()) == [(1, 2), (1, 3), (2, 3), (2, 4)]


def test_fit_column_takes_any_column_and_groups(spark):
    rng = np.random.default_rng(5)
    values = {"a": rng.normal(0, 1, 60), None: rng.normal(50, 2, 60), "few": [1.0]}
    rows = [(i, g, float(v)) for g, vs in values.items() for i, v in enumerate(vs)]
    frame = spark.createDataFrame([*rows, (0, "a", None)], "event_id INT, kind STRING, reading DOUBLE")
    out = fit_column(frame, "reading", "event_id", ["kind"], k=2)
    got = {(r.kind, r.component): r for r in out.components.collect()}
    assert set(got) == {("a", 0), ("a", 1), (None, 0), (None, 1)}
    for kind in ("a", None):
        x = np.asarray(values[kind])
        keys = [bf.md5_key(0, i) for i in range(len(x))]
        want = bf.fit(x, bf.first_distinct(x, keys, 2), [x.std()] * 2, [0.5] * 2, 0.1)
        assert [got[kind, j].mean for j in (0, 1)] == pytest.approx(list(want["means"]))
    assert [(r.kind, r.reason) for r in out.rejects.collect()] == [("few", "too_few_distinct_values")]


@pytest.mark.parametrize("bad", [{"k": 0}, {"tol": -1.0}, {"tol": float("nan")}])
def test_fit_column_rejects_bad_settings(spark, bad):
    with pytest.raises(ValueError):
        fit_column(spark.range(3), "id", "id", **bad)


def _assert_fit(rows, values, ids, k):
    x = np.asarray(values)
    want = bf.fit(x, bf.first_distinct(x, [bf.md5_key(0, i) for i in ids], k), [x.std()] * k, [1.0 / k] * k, 0.1)
    got = sorted(rows, key=lambda r: r.component)
    assert [r.n_iter for r in got] == [want["n_iter"]] * k
    np.testing.assert_allclose([r["mean"] for r in got], want["means"], rtol=1e-7)
    np.testing.assert_allclose([r["std"] for r in got], want["stds"], rtol=1e-7)
