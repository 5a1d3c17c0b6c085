"""Fit quality, sub-populations over time and releases of refits, against plain NumPy."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

import bruteforce as bf
from normix.plans import model_history as MH
from normix.sources.tables import load
from small_tables import measurement_rows, series_row

MODEL_SCHEMA = "model_id BIGINT, series_id BIGINT, version INT, valid_from TIMESTAMP, component INT, mean DOUBLE, std DOUBLE, weight DOUBLE"
JANUARY = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _models(spark, *versions):
    """Published versions from (version, valid_from, [(mean, std, weight), ...])."""
    rows = [(100 + v, 7, v, at, j, *map(float, c)) for v, at, components in versions for j, c in enumerate(components)]
    return spark.createDataFrame(rows, MODEL_SCHEMA)


def test_populations_keep_their_number_when_components_are_renumbered(spark):
    later = dt.datetime(2026, 3, 1, 0, 4, tzinfo=dt.timezone.utc)  # the first four measurements come before
    models = _models(spark, (1, JANUARY, [(10, 1, 1), (50, 1, 1)]), (2, later, [(90, 1, 1), (51, 1, 1), (11, 1, 1), (70, 1, 1)]))
    m = measurement_rows(spark, [10.0, 10.0, 50.0, 50.0, 11.0, 51.0, 90.0, 70.0, None, float("nan")])
    got = {r.population: r for r in MH.population_history(m, models).collect()}
    assert {p: (r.n_rows, r["mean"]) for p, r in got.items()} == {0: (3, 31 / 3), 1: (3, 151 / 3), 2: (1, 70.0), 3: (1, 90.0)}
    assert got[0].share == 3 / 8 and got[0].month == dt.date(2026, 3, 1)


def test_only_better_refits_are_released_and_only_once(spark, scratch):
    rng = np.random.default_rng(6)
    values = [float(v) for v in np.concatenate([rng.normal(m, 1.0, 60) for m in (0, 20)])]
    rng.shuffle(values)
    folder = f"{scratch}/release"
    m = measurement_rows(spark, values).selectExpr("* EXCEPT (measured_at)", "timestamp_micros(unix_micros(measured_at) + if(measurement_id > 80, 70, 0) * 86400000000) AS measured_at")
    # Series 8 has one value only, so it can't be refitted.
    m.unionByName(m.selectExpr("* EXCEPT (measurement_id, series_id, value)", "measurement_id + 1000 AS measurement_id", "8L AS series_id", "3D AS value")).write.parquet(f"{folder}/measurements.parquet")
    series_row(spark, 2).unionByName(series_row(spark, 2, series_id=8)).write.parquet(f"{folder}/series.parquet")
    start = [(3, 4, 0.5), (15, 4, 0.5)]
    models = _models(spark, (1, JANUARY, start))
    models.unionByName(models.selectExpr("* EXCEPT (model_id, series_id)", "108L AS model_id", "8L AS series_id")).write.parquet(f"{folder}/published_models.parquet")
    for _ in range(2):  # the second time is a rerun
        got = {r.series_id: r for r in MH.run_release_better_models(spark, folder, f"{folder}/out").collect()}
    means, stds, weights = zip(*start)
    fit = bf.fit(values[:80], means, stds, weights, 0.1)
    assert (got[7].n_train, got[7].n_test, got[7].released) == (80, 40, True)
    assert got[7].old_score == pytest.approx(bf.log_likelihood(values[80:], means, stds, weights) / 40)
    assert got[7].new_score == pytest.approx(bf.log_likelihood(values[80:], fit["means"], fit["stds"], fit["weights"]) / 40)
    assert got[8].new_score is None and not got[8].released
    versions = spark.read.parquet(f"{folder}/out/model_versions").orderBy("component").collect()
    assert [(r.series_id, r.version, r.component) for r in versions] == [(7, 2, 0), (7, 2, 1)]
    assert [(r.series_id, r.reason) for r in spark.read.parquet(f"{folder}/out/held_back").collect()] == [(8, "too_few_distinct_values")]
