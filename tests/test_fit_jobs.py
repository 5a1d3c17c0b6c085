"""Results of the jobs that fit whole tables, from their input files to their output tables."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

import bruteforce as bf
from normix.plans import fit_from_params as FP
from normix.plans import text as TX
from normix.plans import validation as V
from small_tables import measurement_rows, series_row


def _values(seed: int, means=(0, 30, 60, 90), n: int = 40) -> list[float]:
    rng = np.random.default_rng(seed)
    values = np.round(np.concatenate([rng.normal(m, 2.0, n) for m in means]), 4)
    rng.shuffle(values)
    return values.tolist()


def _seeded_fit(values, keys, k):
    x = np.asarray(values)
    return bf.fit(x, bf.first_distinct(x, keys, k), [x.std()] * k, [1.0 / k] * k, 0.1)


def _labels(values, fit):
    return bf.responsibilities(values, fit["means"], fit["stds"], fit["weights"]).argmax(axis=1).tolist()


def _assert_components(rows, fit):
    rows = sorted(rows, key=lambda r: r.component)
    assert {r.n_iter for r in rows} == {fit["n_iter"]}
    for name, want in (("mean", fit["means"]), ("std", fit["stds"]), ("weight", fit["weights"])):
        np.testing.assert_allclose([r[name] for r in rows], want, rtol=1e-7, atol=1e-9)


@pytest.fixture(scope="module")
def folders(spark, scratch):
    """Two text folders: one that can be fitted, and one with a bad line."""
    values = _values(1)
    lines = [("good", f"good/{i % 2}.txt", i // 2 + 1, repr(v)) for i, v in enumerate(values)]
    bad = [("bad", "bad/0.txt", i + 1, text) for i, text in enumerate(["1.5", "n/a", "2.5", ""])]
    path = f"{scratch}/folders"
    spark.createDataFrame(lines + bad, "dataset STRING, file_name STRING, line_no BIGINT, line STRING").write.parquet(f"{path}/value_lines.parquet")
    fit = _seeded_fit(values, [bf.md5_key(0, name, n) for _, name, n, _ in lines], 4)
    return path, lines, values, fit


def test_text_folders_are_fitted_and_reported(spark, folders, scratch):
    path, _, _, fit = folders
    report = sorted(TX.run_fit_text_folders(spark, path, f"{scratch}/fit-text").collect(), key=lambda r: r.component)
    assert {(r.dataset, r.n_iter) for r in report} == {("good", fit["n_iter"])}
    for name, want in (("mean", fit["means"]), ("std", fit["stds"]), ("weight", fit["weights"])):
        assert [r[name] for r in report] == [math.floor(v * 1000) / 1000 for v in want]
    failed = spark.read.parquet(f"{scratch}/fit-text/failed_folders").collect()
    assert [(r.dataset, r.file_name, r.line_no, r.n_bad) for r in failed] == [("bad", "bad/0.txt", 2, 2)]


def test_lines_of_text_folders_are_labelled(spark, folders, scratch):
    path, lines, values, fit = folders
    got = {(r.file_name, r.line_no): (r.x, r.label) for r in TX.run_classify_text_folders(spark, path, f"{scratch}/label-text").collect()}
    assert got == {(name, n): (x, label) for (_, name, n, _), x, label in zip(lines, values, _labels(values, fit))}


def test_resumed_fit_starts_from_the_latest_saved_state(spark):
    values = _values(4, means=(0, 6))
    states = {0: (1.0, 2.0), 2: (-5.0, 20.0), 5: (2.0, 4.0)}
    saved = spark.createDataFrame(
        [(7, t, j, mean, 3.0, 0.5) for t, means in states.items() for j, mean in enumerate(means)],
        "series_id BIGINT, iteration INT, component INT, mean DOUBLE, std DOUBLE, weight DOUBLE",
    )
    m, s = measurement_rows(spark, values), series_row(spark, 2)
    _assert_components(FP.resume_fit(m, s, saved).components.collect(), bf.fit(values, states[5], [3.0] * 2, [0.5] * 2, 0.1, t0=5))
    _assert_components(FP.fit_series_from_start(m, s, saved).components.collect(), bf.fit(values, states[0], [3.0] * 2, [0.5] * 2, 0.1))


def test_refit_starts_from_the_latest_published_version(spark, scratch):
    values, path = _values(5, means=(0, 6)), f"{scratch}/refit"
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    versions = {1: (-9.0, 40.0), 3: (1.0, 5.0)}
    measurement_rows(spark, [*values, float("inf")]).write.parquet(f"{path}/measurements.parquet")
    series_row(spark, 2).write.parquet(f"{path}/series.parquet")
    spark.createDataFrame(
        [(v, 7, v, at, j, mean, 3.0, 0.5) for v, means in versions.items() for j, mean in enumerate(means)],
        "model_id BIGINT, series_id BIGINT, version INT, valid_from TIMESTAMP, component INT, mean DOUBLE, std DOUBLE, weight DOUBLE",
    ).write.parquet(f"{path}/published_models.parquet")
    rows = FP.run_refit_from_published(spark, path).collect()
    assert {r.version for r in rows} == {4}
    _assert_components(rows, bf.fit(values, versions[3], [3.0] * 2, [0.5] * 2, 0.1))


def test_quarantined_rows_are_stored_apart(spark, scratch):
    path = f"{scratch}/quarantine"
    m = measurement_rows(spark, [1.0, None, float("nan")])
    m.unionByName(m.where("measurement_id = 1")).write.parquet(f"{path}/measurements.parquet")
    series_row(spark, 2).write.parquet(f"{path}/series.parquet")
    V.run_validate_measurements(spark, path, f"{path}/out")
    stored = spark.read.parquet(f"{path}/out/checked")
    assert [r.value for r in stored.where("outcome = 'clean'").collect()] == [1.0]
    assert sorted(r.reason for r in stored.where("outcome = 'quarantine'").collect()) == ["duplicate", "not_finite", "null_value"]
