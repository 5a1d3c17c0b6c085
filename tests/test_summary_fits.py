"""Fits from summaries, from other fits, and with shared shapes, against plain computations on all values."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pytest

import bruteforce as bf
from normix.operators.summaries import ENTRY, join_neighbours, summarise
from normix.plans import sparse_fits, summary_fits

PARAMETERS = ["mean", "std", "weight"]


def _set(components: pd.DataFrame):
    return components.sort_values("component")[PARAMETERS].to_numpy(float).T


def _values(tables: str) -> pd.DataFrame:
    rows = pd.read_parquet(f"{tables}/measurements.parquet").drop_duplicates("measurement_id")
    return rows[np.isfinite(rows["value"].astype(float))]


def test_joined_entries_keep_count_mean_and_variance():
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.normal(1e7, 2, 5000), rng.normal(1e7 + 50, 0.01, 3000), [1e9, -4.0], np.full(500, 1e7)])
    joined = join_neighbours(pd.DataFrame({"n": 1.0, "mean": x, "var": 0.0}), 200)
    n, mean, var = joined[ENTRY].to_numpy().T
    assert 150 < len(joined) <= 200 and n.sum() == len(x)
    assert {1e9, -4.0} <= set(mean[n == 1])  # far outliers stay alone
    centre = np.average(mean, weights=n)
    assert centre == pytest.approx(x.mean(), rel=1e-12)
    assert np.average(var + (mean - centre) ** 2, weights=n) == pytest.approx(x.var(), rel=1e-9)
    few = join_neighbours(pd.DataFrame({"n": 1.0, "mean": [2.0, 1.0, 2.0, -0.0, 0.0], "var": 0.0}), 3)
    assert few[ENTRY].to_numpy().tolist() == [[2, 0, 0], [1, 1, 0], [2, 2, 0]]


def test_large_groups_are_joined_in_parts(spark):
    rng = np.random.default_rng(4)
    x = pd.DataFrame({"series_id": np.repeat([1, 2], [4000, 30]), "n": 1.0, "mean": rng.normal(0, 1, 4030), "var": 0.0})
    got = summarise(spark.createDataFrame(x), ["series_id"], size=100, per_task=1000).toPandas()
    large, small = (got[got.series_id == i] for i in (1, 2))
    assert len(large) <= 100 and large.n.sum() == 4000 and len(small) == 30
    assert np.average(large["mean"], weights=large.n) == pytest.approx(x["mean"][:4000].mean())


def test_days_one_by_one_give_the_same_summaries_as_a_backlog(spark, sf001):
    measurements = spark.read.parquet(f"{sf001}/measurements.parquet")
    order = ["series_id", "mean"]
    backlog = summary_fits.add_batches(None, measurements, size=40).toPandas().sort_values(order)
    limits = ["1970-01-01", "2026-04-01", "2026-04-02", "2026-04-03", "2100-01-01"]
    stored = None
    for start, end in zip(limits, limits[1:]):
        batch = measurements.where(f"received_at >= '{start}' AND received_at < '{end}'")
        stored = summary_fits.add_batches(stored, batch, size=40).checkpoint()
    np.testing.assert_allclose(stored.toPandas().sort_values(order)[["series_id", *ENTRY]], backlog[["series_id", *ENTRY]], rtol=1e-9, atol=1e-9)
    assert backlog.groupby("series_id").size().max() <= 40


def test_fits_from_summaries_are_as_good_as_fits_on_all_values(spark, sf01, odd):
    for tables, size in ((sf01, 2000), (odd, 300)):
        measurements, models, series = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("measurements", "published_models", "series"))
        got = summary_fits.fit_summaries(summary_fits.add_batches(None, measurements, size), models, series).toPandas()
        models, tols = models.toPandas(), series.toPandas().drop_duplicates("series_id").set_index("series_id")["tol"].fillna(0.1)
        fitted = dict(list(got.groupby("series_id")))
        for i, own in _values(tables).groupby("series_id"):
            versions = models[models.series_id == i]
            if len(versions) == 0:
                assert i not in fitted
                continue
            x = own["value"].to_numpy(float)
            want = bf.fit(x, *_set(versions[versions.version == versions.version.max()].drop_duplicates("component")), tols[i])
            assert (want is None) == (i not in fitted)
            if want:
                assert (fitted[i].n_rows == len(x)).all()
                assert bf.log_likelihood(x, *_set(fitted[i])) >= want["log_likelihood"] - 0.001 * len(x)


def test_pooled_fits_follow_the_steps_worked_out_plainly(spark, sf01):
    models = spark.read.parquet(f"{sf01}/folder_models.parquet")
    fits = models.toPandas()
    n, m, v = (fits.n_rows * fits.weight).to_numpy(float), fits["mean"].to_numpy(float), fits["std"].to_numpy(float) ** 2
    fits["order"] = [hashlib.md5(f"0:{a}:{b}".encode()).hexdigest() for a, b in zip(fits.model_id, fits.component)]
    M = fits.sort_values("order").drop_duplicates("mean")["mean"].to_numpy()[:4]
    centre = np.average(m, weights=n)
    pooled = np.average(v + (m - centre) ** 2, weights=n)
    S, W, before = np.full(4, np.sqrt(pooled)), np.full(4, 0.25), None
    for t in range(1001):
        p = W / S * np.exp(-((m[:, None] - M) ** 2 + v[:, None]) / (2 * S**2))
        total = np.sum(n * np.log(p.sum(axis=1)))
        if before is not None and abs(total - before) <= 0.1:
            break
        a = n[:, None] * p / p.sum(axis=1)[:, None]
        M = (a * m[:, None]).sum(axis=0) / a.sum(axis=0)
        S, W, before = np.sqrt((a * (v[:, None] + (m[:, None] - M) ** 2)).sum(axis=0) / a.sum(axis=0)), a.sum(axis=0) / n.sum(), total
    for per_task in (1000, 0):  # in one task, and by passes over all tasks
        got = summary_fits.pool_fits(models, per_task=per_task).toPandas().sort_values("component")
        np.testing.assert_allclose(_set(got), [M, S, W], rtol=1e-8)
        assert (got.n_iter == t).all() and got.converged.all() and (got.n_fits == fits.model_id.nunique()).all()
    weights, means, stds = got["weight"], got["mean"], got["std"]
    assert np.average(means, weights=weights) == pytest.approx(centre)
    assert np.average(stds**2 + (means - centre) ** 2, weights=weights) == pytest.approx(pooled)
    assert summary_fits.pool_fits(models.where("component = 0").limit(3)).count() == 0


def test_sparse_series_get_all_their_components(spark):
    rng = np.random.default_rng(5)
    two_humps = lambda n: np.where(rng.random(n) < 0.5, rng.normal(-1, 0.2, n), rng.normal(1, 0.2, n))
    x = {i: 100 * i + i * two_humps(400) for i in range(1, 9)}
    x |= {20: np.array([5.0, 7.0]), 21: np.array([5.0, 5.0, 5.0]), 22: np.array([1.0]), 23: 50 + 3 * two_humps(6), 24: np.array([np.nan, 3.0, 4.0])}
    rows = [(i, float(v)) for i, values in x.items() for v in values]
    measurements = spark.createDataFrame([(n, *row) for n, row in enumerate(rows)], "measurement_id long, series_id long, value double")
    series = spark.createDataFrame([(i, 2 if i != 24 else None, None) for i in x], "series_id long, k int, tol double")
    got = dict(list(sparse_fits.fit_sparse_series(measurements, series).toPandas().groupby("series_id")))
    assert set(got) == set(x) - {21, 22}
    for i, own in got.items():
        means, stds, weights = _set(own)
        assert len(own) == (4 if i == 24 else 2) and (stds > 0).all() and (weights > 0).all() and weights.sum() == pytest.approx(1)
        assert (own.n_train == np.isfinite(x[i]).sum()).all()
    means, stds, _ = _set(got[8])
    np.testing.assert_allclose(np.sort(means), [792, 808], atol=0.5)
    new = 50 + 3 * two_humps(500)  # six values are enough where the shape is known
    assert bf.log_likelihood(new, *_set(got[23])) > bf.log_likelihood(new, [x[23].mean()], [x[23].std()], [1.0])


def test_empty_tables_give_no_fits(spark, sf001):
    measurements, models, series = (spark.read.parquet(f"{sf001}/{t}.parquet").limit(0) for t in ("measurements", "published_models", "series"))
    assert summary_fits.fit_summaries(summary_fits.add_batches(None, measurements), models, series).count() == 0
    assert sparse_fits.fit_sparse_series(measurements, series).count() == 0
