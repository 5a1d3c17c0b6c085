"""Refits of a watched stream against an hour-by-hour simulation, in one run and with stops."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

import bruteforce as bf
from normix.streaming.refit import SCHEMAS, DriftWatch, watch_for_drift
from small_tables import series_row

HOUR = pd.Timedelta(hours=1)


def _simulated(measurements, published, series):
    """All refits as (series_id, valid_from, component): (mean, n_iter, n_rows)."""
    m = measurements.drop_duplicates("measurement_id")
    m = m[np.isfinite(m.value) & (m.received_at - m.measured_at <= pd.Timedelta(hours=24))]
    tol, found = series.set_index("series_id").tol.fillna(0.1), {}
    for series_id, rows in m.groupby("series_id"):
        own = published[published.series_id == series_id].sort_values("component")
        models = [(v.valid_from.iloc[0], 0, v.version.iloc[0], *v[["mean", "std", "weight"]].to_numpy().T) for _, v in own.groupby("model_id")]
        run = None  # the model, and the first hour of drift under it
        for hour, x in rows.groupby(rows.measured_at.dt.floor("h")).value:
            known = [v for v in models if v[0] <= hour]
            if not known:
                continue
            model = max(known, key=lambda v: v[:3])
            w, s = model[5], model[4]
            if bf.log_likelihood(x, *model[3:]) / len(x) >= np.sum(w * np.log(w / s)) - 2:
                run = None
                continue
            if run is None or run[0] is not model:
                run = model, hour
            if hour >= run[1] + 23 * HOUR:
                values, run = rows.value[rows.measured_at < hour + HOUR].to_numpy(), None
                fit = bf.fit(values, *model[3:], tol[series_id]) if len(set(values)) >= len(w) else None
                if fit:
                    models.append((hour + HOUR, 1, 0, fit["means"], fit["stds"], fit["weights"]))
                    found |= {(series_id, hour + HOUR, j): (mean, fit["n_iter"], len(values)) for j, mean in enumerate(fit["means"])}
    return found


def test_refits_equal_a_simulation_and_survive_stops(spark, scratch, sf01):
    path = lambda name: os.path.join(sf01, f"{name}.parquet")
    measurements, published, series = (pd.read_parquet(path(n)) for n in ("measurements", "published_models", "series"))
    busy = measurements.series_id.value_counts().index[5:40]  # enough series for some refits, few enough to simulate
    measurements = measurements[measurements.series_id.isin(busy)].sort_values("received_at")
    want = _simulated(measurements, published, series)
    assert want
    table = pq.read_table(path("measurements")).schema
    feed = f"{scratch}/refit-feed"
    os.makedirs(feed)
    parts = np.array_split(np.arange(len(measurements)), 2)

    def publish(i):
        measurements.iloc[parts[i]].to_parquet(f"{feed}/part-{i}.parquet", schema=table, index=False)

    def run(fail_after=None):
        watch = DriftWatch(spark, spark.read.parquet(path("published_models")), spark.read.parquet(path("series")), f"{scratch}/refits")
        take = watch.take

        def take_and_stop(batch, batch_id):
            take(batch, batch_id)
            if fail_after == batch_id:
                raise RuntimeError("made up for the test: stopped before the batch is committed")

        watch.take = take_and_stop
        query = watch_for_drift(spark, feed, watch, f"{scratch}/refit-checkpoint", files_per_batch=1)
        if fail_after is None:
            query.awaitTermination()
        else:
            while query.isActive:
                query.awaitTermination(1) if query.exception() is None else None
        return watch

    publish(0)
    publish(1)
    try:
        run(fail_after=0)
    except Exception as error:
        assert "made up for the test" in str(error)
    watch = run()
    watch.finish()
    got = {(r.series_id, pd.Timestamp(r.valid_from), r.component): (r["mean"], r.n_iter, r.n_rows) for r in watch.refits().collect()}
    assert len(got) == watch.refits().count() and got.keys() == {(s, pd.Timestamp(t).tz_localize(None), j) for s, t, j in want}
    for (s, t, j), value in want.items():
        np.testing.assert_allclose(got[s, pd.Timestamp(t).tz_localize(None), j], value, rtol=1e-6)


def test_refits_of_one_series_follow_one_another_in_one_step(spark, scratch):
    # Made up for the test: a level that jumps every second day, measured four times an hour.
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rng = np.random.default_rng(5)
    times = [start + dt.timedelta(minutes=15 * i) for i in range(4 * 24 * 6)]
    rows = [(i, 7, float(1000 * 3 ** (i // 192) + rng.normal()), t, t) for i, t in enumerate(times)]
    rows = spark.createDataFrame(rows, SCHEMAS["rows"])
    columns = "model_id BIGINT, series_id BIGINT, version INT, valid_from TIMESTAMP, component INT, mean DOUBLE, std DOUBLE, weight DOUBLE"
    published = spark.createDataFrame([(1, 7, 1, start, 0, 0.0, 1.0, 1.0)], columns)
    found = []
    for name, local_max_rows in (("in-tasks", 1_000_000), ("in-rounds", 0)):
        watch = DriftWatch(spark, published, series_row(spark, 1), f"{scratch}/{name}", local_max_rows)
        watch.take(rows, 0)
        watch.finish()
        found.append(watch.refits().orderBy("valid_from").toPandas())
        if name == "in-tasks":
            assert watch.read("refits").select("batch_id", "step").distinct().count() < len(found[0])
    assert len(found[0]) > 2
    pd.testing.assert_frame_equal(*found, rtol=1e-9)
