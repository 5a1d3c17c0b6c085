"""Choosing the number of components by BIC, against a NumPy brute force."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

import bruteforce as bf
from normix.plans import model_selection as MS


def _brute_force_choice(tables_dir, k_max, seed=0):
    import duckdb

    con = duckdb.connect()
    df = con.execute(
        f"""SELECT m.series_id, measurement_id, value, coalesce(s.tol, 0.1) AS tol
            FROM (SELECT DISTINCT measurement_id, series_id, value FROM '{tables_dir}/measurements.parquet') m
            JOIN '{tables_dir}/series.parquet' s USING (series_id) WHERE value IS NOT NULL"""
    ).fetchdf()
    chosen = {}
    for sid, g in df.groupby("series_id"):
        x = g.value.to_numpy()
        # A constant series has no spread to start from (NumPy's std of it may
        # round to a tiny nonzero value instead of 0).
        if not np.isfinite(x).all() or len(np.unique(x)) < 2:
            continue
        firsts = bf.first_distinct(x, [bf.md5_key(seed, i) for i in g.measurement_id], k_max)
        best = None
        for k in range(1, len(firsts) + 1):
            r = bf.fit(x, firsts[:k], [x.std()] * k, [1.0 / k] * k, float(g.tol.iloc[0]))
            if r is None:
                continue
            b = -2 * r["log_likelihood"] + (3 * k - 1) * math.log(len(x))
            if best is None or b < best[1] - 1e-9 * abs(b):
                best = (k, b, r)
        if best is not None:
            chosen[sid] = best
    return chosen


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_bic_choice_matches_brute_force(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    m = spark.read.parquet(os.path.join(tables_dir, "measurements.parquet"))
    s = spark.read.parquet(os.path.join(tables_dir, "series.parquet"))
    got = MS.select_k_by_bic(m, s, k_max=4).toPandas()
    want = _brute_force_choice(tables_dir, 4)
    assert set(got.series_id) == set(want)
    for sid, (k, b, r) in want.items():
        c = got[got.series_id == sid].sort_values("component")
        assert len(c) == k and set(c.k) == {k}, sid
        assert c.bic.iloc[0] == pytest.approx(b, rel=1e-9)
        assert int(c.n_iter.iloc[0]) == r["n_iter"]
        np.testing.assert_allclose(c["mean"].to_numpy(), r["means"], rtol=1e-7, atol=1e-7 * r["stds"].max())
        np.testing.assert_allclose(c["std"].to_numpy(), r["stds"], rtol=1e-7)
        np.testing.assert_allclose(c["weight"].to_numpy(), r["weights"], rtol=1e-7, atol=1e-12)


def test_bic_penalises_extra_components(spark):
    # Made-up data for the test: two well separated clusters.
    rng = np.random.default_rng(7)
    xs = np.concatenate([rng.normal(0.0, 1.0, 300), rng.normal(20.0, 1.0, 300)])
    m = spark.createDataFrame(
        [(i, 1, float(v)) for i, v in enumerate(xs)], "measurement_id BIGINT, series_id BIGINT, value DOUBLE"
    )
    s = spark.createDataFrame([(1, None, None)], "series_id BIGINT, k INT, tol DOUBLE")
    got = MS.select_k_by_bic(m, s, k_max=4).toPandas()
    assert set(got.k) == {2}
    assert sorted(round(v) for v in got["mean"]) == [0, 20]
