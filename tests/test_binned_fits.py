"""Fits from the bins of large groups against fits from their rows."""

from __future__ import annotations

import numpy as np
import pandas as pd

from normix.operators import em
from normix.plans.fit_from_params import fit_series_from_start
from normix.session import read_table
from small_tables import measurement_rows, series_row


def test_component_too_narrow_for_the_bins_goes_on_from_the_rows(spark, monkeypatch):
    values = [*np.random.default_rng(3).normal(0, 1, 900).tolist(), *np.random.default_rng(4).normal(50, 1e-4, 600).tolist()]
    start = spark.createDataFrame([(7, 0, j, 50.0 * j, 10.0, 0.5) for j in (0, 1)], "series_id BIGINT, iteration INT, component INT, mean DOUBLE, std DOUBLE, weight DOUBLE")
    tables = measurement_rows(spark, values), series_row(spark, 2), start
    want = fit_series_from_start(*tables).components.orderBy("component").toPandas()
    monkeypatch.setattr(em, "BINS", ((64, 1000), (512, 1200)))
    got = fit_series_from_start(*tables).components.orderBy("component").toPandas()
    assert len(got) == 2 and got["std"].min() < 1e-3
    pd.testing.assert_frame_equal(got, want, rtol=1e-7)
