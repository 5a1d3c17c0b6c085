"""Small input tables for tests."""

from __future__ import annotations

import datetime as dt


def measurement_rows(spark, values, series_id=7):
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [
        (i + 1, series_id, v, t0 + dt.timedelta(minutes=i), t0 + dt.timedelta(minutes=i + 1), "gw")
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(
        rows, "measurement_id BIGINT, series_id BIGINT, value DOUBLE, measured_at TIMESTAMP, received_at TIMESTAMP, source STRING"
    )


def series_row(spark, k, tol=0.1, series_id=7):
    return spark.createDataFrame([(series_id, k, tol)], "series_id BIGINT, k INT, tol DOUBLE")
