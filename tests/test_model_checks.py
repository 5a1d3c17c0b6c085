"""Standard errors, label ranges and departures against plain computations."""

from __future__ import annotations

import numpy as np
import pandas as pd

import bruteforce as bf
from compare import assert_same_rows
from normix.plans import model_checks
from normix.plans.model_checks import MODEL_DEPARTURES_SQL


def test_departures_match_their_sql(spark, sf01, odd):
    for tables in (sf01, odd):
        assert_same_rows(model_checks.run_model_departures(spark, tables), tables, MODEL_DEPARTURES_SQL, ["model_id"])


def test_errors_equal_numerical_second_derivatives(spark):
    rng = np.random.default_rng(2)
    x = {1: np.concatenate([rng.normal(0, 1, 300), rng.normal(6, 2, 500)]), 2: rng.normal(1e7, 3, 200), 3: np.repeat([1.0, 2.0], 50)}
    sets = {1: ([0.1, 5.9], [1.1, 1.9], [0.4, 0.6]), 2: ([1e7], [3.0], [1.0]), 3: ([1.5, 1.5], [0.5, 0.5], [0.5, 0.5])}
    values = spark.createDataFrame([(i, float(v)) for i, vs in x.items() for v in vs], "series_id BIGINT, value DOUBLE")
    rows = [(i, j, *map(float, c)) for i, s in sets.items() for j, c in enumerate(zip(*s))]
    models = spark.createDataFrame(rows, "series_id BIGINT, component INT, mean DOUBLE, std DOUBLE, weight DOUBLE")
    got = model_checks.parameter_errors(values, models).toPandas().set_index(["series_id", "component"]).sort_index()

    def gradient(v, theta):
        k = (len(theta) + 1) // 3
        at = lambda t: bf.log_terms(v, t[:k], t[k : 2 * k], [*t[2 * k :], 1 - sum(t[2 * k :])])
        density = lambda t: np.log(np.exp(at(t)).sum(axis=1))
        steps = np.eye(len(theta)) * 1e-5
        return np.array([(density(theta + s) - density(theta - s)) / 2e-5 for s in steps])

    for i in (1, 2):
        k = len(sets[i][0])
        g = gradient(x[i] - (1e7 if i == 2 else 0), np.array([*(np.array(sets[i][0]) - (1e7 if i == 2 else 0)), *sets[i][1], *sets[i][2][:-1]]))
        variance = np.linalg.inv(g @ g.T)
        want = np.sqrt([*np.diag(variance), variance[2 * k :, 2 * k :].sum()])
        np.testing.assert_allclose(got.loc[i][["mean_error", "std_error", "weight_error"]].to_numpy().T.ravel(), want, rtol=1e-4)
    assert got.loc[3][["mean_error", "std_error", "weight_error"]].isna().all(axis=None)  # two equal components can't be told apart


def test_ranges_give_every_value_its_label(spark, sf01):
    ranges = model_checks.run_label_ranges(spark, sf01).toPandas().sort_values(["model_id", "range_no"])
    models = pd.read_parquet(f"{sf01}/published_models.parquet").drop_duplicates(["model_id", "component"])
    labelled = spark.read.parquet(f"{sf01}/measurements.parquet").where("value IS NOT NULL").select("series_id", "value").distinct().toPandas()
    for model_id, own in list(ranges.groupby("model_id"))[:150]:
        set_ = models[models.model_id == model_id].sort_values("component")
        x = labelled.value[labelled.series_id == set_.series_id.iloc[0]]
        x = np.append(x[np.isfinite(x)], [-1e12, 0, 1e12])
        want = bf.log_terms(x, set_["mean"], set_["std"], set_["weight"]).argmax(axis=1)
        ends = own.from_value.to_numpy()[1:]
        assert (own.to_value.to_numpy()[:-1] == ends).all() and (np.diff(own.label) != 0).all() and (np.diff(ends) > 0).all()
        assert (own.label.to_numpy()[np.searchsorted(ends, x)] == want).all()
    assert ranges.n_rows.sum() == model_checks.score_in_force(*(spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("measurements", "published_models"))).df.count()
