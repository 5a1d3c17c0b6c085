"""Seeded starts and the check for distinct values, which look at few rows of most groups."""

from __future__ import annotations

import bruteforce as bf
import numpy as np
import pytest
from pyspark.sql import functions as F

from normix.functions.mixture import start_order_key
from normix.operators import sampling
from normix.plans import fit_from_params


def _groups(spark):
    rng = np.random.default_rng(11)
    groups = {1: rng.normal(0, 1, 900), 2: np.where(np.arange(900) % 300 == 0, np.arange(900.0), 5.0), 3: np.full(900, 2.0), 4: rng.normal(0, 1, 5)}
    groups = {g: x.tolist() for g, x in groups.items()}
    rows = [(g * 1000 + i, g, v, 3) for g, x in groups.items() for i, v in enumerate(x)]
    return groups, spark.createDataFrame(rows, "measurement_id BIGINT, series_id BIGINT, value DOUBLE, k BIGINT")


@pytest.mark.parametrize("seeds", [None, [0, 1, 2]])
def test_start_ranks_few_rows_and_finds_rare_values(spark, monkeypatch, seeds):
    groups, values = _groups(spark)
    ranked, first_k = [], sampling.first_k

    def counted(rows, *args, **kw):
        ranked.append({r.series_id: r["count"] for r in rows.groupBy("series_id").count().collect()})
        return first_k(rows, *args, **kw)

    monkeypatch.setattr(sampling, "first_k", counted)
    orders = {s: start_order_key(s, F.col("measurement_id")) for s in seeds or [0]}
    starts, rejects = sampling.seeded_starts(values, ["series_id"], orders if seeds else orders[0], "k", 3)
    got = {(r.series_id, r.seed if seeds else 0): [r.m0, r.m1, r.m2] for r in starts.collect()}
    assert got == {(g, s): list(bf.first_distinct(np.array(groups[g]), [bf.md5_key(s, g * 1000 + i) for i in range(len(groups[g]))], 3)) for g in (1, 2, 4) for s in orders}
    assert {(r.series_id, r.reason) for r in rejects.collect()} == {(3, sampling.REASON_FEW_DISTINCT)}
    assert sum(found.get(1, 0) for found in ranked) < 100 * len(orders)


def test_only_series_with_few_distinct_values_have_them_counted(spark, monkeypatch):
    _, values = _groups(spark)
    counted, broadcast = [], fit_from_params.broadcast_if_small
    monkeypatch.setattr(fit_from_params, "broadcast_if_small", lambda df: counted.extend(r.series_id for r in df.collect()) or broadcast(df))
    no_number = spark.createDataFrame([(1, 9, float("nan"), 3)], values.schema)
    assert sorted(r.series_id for r in fit_from_params.few_distinct(values.unionByName(no_number)).collect()) == [3, 9]
    assert {3, 9} <= set(counted) and 1 not in counted
