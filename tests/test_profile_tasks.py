"""The profile's number of tasks."""

from __future__ import annotations

from normix.plans import profiles
from small_tables import measurement_rows


def test_profile_spreads_over_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(profiles, "ROWS_PER_TASK", 10)
    found = profiles.column_profile(measurement_rows(spark, [float(i % 50) for i in range(300)]))
    plan = found._jdf.queryExecution().toString()
    assert plan.count("REPARTITION_BY_NUM") == 2 and ", 30)" in plan
    row = found.first()
    assert (row.n_delivered, row.n_values, row.n_distinct, row["mean"]) == (300, 300, 50, 24.5)
