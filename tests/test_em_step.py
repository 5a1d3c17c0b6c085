"""One EM iteration from explicit starts, against a two-pass SQL version."""

from __future__ import annotations

import pytest

from normix.plans import fit_from_params as FP
from normix.sources.tables import load

from compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_em_step_matches_sql(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    m, p = load(spark, tables_dir, "measurements", "start_params")
    assert_same_rows(FP.em_step(m, p), tables_dir, FP.EM_STEP_SQL, ["series_id", "component"], rel=1e-8, abs_=1e-10)
