"""Groups that take their steps together against the same groups fitted one by one."""

from __future__ import annotations

import json
import math
from functools import partial

import numpy as np
import pytest

from normix.operators import em_local


def _start(x: np.ndarray, k: int) -> tuple:
    return np.unique(x)[:: max(1, len(np.unique(x)) // k)][:k], np.full(k, x.std()), np.full(k, 1 / k), 0, 1e-3, math.nan


def test_fits_together_equal_fits_one_by_one(monkeypatch):
    rng = np.random.default_rng(5)
    xs = [np.concatenate([rng.normal(0, 1, n), rng.normal(6, 2, n)]) for n in (20, 21, 22, 23, 60, 400)]
    xs.append(np.append(rng.normal(0, 1, 45), 1e5))  # a far outlier
    xs.append(1e7 + rng.normal(0, 0.01, 44))
    xs.append(np.append(rng.normal(0, 1, 30), np.full(14, 9.0)))  # a component ends on one repeated value
    starts = [_start(x, 3 if i == 4 else 2) for i, x in enumerate(xs)]
    want = [(i, rec) for i, x in enumerate(xs) for rec in em_local.fit_one(x, *starts[i], 1000)]
    alone, fit_one = [], em_local.fit_one

    def counted(x, *args):
        alone.append(len(x))
        return fit_one(x, *args)

    monkeypatch.setattr(em_local, "fit_one", counted)
    states = [[] for _ in xs]
    got = sorted(em_local.fit_many(xs, starts, 1000, [lambda t, *state, i=i: states[i].append(t) for i in range(len(xs))]), key=lambda r: (r[0], r[1][2] or 0))
    assert len(alone) <= 3
    assert {rec[0] for _, rec in got} == {em_local.KIND_FIT, em_local.KIND_REJECT}
    assert len(got) == len(want)
    for (i, rec), (j, expected) in zip(got, want):
        assert (i, *rec[:3], *rec[7:]) == (j, *expected[:3], *expected[7:])
        assert rec[3:7] == (pytest.approx(expected[3:7], rel=1e-9) if rec[0] == em_local.KIND_FIT else expected[3:7])
        assert states[i] == list(range(rec[1] + (rec[0] == em_local.KIND_FIT)))


def test_states_of_a_step_are_written_together(tmp_path):
    rng = np.random.default_rng(6)
    xs = [np.concatenate([rng.normal(0, 1, 20), rng.normal(6, 2, 20)]) for _ in range(30)]
    log = em_local.StateLog(str(tmp_path))
    writes, file = [], log.file

    class Counted:
        def write(self, data):
            writes.append(data)
            file.write(data)

        def flush(self):
            file.flush()

    log.file = Counted()
    notes = [partial(log.write, {"series_id": i}) for i in range(len(xs))]
    steps = [rec[1] for _, rec in em_local.fit_many(xs, [_start(x, 2) for x in xs], 1000, notes, log.flush) if rec[2] == 0]
    lines = [json.loads(line) for path in tmp_path.iterdir() for line in path.read_text().splitlines()]
    assert len(lines) == sum(steps) + len(xs)
    assert [line["iteration"] for line in lines] == sorted(line["iteration"] for line in lines)
    assert len(writes) == max(steps) + 1
