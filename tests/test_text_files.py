"""Text files are numbered line by line, however many tasks read them."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

import bruteforce as bf
from normix.plans.text import fit_text
from normix.sources.text import read_value_files


def test_lines_keep_their_numbers_across_splits(spark, scratch):
    texts = {
        "a/long.txt": "".join(f"{i}.5\r\n" if i % 3 else "\n" for i in range(2000)),
        "a/open_end.txt": "1\n2",
        "b/empty.txt": "",
        "b/é +1 x.txt": "7\n\n",
        "b/marked.txt": "\ufeff1.5\n" + "\ufeff2\u00a0\t\n" * 300,
        "b/marked_open_end.txt": "\ufeff1\n2",
    }
    root = os.path.join(scratch, "intake")
    for name, text in texts.items():
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "w", newline="", encoding="utf-8") as file:
            file.write(text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        lines = read_value_files(spark, root)
        assert lines.rdd.getNumPartitions() > 5
        got = {(r.dataset, r.file_name, r.line_no): r.line for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = {}
    for name, text in texts.items():
        parts = text.split("\n")
        for i, line in enumerate(parts[:-1] if parts[-1] == "" else parts):
            want[name.split("/")[0], name, i + 1] = line
    assert got == want


def test_report_from_files_on_disk(spark, scratch):
    root = os.path.join(scratch, "numbers")
    rng = np.random.default_rng(1)
    values = np.concatenate([rng.normal(0, 1, 400), rng.normal(9, 2, 200)]).round(4)
    os.makedirs(f"{root}/deep/er")
    for name, part in (("a.txt", values[:250]), ("deep/er/b.txt", values[250:])):
        with open(f"{root}/{name}", "w") as file:
            file.write("".join(f"{v}\n" for v in part))
    got = fit_text(spark, root, f"{scratch}/report", k=2, tol=0.01).orderBy("component").collect()
    ids = [f"a.txt:{i + 1}" for i in range(250)] + [f"deep/er/b.txt:{i + 1}" for i in range(350)]
    means = bf.first_distinct(values, [bf.md5_key(0, i) for i in ids], 2)
    want = bf.fit(values, means, [values.std()] * 2, [0.5] * 2, 0.01)
    floor = lambda v: math.floor(v * 1000) / 1000
    assert [(r["mean"], r["std"], r["weight"]) for r in got] == [tuple(map(floor, c)) for c in zip(want["means"], want["stds"], want["weights"])]
    assert {(r.n_rows, r.tol, r.converged) for r in got} == {(600, 0.01, True)}
    assert fit_text(spark, f"{root}/a.txt", f"{scratch}/report-of-one", k=1).first().n_rows == 250
    with open(f"{root}/deep/bad.txt", "w") as file:
        file.write("1\n\n2\n")
    with pytest.raises(ValueError, match="deep/bad.txt, line 2"):
        fit_text(spark, root, f"{scratch}/report-bad")
