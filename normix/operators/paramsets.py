"""Checking parameter sets before they are used to start or score a fit.

A set is the component rows sharing a set key (a series' start or saved state,
a published model version). Exact repeated rows count once. The first failing
check gives the set's status:

* ``conflict``: one component has two different rows;
* ``gap``: the components are not exactly ``0 .. k-1``;
* ``bad_std``: a std is NULL, not finite or not positive;
* ``bad_weight``: a weight is NULL, not finite or not positive;
* ``ok`` otherwise. Weights need not sum to 1; they are used as given.

Everything is one grouped aggregate over the (lookup-sized) parameter table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normix.functions.mixture import is_finite

STATUS_OK = "ok"


def check_sets(params: DataFrame, set_cols: Sequence[str]) -> DataFrame:
    """One row per set: ``k``, ``weight_sum`` over distinct rows and ``status``."""
    keys = list(set_cols)
    rows = params.select(*keys, "component", "mean", "std", "weight").distinct()
    std, w = F.col("std"), F.col("weight")
    bad_std = std.isNull() | ~is_finite(std) | (std <= 0)
    bad_w = w.isNull() | ~is_finite(w) | (w <= 0)
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_distinct("component").cast("int").alias("k"),
        F.min("component").alias("_cmin"),
        F.max("component").alias("_cmax"),
        F.sum("weight").alias("weight_sum"),
        F.max(F.when(bad_std, 1).otherwise(0)).alias("_bad_std"),
        F.max(F.when(bad_w, 1).otherwise(0)).alias("_bad_w"),
    )
    status = (
        F.when(F.col("_n") > F.col("k"), F.lit("conflict"))
        .when((F.col("_cmin") != 0) | (F.col("_cmax") != F.col("k") - 1), F.lit("gap"))
        .when(F.col("_bad_std") == 1, F.lit("bad_std"))
        .when(F.col("_bad_w") == 1, F.lit("bad_weight"))
        .otherwise(F.lit(STATUS_OK))
    )
    return agg.select(*keys, "k", "weight_sum", status.alias("status"))


def valid_sets(params: DataFrame, set_cols: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``params`` into rows of ``ok`` sets (deduplicated) and the failing sets."""
    checked = check_sets(params, set_cols)
    good = checked.where(F.col("status") == STATUS_OK).select(*set_cols)
    rows = params.select(*set_cols, "component", "mean", "std", "weight").distinct().join(good, list(set_cols))
    return rows, checked.where(F.col("status") != STATUS_OK)
