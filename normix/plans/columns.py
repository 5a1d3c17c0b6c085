"""Fitting a normal mixture to any numeric column of any table."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from normix.operators.em import FitOutput
from normix.plans.fitting import DEFAULT_K, DEFAULT_TOL, fit_seeded
from normix.session import output_dir, write_table
from normix.sources.tables import load


def check_settings(k: int, tol: float) -> None:
    """Raise ``ValueError`` unless ``k`` components and the threshold ``tol`` allow a fit."""
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    if math.isnan(tol) or tol < 0:
        raise ValueError(f"tol must be 0 or more, not {tol}")


def fit_column(
    rows: DataFrame, column: str, id_col: str, group_cols: Sequence[str] = (), *, k: int = DEFAULT_K, tol: float = DEFAULT_TOL, seed: int = 0, **kw
) -> FitOutput:
    """Fit a mixture of ``k`` normals to ``column``, one per group of ``group_cols`` or one for all rows.

    Every row with a value counts, repeated rows too; ``id_col`` orders the rows
    for the seeded start. A NULL in a group column is a value like any other.
    """
    check_settings(k, tol)
    group = F.struct(*group_cols) if group_cols else F.struct(F.lit(0).alias("all"))
    key = F.to_json(group, {"ignoreNullFields": "false"}).alias("_group")
    values = rows.where(F.col(column).isNotNull()).select(
        key, group.alias("_columns"), F.col(id_col).alias("_id"), F.col(column).cast("double").alias("value"), F.lit(k).alias("k_req"), F.lit(float(tol)).alias("tol")
    )
    out = fit_seeded(values.drop("_columns"), ["_group"], k_max=k, seed=seed, id_cols=("_id",), **kw)
    names = values.groupBy("_group").agg(F.first("_columns").alias("_columns"))
    columns = [f"_columns.{c}" for c in group_cols]

    def named(table: DataFrame) -> DataFrame:
        return table.join(names, "_group").select(*columns, *(c for c in table.columns if c != "_group"))

    return FitOutput(named(out.components), named(out.rejects))


def run_fit_any_column(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the values of each event type; groups that can't be fitted are written with a reason."""
    (events,) = load(spark, tables_dir, "events")
    out = fit_column(events, "value", "event_id", ["event_type"])
    folder = output_dir(spark, "fit_any_column", out_dir)
    write_table(out.rejects, f"{folder}/rejects")
    columns = ["event_type", "component", "mean", "std", "weight", "n_iter", "n_rows", "log_likelihood", "converged"]
    return write_table(out.components.select(*columns), f"{folder}/models")
