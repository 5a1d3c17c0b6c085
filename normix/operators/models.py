"""Parameter sets and the published model versions in force over time.

Parameter sets arrive *long*: one row per component with ``mean``, ``std`` and
``weight``. Scoring and fitting use them *wide* (``m{j}, s{j}, w{j}``), so a
row's whole mixture sits in scalar columns of the same row. Parameter tables
are lookup-sized (they grow with the number of series, not with the data), so
the widest component count is read from them with a tiny aggregate and the
wide table is broadcast to the scoring tasks behind a row-count check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from normix.functions.mixture import mean_col, std_col, weight_col
from normix.session import broadcast_if_small


def component_slots(params_long: DataFrame) -> int:
    """Number of wide component slots needed: the greatest component + 1 (at least 1)."""
    top = params_long.agg(F.max("component")).first()[0]
    return max(int(top) + 1, 1) if top is not None else 1


def widen(params_long: DataFrame, keys: Sequence[str], slots: int, extra=()) -> DataFrame:
    """Pivot component rows to one row per set: ``k`` plus ``m{j}, s{j}, w{j}``.

    ``k`` counts the distinct components of the set. Exact repeated rows are
    harmless: they carry the same values. ``extra`` are further aggregate
    columns to keep per set.
    """
    comp = F.col("component")
    aggs = [F.count_distinct(comp).cast("int").alias("k")]
    for j in range(slots):
        aggs.append(F.max(F.when(comp == j, F.col("mean"))).alias(mean_col(j)))
        aggs.append(F.max(F.when(comp == j, F.col("std"))).alias(std_col(j)))
        aggs.append(F.max(F.when(comp == j, F.col("weight"))).alias(weight_col(j)))
    return params_long.groupBy(*keys).agg(*aggs, *extra)


def published_versions(published_models: DataFrame, slots: int) -> DataFrame:
    """One row per published model version with its validity interval.

    A version is in force from its ``valid_from`` until the next later
    ``valid_from`` of the same series (``valid_to``, NULL for the last). When
    two versions share a ``valid_from`` the higher version wins; the other gets
    an empty interval and is never in force.
    """
    versions = widen(
        published_models,
        ["model_id"],
        slots,
        extra=[
            F.first("series_id").alias("series_id"),
            F.first("version").alias("version"),
            F.first("valid_from").alias("valid_from"),
        ],
    )
    by_start = Window.partitionBy("series_id").orderBy("valid_from", "version")
    return versions.withColumn("valid_to", F.lead("valid_from").over(by_start))


def latest_versions(versions: DataFrame) -> DataFrame:
    """Each series' greatest published version."""
    newest = Window.partitionBy("series_id").orderBy(F.col("version").desc(), F.col("model_id").desc())
    return versions.withColumn("_r", F.row_number().over(newest)).where("_r = 1").drop("_r")


def attach_model_in_force(rows: DataFrame, versions: DataFrame, at: str = "measured_at") -> DataFrame:
    """As-of join: each row gets the version of its series in force at ``at``.

    The version table is broadcast (after a size check), so the join is a
    hash lookup on ``series_id`` plus an interval test, with no shuffle of the
    measurements and no skew from hot series. Rows with no version in force
    are dropped.
    """
    v = versions.drop("version").withColumnRenamed("series_id", "_v_series")
    v = broadcast_if_small(v)
    cond = (
        (F.col("series_id") == F.col("_v_series"))
        & (F.col(at) >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col(at) < F.col("valid_to")))
    )
    return rows.join(v, cond, "inner").drop("_v_series", "valid_from", "valid_to")
