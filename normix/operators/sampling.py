"""Reproducible samples and seeded starting mixtures.

Rows are ordered by the MD5 of ``'<seed>:<row id>'``, a key that depends only
on the row, so the sample is the same on any partitioning or file order. The
first ``k`` rows per group are taken with ``row_number() <= k``, which Spark
plans as a per-partition group limit ahead of the shuffle: each task sends at
most ``k`` rows per group, so a hot group never ships its rows to one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from normix.functions.mixture import is_finite, mean_col, row_max, start_order_key
from normix.operators.models import widen
from normix.session import broadcast_if_small, stored

REASON_NOT_FINITE = "non_finite_value"
REASON_FEW_DISTINCT = "too_few_distinct_values"
REASON_ZERO_STD = "zero_std"
# Rows of a group, for each component and one more, among which a start is looked for first.
SPARE_ROWS = 8


def first_k(rows: DataFrame, group_cols: Sequence[str], order: Column, k_col: str, k_max: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order`` with their 1-based ``rank``.

    ``k_max`` (a literal bound on ``k``) lets the planner push the limit below
    the shuffle; the per-group ``k_col`` then trims each group.
    """
    w = Window.partitionBy(*group_cols).orderBy(order)
    ranked = rows.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= F.lit(k_max))
    return ranked.where(F.col(rank) <= F.col(k_col))


def sample_rows(rows: DataFrame, group_cols: Sequence[str], id_col: str, k_col: str, k_max: int, seed: int = 0) -> DataFrame:
    """Exactly ``k`` rows per group (all of them if fewer), without replacement."""
    keyed = rows.withColumn("_h", start_order_key(seed, F.col(id_col)))
    return first_k(keyed, group_cols, F.col("_h"), k_col, k_max).drop("_h")


def seeded_starts(
    values: DataFrame,
    group_cols: Sequence[str],
    order: Column | Mapping[int, Column],
    k_col: str,
    k_max: int,
    value: str = "value",
    allow_fewer: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Starting mixtures from the first ``k`` distinct values in ``order``.

    ``values`` holds the group columns, ``k_col`` and a non-NULL ``value``
    (NaN and infinities included, to reject their groups). Each distinct
    finite value is ranked by the smallest order key among its rows; the
    first ``k`` become the means of components ``0..k-1``. Every component's
    std is the population std of the group's values and each weight is
    ``1/k``.

    ``order`` is a :func:`start_order_key`. It may map several seeds to their
    order keys: then each group gets one start per seed, keyed by an extra int
    ``seed`` column.

    The first values have small order keys, so only rows with keys below a
    bound are ranked. Groups that don't show ``k`` distinct values there, as
    those with few distinct values, are ranked again from all their rows.
    ``values`` is read several times: pass a :func:`durable` table.

    With ``allow_fewer`` a group with fewer than ``k`` distinct values starts
    with one component per distinct value instead of being rejected.

    Returns ``(starts, rejects)``: ``starts`` in the wide layout with ``k``,
    and ``rejects`` with a ``reason`` per group (and seed) that cannot start.
    """
    gcols = list(group_cols)
    x = F.col(value)
    fin = is_finite(x)
    orders = dict(order) if isinstance(order, Mapping) else {None: order}
    start_cols = gcols + ["seed"] if isinstance(order, Mapping) else gcols
    keys = [F.struct(F.lit(s).cast("int").alias("seed"), o.alias("_h")) for s, o in orders.items()]
    smallest = F.least(*orders.values()) if len(orders) > 1 else next(iter(orders.values()))
    share = (F.col(k_col) + 1) * SPARE_ROWS / F.greatest(F.col("_n"), F.lit(1))
    profile = values.groupBy(*gcols).agg(
        F.first(k_col).alias(k_col),
        F.count(F.when(fin, True)).alias("_n"),
        F.count(F.when(~fin, True)).alias("_n_bad"),
        F.stddev_pop(F.when(fin, x)).alias("_std"),
    )
    # Keys are hex, so no key is as great as "g".
    profile = stored(profile.withColumn("_below", F.when(share < 1, F.lower(F.lpad(F.hex((share * (1 << 48)).cast("long")), 12, "0"))).otherwise("g")))

    def firsts_below(groups: DataFrame) -> DataFrame:
        """The first distinct values among the rows whose order keys are below the group's ``_below``."""
        rows = values.where(fin).drop(k_col).join(broadcast_if_small(groups.select(*gcols, k_col, "_below")), gcols).where(smallest < F.col("_below"))
        near = rows.select(*gcols, k_col, "_below", F.when(x == 0, F.lit(0.0)).otherwise(x).alias("_x"), F.inline(F.array(*keys))).where("_h < _below")
        per_value = near.groupBy(*start_cols, "_x").agg(F.min("_h").alias("_h"), F.first(k_col).alias(k_col))
        return stored(first_k(per_value, start_cols, F.struct("_h", "_x"), k_col, k_max, rank="_rank").select(*start_cols, "_x", "_rank"))

    def with_found(firsts: DataFrame) -> DataFrame:
        found = firsts.groupBy(*gcols).agg((F.count(F.lit(1)) / len(orders)).alias("_found"))
        return profile.join(found, gcols, "left").withColumn("_found", F.coalesce("_found", F.lit(0)))

    firsts = firsts_below(profile.where("_n_bad = 0"))
    short = stored(with_found(firsts).where((F.col("_n_bad") == 0) & (F.col("_below") != "g") & (F.col("_found") < F.col(k_col))).select(*gcols, k_col, F.lit("g").alias("_below")))
    if not short.isEmpty():
        firsts = firsts.join(short.select(*gcols), gcols, "left_anti").unionByName(firsts_below(short))
    judged = with_found(firsts).withColumn(
        "reason",
        F.when(F.col("_n_bad") > 0, F.lit(REASON_NOT_FINITE))
        .when(F.col("_found") < (F.lit(1) if allow_fewer else F.col(k_col)), F.lit(REASON_FEW_DISTINCT))
        .when(F.col("_std") == 0, F.lit(REASON_ZERO_STD)),
    )
    rejects = judged.where(F.col("reason").isNotNull()).select(*gcols, "reason")
    if isinstance(order, Mapping):
        seed_list = F.array(*[F.lit(s).cast("int") for s in orders])
        rejects = rejects.select(*gcols, F.explode(seed_list).alias("seed"), "reason")
    good = judged.where(F.col("reason").isNull()).select(*gcols, "_std", F.col("_found").alias("_k"))
    comps = firsts.join(good, gcols).select(
        *start_cols,
        (F.col("_rank") - 1).cast("int").alias("component"),
        F.col("_x").alias("mean"),
        F.col("_std").alias("std"),
        (F.lit(1.0) / F.col("_k")).alias("weight"),
    )
    return widen(comps, start_cols, k_max), rejects


def spread_starts(values: DataFrame, k_col: str, k_max: int, profile: DataFrame) -> DataFrame:
    """Starting mixtures whose means lie far apart, one row per ``series_id`` and component.

    Means are drawn one after the other from the rows of each series, a row's
    chance being its squared distance from the nearest mean drawn before. The
    draw is a race: a hash of component and row id gives each row an
    exponential time, and the first one wins. So a mean costs one aggregate for
    all series, and doesn't depend on how the rows lie. ``profile`` has the
    series to start and their ``std``.
    """
    drawn = stored(profile.select("series_id", "std", k_col))
    steps = []
    for j in range(k_max):
        means = [F.abs(F.col("value") - F.col(mean_col(i))) for i in range(j)]
        apart = row_max([-m for m in means]) if j else F.lit(1.0)
        number = F.conv(F.substring(F.md5(F.concat(F.lit(f"{j}:"), F.col("measurement_id").cast("string"))), 1, 13), 16, 10).cast("double")
        race = -F.log((number + 0.5) / float(1 << 52)) / (apart * apart)
        rows = values.select("series_id", "measurement_id", "value").join(broadcast_if_small(drawn.where(F.col(k_col) > j)), "series_id")
        first = F.min(F.struct(race.alias("race"), "measurement_id", "value")).alias("first")
        step = stored(rows.where(apart != 0).groupBy("series_id").agg(first).select("series_id", F.col("first.measurement_id"), F.col("first.value").alias(mean_col(j))))
        drawn = stored(drawn.join(step.drop("measurement_id"), "series_id", "left"))
        steps.append(step.select("series_id", F.lit(j).alias("component"), "measurement_id", F.col(mean_col(j)).alias("mean")))
    return reduce(DataFrame.unionByName, steps).join(profile.select("series_id", "std", (1 / F.col(k_col)).alias("weight")), "series_id")


def series_k(series: DataFrame, default_k: int = 4, default_tol: float = 0.1) -> DataFrame:
    """Each series' requested ``k`` and ``tol``, with the defaults for NULLs."""
    return series.select(
        "series_id",
        F.coalesce(F.col("k"), F.lit(default_k)).cast("int").alias("k_req"),
        F.coalesce(F.col("tol"), F.lit(default_tol)).cast("double").alias("tol"),
    )
