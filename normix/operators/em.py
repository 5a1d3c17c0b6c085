"""Expectation-maximization for many univariate normal mixtures at once.

Every group (a series, a series and month, a text folder, a series and a
random start...) has its own mixture. All groups advance together: one pass
over the data is one Spark aggregate that serves every group still running.

One pass with parameters ``P_t`` computes, per row and component,
``d_j = x - m_j`` and the log weighted density ``l_j``, then the
responsibilities ``g_j = exp(l_j - M) / sum_i exp(l_i - M)`` with
``M = max_j l_j``. A hash aggregate grouped by group id sums::

    L   = sum(M + ln sum_j exp(l_j - M))   log-likelihood of P_t
    A_j = sum(g_j)      B_j = sum(g_j * d_j)      C_j = sum(g_j * d_j^2)

and the driver derives ``P_(t+1)``: ``w_j = A_j / n``, ``m_j' = m_j + B_j / A_j``
and ``s_j'^2 = C_j / A_j - (B_j / A_j)^2``, the spread around the *new* mean.
Centring on the current mean keeps the one-pass variance accurate even for
levels near 1e7 with a small spread, and log space keeps far outliers finite.

Groups of few rows are fitted whole in one task each, from their rows to their
result (:mod:`normix.operators.em_local`). Rows of larger groups are first summed
up in narrow bins, by one aggregate, and every step is taken from these sums,
which give what the rows give up to rounding. Where a component becomes too
narrow for the bins, the fit goes on from that state with passes over the rows. The driver holds only the model of a
batch of large groups; their data stays in the executors, cached once and
spread evenly over tasks. The aggregate is partial then final, so a group
holding a third of all rows costs one partial row per task, not a hot shuffle
partition.

Stop rule: pass ``t`` yields ``L(P_t)``. At the first ``t`` after the start
with ``|L(P_t) - L(P_(t-1))| <= tol`` the fit reports ``P_t``, ``L(P_t)`` and
``n_iter = t`` as converged; at ``t = max_iter`` it stops unconverged. A new
parameter set whose component has zero weight or zero (or non-finite)
standard deviation rejects the group as collapsed.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from normix.functions.mixture import HALF_LN_2PI, mean_col, std_col, weight_col
from normix.operators.em_local import KIND_COARSE, KIND_FIT, KIND_REJECT, POINTS, RESULT_FIELDS, make_binned_fitter, make_group_fitter
from normix.session import BROADCAST_MAX_ROWS, broadcast_if_small, read_if_written, stored

MAX_ITER = 1000
# About as many large groups advance together; the driver holds k x 3 doubles of
# each. More groups are fitted in further batches.
GROUPS_PER_BATCH = 100_000
# A group with more rows than this is spread over tasks; see fit_groups.
LOCAL_MAX_ROWS = 1_000_000
# Bins per standard deviation, and the number of rows above which a group is fitted from
# them; groups that need narrower bins go on with the next, then with their rows.
BINS = ((64, 20_000), (512, 100_000), (8192, 1_000_000))
# Cached rows per task for the passes (16 bytes each).
ROWS_PER_PARTITION = 2_000_000
# A one-pass variance that keeps less than this fraction of the squared mean
# shift has lost most of its digits to cancellation; its group gets a second
# pass that sums the spread around the new mean directly.
REFINE_BELOW = 1e-6

PARAM_PREFIXES = ("pm", "pr", "pc", "pq")

REASON_COLLAPSED = "collapsed_component"
REASON_NO_ROWS = "no_rows"


@dataclass
class PassSums:
    """Per-group sums of one pass, as driver-side arrays indexed like the groups asked for."""

    n: np.ndarray  # rows per group
    L: np.ndarray  # log-likelihood
    A: np.ndarray  # (G, K) sum of responsibilities
    B: np.ndarray  # (G, K) sum of g * (x - m)
    C: np.ndarray  # (G, K) sum of g * (x - m)^2


@dataclass
class FitOutput:
    """Fitted components and rejected groups of one EM run."""

    components: DataFrame  # group keys, component, mean, std, weight, n_iter, n_rows, tol, log_likelihood, converged
    rejects: DataFrame  # group keys, reason, iteration


def pass_sql(source: str, slots: int) -> str:
    """SQL of one pass over ``source``, which yields ``gid``, ``x``, ``pm{j}, pr{j}, pc{j}, pq{j}``.

    ``pm`` is the mean, ``pr`` the reciprocal std and ``pc`` the constant
    ``ln w - ln s - ln(2 pi)/2`` of component ``j``; NULL for absent
    components. ``pq`` is the centre of the spread sums ``B`` and ``C``: the
    current mean, or the new mean in a corrective pass.
    """
    terms = [f"pc{j} - 0.5 * ((x - pm{j}) * pr{j}) * ((x - pm{j}) * pr{j}) AS l{j}" for j in range(slots)]
    top = "l0" if slots == 1 else "greatest(" + ", ".join(f"l{j}" for j in range(slots)) + ")"
    tot = " + ".join(f"coalesce(exp(l{j} - top), 0D)" for j in range(slots))
    aggs = ["count(1) AS n", "sum(top + ln(tot)) AS L"]
    for j in range(slots):
        g = f"(exp(l{j} - top) / tot)"
        aggs += [f"sum({g}) AS A{j}", f"sum({g} * d{j}) AS B{j}", f"sum({g} * d{j} * d{j}) AS C{j}"]
    diffs = ", ".join(f"x - pq{j} AS d{j}" for j in range(slots))
    params = ", ".join(f"pm{j}, pr{j}, pc{j}" for j in range(slots))
    return (
        f"SELECT gid, {', '.join(aggs)} FROM ("
        f" SELECT *, {tot} AS tot FROM ("
        f"  SELECT *, {top} AS top FROM ("
        f"   SELECT gid, d.*, {', '.join(terms)} FROM ("
        f"    SELECT gid, x, {diffs}, {params} FROM ({source}) s"
        f"   ) d) a) b) c GROUP BY gid"
    )


class PassRunner:
    """Runs passes over one cached, keyed data set.

    Group ``i`` reads the rows of data key ``gkey[i]``; several starts may share a key.
    """

    def __init__(self, spark: SparkSession, view: str, gkey: np.ndarray):
        self.spark, self.view, self.gkey = spark, view, gkey

    def run(self, gid: np.ndarray, means: np.ndarray, stds: np.ndarray, weights: np.ndarray, centres=None) -> PassSums:
        G, slots = means.shape
        q = means if centres is None else centres
        with np.errstate(divide="ignore", invalid="ignore"):
            r = 1.0 / stds
            c = np.log(weights) - np.log(stds) - HALF_LN_2PI
        bad = ~(np.isfinite(means) & np.isfinite(r) & np.isfinite(c) & np.isfinite(q))
        means, r, c, q = (np.where(bad, np.nan, v) for v in (means, r, c, q))
        out = self.spark.sql(pass_sql(self._source(gid, means, r, c, q), slots)).collect()
        pos = {int(g): i for i, g in enumerate(gid)}
        n = np.zeros(G, dtype=np.int64)
        L = np.full(G, np.nan)
        A, B, C = (np.full((G, slots), np.nan) for _ in range(3))
        for rec in out:
            i = pos[int(rec["gid"])]
            n[i] = rec["n"]
            L[i] = np.nan if rec["L"] is None else rec["L"]
            for j in range(slots):
                for arr, name in ((A, "A"), (B, "B"), (C, "C")):
                    v = rec[f"{name}{j}"]
                    arr[i, j] = np.nan if v is None else v
        return PassSums(n, L, A, B, C)

    def _source(self, gid, *params: np.ndarray) -> str:
        """The rows of the groups ``gid`` with their parameters, from a small table.

        Parameters in the text of the query would have Spark compile every pass anew.
        """
        slots = params[0].shape[1]
        columns = {"pkey": self.gkey[gid], "gid": gid}
        columns |= {f"{p}{j}": pa.array(v[:, j], from_pandas=True) for j in range(slots) for p, v in zip(PARAM_PREFIXES, params)}
        table = self.spark.createDataFrame(pa.table(columns))
        if len(gid) <= BROADCAST_MAX_ROWS:
            table = F.broadcast(table)
        table.createOrReplaceTempView(f"{self.view}_params")
        names = ", ".join(f"p.{p}{j}" for j in range(slots) for p in PARAM_PREFIXES)
        return f"SELECT p.gid, t.x, {names} FROM {self.view} t JOIN {self.view}_params p ON t.gkey = p.pkey"


def m_step(means: np.ndarray, sums: PassSums) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """New means, stds and weights from one pass's sums (NaN where ``A_j`` is 0)."""
    with np.errstate(divide="ignore", invalid="ignore"):
        n = sums.n[:, None].astype(float)
        weights = sums.A / n
        shift = np.where(sums.A > 0, sums.B / sums.A, np.nan)
        new_means = means + shift
        var = np.where(sums.A > 0, sums.C / sums.A - shift * shift, np.nan)
        stds = np.sqrt(np.maximum(var, 0.0))
    return new_means, stds, weights


@dataclass
class Starts:
    """Driver-side start of a batch of groups, in group-id order (grouped by data key)."""

    keys: pd.DataFrame  # the group key columns, one row per group
    gkey: np.ndarray  # data key each group reads
    lo: np.ndarray  # first group id of each data key
    hi: np.ndarray  # last group id of each data key
    k: np.ndarray
    t0: np.ndarray
    tol: np.ndarray
    means: np.ndarray
    stds: np.ndarray
    weights: np.ndarray
    prev_ll: np.ndarray  # log-likelihood before the start (NaN: none, so no stop test at t0)
    n_rows: int  # data rows of all groups


def _py(v):
    if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v.item() if hasattr(v, "item") else v


def collect_starts(starts: DataFrame, group_cols: Sequence[str], data_cols: Sequence[str], slots: int) -> Starts:
    """Bring the starts of one batch of groups (as prepared by :func:`fit_groups`) to the driver."""
    pdf = starts.toPandas()
    order = list(data_cols) + [c for c in group_cols if c not in data_cols]
    pdf = pdf.sort_values(order, kind="stable").reset_index(drop=True)
    keys = pdf[list(group_cols)].copy()
    G = len(pdf)
    # Sorted by the data columns, so each data key's groups are one run of ids
    # and the key codes (numbered in order of appearance) never decrease.
    if G:
        codes = pdf.groupby(list(data_cols), sort=False, dropna=False).ngroup().to_numpy(dtype=np.int64)
    else:
        codes = np.zeros(0, dtype=np.int64)
    n_keys = int(codes.max()) + 1 if G else 0
    lo = np.searchsorted(codes, np.arange(n_keys), side="left").astype(np.int64)
    hi = (np.searchsorted(codes, np.arange(n_keys), side="right") - 1).astype(np.int64)

    def grid(prefix: str) -> np.ndarray:
        return pdf[[f"_{prefix}{j}" for j in range(slots)]].to_numpy(dtype=float).reshape(G, slots)

    return Starts(
        keys=keys,
        gkey=codes,
        lo=lo,
        hi=hi,
        k=pdf["_k"].astype(int).to_numpy(),
        t0=pdf["_t0"].astype(int).to_numpy(),
        tol=pdf["_tol"].astype(float).to_numpy(),
        means=grid("m"),
        stds=grid("s"),
        weights=grid("w"),
        prev_ll=pdf["_prev"].astype(float).to_numpy(),
        n_rows=int(pdf["_rows"].to_numpy()[lo].sum()),
    )


def keyed_data(data: DataFrame, st: Starts, data_cols: Sequence[str]) -> DataFrame:
    """Data rows tagged with their integer data key (a broadcast join on a small map)."""
    spark = data.sparkSession
    first = st.keys.iloc[st.lo][list(data_cols)].astype(object)
    keymap = [tuple(_py(v) for v in row) + (c,) for c, row in enumerate(first.itertuples(index=False, name=None))]
    schema = T.StructType([data.schema[c] for c in data_cols] + [T.StructField("gkey", T.LongType(), False)])
    km = spark.createDataFrame(keymap, schema)
    if len(keymap) <= BROADCAST_MAX_ROWS:
        km = F.broadcast(km)
    return data.join(km, list(data_cols)).select("gkey", "x")


def spread_and_cache(tagged: DataFrame, n_rows: int) -> DataFrame:
    """Spread rows round-robin (not by key, so a hot group is split over all
    tasks) into partitions of bounded size, and cache them for the passes.

    Callers pass data derived from a durable table (see ``session.durable``),
    so a lost cache block is rebuilt from the checkpoint, not from the feed.
    """
    spark = tagged.sparkSession
    parts = max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_PARTITION))
    cached = tagged.repartition(parts).persist()
    cached.count()
    return cached


PASS_STATES, TASK_STATES = "by_pass", "by_task"
# Folders whose open files others can read; tasks write their own states only there.
READABLE_WHILE_OPEN = ("/", "file:", "hdfs:")
STATE_SCHEMA = "iteration INT, log_likelihood DOUBLE, mean ARRAY<DOUBLE>, std ARRAY<DOUBLE>, weight ARRAY<DOUBLE>"


class TraceWriter:
    """Appends each pass's states ``(P_t, L(P_t))`` to a Parquet table before the next pass."""

    def __init__(self, spark: SparkSession, path: str, st: Starts, group_schema: T.StructType):
        self.spark, self.path, self.st = spark, f"{path}/{PASS_STATES}", st
        self.schema = T.StructType([*group_schema.fields, *T.StructType.fromDDL(STATE_SCHEMA).fields])

    def write(self, idx: np.ndarray, t: np.ndarray, means, stds, weights, L: np.ndarray) -> None:
        present = [slice(0, k) for k in self.st.k[idx]]
        rows = self.st.keys.iloc[idx].assign(iteration=t[idx], log_likelihood=L[idx])
        for name, values in (("mean", means), ("std", stds), ("weight", weights)):
            rows[name] = [v[k].tolist() for v, k in zip(values[idx], present)]
        self.spark.createDataFrame(rows, self.schema).coalesce(1).write.mode("append").parquet(self.path)


def read_states(spark: SparkSession, trace: str, group_cols: dict[str, str]) -> DataFrame | None:
    """All states recorded below ``trace``, one row per component, or None; ``group_cols`` names the types of the keys."""
    keys = ", ".join(f"{name} {kind}" for name, kind in group_cols.items())
    schema = f"{keys}, {STATE_SCHEMA}"
    found = [read_if_written(spark, f"{trace}/{PASS_STATES}"), read_if_written(spark, f"{trace}/{TASK_STATES}", "json", schema)]
    found = [states.select(*group_cols, *T.StructType.fromDDL(STATE_SCHEMA).names) for states in found if states is not None]
    if not found:
        return None
    states = reduce(DataFrame.unionByName, found).where("weight IS NOT NULL")  # null in a broken line
    states = states.dropDuplicates([*group_cols, "iteration"])
    components = F.posexplode(F.arrays_zip("mean", "std", "weight")).alias("component", "c")
    return states.select(*group_cols, "iteration", "log_likelihood", components).select(
        *group_cols, "iteration", "component", "c.mean", "c.std", "c.weight", "log_likelihood"
    )


FIT_FIELDS = [
    T.StructField("component", T.IntegerType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("std", T.DoubleType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("n_iter", T.IntegerType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("tol", T.DoubleType()),
    T.StructField("log_likelihood", T.DoubleType()),
    T.StructField("converged", T.BooleanType()),
]
REJECT_FIELDS = [T.StructField("reason", T.StringType()), T.StructField("iteration", T.IntegerType())]


def fit_groups(
    data: DataFrame,
    starts: DataFrame,
    group_cols: Sequence[str],
    data_cols: Sequence[str],
    slots: int,
    *,
    value: str = "x",
    max_iter: int = MAX_ITER,
    trace: str | None = None,
    local_max_rows: int = LOCAL_MAX_ROWS,
) -> FitOutput:
    """Fit every group's mixture from its start; see the module notes.

    ``data`` has the ``data_cols`` and a finite ``value`` column. ``starts``
    has one row per group: the group columns, ``k``, ``tol``, wide parameters,
    ``t0`` (0 for a fresh fit, t for a state saved after t iterations) and
    optionally ``prev_log_likelihood``. ``data_cols``, a subset of the group
    columns, say which rows a group fits.

    Data keys with at most ``local_max_rows`` rows are fitted inside one task
    each, larger ones by distributed passes, in batches of
    ``GROUPS_PER_BATCH``. With ``trace`` set, every state ``(P_t, L(P_t))`` is
    written there before the next step starts, by the task that fits the group
    or after each pass; :func:`read_states` reads them.
    """
    # Aliased keys stay distinct from those of starts taken from the same rows.
    data = data.select(*[F.col(c).alias(c) for c in data_cols], F.col(value).cast("double").alias("x"))
    prev = F.col("prev_log_likelihood") if "prev_log_likelihood" in starts.columns else F.lit(None)
    params = [F.col(name(j)).cast("double").alias(f"_{p}{j}") for j in range(slots) for p, name in (("m", mean_col), ("s", std_col), ("w", weight_col))]
    sizes = data.groupBy(*data_cols).agg(F.count(F.lit(1)).alias("_rows"), F.avg("x").alias("_mid"), F.stddev_pop("x").alias("_std"))
    sized = stored(
        starts.select(*group_cols, F.col("k").alias("_k"), F.col("t0").alias("_t0"), F.col("tol").alias("_tol"), prev.cast("double").alias("_prev"), *params)
        .join(sizes, list(data_cols), "left")
    )
    log_folder = f"{trace}/{TASK_STATES}" if trace and trace.startswith(READABLE_WHILE_OPEN) else None
    fits, rejects = [], [sized.where("_rows IS NULL").select(*group_cols, F.lit(REASON_NO_ROWS).alias("reason"), F.col("_t0").alias("iteration"))]
    for per_std, above in BINS if log_folder or not trace else ():
        large = sized.where(F.col("_rows") > above)
        if not large.isEmpty():
            fit, rejected, coarse = _fit_in_bins(data, large, per_std, group_cols, data_cols, slots, max_iter, log_folder)
            fits.append(fit)
            rejects.append(rejected)
            sized = stored(sized.where(F.col("_rows") <= above).unionByName(coarse))
    is_local = F.col("_rows") <= (0 if trace and not log_folder else local_max_rows)
    n_large = sized.where(~is_local).count()

    for fit, rejected in (
        _fit_in_tasks(data, sized.where(is_local), group_cols, data_cols, slots, max_iter, log_folder),
        *_fit_in_passes(data, sized.where(~is_local), n_large, group_cols, data_cols, slots, max_iter, trace),
    ):
        fits.append(fit)
        rejects.append(rejected)
    return FitOutput(reduce(DataFrame.unionByName, fits), reduce(DataFrame.unionByName, rejects))


def _fit_in_tasks(data, starts, group_cols, data_cols, slots, max_iter, log_folder) -> tuple[DataFrame, DataFrame]:
    """Fits and rejects of groups that are small enough for one task each."""
    keys = starts.select(*data_cols).distinct()
    rows = data.join(broadcast_if_small(keys), list(data_cols), "left_semi")
    schema = T.StructType([starts.schema[c] for c in group_cols] + RESULT_FIELDS)
    fitter = make_group_fitter(group_cols, slots, max_iter, log_folder)
    gathered = rows.groupBy(*data_cols).agg(F.collect_list("x").alias("_x"))
    return _split_result(stored(starts.join(gathered, list(data_cols)).mapInPandas(fitter, schema)), group_cols)


def _split_result(result: DataFrame, group_cols: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    fits = result.where(F.col("kind") == KIND_FIT).withColumnRenamed("iteration", "n_iter")
    rejects = result.where(F.col("kind") == KIND_REJECT)
    return fits.select(*group_cols, *(f.name for f in FIT_FIELDS)), rejects.select(*group_cols, *(f.name for f in REJECT_FIELDS))


def _fit_in_bins(data, starts, per_std, group_cols, data_cols, slots, max_iter, log_folder) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fits and rejects of large groups, and the states from which the others have to go on with narrower bins."""
    starts = starts.withColumn("_width", F.greatest(F.col("_std"), F.lit(1e-300)) / per_std)
    keys = stored(starts.select(*data_cols, "_mid", "_width").distinct())
    rows = data.join(broadcast_if_small(keys), list(data_cols))
    place = (F.col("x") - F.col("_mid")) / F.col("_width")
    angle = F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), 2 * (place - F.floor(place)) - 1)))
    rows = rows.select(*data_cols, F.floor(place).alias("_bin"), angle.alias("_angle"))
    bins = stored(rows.groupBy(*data_cols, "_bin").agg(*(F.sum(F.cos(F.col("_angle") * i)).alias(f"_t{i}") for i in range(POINTS))))
    of_start = bins.join(broadcast_if_small(starts.select(*group_cols)), list(data_cols)).select(*(F.col(c).alias(c) for c in group_cols), "_bin", *(f"_t{i}" for i in range(POINTS)))
    schema = T.StructType([starts.schema[c] for c in group_cols] + RESULT_FIELDS)
    fitter = make_binned_fitter(group_cols, slots, max_iter, log_folder)
    result = stored(of_start.groupBy(*group_cols).cogroup(starts.groupBy(*group_cols)).applyInPandas(fitter, schema))
    state = [F.first("iteration").alias("_t0"), F.first("log_likelihood").alias("_prev")]
    for j in range(slots):
        state += [F.max(F.when(F.col("component") == j, F.col(c))).alias(f"_{c[0]}{j}") for c in ("mean", "std", "weight")]
    coarse = result.where(F.col("kind") == KIND_COARSE).groupBy(*group_cols).agg(*state)
    same = [c for c in starts.columns if c not in coarse.columns and c != "_width"]
    return *_split_result(result, group_cols), coarse.join(starts.select(*group_cols, *same), list(group_cols))


def _fit_in_passes(data, starts, n_groups, group_cols, data_cols, slots, max_iter, trace) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Fits and rejects of large groups, batch by batch."""
    spark = data.sparkSession
    key_fields = [starts.schema[c] for c in group_cols]
    n_batches = math.ceil(n_groups / GROUPS_PER_BATCH)
    for batch in range(n_batches):
        in_batch = F.pmod(F.xxhash64(*data_cols), F.lit(n_batches)) == batch
        st = collect_starts(starts.where(in_batch), group_cols, data_cols, slots)
        if not len(st.k):
            continue
        cached = spread_and_cache(keyed_data(data, st, data_cols), st.n_rows)
        view = f"normix_em_{uuid.uuid4().hex[:12]}"
        cached.createOrReplaceTempView(view)
        writer = TraceWriter(spark, trace, st, T.StructType(key_fields)) if trace else None
        try:
            fits, rejects = _distributed_loop(PassRunner(spark, view, st.gkey), st, slots, max_iter, writer)
        finally:
            spark.catalog.dropTempView(view)
            spark.catalog.dropTempView(f"{view}_params")
            cached.unpersist()
        yield (
            stored(spark.createDataFrame(fits, T.StructType(key_fields + FIT_FIELDS))),
            stored(spark.createDataFrame(rejects, T.StructType(key_fields + REJECT_FIELDS))),
        )


def _distributed_loop(runner: PassRunner, st: Starts, slots: int, max_iter: int, writer: TraceWriter | None) -> tuple[list, list]:
    fits: list[tuple] = []
    rejects: list[tuple] = []
    G = len(st.k)
    means, stds, weights = st.means.copy(), st.stds.copy(), st.weights.copy()
    t = st.t0.copy()
    prev = st.prev_ll.copy()
    present = np.arange(slots)[None, :] < st.k[:, None]
    idx = np.arange(G, dtype=np.int64)
    while len(idx):
        sums = runner.run(idx, means[idx], stds[idx], weights[idx])
        L = np.full(G, np.nan)
        L[idx] = sums.L
        if writer is not None:
            writer.write(idx, t, means, stds, weights, L)
        with np.errstate(invalid="ignore"):
            conv = ~np.isnan(prev[idx]) & (np.abs(sums.L - prev[idx]) <= st.tol[idx])
        stop = conv | (t[idx] >= max_iter)
        for i, c, n in zip(idx[stop], conv[stop], sums.n[stop]):
            key = _key_tuple(st, int(i))
            for j in range(int(st.k[i])):
                fits.append((*key, j, float(means[i, j]), float(stds[i, j]), float(weights[i, j]), int(t[i]), int(n), float(st.tol[i]), float(L[i]), bool(c)))
        go = ~stop
        gi = idx[go]
        part = PassSums(sums.n[go], sums.L[go], sums.A[go], sums.B[go], sums.C[go])
        new_m, new_s, new_w = m_step(means[gi], part)
        refine = _needs_refining(part, present[gi])
        if refine.any():
            ri = gi[refine]
            exact = runner.run(ri, means[ri], stds[ri], weights[ri], centres=new_m[refine])
            with np.errstate(divide="ignore", invalid="ignore"):
                var = np.where(part.A[refine] > 0, exact.C / part.A[refine], np.nan)
            new_s[refine] = np.sqrt(np.maximum(var, 0.0))
        ok = (new_w > 0) & (new_s > 0) & np.isfinite(new_m) & np.isfinite(new_s) & np.isfinite(new_w)
        collapsed = ~np.all(ok | ~present[gi], axis=1)
        rejects += [(*_key_tuple(st, int(i)), REASON_COLLAPSED, int(t[i]) + 1) for i in gi[collapsed]]
        kept = ~collapsed
        keep = gi[kept]
        means[keep] = np.where(present[keep], new_m[kept], np.nan)
        stds[keep] = np.where(present[keep], new_s[kept], np.nan)
        weights[keep] = np.where(present[keep], new_w[kept], np.nan)
        prev[keep] = L[keep]
        t[keep] += 1
        idx = keep
    return fits, rejects


def _needs_refining(sums: PassSums, present: np.ndarray) -> np.ndarray:
    """Groups with a component whose one-pass variance lost its digits."""
    with np.errstate(divide="ignore", invalid="ignore"):
        shift = sums.B / sums.A
        var = sums.C / sums.A - shift * shift
        weak = (sums.A > 0) & (var <= REFINE_BELOW * shift * shift)
    return np.any(weak & present, axis=1)


def _key_tuple(st: Starts, i: int) -> tuple:
    return tuple(_py(v) for v in st.keys.iloc[i].tolist())
