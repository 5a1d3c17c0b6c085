"""Quarantining bad input before it reaches a fit or a score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from normix.functions.mixture import is_finite
from normix.operators.paramsets import STATUS_OK, check_sets
from normix.session import broadcast_if_small, output_dir, write_table
from normix.sources.tables import load, non_null_values

# What a series without settings of its own is fitted with.
DEFAULT_K = 4
DEFAULT_TOL = 0.1
REASON_DUPLICATE = "duplicate"
REASON_UNKNOWN_SERIES = "unknown_series"
REASON_NULL = "null_value"
REASON_NOT_FINITE = "not_finite"
# Copies of one id generated by one task at most.
COPY_CHUNK_ROWS = 1_000_000


def validate_measurements(measurements: DataFrame, series: DataFrame, chunk_rows: int = COPY_CHUNK_ROWS) -> DataFrame:
    """Every delivered row with its occurrence number and quarantine reason.

    Reasons, first match wins: a repeated delivery of an id, a series that is
    not registered, a NULL value, a NaN or infinite value. Clean rows have a
    NULL reason and keep their value.

    The copies of an id are identical rows, so numbering them needs only their
    count: one aggregate per ``measurement_id`` (combined map-side, so even an
    id delivered millions of times ships one partial row per task) gives the
    count, and each id's rows ``1..count`` are generated again. An id with more
    than ``chunk_rows`` copies is generated in chunks spread over the tasks, so
    no task emits a hot id's copies alone. The series check is a broadcast
    semi-join against the series table.
    """
    known = broadcast_if_small(series.select(F.col("series_id").alias("_known")).distinct())
    counted = measurements.groupBy("measurement_id").agg(
        F.count(F.lit(1)).alias("_copies"), F.first("series_id").alias("series_id"), F.first("value").alias("value")
    )
    few = counted.where(F.col("_copies") <= chunk_rows).withColumn(
        "occurrence", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))
    )
    chunk = F.col("_chunk") * F.lit(chunk_rows)
    many = (
        counted.where(F.col("_copies") > chunk_rows)
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0), ((F.col("_copies") - 1) / chunk_rows).cast("int"))))
        .repartition("measurement_id", "_chunk")
        .withColumn(
            "occurrence",
            F.explode(F.sequence((chunk + 1).cast("int"), F.least(F.col("_copies"), chunk + chunk_rows).cast("int"))),
        )
        .drop("_chunk")
    )
    rows = few.unionByName(many).withColumn("occurrence", F.col("occurrence").cast("int"))
    rows = rows.join(known, F.col("series_id") == F.col("_known"), "left")
    x = F.col("value")
    reason = (
        F.when(F.col("occurrence") > 1, F.lit(REASON_DUPLICATE))
        .when(F.col("_known").isNull(), F.lit(REASON_UNKNOWN_SERIES))
        .when(x.isNull(), F.lit(REASON_NULL))
        .when(~is_finite(x), F.lit(REASON_NOT_FINITE))
    )
    return rows.select(
        "measurement_id", "occurrence", "series_id", F.when(reason.isNull(), x).alias("value"), reason.alias("reason")
    )


def validate_param_sets(start_params: DataFrame, published_models: DataFrame) -> DataFrame:
    """Status of every starting, saved and published parameter set."""
    starts = check_sets(start_params.withColumn("set_id", F.col("iteration").cast("long")), ["series_id", "set_id"]).withColumn(
        "source", F.lit("start")
    )
    pub = published_models.withColumn("set_id", F.col("model_id").cast("long"))
    published = check_sets(pub, ["series_id", "set_id"]).withColumn("source", F.lit("published"))
    return starts.unionByName(published).select("source", "series_id", "set_id", "k", "weight_sum", "status")


def validate_fit_settings(series: DataFrame, measurements: DataFrame) -> DataFrame:
    """Whether each series' ``k``, ``tol`` and values allow a fit, and the first reason why not."""
    x = F.when(F.col("value") == 0, F.lit(0.0)).otherwise(F.col("value"))
    finite = is_finite(F.col("value"))
    profile = non_null_values(measurements, columns=("series_id", "value")).groupBy("series_id").agg(
        F.count(F.when(finite, True)).alias("n_values"), F.count(F.when(~finite, True)).alias("_bad"), F.count_distinct(F.when(finite, x)).alias("n_distinct")
    )
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).alias(name)
    settings = series.select("series_id", F.coalesce("k", F.lit(DEFAULT_K)).alias("k"), F.coalesce("tol", F.lit(DEFAULT_TOL)).alias("tol"))
    rows = settings.join(profile, "series_id", "left").select("series_id", "k", "tol", count("n_values"), count("n_distinct"), count("_bad"))
    status = (
        F.when(F.col("k") < 1, "bad_k")
        .when((F.col("tol") < 0) | F.isnan("tol"), "bad_tol")
        .when(F.col("_bad") > 0, REASON_NOT_FINITE)
        .when(F.col("n_distinct") < F.col("k"), "too_few_values")
        .when(F.col("n_distinct") == 1, "constant")
        .otherwise(STATUS_OK)
    )
    return rows.withColumn("status", status).drop("_bad")


def run_validate_measurements(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the feed: the table ``checked`` keeps rows whose ``outcome`` is clean apart from those in quarantine."""
    m, s = load(spark, tables_dir, "measurements", "series")
    path = f"{output_dir(spark, 'validate_measurements', out_dir)}/checked"
    checked = validate_measurements(m, s).withColumn("outcome", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
    checked.write.partitionBy("outcome").parquet(path)
    return spark.read.parquet(path).drop("outcome")


def run_validate_fit_settings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every series' settings and write those that can't be fitted to a rejects table."""
    folder = output_dir(spark, "validate_fit_settings", out_dir)
    checked = write_table(validate_fit_settings(*load(spark, tables_dir, "series", "measurements")), f"{folder}/checked")
    write_table(checked.where(F.col("status") != STATUS_OK), f"{folder}/rejects")
    return checked


def run_validate_param_sets(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check all parameter sets and write the invalid ones to a rejects table."""
    sp, pm = load(spark, tables_dir, "start_params", "published_models")
    folder = output_dir(spark, "validate_param_sets", out_dir)
    checked = write_table(validate_param_sets(sp, pm), f"{folder}/checked")
    write_table(checked.where(F.col("status") != STATUS_OK), f"{folder}/rejects")
    return checked


# Expected-result SQL (DuckDB) for the feed split.
VALIDATE_MEASUREMENTS_SQL = """
WITH numbered AS (
  SELECT measurement_id, series_id, value,
         row_number() OVER (PARTITION BY measurement_id ORDER BY received_at, measured_at) AS occurrence
  FROM measurements
),
judged AS (
  SELECT n.*, CASE WHEN occurrence > 1 THEN 'duplicate'
                   WHEN s.series_id IS NULL THEN 'unknown_series'
                   WHEN value IS NULL THEN 'null_value'
                   WHEN NOT isfinite(value) THEN 'not_finite' END AS reason
  FROM numbered n LEFT JOIN (SELECT DISTINCT series_id FROM series) s USING (series_id)
)
SELECT measurement_id, CAST(occurrence AS INTEGER) AS occurrence, series_id,
       CASE WHEN reason IS NULL THEN value END AS value, reason
FROM judged
"""

# Expected-result SQL (DuckDB) for the parameter-set checks.
VALIDATE_PARAM_SETS_SQL = """
WITH rows AS (
  SELECT DISTINCT 'start' AS source, series_id, CAST(iteration AS BIGINT) AS set_id, component, mean, std, weight FROM start_params
  UNION ALL
  SELECT DISTINCT 'published' AS source, series_id, CAST(model_id AS BIGINT) AS set_id, component, mean, std, weight FROM published_models
),
agg AS (
  SELECT source, series_id, set_id, count(*) AS n, count(DISTINCT component) AS k, min(component) AS cmin,
         max(component) AS cmax, sum(weight) AS weight_sum,
         bool_or(std IS NULL OR NOT isfinite(std) OR std <= 0) AS bad_std,
         bool_or(weight IS NULL OR NOT isfinite(weight) OR weight <= 0) AS bad_w
  FROM rows GROUP BY ALL
)
SELECT source, series_id, set_id, CAST(k AS INTEGER) AS k, weight_sum,
       CASE WHEN n > k THEN 'conflict'
            WHEN cmin <> 0 OR cmax <> k - 1 THEN 'gap'
            WHEN bad_std THEN 'bad_std'
            WHEN bad_w THEN 'bad_weight'
            ELSE 'ok' END AS status
FROM agg
"""

VALIDATE_FIT_SETTINGS_SQL = """
WITH m AS (SELECT DISTINCT measurement_id, series_id, value FROM measurements WHERE value IS NOT NULL),
p AS (
  SELECT series_id, count(*) FILTER (WHERE isfinite(value)) AS n_values, count(*) FILTER (WHERE NOT isfinite(value)) AS n_bad,
         count(DISTINCT CASE WHEN value = 0 THEN 0.0 ELSE value END) FILTER (WHERE isfinite(value)) AS n_distinct
  FROM m GROUP BY series_id
),
s AS (
  SELECT series_id, coalesce(k, 4) AS k, coalesce(tol, 0.1) AS tol, coalesce(n_values, 0) AS n_values,
         coalesce(n_distinct, 0) AS n_distinct, coalesce(n_bad, 0) AS n_bad
  FROM series LEFT JOIN p USING (series_id)
)
SELECT series_id, k, tol, n_values, n_distinct,
       CASE WHEN k < 1 THEN 'bad_k' WHEN tol < 0 OR isnan(tol) THEN 'bad_tol' WHEN n_bad > 0 THEN 'not_finite'
            WHEN n_distinct < k THEN 'too_few_values' WHEN n_distinct = 1 THEN 'constant' ELSE 'ok' END AS status
FROM s
"""
