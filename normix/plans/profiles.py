"""Profiling a series' values before fitting it."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from normix.functions.mixture import is_finite
from normix.sources.tables import load

# A task holds an entry for each of its ids or distinct values, so their number is bounded.
ROWS_PER_TASK = 500_000


def column_profile(measurements: DataFrame) -> DataFrame:
    """Per series: delivered rows, NULL / non-finite / finite counts, and over
    the finite values of distinct measurements the mean, population std,
    range and number of distinct values (``-0.0`` equals ``0.0``).

    The deduplication and the delivered-row count share one aggregate keyed
    by ``measurement_id``; the profile is a second one, spread by series and value.
    The number of tasks grows with the rows, so that the memory of one does not.
    """
    n_tasks = max(measurements.sparkSession.sparkContext.defaultParallelism, math.ceil(measurements.count() / ROWS_PER_TASK))
    per_id = measurements.select("measurement_id", "series_id", "value").repartition(n_tasks, "measurement_id").groupBy("measurement_id").agg(
        F.first("series_id").alias("series_id"),
        F.first("value").alias("value"),
        F.count(F.lit(1)).alias("copies"),
    )
    x = F.col("value")
    fin = x.isNotNull() & is_finite(x)
    fx = F.when(fin, x)
    n_values = F.count(fx)
    distinct = F.when(fin, F.when(x == 0, F.lit(0.0)).otherwise(x))
    prof = per_id.withColumn("distinct", distinct).repartition(n_tasks, "series_id", "distinct").groupBy("series_id").agg(
        F.sum("copies").alias("n_delivered"),
        F.count(F.when(x.isNull(), True)).alias("n_null"),
        F.count(F.when(x.isNotNull() & ~is_finite(x), True)).alias("n_not_finite"),
        n_values.alias("n_values"),
        F.avg(fx).alias("mean"),
        F.stddev_pop(fx).alias("std_pop"),
        F.min(fx).alias("min"),
        F.max(fx).alias("max"),
        F.count_distinct("distinct").alias("_nd"),
    )
    return prof.select(
        "series_id",
        F.col("n_delivered").cast("long").alias("n_delivered"),
        "n_null",
        "n_not_finite",
        "n_values",
        "mean",
        "std_pop",
        "min",
        "max",
        F.when(F.col("n_values") > 0, F.col("_nd")).alias("n_distinct"),
    )


def run_column_profile(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    (m,) = load(spark, tables_dir, "measurements")
    return column_profile(m)


# Expected-result SQL (DuckDB) for the series profile.
COLUMN_PROFILE_SQL = """
WITH per_id AS (
  SELECT measurement_id, any_value(series_id) AS series_id, any_value(value) AS value, count(*) AS copies
  FROM measurements GROUP BY measurement_id
)
SELECT series_id,
       CAST(sum(copies) AS BIGINT) AS n_delivered,
       count(*) FILTER (WHERE value IS NULL) AS n_null,
       count(*) FILTER (WHERE value IS NOT NULL AND NOT isfinite(value)) AS n_not_finite,
       count(*) FILTER (WHERE isfinite(value)) AS n_values,
       avg(value) FILTER (WHERE isfinite(value)) AS mean,
       stddev_pop(value) FILTER (WHERE isfinite(value)) AS std_pop,
       min(value) FILTER (WHERE isfinite(value)) AS min,
       max(value) FILTER (WHERE isfinite(value)) AS max,
       CASE WHEN count(*) FILTER (WHERE isfinite(value)) > 0
            THEN count(DISTINCT CASE WHEN value = 0 THEN 0.0 ELSE value END) FILTER (WHERE isfinite(value)) END AS n_distinct
FROM per_id GROUP BY series_id
"""
