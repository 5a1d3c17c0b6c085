"""Structured Streaming jobs over the measurement feed.

The feed is a folder (or glob) of Parquet files that gateways keep adding, in
roughly ``received_at`` order. Every job:

* drops re-deliveries with a streaming deduplication on ``measurement_id``
  whose state lives in the checkpoint, so a copy arriving after a restart is
  still recognised;
* writes to a file sink (or an idempotent per-batch overwrite) whose commit
  log, together with the source offsets in the checkpoint, makes a restart
  resume without loss or duplicates;
* runs with ``availableNow`` to drain what is there and stop, or with a
  processing-time trigger to keep running.

Deduplication keeps one key per distinct id, in a RocksDB state store unless
the session names another, so that state need not fit in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from normix.functions.mixture import is_finite
from normix.operators.models import attach_model_in_force, component_slots, published_versions
from normix.operators.scoring import score_rows
from normix.plans.scoring import IN_FORCE_COMPONENTS_SQL
from normix.session import broadcast_if_small, output_dir, write_table

MEASUREMENT_SCHEMA = T.StructType(
    [
        T.StructField("measurement_id", T.LongType()),
        T.StructField("series_id", T.LongType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("measured_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
    ]
)

LATE_SECONDS = 24 * 3600
# How far behind the newest arrival seen so far a file may still bring rows. It
# only decides when a window is called final; a row beyond it still counts.
ORDER_SLACK_SECONDS = 24 * 3600

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def watched_path(path: str) -> str:
    """``path`` as a glob that matches only it: a file stream takes a single file, local or remote, in no other form."""
    path = path.rstrip("/")
    return path if path[-1] in "]}*?" else f"{path[:-1]}[{path[-1]}]"


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB; the session's setting is as before afterwards."""
    if STATE_STORE in spark.conf.getAll:
        yield
        return
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE)


def measurement_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The measurement feed as a stream."""
    reader = spark.readStream.schema(MEASUREMENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(watched_path(path))


def start(writer: DataStreamWriter, spark: SparkSession, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    with rocksdb_state(spark):
        return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def score_stream(feed: DataFrame, published_models: DataFrame) -> DataFrame:
    """Distinct finite measurements scored under the version in force when measured."""
    slots = component_slots(published_models)
    versions = published_versions(published_models, slots)
    rows = feed.dropDuplicates(["measurement_id"]).where(F.col("value").isNotNull() & is_finite(F.col("value")))
    s = score_rows(attach_model_in_force(rows.select("measurement_id", "series_id", "value", "measured_at"), versions), slots)
    return s.df.select(
        "measurement_id",
        "series_id",
        "model_id",
        s.label().alias("label"),
        s.log_density().alias("log_density"),
        s.responsibilities().alias("responsibilities"),
    )


def score_measurements_stream(spark, feed_path, published_models, sink, checkpoint, trigger=None):
    """Start the append-only scoring stream; returns the running query."""
    scored = score_stream(measurement_stream(spark, feed_path), published_models)
    return start(scored.writeStream.format("parquet").option("path", sink), spark, checkpoint, trigger)


def profile_stream(feed: DataFrame) -> DataFrame:
    """Running per-series profile of distinct measurements."""
    rows = feed.dropDuplicates(["measurement_id"])
    x = F.col("value")
    fx = F.when(x.isNotNull() & is_finite(x), x)
    return rows.groupBy("series_id").agg(
        F.count(fx).alias("n_values"),
        F.avg(fx).alias("mean"),
        F.stddev_pop(fx).alias("std_pop"),
        F.count(F.when(fx.isNull(), True)).alias("n_rejected"),
        F.max("measured_at").alias("last_measured_at"),
    )


def stream_series_profile(spark, feed_path, sink, checkpoint, trigger=None):
    """Keep the profile table up to date: each micro-batch rewrites it whole.

    The aggregation state lives in the checkpoint; the table is replaced by
    the complete result of every batch, so a batch replayed after a restart
    writes the same table again.
    """
    prof = profile_stream(measurement_stream(spark, feed_path))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    return start(prof.writeStream.outputMode("complete").foreachBatch(write), spark, checkpoint, trigger)


def _in_force_scored(rows: DataFrame, published_models: DataFrame):
    slots = component_slots(published_models)
    versions = published_versions(published_models, slots)
    return score_rows(attach_model_in_force(rows, versions), slots)


def _lateness(rows: DataFrame) -> F.Column:
    return (F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("measured_at"))) > F.lit(LATE_SECONDS * 1_000_000)


def stream_drift_hourly(spark, feed_path, published_models, out, checkpoint, trigger=None):
    """Hourly windows of the mean log density under the model in force.

    Each micro-batch writes, per series and window, the counts and sums of its
    own rows to its ``batch_id`` partition (overwritten if the batch is
    replayed); :func:`read_drift_hourly` adds them up. So a row counts however
    late its file comes. Rows received more than a day after their measurement
    are counted but not scored.
    """
    feed = measurement_stream(spark, feed_path)
    rows = feed.where(F.col("value").isNotNull() & is_finite(F.col("value"))).dropDuplicates(["measurement_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        s = _in_force_scored(batch.withColumn("late", _lateness(batch)), published_models)
        on_time = ~F.col("late")
        windows = s.df.groupBy("series_id", F.window("measured_at", "1 hour").start.alias("window_start")).agg(
            F.count(F.when(on_time, True)).alias("n_rows"),
            F.count(F.when(F.col("late"), True)).alias("n_late"),
            F.sum(F.when(on_time, s.log_density())).alias("sum_log_density"),
            F.max("received_at").alias("last_received_at"),
        )
        windows.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return start(rows.writeStream.foreachBatch(write), spark, checkpoint, trigger)


def read_drift_hourly(spark: SparkSession, out: str, order_slack_seconds: int = ORDER_SLACK_SECONDS) -> DataFrame:
    """The hourly drift table so far, open windows included.

    ``is_final`` marks windows whose score no on-time row can still change:
    the newest arrival is more than a day, and the slack for files out of
    order, past their end. Their late rows are still counted.
    """
    parts = spark.read.schema(
        "series_id BIGINT, window_start TIMESTAMP, n_rows BIGINT, n_late BIGINT, sum_log_density DOUBLE, last_received_at TIMESTAMP"
    ).parquet(out)
    newest = parts.agg(F.max("last_received_at").alias("newest"))
    windows = parts.groupBy("series_id", "window_start").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_late").alias("n_late"), F.sum("sum_log_density").alias("total")
    )
    closed_after = 3600 + LATE_SECONDS + order_slack_seconds
    age = F.unix_micros("newest") - F.unix_micros("window_start")
    return windows.join(F.broadcast(newest)).select(  # newest is one row
        "series_id",
        "window_start",
        "n_rows",
        "n_late",
        F.when(F.col("n_rows") > 0, F.col("total") / F.col("n_rows")).alias("mean_log_density"),
        (age >= F.lit(closed_after * 1_000_000)).alias("is_final"),
    )


def score_current_model_stream(spark, feed_path, models_path, sink, checkpoint, trigger=None):
    """Score each micro-batch under the newest published version present when it runs.

    The model table is re-read for every batch, so versions published while
    the stream runs take effect from the next batch. Each batch is written to
    its own ``batch_id`` partition with overwrite, so a batch replayed after a
    restart replaces its own output instead of adding to it.
    """
    rows = measurement_stream(spark, feed_path).dropDuplicates(["measurement_id"])
    rows = rows.where(F.col("value").isNotNull() & is_finite(F.col("value")))

    def write(batch: DataFrame, batch_id: int) -> None:
        models = batch.sparkSession.read.parquet(models_path)
        newest = models.groupBy("series_id").agg(F.max("version").alias("version"))
        current = models.join(newest, ["series_id", "version"])
        slots = component_slots(current)
        versions = published_versions(current, slots).drop("valid_from", "valid_to")
        paired = batch.join(broadcast_if_small(versions), "series_id")
        s = score_rows(paired, slots)
        scored = s.df.select(
            "measurement_id",
            "series_id",
            "model_id",
            F.col("version").cast("int").alias("version"),
            s.label().alias("label"),
            s.log_density().alias("log_density"),
            F.lit(batch_id).cast("long").alias("batch_id"),
        )
        scored.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return start(rows.writeStream.foreachBatch(write), spark, checkpoint, trigger)


def _tables(tables_dir: str):
    base = tables_dir.rstrip("/")
    return f"{base}/measurements.parquet", f"{base}/published_models.parquet"


def run_score_measurements_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drain the feed through the scoring stream and return the scored table."""
    feed, models = _tables(tables_dir)
    folder = output_dir(spark, "score_measurements_stream", out_dir)
    q = score_measurements_stream(spark, feed, spark.read.parquet(models), f"{folder}/scored", f"{folder}/_checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{folder}/scored")


def run_stream_series_profile(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    feed, _ = _tables(tables_dir)
    folder = output_dir(spark, "stream_series_profile", out_dir)
    stream_series_profile(spark, feed, f"{folder}/profile", f"{folder}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{folder}/profile")


def run_stream_drift_hourly(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    feed, models = _tables(tables_dir)
    folder = output_dir(spark, "stream_drift_hourly", out_dir)
    stream_drift_hourly(spark, feed, spark.read.parquet(models), f"{folder}/parts", f"{folder}/_checkpoint").awaitTermination()
    return write_table(read_drift_hourly(spark, f"{folder}/parts"), f"{folder}/hourly").drop("is_final")


def run_stream_score_current_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    feed, models = _tables(tables_dir)
    folder = output_dir(spark, "stream_score_current_model", out_dir)
    score_current_model_stream(spark, feed, models, f"{folder}/scored", f"{folder}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{folder}/scored")


# Expected-result SQL (DuckDB) for the final results of the streams over a drained
# feed: the same tables a batch job computes over all delivered rows.
SCORE_STREAM_SQL = IN_FORCE_COMPONENTS_SQL + """
SELECT measurement_id, any_value(series_id) AS series_id, any_value(model_id) AS model_id,
       CAST(min(component) FILTER (WHERE l = top) AS INTEGER) AS label,
       any_value(top) + ln(any_value(tot)) AS log_density,
       list(exp(l - top) / tot ORDER BY component) AS responsibilities
FROM lts GROUP BY measurement_id
"""

STREAM_SERIES_PROFILE_SQL = """
WITH m AS (SELECT DISTINCT measurement_id, series_id, value, measured_at FROM measurements)
SELECT series_id,
       count(*) FILTER (WHERE isfinite(value)) AS n_values,
       avg(value) FILTER (WHERE isfinite(value)) AS mean,
       stddev_pop(value) FILTER (WHERE isfinite(value)) AS std_pop,
       count(*) FILTER (WHERE value IS NULL OR NOT isfinite(value)) AS n_rejected,
       max(measured_at) AS last_measured_at
FROM m GROUP BY series_id
"""

STREAM_DRIFT_HOURLY_SQL = IN_FORCE_COMPONENTS_SQL + """,
per_row AS (
  SELECT measurement_id, any_value(series_id) AS series_id, any_value(measured_at) AS measured_at,
         any_value(top) + ln(any_value(tot)) AS logd,
         epoch_us(any_value(received_at)) - epoch_us(any_value(measured_at)) > 86400000000 AS late
  FROM lts GROUP BY measurement_id
)
SELECT series_id, to_timestamp(floor(epoch_us(measured_at) / 3600000000) * 3600) AS window_start,
       count(*) FILTER (WHERE NOT late) AS n_rows, count(*) FILTER (WHERE late) AS n_late,
       avg(logd) FILTER (WHERE NOT late) AS mean_log_density
FROM per_row GROUP BY ALL
"""
