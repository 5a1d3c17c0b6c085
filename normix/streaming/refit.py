"""Watching a stream of measurements for drift, and refitting the models that no longer hold.

An hour of a series drifts if its measurements' mean log density under the
model in force lies well below what the model's own spread would give. After a
day of drifting hours under one model the series is refitted from it, on all its
measurements so far, and later hours are scored under the new model. Where a
refit fails the model stays in force. Either way the count starts anew.

Each micro-batch stores its rows, the hourly sums of their log densities, and
the refits that it leads to, all below its own ``batch_id``. A batch that is
replayed after a stop overwrites what it had written, so no refit is lost or
made twice. Sums are kept per model: a refit scores only its own series' later
rows anew. The refits that a batch leads to follow one another within a series,
so each series is taken through all of its refits in one task. Only series with
more rows than a task should hold are refitted in rounds, all together.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from normix.functions.mixture import is_finite
from normix.operators.em import LOCAL_MAX_ROWS, MAX_ITER
from normix.operators.models import attach_model_in_force, component_slots, published_versions
from normix.operators.paramsets import STATUS_OK, check_sets
from normix.operators.scoring import score_rows
from normix.plans.fit_from_params import DEFAULT_TOL, fit_from_sets
from normix.session import broadcast_if_small, output_dir, read_if_written, read_table, stored
from normix.streaming.drift_local import make_follower
from normix.streaming.jobs import LATE_SECONDS, ORDER_SLACK_SECONDS, measurement_stream, start

HOURS_OF_DRIFT = 24
# How far an hour's mean log density may lie below the model's own level.
TOLERANCE = 2.0
# A refit wins over a published version that starts at the same time.
REFIT_VERSION = 1 << 30

SCHEMAS = {
    "rows": "measurement_id BIGINT, series_id BIGINT, value DOUBLE, measured_at TIMESTAMP, received_at TIMESTAMP",
    "hours": "series_id BIGINT, hour TIMESTAMP, model_id BIGINT, n BIGINT, total DOUBLE",
    "refits": "series_id BIGINT, valid_from TIMESTAMP, component INT, mean DOUBLE, std DOUBLE, weight DOUBLE, "
    "n_iter INT, n_rows BIGINT, log_likelihood DOUBLE, converged BOOLEAN",
}
REFIT_COLUMNS = [field.split()[0] for field in SCHEMAS["refits"].split(", ")]


def _hours_later(time: str, hours: int) -> Column:
    return F.col(time) + F.expr(f"INTERVAL {hours} HOURS")


class DriftWatch:
    """The stored state of one watch: rows, hourly sums and refits below ``out``."""

    def __init__(self, spark: SparkSession, published_models: DataFrame, series: DataFrame, out: str, local_max_rows: int = LOCAL_MAX_ROWS):
        self.spark, self.series, self.out, self.local_max_rows = spark, series, out, local_max_rows
        self.published = published_models.select("model_id", "series_id", "version", "valid_from", "component", "mean", "std", "weight")
        self.slots = component_slots(published_models)

    def read(self, table: str, batch_id: int | None = None, step: int = 0) -> DataFrame:
        """What was stored before a step of a batch, or all."""
        found = read_if_written(self.spark, f"{self.out}/{table}")
        if found is None:
            return self.spark.createDataFrame([], SCHEMAS[table] + ", batch_id INT, step INT")
        return found if batch_id is None else found.where((F.col("batch_id") < batch_id) | (F.col("batch_id") == batch_id) & (F.col("step") < step))

    def _write(self, df: DataFrame, table: str, batch_id: int, step: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.out}/{table}/batch_id={batch_id}/step={step}")

    def _models(self, refits: DataFrame) -> DataFrame:
        """The components of all published models and successful refits."""
        model_id = F.xxhash64(F.lit("refit"), "series_id", "valid_from")
        made = refits.where("component IS NOT NULL").select(
            model_id.alias("model_id"), "series_id", F.lit(REFIT_VERSION).alias("version"), "valid_from", "component", "mean", "std", "weight"
        )
        return self.published.unionByName(made)

    def _sums(self, rows: DataFrame, models: DataFrame) -> DataFrame:
        """Hourly sums of the rows' log densities under the model in force when the hour began."""
        hour = F.timestamp_seconds(F.floor(F.unix_timestamp("measured_at") / 3600) * 3600)
        s = score_rows(attach_model_in_force(rows.withColumn("hour", hour), published_versions(models, self.slots), at="hour"), self.slots)
        return s.df.groupBy("series_id", "hour", "model_id").agg(F.count("*").alias("n"), F.sum(s.log_density()).alias("total"))

    def _due(self, hours: DataFrame, refits: DataFrame, models: DataFrame, until: Column | None) -> DataFrame:
        """Per series that has drifted for a day: the model it did so under, and when a refit would take over."""
        level = models.groupBy(F.col("model_id").alias("in_force")).agg((F.sum(F.col("weight") * F.log(F.col("weight") / F.col("std"))) - TOLERANCE).alias("level"))
        versions = published_versions(models, self.slots).select(F.col("model_id").alias("in_force"), "series_id", "version", "valid_from", "valid_to")
        sums = hours.groupBy("series_id", "hour", "model_id").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        judged = attach_model_in_force(sums, versions, at="hour").where("model_id = in_force").join(broadcast_if_small(stored(level)), "in_force")
        done = refits.groupBy("series_id").agg(F.max("valid_from").alias("done"))
        judged = judged.join(done, "series_id", "left").where("done IS NULL OR hour >= done")
        if until is not None:
            judged = judged.where(_hours_later("hour", 1) <= until)
        in_order = Window.partitionBy("series_id").orderBy("hour")
        drifts = F.col("total") / F.col("n") < F.col("level")
        judged = judged.withColumn("drifts", drifts).withColumn("breaks", (~drifts | (F.lag("model_id", 1, 0).over(in_order) != F.col("model_id"))).cast("int"))
        judged = judged.withColumn("stretch", F.sum("breaks").over(in_order)).where("drifts")
        since = F.min("hour").over(Window.partitionBy("series_id", "stretch"))
        long_enough = judged.withColumn("since", since).where(F.col("hour") >= _hours_later("since", HOURS_OF_DRIFT - 1))
        first = long_enough.groupBy("series_id").agg(F.min(F.struct("hour", "model_id")).alias("at"))
        return stored(first.select("series_id", F.col("at.model_id").alias("model_id"), _hours_later("at.hour", 1).alias("valid_from")))

    def _refit(self, due: DataFrame, rows: DataFrame, models: DataFrame) -> DataFrame:
        """A row per component of each refit; one without a component where it failed."""
        sets = models.join(due.select("model_id"), "model_id").select("series_id", F.lit(0).alias("t0"), "component", "mean", "std", "weight")
        known = rows.join(broadcast_if_small(due), "series_id").where("measured_at < valid_from")
        fit = fit_from_sets(known, self.series, stored(sets), reject_non_finite=False, require_k_distinct=True)
        return due.drop("model_id").join(fit.components, "series_id", "left").select(*REFIT_COLUMNS)

    def _refit_in_tasks(self, due: DataFrame, rows: DataFrame, models: DataFrame, refits: DataFrame, until: Column | None) -> DataFrame:
        """As :meth:`_refit`, with all refits that follow the first one of each series."""
        usable = check_sets(models, ["model_id"]).select("model_id", (F.col("status") == STATUS_OK).alias("usable"))
        done = refits.groupBy("series_id").agg(F.unix_micros(F.max("valid_from")).alias("done"))
        tol = self.series.select("series_id", F.col("tol").cast("double").alias("tol"))
        versions = published_versions(models, self.slots).join(usable, "model_id").join(due.select("series_id"), "series_id", "left_semi")
        versions = versions.join(done, "series_id", "left").join(tol, "series_id", "left").select(
            *(c for c in versions.columns if c not in ("model_id", "valid_from", "valid_to")),
            F.unix_micros("valid_from").alias("begin"),
            F.coalesce("tol", F.lit(DEFAULT_TOL)).alias("tol"),
            F.coalesce("done", F.lit(0)).alias("since"),
            F.lit(float("inf")).alias("until") if until is None else F.unix_micros(until).cast("double").alias("until"),
        )
        known = rows.join(broadcast_if_small(due.select("series_id")), "series_id").select("series_id", F.unix_micros("measured_at").alias("at"), "value")
        schema = SCHEMAS["refits"].replace("valid_from TIMESTAMP", "end BIGINT")
        follow = make_follower(self.slots, MAX_ITER, HOURS_OF_DRIFT, TOLERANCE)
        made = known.groupBy("series_id").cogroup(versions.groupBy("series_id")).applyInPandas(follow, schema)
        return made.withColumn("valid_from", F.timestamp_micros("end")).select(*REFIT_COLUMNS)

    def settle(self, batch_id: int, step: int, until: Column | None) -> None:
        """Make the refits that the hours ending by ``until`` call for, or all hours without it."""
        for step in count(step):
            refits, rows = self.read("refits", batch_id, step), self.read("rows", batch_id, step)
            models = self._models(refits)
            due = self._due(self.read("hours", batch_id, step), refits, models, until)
            if due.isEmpty():
                return
            sizes = rows.join(broadcast_if_small(due), "series_id").groupBy("series_id").agg(F.count("*").alias("n"))
            large = stored(due.join(sizes.where(F.col("n") > self.local_max_rows), "series_id").select(*due.columns))
            small = due.join(large, "series_id", "left_anti")
            found = self._refit_in_tasks(stored(small), rows, models, refits, until)
            if not large.isEmpty():
                found = found.unionByName(self._refit(large, rows, models))
            self._write(found, "refits", batch_id, step)
            made = self.read("refits", batch_id, step + 1)
            new = made.where((F.col("batch_id") == batch_id) & (F.col("step") == step) & (F.col("component") == 0)).select("series_id", F.col("valid_from").alias("since"))
            new = stored(new)
            first = new.groupBy("series_id").agg(F.min("since").alias("since"))
            later = rows.join(broadcast_if_small(first), "series_id").where("measured_at >= since")
            models = self._models(made)
            own = models.join(new, (models.series_id == new.series_id) & (models.valid_from == new.since), "left_semi").where(F.col("version") == REFIT_VERSION)
            sums = self._sums(later.drop("since"), models).join(broadcast_if_small(stored(own.select("model_id").distinct())), "model_id", "left_semi")
            self._write(sums.select("series_id", "hour", "model_id", "n", "total"), "hours", batch_id, step)

    def take(self, batch: DataFrame, batch_id: int) -> None:
        """Store a micro-batch and make the refits that the hours settled by now call for."""
        self._write(batch.select(*(f.split()[0] for f in SCHEMAS["rows"].split(", "))), "rows", batch_id, 0)
        own = self.read("rows").where(F.col("batch_id") == batch_id)
        self._write(self._sums(own.drop("batch_id", "step"), self._models(self.read("refits", batch_id))), "hours", batch_id, 0)
        newest = self.read("rows", batch_id, 1).agg(F.max("received_at")).first()[0]
        if newest is not None:
            self.settle(batch_id, 1, F.lit(newest) - F.expr(f"INTERVAL {LATE_SECONDS + ORDER_SLACK_SECONDS} SECONDS"))

    def finish(self) -> None:
        """Judge all hours so far, the newest too: for a stream that has ended."""
        last = self.read("hours").agg(F.max(F.struct("batch_id", "step")).alias("last")).first().last
        if last:
            self.settle(last.batch_id, last.step + 1, None)

    def refits(self) -> DataFrame:
        """All refits so far, one row per component."""
        return self.read("refits").where("component IS NOT NULL").select(*REFIT_COLUMNS)


def watch_for_drift(spark: SparkSession, feed_path: str, watch: DriftWatch, checkpoint: str, trigger: dict | None = None, files_per_batch: int | None = None) -> StreamingQuery:
    """Start the stream that feeds ``watch``; measurements delivered over a day late are left out."""
    late = (F.unix_micros("received_at") - F.unix_micros("measured_at")) > LATE_SECONDS * 1_000_000
    rows = measurement_stream(spark, feed_path, files_per_batch).where(F.col("value").isNotNull() & is_finite(F.col("value")) & ~late)
    return start(rows.dropDuplicates(["measurement_id"]).writeStream.foreachBatch(watch.take), spark, checkpoint, trigger)


def run_fit_series_streaming_refit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drain the feed, judge its last hours too, and return all refits."""
    folder = output_dir(spark, "fit_series_streaming_refit", out_dir)
    watch = DriftWatch(spark, read_table(spark, tables_dir, "published_models"), read_table(spark, tables_dir, "series"), folder)
    watch_for_drift(spark, f"{tables_dir.rstrip('/')}/measurements.parquet", watch, f"{folder}/_checkpoint").awaitTermination()
    watch.finish()
    return watch.refits()
