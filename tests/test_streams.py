"""Streaming jobs: drained in two runs over a growing feed, then compared with SQL.

The feed is the measurement table split into files in arrival order; the
second run resumes from the first run's checkpoint after more files arrive,
so re-deliveries that span the restart must still be dropped.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from normix.streaming import jobs as J

from compare import assert_same_rows

N_FILES = 6


def _feed(tables_dir: str, folder: str):
    table = pq.read_table(os.path.join(tables_dir, "measurements.parquet"))
    table = table.take(pc.sort_indices(table, sort_keys=[("received_at", "ascending")]))
    step = -(-table.num_rows // N_FILES)
    chunks = [table.slice(i * step, step) for i in range(N_FILES)]
    os.makedirs(folder)

    def publish(parts):
        for i in parts:
            pq.write_table(chunks[i], os.path.join(folder, f"part-{i:03d}.parquet"))

    return publish


@pytest.fixture(params=["sf01", "odd"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def _two_runs(start, publish):
    publish(range(N_FILES // 2))
    for q in start():
        q.awaitTermination()
    publish(range(N_FILES // 2, N_FILES))
    for q in start():
        q.awaitTermination()


def test_score_stream_restart(spark, scratch, tables_dir, request):
    base = os.path.join(scratch, f"score-{request.node.callspec.id}")
    publish = _feed(tables_dir, f"{base}/feed")
    models = spark.read.parquet(os.path.join(tables_dir, "published_models.parquet"))

    def start():
        return [J.score_measurements_stream(spark, f"{base}/feed", models, f"{base}/sink", f"{base}/cp")]

    _two_runs(start, publish)
    result = spark.read.parquet(f"{base}/sink")
    assert_same_rows(result, tables_dir, J.SCORE_STREAM_SQL, ["measurement_id"], rel=1e-9, abs_=1e-12)


def test_profile_stream_restart(spark, scratch, tables_dir, request):
    base = os.path.join(scratch, f"profile-{request.node.callspec.id}")
    publish = _feed(tables_dir, f"{base}/feed")

    def start():
        return [J.stream_series_profile(spark, f"{base}/feed", f"{base}/profile", f"{base}/cp")]

    _two_runs(start, publish)
    result = spark.read.parquet(f"{base}/profile")
    assert_same_rows(result, tables_dir, J.STREAM_SERIES_PROFILE_SQL, ["series_id"], rel=1e-9, abs_=1e-12)


def test_drift_stream_counts_every_row_of_files_out_of_order(spark, scratch, tables_dir, request):
    base = os.path.join(scratch, f"drift-{request.node.callspec.id}")
    publish = _feed(tables_dir, f"{base}/feed")
    models = spark.read.parquet(os.path.join(tables_dir, "published_models.parquet"))
    for parts in ([N_FILES - 1, 1], [0, *range(2, N_FILES - 1)]):
        publish(parts)
        J.stream_drift_hourly(spark, f"{base}/feed", models, f"{base}/out", f"{base}/cp").awaitTermination()
    result = J.read_drift_hourly(spark, f"{base}/out", order_slack_seconds=30 * 86400)
    assert_same_rows(result.drop("is_final"), tables_dir, J.STREAM_DRIFT_HOURLY_SQL, ["series_id", "window_start"], rel=1e-9, abs_=1e-12)
    newest = spark.read.parquet(f"{base}/out").agg(F.max("last_received_at")).first()[0]
    marks = {(r.window_start + dt.timedelta(days=31, hours=1) <= newest, r.is_final) for r in result.collect()}
    assert marks == {(True, True), (False, False)}


def test_current_model_stream_uses_newest_version(spark, scratch, sf01):
    base = os.path.join(scratch, "current")
    publish = _feed(sf01, f"{base}/feed")
    models = spark.read.parquet(os.path.join(sf01, "published_models.parquet"))
    early = models.where("version = 1")
    early.write.parquet(f"{base}/models")
    publish([0])
    J.score_current_model_stream(spark, f"{base}/feed", f"{base}/models", f"{base}/sink", f"{base}/cp").awaitTermination()
    models.where("version > 1").write.mode("append").parquet(f"{base}/models")
    publish(range(1, N_FILES))
    J.score_current_model_stream(spark, f"{base}/feed", f"{base}/models", f"{base}/sink", f"{base}/cp").awaitTermination()
    out = spark.read.parquet(f"{base}/sink")
    first = out.where("batch_id = 0").select("version").distinct().collect()
    assert [r.version for r in first] == [1]
    later = out.where("batch_id > 0")
    newest = models.groupBy("series_id").agg({"version": "max"}).withColumnRenamed("max(version)", "newest")
    mismatched = later.join(newest, "series_id").where("version <> newest").count()
    assert later.count() > 0 and mismatched == 0
    assert out.count() == out.select("measurement_id").distinct().count()
