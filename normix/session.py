"""Session-level helpers: where jobs write, and how small sides are broadcast.

Jobs never invent storage locations. Durable intermediate tables and job outputs
go under the folder the cluster names in ``spark.checkpoint.dir`` (a shared file
system on a real cluster), unless the caller passes an explicit output folder.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Row bound for a lookup-sized side (parameter sets, model versions, group
# maps) to be broadcast to every task. Beyond it the join falls back to a
# shuffle join, which adaptive execution can split on skewed keys.
BROADCAST_MAX_ROWS = 2_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, or raise if none is set."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a shared folder "
            "before running jobs that write intermediate or output tables"
        )
    return root.rstrip("/")


def output_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """Folder for a job's output tables: the caller's, or a new one per run."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{checkpoint_root(spark)}/normix-out/{job}-{uuid.uuid4().hex[:12]}"


def durable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and keep it cached.

    The reliable checkpoint cuts lineage, so a lost executor re-reads its
    partitions from shared storage instead of repeating the upstream shuffles;
    the cache keeps repeated passes (such as EM iterations) off the disk.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True).persist()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder: for a small result of a large scan that is read more than once."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it under ``max_rows``.

    The count gives a proven size bound; a larger side is left to the planner's
    shuffle join instead. Pass a table or a :func:`stored` result, since a plan
    over large data would run once more for the count.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_if_written(spark: SparkSession, path: str, kind: str = "parquet", schema: str | None = None) -> DataFrame | None:
    """The table at ``path``, or None if nothing was written there yet."""
    try:
        return spark.read.load(path, format=kind, schema=schema)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table.

    Reading the result back cuts the lineage: later actions read the stored
    files instead of recomputing the job.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
