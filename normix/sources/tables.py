"""Reading the observation tables and cleaning the measurement feed.

The measurement feed repeats whole rows when a gateway re-delivers them; rows
with the same ``measurement_id`` are identical copies. Every statistic works on
one row per ``measurement_id``; the deduplication is one hash shuffle on that
id (evenly spread, so a hot series does not concentrate in one task), with
map-side pre-aggregation that already drops copies inside each input split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from normix.functions.mixture import is_finite
from normix.session import read_table

MEASUREMENT_COLUMNS = ("measurement_id", "series_id", "value", "measured_at", "received_at")


def load(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``tables_dir``."""
    return [read_table(spark, tables_dir, n) for n in names]


def distinct_measurements(measurements: DataFrame, columns=("measurement_id", "series_id", "value", "measured_at")) -> DataFrame:
    """One row per ``measurement_id``, keeping only ``columns``.

    Projecting first means the scan reads and the shuffle carries only the
    columns a job uses.
    """
    cols = list(dict.fromkeys(["measurement_id", *columns]))
    return measurements.select(*cols).dropDuplicates(["measurement_id"])


def non_null_values(measurements: DataFrame, **kw) -> DataFrame:
    """Distinct measurements whose ``value`` is not NULL (NaN and infinities kept)."""
    return distinct_measurements(measurements, **kw).where(F.col("value").isNotNull())


def finite_values(measurements: DataFrame, **kw) -> DataFrame:
    """Distinct measurements whose ``value`` is a finite number."""
    return non_null_values(measurements, **kw).where(is_finite(F.col("value")))
