"""Text files with one number per line, grouped in dataset folders.

The line table has one row per line: ``dataset`` (the folder a fit reads),
``file_name`` (the file's path), ``line_no`` (1-based) and ``line`` (the text
without its LF). :func:`read_value_files` builds it from files; the parsing
rules are in :mod:`normix.functions.parsing`.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from normix.functions.parsing import classify_line
from normix.session import broadcast_if_small, stored

BYTE_ORDER_MARK = "\ufeff".encode()


def read_value_files(spark: SparkSession, root: str) -> DataFrame:
    """Read all text files at or below ``root`` into the line table.

    Large files are read in splits by several tasks. A line's number is its
    place in its split plus the lines of the file's earlier splits, taken from
    a first scan that counts them. ``file_name`` is the path below ``root`` and
    ``dataset`` the folder part of it. Only LF ends a line, and nothing is cut
    from it: the reader drops a byte-order mark at a file's start, so a file
    whose lines are that much shorter than the file gets it back.
    """
    base = root.rstrip("/")
    # Ids rise by one from line to line within a split.
    lines = spark.read.option("recursiveFileLookup", True).text(base, lineSep="\n").select(
        F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.col("_metadata.file_size").alias("_size"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    counts = F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"), F.first("_size").alias("_size"), F.sum(F.octet_length("line") + 1).alias("_bytes")
    splits = stored(lines.groupBy("_path", "_split").agg(*counts))
    earlier = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    unread = F.col("_size") - F.sum("_bytes").over(Window.partitionBy("_path"))
    before = splits.select(
        "_path", "_split", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        # Without an LF at its end a file is one byte shorter than its lines.
        unread.isin(len(BYTE_ORDER_MARK) - 1, len(BYTE_ORDER_MARK)).alias("_marked"),
    )
    rel = F.regexp_extract(F.col("_path"), r"^.*?" + re.escape(base.split("://")[-1].removeprefix("file:")) + r"/(.*)$", 1)
    rel = F.when(rel == "", F.element_at(F.split("_path", "/"), -1)).otherwise(rel)  # root is the file itself
    numbered = lines.join(broadcast_if_small(before), ["_path", "_split"]).select(
        F.regexp_extract(rel, r"^(.*)/[^/]*$", 1).alias("dataset"), rel.alias("file_name"), (F.col("_id") + F.col("_shift") + 1).alias("line_no"), "line", "_marked"
    )
    mark = F.lit(BYTE_ORDER_MARK.decode())
    return numbered.withColumn("line", F.when(F.col("_marked") & (F.col("line_no") == 1), F.concat(mark, "line")).otherwise(F.col("line"))).drop("_marked")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``x`` and ``status`` to a line table."""
    x, status = classify_line(F.col("line"))
    return lines.select("dataset", "file_name", "line_no", x.alias("x"), status.alias("status"))
