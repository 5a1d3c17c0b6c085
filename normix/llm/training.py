"""Choosing labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """The fold of a document when ``folds`` of them are made from a checksum of its ``doc_id``; null without one."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def bounded(rows: DataFrame, max_rows: int) -> DataFrame:
    """About ``max_rows`` of ``rows``, or all if there are fewer, chosen by a hash of ``doc_id``."""
    part = min(1.0, max_rows / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < round(part * 1_000_000))
