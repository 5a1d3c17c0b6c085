"""Running sums over groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from normix.session import broadcast_if_small, stored


def sum_before(rows: DataFrame, group: str, order: list[str], amounts: dict[str, str]) -> DataFrame:
    """Add, for each of ``amounts`` (column to name), its sum over the group's earlier rows, and over the whole group as ``<name>_all``.

    Rows are sorted across tasks, so a large group is cut into chunks: a sum is
    that of the row's own chunk plus those of the group's earlier chunks.
    ``order`` must tell any two rows of a group apart.
    """
    rows = stored(rows.repartitionByRange(group, *order).withColumn("_chunk", F.spark_partition_id()))
    earlier = lambda *keys: Window.partitionBy(group, *keys).rowsBetween(Window.unboundedPreceding, -1)
    chunks = rows.groupBy(group, "_chunk").agg(*(F.sum(c).alias(c) for c in amounts))
    before = [F.coalesce(F.sum(c).over(earlier().orderBy("_chunk")), F.lit(0)).alias(f"_{n}") for c, n in amounts.items()]
    total = [F.sum(c).over(Window.partitionBy(group)).alias(f"{n}_all") for c, n in amounts.items()]
    chunks = broadcast_if_small(stored(chunks.select(group, "_chunk", *before, *total)))
    inside = earlier("_chunk").orderBy(*order)
    own = {n: F.coalesce(F.sum(c).over(inside), F.lit(0)) for c, n in amounts.items()}
    summed = rows.withColumns(own).join(chunks, [group, "_chunk"])
    return summed.withColumns({n: F.col(n) + F.col(f"_{n}") for n in amounts.values()}).drop("_chunk", *(f"_{n}" for n in amounts.values()))
