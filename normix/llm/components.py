"""Connected components of a large graph given as a table of links."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normix.session import write_table


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """The smallest node that each linked node reaches, as ``node`` and ``component``.

    ``links`` has the columns ``a`` and ``b``; nodes without a link to another
    node don't appear. Each round links every node's larger neighbours, then
    its smaller ones, to the smallest of them, which leaves one star per
    component after a number of rounds that grows with the logarithm of the
    longest path. Rounds are written below ``folder``.
    """
    pairs = links.where(F.col("a") != F.col("b"))
    links = write_table(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{folder}/links-0")
    state = None
    for i in count(1):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        smaller = links.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = write_table(smaller.unionByName(least.withColumnRenamed("least", "b")).distinct(), f"{folder}/links-{i}")
        before, state = state, links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
