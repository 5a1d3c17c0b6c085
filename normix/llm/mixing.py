"""Sampling documents so that sources, languages and topics take their target shares of the tokens.

Documents are counted in cells of source, language and topic. Iterative
proportional fitting rakes the cells' token weights to one set of target shares
after another until all hold. The weight that a cell should have, over what it
has, says how often its documents are written: the whole part of it, and once
more with the rest as probability.

Targets are shares by name, or flatten the shares found: a group's target is
then its share to the power ``flatness``, scaled to sum to 1. Null sources, languages and topics are groups
of their own. Null and empty texts have no tokens and take the weight of their
cell; in a corpus without tokens everything is kept. Rows with equal columns
are written equally often.
"""

from __future__ import annotations

import warnings
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from normix.session import broadcast_if_small, output_dir, read_table, write_table

FLATNESS = {"source": 0.7, "lang": 0.8, "topic": 0.9}
SWEEPS = 100
TOLERANCE = 1e-3
SEED = 17
Targets = float | dict[str | None, float]

# The first that a text matches is its topic.
TOPICS = {
    "legal": r"(?i)\blicen[sc]ed?\b|copyright",
    "contact": r"[\w.]+@\w+\.\w+",
    "listing": r" \| \S+ \| ",
}


def topic(text: Column) -> Column:
    """What kind of text a document is, by the patterns of ``TOPICS``."""
    return reduce(lambda found, kind: F.when(text.rlike(TOPICS[kind]), kind).otherwise(found), reversed(TOPICS), F.lit("prose"))


def token_estimate(text: Column) -> Column:
    """About how many tokens a text has: one per four characters."""
    return F.ceil(F.coalesce(F.length(text), F.lit(0)) / 4)


def _targets(groups: DataFrame, wanted: Targets) -> DataFrame:
    """The ``target`` of each ``group`` (with its ``weight``), as a share before scaling."""
    if not isinstance(wanted, dict):
        return groups.select("group", (F.col("weight") ** wanted).alias("target"))
    named = groups.sparkSession.createDataFrame(list(wanted.items()), "name string, share double")
    groups = groups.join(F.broadcast(named), F.col("group").eqNullSafe(F.col("name")), "left")
    others = groups.where("share IS NULL").agg(F.sum("weight")).first()[0] or 1.0
    rest = max(0.0, 1 - sum(wanted.values()))
    return groups.select("group", F.coalesce("share", F.col("weight") * (rest / others)).alias("target"))


def rake(cells: DataFrame, targets: dict[str, Targets], folder: str, sweeps: int = SWEEPS, tolerance: float = TOLERANCE) -> DataFrame:
    """Add to ``cells`` (the columns of ``targets``, ``tokens``) the ``weight`` in tokens that meets all target shares.

    A column's targets are a power that flattens the shares found, or shares by
    name, where groups not named divide the rest as found. Ends when no group is
    off its target by more than ``tolerance`` of it, or after ``sweeps`` sweeps:
    a warning then says how far targets that contradict each other are missed.
    """
    cells = write_table(cells.where("tokens > 0").withColumn("weight", F.col("tokens").cast("double")), f"{folder}/cells")
    total = cells.agg(F.sum("weight")).first()[0] or 0.0
    tables = {}
    for name, wanted in targets.items():
        groups = _targets(cells.groupBy(F.col(name).alias("group")).agg(F.sum("weight").alias("weight")), wanted)
        scale = groups.agg(F.sum("target")).first()[0] or 1.0
        tables[name] = write_table(groups.withColumn("target", F.col("target") * total / scale), f"{folder}/target-{name}")
    worst = 0.0
    for sweep in range(sweeps):
        off = []
        for name, target in tables.items():
            now = cells.groupBy(F.col(name).alias("of")).agg(F.sum("weight").alias("now"))
            factor = target.join(now, F.col("group").eqNullSafe(F.col("of"))).select("group", F.when(F.col("now") > 0, F.col("target") / F.col("now")).otherwise(1.0).alias("factor"))
            cells = cells.join(factor, F.col(name).eqNullSafe(F.col("group"))).withColumn("weight", F.col("weight") * F.col("factor"))
            cells = cells.withColumn(f"off_{name}", F.abs(F.col("factor") - 1)).drop("group", "factor")
            off.append(f"off_{name}")
        cells = write_table(cells, f"{folder}/sweep-{sweep}")
        worst = cells.agg(F.max(F.greatest(*off, F.lit(0.0)))).first()[0] or 0.0
        cells = cells.drop(*off)
        if worst <= tolerance:
            break
    else:
        warnings.warn(f"after {sweeps} sweeps a share is still {worst:.1%} off its target", stacklevel=2)
    return cells


def mix(docs: DataFrame, folder: str, targets: dict[str, Targets] = FLATNESS, seed: int = SEED) -> DataFrame:
    """``document`` (the row as it was), ``topic``, ``tokens``, ``weight`` and ``copies``.

    ``weight`` is how often the targets want the document read: below 1 in a
    cell that has more tokens than it should, above 1 in one that has fewer.
    ``copies`` is the whole number drawn for it, with ``weight`` as its mean.
    """
    document = F.struct(*docs.columns).alias("document")
    rows = docs.select(document, F.col("source").alias("in_source"), F.col("lang").alias("in_lang"), topic(F.col("text")).alias("topic"), token_estimate(F.col("text")).alias("tokens"))
    names = {"source": "in_source", "lang": "in_lang", "topic": "topic"}
    cells = rows.groupBy(*(F.col(c).alias(k) for k, c in names.items())).agg(F.sum("tokens").alias("tokens"))
    ratio = rake(cells, targets, folder).select(*(F.col(k).alias(f"cell_{k}") for k in names), (F.col("weight") / F.col("tokens")).alias("weight"))
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"cell_{k}")) for k, c in names.items()))
    rows = rows.join(broadcast_if_small(ratio), same, "left").withColumn("weight", F.coalesce("weight", F.lit(1.0)))
    draw = F.pmod(F.xxhash64(F.lit(seed), "document.doc_id", "document.text"), F.lit(1 << 40)) / (1 << 40)
    whole = F.floor("weight")
    copies = (whole + (draw < F.col("weight") - whole).cast("int")).cast("int")
    return rows.select("document", "topic", "tokens", "weight", copies.alias("copies"))


def sample_mixture(docs: DataFrame, folder: str, targets: dict[str, Targets] = FLATNESS) -> DataFrame:
    """The mixture itself: each document as often as it was drawn, all columns unchanged."""
    drawn = mix(docs, folder, targets).where("copies > 0")
    return drawn.select("document", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("document.*")


def run_mix_sources(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Draw a mixture from the whole ``documents`` table; every document is listed with its copies."""
    mixed = mix(read_table(spark, tables_dir, "documents"), output_dir(spark, "mix_sources", out_dir))
    return mixed.select("document.doc_id", "document.source", "document.lang", "topic", "tokens", "weight", "copies")
