"""Document quality from a text classifier and from where the document was found.

A naive Bayes classifier over binned counts of the text gives each document's
evidence. The share of good documents of every host, and of every path on it,
is estimated from the evidence of all its documents and drawn towards the level
above: a path with few documents takes its host's share, a host with few the
share of the whole corpus. How strongly is estimated too, from how much more
hosts (or paths) differ than chance would make them. A document's probability
joins its own evidence with its path's share.

Null texts count as empty. A null host or path is a host or path of its own.
Without labels of both kinds there is no evidence, and everything is kept. Rows
with equal ``doc_id`` are judged one by one.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from normix.llm.text_stats import labelled_shares, shares, text_counts
from normix.session import broadcast_if_small, output_dir, read_table, write_table

MAX_LABELLED = 20_000
BINS = 12
MIN_PROBABILITY = 0.5


def learn_evidence(rows: pd.DataFrame, good: np.ndarray) -> dict[str, tuple[list[float], list[float]]]:
    """For each column of ``rows``, bin limits and the log of how much likelier each bin is among good documents."""
    learned = {}
    for name in rows.columns if good.any() and not good.all() else []:
        values = rows[name].to_numpy()
        limits = np.unique(np.concatenate([np.quantile(values[kind], np.linspace(0, 1, BINS // 2 + 1)[1:-1]) for kind in (good, ~good)]))
        bins = np.searchsorted(limits, values)
        ratio = [(np.bincount(bins[kind], minlength=len(limits) + 1) + 0.5) / (kind.sum() + 0.5 * (len(limits) + 1)) for kind in (good, ~good)]
        learned[name] = limits.tolist(), np.log(ratio[0] / ratio[1]).tolist()
    return learned


def evidence(learned: dict[str, tuple[list[float], list[float]]], features: dict[str, Column]) -> Column:
    """The sum of what a document's bins say, as log odds."""

    def binned(name: str, limits: list[float], weights: list[float]) -> Column:
        found = F.lit(weights[-1])
        for limit, weight in zip(reversed(limits), reversed(weights[:-1])):
            found = F.when(features[name] <= limit, weight).otherwise(found)
        return found

    return reduce(add, (binned(name, *parts) for name, parts in learned.items()), F.lit(0.0))


def _probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _log_odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def _strength(groups: DataFrame, parent: str) -> float:
    """How many documents the share of the level above is worth, by the method of moments.

    ``groups`` has ``n`` documents, ``good`` of them expected to be good, and
    the share ``parent`` of the level above.
    """
    chance = F.col(parent) * (1 - F.col(parent))
    row = groups.agg(
        F.sum((F.col("good") - F.col("n") * F.col(parent)) ** 2 / F.col("n")).alias("seen"), F.sum(chance).alias("chance"),
        F.sum(F.col("n") * chance).alias("scale"), F.count("*").alias("groups"),
    ).first()
    if not row.groups or row.scale - row.chance <= 0:
        return 1.0
    # E[seen] = chance + (sum of (n - 1) * chance) / (strength + 1)
    excess = max(row.seen - row.chance, 1e-3 * row.chance)
    return float(np.clip((row.scale - row.chance) / excess - 1, 1.0, 10_000.0))


def site_shares(scored: DataFrame, prior: float, folder: str) -> DataFrame:
    """The estimated share of good documents, ``share``, of each ``host`` and ``path`` in ``scored`` (with ``good``)."""
    paths = write_table(scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("good").alias("good")), f"{folder}/paths")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    top = F.greatest(F.lit(1e-3), F.least(F.lit(1 - 1e-3), F.lit(prior)))
    hosts = write_table(hosts.withColumn("above", top), f"{folder}/hosts")
    shrunk = lambda s: (F.col("good") + s * F.col("above")) / (F.col("n") + s)
    hosts = hosts.select(F.col("host").alias("of"), shrunk(_strength(hosts, "above")).alias("above"))
    paths = write_table(paths.join(hosts, F.col("host").eqNullSafe(F.col("of"))).drop("of"), f"{folder}/nested")
    return paths.select("host", "path", shrunk(_strength(paths, "above")).alias("share"))


def judge(docs: DataFrame, labels: DataFrame, folder: str, host: Column, path: Column, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``document`` (the row as it was), its text ``evidence``, its site's ``share``, its ``probability`` of being good, and ``kept``.

    The classifier learns from ``labels.quality`` of at most about
    ``max_labelled`` documents; sites are estimated from all documents.
    """
    known = labelled_shares(docs, labels, "quality", max_labelled)
    good = known["label"].to_numpy() == 1
    learned = learn_evidence(known.drop(columns=["doc_id", "label"]), good)
    prior = float((good.sum() + 1) / (len(good) + 2)) if learned else 0.5
    counted = docs.select(F.struct(*docs.columns).alias("document"), host.alias("host"), path.alias("path"), text_counts("text").alias("counts"))
    rows = counted.select("document", "host", "path", evidence(learned, shares("counts")).alias("evidence"))
    scored = rows.select("host", "path", _probability(F.col("evidence") + float(np.log(prior / (1 - prior)))).alias("good"))
    sites = write_table(site_shares(scored, prior, folder), f"{folder}/sites")
    sites = sites.select(F.col("host").alias("site_host"), F.col("path").alias("site_path"), "share")
    same = F.col("host").eqNullSafe(F.col("site_host")) & F.col("path").eqNullSafe(F.col("site_path"))
    rows = rows.join(broadcast_if_small(sites), same)
    rows = rows.withColumn("probability", _probability(F.col("evidence") + _log_odds(F.col("share"))))
    return rows.withColumn("kept", F.lit(not learned) | (F.col("probability") >= MIN_PROBABILITY))


def judge_by_source(docs: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """``judge`` with a document's source as its host, and its language there as the path."""
    return judge(docs, labels, folder, F.col("source"), F.col("lang"))


def keep_good(docs: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """The documents more likely good than not, all columns unchanged."""
    return judge_by_source(docs, labels, folder).where("kept").select("document.*")


def run_site_quality(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Judge the quality of every text of ``documents`` from ``labels`` and its source."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    judged = judge_by_source(docs, labels, output_dir(spark, "site_quality", out_dir))
    return judged.select("document.doc_id", "host", "path", "evidence", "share", "probability", "kept")
