"""Keep-or-reject rules for documents, learned as a short ordered list anyone can read.

Each rule is a conjunction of thresholds on counts of the text. Rules are found
one after another: a rule grows by the condition that best singles out poor
documents among those no earlier rule rejects, is pruned on documents it wasn't
grown on, and stays if it is right often enough. The list becomes one Spark
conditional expression, tried in order; what no rule rejects is kept.

Null texts have no words, fail the base check and are rejected. Without labels,
or with one label only, the list is empty and only the base check counts. Rows
with equal ``doc_id`` are judged one by one.
"""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from normix.llm.text_stats import labelled_shares, shares, text_counts
from normix.session import read_table

MAX_LABELLED = 20_000
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        values = rows[self.feature].to_numpy()
        return values > self.threshold if self.above else values <= self.threshold

    def column(self, features: dict[str, Column]) -> Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = list[Condition]


def _covered(rule: Rule, rows: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([c.holds(rows) for c in rule], initial=True) & np.ones(len(rows), bool)


def _grow(rows: pd.DataFrame, poor: np.ndarray, candidates: list[Condition], longest: int) -> Rule:
    """Add the condition with the largest information gain until only poor documents are left."""
    rule, inside = [], np.ones(len(rows), bool)
    while len(rule) < longest and (inside & ~poor).any():
        before = np.log2((inside & poor).sum() / inside.sum())
        best, gain = None, 0.0
        for condition in candidates:
            now = inside & condition.holds(rows)
            hits = (now & poor).sum()
            if hits and (g := hits * (np.log2(hits / now.sum()) - before)) > gain + 1e-9:
                best, gain = condition, g
        if best is None:
            break
        rule.append(best)
        inside &= best.holds(rows)
    return rule


def learn_rules(rows: pd.DataFrame, poor: np.ndarray, max_rules: int = 12, longest: int = 3, min_precision: float = 0.97) -> list[Rule]:
    """Rules that reject documents marked ``poor``, from the columns of ``rows``; every third row prunes and tests."""
    if not len(rows) or poor.all() or not poor.any():
        return []

    def apart(name: str) -> float:
        """How far apart the two kinds lie, in spreads: of equally good conditions, the clearest is taken."""
        return abs(rows[name][poor].mean() - rows[name][~poor].mean()) / (rows[name][poor].std(ddof=0) + rows[name][~poor].std(ddof=0) + 1e-12)

    candidates = [
        Condition(name, above, float(t))
        for name in sorted(rows.columns, key=apart, reverse=True) for t in np.unique(np.quantile(rows[name], np.linspace(0, 1, 65)[1:-1])) for above in (True, False)
    ]
    left, rules, tests = np.ones(len(rows), bool), [], np.arange(len(rows)) % 3 == 2
    while len(rules) < max_rules and (left & ~tests & poor).any():
        rule = _grow(rows[left & ~tests], poor[left & ~tests], candidates, longest)
        held, held_poor = rows[left & tests], poor[left & tests]

        def worth(part: Rule) -> float:
            inside = _covered(part, held)
            return ((inside & held_poor).sum() + 1) / (inside.sum() + 2) if inside.any() else 0.0

        rule = max((rule[:n] for n in range(len(rule), 0, -1)), key=worth, default=[])
        inside = _covered(rule, rows) & left
        if not rule or (inside & poor).sum() < min_precision * inside.sum() or worth(rule) < 0.6:  # two right of two, at least
            break
        rules.append(rule)
        left &= ~inside
    return rules


def rejecting_rule(rules: list[Rule], features: dict[str, Column]) -> Column:
    """The first rule that holds, written out; null if none does."""
    found = F.lit(None).cast("string")
    for rule in reversed(rules):
        found = F.when(reduce(and_, (c.column(features) for c in rule)), " and ".join(map(str, rule))).otherwise(found)
    return found


def judge(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``document`` (the row as it was), its ``counts``, ``base_failed``, the ``rule`` that rejects it, and ``kept``.

    Rules are learned from ``labels.quality`` of at most about ``max_labelled`` documents.
    """
    known = labelled_shares(docs, labels, "quality", max_labelled)
    known = known[(known["words"] >= MIN_WORDS) & (100 * known["repeat_share"] <= MAX_REPEAT_PERCENT)]  # the base check has the rest
    rules = learn_rules(known.drop(columns=["doc_id", "label"]), known["label"].to_numpy() == 0)
    rows = docs.select(F.struct(*docs.columns).alias("document"), text_counts("text").alias("counts"))
    few = F.col("counts.n_words") < MIN_WORDS
    failed = few | (100 * F.col("counts.n_repeat_words") > MAX_REPEAT_PERCENT * F.col("counts.n_words"))
    rows = rows.select("*", failed.alias("base_failed"), rejecting_rule(rules, shares("counts")).alias("rule"))
    return rows.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def keep_by_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the rules keep, all columns unchanged."""
    return judge(docs, labels).where("kept").select("document.*")


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every text of ``documents`` by rules learned from ``labels``."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judge(docs, labels).select("document.doc_id", *(f"counts.{c}" for c in counts), "base_failed", "kept", "rule")
