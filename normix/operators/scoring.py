"""Scoring measurements under published mixtures.

Every scoring job follows one plan: distinct finite measurements, an as-of
broadcast join to the model version in force, then per-row log-space scores
computed from scalar columns. Nothing leaves the JVM and the only shuffle is
the deduplication of the feed (plus a partially aggregated one where the job
groups its output).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normix.functions.mixture import (
    LogScores,
    argmax_label,
    mean_col,
    responsibilities_array,
    std_col,
    weight_col,
    weighted_density,
    with_log_scores,
)
from normix.operators.models import attach_model_in_force, component_slots, published_versions
from normix.sources.tables import finite_values


@dataclass(frozen=True)
class Scored:
    """Rows with their model's wide parameters and log-space score columns."""

    df: DataFrame
    slots: int
    scores: LogScores

    def label(self) -> Column:
        terms = [F.col(t) for t in self.scores.terms]
        return argmax_label(terms, F.col(self.scores.top))

    def max_resp(self) -> Column:
        # The winning component's shifted term is exp(0) = 1.
        return F.lit(1.0) / F.col(self.scores.total)

    def log_density(self) -> Column:
        return F.col(self.scores.log_density)

    def responsibilities(self) -> Column:
        return responsibilities_array(self.scores, F.col("k"))

    def densities(self, x: str = "value") -> Column:
        arr = F.array(
            *[
                weighted_density(F.col(x), F.col(mean_col(j)), F.col(std_col(j)), F.col(weight_col(j)))
                for j in range(self.slots)
            ]
        )
        return F.slice(arr, 1, F.col("k"))

    def min_z(self, x: str = "value") -> Column:
        zs = [F.abs(F.col(x) - F.col(mean_col(j))) / F.col(std_col(j)) for j in range(self.slots)]
        return zs[0] if len(zs) == 1 else F.least(*zs)


def score_rows(rows: DataFrame, slots: int, x: str = "value") -> Scored:
    """Add log-space scores to rows that already carry wide parameters and ``k``."""
    df, scores = with_log_scores(rows, x, slots)
    return Scored(df, slots, scores)


def score_in_force(measurements: DataFrame, published_models: DataFrame, at: str = "measured_at") -> Scored:
    """Distinct finite measurements scored under the version in force at ``at``."""
    slots = component_slots(published_models)
    versions = published_versions(published_models, slots)
    rows = finite_values(measurements, columns=("series_id", "value", at))
    return score_rows(attach_model_in_force(rows, versions, at=at), slots)
