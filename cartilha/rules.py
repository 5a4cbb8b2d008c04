"""Business rules: the literacy cut-off score and the status labels used by each table."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import when

from cartilha.functions.numbers import nan_to_null

CUTOFF = 743.0
LOWEST_SCORE = 0.0
HIGHEST_SCORE = 1000.0


@dataclass(frozen=True)
class StatusRule:
    """Status labels for scores that meet the cut-off, fall below it, or are missing.

    If ``no_data`` is not set, missing scores get the ``below`` label.
    """

    met: str
    below: str
    no_data: str | None = None
    cutoff: float = CUTOFF

    @property
    def labels(self) -> list[str]:
        """All labels that this rule can produce."""
        return [
            label for label in (self.met, self.below, self.no_data) if label is not None
        ]

    def classify(self, score: Column | str) -> Column:
        """Return the status label for an unrounded score. NaN is treated as missing."""
        score = nan_to_null(score)
        return (
            when(score >= self.cutoff, self.met)
            .when(score < self.cutoff, self.below)
            .otherwise(self.no_data or self.below)
        )


# Downstream consumers of each table match on these exact label strings.
COMPUTED_STATUS = StatusRule(
    "Meta Atingida (≥ 743 pts)", "Atenção (< 743 pts)", "Sem Dados"
)
PUBLISHED_STATUS = StatusRule(
    "Meta Atingida (≥ 743 pts SAEB)", "Atenção (< 743 pts SAEB)"
)
PUBLISHED_STATUS_NULL_AWARE = replace(PUBLISHED_STATUS, no_data="Sem Dados")
STUDENT_STATUS = StatusRule("Alfabetizado (Metas Saeb)", "Atenção / Abaixo da Meta")
