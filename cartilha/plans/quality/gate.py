"""Data quality gate for gold tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cartilha.operators.checks import (
    Check,
    expect_values_in,
    expect_non_negative,
    expect_not_null,
    run_checks,
    unique,
)
from cartilha.plans.medallion.gold import build_computed_gold
from cartilha.rules import COMPUTED_STATUS, StatusRule
from cartilha.scratch import new_scratch_path
from cartilha.sources.parquet import read_table
from cartilha.sources.tables import GOLD_EDITIONS


def gold_checks(
    rule: StatusRule = COMPUTED_STATUS, key: Sequence[str] = ("id_municipio",)
) -> list[Check]:
    """Return the four standard checks for a gold table labelled by ``rule`` with one row per ``key``."""
    return [
        unique("unique_id", key),
        expect_not_null("status_not_null", "status_alfabetizacao"),
        expect_non_negative("count_non_negative", "qtd_alunos_avaliados"),
        expect_values_in("status_allowed", "status_alfabetizacao", rule.labels),
    ]


def check_gold(
    spark: SparkSession, gold_path: str, checks: Sequence[Check] | None = None
) -> DataFrame:
    """Run all checks on the stored table and return the quality gate results. The table is not modified.

    ``checks`` defaults to ``gold_checks()``; extend that list with ``checks.holds(name, condition)`` for custom checks.
    """
    return run_checks(
        read_table(spark, gold_path), gold_checks() if checks is None else checks
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the computed gold table, validate the stored output, and report its quality score and approval status."""
    return check_gold(
        spark,
        build_computed_gold(spark, data_dir, new_scratch_path(spark, "gold")).path,
    )


def quality_report_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the check results, quality score and approval status for each archived gold edition."""
    return run_checks(GOLD_EDITIONS.read(spark, data_dir), gold_checks(), by=["ano"])
