"""Publish gold editions that pass the quality gate (write-audit-publish)."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, lit, sort_array, when

from cartilha.operators.checks import Check, run_checks
from cartilha.plans.quality.gate import gold_checks
from cartilha.scratch import new_scratch_path
from cartilha.sinks.versioned import VersionedTable
from cartilha.sources.tables import GOLD_EDITIONS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """Validation outcome for one edition, which is approved if no checks failed."""

    edition: int
    failed_checks: list[str]

    @property
    def approved(self) -> bool:
        """Whether the edition passed every check."""
        return not self.failed_checks


def publish_editions(
    gold: DataFrame, serving_path: str, checks: Sequence[Check] | None = None
) -> list[ValidationResult]:
    """Publish each approved year of ``gold``, oldest first, overwriting the versioned table at ``serving_path``.

    Without a year column, ``gold`` is a single edition, numbered 0, that is never stale. Editions are staged where
    readers cannot see them, and the staged data is validated in one pass. Each publish is a single commit, so an
    interruption always leaves a complete approved edition in place. Rejected or stale editions are skipped.
    """
    table = VersionedTable(gold.sparkSession, serving_path)
    edition = col("ano") if "ano" in gold.columns else lit(0)
    staged_folders = table.stage_each(gold, edition)
    staged = gold.sparkSession.read.schema(gold.schema).parquet(
        *map(table.folder_path, staged_folders.values())
    )
    results = _validate_editions(
        staged.withColumn("edition", edition),
        gold_checks() if checks is None else checks,
    )
    for result in results:
        if not result.approved:
            log.warning(
                "Edition %d refused: %s",
                result.edition,
                ", ".join(result.failed_checks),
            )
        elif "ano" in gold.columns and table.has_applied("edition", result.edition + 1):
            log.info(
                "Edition %d approved, but a later one is already being served",
                result.edition,
            )
        else:
            table.commit(
                [staged_folders[result.edition]], gold.schema, edition=result.edition
            )
            log.info("Edition %d approved and published", result.edition)
    return results


def gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archived editions through the quality gate and return the one served: the latest approved edition."""
    editions = GOLD_EDITIONS.read(spark, data_dir)
    serving_path = new_scratch_path(spark, "served")
    results = publish_editions(editions, serving_path)
    return (
        VersionedTable(spark, serving_path).read()
        if any(result.approved for result in results)
        else editions.limit(0)
    )


def _validate_editions(
    staged: DataFrame, checks: Sequence[Check]
) -> list[ValidationResult]:
    failed_checks = sort_array(collect_list(when(~col("passed"), col("check_name"))))
    failures_by_edition = (
        run_checks(staged, checks, by=["edition"]).groupBy("edition").agg(failed_checks)
    )
    return [ValidationResult(*row) for row in sorted(failures_by_edition.collect())]
