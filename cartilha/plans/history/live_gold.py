"""Yearly gold table maintained incrementally from the student table, using each student's current row.

Gold stores running totals alongside its metrics. After a merge, the incoming rows are added to those totals
and the superseded rows are retracted, so unchanged students are never re-aggregated.
"""

from __future__ import annotations

import math
from itertools import repeat

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, try_divide, when

from cartilha.functions.numbers import (
    to_exact_decimal,
    is_finite,
    decimal_overflow_value,
    sum_or_zero,
)
from cartilha.plans.history.student_table import (
    open_student_table,
    build_batch_from_loads,
)
from cartilha.plans.students import (
    LOAD,
    SCORE,
    gold_result_columns,
    municipality_id,
    present,
)
from cartilha.scratch import new_scratch_path, scratch_scope
from cartilha.sinks.versioned import VersionedTable
from cartilha.sources.tables import STUDENTS

_GROUP_KEYS = ("id_municipio", "ano")
_COUNT_COLUMNS = ("qtd_alunos_avaliados", "from_stream")
_TOTALS_DIR = "_totals"

# Finding resent students in bulk takes two passes, so for up to this many loads one lookup per load is cheaper.
_SMALL_LOAD_COUNT = 2


class LiveGold:
    """A student table and the gold table derived from it. Both can be reopened after an interruption at any point."""

    def __init__(self, spark: SparkSession, students: str, gold: str):
        self.students = open_student_table(spark, students)
        self.gold = VersionedTable(spark, gold)
        terms = _terms()
        self._terms = [term.alias(name) for name, term in terms.items()]
        self._sums = [sum_or_zero(name).alias(name) for name in terms]
        self._figures = _figures(list(terms))

    def apply(self, batch: DataFrame, batch_type: str, batch_id: int) -> None:
        """Merge a load or micro-batch unless it has already been applied, and refresh gold."""
        self._catch_up()
        if not self.students.versions.has_applied(batch_type, batch_id):
            self.students.merge(batch, **{batch_type: batch_id})
            self._catch_up()

    def apply_loads(self, bronze: DataFrame) -> None:
        """Apply bronze loads one at a time in ascending order, resuming from the first incomplete load.

        Bronze is read once to stage all pending loads, and resent students are identified in bulk across
        those loads. Each load is then committed and propagated to gold in turn.
        """
        self._catch_up()
        last_applied = self.students.versions.progress("load")
        pending = build_batch_from_loads(
            bronze if last_applied is None else bronze.filter(col(LOAD) > last_applied),
            per_load=True,
        )
        staged = self.students.versions.stage_each(
            pending, col(LOAD), self.students.keys
        )
        with scratch_scope(self.gold.spark):
            has_few_loads = len(staged) <= _SMALL_LOAD_COUNT
            superseded_per_load = (
                repeat(None)
                if has_few_loads
                else self.students.staged_losers(staged, pending.schema, col(LOAD))
            )
            for (load_id, staging_dir), superseded in zip(
                staged.items(), superseded_per_load
            ):
                self.students.merge_staged(staging_dir, pending.schema, load=load_id)
                self._catch_up(superseded)
        if not self.gold.exists():
            # Bronze was empty: create empty tables so that both exist.
            self.students.merge(pending)
            self._catch_up()

    def apply_history(self, bronze: DataFrame) -> None:
        """Backfill all bronze loads as a single batch, for when intermediate versions are not needed."""
        (last_load,) = bronze.select(F.max(LOAD)).first()
        if last_load is not None:
            self.apply(build_batch_from_loads(bronze), "load", last_load)

    def read(self, with_mean: bool = False) -> DataFrame:
        """Read the current gold table. ``from_stream`` counts the students whose current row came from an event.

        ``with_mean`` adds the unrounded ``mean_score``.
        """
        return self.gold.read().drop(
            _TOTALS_DIR, *([] if with_mean else ["mean_score"])
        )

    def _catch_up(self, superseded: DataFrame | None = None) -> None:
        """Sync gold with the student table: incrementally if it is one version behind, otherwise by a full rebuild.

        Gold records the student table version it reflects. ``superseded`` holds the rows superseded in the
        last merge, if they are already known.
        """
        version = self.students.versions.current
        if version is None or self.gold.has_applied("students", version.number):
            return
        if self.gold.progress("students") == version.number - 1:
            superseded = (
                self.students.last_losers() if superseded is None else superseded
            )
            changes = _with_sign(self.students.last_batch(), 1).unionByName(
                _with_sign(superseded, -1)
            )
            terms = self._terms_of(changes).unionByName(
                self.gold.read().select(*_GROUP_KEYS, f"{_TOTALS_DIR}.*")
            )
        else:
            terms = self._terms_of(_with_sign(self.students.read(), 1))
        totals = (
            terms.groupBy(*_GROUP_KEYS)
            .agg(*self._sums)
            .filter(col("qtd_alunos_avaliados") > 0)
        )
        self.gold.replace(
            totals.select(*_GROUP_KEYS, *self._figures), students=version.number
        )

    def _terms_of(self, signed_df: DataFrame) -> DataFrame:
        return present(signed_df, ["co_municipio"]).select(
            municipality_id(), "ano", *self._terms
        )


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh yearly gold incrementally for each load, upserting late-arriving schools and corrections."""
    live_gold = LiveGold(
        spark, new_scratch_path(spark, "students"), new_scratch_path(spark, "gold")
    )
    live_gold.apply_loads(STUDENTS.read(spark, data_dir))
    return live_gold.read().drop("from_stream")


def _with_sign(df: DataFrame, sign: int) -> DataFrame:
    return df.withColumn("sign", lit(sign).cast("long"))


def _terms() -> dict[str, Column]:
    """Build each row's signed contributions to its group totals. Infinite scores can only be counted, not summed."""
    sign, score = col("sign"), col(SCORE)
    overflow_score = when(is_finite(score), decimal_overflow_value(score))
    return {
        "qtd_alunos_avaliados": sign,
        "from_stream": when(col("id_evento").isNotNull(), sign),
        "scores": when(score.isNotNull(), sign),
        "exact_sum": to_exact_decimal(score * sign),
        "outsized": when(overflow_score.isNotNull(), sign),
        "outsized_sum": overflow_score * sign,
        "infinitely_high": when(score == math.inf, sign),
        "infinitely_low": when(score == -math.inf, sign),
    }


def _figures(total_cols: list[str]) -> list[Column | str]:
    """Build the gold output columns from a group's running totals."""

    def value_or_zero(count_col: str, value: Column | float) -> Column:
        return when(col(count_col) > 0, value).otherwise(0.0)

    overflow_sum = value_or_zero("outsized", col("outsized_sum"))
    infinite_sum = value_or_zero("infinitely_high", math.inf) + value_or_zero(
        "infinitely_low", -math.inf
    )
    mean = try_divide(
        col("exact_sum").cast("double") + overflow_sum + infinite_sum, "scores"
    )
    totals_struct = struct(*total_cols).withField("outsized_sum", overflow_sum)
    return [
        *_COUNT_COLUMNS,
        *gold_result_columns(mean),
        mean.alias("mean_score"),
        totals_struct.alias(_TOTALS_DIR),
    ]
