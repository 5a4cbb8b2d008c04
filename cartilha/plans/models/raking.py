"""Raking: weight scored students to correct for non-response from absent students.

Within a year, a cell's weight is the product of a municipality, a school network and a location factor, chosen
so that weighted student counts match enrolment on all three margins simultaneously.

Given the few network and location factors, each municipality's factor can be derived from its own cells, so
only those few are solved for, using Newton's method. In each iteration, tasks reduce their municipalities to one
small matrix per year, Spark sums the matrices, and the Newton step is computed from the sum. This converges in a
few iterations, whereas iterative proportional fitting (IPF) needs dozens. IPF needs no matrix, so it is the
fallback when the table has so many years and codes that the matrix would be too large.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_list,
    count,
    count_if,
    get,
    lit,
    log,
    struct,
)

from cartilha.functions import all_not_null
from cartilha.operators.joins import lookup
from cartilha.plans.students import MUNICIPALITY_YEAR, is_scored
from cartilha.scratch import materialize
from cartilha.sources.tables import STUDENTS

MARGINS = ("tp_dependencia", "tp_localizacao")

# Convergence threshold on the largest relative weight change in a step; the remaining error is much smaller.
TOLERANCE = 1e-4
MAX_ITERATIONS = 10_000

# A stratum is a combination of year, network and location. Real data has eight per year.
MAX_MATRIX_STRATA = 512

_STRATUM_KEY = ["ano", *MARGINS]


@dataclass(frozen=True)
class _Strata:
    """The observed strata in a fixed order: key values, enrolment, and a design matrix mapping strata to factors."""

    values: list[tuple]
    enrolled: np.ndarray
    design: np.ndarray


def build_attendance_cells(students: DataFrame) -> DataFrame:
    """Count ``enrolled`` and ``scored`` rows by year, municipality, network and location, dropping unscored cells."""
    cell_key = ["ano", "co_municipio", *MARGINS]
    return (
        students.filter(all_not_null(*cell_key))
        .groupBy(*cell_key)
        .agg(count("*").alias("enrolled"), count_if(is_scored()).alias("scored"))
        .filter(col("scored") > 0)
    )


def rake(cells: DataFrame) -> DataFrame:
    """Add a ``weight`` column with each cell's raking weight."""
    cells = materialize(cells, "cells")
    strata = _collect_strata(cells)
    if strata is None:
        return _rake_iteratively(cells)
    if not strata.values:
        return cells.withColumn("weight", lit(1.0))
    position = array_position(
        lit([list(stratum) for stratum in strata.values]), array(*_STRATUM_KEY)
    )
    indexed_cells = cells.withColumn("kind", position.cast("int") - 1)
    factor = get(lit(_solve_factors(indexed_cells, strata)), "kind")
    # A municipality has at most one cell per stratum, so window partitions stay small regardless of student count.
    window = Window.partitionBy(*MUNICIPALITY_YEAR)
    municipal_factor = F.sum("enrolled").over(window) / F.sum(
        factor * col("scored")
    ).over(window)
    return indexed_cells.select(
        *cells.columns, (factor * municipal_factor).alias("weight")
    )


def attendance_raking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weights that match scored student counts to enrolment by municipality, school network and location."""
    return rake(build_attendance_cells(STUDENTS.read(spark, data_dir)))


def _rake_iteratively(cells: DataFrame) -> DataFrame:
    """Run iterative proportional fitting until convergence. Only the step size is collected to the driver."""
    weighted = cells.withColumn("weight", lit(1.0))
    previous_step = 0.0
    for _ in range(MAX_ITERATIONS):
        weighted = weighted.withColumn("before", col("weight"))
        for margin in ("co_municipio", *MARGINS):
            adjustment = F.sum("enrolled") / F.sum(col("weight") * col("scored"))
            joined = lookup(
                weighted,
                weighted.groupBy("ano", margin).agg(adjustment.alias("factor")),
                ["ano", margin],
            )
            weighted = joined.withColumn("weight", col("weight") * col("factor")).drop(
                "factor"
            )
            weighted = materialize(weighted, "weights")
        (step,) = weighted.select(
            F.max(F.abs(log(col("weight") / col("before"))))
        ).first()
        # Steps shrink geometrically, so the remaining steps sum to step**2 / (previous_step - step).
        if step < TOLERANCE / 100 and step * step <= TOLERANCE / 100 * max(
            previous_step - step, 1e-12
        ):
            return weighted.select(*cells.columns, "weight")
        previous_step = step
    raise ArithmeticError(f"The weights did not settle in {MAX_ITERATIONS} passes.")


def _collect_strata(cells: DataFrame) -> _Strata | None:
    """Collect the strata to the driver, or return None if there are more than ``MAX_MATRIX_STRATA``."""
    rows = (
        cells.groupBy(*_STRATUM_KEY)
        .sum("enrolled")
        .orderBy(*_STRATUM_KEY)
        .limit(MAX_MATRIX_STRATA + 1)
        .collect()
    )
    if len(rows) > MAX_MATRIX_STRATA:
        return None
    values = [tuple(row[:-1]) for row in rows]
    factor_sets = [
        {(year, margin, level) for margin, level in zip(MARGINS, levels)}
        for year, *levels in values
    ]
    all_factors = sorted(set().union(*factor_sets))
    design = np.array(
        [
            [factor in factor_set for factor in all_factors]
            for factor_set in factor_sets
        ],
        dtype=float,
    )
    return _Strata(values, np.array([row[-1] for row in rows], dtype=float), design)


def _solve_factors(cells: DataFrame, strata: _Strata) -> np.ndarray:
    """Solve for the product of each stratum's network and location factors using Newton's method."""
    cell_list = collect_list(struct("kind", "scored")).alias("cells")
    per_municipality = cells.groupBy(*MUNICIPALITY_YEAR).agg(
        F.sum("enrolled").alias("enrolled"), cell_list
    )
    municipalities = materialize(
        per_municipality.select("enrolled", "cells"), "municipalities"
    )
    design = strata.design
    log_factors = np.zeros(len(strata.values))
    for _ in range(MAX_ITERATIONS):
        overlap = _overlap_matrix(municipalities, np.exp(log_factors))
        weighted_totals = overlap.sum(axis=1)
        residual = design.T @ (strata.enrolled - weighted_totals)
        # Scaling all of a margin's factors changes no weight; a small ridge term keeps the step out of that null space.
        hessian = design.T @ (np.diag(weighted_totals) - overlap) @ design + np.diag(
            1e-9 * design.T @ weighted_totals
        )
        step = design @ np.linalg.solve(hessian, residual)
        step_range = np.ptp(step)
        if step_range < TOLERANCE:
            return np.exp(log_factors + step)
        # The damped step always improves the fit, and approaches a full Newton step near the solution.
        log_factors += step * np.log1p(step_range) / step_range
    raise ArithmeticError(f"The weights did not settle in {MAX_ITERATIONS} passes.")


def _overlap_matrix(municipalities: DataFrame, factors: np.ndarray) -> np.ndarray:
    """For each pair of strata, sum enrolment times both strata's weighted shares over all municipalities."""

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = np.zeros((len(factors), len(factors)))
        for batch in batches:
            municipality_idx = batch["cells"].value_parent_indices().to_numpy()
            stratum_idx, scored = (
                column.to_numpy() for column in batch["cells"].flatten().flatten()
            )
            shares = np.zeros((batch.num_rows, len(factors)))
            shares[municipality_idx, stratum_idx] = scored * factors[stratum_idx]
            shares /= shares.sum(axis=1, keepdims=True)
            matrix += (shares.T * batch["enrolled"].to_numpy()) @ shares
        row_idx, col_idx = matrix.nonzero()
        yield pa.record_batch(
            {"first": row_idx, "second": col_idx, "value": matrix[row_idx, col_idx]}
        )

    partial_sums = municipalities.mapInArrow(
        reduce_batches, "first bigint, second bigint, value double"
    )
    overlap = np.zeros((len(factors), len(factors)))
    for row_idx, col_idx, value in (
        partial_sums.groupBy("first", "second").sum("value").collect()
    ):
        overlap[row_idx, col_idx] = value
    return overlap
