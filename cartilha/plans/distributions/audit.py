"""Stratified sampling of students for manual audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, least, lit, xxhash64

from cartilha.operators.dedup import range_partitioned_distinct
from cartilha.operators.ordering import top_n_rows
from cartilha.plans.students import MUNICIPALITY_YEAR, municipality_id, present
from cartilha.sources.tables import STUDENTS

SAMPLE_SIZE = 20


def sample_students(
    students_df: DataFrame, sample_size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` distinct present students per municipality and year.

    Students are ordered by a hash of their key, so a given ``seed`` always yields the same sample, regardless of
    row order or duplicates. ``weight`` is the sampling weight: the number of students each sampled one represents.
    """
    stratum_keys = list(MUNICIPALITY_YEAR)
    eligible_df = range_partitioned_distinct(
        present(students_df, [*stratum_keys, "id_aluno"]).select(
            *stratum_keys, "id_aluno"
        )
    )
    sample_df = top_n_rows(
        eligible_df,
        [xxhash64(lit(seed), *eligible_df.columns), "id_aluno"],
        sample_size,
        by=stratum_keys,
    )
    stratum_sizes_df = eligible_df.groupBy(*stratum_keys).agg(
        count("*").alias("population")
    )
    return sample_df.join(stratum_sizes_df, stratum_keys).select(
        "ano",
        municipality_id(),
        col("position").alias("draw"),
        "id_aluno",
        "population",
        (col("population") / least("population", lit(sample_size))).alias("weight"),
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of up to 20 present students per municipality and year."""
    return sample_students(STUDENTS.read(spark, data_dir))
