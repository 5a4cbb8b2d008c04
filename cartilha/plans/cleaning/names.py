"""Resolve municipality codes for target rows that have only a manually entered name and state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnull,
    lit,
    when,
    zeroifnull,
)

from cartilha.functions import all_not_null
from cartilha.functions.numbers import sum_or_zero
from cartilha.functions.text import match_key
from cartilha.operators.dedup import first_per_key
from cartilha.operators.joins import lookup
from cartilha.operators.layout import union_tables
from cartilha.operators.similarity import fuzzy_join
from cartilha.plans.register import CODE
from cartilha.scratch import materialize
from cartilha.sources.tables import MUNICIPAL_TARGETS, MUNICIPALITIES

_RAW_NAME_COLUMNS = ["nome_municipio", "sigla_uf"]
_MATCH_KEYS = ["name_key", "state_key"]


def match_names(targets_df: DataFrame, municipalities_df: DataFrame) -> DataFrame:
    """Count the ``candidates`` that match each raw name and state, ignoring case, accents and punctuation.

    ``id_municipio`` is set only when there is exactly one candidate.
    """
    matches_df = (
        _prepare_reference_names(municipalities_df)
        .groupBy(*_MATCH_KEYS)
        .agg(*_candidate_aggregates())
    )
    return lookup(_prepare_target_names(targets_df), matches_df, _MATCH_KEYS).select(
        *_RAW_NAME_COLUMNS,
        "target_rows",
        zeroifnull("candidates").alias("candidates"),
        when(col("candidates") == 1, col("id_municipio")).alias("id_municipio"),
    )


def suggest_names(targets_df: DataFrame, municipalities_df: DataFrame) -> DataFrame:
    """Fuzzy-match each raw name that has no exact match to the closest names in its state, within two edits.

    ``candidates`` counts the codes at the minimum ``distance`` and ``id_municipio`` is the lowest of them.
    No match within two edits is missed.
    """
    reference_df = materialize(
        _prepare_reference_names(municipalities_df).distinct(), "names"
    )
    target_names_df = _prepare_target_names(
        targets_df.filter(all_not_null(*_RAW_NAME_COLUMNS))
    )
    unmatched_df = materialize(
        target_names_df.join(reference_df, _MATCH_KEYS, "left_anti"), "names"
    )
    spellings_df = reference_df.withColumnRenamed("name_key", "known_key")
    unshared_code_count = sum_or_zero(when(isnull("shared_code"), col("candidates")))
    candidates_df = (
        fuzzy_join(
            _filter_valid_names(unmatched_df),
            "name_key",
            spellings_df,
            "known_key",
            same=["state_key"],
        )
        .join(_count_codes_per_spelling(spellings_df), ["known_key", "state_key"])
        .groupBy(*_MATCH_KEYS, "distance")
        .agg(
            (unshared_code_count + count_distinct("shared_code")).alias("candidates"),
            F.min("id_municipio").alias("id_municipio"),
        )
    )
    return lookup(
        unmatched_df,
        first_per_key(candidates_df, _MATCH_KEYS, ["distance"]),
        _MATCH_KEYS,
    ).select(
        *_RAW_NAME_COLUMNS,
        "distance",
        zeroifnull("candidates").alias("candidates"),
        "id_municipio",
    )


def fill_missing_codes(
    targets_df: DataFrame, municipalities_df: DataFrame
) -> DataFrame:
    """Return all target rows, filling in missing codes where the name matches exactly one municipality.

    ``code_from`` is ``source``, ``name`` (exact match), ``spelling`` (fuzzy match), or null if unresolved.
    """
    exact_matches_df = match_names(targets_df, municipalities_df).withColumn(
        "code_from", lit("name")
    )
    fuzzy_matches_df = suggest_names(targets_df, municipalities_df).withColumn(
        "code_from", lit("spelling")
    )
    resolved_df = union_tables([exact_matches_df, fuzzy_matches_df]).filter(
        col("candidates") == 1
    )
    has_code = col("id_municipio").isNotNull()
    filled_df = lookup(
        targets_df.filter(~has_code).drop("id_municipio"),
        resolved_df,
        _RAW_NAME_COLUMNS,
    )
    with_code_df = targets_df.filter(has_code).withColumn("code_from", lit("source"))
    return with_code_df.unionByName(filled_df.select(*with_code_df.columns))


def targets_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the municipality code for each name and state in the targets that lacks one."""
    return match_names(
        MUNICIPAL_TARGETS.read(spark, data_dir), MUNICIPALITIES.read(spark, data_dir)
    )


def targets_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a municipality for each misspelt name in the targets."""
    return suggest_names(
        MUNICIPAL_TARGETS.read(spark, data_dir), MUNICIPALITIES.read(spark, data_dir)
    )


def targets_with_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the municipal targets with missing codes filled in, ready to be joined to results."""
    return fill_missing_codes(
        MUNICIPAL_TARGETS.read(spark, data_dir), MUNICIPALITIES.read(spark, data_dir)
    )


def _prepare_target_names(targets_df: DataFrame) -> DataFrame:
    name_counts_df = (
        targets_df.filter(col("id_municipio").isNull())
        .groupBy(*_RAW_NAME_COLUMNS)
        .agg(count("*").alias("target_rows"))
    )
    return name_counts_df.withColumns(
        {"name_key": match_key("nome_municipio"), "state_key": match_key("sigla_uf")}
    )


def _prepare_reference_names(municipalities_df: DataFrame) -> DataFrame:
    join_keys = [
        match_key("no_municipio").alias("name_key"),
        match_key("sg_uf").alias("state_key"),
    ]
    return _filter_valid_names(
        municipalities_df.filter(col(CODE).isNotNull()).select(*join_keys, CODE)
    )


def _count_codes_per_spelling(spellings_df: DataFrame) -> DataFrame:
    """Pre-aggregate the code count per name so that duplicate names do not fan out the join.

    A code listed under several names could be double-counted, so it keeps its own row, as ``shared_code``.
    """
    names_per_code_df = spellings_df.groupBy(CODE).count()
    shared_code = when(col("count") > 1, col(CODE)).alias("shared_code")
    with_counts_df = lookup(spellings_df, names_per_code_df, CODE)
    return with_counts_df.groupBy("known_key", "state_key", shared_code).agg(
        *_candidate_aggregates()
    )


def _filter_valid_names(names_df: DataFrame) -> DataFrame:
    """Drop rows whose name or state is empty after normalisation, so that they never match."""
    return names_df.filter((col("name_key") != "") & (col("state_key") != ""))


def _candidate_aggregates() -> list[Column]:
    return [count_distinct(CODE).alias("candidates"), F.min(CODE).alias("id_municipio")]
