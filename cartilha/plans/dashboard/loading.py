"""Load any gold variant or loosely typed external table and conform it to the dashboard schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, rint

from cartilha.operators.layout import (
    coerce_types,
    add_missing_columns,
    replace_nan_with_null,
)
from cartilha.operators.ordering import with_rank
from cartilha.scratch import materialize
from cartilha.sources.fallback import FallbackReadResult, read_first_usable
from cartilha.sources.tables import EXTERNAL_INDICATORS, GOLD_EDITIONS

MISSING_LABEL = "Não informado"
NATIONAL_CODE = "BR"

_NUMERIC_COLUMNS = ("taxa_alfabetizacao", "proficiencia_media", "qtd_alunos_avaliados")


def read_gold_with_fallback(
    spark: SparkSession,
    yearly_uri: str,
    remote_uri: str,
    local_uri: str,
    allow_empty: bool = False,
) -> FallbackReadResult:
    """Read the yearly gold table, falling back to the remote lake's gold table and then to the local copy.

    If the yearly table exists but is unreadable, the fallbacks are skipped, as they would silently show a single year.
    If no source is usable, raise ``MissingTableError``, or return an empty table if ``allow_empty`` is set.
    """
    locations = {"yearly": yearly_uri, "remote": remote_uri, "local": local_uri}
    return read_first_usable(
        spark,
        locations,
        GOLD_EDITIONS.schema if allow_empty else None,
        binding=["yearly"],
    )


def conform_schema(indicators_df: DataFrame) -> DataFrame:
    """Cast string metrics to double, replace NaN with null, and add missing columns with default values.

    A missing rate column defaults to the mean score divided by 10, rounded to one decimal. This is only a proxy:
    the actual literacy rate is computed by ``indicators.rates.literacy_by_municipality``.
    """
    string_cols = [
        name
        for name, dtype in indicators_df.dtypes
        if name in _NUMERIC_COLUMNS and dtype == "string"
    ]
    typed_df = replace_nan_with_null(
        coerce_types(indicators_df, dict.fromkeys(string_cols, "double"))
    )
    defaults = {
        "nome_municipio": (
            col("municipio") if "municipio" in typed_df.columns else lit(MISSING_LABEL)
        ),
        "sigla_uf": lit(NATIONAL_CODE),
        "status_alfabetizacao": lit(MISSING_LABEL),
        "vulnerabilidade_social": lit(MISSING_LABEL),
    }
    if "proficiencia_media" in typed_df.columns:
        defaults["taxa_alfabetizacao"] = rint("proficiencia_media") / 10
    return add_missing_columns(
        typed_df if "id_municipio" in typed_df.columns else _add_row_ids(typed_df),
        defaults,
    )


def dashboard_load_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the external indicator feed to the dashboard schema: cast metrics, derive the rate and add row IDs."""
    return conform_schema(EXTERNAL_INDICATORS.read(spark, data_dir)).select(
        "src_order",
        "id_municipio",
        "nome_municipio",
        "sigla_uf",
        "qtd_alunos_avaliados",
        "proficiencia_media",
        "taxa_alfabetizacao",
        "status_alfabetizacao",
        "vulnerabilidade_social",
    )


def _add_row_ids(df: DataFrame) -> DataFrame:
    """Add consecutive zero-based IDs, ordered by ``src_order`` if present and by storage order otherwise."""
    if "src_order" in df.columns:
        ordered_df = df
    else:
        ordered_df = materialize(
            df.withColumn("src_order", monotonically_increasing_id()), "ordered"
        )
    return with_rank(ordered_df, [], "src_order").select(
        *df.columns, col("rows_before").alias("id_municipio")
    )
