"""Dashboard panel queries. Each takes a conformed gold table and the current filter selection."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    desc_nulls_last,
    lit,
    try_divide,
)

from cartilha.functions import all_not_null
from cartilha.functions.formats import format_count, format_percent
from cartilha.functions.numbers import percentage, sum_or_zero
from cartilha.operators.dedup import nulls_last
from cartilha.operators.layout import replace_nan_with_null
from cartilha.operators.ordering import top_n_rows, with_position
from cartilha.plans.dashboard.loading import conform_schema
from cartilha.plans.dashboard.selectors import (
    DEFAULT_VIEW,
    SELECTOR_COLUMNS,
    Selection,
    get_selector_options,
)
from cartilha.plans.medallion.gold import gold_official
from cartilha.sources.tables import GOLD_EDITIONS

log = logging.getLogger(__name__)

RATE = "taxa_alfabetizacao"
TOP_N = 15
PREVIEW_ROWS = 5


def headline(gold: DataFrame, selection: Selection = DEFAULT_VIEW) -> DataFrame:
    """Return exactly one row of KPIs: year, distinct municipalities, students assessed and mean rate.

    The last two are also included as formatted strings.
    """
    return (
        selection.apply(gold)
        .agg(*_kpi_aggregates(gold))
        .select(
            selection.chosen_year(gold).alias("ano"),
            "*",
            format_count("assessed").alias("assessed_text"),
            format_percent("mean_rate").alias("mean_rate_text"),
        )
    )


def build_kpi_cube(gold: DataFrame) -> DataFrame:
    """Aggregate the KPIs per year for every state and status combination. A null state or status means all."""
    year_col, state_col, status_col = SELECTOR_COLUMNS
    grouping_sets = [
        [year_col, state_col, status_col],
        [year_col, state_col],
        [year_col, status_col],
        [year_col],
    ]
    valid_df = gold.filter(all_not_null(*SELECTOR_COLUMNS))
    return valid_df.groupingSets(grouping_sets, *SELECTOR_COLUMNS).agg(
        *_kpi_aggregates(gold)
    )


def state_ranking(gold: DataFrame, selection: Selection = DEFAULT_VIEW) -> DataFrame:
    """Rank states by the unweighted mean rate of their municipalities, highest first."""
    state_rates_df = (
        selection.apply(gold)
        .filter(all_not_null("sigla_uf"))
        .groupBy("sigla_uf")
        .agg(_mean_rate().alias(RATE))
    )
    return with_position(state_rates_df, [desc_nulls_last(RATE), "sigla_uf"])


def status_shares(gold: DataFrame, selection: Selection = DEFAULT_VIEW) -> DataFrame:
    """Return the row count and percentage for each status, largest first."""
    counts_df = (
        selection.apply(gold)
        .filter(all_not_null("status_alfabetizacao"))
        .groupBy(col("status_alfabetizacao").alias("status"))
        .agg(F.count("*").alias("contagem"))
    )
    share_pct = percentage("contagem", F.sum("contagem").over(Window.partitionBy()))
    return with_position(counts_df, [desc("contagem"), "status"]).withColumn(
        "share_pct", share_pct
    )


def best_municipalities(
    gold: DataFrame, selection: Selection = DEFAULT_VIEW, count: int = TOP_N
) -> DataFrame:
    """Return the top ``count`` rows by mean score, with null scores last."""
    municipality_cols = ["id_municipio", "nome_municipio", "sigla_uf"]
    scores_df = selection.apply(gold).select(
        *municipality_cols, "proficiencia_media", "status_alfabetizacao"
    )
    return top_n_rows(
        scores_df,
        [
            desc_nulls_last("proficiencia_media"),
            *nulls_last(*municipality_cols, "status_alfabetizacao"),
        ],
        count,
    )


def preview(df: DataFrame, count: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``count`` rows, sorted by all columns so that the result is deterministic."""
    return top_n_rows(replace_nan_with_null(df), nulls_last(*df.columns), count)


def build_panels(
    gold: DataFrame, selection: Selection = DEFAULT_VIEW
) -> dict[str, DataFrame]:
    """Build the unfiltered selector ``options`` and every panel whose columns exist in the conformed ``gold`` table."""
    builders = {"headline": headline, "statuses": status_shares}
    optional_charts = (
        ("states", state_ranking, RATE),
        ("municipalities", best_municipalities, "proficiencia_media"),
    )
    for name, chart_builder, required_col in optional_charts:
        if required_col in gold.columns:
            builders[name] = chart_builder
        else:
            log.warning(
                "The chart of %s is left out, as this gold has no %s",
                name,
                required_col,
            )
    return {"options": get_selector_options(gold)} | {
        name: builder(gold, selection) for name, builder in builders.items()
    }


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs for the default view of the archived gold table."""
    return headline(_read_archived_gold(spark, data_dir))


def dashboard_kpis_official(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs for the newly written official gold table, which has the actual literacy rate but no year."""
    return headline(conform_schema(gold_official(spark, data_dir))).select(
        "municipalities", "assessed", "mean_rate"
    )


def dashboard_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the KPIs of the archived gold table for every year, state and status combination."""
    return build_kpi_cube(_read_archived_gold(spark, data_dir))


def rank_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by mean rate in the default view of the archived gold table."""
    return state_ranking(_read_archived_gold(spark, data_dir))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each literacy status in the default view of the archived gold table."""
    return status_shares(_read_archived_gold(spark, data_dir))


def top_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 municipalities by mean score in the default view of the archived gold table."""
    return best_municipalities(_read_archived_gold(spark, data_dir))


def gold_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the archived gold table, as a quick check that it can be read."""
    return preview(GOLD_EDITIONS.read(spark, data_dir))


def _read_archived_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_schema(GOLD_EDITIONS.read(spark, data_dir))


def _kpi_aggregates(gold: DataFrame) -> list[Column]:
    total_assessed = (
        sum_or_zero("qtd_alunos_avaliados")
        if "qtd_alunos_avaliados" in gold.columns
        else lit(0)
    )
    return [
        count_distinct("id_municipio").alias("municipalities"),
        total_assessed.try_cast("long").alias("assessed"),
        (_mean_rate() if RATE in gold.columns else lit(0.0)).alias("mean_rate"),
    ]


def _mean_rate() -> Column:
    """Average the rate, scaling by 10 so that derived rates sum as whole numbers and equal means compare equal."""
    return try_divide(F.sum(col(RATE) * 10), F.count(RATE) * 10)
