"""Combine all dashboard panels into one table that the front end can fetch in a single request."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, get, lit, posexplode

from cartilha.functions import as_column
from cartilha.operators.layout import union_tables
from cartilha.plans.dashboard.loading import conform_schema
from cartilha.plans.dashboard.panels import RATE, build_panels
from cartilha.plans.dashboard.selectors import DEFAULT_VIEW, Selection
from cartilha.sources.fallback import read_first_usable
from cartilha.sources.tables import GOLD_EDITIONS

log = logging.getLogger(__name__)

_KPI_COLUMNS = ("municipalities", "assessed", "mean_rate")

# Maps each chart panel to its (output name, label column, value column).
_CHARTS = {
    "states": ("states", "sigla_uf", RATE),
    "statuses": ("statuses", "status", "contagem"),
    "municipalities": ("top", "nome_municipio", "proficiencia_media"),
}


def load_dashboard(
    spark: SparkSession,
    gold_uris: str | Sequence[str],
    selection: Selection = DEFAULT_VIEW,
) -> dict[str, DataFrame]:
    """Build the panels, keyed by name, from the first usable location in ``gold_uris`` (one URI or several).

    If the gold table is missing, unreadable or empty, log a warning and return no panels.
    """
    locations = [gold_uris] if isinstance(gold_uris, str) else gold_uris
    gold_df = read_first_usable(
        spark, {uri: uri for uri in locations}, GOLD_EDITIONS.schema
    ).rows
    if gold_df.isEmpty():
        log.warning("There is no gold to show at %s", ", ".join(locations))
        return {}
    return build_panels(conform_schema(gold_df), selection)


def flatten_panels(spark: SparkSession, panels: dict[str, DataFrame]) -> DataFrame:
    """Union all panels into a long-format table with ``panel``, ``position``, ``label`` and ``value`` columns.

    Each selector becomes a panel named after its column, and the headline KPIs become the ``kpis`` panel.
    If there are no panels, return a single placeholder row with ``panel`` set to ``empty``.
    """
    if not panels:
        return _to_panel_entries(
            spark.range(0, 1, 1, 1), lit("empty"), lit(1), lit(None), lit(None)
        )
    kpis_df = panels["headline"].select(
        posexplode(array(*[col(name).cast("double") for name in _KPI_COLUMNS]))
    )
    panel_dfs = [
        _to_panel_entries(
            panels["options"], "filter_name", "position", "option_value", lit(None)
        ),
        _to_panel_entries(
            kpis_df,
            lit("kpis"),
            col("pos") + 1,
            get(lit(list(_KPI_COLUMNS)), "pos"),
            "col",
        ),
    ]
    for panel, (name, label_col, value_col) in _CHARTS.items():
        if panel in panels:
            panel_dfs.append(
                _to_panel_entries(
                    panels[panel], lit(name), "position", label_col, value_col
                )
            )
    return union_tables(panel_dfs)


def _to_panel_entries(df: DataFrame, *columns: Column | str) -> DataFrame:
    schema = {
        "panel": "string",
        "position": "int",
        "label": "string",
        "value": "double",
    }
    return df.select(
        *[
            as_column(column).cast(schema[name]).alias(name)
            for name, column in zip(schema, columns)
        ]
    )
