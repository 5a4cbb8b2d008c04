"""Options and filter logic for the dashboard's year, state and status selectors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from cartilha.operators.layout import union_tables
from cartilha.operators.ordering import with_position
from cartilha.plans.students import latest_year
from cartilha.rules import COMPUTED_STATUS
from cartilha.sources.tables import GOLD_EDITIONS

SELECTOR_COLUMNS = ("ano", "sigla_uf", "status_alfabetizacao")


@dataclass(frozen=True)
class Selection:
    """The filter values selected on the dashboard.

    ``year`` defaults to the latest year in the table. For states and statuses, ``None`` selects all non-null
    values, while an empty list means the selector was cleared and applies no filter.
    """

    year: int | None = None
    states: Sequence[str] | None = None
    statuses: Sequence[str] | None = None

    def chosen_year(self, gold: DataFrame) -> Column:
        """Return the selected year, resolved before any other filter, or null if ``gold`` has no year column."""
        if "ano" not in gold.columns:
            return lit(None).cast("int")
        return latest_year(gold) if self.year is None else lit(self.year)

    def apply(self, gold: DataFrame) -> DataFrame:
        """Filter ``gold`` to the rows that match this selection."""
        year_filter = (
            col("ano") == self.chosen_year(gold) if "ano" in gold.columns else lit(True)
        )
        return gold.filter(
            year_filter
            & _isin_filter("sigla_uf", self.states)
            & _isin_filter("status_alfabetizacao", self.statuses)
        )


DEFAULT_VIEW = Selection()

SAVED_VIEWS = {
    "default": DEFAULT_VIEW,
    "cleared": Selection(states=(), statuses=()),
    "picked": Selection(
        2021, ("JA", "OR", "TB"), (COMPUTED_STATUS.below, COMPUTED_STATUS.no_data)
    ),
}


def get_selector_options(gold: DataFrame) -> DataFrame:
    """Return each selector's distinct values as strings, with their ``position``: years descending, others ascending."""
    selector_cols = [name for name in SELECTOR_COLUMNS if name in gold.columns]
    options_df = (
        gold.select(*selector_cols)
        .distinct()
        .select(*[col(name).cast("string") for name in selector_cols])
        .unpivot([], selector_cols, "filter_name", "option_value")
        .dropna()
        .distinct()
    )
    year_sort_key = when(
        col("filter_name") == "ano", col("option_value").try_cast("double")
    )
    ranked_df = with_position(
        options_df, [year_sort_key.desc(), "option_value"], by=["filter_name"]
    )
    return ranked_df.select(*options_df.columns, "position")


def dashboard_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the archived gold table that match each of the ``SAVED_VIEWS``."""
    gold = GOLD_EDITIONS.read(spark, data_dir)
    return union_tables(
        view.apply(gold).select(lit(name).alias("selection"), "*")
        for name, view in SAVED_VIEWS.items()
    )


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted year, state and status options for the archived gold table."""
    return get_selector_options(GOLD_EDITIONS.read(spark, data_dir))


def _isin_filter(column: str, values: Sequence[str] | None) -> Column:
    if values is None:
        return col(column).isNotNull()
    return col(column).cast("string").isin(list(values)) if values else lit(True)
