"""Tests for column expressions against Python and NumPy arithmetic and formatting."""

import re
import unicodedata
from datetime import datetime, timezone
from math import inf, nan

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartilha.functions import parsing
from cartilha.functions.formats import (
    ISO_TIMESTAMP_FORMAT,
    PLAIN_TIMESTAMP_FORMAT,
    format_count,
    format_percent,
    format_run_timestamp,
)
from cartilha.functions.numbers import is_finite, round_half_even
from cartilha.functions.text import MISSING_MARKERS, clean_text, match_key, tidy_name
from cartilha.rules import COMPUTED_STATUS, STUDENT_STATUS, StatusRule
from tests.support import tables
from tests.support.tables import create_dataframe

few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)


def apply(spark, column_func, data_type, values):
    return [
        row[0]
        for row in create_dataframe(spark, f"value {data_type}", zip(values))
        .select(column_func("value"))
        .collect()
    ]


def test_literacy_threshold_is_inclusive_and_missing_scores_are_not_literate(spark):
    labels = apply(
        spark,
        STUDENT_STATUS.classify,
        "double",
        [765.2, 743.0, 742.996, 729.5, None, nan],
    )
    assert (
        labels == ["Alfabetizado (Metas Saeb)"] * 2 + ["Atenção / Abaixo da Meta"] * 4
    )


def test_status_rule_supports_missing_score_label_and_custom_threshold(spark):
    assert (
        apply(spark, COMPUTED_STATUS.classify, "double", [743.0, 742.9, None])
        == COMPUTED_STATUS.labels
    )
    assert apply(
        spark, StatusRule("yes", "no", "?", 700).classify, "double", [700.0, 699.0, nan]
    ) == ["yes", "no", "?"]


def test_round_half_even_matches_numpy_on_ties(spark):
    ties = np.arange(600_005, 800_000, 10) / 1000
    assert (
        apply(spark, lambda value: round_half_even(value, 2), "double", ties)
        == ties.round(2).tolist()
    )


@few_examples
@given(st.lists(st.floats(-2000, 2000), min_size=50), st.integers(0, 3))
def test_round_half_even_matches_numpy(spark, values, decimals):
    rounded = apply(
        spark, lambda value: round_half_even(value, decimals), "double", values
    )
    assert rounded == np.round(values, decimals).tolist()


def test_is_finite_rejects_infinity_and_nan(spark):
    assert apply(spark, is_finite, "double", [1e308, inf, -inf, nan, None]) == [
        True,
        False,
        False,
        False,
        None,
    ]


@pytest.mark.parametrize("decimals", [0, 1])
def test_format_percent_matches_python_formatting(spark, decimals):
    values = [step / 20 for step in range(-40, 2001)] + [1234.55]
    formatted = apply(
        spark, lambda value: format_percent(value, decimals), "double", [*values, None]
    )
    assert formatted == [f"{value:.{decimals}f}%" for value in values] + [None]


def test_format_count_uses_dot_as_thousands_separator(spark):
    formatted = apply(spark, format_count, "bigint", [2_200_000, 87, -1, 2**63 - 1])
    assert formatted == ["2.200.000", "87", "-1", "9.223.372.036.854.775.807"]


def test_format_run_timestamp_supports_iso_and_plain_formats(spark):
    timestamp = datetime(2026, 1, 31, 23, 59, 59, 120, timezone.utc)
    formatted = (
        spark.range(1)
        .select(
            format_run_timestamp(ISO_TIMESTAMP_FORMAT, timestamp),
            format_run_timestamp(PLAIN_TIMESTAMP_FORMAT, timestamp),
        )
        .first()
    )
    assert tuple(formatted) == ("2026-01-31T23:59:59.000120", "2026-01-31 23:59:59")


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("parse", "accepted", "refused"),
    [
        (parsing.parse_digits, {"007": 7}, ["+7", "-7", "7.0", ""]),
        (
            parsing.parse_integer,
            {"+007": 7, "-1": -1, "0" * 30 + "5": 5},
            [" 1", "1\n", "1.0", "１", str(2**63)],
        ),
        (
            parsing.parse_decimal,
            {"12.5": 12.5, "1e3": 1000.0, "-.5": -0.5},
            ["12,5", "1d", "1f", "nan", "0x1p3", "."],
        ),
        (
            parsing.parse_local_decimal,
            {"743,5": 743.5, "7.52e2": 752.0},
            ["1.043,5", "inf", "1e999", "741d"],
        ),
        (
            parsing.parse_whole_number,
            {"2.031E3": 2031, str(2**63 - 1): 2**63 - 1},
            ["1.5", str(2**63), "1e400"],
        ),
    ],
)
def test_parsers_return_null_for_invalid_numbers(spark, parse, accepted, refused, ansi):
    with tables.settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = apply(spark, parse, "string", [*accepted, *refused, None])
    assert parsed == [*accepted.values(), *[None] * (len(refused) + 1)]


def test_clean_text_nullifies_only_exact_missing_markers(spark):
    padded_markers = [f"\t{marker}\N{NO-BREAK SPACE} " for marker in MISSING_MARKERS]
    assert apply(spark, clean_text, "string", [*padded_markers, " na ", "NA\n"]) == [
        None
    ] * 19 + ["na", "NA\n"]


@few_examples
@given(st.lists(st.text(st.characters(max_codepoint=0x036F), max_size=12), min_size=50))
def test_name_normalisation_matches_unicodedata(spark, names):
    def reference_match_key(name):
        unaccented = "".join(
            c
            for c in unicodedata.normalize("NFD", name)
            if not unicodedata.category(c).startswith("M")
        )
        return re.sub("[^a-z0-9]+", " ", unaccented.lower()).strip()

    normalised_names = [
        re.sub("[ \t\xa0]+", " ", unicodedata.normalize("NFC", name)) for name in names
    ]
    assert apply(spark, match_key, "string", [*names, None]) == [
        *map(reference_match_key, names),
        None,
    ]
    assert apply(spark, tidy_name, "string", [*names, None]) == [
        *normalised_names,
        None,
    ]
