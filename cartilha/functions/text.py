"""Text cleaning and normalization for matching."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    java_method,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    trim,
    when,
)

from cartilha.functions import as_column

# Placeholders that spreadsheets and data tools write for missing values.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Space, tab and no-break space.
BLANK_CHARS = " \t\N{NO-BREAK SPACE}"

# Spark has no Unicode normalization function, but it ships the ICU library for its collations.
_NORMALIZER_CLASS = "com.ibm.icu.text.Normalizer"


def marker_to_null(text: Column | str) -> Column:
    """Replace text that exactly matches a missing-value marker with null."""
    text = as_column(text)
    return when(~text.isin(_marker_literals()), text)


def clean_text(text: Column | str) -> Column:
    """Trim leading and trailing ``BLANK_CHARS``, then replace missing-value markers with null."""
    return marker_to_null(btrim(text, lit(BLANK_CHARS)))


def tidy_name(name: Column | str) -> Column:
    """Normalize to NFC and collapse each run of ``BLANK_CHARS`` to one space, preserving case."""
    return regexp_replace(_normalize(name, "compose"), f"[{BLANK_CHARS}]+", " ")


def match_key(name: Column | str) -> Column:
    """Normalize a name to lowercase ASCII words, so that matching ignores case, accents and punctuation.

    The key is empty when no letter or digit is left.
    """
    unaccented = regexp_replace(_normalize(name, "decompose"), r"\p{M}+", "")
    return lower(trim(regexp_replace(unaccented, "[^A-Za-z0-9]+", " ")))


@cache
def _marker_literals() -> list[Column]:
    return [lit(marker) for marker in MISSING_MARKERS]


def _normalize(text: Column | str, method: str) -> Column:
    """Apply ICU normalization. ASCII is the same in every normal form, so it skips the costly reflection call."""
    text = as_column(text)
    compatibility_form = lit(False)
    normalized = java_method(
        lit(_NORMALIZER_CLASS), lit(method), text, compatibility_form
    )
    return when(octet_length(text) > length(text), normalized).otherwise(text)
