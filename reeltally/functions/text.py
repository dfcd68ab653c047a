"""String helpers for tokenising, trimming, handling missing values and truncating."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    substring,
    when,
)

from reeltally.functions.columns import ColumnOrName, column

# Unicode White_Space plus the four ASCII separator controls, matching Python's str.split().
WHITESPACE_CHARS = r"\p{IsWhite_Space}\x1c-\x1f"

# Missing-value markers written by spreadsheet tools and recognised by pandas.
MISSING_MARKERS = (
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


def words(text: ColumnOrName) -> Column:
    """Split text into words on whitespace, preserving case and punctuation."""
    return regexp_extract_all(column(text), lit(f"[^{WHITESPACE_CHARS}]+"), 0)


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return regexp_extract(
        column(text), f"(?s)[^{WHITESPACE_CHARS}](?:.*[^{WHITESPACE_CHARS}])?", 0
    )


def is_missing(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or exactly one of ``MISSING_MARKERS``."""
    return column(text).isNull() | column(text).isin("", *MISSING_MARKERS)


def null_if_missing(text: ColumnOrName) -> Column:
    """Replace empty strings and missing-value markers with null."""
    return when(~is_missing(text), column(text))


def truncate_text(value: ColumnOrName, width: int) -> Column:
    """Cast to a string of at most ``width`` characters, ending in '...' if truncated."""
    if width < 4:
        raise ValueError("width must be at least 4, to leave room for the dots")
    text = column(value).cast("string")
    truncated = concat(substring(text, 1, width - 3), lit("..."))
    return when(length(text) > width, truncated).otherwise(text)
