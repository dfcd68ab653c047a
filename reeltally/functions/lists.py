"""Columns that pack several names into one text, such as 'Drama/Comedy'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    lit,
    regexp_extract_all,
    split,
    when,
)

from reeltally.functions.columns import ColumnOrName, column
from reeltally.functions.text import WHITESPACE_CHARS

# The delimiter and empty-list marker used in the exports, and the placeholder for missing lists.
SEPARATOR = "/"
EMPTY_LIST = "[]"
UNKNOWN = "Unknown"


def or_unknown(packed: ColumnOrName) -> Column:
    """Replace null or the empty-list marker with 'Unknown'."""
    packed = column(packed)
    return when(packed != EMPTY_LIST, packed).otherwise(UNKNOWN)


def pieces(packed: ColumnOrName) -> Column:
    """Split on the delimiter, preserving whitespace, empty elements and duplicates."""
    return split(column(packed), SEPARATOR)


def names(packed: ColumnOrName) -> Column:
    """Return the non-empty elements without trimming or deduplicating them."""
    return array_remove(pieces(packed), "")


def distinct_names(packed: ColumnOrName) -> Column:
    """Return the distinct non-empty elements without trimming them."""
    return array_distinct(names(packed))


def trimmed_names(packed: ColumnOrName) -> Column:
    """Return the elements with surrounding whitespace trimmed, dropping blank ones."""
    boundary = f"[^{SEPARATOR}{WHITESPACE_CHARS}]"
    return regexp_extract_all(
        column(packed), lit(f"{boundary}(?:[^{SEPARATOR}]*{boundary})?"), 0
    )
