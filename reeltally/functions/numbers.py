"""Numeric parsing for dirty string columns, and exact percentage calculation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, expr, when

from reeltally.functions.columns import ColumnOrName, column, quoted

# Spark's cast also accepts 'NaN', 'Infinity', '8.5d' and '0x1p3', so validate the string first.
DECIMAL_PATTERN = (
    r"\A\s*+[+-]?+(?:[0-9]++[.]?+[0-9]*+|[.][0-9]++)(?:[eE][+-]?+[0-9]++)?+\s*+\z"
)
INTEGER_PATTERN = r"\A\s*+[+-]?+[0-9]++\s*+\z"


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(column(value)) < float("inf")


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), column(value))


def parse_number(name: str) -> Column:
    """Parse a column of ASCII decimal strings as doubles; invalid or non-finite values give null."""
    text = f"string({quoted(name)})"
    value = f"try_cast({text} AS double)"
    last_byte = f"substring(binary({text}), -1)"
    # The regex is more expensive than the cast, so short-circuit it for most values. Strings that
    # sort after the digits are never numbers. For strings that start with 1-9 and end in a digit,
    # the cast accepts only valid decimals.
    can_skip_regex = f"{text} >= '1' AND {last_byte} BETWEEN X'30' AND X'39'"
    is_decimal = (
        f"{text} < ':' AND ({can_skip_regex} OR {text} RLIKE r'{DECIMAL_PATTERN}')"
    )
    return expr(f"if({is_decimal} AND abs({value}) < double('inf'), {value}, NULL)")


def parse_integer(name: str) -> Column:
    """Parse a column of ASCII integer strings as bigints; invalid or overflowing values give null."""
    text = f"string({quoted(name)})"
    return expr(
        f"if({text} RLIKE r'{INTEGER_PATTERN}', try_cast({text} AS bigint), NULL)"
    )


def whole_part(value: ColumnOrName) -> Column:
    """Truncate toward zero and return a double, or null on 32-bit integer overflow."""
    return column(value).try_cast("int").cast("double")


def percentage(count: Column, total: Column) -> Column:
    """Return the exact ``100 * count / total`` rounded half up to one decimal; null if total is 0."""
    tenths = call_function("div", 2000 * count + total, 2 * total)
    return when(total > 0, tenths / 10)
