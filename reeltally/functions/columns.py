"""Helpers for referencing columns and building literals."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, expr, lit, split

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, treating dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Convert an exact column name to a Column; return an existing Column unchanged."""
    return value if isinstance(value, Column) else expr(quoted(value))


def evaluate_once(value: Column) -> Column:
    """Wrap an expression in a generator so downstream filters do not re-evaluate it.

    Predicate pushdown inlines a plain projection into every filter that references it, but does
    not inline generator output. Only one such column can be added per projection.
    """
    return explode(array(value))


def long_array(values: Iterable[int]) -> Column:
    """Build a non-empty ``array<bigint>`` constant of any length from a single string literal."""
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")
