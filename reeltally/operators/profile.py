"""Describing any table column by column. Each report scans its input once, however wide it is."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    stddev_samp,
    struct,
    when,
    zip_with,
)

from reeltally.functions.columns import ColumnOrName, column
from reeltally.functions.numbers import parse_integer, parse_number, percentage
from reeltally.functions.text import is_missing, null_if_missing, truncate_text
from reeltally.operators.ranking import top

# The types that text can be stored as, from the narrowest, and how it is converted to each.
_CONVERSIONS = {
    "bigint": parse_integer,
    "double": parse_number,
    "string": null_if_missing,
}
_VALUE_KINDS = {"missing": None, "integer": 1, "decimal": 2, "text": 3}


def schema_report(rows: DataFrame) -> list[Row]:
    """The position, name, type and nullability of each column; reads no data."""
    return [
        Row(
            ordinal=n,
            column_name=f.name,
            type=f.dataType.simpleString(),
            nullable=f.nullable,
        )
        for n, f in enumerate(rows.schema, start=1)
    ]


def preview(rows: DataFrame, size: int = 5, width: int | None = 20) -> DataFrame:
    """The first rows in the order of all columns, so the same on every run, cut to ``width``."""
    first = top(rows, [column(name).asc_nulls_last() for name in rows.columns], size)
    if width is None:
        return first
    return first.select(
        "place", *[truncate_text(name, width).alias(name) for name in rows.columns]
    )


def one_pass_report(rows: DataFrame, lines: Column) -> DataFrame:
    """Evaluate an array of structs of aggregates over the whole table, one result row for each."""
    return rows.agg(lines.alias("lines")).select(inline("lines"))


def null_counts(columns: Sequence[str]) -> Column:
    """Aggregate: the lines of ``missing_profile``, for observing a table while it is written."""
    total = count("*")

    def line(name: Column, filled: Column) -> Column:
        return struct(
            name.alias("column_name"),
            (total - filled).alias("null_cnt"),
            total.alias("total"),
            percentage(total - filled, total).alias("null_pct"),
        )

    return zip_with(
        lit(list(columns)), array(*[count(column(c)) for c in columns]), line
    )


def missing_profile(rows: DataFrame) -> DataFrame:
    """The number and percentage of nulls in every column."""
    return one_pass_report(rows, null_counts(rows.columns))


def statistics(value: ColumnOrName) -> list[Column]:
    """Aggregates: mean, sample standard deviation, minimum and maximum, ignoring nulls."""
    value = column(value).cast("double")
    return [
        avg(value).alias("mean"),
        stddev_samp(value).alias("stddev"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    ]


def numeric_summary(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The count and the ``statistics`` of each numeric column, as numbers rather than text."""
    lines = [
        struct(
            lit(name).alias("column_name"),
            count(column(name)).alias("cnt"),
            *statistics(name),
        )
        for name in columns
    ]
    return one_pass_report(rows, array(*lines))


def column_summaries(columns: Sequence[str], numbers: Mapping[str, Column]) -> Column:
    """Aggregate: each column's records and nulls, and the ``statistics`` of its ``numbers``."""

    def line(name: str) -> Column:
        number = numbers.get(name.lower(), lit(None))
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("records"),
            count_if(column(name).isNull()).alias("null_cnt"),
            count(number).alias("cnt"),
            *statistics(number),
        )

    return array(*map(line, columns))


def type_rank(text: str) -> Column:
    """1, 2 or 3 as the text needs a bigint, a double or a string; null if it is missing."""
    of_number = when(parse_integer(text).isNull(), 2).otherwise(1)
    return (
        when(is_missing(text), None)
        .when(parse_number(text).isNull(), 3)
        .otherwise(of_number)
    )


def type_name(width: Column) -> Column:
    """The type of that ``type_width``."""
    return get(lit(list(_CONVERSIONS)), width - 1)


def infer_types(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The narrowest type that each text column's values allow, and how many are of each kind."""
    columns = list(columns or rows.columns)
    texts = rows.select(*[column(name).cast("string") for name in columns])
    cells = texts.unpivot([], None, "column_name", "text")
    # One row of no kind for each column, so that an empty table still reports them all.
    names = lit(columns)
    blanks = rows.sparkSession.range(0, 1, 1, 1).select(
        explode(names).alias("column_name")
    )
    per_kind = [
        count_if(col("width").eqNullSafe(width)).alias(f"{kind}_cnt")
        for kind, width in _VALUE_KINDS.items()
    ]
    counts = (
        cells.select("column_name", type_rank("text").alias("width"))
        .unionByName(blanks.withColumn("width", lit(0)))
        .groupBy("column_name")
        .agg(*per_kind)
    )
    ordinal = array_position(names, col("column_name")).cast("int").alias("ordinal")
    inferred = (
        when(col("text_cnt") > 0, "string")
        .when(col("decimal_cnt") > 0, "double")
        .when(col("integer_cnt") > 0, "bigint")
        .otherwise("string")
    )
    report = counts.select("column_name", ordinal, *counts.columns[1:])
    return report.withColumn("inferred_type", inferred)


def with_types(rows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """These text columns converted to these types, with missing-value markers as nulls."""
    return rows.withColumns(
        {name: _CONVERSIONS[kind](name) for name, kind in types.items()}
    )


def with_inferred_types(rows: DataFrame) -> DataFrame:
    """All columns converted ``with_types`` as ``infer_types`` allows."""
    types = infer_types(rows).select("column_name", "inferred_type")
    return with_types(rows, dict(types.collect()))


def cast_failures(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The texts in these columns that are no numbers, with their counts and shares per column."""
    failures = (
        rows.unpivot([], [column(name) for name in columns], "column_name", "raw_value")
        .filter(col("raw_value").isNotNull() & parse_number("raw_value").isNull())
        .groupBy("column_name", "raw_value")
        .agg(count("*").alias("cnt"))
    )
    # One row per column. A window instead would put all of a column's failures in one task.
    totals = failures.groupBy("column_name").agg(F.sum("cnt").alias("total"))
    share = (col("cnt") / col("total")).alias("share")
    return failures.join(broadcast(totals), "column_name").select(
        *failures.columns, share
    )
