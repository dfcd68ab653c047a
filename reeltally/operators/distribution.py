"""Exact medians and cumulative distributions for groups too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from reeltally.operators.ranking import number_rows
from reeltally.operators.skew import assign_range_buckets
from reeltally.sources.scratch import checkpoint, materialise


def value_distribution(
    rows: DataFrame, keys: Sequence[str], value: str, weight: str | None = None
) -> DataFrame:
    """Return cumulative frequencies, with one row per group and distinct value, including null.

    ``equal`` counts the group's rows with that value and ``below`` those with a smaller one.
    ``cnt`` and ``mean`` cover all of the group's non-null values. ``weight`` optionally names a
    column of frequency weights.

    Rows are pre-aggregated by value. The counts are then range-partitioned into buckets and
    summed within each, so the only window over an entire group reads one row per bucket.
    """
    frequency = F.sum(weight) if weight else count("*")
    counts_df = rows.groupBy(*keys, value).agg(frequency.alias("equal"))
    bucketed_df = checkpoint(assign_range_buckets(counts_df, [*keys, value], "_slice"))
    non_null_cnt = when(col(value).isNotNull(), col("equal")).otherwise(0)

    window = Window.partitionBy(*keys)
    bucket_stats_df = (
        bucketed_df.groupBy(*keys, "_slice")
        .agg(
            F.sum(non_null_cnt).alias("size"),
            F.sum(col(value) * col("equal")).alias("total"),
        )
        .select(
            struct(*keys, "_slice").alias("_part"),
            (F.sum("size").over(window.orderBy("_slice")) - col("size")).alias(
                "_earlier"
            ),
            F.sum("size").over(window).alias("cnt"),
            try_divide(F.sum("total").over(window), F.sum("size").over(window)).alias(
                "mean"
            ),
        )
    )
    below_in_bucket = (
        F.sum(non_null_cnt).over(Window.partitionBy("_part").orderBy(value))
        - non_null_cnt
    )
    below = (col("_earlier") + below_in_bucket).alias("below")
    return (
        bucketed_df.withColumn("_part", struct(*keys, "_slice"))
        .join(bucket_stats_df, "_part")
        .select(*keys, value, "equal", below, "cnt", "mean")
    )


def describe_by_counting(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute summary statistics per group: ``cnt`` (non-null count), ``missing`` (null count),
    ``mean``, sample ``stddev``, ``min``, exact ``median`` and ``max``.

    Only distinct values are shuffled, which suits low-cardinality columns such as ratings.
    """
    value_col, frequency, below, cnt = map(col, (value, "equal", "below", "cnt"))
    # The lower median is the largest value with less than half of the values below it; the upper
    # median is the largest with at most half. They are equal when the count is odd.
    lower_median = F.max(when(2 * below < cnt, value_col))
    upper_median = F.max(when(2 * below <= cnt, value_col))
    raw_sum_squares = F.sum(frequency * F.pow(value_col - col("mean"), 2))
    sum_squares = when(F.min(value_col) == F.max(value_col), 0.0).otherwise(
        raw_sum_squares
    )
    return (
        value_distribution(rows, keys, value)
        .groupBy(*keys)
        .agg(
            F.max(cnt).alias("cnt"),
            F.sum(when(value_col.isNull(), frequency).otherwise(0)).alias("missing"),
            F.max("mean").alias("mean"),
            when(F.max(cnt) > 1, sqrt(sum_squares / (F.max(cnt) - 1))).alias("stddev"),
            F.min(value_col).alias("min"),
            (lower_median / 2 + upper_median / 2).alias("median"),
            F.max(value_col).alias("max"),
        )
    )


def describe_by_sorting(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute the same statistics as ``describe_by_counting`` for high-cardinality columns.

    A single global sort gives each group a contiguous range of row numbers, and the median is
    looked up at the midpoint of that range. Ties are broken by a hash of the whole row, so that
    repeated values can also be distributed across tasks.
    """
    hashed_df = rows.select(*keys, value, F.hash(*rows.columns).alias("_tie"))
    numbered_df = number_rows(hashed_df, [*keys, asc_nulls_last(value), "_tie"])
    stats_df = numbered_df.groupBy(*keys).agg(
        F.min("place").alias("_first"),
        count(value).alias("cnt"),
        count_if(col(value).isNull()).alias("missing"),
        avg(value).alias("mean"),
        stddev_samp(value).alias("stddev"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    )
    midpoint = explode(expr("array(_first + (cnt - 1) div 2, _first + cnt div 2)"))
    # Materialise so that Spark knows the size and can broadcast this side when it is small.
    midpoints_df = materialise(
        stats_df.withColumn("place", midpoint).drop("_first"), "middles"
    )
    return (
        numbered_df.select("place", col(value).alias("_middle"))
        .join(midpoints_df, "place")
        .groupBy(*midpoints_df.drop("place").columns)
        .agg(F.sum(col("_middle") / 2).alias("median"))
        .select(*keys, "cnt", "missing", "mean", "stddev", "min", "median", "max")
    )
