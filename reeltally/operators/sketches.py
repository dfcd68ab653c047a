"""Approximate aggregations that use fixed-size sketches to avoid shuffling the whole table.

Each task builds its own sketches. They are merged in two stages, because with a million tasks
even the sketches would overwhelm a single reducer.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from reeltally.functions.columns import column
from reeltally.operators.profile import one_pass_report

_MERGE_GROUPS = 1024
# 2^15 HyperLogLog registers give a standard error of 0.6%.
_REGISTER_BITS = 15
# A KLL sketch of this size has a rank error below 0.1% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 4096


def _group_for_merge(df: DataFrame) -> GroupedData:
    return df.withColumn("_group", spark_partition_id() % _MERGE_GROUPS).groupBy(
        "_group"
    )


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count (``filled_cnt``) and ``distinct_estimate``."""
    partial_aggs, report_rows = [], []
    for i, name in enumerate(df.columns):
        # Hash first to support any data type, and empty strings, which the sketch would skip.
        hashed = when(column(name).isNotNull(), xxhash64(column(name)))
        partial_aggs += [
            count(column(name)).alias(f"cnt_{i}"),
            hll_sketch_agg(hashed, _REGISTER_BITS).alias(f"sketch_{i}"),
        ]
        report_rows.append(
            struct(
                lit(name).alias("column_name"),
                coalesce(F.sum(f"cnt_{i}"), lit(0)).alias("filled_cnt"),
                hll_sketch_estimate(hll_union_agg(f"sketch_{i}")).alias(
                    "distinct_estimate"
                ),
            )
        )
    return one_pass_report(_group_for_merge(df).agg(*partial_aggs), array(*report_rows))


def estimate_quantiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate each percentile (``pct``) per numeric column, with the exact non-null ``cnt``."""
    partial_aggs, report_rows = [], []
    ranks = lit([percentile / 100 for percentile in percentiles])
    for i, name in enumerate(columns):
        value = column(name).cast("double")
        partial_aggs += [
            count(value).alias(f"cnt_{i}"),
            kll_sketch_agg_double(value, _QUANTILE_SKETCH_SIZE).alias(f"sketch_{i}"),
        ]
        merged_sketch = expr(
            f"kll_merge_agg_double(sketch_{i}, {_QUANTILE_SKETCH_SIZE})"
        )
        cnt = coalesce(F.sum(f"cnt_{i}"), lit(0))
        estimates = when(cnt > 0, kll_sketch_get_quantile_double(merged_sketch, ranks))
        report_rows.append(
            struct(
                lit(name).alias("column_name"), cnt.alias("cnt"), estimates.alias("all")
            )
        )
    return (
        one_pass_report(
            _group_for_merge(df.select(*columns)).agg(*partial_aggs),
            array(*report_rows),
        )
        .select("*", posexplode(lit(list(percentiles))).alias("position", "pct"))
        .select("column_name", "pct", "cnt", get("all", "position").alias("estimate"))
    )


def frequent_values(df: DataFrame, column_name: str, min_share: float) -> DataFrame:
    """Find heavy hitters making up at least ``min_share`` of a column, with a count ``estimate``.

    All such values are returned, and none below half that share. The estimation error is at most
    ``min_share / 4`` times ``total``, the exact non-null count.
    """
    # The sketch overcounts by at most 2.7 / max_tracked of the total.
    max_tracked = math.ceil(12 / min_share)
    top_k = math.ceil(2 / min_share)
    partial_df = _group_for_merge(
        df.select(column(column_name).alias("item")).dropna()
    ).agg(
        count("*").alias("cnt"),
        expr(f"approx_top_k_accumulate(item, {max_tracked})").alias("sketch"),
    )
    # Group by a constant: without a grouping key, Spark fails on tasks with no sketch to combine.
    merged_df = partial_df.groupBy(lit(True)).agg(
        F.sum("cnt").alias("total"),
        expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
    )
    items = expr(f"approx_top_k_estimate(sketch, {top_k})")
    return (
        merged_df.select(inline(items), "total")
        .filter(col("count") >= 0.75 * min_share * col("total"))
        .toDF(column_name, "estimate", "total")
    )
