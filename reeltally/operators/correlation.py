"""Pairwise Pearson and Spearman correlations between numeric columns."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    lit,
    posexplode,
    sqrt,
    struct,
    try_divide,
)

from reeltally.functions.columns import column
from reeltally.operators.distribution import value_distribution
from reeltally.operators.skew import lookup_join
from reeltally.sources.scratch import materialise


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``cnt``, ``pearson`` and ``spearman`` for each ``column_a`` and later ``column_b``.

    Nulls are dropped pairwise before ranking, and ties get their average rank. Both coefficients
    are null if either column is constant over the remaining rows. Rows are pre-aggregated by
    value pair, and ranks are computed over range partitions of the distinct values, so no single
    task processes an entire column.
    """
    pairs = list(combinations(columns, 2))
    structs = [struct(*map(_as_side, pair, "xy")) for pair in pairs]
    pairs_df = df.select(posexplode(array(*structs)).alias("pair", "both")).select(
        "pair", "both.*"
    )
    pairs_df = materialise(pairs_df.dropna().groupBy("pair", "x", "y").count(), "cells")

    values_df = pairs_df.unpivot(["pair", "count"], ["x", "y"], "side", "value")
    centred_df = materialise(_centre_values(values_df), "centred")
    for side in "xy":
        side_df = centred_df.filter(col("side") == side).drop("side")
        side_df = side_df.toDF("pair", side, f"{side}_value", f"{side}_rank")
        pairs_df = lookup_join(pairs_df, side_df, ["pair", side])
    corr_df = pairs_df.groupBy("pair").agg(
        F.sum("count").alias("cnt"),
        _correlation("value").alias("pearson"),
        _correlation("rank").alias("spearman"),
    )
    pair_names = posexplode(array(*map(lit, map(list, pairs)))).alias("pair", "names")
    report_df = (
        df.sparkSession.range(0, 1, 1, 1)
        .select(pair_names)
        .join(corr_df, "pair", "left")
    )
    return report_df.selectExpr(
        "names[0] AS column_a",
        "names[1] AS column_b",
        "nvl(cnt, 0) AS cnt",
        "pearson",
        "spearman",
    )


def _as_side(name: str, side: str) -> Column:
    return column(name).cast("double").alias(side)


def _centre_values(values_df: DataFrame) -> DataFrame:
    """Mean-centre each distinct value and its rank, per column pair and side.

    Values are min-max scaled first to avoid precision loss from large magnitudes or offsets.
    A constant side scales to null.
    """
    keys = ["pair", "side"]
    distribution_df = value_distribution(values_df, keys, "value", weight="count")
    bounds_df = values_df.groupBy(*keys).agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    scaled = expr("try_divide(value / 2 - low / 2, high / 2 - low / 2)")
    mean = (F.sum(scaled * col("count")) / F.sum("count")).alias("centre")
    # Safe to broadcast: there are only two rows per column pair.
    means_df = (
        values_df.join(broadcast(bounds_df), keys).groupBy(*bounds_df.columns).agg(mean)
    )
    rank = expr("(below + equal / 2) / cnt - 0.5 AS rank")
    deviation = (scaled - col("centre")).alias("distance")
    return distribution_df.join(broadcast(means_df), keys).select(
        *keys, "value", deviation, rank
    )


def _correlation(suffix: str) -> Column:
    x = col(f"x_{suffix}")
    y = col(f"y_{suffix}")
    count = col("count")
    return try_divide(
        F.sum(count * x * y), sqrt(F.sum(count * x * x) * F.sum(count * y * y))
    )
