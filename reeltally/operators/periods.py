"""Build validity periods (SCD Type 2 history) from a feed of per-key observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    max_by,
    row_number,
    struct,
    when,
)

from reeltally.operators.skew import (
    HOT_KEY_ROWS,
    build_hot_key_predicate,
    assign_range_buckets,
)
from reeltally.session import get_shuffle_partitions
from reeltally.sources.scratch import materialise

_PERIOD_COLUMNS = (
    "key",
    "period_no",
    "value",
    "valid_from",
    "valid_to",
    "observations",
)


def build_validity_periods(
    df: DataFrame,
    key: str,
    time: str,
    sequence: str,
    value: str,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Collapse each key's consecutive observations with the same value into one period.

    Observations are deduplicated and ordered by ``time``, which must not be null, then by
    ``sequence``. The result has ``key``, a 1-based ``period_no``, ``value``, ``valid_from``,
    ``valid_to`` (null for the current period) and the number of ``observations``.

    Regular keys need one shuffle. Hot keys are range-partitioned into buckets that are processed
    in parallel, and periods that span bucket boundaries are merged afterwards.
    """
    observations_df = df.select(key, time, sequence, value).toDF(
        "key", "time", "sequence", "value"
    )
    is_hot = build_hot_key_predicate(observations_df, ["key"], hot_rows)
    if is_hot is None:
        periods_df = _build_regular_key_periods(observations_df)
    else:
        regular_df = _build_regular_key_periods(observations_df.filter(~is_hot))
        periods_df = regular_df.unionByName(
            _build_hot_key_periods(observations_df.filter(is_hot))
        )
    return periods_df.select(*_PERIOD_COLUMNS).withColumnsRenamed(
        {"key": key, "value": value}
    )


def _build_group_periods(
    observations_df: DataFrame, group_cols: list[str]
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy("time", "sequence")
    row_no = col("seen")
    period_starts_df = observations_df.withColumns(
        {
            "seen": row_number().over(window),
            "previous": lag("value").over(window),
            "total": count("*").over(Window.partitionBy(*group_cols)),
        }
    ).filter((row_no == 1) | ~col("value").eqNullSafe(col("previous")))
    return period_starts_df.select(
        *group_cols,
        row_number().over(window).cast("bigint").alias("period_no"),
        "value",
        col("time").alias("valid_from"),
        lead("time").over(window).alias("valid_to"),
        (coalesce(lead(row_no).over(window), col("total") + 1) - row_no).alias(
            "observations"
        ),
    )


def _build_regular_key_periods(observations_df: DataFrame) -> DataFrame:
    return _build_group_periods(observations_df.repartition("key").distinct(), ["key"])


def _build_hot_key_periods(observations_df: DataFrame) -> DataFrame:
    bucketed_df = assign_range_buckets(
        observations_df.distinct(), ["key", "time", "sequence"], "slice"
    )
    # The window's default hash partitioning would give some tasks several buckets and others none.
    bucketed_df = bucketed_df.repartitionById(
        get_shuffle_partitions(observations_df.sparkSession), "slice"
    )
    local_periods_df = materialise(
        _build_group_periods(bucketed_df, ["key", "slice"]), "periods"
    )
    local_periods_df = local_periods_df.withColumnRenamed("period_no", "local_no")

    is_bucket_start = col("local_no") == 1
    is_boundary = is_bucket_start | col("valid_to").isNull()
    boundary_window = Window.partitionBy("key").orderBy("slice", "local_no")
    is_unchanged = (
        lag(struct("value")).over(boundary_window).eqNullSafe(struct("value"))
    )
    new_periods = when(is_bucket_start, (~is_unchanged).cast("int")).otherwise(
        col("local_no") - 1
    )
    valid_to = coalesce("valid_to", lead("valid_from").over(boundary_window))
    boundary_df = (
        local_periods_df.filter(is_boundary)
        .withColumns({"new_periods": new_periods, "valid_to": valid_to})
        .withColumn("period_no", F.sum("new_periods").over(boundary_window))
    )

    merged_df = boundary_df.groupBy("key", "period_no", "value").agg(
        F.min("valid_from").alias("valid_from"),
        max_by("valid_to", "slice").alias("valid_to"),
        F.sum("observations").alias("observations"),
    )
    join_key = struct("key", "slice").alias("part")
    # Safe to broadcast: at most one row per shuffle partition plus one per hot key.
    offsets_df = boundary_df.filter(is_bucket_start).select(
        join_key, col("period_no").alias("first_no")
    )
    interior_df = (
        local_periods_df.filter(~is_boundary)
        .select("*", join_key)
        .join(broadcast(offsets_df), "part")
        .withColumn("period_no", col("first_no") + col("local_no") - 1)
    )
    return merged_df.unionByName(interior_df.select(*_PERIOD_COLUMNS))
