"""Data skew mitigation: hot key detection, salted joins and range partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from reeltally.functions.columns import quoted
from reeltally.session import get_parallelism, get_shuffle_partitions

# Keys with fewer rows than this fit comfortably in a single task.
HOT_KEY_ROWS = 50_000
# Any key outside the 1000 most frequent holds less than 0.1% of the rows.
MAX_HOT_KEYS = 1000
# Expected sample count for a key at the threshold, which estimates its size to within about 10%.
_SAMPLED_ROWS_PER_HOT_KEY = 100


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan with fewer partitions than cores, so expensive work uses every core.

    A large input already has enough partitions and is returned unchanged, without a shuffle.
    """
    min_partitions = get_parallelism(df.sparkSession)
    return (
        df
        if df.rdd.getNumPartitions() >= min_partitions
        else df.repartition(min_partitions, *keys)
    )


def build_hot_key_predicate(
    df: DataFrame, keys: Sequence[str], hot_rows: int = HOT_KEY_ROWS
) -> Column | None:
    """Return a predicate for keys with roughly ``hot_rows`` rows or more, or None if none exist.

    Hot keys are detected by sampling, and at most ``MAX_HOT_KEYS`` hashes are collected to the
    driver. The predicate only affects partitioning, so results never depend on the sample.
    """
    sample_df = df.select(*keys).sample(
        min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_rows), seed=0
    )
    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
    hot_keys = (
        sample_df.groupBy(expr(key_hash).alias("key_hash"))
        .agg(count("*").alias("seen"))
        .filter(col("seen") >= min(hot_rows, _SAMPLED_ROWS_PER_HOT_KEY))
        .orderBy(desc("seen"), "key_hash")
        .take(MAX_HOT_KEYS)
    )
    if not hot_keys:
        return None
    return expr(f"{key_hash} IN ({', '.join(f'{row.key_hash}L' for row in hot_keys)})")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    Spark broadcasts a small lookup table automatically. Otherwise, hot key rows are salted by
    source partition ID, and the matching lookup rows are replicated once per salt. The join keys
    must have the same types on both sides.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a salted join cannot keep unmatched lookup rows, as {how!r} would"
        )
    if any(
        df.schema[key].dataType != lookup_df.schema[key].dataType for key in join_keys
    ):
        raise ValueError(
            f"the keys {list(join_keys)} must have the same types on both sides"
        )
    is_hot = (
        None
        if fits_broadcast(lookup_df)
        else build_hot_key_predicate(df, join_keys, hot_rows)
    )
    if is_hot is None:
        return df.join(lookup_df, list(join_keys), how)
    num_salts = when(is_hot, get_shuffle_partitions(df.sparkSession)).otherwise(1)
    salted_df = df.withColumn("_salt", spark_partition_id() % num_salts)
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def assign_range_buckets(
    df: DataFrame, order_by: Sequence[Column | str], bucket_col: str
) -> DataFrame:
    """Range-partition rows into similarly sized buckets, with ordered IDs in ``bucket_col``.

    A window partitioned by group and bucket is bounded by the bucket size, however large the group.
    Spark resamples range boundaries for every plan, so materialise the result before reusing it.
    """
    return df.repartitionByRange(*order_by).withColumn(bucket_col, spark_partition_id())
