"""Top-N queries, top-N per group and global row numbering."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    struct,
)

from reeltally.functions.columns import long_array
from reeltally.sources.scratch import checkpoint, materialise

Order = Sequence[Column | str]

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_BITS = 33
# Cap on score thresholds, to keep the broadcast small. Groups in one hash bucket share the lowest.
MAX_BARS = 65_536


def top(df: DataFrame, order_by: Order, size: int) -> DataFrame:
    """Return the top ``size`` rows with a 1-based ``place``. Each task emits at most that many."""
    # Only the rows remaining after the limit are coalesced into one partition for numbering.
    top_df = (
        df.orderBy(*order_by).limit(size).coalesce(1).sortWithinPartitions(*order_by)
    )
    return top_df.selectExpr("int(monotonically_increasing_id() + 1) AS place", "*")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, size: int
) -> DataFrame:
    """Return the top ``size`` rows of each group with a 1-based ``place``.

    Spark pushes limits of up to 1000 below the shuffle, so a group of any size contributes at
    most ``size`` rows per task.
    """
    row_no = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_no).filter(col("place") <= size)


def top_distinct(
    df: DataFrame, score_col: str, tie_breakers: Order, size: int
) -> DataFrame:
    """Return the ``top`` distinct rows by descending numeric ``score_col``, then ``tie_breakers``.

    A row below the ``size`` highest distinct scores cannot be in the result. Scanning only the
    scores to find this threshold avoids shuffling the whole table for deduplication.
    """
    top_scores_df = (
        df.select(_level(score_col)).distinct().orderBy(desc("_level")).limit(size)
    )
    candidates_df = df.filter(
        _level(score_col) >= top_scores_df.agg(F.min("_level")).scalar()
    )
    return top(candidates_df.distinct(), [desc(score_col), *tie_breakers], size)


def top_distinct_per_group(
    df: DataFrame, keys: Sequence[str], score_col: str, tie_breakers: Order, size: int
) -> DataFrame:
    """Return the top ``size`` distinct rows of each group; see ``top_distinct``."""
    hash_bucket = pmod(F.hash(*keys), lit(MAX_BARS)).alias("_slot")
    scores_df = df.select(*keys, _level(score_col)).distinct()
    top_scores_df = top_per_group(scores_df, keys, [desc("_level")], size)
    thresholds_df = top_scores_df.groupBy(hash_bucket).agg(
        F.min("_level").alias("_bar")
    )
    candidates_df = (
        df.select("*", hash_bucket)
        .join(broadcast(thresholds_df), "_slot")
        .filter(_level(score_col) >= col("_bar"))
        .drop("_slot", "_bar")
    )
    return top_per_group(
        candidates_df.distinct(), keys, [desc(score_col), *tie_breakers], size
    )


def _level(score_col: str) -> Column:
    return coalesce(score_col, lit(float("-inf"))).alias("_level")


def last_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by`` values (nulls are lowest).

    Map-side aggregation reduces a hot key to one row per task before the shuffle.
    """
    other_cols = [name for name in df.columns if name != key and name not in order_by]
    latest_df = df.groupBy(key).agg(F.max(struct(*order_by, *other_cols)).alias("last"))
    return latest_df.select(key, "last.*").select(*df.columns)


def number_rows(df: DataFrame, order_by: Order, keep_order: bool = False) -> DataFrame:
    """Add a 1-based global row number, ``place``. With ``keep_order``, the output stays sorted.

    Rows are sorted globally and numbered within each partition; only partition sizes are collected,
    to compute the offsets. Materialising the sorted rows ensures that sizes and rows come from the
    same sort. A checkpoint preserves row order, while Parquet is more compact.
    """
    return number_presorted_rows(df.orderBy(*order_by), keep_order)


def number_presorted_rows(df: DataFrame, keep_order: bool = True) -> DataFrame:
    """Add global row numbers to an already sorted DataFrame; see ``number_rows``."""
    sorted_df = df.withColumn("_id", monotonically_increasing_id())
    sorted_df = (
        checkpoint(sorted_df) if keep_order else materialise(sorted_df, "sorted")
    )
    partition_id = shiftright("_id", _ROW_INDEX_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(p, 0) for p in range(max(sizes, default=0))), initial=1
    )
    row_no = get(long_array(offsets), partition_id) + col("_id").bitwiseAND(
        2**_ROW_INDEX_BITS - 1
    )
    return sorted_df.select(row_no.alias("place"), *df.columns)
