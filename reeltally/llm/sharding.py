"""Bin-pack documents into size-balanced shards without splitting groups across shards."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    crc32,
    desc,
    expr,
    get,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from reeltally.functions.columns import ColumnOrName, column, long_array
from reeltally.llm.batches import to_utf8_bytes
from reeltally.llm.packing import best_fit_decreasing, find_tight_capacity
from reeltally.operators.ranking import number_rows
from reeltally.operators.skew import lookup_join
from reeltally.sources.scratch import materialise

# Storage overhead per document in bytes, on top of its text.
RECORD_OVERHEAD = 16
# The packing plan is broadcast and has a few entries per shard, so the shard count is capped.
MAX_SHARDS = 2_000_000
# Sizes are rounded up to this many significant bits, which adds under 0.05% and leaves at most
# 108,544 distinct values. Sizes below 4096 are unchanged.
_SIZE_BITS = 12


def pack_groups(
    df: DataFrame,
    group_col: ColumnOrName,
    size_col: ColumnOrName,
    shards: int | None = None,
    capacity: int | None = None,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both contiguous and zero-based.

    Groups are packed with best-fit decreasing. Given ``capacity``, they use as few shards as that
    heuristic finds. Given ``shards``, the smallest capacity that fits within that count is used,
    which balances shard sizes. With very few groups, trailing shards may be empty.

    A group that exceeds the capacity gets its own shard. Null is a valid group key. Null and
    negative sizes count as zero, and the minimum group size is one. Equal-sized groups are ordered
    by hash. Duplicate rows each get a slot, and existing ``shard`` or ``slot`` columns are
    replaced. Planning collects only the histogram of rounded sizes to the driver.
    """
    if (shards is None) == (capacity is None) or (shards or capacity or 0) < 1:
        raise ValueError("give either a number of shards or a capacity, of at least 1")
    passthrough_cols = [
        column(name) for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    sized_rows = df.select(
        xxhash64(column(group_col)).alias("group"),
        greatest(column(size_col).cast("bigint"), lit(0)).alias("size"),
        struct(*passthrough_cols).alias("row"),
    )
    sized_rows = materialise(
        sized_rows.withColumn("serial", monotonically_increasing_id()), "sized"
    )
    groups = sized_rows.groupBy("group").agg(
        greatest(F.sum("size"), lit(1)).alias("size")
    )
    groups = number_rows(
        groups.withColumn("size", _round_up_size("size")), [desc("size"), "group"]
    )

    histogram = sorted(
        map(tuple, groups.groupBy("size").count().collect()), reverse=True
    )
    min_shards = (
        shards
        or sum(min(size, capacity) * count for size, count in histogram) // capacity
    )
    if min_shards > MAX_SHARDS:
        raise ValueError(
            f"{min_shards} shards or more are too many; the most is {MAX_SHARDS}"
        )
    runs = best_fit_decreasing(
        histogram, capacity or find_tight_capacity(histogram, shards)
    )
    bins, run_lengths = np.array(runs, np.int64).reshape(-1, 2).T
    plan = df.sparkSession.sparkContext.broadcast(
        (bins.astype(np.int32), np.cumsum(run_lengths))
    )

    @arrow_udf("int")
    def lookup_shard(ranks: pa.Array) -> pa.Array:
        run_bins, run_ends = plan.value
        return pa.array(run_bins[np.searchsorted(run_ends, ranks.to_numpy())])

    assignments = materialise(
        groups.select("group", lookup_shard("place").alias("shard")), "placed"
    )
    return _with_slots(lookup_join(sized_rows, assignments, ["group"])).select(
        "row.*", "shard", "slot"
    )


def shard_documents(
    docs: DataFrame,
    shards: int | None = None,
    capacity: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Build a manifest of each row's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Identical texts share a shard; see ``pack_groups``. ``size`` is the UTF-8 byte length plus
    ``RECORD_OVERHEAD``, with null text treated as empty. Texts are read once and never shuffled.
    """
    text = to_utf8_bytes(text_col)
    doc_metadata = docs.select(
        column(id_col).cast("bigint").alias("doc_id"),
        (length(text).cast("bigint") + RECORD_OVERHEAD).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
    )
    return pack_groups(doc_metadata, "text_hash", "size", shards, capacity).drop(
        "text_hash"
    )


def _round_up_size(size_col: str) -> Column:
    excess_bits = f"greatest(length(bin({size_col})) - {_SIZE_BITS}, 0)"
    return expr(
        f"shiftleft(shiftright({size_col} - 1, {excess_bits}) + 1, {excess_bits})"
    )


def _with_slots(df: DataFrame) -> DataFrame:
    """Number rows within each shard using one global sort; shards and groups may span partitions."""
    numbered = number_rows(df, ["shard", "group", xxhash64("row"), "serial"])
    row_counts = dict(numbered.groupBy("shard").count().collect())
    shard_starts = long_array(
        accumulate((row_counts[shard] for shard in sorted(row_counts)), initial=1)
    )
    return numbered.withColumn("slot", col("place") - get(shard_starts, "shard"))
