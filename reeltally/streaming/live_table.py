"""Exactly-once streaming writes to versioned tables."""

from __future__ import annotations

import math
from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from reeltally.operators.skew import lookup_join
from reeltally.session import default_settings
from reeltally.sources import folders
from reeltally.sources.store import Table, parse_version_range

Transform = Callable[[DataFrame], DataFrame]
BatchWriter = Callable[[DataFrame, int], object]

PARTS_PER_FOLD = 8

# Keep state that grows with the data on disk, and checkpoint only its changelog.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Use RocksDB state for queries started in this context, unless the session overrides it."""
    return default_settings(spark, _ROCKSDB_STATE_SETTINGS)


def limit_state_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit partitions for queries started in this context, as each commits state every batch."""
    return default_settings(spark, {"spark.sql.shuffle.partitions": "4"})


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream, no matter how late duplicates arrive. Requires update output mode.

    ``dropDuplicates`` would shuffle every copy of a row to the same task. An aggregation combines
    them before the shuffle, and a row is new if it was first and last seen in the same micro-batch.
    """
    return (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


@dataclass(frozen=True)
class IncrementalTable:
    """A table of partial aggregates, which ``fold`` merges into one row per key.

    Each micro-batch appends only its own partial aggregate. Every 8th batch compacts the last 8
    into one part, every 64th the last 64, and so on, limiting part count and write amplification.
    Compaction skips a part much larger than all later ones combined, so small changes never
    rewrite a large table. With ``stays_small``, every write compacts the whole table instead. The
    batch id is the table version, so a batch replayed after a failure is not written twice.
    """

    table: Table
    fold: Transform
    stays_small: bool = False
    # Merge key: a non-null column that must match for rows to be merged.
    key: str | None = None
    # A part that reaches this size is never compacted again, nor is any earlier part.
    settled_bytes: float = math.inf

    def read(self) -> DataFrame:
        """Read the current result. With a ``key``, the oldest part's unchanged rows skip the merge."""
        parts = self.table.parts()
        if len(parts) < 2:
            return self.table.read(parts)
        if self.key is None:
            return self.fold(self.table.read(parts))
        base_df = self.table.read(parts[:1])
        delta_df = self.table.read(parts[1:])
        unmatched_df, matched_df = (
            lookup_join(base_df, delta_df.select(self.key), [self.key], how)
            for how in ("left_anti", "left_semi")
        )
        return unmatched_df.unionByName(
            self.fold(delta_df.unionByName(matched_df))
        ).select(delta_df.columns)

    def has(self, batch_id: int) -> bool:
        """Return whether the micro-batch is already committed."""
        return self.table.version() >= batch_id

    def add(self, partial_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's partial aggregate, which must have one row per key."""
        compaction_span = 1
        while (batch_id + 1) % (compaction_span * PARTS_PER_FOLD) == 0:
            compaction_span *= PARTS_PER_FOLD
        since = (
            0
            if self.stays_small
            else self._after_heavy_parts(batch_id + 1 - compaction_span)
        )
        if parts_to_compact := self.table.parts(since):
            partial_df = self.fold(
                partial_df.unionByName(self.table.read(parts_to_compact))
            )
        self.table.replace(partial_df, batch_id, since)

    def follow(
        self,
        stream_df: DataFrame,
        aggregate_batch: Transform,
        interval: str | None,
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that applies ``aggregate_batch`` to each micro-batch and adds the result."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.add(aggregate_batch(batch_df), batch_id)

        return for_each_new_batch(stream_df, self.table, write_batch, interval, mode)

    def _after_heavy_parts(self, since: int) -> int:
        parts = self.table.parts(since)
        sizes = [folders.size(self.table.spark, part) for part in parts]
        while parts and (
            sizes[0] > 2 * sum(sizes[1:]) > 0 or max(sizes) >= self.settled_bytes
        ):
            since, parts, sizes = (
                parse_version_range(parts[0]).stop,
                parts[1:],
                sizes[1:],
            )
        return since


def for_each_new_batch(
    stream_df: DataFrame,
    table: Table,
    write_batch: BatchWriter,
    interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` on each batch whose id exceeds the table version.

    The checkpoint is stored inside the table directory so that the two stay in sync.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.version() < batch_id:
            write_batch(batch_df, batch_id)
        else:
            # The batch is already committed, but it must be evaluated for the query state to advance.
            batch_df.write.format("noop").mode("append").save()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=folders.join(table.path, "_checkpoint"))
