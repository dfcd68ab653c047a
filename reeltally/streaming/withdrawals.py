"""Convert a stream of movie updates into a changelog of rating inserts and retractions."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    crc32,
    lit,
    lpad,
    split,
    substr,
    unix_micros,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Pickle this module by value so executors need only pandas and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each column adds pandas overhead per key, so a record is serialized as one string: timestamp and
# update id as hex fields of this width (so the latest sorts highest), then rating and genres.
_HEX_WIDTH = 16

# Spark calls pandas once per state key, which costs far more than processing one movie. Movies are
# hashed into buckets: few enough to bound the calls for a backlog, but enough to keep each small.
STATE_BUCKETS = 2**18


def build_rating_changelog(updates: DataFrame) -> DataFrame:
    """Build a changelog of ``sign``, ``rating_score`` and ``genres`` from a cleaned update stream.

    A movie's latest update so far is emitted with sign 1, and the record it supersedes with -1.
    State holds one record per movie, bucketed by a hash of its id. Tasks first pre-aggregate each
    Arrow batch to one update per movie, so a hot key shuffles few rows to its bucket.
    """
    sort_key = concat(
        _to_sortable_hex(unix_micros("fetched_at")), _to_sortable_hex(col("update_id"))
    )
    record = concat(sort_key, col("rating_score").cast("string"), lit(" "), "genres")
    records_df = updates.select("movie_id", record.alias("record"))
    changelog_df = (
        records_df.mapInArrow(_latest_records_per_batch, records_df.schema)
        .withColumn("bucket", crc32(col("movie_id").cast("binary")) % STATE_BUCKETS)
        .groupBy("bucket")
        .applyInPandasWithState(
            _upsert_with_retractions,
            "change string",
            "movie_ids array<string>, records array<string>",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    fields = split(substr("change", lit(2 * _HEX_WIDTH + 2)), " ", 2)
    return changelog_df.select(
        when(col("change").startswith("+"), 1).otherwise(-1).alias("sign"),
        fields[0].cast("double").alias("rating_score"),
        fields[1].alias("genres"),
    )


def _to_sortable_hex(column: Column) -> Column:
    """Encode signed integers as order-preserving, fixed-width hex, with nulls sorting first."""
    return lpad(F.hex(coalesce(column.bitwiseXOR(-(2**63)), lit(0))), _HEX_WIDTH, "0")


def _latest_records_per_batch(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grouped = pa.table(batch).group_by("movie_id", use_threads=False)
        latest_records = grouped.aggregate([("record", "max")])
        yield from latest_records.rename_columns(batch.schema.names).to_batches()


def _upsert_with_retractions(
    bucket: tuple, arrived: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    current_records = dict(zip(*state.get)) if state.exists else {}
    upserts = {}
    for pdf in arrived:
        for movie_id, record in zip(pdf["movie_id"].tolist(), pdf["record"].tolist()):
            if record > (upserts.get(movie_id) or current_records.get(movie_id, "")):
                upserts[movie_id] = record
    if upserts:
        inserts = [f"+{record}" for record in upserts.values()]
        retractions = [
            f"-{current_records[movie_id]}"
            for movie_id in upserts
            if movie_id in current_records
        ]
        current_records |= upserts
        state.update((list(current_records), list(current_records.values())))
        yield pd.DataFrame({"change": inserts + retractions})
