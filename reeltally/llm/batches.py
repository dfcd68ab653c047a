"""Size-bounded text batching for Arrow UDFs, and per-worker state caching."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from reeltally.functions.columns import ColumnOrName
from reeltally.llm.documents import text_or_empty

# Batches of this size keep numpy arrays within the CPU cache.
MAX_BATCH_BYTES = 2**18
# Fixed cost added to each row, so batches of empty strings are also bounded.
_ROW_OVERHEAD_BYTES = 64


def to_utf8_bytes(text: ColumnOrName) -> Column:
    """Cast text to binary so malformed UTF-8 can pass through Arrow; null becomes empty bytes."""
    return text_or_empty(text).cast("binary")


def iter_batch_slices(
    texts: pa.Array, max_batch_bytes: int = MAX_BATCH_BYTES
) -> Iterator[slice]:
    """Yield consecutive batch slices, each exceeding ``max_batch_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    batch_ids = (np.cumsum(sizes) - sizes) // max_batch_bytes
    starts = np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))


def map_text_batches(
    batch_fn: Callable[[list[bytes]], pa.Array], text: ColumnOrName, return_type: str
) -> Column:
    """Apply ``batch_fn`` to batches of UTF-8 texts in an Arrow UDF that returns ``return_type``."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(texts[rows].to_pylist()) for rows in iter_batch_slices(texts)]
        )

    return arrow_udf(apply_in_batches, return_type)(to_utf8_bytes(text))


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *data: object
) -> Callable[[], T]:
    """Broadcast plain ``data`` and return a getter that lazily builds ``factory(*data)`` in tasks.

    Each Python worker builds the object once and reuses it, along with its internal caches, until
    the worker runs a task that does not reference the broadcast.
    """
    broadcast_state = spark.sparkContext.broadcast({"data": data})

    def get_or_create() -> T:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["data"])
        return state["built"]

    return get_or_create


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths, as an Arrow ListArray."""
    offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
