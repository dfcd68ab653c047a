"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

What is stored there outlives any executor, so a job that loses one carries on from it.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from reeltally.session import is_single_node
from reeltally.sources import folders

_RUN_NAME = f"reeltally-{uuid.uuid4().hex}"
_run_folders: set[str] = set()
_run_folders_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors; only a local session may leave it unset."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if is_single_node(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this run's scratch folder, which is deleted on application exit."""
    run_folder = folders.join(get_shared_folder(spark), _RUN_NAME)
    with _run_folders_lock:
        if run_folder not in _run_folders:
            folders.create_temp_folder(spark, run_folder)
            _run_folders.add(run_folder)
    return folders.join(run_folder, f"{prefix}-{uuid.uuid4().hex[:12]}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame for this run, preserving its partitioning and row order."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_path(rows.sparkSession, "checkpoints"))
    checkpointed = rows.checkpoint()
    checkpoint_path = checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get()
    folders.remove_owned_folder(rows.sparkSession, checkpoint_path, on_exit=True)
    return checkpointed


def materialise(
    rows: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, enabling column pruning and size statistics."""
    path = scratch_path(rows.sparkSession, prefix)
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the block; Spark recomputes partitions if an executor is lost."""
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()
