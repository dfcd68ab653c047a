"""Monitor training jobs from their stream of mini-batch logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, try_divide
from pyspark.sql.streaming import StreamingQuery

from reeltally.functions.numbers import finite_or_null, is_finite
from reeltally.plans.performance.training_logs import BATCH_KEY
from reeltally.sources.store import Table
from reeltally.streaming.jobs import StreamingJob
from reeltally.streaming.live_table import (
    IncrementalTable,
    deduplicate_stream,
    use_rocksdb_state_store,
)

_EPOCH_KEY = ("job_id", "attempt", "epoch")
_TOTALS_SCHEMA = (
    "job_id bigint, attempt int, epoch int, batches bigint, samples bigint, losses bigint, "
    "loss_total double, diverged boolean, last_logged_at timestamp"
)


def _merge_epoch_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*_EPOCH_KEY).agg(
        *[
            F.sum(name).alias(name)
            for name in ("batches", "samples", "losses", "loss_total")
        ],
        *[F.max(name).alias(name) for name in ("diverged", "last_logged_at")],
    )


def _aggregate_logs_by_epoch(logs: DataFrame) -> DataFrame:
    return logs.groupBy(*_EPOCH_KEY).agg(
        count("*").alias("batches"),
        F.sum("batch_size").alias("samples"),
        count_if(is_finite("loss")).alias("losses"),
        F.sum(finite_or_null("loss")).alias("loss_total"),
        (count_if(~is_finite("loss")) > 0).alias("diverged"),
        F.max("logged_at").alias("last_logged_at"),
    )


def _epoch_totals_table(spark: SparkSession, path: str) -> IncrementalTable:
    return IncrementalTable(
        Table(spark, path, _TOTALS_SCHEMA), _merge_epoch_totals, key="job_id"
    )


def maintain_epoch_progress(
    logs: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains progress and loss per attempt and epoch, ignoring duplicates."""
    deduplicated_df = deduplicate_stream(
        logs.select(*BATCH_KEY, "batch_size", "loss", "logged_at")
    )
    with use_rocksdb_state_store(logs.sparkSession):
        return _epoch_totals_table(logs.sparkSession, path).follow(
            deduplicated_df, _aggregate_logs_by_epoch, interval, "update"
        )


def epoch_progress(spark: SparkSession, path: str) -> DataFrame:
    """Read per-epoch metrics; ``diverged`` is true if any loss in the epoch is NaN or infinite."""
    mean_loss = try_divide("loss_total", "losses").alias("mean_loss")
    totals_df = _epoch_totals_table(spark, path).read()
    return totals_df.select(
        *_EPOCH_KEY, "batches", "samples", mean_loss, "diverged", "last_logged_at"
    )


EPOCH_PROGRESS = StreamingJob("batch_losses", maintain_epoch_progress, epoch_progress)


def stream_epoch_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``batch_losses`` and return the progress and loss for each epoch."""
    return EPOCH_PROGRESS.run(spark, data_dir)
