"""Compute loss curves and speedup from training logs with one row per mini-batch and worker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    try_divide,
    when,
)

from reeltally.functions.numbers import finite_or_null, is_finite
from reeltally.sources.tables import read_table

# Deduplication key: log rows that match on these columns are duplicates.
BATCH_KEY = ("job_id", "attempt", "epoch", "shard", "batch")


def compute_epoch_losses(logs: DataFrame) -> DataFrame:
    """Compute loss and duration per epoch and worker for each job's latest attempt.

    ``mean_loss`` weights batches equally, matching what training loops print. ``weighted_loss``
    weights them by batch size. Batches without a finite loss are counted separately.
    """
    loss = finite_or_null("loss")
    batch_size = col("batch_size")
    weighted_loss = try_divide(
        F.sum(loss * batch_size), F.sum(when(is_finite("loss"), batch_size))
    )
    last_attempt = F.max("attempt").over(Window.partitionBy("job_id"))
    return (
        logs.select(*BATCH_KEY, "batch_size", "loss", "seconds")
        .distinct()
        .groupBy("job_id", "attempt", "epoch", "shard")
        .agg(
            count("*").alias("batches"),
            F.sum(batch_size).alias("samples"),
            count_if(loss.isNull()).alias("bad_batches"),
            avg(loss).alias("mean_loss"),
            weighted_loss.alias("weighted_loss"),
            F.sum(finite_or_null("seconds")).alias("seconds"),
        )
        .withColumn("last_attempt", last_attempt)
        .filter("attempt = last_attempt")
        .drop("attempt", "last_attempt")
    )


def compute_loss_curves(logs: DataFrame) -> DataFrame:
    """Compute each job's mean loss per epoch, both across all workers and for worker 0.

    Training loops print only worker 0's loss; ``printed_gap`` is that loss minus the overall mean.
    """
    valid_batches = col("batches") - col("bad_batches")
    return (
        compute_epoch_losses(logs)
        .groupBy("job_id", "epoch")
        .agg(
            count("*").alias("workers"),
            try_divide(
                F.sum(col("mean_loss") * valid_batches), F.sum(valid_batches)
            ).alias("mean_loss"),
            F.max(when(col("shard") == 0, col("mean_loss"))).alias("printed_loss"),
            F.max("seconds").alias("slowest_seconds"),
        )
        .withColumn("printed_gap", col("printed_loss") - col("mean_loss"))
    )


def compare_world_sizes(logs: DataFrame) -> DataFrame:
    """Compare throughput with the single-worker baseline per experiment and world size.

    Training is synchronous, so the slowest shard determines each step's duration.
    """
    steps_df = (
        logs.filter((col("seconds") > 0) & is_finite("seconds"))
        .select("experiment_id", "world_size", *BATCH_KEY, "batch_size", "seconds")
        .distinct()
        .groupBy("experiment_id", "world_size", "job_id", "attempt", "epoch", "batch")
        .agg(F.sum("batch_size").alias("samples"), F.max("seconds").alias("seconds"))
    )
    totals_df = steps_df.groupBy("experiment_id", "world_size").agg(
        count_distinct("job_id").alias("jobs"),
        F.sum("samples").alias("samples"),
        F.sum("seconds").alias("seconds"),
    )
    world_size = col("world_size")
    throughput = col("samples") / col("seconds")
    experiment_window = Window.partitionBy("experiment_id")
    baseline = F.max(when((world_size == 1) & (throughput > 0), throughput)).over(
        experiment_window
    )
    return totals_df.withColumn(
        "speedup", when(world_size >= 1, throughput / baseline)
    ).withColumn("efficiency_pct", try_divide(100 * col("speedup"), world_size))


def compute_straggler_stats(logs: DataFrame) -> DataFrame:
    """Compute how often each worker was a step's straggler and its total wait time, per job.

    Includes all attempts. After deduplication each step has one row per worker, so window
    partitions stay small regardless of job length.
    """
    seconds = col("seconds")
    step_seconds = col("longest")
    step_window = Window.partitionBy("job_id", "attempt", "epoch", "batch")
    return (
        logs.filter((seconds > 0) & is_finite("seconds"))
        .select(*BATCH_KEY, "seconds")
        .distinct()
        .withColumn("longest", F.max(seconds).over(step_window))
        .groupBy("job_id", "shard")
        .agg(
            count("*").alias("steps"),
            count_if(seconds == step_seconds).alias("slowest_steps"),
            F.sum(seconds).alias("busy_seconds"),
            F.sum(step_seconds - seconds).alias("wait_seconds"),
        )
        .withColumn("wait_share", expr("wait_seconds / (busy_seconds + wait_seconds)"))
    )


def epoch_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report loss and duration per job, epoch and worker, using only each job's latest attempt."""
    return compute_epoch_losses(read_table(spark, data_dir, "batch_losses"))


def job_loss_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each job's mean loss per epoch across workers and the printed loss's deviation."""
    return compute_loss_curves(read_table(spark, data_dir, "batch_losses"))


def training_speedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the speedup of data-parallel training over a single worker for each experiment."""
    return compare_world_sizes(read_table(spark, data_dir, "batch_losses"))


def training_straggler_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report straggler counts and wait times per job and worker."""
    return compute_straggler_stats(read_table(spark, data_dir, "batch_losses"))
