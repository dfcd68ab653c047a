"""Benchmark how CNN classifier training scales with the number of workers."""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from reeltally.learning.averaging import train_with_parameter_averaging
from reeltally.learning.lockstep import Schedule
from reeltally.learning.network import CONVOLUTIONAL
from reeltally.plans.digits.images import examples
from reeltally.plans.performance.run_times import cluster_config_name
from reeltally.sources.tables import SCHEMAS

WORKLOAD = "cnn_epoch"
WORKER_COUNTS = (1, 3)


def time_training(
    images: DataFrame,
    worker_counts: Sequence[int] = WORKER_COUNTS,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Time parameter-averaging training per worker count, with one ``bench_runs`` row per epoch."""
    spark = images.sparkSession
    bench_id = time.time_ns()
    timed_runs = []
    train_df = examples(images, "train")
    for workers in worker_counts:
        config, started_at = cluster_config_name(workers), datetime.now(timezone.utc)
        models = train_with_parameter_averaging(
            train_df, CONVOLUTIONAL, replace(schedule, workers=workers)
        )
        timed_runs += [
            (
                bench_id,
                WORKLOAD,
                config,
                workers,
                metrics["epoch"],
                metrics["seconds"],
                started_at,
            )
            for model in models
            for metrics in model.history
        ]
    return spark.createDataFrame(timed_runs, SCHEMAS["bench_runs"])
