"""Benchmark how the top-genres query scales with the number of executors.

Each benchmark caches the ratings, runs the query once to warm up and then times several runs.
Runs use the ``bench_runs`` schema, so they work with every report in ``run_times``.
"""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from reeltally.plans.movies.genre_rules import UNRANGED, top_genres, load_ratings
from reeltally.plans.performance.run_times import (
    cluster_config_name,
    build_scaling_report,
)
from reeltally.reporting import log
from reeltally.session import get_parallelism, create_session, is_single_node
from reeltally.sources.archive import unpack_movie_files
from reeltally.sources.csv import STANDARD_LAYOUT, Layout
from reeltally.sources.tables import SCHEMAS

WORKLOAD = "genre_ratings"
EXECUTOR_COUNTS = (1, 2)
TIMED_RUNS = 3

TimedRun = tuple[int, str, str, int, int, float, datetime]


def slots_config_name(slots: int) -> str:
    """Return the config name for runs limited to the given number of task slots."""
    return f"task_slots(x{slots})"


def time_top_genres_query(
    movies: DataFrame, bench_id: int, config: str, size: int, runs: int
) -> list[TimedRun]:
    """Cache the ratings, warm up, and return timings for ``runs`` runs labelled with ``config``."""
    ratings_df = movies.select("genres", "rating_score").persist()
    timed_runs = []
    try:
        top_genres(ratings_df, UNRANGED).collect()
        for run in range(1, runs + 1):
            started_at, start = datetime.now(timezone.utc), time.perf_counter()
            top_genres(ratings_df, UNRANGED).collect()
            seconds = time.perf_counter() - start
            log.info("%s, run %d of %d: %.3f s", config, run, runs, seconds)
            timed_runs.append(
                (bench_id, WORKLOAD, config, size, run, seconds, started_at)
            )
    finally:
        ratings_df.unpersist()
    return timed_runs


def benchmark_task_slots(
    spark: SparkSession,
    input_path: str,
    slot_counts: Sequence[int] | None = None,
    runs: int = TIMED_RUNS,
) -> DataFrame:
    """Benchmark the top-genres query on movie CSV files in an existing session.

    A session's executors are fixed, so this varies ``task_slots`` instead: by default half of the
    session's cores, then twice that. Speedup and efficiency are relative to the first slot count.
    """
    half_parallelism = max(get_parallelism(spark) // 2, 1)
    slot_counts = slot_counts or (half_parallelism, 2 * half_parallelism)
    movies_df = load_ratings(spark, input_path).movies
    bench_id = time.time_ns()
    timed_runs = []
    for slots in slot_counts:
        repartitioned_df = movies_df.repartition(slots)
        timed_runs += time_top_genres_query(
            repartitioned_df, bench_id, slots_config_name(slots), slots, runs
        )
    runs_df = spark.createDataFrame(timed_runs, SCHEMAS["bench_runs"])
    return build_scaling_report(runs_df, slots_config_name(slot_counts[0])).selectExpr(
        *("config", "executors AS task_slots", "runs", "avg_seconds", "speedup"),
        f"efficiency_pct * {slot_counts[0]:d} AS efficiency_pct",
    )


def benchmark_in_new_sessions(
    input_path: str,
    executor_counts: Sequence[int] = EXECUTOR_COUNTS,
    runs: int = TIMED_RUNS,
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    layout: Layout = STANDARD_LAYOUT,
) -> list[TimedRun]:
    """Benchmark the top-genres query on movie CSV files, using a new session per executor count.

    No session may be active. Each executor has one core; local mode uses threads instead.
    """
    if SparkSession.getActiveSession() is not None:
        raise RuntimeError(
            "stop the active session first: executors are fixed when one starts"
        )
    with create_session(WORKLOAD, master, settings) as probe_session:
        is_local = is_single_node(probe_session)
    bench_id, timed_runs = time.time_ns(), []
    for executors in executor_counts:
        session_settings = {
            **(settings or {}),
            "spark.dynamicAllocation.enabled": "false",
            "spark.executor.instances": str(executors),
            "spark.executor.cores": "1",
            "spark.cores.max": str(executors),
            "spark.scheduler.minRegisteredResourcesRatio": "1.0",
        }
        session_master = f"local[{executors}]" if is_local else master
        with create_session(
            f"{WORKLOAD}-x{executors}", session_master, session_settings
        ) as spark:
            movies_df = load_ratings(spark, input_path, layout).movies
            timed_runs += time_top_genres_query(
                movies_df, bench_id, cluster_config_name(executors), executors, runs
            )
    return timed_runs


def executor_scaling_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark the top-genres query on ``movie_files`` using half and then all task slots."""
    return benchmark_task_slots(spark, unpack_movie_files(spark, data_dir))
