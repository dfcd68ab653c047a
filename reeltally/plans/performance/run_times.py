"""Compute speedup, efficiency and Amdahl's law fits from benchmark run logs.

The log may contain duplicate runs. Each report first deduplicates on only the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    regr_intercept,
    regr_slope,
    try_divide,
    when,
)

from reeltally.functions.numbers import finite_or_null, is_finite
from reeltally.operators.distribution import describe_by_sorting
from reeltally.sources.tables import read_table

RUN_KEY = ("bench_id", "config", "run")
LOCAL_CONFIG = "local"
UNNAMED_WORKLOAD = "Unknown"


def cluster_config_name(executors: int) -> str:
    """Return the config name for runs with the given number of executors."""
    return f"cluster(x{executors})"


def _deduplicate_runs(runs: DataFrame, *columns: str) -> DataFrame:
    deduped_df = runs.select(*RUN_KEY, *columns).distinct()
    return (
        deduped_df.fillna({"workload": UNNAMED_WORKLOAD})
        if "workload" in columns
        else deduped_df
    )


def _filter_successful_runs(runs: DataFrame) -> DataFrame:
    return runs.filter((col("seconds") > 0) & is_finite("seconds"))


def build_scaling_report(
    runs: DataFrame, base_config: str = cluster_config_name(1)
) -> DataFrame:
    """Compute mean time, speedup over ``base_config`` and efficiency per benchmark and config."""
    avg_times_df = (
        _deduplicate_runs(runs.filter(is_finite("seconds")), "executors", "seconds")
        .groupBy("bench_id", "config")
        .agg(
            F.max("executors").alias("executors"),
            count("*").alias("runs"),
            avg("seconds").alias("avg_seconds"),
        )
    )
    seconds = col("avg_seconds")
    executors = col("executors")
    base_config_seconds = when((col("config") == base_config) & (seconds > 0), seconds)
    baseline = F.max(base_config_seconds).over(Window.partitionBy("bench_id"))
    speedup = when((seconds > 0) & (executors >= 1), try_divide(baseline, seconds))
    return avg_times_df.withColumn("speedup", speedup).withColumn(
        "efficiency_pct", try_divide(100 * col("speedup"), executors)
    )


def summarise_run_times(runs: DataFrame) -> DataFrame:
    """Compute timed and failed run counts and run time statistics per workload and config."""
    times_df = _deduplicate_runs(runs, "workload", "seconds").withColumn(
        "seconds", finite_or_null("seconds")
    )
    return describe_by_sorting(times_df, ["workload", "config"], "seconds").select(
        "workload",
        "config",
        col("cnt").alias("runs"),
        col("missing").alias("failed"),
        col("mean").alias("avg_seconds"),
        *[
            col(stat).alias(f"{stat}_seconds")
            for stat in ("stddev", "min", "median", "max")
        ],
    )


def compare_local_with_cluster(runs: DataFrame) -> DataFrame:
    """Compute speedup over local mode per workload and cluster size, from benchmarks with both."""
    is_local = col("config") == LOCAL_CONFIG
    valid_df = _filter_successful_runs(runs).filter(is_local | (col("executors") >= 1))
    avg_times_df = (
        _deduplicate_runs(valid_df, "workload", "executors", "seconds")
        .groupBy(
            "bench_id", "workload", when(~is_local, col("executors")).alias("executors")
        )
        .agg(avg("seconds").alias("seconds"))
    )
    local_seconds = F.max(when(col("executors").isNull(), col("seconds")))
    return (
        avg_times_df.withColumn(
            "local", local_seconds.over(Window.partitionBy("bench_id", "workload"))
        )
        .dropna(subset=["executors", "local"])
        .groupBy("workload", "executors")
        .agg(
            count("*").alias("sessions"),
            avg("local").alias("local_seconds"),
            avg("seconds").alias("cluster_seconds"),
        )
        .withColumn("speedup", try_divide("local_seconds", "cluster_seconds"))
    )


def fit_amdahl(runs: DataFrame) -> DataFrame:
    """Fit ``seconds = serial + parallel / executors`` by least squares for each workload.

    The serial fraction of the single-executor run time sets an upper bound on the speedup.
    """
    valid_df = _filter_successful_runs(runs).filter(col("executors") >= 1)
    inverse_executors = 1 / col("executors")
    serial_seconds = col("serial_seconds")
    single_executor_seconds = serial_seconds + col("parallel_seconds")
    serial_fraction = col("serial_fraction")
    return (
        _deduplicate_runs(valid_df, "workload", "executors", "seconds")
        .groupBy("workload")
        .agg(
            count("*").alias("runs"),
            regr_intercept("seconds", inverse_executors).alias("serial_seconds"),
            regr_slope("seconds", inverse_executors).alias("parallel_seconds"),
            (F.min("executors") < F.max("executors")).alias("several_sizes"),
        )
        .filter("several_sizes")
        .drop("several_sizes")
        .withColumn(
            "serial_fraction",
            when(single_executor_seconds > 0, serial_seconds / single_executor_seconds),
        )
        .withColumn("max_speedup", when(serial_fraction > 0, 1 / serial_fraction))
    )


def scaling_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scaling report for every benchmark session in ``bench_runs``."""
    return build_scaling_report(read_table(spark, data_dir, "bench_runs"))


def run_time_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise run times and failures per workload and config across all benchmark sessions."""
    return summarise_run_times(read_table(spark, data_dir, "bench_runs"))


def local_cluster_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare local and cluster run times for each workload and cluster size."""
    return compare_local_with_cluster(read_table(spark, data_dir, "bench_runs"))


def amdahl_serial_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each workload's serial fraction and maximum theoretical speedup."""
    return fit_amdahl(read_table(spark, data_dir, "bench_runs"))
