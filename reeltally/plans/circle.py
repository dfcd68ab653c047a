"""Monte Carlo estimation of pi from points sampled by workers in the unit square."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide

from reeltally.functions.numbers import is_finite
from reeltally.sources.tables import read_table


def count_worker_hits(points_df: DataFrame) -> DataFrame:
    """Count finite ``points`` and ``hits`` (in or on the unit circle) per trial and worker."""
    x, y = col("x"), col("y")
    is_valid = is_finite(x) & is_finite(y)
    return points_df.groupBy("trial_id", "worker").agg(
        count_if(is_valid).alias("points"),
        count_if(is_valid & (x * x + y * y <= 1)).alias("hits"),
    )


def estimate_pi(points_df: DataFrame) -> DataFrame:
    """Estimate pi for each trial as four times the hit ratio across all of its workers."""
    return (
        count_worker_hits(points_df)
        .groupBy("trial_id")
        .agg(
            count("*").alias("workers"),
            F.sum("points").alias("points"),
            F.sum("hits").alias("hits"),
        )
        .withColumn("estimate", try_divide(4 * col("hits"), "points"))
    )


def circle_hit_ratio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pi for each trial in the ``sample_points`` table."""
    return estimate_pi(read_table(spark, data_dir, "sample_points"))
