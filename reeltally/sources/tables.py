"""Read input tables from a data folder, each a Parquet file or folder named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltally.sources import folders
from reeltally.sources.listing import file_stream_reader

# The columns of a movie export, in file order.
MOVIE_COLUMNS = (
    "movie_id",
    "title",
    "genres",
    "rating_score",
    "rating_count",
    "collect_count",
    "year",
    "countries",
    "directors",
    "summary",
)

SCHEMAS = {
    "movies_raw": ", ".join(f"{name} string" for name in MOVIE_COLUMNS),
    "movie_files": "file_id bigint, landed_at timestamp, content string",
    "movie_updates": (
        "update_id bigint, fetched_at timestamp, movie_id string, title string, genres string, "
        "rating_score string, rating_count string, collect_count string, year string"
    ),
    "text_lines": "line_id bigint, line string",
    "documents": "doc_id bigint, text string",
    "digit_images": "image_id bigint, split_name string, label int, pixels array<smallint>",
    "digit_files": "file_id bigint, split_name string, image_bytes binary, label_bytes binary",
    "net_weights": "net string, layer string, unit int, bias float, weights array<float>",
    "class_scores": "score_id bigint, model_id bigint, image_id bigint, scores array<float>",
    "batch_losses": (
        "job_id bigint, experiment_id bigint, world_size int, attempt int, epoch int, shard int, "
        "batch int, batch_size int, loss double, seconds double, logged_at timestamp"
    ),
    "bench_runs": (
        "bench_id bigint, workload string, config string, executors int, run int, "
        "seconds double, started_at timestamp"
    ),
    "sample_points": "trial_id bigint, worker int, x double, y double",
}

# A backlog is processed in micro-batches of about this size, so a restart reprocesses only one.
MICRO_BATCH_BYTES = 256 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        folders.join(data_dir, f"{name}.parquet")
    )


def read_table_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the schema inferred from its files."""
    return spark.read.parquet(folders.join(data_dir, f"{name}.parquet"))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = MICRO_BATCH_BYTES
) -> DataFrame:
    """Read a table as a stream of its existing files, followed by newly added ones."""
    # A file stream treats a plain path as a folder, but a glob pattern can also match a single file.
    pattern = folders.join(data_dir, f"{{{name}.parquet}}")
    reader = file_stream_reader(spark).option("maxBytesPerTrigger", batch_bytes)
    return reader.schema(SCHEMAS[name]).parquet(pattern)
