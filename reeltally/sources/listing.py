"""List the files under a folder as a batch or streaming DataFrame, without opening them."""

from __future__ import annotations

from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from reeltally.session import get_parallelism, default_settings

Paths = str | list[str]

SOURCE_FILE = "source_file"

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# With dynamic allocation, a cluster has very few cores when a job starts.
_MIN_LISTING_TASKS = 16
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit parallel file listing to one task per core instead of one per path."""
    return default_settings(
        spark,
        {
            _LISTING_PARALLELISM_KEY: str(
                max(get_parallelism(spark), _MIN_LISTING_TASKS)
            )
        },
    )


def list_files(spark: SparkSession, path: Paths) -> DataFrame:
    """Recursively list non-empty files with their URI (``source_file``) and size (``bytes``)."""
    return _select_file_metadata(
        spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    )


def list_all_files(spark: SparkSession, path: Paths) -> DataFrame:
    """List every ``source_file`` using Spark's file index, because scans skip empty files."""
    with limit_listing_parallelism(spark):
        uris = spark.read.load(
            path, "binaryFile", recursiveFileLookup=True
        ).inputFiles()
    scan_format_uris = pa.array(
        [uri.replace(":///", ":/", 1) for uri in uris], pa.string()
    )
    return spark.createDataFrame(pa.table({SOURCE_FILE: scan_format_uris}))


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader that processes all files regardless of age."""
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    return spark.readStream.option("maxFileAge", "36500d")


def stream_file_listing(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream the same columns as ``list_files``, emitting each existing or new file once."""
    reader = file_stream_reader(spark).option("maxFilesPerTrigger", files_per_batch)
    return _select_file_metadata(
        reader.load(folder, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True)
    )


def _select_file_metadata(files: DataFrame) -> DataFrame:
    return files.select("_metadata.file_path", "length").toDF(SOURCE_FILE, "bytes")
