"""Unpack source files archived in tables for jobs that read from directories.

``movie_files`` stores one row per CSV file and ``text_lines`` stores one row per line of text.
Spark's text writer restores the content unchanged, apart from added line breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, nullif, regexp_extract

from reeltally.functions.columns import ColumnOrName, column
from reeltally.operators.skew import ensure_parallelism
from reeltally.session import default_settings
from reeltally.sources.scratch import scratch_path
from reeltally.sources.tables import read_table

# The file ID is encoded in the path: 'file_id=17' at any level or, as a fallback, the only number
# in a file name such as 'export-17.csv'.
_FILE_ID_PATTERNS = (
    r"/file_id=(-?[0-9]++)",
    r"/(?:[^0-9%/]|%..)*+([0-9]++)[.]csv[^/]*+\z",
)

# Spark's parallel partition discovery threshold; above it, listing takes a task per subdirectory.
_FILES_PER_GROUP = 32
# The default Parquet reader batch size of 4096 rows is too large when each row holds a whole file.
_SMALL_READ_BATCH_SETTINGS = {"spark.sql.parquet.columnarReaderBatchSize": "16"}


def file_id(path: ColumnOrName) -> Column:
    """Extract the file ID from a path, or return null if it has none."""
    matches = [
        nullif(regexp_extract(column(path), pattern, 1), lit(""))
        for pattern in _FILE_ID_PATTERNS
    ]
    return coalesce(*matches).try_cast("bigint")


def write_landing_files(files: DataFrame, output_dir: str) -> None:
    """Write each row's ``content`` as a new file under ``output_dir``, partitioned by ``file_id``.

    Per-file directories are grouped into ``lot`` partitions, which Spark commits and lists in bulk.
    """
    group_id = expr(f"monotonically_increasing_id() div {_FILES_PER_GROUP}")
    with default_settings(files.sparkSession, _SMALL_READ_BATCH_SETTINGS):
        landing_df = ensure_parallelism(
            files.select("file_id", "content"), "file_id"
        ).withColumn("lot", group_id)
        landing_df.write.mode("append").partitionBy("lot", "file_id").text(output_dir)


def unpack_movie_files(spark: SparkSession, data_dir: str) -> str:
    """Unpack ``movie_files`` into a new scratch directory and return its path."""
    output_dir = scratch_path(spark, "movie-files")
    write_landing_files(read_table(spark, data_dir, "movie_files"), output_dir)
    return output_dir


def unpack_text_lines(spark: SparkSession, data_dir: str) -> str:
    """Write ``text_lines`` as text files in a new scratch directory and return its path."""
    output_dir = scratch_path(spark, "text-files")
    # Prepend a newline so readers don't mistake U+FEFF at the start of a file for a byte order mark.
    line_expr = "if(startswith(line, '\ufeff'), '\n' || line, line)"
    read_table(spark, data_dir, "text_lines").selectExpr(line_expr).write.text(
        output_dir
    )
    return output_dir
