"""Load lines of plain text from files or from memory."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 text file, or all files under a folder, into one row per ``line``."""
    return spark.read.text(path, recursiveFileLookup=True).toDF("line")


def create_lines_df(spark: SparkSession, lines: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame with a ``line`` column and one row per input string."""
    return spark.createDataFrame([(line,) for line in lines], "line string")
