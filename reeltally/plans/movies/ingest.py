"""Ingest raw movie CSV files and audit the data quality of each file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from reeltally.sources.archive import file_id, unpack_movie_files
from reeltally.sources.csv import (
    MALFORMED_TEXT_COLUMN,
    STANDARD_LAYOUT,
    Layout,
    is_malformed,
    read_csv,
)
from reeltally.sources.listing import SOURCE_FILE, list_all_files
from reeltally.sources.scratch import materialise, scratch_path
from reeltally.sources.store import Table
from reeltally.sources.tables import MOVIE_COLUMNS


def read_csv_records(spark: SparkSession, input_path: str) -> DataFrame:
    """Read every record as strings, with its source ``file_id`` and a ``malformed`` flag."""
    return read_csv(spark, input_path).select(
        file_id(SOURCE_FILE).alias("file_id"),
        *MOVIE_COLUMNS,
        is_malformed().alias("malformed"),
    )


def audit_csv_files(
    spark: SparkSession,
    input_path: str,
    quarantine_path: str,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Return the ``records``, ``malformed`` and ``missing_id`` counts for each file.

    Overwrites the table at ``quarantine_path`` with the raw text of the malformed records. Files
    without records, including zero-byte files, get a row of zeros.
    """
    audit_records = materialise(
        read_csv(spark, input_path, layout).select(
            SOURCE_FILE,
            col("movie_id").isNull().alias("lacks_id"),
            MALFORMED_TEXT_COLUMN,
        ),
        "csv-findings",
    )
    file_id_col = file_id(SOURCE_FILE).alias("file_id")
    malformed = audit_records.filter(is_malformed()).select(
        file_id_col, SOURCE_FILE, MALFORMED_TEXT_COLUMN
    )
    Table(spark, quarantine_path).replace(malformed)

    return (
        audit_records.unionByName(
            list_all_files(spark, input_path), allowMissingColumns=True
        )
        .groupBy(SOURCE_FILE)
        .agg(
            count("lacks_id").alias("records"),
            count(MALFORMED_TEXT_COLUMN).alias("malformed"),
            count_if("lacks_id").alias("missing_id"),
        )
        .select(file_id_col, "*")
    )


def movie_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of all files in ``movie_files`` as strings, flagging malformed ones."""
    return read_csv_records(spark, unpack_movie_files(spark, data_dir))


def movie_csv_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every file in ``movie_files`` and quarantine its malformed records."""
    input_dir = unpack_movie_files(spark, data_dir)
    return audit_csv_files(spark, input_dir, scratch_path(spark, "malformed")).drop(
        SOURCE_FILE
    )
