"""Import movie exports that need schema merging or column type inference."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, map_from_arrays, when

from reeltally.functions.columns import column
from reeltally.functions.numbers import parse_number
from reeltally.operators import profile
from reeltally.plans.movies.catalog import RECORD_COLUMNS
from reeltally.plans.movies.cleaning import NUMERIC_COLUMNS, clean_movies
from reeltally.reporting import log, log_rows
from reeltally.sources.archive import file_id, unpack_movie_files
from reeltally.sources.csv import STANDARD_LAYOUT, Layout, read_csv
from reeltally.sources.listing import SOURCE_FILE
from reeltally.sources.scratch import materialise, scratch_path
from reeltally.sources.store import Table


@dataclass(frozen=True)
class ImportResult:
    """The output table, merged schema and pre/post-cleaning statistics of ``run_import_job``."""

    movies: DataFrame
    schema: list[Row]
    before: list[Row]
    after: list[Row]


def run_import_job(
    spark: SparkSession, input_path: str, output_path: str, escape: str = "\\"
) -> ImportResult:
    """Union CSV files by column name, clean them, and overwrite the table at ``output_path``.

    The table has every column found in any file, plus those that cleaning needs; columns missing
    from a file are null. Row counts, null counts and statistics are observed during the write.
    """
    layout = Layout.from_header(spark, input_path, escape).including(RECORD_COLUMNS)
    raw = read_csv(spark, input_path, layout).select(*map(column, layout.columns))
    raw_obs, clean_obs = Observation(), Observation()
    raw_stats = profile.column_summaries(
        raw.columns, {c: parse_number(c) for c in NUMERIC_COLUMNS}
    )
    movies = clean_movies(raw.observe(raw_obs, raw_stats.alias("lines")))
    clean_stats = profile.column_summaries(
        movies.columns, {c: column(c) for c in NUMERIC_COLUMNS}
    )
    stored = Table(spark, output_path).replace(
        movies.observe(clean_obs, clean_stats.alias("lines"))
    )
    result = ImportResult(
        stored, profile.schema_report(raw), raw_obs.get["lines"], clean_obs.get["lines"]
    )
    log_rows("United schema", result.schema)
    log_rows("Before cleaning", result.before)
    log_rows("After cleaning", result.after)
    return result


def run_typed_load(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Write all records with each column cast to its narrowest valid type, and return a report.

    Missing-value markers become null. The report has a row per ``file_id`` and ``column_name``:
    the ``stored_type``, the ``file_type`` inferred from that file alone, the non-missing count
    ``filled_cnt``, and the min and max if the stored type is numeric. The files are parsed once.
    """
    column_names = [name for name in layout.columns if name.lower() != "file_id"]
    records = read_csv(spark, input_path, layout)
    records = records.select(
        file_id(SOURCE_FILE).alias("file_id"), *map(column, column_names)
    )
    records = materialise(records, "records")
    unpivoted = records.unpivot(
        "file_id", [column(name) for name in column_names], "column_name", "text"
    )
    file_stats = unpivoted.groupBy("file_id", "column_name").agg(
        F.max(profile.type_rank("text")).alias("width"),
        count(profile.type_rank("text")).alias("filled_cnt"),
        F.min(parse_number("text")).alias("min_value"),
        F.max(parse_number("text")).alias("max_value"),
    )
    file_stats = materialise(file_stats, "file-types")
    widest_types = dict(
        file_stats.groupBy("column_name")
        .agg(profile.type_name(F.max("width")))
        .collect()
    )
    types = {name: widest_types.get(name) or "string" for name in column_names}

    stored = Table(spark, output_path).replace(profile.with_types(records, types))
    log_rows("Stored schema", profile.schema_report(stored))
    log.info("Stored %d records", stored.count())

    stored_type = map_from_arrays(lit(column_names), lit(list(types.values())))[
        col("column_name")
    ]
    return file_stats.select(
        "file_id",
        "column_name",
        stored_type.alias("stored_type"),
        profile.type_name(col("width")).alias("file_type"),
        "filled_cnt",
        *(
            when(stored_type != "string", col(c)).alias(c)
            for c in ("min_value", "max_value")
        ),
    )


def movie_typed_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``movie_files`` into a table with inferred types, and report which files widen them."""
    input_dir = unpack_movie_files(spark, data_dir)
    return run_typed_load(spark, input_dir, scratch_path(spark, "typed-movies"))
