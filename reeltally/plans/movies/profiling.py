"""Profile the raw movie export and measure the effect of cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, struct, when

from reeltally.functions.lists import or_unknown
from reeltally.functions.numbers import parse_number, whole_part
from reeltally.operators import profile, sketches
from reeltally.operators.correlation import correlations
from reeltally.plans.movies.cleaning import (
    NUMERIC_COLUMNS,
    RATING_RANGE,
    movie_clean_rows,
    with_id,
)
from reeltally.sources.tables import read_table, read_table_as_stored

REPORTED_PERCENTILES = (5, 25, 50, 75, 95)


def preview_movies(raw: DataFrame, size: int = 5, width: int | None = 20) -> DataFrame:
    """Return the first rows with an id, sorted by all columns starting with ``movie_id``.

    An id-only scan finds the largest id to show, so long text columns are read for few rows.
    """
    movies = with_id(raw)
    max_id = (
        movies.select("movie_id").orderBy("movie_id").limit(size).agg(F.max("movie_id"))
    )
    return profile.preview(
        movies.filter(col("movie_id") <= max_id.scalar()), size, width
    )


def compare_cleaning_stages(raw: DataFrame) -> DataFrame:
    """Compare row counts, null counts and statistics of affected columns before and after cleaning.

    Both stages come from one scan: the "after" stage aggregates only rows that cleaning would keep.
    """
    parsed = with_id(raw).withColumns(
        {f"{c}_number": parse_number(c) for c in NUMERIC_COLUMNS}
    )
    is_valid = col("rating_score_number").between(*RATING_RANGE)

    def build_summary(stage: str, name: str, value: Column, number: Column) -> Column:
        in_stage = is_valid if stage == "after" else lit(True)
        return struct(
            lit(stage).alias("stage"),
            lit(name).alias("column_name"),
            count_if(in_stage).alias("total"),
            count_if(in_stage & value.isNull()).alias("null_cnt"),
            *profile.statistics(when(in_stage, number)),
        )

    summaries = [
        build_summary("before", "genres", col("genres"), lit(None)),
        build_summary("after", "genres", or_unknown("genres"), lit(None)),
    ]
    for name in NUMERIC_COLUMNS:
        number = col(f"{name}_number")
        cleaned = whole_part(number) if name == "year" else number
        summaries += [
            build_summary("before", name, col(name), number),
            build_summary("after", name, cleaned, cleaned),
        ]
    return profile.one_pass_report(parsed, array(*summaries))


def movie_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each raw column and count its values by type."""
    return profile.infer_types(read_table_as_stored(spark, data_dir, "movies_raw"))


def movie_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of five raw movies, with values truncated to 20 characters."""
    return preview_movies(read_table(spark, data_dir, "movies_raw"))


def movie_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the raw movies that have an id."""
    return profile.missing_profile(
        with_id(read_table_as_stored(spark, data_dir, "movies_raw"))
    )


def movie_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation and range of the clean movies' numeric columns."""
    return profile.numeric_summary(movie_clean_rows(spark, data_dir), NUMERIC_COLUMNS)


def movie_numeric_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations between the clean movies' numeric columns."""
    return correlations(movie_clean_rows(spark, data_dir), NUMERIC_COLUMNS)


def movie_cleaning_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how cleaning changes row counts, null counts and numeric statistics."""
    return compare_cleaning_stages(read_table(spark, data_dir, "movies_raw"))


def movie_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each raw value that cleaning silently casts to null."""
    raw = with_id(read_table(spark, data_dir, "movies_raw"))
    return profile.cast_failures(raw, NUMERIC_COLUMNS)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each column of the raw movies that have an id."""
    return sketches.estimate_distinct_counts(
        with_id(read_table_as_stored(spark, data_dir, "movies_raw"))
    )


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail percentiles of numeric columns, as outliers skew their means."""
    movies = movie_clean_rows(spark, data_dir)
    return sketches.estimate_quantiles(movies, NUMERIC_COLUMNS, REPORTED_PERCENTILES)
