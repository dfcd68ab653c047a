"""Clean raw movie records into the typed rows that all reports read.

A row is valid if it has a ``movie_id`` and a ``rating_score`` from 1 to 10. Missing genres
default to 'Unknown', and the counts and year are parsed as numbers, or null if parsing fails.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    when,
)

from reeltally.functions import lists
from reeltally.functions.columns import column, evaluate_once
from reeltally.functions.numbers import parse_number, whole_part
from reeltally.functions.text import truncate_text
from reeltally.operators.profile import (
    column_summaries,
    null_counts,
    numeric_summary,
    schema_report,
)
from reeltally.reporting import log, log_rows
from reeltally.sources.archive import unpack_movie_files
from reeltally.sources.csv import STANDARD_LAYOUT, Layout, read_csv
from reeltally.sources.scratch import scratch_path
from reeltally.sources.store import Table
from reeltally.sources.tables import read_table, read_table_as_stored

# The valid rating range; exports use 0 for unrated movies.
RATING_RANGE = (1.0, 10.0)
# The numeric columns, in the order they appear in summaries.
NUMERIC_COLUMNS = ("year", "rating_score", "rating_count", "collect_count")
REQUIRED_COLUMNS = (
    "movie_id",
    "title",
    "rating_score",
    "rating_count",
    "collect_count",
    "year",
)
REJECTION_REASONS = ("no_id", "no_rating", "bad_rating", "out_of_range")


def with_id(raw: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``movie_id``, including empty strings."""
    return raw.filter(col("movie_id").isNotNull())


def filter_rated_movies(raw: DataFrame) -> DataFrame:
    """Keep rows with an id and any numeric rating, parsing the rating and filling missing genres."""
    return (
        with_id(raw)
        .withColumn("rating_score", evaluate_once(parse_number("rating_score")))
        .filter(col("rating_score").isNotNull())
        .withColumn("genres", lists.or_unknown("genres"))
    )


def clean_movies(
    raw: DataFrame, rating_range: tuple[float, float] = RATING_RANGE
) -> DataFrame:
    """Clean a batch or streaming DataFrame of raw movies; other columns pass through."""
    return (
        filter_rated_movies(raw)
        .filter(col("rating_score").between(*rating_range))
        .withColumns(
            {
                "rating_count": parse_number("rating_count"),
                "collect_count": parse_number("collect_count"),
                "year": whole_part(parse_number("year")),
            }
        )
    )


def explode_genres(movies: DataFrame) -> DataFrame:
    """Explode ``genres`` into one ``genre`` row per non-empty token, without trimming."""
    return movies.withColumn("genre", explode(lists.pieces("genres"))).filter(
        "genre != ''"
    )


def explode_distinct_genres(movies: DataFrame) -> DataFrame:
    """Like ``explode_genres``, but deduplicate the genres within each movie."""
    return movies.withColumn("genre", explode(lists.distinct_names("genres")))


def genre_rows(movies: DataFrame) -> DataFrame:
    """Explode ``genres``, keeping empty tokens, with the 1-based position as ``piece_no``."""
    exploded = posexplode(lists.pieces("genres")).alias("piece_no", "genre")
    return movies.select("*", exploded).withColumn("piece_no", col("piece_no") + 1)


def drop_incomplete(
    raw: DataFrame,
    required: Sequence[str] = REQUIRED_COLUMNS,
    min_non_null: int | None = None,
) -> DataFrame:
    """Keep rows with all (or at least ``min_non_null``) required fields, and fill null genres."""
    return raw.dropna(thresh=min_non_null, subset=list(required)).fillna(
        {"genres": lists.UNKNOWN}
    )


def rejection_reason() -> Column:
    """Return the first of ``REJECTION_REASONS`` that applies to a raw row, or null if it is valid."""
    in_range = parse_number("rating_score").between(*RATING_RANGE)
    return (
        when(col("movie_id").isNull(), "no_id")
        .when(coalesce("rating_score", lit("")) == "", "no_rating")
        .when(in_range, None)
        .when(in_range.isNull(), "bad_rating")
        .otherwise("out_of_range")
    )


@dataclass(frozen=True)
class QuarantineResult:
    """The output tables of ``quarantine_rejects``, with accepted and per-reason row counts."""

    accepted: DataFrame
    rejected: DataFrame
    counts: dict[str, int]


def quarantine_rejects(
    raw: DataFrame, accepted_path: str, quarantine_path: str
) -> QuarantineResult:
    """Write valid raw rows to one table and quarantine the rest in another, with a reason.

    Raises if the output and input row counts differ, e.g. when the input changes during the job.
    """
    spark = raw.sparkSession
    validated = raw.withColumn("reason", rejection_reason())
    reason = col("reason")
    row_count = count("*").alias("rows")
    input_obs = Observation()
    accepted_obs = Observation()
    rejected_obs = Observation()

    accepted = (
        validated.observe(input_obs, row_count)
        .filter(reason.isNull())
        .observe(accepted_obs, row_count)
    )
    accepted = Table(spark, accepted_path).replace(accepted.drop("reason"))
    reason_counts = [count_if(reason == name).alias(name) for name in REJECTION_REASONS]
    rejected = validated.filter(reason.isNotNull()).observe(
        rejected_obs, *reason_counts
    )
    rejected = Table(spark, quarantine_path).replace(rejected)

    counts = {"accepted": accepted_obs.get["rows"], **rejected_obs.get}
    log.info("Of %d rows: %s", input_obs.get["rows"], counts)
    if sum(counts.values()) != input_obs.get["rows"]:
        raise RuntimeError(
            f"{counts} does not add up to the {input_obs.get['rows']} rows read"
        )
    return QuarantineResult(accepted, rejected, counts)


@dataclass(frozen=True)
class CleaningResult:
    """The output table and profiling reports of ``run_cleaning_job``."""

    movies: DataFrame
    schema: list[Row]
    first_rows: list[Row]
    missing: list[Row]
    before: list[Row]
    summary: list[Row]


def run_cleaning_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    layout: Layout = STANDARD_LAYOUT,
) -> CleaningResult:
    """Profile and clean movie CSV files, and overwrite the table at ``output_path``.

    The files are parsed once: null counts and pre-cleaning statistics are observed during the
    write, and post-cleaning statistics are computed from four columns of the output table.
    """
    raw = with_id(read_csv(spark, input_path, layout)).select(
        *map(column, layout.columns)
    )
    profile_obs = Observation()
    raw_stats = column_summaries(
        NUMERIC_COLUMNS, {c: parse_number(c) for c in NUMERIC_COLUMNS}
    )
    profiled = raw.observe(
        profile_obs, null_counts(raw.columns).alias("lines"), raw_stats.alias("before")
    )
    movies = Table(spark, output_path).replace(clean_movies(profiled))
    result = CleaningResult(
        movies=movies,
        schema=schema_report(raw),
        first_rows=raw.select(
            *[truncate_text(name, 20).alias(name) for name in raw.columns]
        ).take(5),
        missing=profile_obs.get["lines"],
        before=profile_obs.get["before"],
        summary=numeric_summary(movies, NUMERIC_COLUMNS).collect(),
    )
    log_rows("Schema", result.schema)
    log_rows("First rows", result.first_rows)
    log_rows("Nulls among the records with an id", result.missing)
    log_rows("Numeric columns before cleaning", result.before)
    log_rows("Numeric columns after cleaning", result.summary)
    return result


def movie_cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on the files in ``movie_files`` and return the output table."""
    input_dir = unpack_movie_files(spark, data_dir)
    return run_cleaning_job(
        spark, input_dir, scratch_path(spark, "clean-movies")
    ).movies


def movie_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid raw movies, with numeric columns parsed and missing genres filled."""
    return clean_movies(read_table(spark, data_dir, "movies_raw"))


def movie_drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw movies that have all required fields, with null genres filled."""
    return drop_incomplete(read_table(spark, data_dir, "movies_raw"))


def movie_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw movies into two tables and return the rejected rows with their reasons."""
    raw = read_table_as_stored(spark, data_dir, "movies_raw")
    paths = scratch_path(spark, "accepted"), scratch_path(spark, "rejected")
    rejected = quarantine_rejects(raw, *paths).rejected
    return rejected.select("movie_id", "title", "rating_score", "reason")


def write_genre_rows(movies: DataFrame, output_path: str) -> DataFrame:
    """Overwrite the table at ``output_path`` with the clean movies' ``genre_rows`` and return it."""
    exploded = genre_rows(movies).select(
        "movie_id", "title", "piece_no", "genre", "rating_score", "rating_count", "year"
    )
    return Table(movies.sparkSession, output_path).replace(exploded)


def movie_genre_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean movies with one row per movie and genre, and return that table."""
    return write_genre_rows(
        movie_clean_rows(spark, data_dir), scratch_path(spark, "genre-rows")
    )
