"""Upsert the feed of re-fetched movie records into the stored catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when

from reeltally.operators.periods import build_validity_periods
from reeltally.operators.ranking import last_per_key
from reeltally.operators.skew import lookup_join
from reeltally.plans.movies.cleaning import clean_movies, movie_clean_rows
from reeltally.sources.scratch import materialise, scratch_path
from reeltally.sources.store import Table
from reeltally.sources.tables import read_table
from reeltally.streaming.live_table import IncrementalTable

RECORD_COLUMNS = (
    "movie_id",
    "title",
    "genres",
    "rating_score",
    "rating_count",
    "collect_count",
    "year",
)
RECORD_SCHEMA = (
    "movie_id string, title string, genres string, rating_score double, rating_count double, "
    "collect_count double, year double"
)
# Sort key that orders updates by recency; a null timestamp sorts as the oldest.
RECENCY_COLUMNS = ("fetched_at", "update_id")


def newest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each movie, regardless of arrival order or duplicates."""
    return last_per_key(updates, "movie_id", RECENCY_COLUMNS)


def open_catalog(spark: SparkSession, path: str) -> IncrementalTable:
    """Open the catalogue at ``path``, stored as an initial snapshot plus one delta per merge."""
    schema = f"{RECORD_SCHEMA}, fetched_at timestamp, update_id bigint, status string"
    return IncrementalTable(Table(spark, path, schema), _apply_changes, key="movie_id")


def create_catalog(movies: DataFrame, path: str) -> IncrementalTable:
    """Write cleaned movies as the initial snapshot of a catalogue."""
    snapshot = movies.select(
        *RECORD_COLUMNS,
        lit(None).cast("timestamp").alias("fetched_at"),
        lit(None).cast("bigint").alias("update_id"),
        lit("kept").alias("status"),
    )
    catalog = open_catalog(movies.sparkSession, path)
    catalog.table.replace(snapshot)
    return catalog


def merge_updates(catalog: IncrementalTable, updates: DataFrame) -> DataFrame:
    """Upsert cleaned updates into a catalogue in a single commit and return the stored result.

    Each movie with updates is reduced to one row with its latest values. Its ``status`` is
    'updated' if it was in the initial snapshot, otherwise 'inserted'; all other rows are 'kept'.
    Rows store their update's timestamp and ID, so stale or replayed updates are ignored.

    Only changed rows are written. Change detection reads four narrow catalogue columns and
    shuffles only the updated movies' rows, provided Spark can broadcast their IDs.
    """
    latest_updates = materialise(newest_updates(updates), "updates")
    changes = materialise(
        _detect_changes(catalog.table.read(), latest_updates), "changes"
    )
    if not changes.isEmpty():
        catalog.add(changes, catalog.table.version() + 1)
    return catalog.read()


def _apply_changes(rows: DataFrame) -> DataFrame:
    """Return the latest row for each changed movie and all rows for unchanged movies."""
    changed = rows.filter("status != 'kept'")
    unchanged = lookup_join(rows, changed.select("movie_id"), ["movie_id"], "left_anti")
    return newest_updates(changed).unionByName(unchanged)


def _detect_changes(existing: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Return the updates that add a movie or supersede its stored rows, in the catalogue schema."""
    matched = lookup_join(
        existing, latest_updates.select("movie_id"), ["movie_id"], "left_semi"
    )
    current_versions = matched.groupBy("movie_id").agg(
        bool_or(col("status") != "inserted").alias("known"),
        F.max(struct(*RECENCY_COLUMNS)).alias("held"),
    )
    return (
        latest_updates.join(current_versions, "movie_id", "left")
        .filter(col("held").isNull() | (struct(*RECENCY_COLUMNS) > col("held")))
        .withColumn("status", when(col("known"), "updated").otherwise("inserted"))
        .select(*existing.columns)
    )


def build_rating_history(updates: DataFrame) -> DataFrame:
    """Build each movie's rating history (SCD Type 2) from cleaned updates that have a timestamp."""
    timestamped = updates.filter(col("fetched_at").isNotNull())
    periods = build_validity_periods(
        timestamped, "movie_id", *RECENCY_COLUMNS, "rating_score"
    )
    return periods.withColumnRenamed("observations", "updates")


def movie_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a catalogue of cleaned movies, upsert the update feed and return the stored result."""
    catalog = create_catalog(
        movie_clean_rows(spark, data_dir), scratch_path(spark, "catalog")
    )
    updates = clean_movies(read_table(spark, data_dir, "movie_updates"))
    return merge_updates(catalog, updates).drop("fetched_at")


def movie_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each movie's rating history from the update feed."""
    return build_rating_history(
        clean_movies(read_table(spark, data_dir, "movie_updates"))
    )
