"""Streaming genre reports over raw movies, with one state row per genre."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from reeltally.operators.means import PARTIAL_SUM_SCHEMA
from reeltally.operators.ranking import number_rows
from reeltally.plans.movies.charts import top_movie_agg
from reeltally.plans.movies.cleaning import clean_movies, explode_genres
from reeltally.plans.movies.genre_rules import (
    RANGED,
    genre_ranking_order,
    sum_ratings_by_genre,
    compute_means_from_sums,
)
from reeltally.sources.store import Table
from reeltally.streaming.jobs import StreamingJob
from reeltally.streaming.live_table import (
    BatchWriter,
    for_each_new_batch,
    limit_state_partitions,
)


def _start_complete_mode_query(
    genre_agg_df: DataFrame,
    table: Table,
    write_batch: BatchWriter,
    interval: str | None,
) -> StreamingQuery:
    with limit_state_partitions(genre_agg_df.sparkSession):
        return for_each_new_batch(
            genre_agg_df, table, write_batch, interval, "complete"
        )


def _sums_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, f"genre string, {PARTIAL_SUM_SCHEMA}")


def maintain_genre_chart(
    raw: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the count and exact sum of ratings per genre."""
    table = _sums_table(raw.sparkSession, path)
    return _start_complete_mode_query(
        sum_ratings_by_genre(clean_movies(raw)), table, table.replace, interval
    )


def live_genre_chart(spark: SparkSession, path: str) -> DataFrame:
    """Rank all genres using the aggregates written by ``maintain_genre_chart``."""
    means_df = compute_means_from_sums(_sums_table(spark, path).read(), RANGED.rounding)
    ranked_df = number_rows(means_df, genre_ranking_order(), keep_order=True)
    return ranked_df.withColumn("place", col("place").cast("int"))


def _top_movies_table(spark: SparkSession, path: str) -> Table:
    return Table(
        spark, path, "genre string, movie_id string, title string, rating_score double"
    )


def maintain_genre_leaders(
    raw: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains each genre's top-rated movie, breaking ties by lowest title, then id."""
    table = _top_movies_table(raw.sparkSession, path)
    top_movies_df = (
        explode_genres(clean_movies(raw))
        .groupBy("genre")
        .agg(top_movie_agg("movie_id").alias("best"))
        .select("genre", "best.movie_id", "best.title", "best.rating_score")
    )
    return _start_complete_mode_query(top_movies_df, table, table.replace, interval)


def genre_leaders(spark: SparkSession, path: str) -> DataFrame:
    """Read the top movies written by ``maintain_genre_leaders``."""
    return _top_movies_table(spark, path).read()


GENRE_RANKING = StreamingJob("movies_raw", maintain_genre_chart, live_genre_chart)
GENRE_TOP_MOVIES = StreamingJob("movies_raw", maintain_genre_leaders, genre_leaders)


def stream_genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``movies_raw`` and return the ranking of all genres."""
    return GENRE_RANKING.run(spark, data_dir)


def stream_best_movie_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``movies_raw`` and return the top-rated movie per genre."""
    return GENRE_TOP_MOVIES.run(spark, data_dir)
