"""Movie rankings and the analysis job that builds the four standard reports.

Rankings operate on *listings*: rows deduplicated by title, rating, rating count and year,
regardless of ``movie_id``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
    struct,
)

from reeltally.functions.columns import column
from reeltally.operators import ranking
from reeltally.operators.distribution import value_distribution
from reeltally.operators.means import RoundingMode, exact_means
from reeltally.operators.skew import lookup_join
from reeltally.plans.movies.cleaning import (
    clean_movies,
    genre_rows,
    movie_clean_rows,
    explode_genres,
)
from reeltally.plans.movies.genre_rules import DEFAULT_TOP_N, top_genres
from reeltally.sources.archive import unpack_movie_files
from reeltally.sources.csv import STANDARD_LAYOUT, Layout, read_csv
from reeltally.sources.scratch import materialise

LISTING_COLUMNS = ("title", "rating_score", "rating_count", "year")
# Inclusive year range for trends, and the maximum number of years in the year report.
TREND_YEARS = (1950, 2020)
YEAR_REPORT_LIMIT = 30


def _rating_tie_breakers() -> list[Column]:
    """Return the sort order for tied ratings: rating count descending, then title, then year."""
    return [
        desc_nulls_last("rating_count"),
        asc_nulls_last("title"),
        asc_nulls_last("year"),
    ]


def top_movie_agg(*tie_breakers: str) -> Column:
    """Build an aggregate that returns a struct of the top movie's ``rating_score`` and ``title``.

    The highest rating is selected. Ties are broken by title ascending (nulls last), then by the
    ``tie_breakers`` columns ascending, which are also included in the struct.
    """
    title = col("title")
    negated_rating = (-col("rating_score")).alias("negated")
    top_movie = F.min(struct(negated_rating, title.isNull(), title, *tie_breakers))
    return top_movie.withField("rating_score", -top_movie["negated"])


def top_listings(movies: DataFrame, size: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the ``size`` highest-rated listings."""
    listings = movies.select(*LISTING_COLUMNS)
    return ranking.top_distinct(listings, "rating_score", _rating_tie_breakers(), size)


def top_listings_per_genre(movies: DataFrame, size: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the ``size`` highest-rated listings in each genre."""
    listings = explode_genres(movies).select("genre", *LISTING_COLUMNS)
    tie_breakers = _rating_tie_breakers()
    ranked = ranking.top_distinct_per_group(
        listings, ["genre"], "rating_score", tie_breakers, size
    )
    return ranked.select("genre", "place", *LISTING_COLUMNS)


def rank_all_listings(movies: DataFrame) -> DataFrame:
    """Assign a global rank to every listing to support pagination."""
    sort_order = [desc("rating_score"), *_rating_tie_breakers()]
    return ranking.number_rows(movies.select(*LISTING_COLUMNS).distinct(), sort_order)


def top_movie_per_genre(movies: DataFrame) -> DataFrame:
    """Return the title and rating of each genre's highest-rated movie, breaking ties by title."""
    top_movies = (
        explode_genres(movies).groupBy("genre").agg(top_movie_agg().alias("best"))
    )
    return top_movies.select("genre", "best.title", "best.rating_score")


def summarise_earliest_years(
    movies: DataFrame,
    year_range: tuple[int, int] = TREND_YEARS,
    size: int = YEAR_REPORT_LIMIT,
) -> DataFrame:
    """Compute count and mean rating (two decimals) for the earliest years in range with movies."""
    movies_in_range = movies.filter(col("year").between(*year_range))
    yearly_stats = exact_means(
        movies_in_range, ["year"], "rating_score", RoundingMode.HALF_UP
    )
    return ranking.top(
        yearly_stats.withColumnRenamed("mean", "avg_rating"), ["year"], size
    )


def rank_movies_within_genre(movies: DataFrame) -> DataFrame:
    """Rank each movie by its highest rating within each of its genres; ties share a rank.

    Genres are skewed: a window partitioned by genre would sort a third of the catalogue in one
    task. Rank depends only on genre and rating, so it is computed per distinct pair and joined back.
    """
    max_ratings = explode_genres(movies).groupBy("genre", "movie_id")
    max_ratings = materialise(
        max_ratings.agg(F.max("rating_score").alias("rating_score")), "best-ratings"
    )
    rank_lookup = value_distribution(max_ratings, ["genre"], "rating_score").select(
        "genre",
        "rating_score",
        (col("cnt") - col("below") - col("equal") + 1).alias("place"),
        col("cnt").alias("genre_movies"),
        col("mean").alias("genre_avg"),
    )
    ranked = lookup_join(
        max_ratings, materialise(rank_lookup, "places"), ["genre", "rating_score"]
    )
    return ranked.select(*max_ratings.columns, "place", "genre_movies", "genre_avg")


def find_duplicate_listings(movies: DataFrame) -> DataFrame:
    """Find listings with multiple rows. Rankings deduplicate these, but means include every row."""
    counts_by_id = movies.groupBy(*LISTING_COLUMNS, "movie_id").agg(
        count("*").alias("rows")
    )
    return (
        counts_by_id.groupBy(*LISTING_COLUMNS)
        .agg(
            F.sum("rows").alias("copies"),
            count("*").alias("ids"),
            F.min("movie_id").alias("first_movie_id"),
        )
        .filter(col("copies") > 1)
    )


def register_views(movies: DataFrame) -> None:
    """Register cleaned movies as the temp views ``movies`` and ``movie_genres`` (exploded by genre)."""
    movies.createOrReplaceTempView("movies")
    genre_rows(movies).createOrReplaceTempView("movie_genres")


def build_standard_reports(movies: DataFrame) -> DataFrame:
    """Union the 'genre', 'top', 'year' and 'best' reports, filling missing columns with null."""
    reports = {
        "genre": top_genres(movies),
        "top": top_listings(movies),
        "year": summarise_earliest_years(movies),
        "best": ranking.number_rows(
            top_movie_per_genre(movies), ["genre"], keep_order=True
        ),
    }
    column_mapping = {"avg_rating": "rating", "rating_score": "rating"}
    tagged_reports = [
        report.withColumnsRenamed(column_mapping).withColumn("report", lit(name))
        for name, report in reports.items()
    ]
    combined = reduce(lambda acc, df: acc.unionByName(df, True), tagged_reports)
    value_columns = ("genre", "title", "year", "cnt", "rating", "rating_count")
    return combined.select("report", col("place").cast("int"), *value_columns)


def load_views(
    spark: SparkSession, input_path: str, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Clean movie CSV files, materialise the result for reuse and call ``register_views`` on it."""
    raw_movies = read_csv(spark, input_path, layout).select(
        *map(column, layout.columns)
    )
    movies = materialise(clean_movies(raw_movies), "clean-movies")
    register_views(movies)
    return movies


def run_analysis_job(
    spark: SparkSession, input_path: str, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Clean movie CSV files once, register the temp views and return the standard reports."""
    return build_standard_reports(load_views(spark, input_path, layout))


def movie_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analysis job on the files in ``movie_files``."""
    return run_analysis_job(spark, unpack_movie_files(spark, data_dir))


def movie_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated distinct movies."""
    return top_listings(movie_clean_rows(spark, data_dir))


def year_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean rating for the first thirty years with movies, from 1950 onwards."""
    return summarise_earliest_years(movie_clean_rows(spark, data_dir))


def best_movie_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-rated movie in each genre."""
    return top_movie_per_genre(movie_clean_rows(spark, data_dir))


def movie_overall_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all listings in the catalogue with consecutive row numbers."""
    return rank_all_listings(movie_clean_rows(spark, data_dir))


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated distinct movies in each genre."""
    return top_listings_per_genre(movie_clean_rows(spark, data_dir))


def movie_rank_in_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each movie within its genres, including each genre's movie count and mean rating."""
    return rank_movies_within_genre(movie_clean_rows(spark, data_dir))


def movie_duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movies that are listed more than once, under the same ID or different IDs."""
    return find_duplicate_listings(movie_clean_rows(spark, data_dir))
