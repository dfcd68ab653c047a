"""Aggregate cleaned movie ratings by genre, year, country and director."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    asc,
    avg,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    stddev_samp,
    when,
    xxhash64,
)

from reeltally.functions import lists
from reeltally.functions.text import words
from reeltally.operators.distribution import describe_by_counting
from reeltally.operators.means import RoundingMode, exact_means
from reeltally.operators.ranking import top_per_group
from reeltally.plans.movies.charts import TREND_YEARS, top_movie_agg
from reeltally.plans.movies.cleaning import (
    clean_movies,
    movie_clean_rows,
    explode_distinct_genres,
    explode_genres,
)
from reeltally.sources.tables import read_table

# Genre and country names are never empty, so the empty string is a safe sentinel for totals.
TOTAL_LABEL = ""
# Metadata columns that together uniquely identify a row in a Parquet table.
FILE_POSITION_COLUMNS = (
    "_metadata.file_name",
    "_metadata.file_size",
    "_metadata.row_index",
)


def _count_and_mean() -> list[Column]:
    return [count("*").alias("cnt"), avg("rating_score").alias("avg_rating")]


def describe_genres(movies: DataFrame) -> DataFrame:
    """Compute the count, mean, standard deviation, exact median and range of ratings per genre."""
    movie_genres = explode_genres(movies)
    movie_counts = movie_genres.groupBy("genre").agg(
        count_distinct("movie_id").alias("movies")
    )
    return (
        describe_by_counting(movie_genres, ["genre"], "rating_score")
        .join(movie_counts, "genre")
        .select(
            "genre",
            "cnt",
            "movies",
            col("mean").alias("avg_rating"),
            "stddev",
            *[col(stat).alias(f"{stat}_rating") for stat in ("min", "median", "max")],
        )
    )


def yearly_trend(
    movies: DataFrame, year_range: tuple[int, int] = TREND_YEARS
) -> DataFrame:
    """Compute each year's mean rating, the prior year's mean and a trailing five-year mean."""
    yearly_stats = (
        movies.filter(col("year").between(*year_range))
        .groupBy("year")
        .agg(*_count_and_mean(), F.sum("rating_score").alias("total"))
    )

    def get_lagged_value(years_back: int, col_name: str) -> Column:
        return F.max(when(col("years_back") == years_back, col(col_name)))

    # Replicate each year's totals across that year and the next four to form the rolling window.
    return (
        yearly_stats.withColumn("years_back", explode(sequence(lit(0), lit(4))))
        .groupBy((col("year") + col("years_back")).alias("year"))
        .agg(
            get_lagged_value(0, "cnt").alias("cnt"),
            get_lagged_value(0, "avg_rating").alias("avg_rating"),
            get_lagged_value(1, "avg_rating").alias("prior_avg_rating"),
            (F.sum("total") / F.sum("cnt")).alias("five_year_avg"),
        )
        .filter(col("cnt").isNotNull())
    )


def yearly_genre_shares(
    movies: DataFrame, year_range: tuple[int, int] = TREND_YEARS
) -> DataFrame:
    """Compute count, mean rating (two decimals) and share of the yearly total per genre and year."""
    movie_genres = explode_genres(movies.filter(col("year").between(*year_range)))
    return (
        exact_means(
            movie_genres, ["genre", "year"], "rating_score", RoundingMode.HALF_UP
        )
        .withColumnRenamed("mean", "avg_rating")
        .withColumn("share", col("cnt") / F.sum("cnt").over(Window.partitionBy("year")))
    )


def genre_pairs(movies: DataFrame) -> DataFrame:
    """Compute the co-occurrence count, mean rating and ``lift`` of each genre pair.

    Movies are pre-aggregated by genre list, and pairs are generated within each distinct list.
    ``TOTAL_LABEL`` is appended to every list so that the same table also holds the per-genre and
    overall counts. Lift is P(b | a) / P(b).
    """
    genre_list_totals = movies.groupBy("genres").agg(
        count("*").alias("movies"), F.sum("rating_score").alias("total")
    )
    sorted_genres = sort_array(
        array_append(lists.distinct_names("genres"), TOTAL_LABEL)
    )
    remaining_genres = F.slice("members", col("position") + 1, F.size("members"))
    pairs = (
        genre_list_totals.withColumn("members", sorted_genres)
        .select("*", posexplode("members").alias("position", "genre_a"))
        .filter((col("position") > 0) | (F.size("members") > 1))
        .withColumn("genre_b", explode(remaining_genres))
        .groupBy("genre_a", "genre_b")
        .agg(
            F.sum("movies").alias("cnt"),
            (F.sum("total") / F.sum("movies")).alias("avg_rating"),
        )
    )
    genre_a = col("genre_a")
    genre_b = col("genre_b")
    share = col("share")
    genre_a_count = F.max(when(genre_a == genre_b, col("cnt"))).over(
        Window.partitionBy(genre_a)
    )
    baseline_share = F.max(when(genre_a == TOTAL_LABEL, share)).over(
        Window.partitionBy(genre_b)
    )
    return (
        pairs.withColumn("share", col("cnt") / genre_a_count)
        .withColumn("lift", share / baseline_share)
        .filter((genre_a != TOTAL_LABEL) & (genre_a != genre_b))
        .drop("share")
    )


def aggregate_by_country_and_genre(movies: DataFrame) -> DataFrame:
    """Compute count and mean rating per country and genre, with totals under the empty string.

    A movie can belong to several groups, so ``cube`` would double-count it in the totals. Instead,
    ``TOTAL_LABEL`` is appended to its countries and genres so that it counts once in each total.
    """

    def explode_with_total(col_name: str) -> Column:
        return explode(when(F.size(col_name) > 0, array_append(col_name, TOTAL_LABEL)))

    return (
        movies.select(
            lists.distinct_names(lists.or_unknown("countries")).alias("countries"),
            lists.distinct_names("genres").alias("genres"),
            "rating_score",
        )
        .withColumn("country", explode_with_total("countries"))
        .withColumn("genre", explode_with_total("genres"))
        .groupBy("country", "genre")
        .agg(*_count_and_mean())
    )


def summarise_directors(movies: DataFrame) -> DataFrame:
    """Compute the row count, distinct movie count, mean rating and top-rated movie per director."""
    directors = array_distinct(lists.trimmed_names("directors"))
    return (
        movies.filter(col("directors") != lists.EMPTY_LIST)
        .withColumn("director", explode(directors))
        .groupBy("director")
        .agg(
            *_count_and_mean(),
            count_distinct("movie_id").alias("movies"),
            top_movie_agg().alias("best"),
        )
        .select(
            "director",
            "cnt",
            "movies",
            "avg_rating",
            col("best.rating_score").alias("best_rating"),
            col("best.title").alias("best_title"),
        )
    )


def top_summary_words_by_genre(movies: DataFrame, size: int = 10) -> DataFrame:
    """Return the ``size`` most frequent words in each genre's movie summaries."""
    word_counts = (
        movies.filter(col("summary").isNotNull())
        .select(lists.distinct_names("genres").alias("genres"), "summary")
        .select("genres", explode(words("summary")).alias("word"))
        .select(explode("genres").alias("genre"), "word")
        .groupBy("genre", "word")
        .agg(count("*").alias("cnt"))
    )
    top_words = top_per_group(word_counts, ["genre"], [desc("cnt"), asc("word")], size)
    return top_words.select("genre", "place", "word", "cnt")


def estimate_genre_means(
    raw_movies: DataFrame,
    fraction: float = 0.1,
    seed: int = 0,
    row_key: Sequence[str] = FILE_POSITION_COLUMNS,
) -> DataFrame:
    """Estimate each genre's mean rating and its standard error from a sample of raw movies.

    The speedup comes from sampling before cleaning. Sampling uses a seeded hash of ``row_key``,
    so it does not depend on partitioning, and duplicate rows are sampled independently. Pass an
    explicit ``row_key`` if the input is not read directly from Parquet files.
    """
    normalised_hash = xxhash64(lit(seed).cast("bigint"), *row_key) / 2.0**64 + 0.5
    std_error = stddev_samp("rating_score") / sqrt(count("*"))
    return (
        explode_distinct_genres(
            clean_movies(raw_movies.filter(normalised_hash <= fraction))
        )
        .groupBy("genre")
        .agg(*_count_and_mean(), std_error.alias("std_error"))
        .withColumnRenamed("cnt", "sample_cnt")
    )


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics of the ratings in each genre."""
    return describe_genres(movie_clean_rows(spark, data_dir))


def year_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly mean ratings from 1950 to 2020, with prior-year and five-year rolling means."""
    return yearly_trend(movie_clean_rows(spark, data_dir))


def genre_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's yearly count, share and mean rating from 1950 to 2020."""
    return yearly_genre_shares(movie_clean_rows(spark, data_dir))


def genre_pair_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurrence statistics and the mean rating for each genre pair."""
    return genre_pairs(movie_clean_rows(spark, data_dir))


def country_genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by country and genre without double-counting movies in the totals."""
    return aggregate_by_country_and_genre(movie_clean_rows(spark, data_dir))


def director_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each director's movie count, mean rating and top-rated movie."""
    return summarise_directors(movie_clean_rows(spark, data_dir))


def genre_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words in each genre's movie summaries."""
    return top_summary_words_by_genre(movie_clean_rows(spark, data_dir))


def sampled_genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each genre's mean rating from a 10% sample."""
    return estimate_genre_means(read_table(spark, data_dir, "movies_raw"))
