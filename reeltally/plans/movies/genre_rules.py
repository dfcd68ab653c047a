"""Compute the mean rating per genre under each of the four filtering and rounding rules.

========  ==========  =========================  ========  ==================
rule      ratings     unknown genres             names     mean
========  ==========  =========================  ========  ==================
ranged    1 to 10     grouped as 'Unknown'       as given  2 decimals, half up
unranged  any number  grouped as 'Unknown'       as given  unrounded
known     any number  dropped per token          as given  unrounded
trimmed   any number  dropped if the only genre  trimmed   2 decimals, half even
========  ==========  =========================  ========  ==================
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
)

from reeltally.functions.lists import UNKNOWN
from reeltally.functions.text import null_if_missing, strip
from reeltally.operators.means import (
    LEADING_DIGITS,
    RoundingMode,
    means_from_partial_sums,
    partial_sums,
)
from reeltally.operators.profile import preview
from reeltally.operators.ranking import top
from reeltally.plans.movies.cleaning import (
    RATING_RANGE,
    explode_genres,
    filter_rated_movies,
)
from reeltally.reporting import log, log_rows
from reeltally.sources.archive import unpack_movie_files
from reeltally.sources.csv import STANDARD_LAYOUT, Layout, is_malformed, read_csv
from reeltally.sources.scratch import materialise
from reeltally.sources.tables import read_table

DEFAULT_TOP_N = 10
_RATING_COLUMNS = ("movie_id", "rating_score", "genres")


@dataclass(frozen=True)
class GenreRule:
    """Which ratings and ``genres`` tokens are included in a genre's mean, and how it is rounded."""

    name: str
    ratings_in_range: bool = False
    drop_unknown_pieces: bool = False
    drop_unknown_movies: bool = False
    trim: bool = False
    rounding: RoundingMode = RoundingMode.NONE

    def genre(self, token: Column, only_unknown: Column) -> Column:
        """Map a token to its genre, or to an empty string if this rule excludes it."""
        genre = strip(token) if self.trim else token
        if self.drop_unknown_pieces:
            genre = when(token == UNKNOWN, "").otherwise(genre)
        if self.drop_unknown_movies:
            genre = when(only_unknown, "").otherwise(genre)
        return genre


RANGED = GenreRule("ranged", ratings_in_range=True, rounding=RoundingMode.HALF_UP)
UNRANGED = GenreRule("unranged")
KNOWN = GenreRule("known", drop_unknown_pieces=True)
TRIMMED = GenreRule(
    "trimmed", drop_unknown_movies=True, trim=True, rounding=RoundingMode.HALF_EVEN
)
RULES = {rule.name: rule for rule in (RANGED, UNRANGED, KNOWN, TRIMMED)}


def genre_ranking_order() -> list[Column]:
    """Return the sort order for genre rankings."""
    return [desc("avg_rating"), asc("genre")]


def sum_ratings_by_genre(movies: DataFrame, rule: GenreRule = RANGED) -> DataFrame:
    """Compute exact partial sums of ratings per genre for a batch or stream of rated movies."""
    if rule.ratings_in_range:
        movies = movies.filter(col("rating_score").between(*RATING_RANGE))
    genre = rule.genre(col("genre"), col("genres") == UNKNOWN).alias("genre")
    genre_ratings = explode_genres(movies).select(genre, "rating_score")
    return partial_sums(genre_ratings, ["genre"], "rating_score").filter("genre != ''")


def compute_means_from_sums(
    sums: DataFrame, rounding: RoundingMode = RoundingMode.NONE
) -> DataFrame:
    """Compute ``cnt`` and ``avg_rating`` per genre from partial sums."""
    return means_from_partial_sums(sums, ["genre"], rounding).selectExpr(
        "genre", "cnt", "mean AS avg_rating"
    )


def compute_genre_means(movies: DataFrame, rule: GenreRule = RANGED) -> DataFrame:
    """Compute ``cnt`` and ``avg_rating`` per genre from rated movies."""
    return compute_means_from_sums(sum_ratings_by_genre(movies, rule), rule.rounding)


def top_genres(
    movies: DataFrame, rule: GenreRule = RANGED, size: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top genres by mean rating, breaking ties by name in ascending order."""
    means = means_from_partial_sums(
        sum_ratings_by_genre(movies, rule), ["genre"], rule.rounding
    )
    ranked = top(means, [desc("mean"), desc(LEADING_DIGITS), "genre"], size)
    return ranked.selectExpr("place", "genre", "cnt", "mean AS avg_rating")


def compare_rules(movies: DataFrame) -> DataFrame:
    """Compare each genre's count and unrounded mean under every rule against the ranged rule.

    The movies are scanned once and pre-aggregated by every attribute that the rules depend on.
    """
    genre_ratings = explode_genres(movies).select(
        col("genre").alias("piece"),
        (col("genres") == UNKNOWN).alias("only_unknown"),
        col("rating_score").between(*RATING_RANGE).alias("in_range"),
        "rating_score",
    )
    sums = partial_sums(
        genre_ratings, ["piece", "only_unknown", "in_range"], "rating_score"
    )
    rule_structs = [
        struct(
            lit(rule.name).alias("variant"),
            rule.genre(col("piece"), col("only_unknown")).alias("genre"),
            (col("in_range") | lit(not rule.ratings_in_range)).alias("counts"),
        )
        for rule in RULES.values()
    ]
    sums_by_rule = sums.select("*", inline(array(*rule_structs))).filter(
        "counts AND genre != ''"
    )
    means = means_from_partial_sums(sums_by_rule, ["variant", "genre"])
    means = means.selectExpr("variant", "genre", "cnt", "mean AS avg_rating")
    genre_window = Window.partitionBy("genre")
    is_ranged = col("variant") == RANGED.name
    return means.withColumns(
        {
            f"ranged_{name}": F.max(when(is_ranged, col(name))).over(genre_window)
            for name in ("cnt", "avg_rating")
        }
    )


@dataclass(frozen=True)
class LoadedRatings:
    """Rated movies loaded from CSV files and materialised for reuse, with the load's row counts."""

    movies: DataFrame
    records: int
    malformed: int
    with_id: int
    kept: int


def load_ratings(
    spark: SparkSession,
    input_path: str,
    layout: Layout = STANDARD_LAYOUT,
    markers: bool = False,
) -> LoadedRatings:
    """Parse movie CSV files once and materialise the id, rating and genres of the rated records.

    Queries on the result never re-read the files, even after an executor is lost. With
    ``markers``, values such as 'N/A' and 'null' are treated as missing.
    """
    fields = [
        null_if_missing(c).alias(c) if markers else col(c) for c in _RATING_COLUMNS
    ]
    input_obs = Observation()
    output_obs = Observation()
    records = read_csv(spark, input_path, layout).select(
        *fields, is_malformed().alias("malformed")
    )
    records = records.observe(
        input_obs,
        count("*").alias("records"),
        count_if("malformed").alias("malformed"),
        count("movie_id").alias("with_id"),
    )
    movies = filter_rated_movies(records.drop("malformed")).observe(
        output_obs, count("*").alias("kept")
    )
    loaded = LoadedRatings(
        materialise(movies, "ratings"), **input_obs.get, **output_obs.get
    )
    log.info("Loaded %d records with a movie_id", loaded.with_id)
    return loaded


def run_ranged_genre_job(
    spark: SparkSession, input_path: str, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Return the ten top-rated genres in movie CSV files, using only ratings from 1 to 10."""
    return top_genres(load_ratings(spark, input_path, layout).movies, RANGED)


def run_genre_rating_job(
    spark: SparkSession, input_path: str, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Return the ten top-rated genres in movie CSV files, using every numeric rating."""
    return top_genres(load_ratings(spark, input_path, layout).movies, UNRANGED)


def run_known_genre_job(
    spark: SparkSession, input_path: str, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Load movie CSV files, log counts and a preview, and return the top genres except 'Unknown'."""
    loaded = load_ratings(spark, input_path, layout)
    log.info(
        "%d columns, %d malformed records, %d records kept",
        len(layout.columns),
        loaded.malformed,
        loaded.kept,
    )
    if loaded.kept:
        log_rows("Preview", preview(loaded.movies, size=5, width=50).collect())
    else:
        log.warning("No usable record in %s", input_path)
    return top_genres(loaded.movies, KNOWN)


def run_trimmed_genre_job(
    spark: SparkSession, input_path: str, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Return the top ten genres in CSV files, nulling missing-value markers and trimming names."""
    return top_genres(
        load_ratings(spark, input_path, layout, markers=True).movies, TRIMMED
    )


def genre_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten genres by mean rating of their clean movies, rounded to two decimals."""
    return top_genres(
        filter_rated_movies(read_table(spark, data_dir, "movies_raw")), RANGED
    )


def genre_rating_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-rated genres in ``movie_files``, using every numeric rating."""
    return run_genre_rating_job(spark, unpack_movie_files(spark, data_dir))


def known_genre_rating_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``movie_files``, log load diagnostics, and return the ten top-rated known genres."""
    return run_known_genre_job(spark, unpack_movie_files(spark, data_dir))


def trimmed_genre_rating_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-rated genres in ``movie_files``, with names trimmed."""
    return run_trimmed_genre_job(spark, unpack_movie_files(spark, data_dir))


def genre_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the results of the four rules for every genre in the raw movies."""
    return compare_rules(filter_rated_movies(read_table(spark, data_dir, "movies_raw")))
