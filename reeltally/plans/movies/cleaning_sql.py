"""DuckDB SQL equivalents of the ``cleaning`` queries."""

from reeltally.functions.fragments_sql import (
    names,
    parse_number,
    unknown_if_missing,
    truncate_to_int,
)
from reeltally.plans.movies.ingest_sql import CSV_RECORDS


def select_rated(source: str) -> str:
    """Build a subquery selecting typed rows that have an id and a numeric rating."""
    return f"""(
        SELECT * REPLACE (
            {unknown_if_missing("genres")} AS genres,
            {parse_number("rating_score")} AS rating_score,
            {parse_number("rating_count")} AS rating_count,
            {parse_number("collect_count")} AS collect_count,
            {truncate_to_int(parse_number("year"))} AS year
        )
        FROM {source}
        WHERE movie_id IS NOT NULL AND {parse_number("rating_score")} IS NOT NULL
    )"""


def select_clean(source: str) -> str:
    """Build a subquery selecting the rated rows with a rating from 1 to 10."""
    return f"(SELECT * FROM {select_rated(source)} WHERE rating_score BETWEEN 1 AND 10)"


def explode_genres(source: str) -> str:
    """Build a subquery that explodes ``genres`` into one row per non-empty token."""
    return f"(SELECT *, unnest({names('genres')}) AS genre FROM {source})"


def explode_distinct_genres(source: str) -> str:
    """Build a subquery that explodes ``genres`` into one row per distinct genre."""
    return (
        f"(SELECT *, unnest(list_distinct({names('genres')})) AS genre FROM {source})"
    )


MOVIES = select_clean("movies_raw")
CLEAN_CSV_MOVIES = select_clean(f"({CSV_RECORDS})")

CLEAN_RECORDS = f"SELECT * EXCLUDE (file_id, malformed) FROM {CLEAN_CSV_MOVIES}"

CLEAN_MOVIES = f"SELECT * FROM {MOVIES}"

COMPLETE_MOVIES = """
SELECT * REPLACE (coalesce(genres, 'Unknown') AS genres)
FROM movies_raw
WHERE movie_id IS NOT NULL AND title IS NOT NULL AND rating_score IS NOT NULL
  AND rating_count IS NOT NULL AND collect_count IS NOT NULL AND year IS NOT NULL
"""

REJECTED_MOVIES = f"""
SELECT movie_id, title, rating_score,
       CASE WHEN movie_id IS NULL THEN 'no_id'
            WHEN rating_score IS NULL OR rating_score = '' THEN 'no_rating'
            WHEN {parse_number("rating_score")} IS NULL THEN 'bad_rating'
            WHEN {parse_number("rating_score")} NOT BETWEEN 1 AND 10 THEN 'out_of_range'
       END AS reason
FROM movies_raw
WHERE reason IS NOT NULL
"""

GENRE_ROWS = f"""
SELECT movie_id, title,
       generate_subscripts(string_split(genres, '/'), 1)::INTEGER AS piece_no,
       unnest(string_split(genres, '/')) AS genre,
       rating_score, rating_count, year
FROM {MOVIES}
"""
