"""DuckDB SQL equivalents of the queries in ``charts``. DuckDB sorts nulls last by default."""

from reeltally.functions.fragments_sql import rounded_mean
from reeltally.plans.movies.cleaning_sql import CLEAN_CSV_MOVIES, MOVIES, explode_genres
from reeltally.plans.movies.genre_rules_sql import top_genres

_LISTING_COLUMNS = "title, rating_score, rating_count, year"
_RANKING_ORDER = "ORDER BY rating_score DESC, rating_count DESC, title, year"


def _ranked_listings(source: str) -> str:
    return f"""
    SELECT row_number() OVER ({_RANKING_ORDER}) AS place, *
    FROM (SELECT DISTINCT {_LISTING_COLUMNS} FROM {source})
    """


OVERALL_RANKING = _ranked_listings(MOVIES)

TOP_LISTINGS = f"""
SELECT place::INTEGER AS place, {_LISTING_COLUMNS} FROM ({OVERALL_RANKING}) WHERE place <= 10
"""

YEAR_REPORT = f"""
SELECT row_number() OVER (ORDER BY year)::INTEGER AS place, year, count(*) AS cnt,
       {rounded_mean("rating_score")} AS avg_rating
FROM {MOVIES}
WHERE year BETWEEN 1950 AND 2020
GROUP BY year
QUALIFY place <= 30
"""

TOP_MOVIE_PER_GENRE = f"""
SELECT genre, title, rating_score
FROM {explode_genres(MOVIES)}
QUALIFY row_number() OVER (PARTITION BY genre ORDER BY rating_score DESC, title) = 1
"""

TOP_LISTINGS_PER_GENRE = f"""
SELECT genre, row_number() OVER (PARTITION BY genre {_RANKING_ORDER})::INTEGER AS place, {_LISTING_COLUMNS}
FROM (SELECT DISTINCT genre, {_LISTING_COLUMNS} FROM {explode_genres(MOVIES)})
QUALIFY place <= 10
"""

RANKS_WITHIN_GENRE = f"""
SELECT *,
       rank() OVER (PARTITION BY genre ORDER BY rating_score DESC) AS place,
       count(*) OVER (PARTITION BY genre) AS genre_movies,
       avg(rating_score) OVER (PARTITION BY genre) AS genre_avg
FROM (SELECT genre, movie_id, max(rating_score) AS rating_score
      FROM {explode_genres(MOVIES)} GROUP BY genre, movie_id)
"""

DUPLICATE_LISTINGS = f"""
SELECT {_LISTING_COLUMNS}, count(*) AS copies, count(DISTINCT movie_id) AS ids,
       min(movie_id) AS first_movie_id
FROM {MOVIES}
GROUP BY {_LISTING_COLUMNS}
HAVING copies > 1
"""

STANDARD_REPORTS = f"""
WITH movies AS MATERIALIZED {CLEAN_CSV_MOVIES}
SELECT report, place::INTEGER AS place, genre, title, year, cnt, rating, rating_count
FROM (
    SELECT 'genre' AS report, place, genre, cnt, avg_rating AS rating
    FROM ({top_genres(explode_genres("movies"), rounded_mean("rating_score"))})
    UNION ALL BY NAME
    SELECT 'top' AS report, place, title, rating_score AS rating, rating_count, year
    FROM ({_ranked_listings("movies")}) WHERE place <= 10
    UNION ALL BY NAME
    SELECT 'year' AS report, row_number() OVER (ORDER BY year) AS place, year, count(*) AS cnt,
           {rounded_mean("rating_score")} AS rating
    FROM movies WHERE year BETWEEN 1950 AND 2020 GROUP BY year QUALIFY place <= 30
    UNION ALL BY NAME
    SELECT 'best' AS report, row_number() OVER (ORDER BY genre) AS place, genre,
           first(title ORDER BY rating_score DESC, title) AS title, max(rating_score) AS rating
    FROM {explode_genres("movies")} GROUP BY genre
)
"""
