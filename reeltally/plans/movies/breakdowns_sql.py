"""DuckDB SQL equivalents of the exact (unsampled) queries in ``breakdowns``."""

from reeltally.functions.fragments_sql import (
    names,
    unknown_if_missing,
    rounded_mean,
    strip,
    split_words,
)
from reeltally.plans.movies.cleaning_sql import (
    MOVIES,
    explode_distinct_genres,
    explode_genres,
)

_NUMBERED_MOVIES = f"(SELECT row_number() OVER () AS row_no, * FROM {MOVIES})"

GENRE_STATISTICS = f"""
SELECT genre, count(*) AS cnt, count(DISTINCT movie_id) AS movies,
       avg(rating_score) AS avg_rating, stddev_samp(rating_score) AS stddev,
       min(rating_score) AS min_rating, median(rating_score) AS median_rating,
       max(rating_score) AS max_rating
FROM {explode_genres(MOVIES)}
GROUP BY genre
"""

YEARLY_TREND = f"""
WITH counted AS (SELECT year, rating_score FROM {MOVIES} WHERE year BETWEEN 1950 AND 2020)
SELECT year, count(*) AS cnt, avg(rating_score) AS avg_rating,
       (SELECT avg(rating_score) FROM counted p WHERE p.year = c.year - 1) AS prior_avg_rating,
       (SELECT avg(rating_score) FROM counted p
        WHERE p.year BETWEEN c.year - 4 AND c.year) AS five_year_avg
FROM counted c
GROUP BY year
"""

YEARLY_GENRE_SHARES = f"""
SELECT genre, year, count(*) AS cnt, {rounded_mean("rating_score")} AS avg_rating,
       count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
FROM {explode_genres(MOVIES)}
WHERE year BETWEEN 1950 AND 2020
GROUP BY genre, year
"""

GENRE_PAIRS = f"""
WITH members AS MATERIALIZED (
    SELECT row_no, genre, rating_score, count(*) OVER (PARTITION BY genre) AS with_genre
    FROM {explode_distinct_genres(_NUMBERED_MOVIES)}
)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS cnt, avg(a.rating_score) AS avg_rating,
       count(*) * (SELECT count(DISTINCT row_no) FROM members)
           / (a.with_genre * b.with_genre) AS lift
FROM members a JOIN members b ON a.row_no = b.row_no AND a.genre < b.genre
GROUP BY a.genre, b.genre, a.with_genre, b.with_genre
"""

COUNTRY_GENRE_STATS = f"""
WITH cells AS MATERIALIZED (
    SELECT row_no, rating_score, unnest({names(unknown_if_missing("countries"))}) AS country, genre
    FROM {explode_genres(_NUMBERED_MOVIES)}
)
SELECT country, genre, count(*) AS cnt, avg(rating_score) AS avg_rating
FROM (
    SELECT * FROM cells
    UNION SELECT row_no, rating_score, country, '' FROM cells
    UNION SELECT row_no, rating_score, '', genre FROM cells
    UNION SELECT row_no, rating_score, '', '' FROM cells
)
GROUP BY country, genre
"""

DIRECTOR_SUMMARY = f"""
WITH credits AS (
    SELECT DISTINCT row_no, {strip("piece")} AS director, movie_id, title, rating_score
    FROM (SELECT *, unnest({names("directors")}) AS piece
          FROM {_NUMBERED_MOVIES} WHERE directors <> '[]')
)
SELECT director, count(*) AS cnt, count(DISTINCT movie_id) AS movies,
       avg(rating_score) AS avg_rating, max(rating_score) AS best_rating,
       first(title ORDER BY rating_score DESC, title NULLS LAST) AS best_title
FROM credits
WHERE director <> ''
GROUP BY director
"""

FREQUENT_SUMMARY_WORDS = f"""
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY count(*) DESC, word)::INTEGER AS place,
       word, count(*) AS cnt
FROM (SELECT genre, unnest({split_words("summary")}) AS word FROM {explode_distinct_genres(MOVIES)})
GROUP BY genre, word
QUALIFY place <= 10
"""
