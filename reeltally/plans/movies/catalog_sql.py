"""DuckDB SQL equivalents of the queries in ``catalog``."""

from reeltally.plans.movies.cleaning_sql import MOVIES, select_clean

RECORD_COLUMNS = (
    "movie_id, title, genres, rating_score, rating_count, collect_count, year"
)

LATEST_UPDATES = f"""
SELECT {RECORD_COLUMNS}, update_id, fetched_at
FROM {select_clean("movie_updates")}
QUALIFY row_number() OVER (
    PARTITION BY movie_id ORDER BY fetched_at DESC NULLS LAST, update_id DESC
) = 1
"""

MERGED_CATALOG = f"""
WITH movies AS {MOVIES}, newest AS ({LATEST_UPDATES})
SELECT {RECORD_COLUMNS}, update_id,
       if(movie_id IN (SELECT movie_id FROM movies), 'updated', 'inserted') AS status
FROM newest
UNION ALL
SELECT {RECORD_COLUMNS}, NULL, 'kept' FROM movies ANTI JOIN newest USING (movie_id)
"""

RATING_HISTORY = f"""
WITH changes AS (
    SELECT *, rating_score IS DISTINCT FROM lag(rating_score) OVER in_time AS is_change
    FROM (SELECT DISTINCT movie_id, fetched_at, update_id, rating_score
          FROM {select_clean("movie_updates")} WHERE fetched_at IS NOT NULL)
    WINDOW in_time AS (PARTITION BY movie_id ORDER BY fetched_at, update_id)
), numbered AS (
    SELECT *, count(*) FILTER (is_change)
                  OVER (PARTITION BY movie_id ORDER BY fetched_at, update_id) AS period_no
    FROM changes
)
SELECT movie_id, period_no, rating_score, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY movie_id ORDER BY period_no) AS valid_to,
       count(*) AS updates
FROM numbered
GROUP BY movie_id, period_no, rating_score
"""
