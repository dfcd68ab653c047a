"""DuckDB SQL equivalents of the final results of the ``movies`` streaming jobs."""

from reeltally.plans.movies.catalog_sql import LATEST_UPDATES
from reeltally.plans.movies.cleaning_sql import select_clean, explode_distinct_genres

NEWEST_RECORDS = LATEST_UPDATES

CURRENT_GENRE_MEANS = f"""
SELECT genre, count(*) AS movies, avg(rating_score) AS avg_rating
FROM {explode_distinct_genres(f"({LATEST_UPDATES})")}
GROUP BY genre
"""

DAILY_TREND = f"""
WITH messages AS (SELECT DISTINCT * FROM movie_updates WHERE fetched_at IS NOT NULL)
SELECT make_timestamp(epoch_us(m.fetched_at))::DATE AS fetch_date, count(*) AS updates,
       count(*) - count(c.update_id) AS rejected, avg(c.rating_score) AS avg_rating
FROM messages m LEFT JOIN {select_clean("messages")} c ON c.update_id = m.update_id
GROUP BY fetch_date
"""
