"""DuckDB SQL equivalents of the final results of the ``deliveries`` jobs."""

from reeltally.plans.movies.catalog_sql import RECORD_COLUMNS
from reeltally.plans.movies.cleaning_sql import CLEAN_CSV_MOVIES, explode_genres

INGESTED_MOVIES = f"SELECT file_id, {RECORD_COLUMNS} FROM {CLEAN_CSV_MOVIES}"

REFRESHED_MEANS = f"""
WITH first_seen AS (
    SELECT file_id, ntile(2) OVER (ORDER BY landed_at, file_id) AS first_no FROM movie_files
), seen AS (
    SELECT file_id, unnest(range(first_no, 4))::INTEGER AS refresh_no FROM first_seen
)
SELECT refresh_no, genre, count(*) AS cnt, avg(rating_score) AS avg_rating
FROM {explode_genres(CLEAN_CSV_MOVIES)} JOIN seen USING (file_id)
GROUP BY refresh_no, genre
"""
