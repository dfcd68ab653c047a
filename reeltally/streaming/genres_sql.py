"""DuckDB SQL equivalents of the final results of the ``genres`` streaming jobs."""

from reeltally.functions.fragments_sql import rounded_mean
from reeltally.plans.movies.cleaning_sql import MOVIES, explode_genres
from reeltally.plans.movies.genre_rules_sql import ranked_genres

GENRE_CHART = ranked_genres(explode_genres(MOVIES), rounded_mean("rating_score"))

GENRE_LEADERS = f"""
SELECT genre, movie_id, title, rating_score
FROM {explode_genres(MOVIES)}
QUALIFY row_number() OVER (
    PARTITION BY genre ORDER BY rating_score DESC, title NULLS LAST, movie_id
) = 1
"""
