"""DuckDB SQL equivalents of the ``genre_rules`` queries."""

from reeltally.functions.fragments_sql import (
    MISSING_MARKERS,
    exact_mean,
    rounded_mean,
    strip,
)
from reeltally.plans.movies.cleaning_sql import MOVIES, explode_genres, select_rated
from reeltally.plans.movies.ingest_sql import CSV_RECORDS


def ranked_genres(source: str, mean_expr: str) -> str:
    """Build a query that ranks all genres by mean rating, breaking ties by name."""
    return f"""
    SELECT row_number() OVER (ORDER BY avg_rating DESC, genre)::INTEGER AS place, *
    FROM (SELECT genre, count(*) AS cnt, {mean_expr} AS avg_rating FROM {source} GROUP BY genre)
    """


def top_genres(source: str, mean_expr: str) -> str:
    """Build a query for the ten top-rated genres."""
    return f"{ranked_genres(source, mean_expr)} QUALIFY place <= 10"


def _explode_known_genres(source: str) -> str:
    return f"(SELECT * FROM {explode_genres(select_rated(source))} WHERE genre <> 'Unknown')"


def _explode_trimmed_genres(source: str) -> str:
    return f"""(
        SELECT {strip("genre")} AS genre, rating_score
        FROM {explode_genres(select_rated(source))}
        WHERE genres <> 'Unknown' AND {strip("genre")} <> ''
    )"""


_RECORDS = f"({CSV_RECORDS})"
_RECORDS_WITHOUT_MARKERS = f"""(
    SELECT * FROM {_RECORDS}
    WHERE movie_id NOT IN {MISSING_MARKERS} AND genres NOT IN {MISSING_MARKERS}
)"""

RANGED_TOP_GENRES = top_genres(explode_genres(MOVIES), rounded_mean("rating_score"))
UNRANGED_TOP_GENRES = top_genres(
    explode_genres(select_rated(_RECORDS)), exact_mean("rating_score")
)
KNOWN_TOP_GENRES = top_genres(
    _explode_known_genres(_RECORDS), exact_mean("rating_score")
)
TRIMMED_TOP_GENRES = top_genres(
    _explode_trimmed_genres(_RECORDS_WITHOUT_MARKERS),
    rounded_mean("rating_score", half_even=True),
)

RULE_COMPARISON = f"""
WITH pieces AS (
    SELECT 'ranged' AS variant, genre, rating_score FROM {explode_genres(MOVIES)}
    UNION ALL SELECT 'unranged', genre, rating_score FROM {explode_genres(select_rated("movies_raw"))}
    UNION ALL SELECT 'known', genre, rating_score FROM {_explode_known_genres("movies_raw")}
    UNION ALL SELECT 'trimmed', genre, rating_score FROM {_explode_trimmed_genres("movies_raw")}
), means AS (
    SELECT variant, genre, count(*) AS cnt, avg(rating_score) AS avg_rating
    FROM pieces GROUP BY ALL
)
SELECT m.*, r.cnt AS ranged_cnt, r.avg_rating AS ranged_avg_rating
FROM means m LEFT JOIN means r ON r.genre = m.genre AND r.variant = 'ranged'
"""
