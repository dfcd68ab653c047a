"""DuckDB SQL equivalents of the exact (non-approximate) ``profiling`` queries."""

from itertools import combinations

from reeltally.functions.fragments_sql import (
    ASCII_WHITESPACE_PATTERN,
    MISSING_MARKERS,
    parse_number,
)
from reeltally.plans.movies.cleaning import NUMERIC_COLUMNS
from reeltally.plans.movies.cleaning_sql import MOVIES
from reeltally.sources.tables import MOVIE_COLUMNS

_WITH_ID = "(SELECT * FROM movies_raw WHERE movie_id IS NOT NULL)"
_STATISTICS = (
    "avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min_value, max(x) AS max_value"
)

INFERRED_TYPES = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {ordinal} AS ordinal,
           count(*) FILTER (kind = 'missing') AS missing_cnt,
           count(*) FILTER (kind = 'integer') AS integer_cnt,
           count(*) FILTER (kind = 'decimal') AS decimal_cnt,
           count(*) FILTER (kind = 'text') AS text_cnt,
           CASE WHEN text_cnt > 0 OR integer_cnt + decimal_cnt = 0 THEN 'string'
                WHEN decimal_cnt > 0 THEN 'double' ELSE 'bigint' END AS inferred_type
    FROM (
        SELECT CASE WHEN coalesce({name}, '') = '' OR {name} IN {MISSING_MARKERS} THEN 'missing'
                    WHEN regexp_full_match({name}, '{ASCII_WHITESPACE_PATTERN}[+-]?[0-9]+{ASCII_WHITESPACE_PATTERN}')
                         AND TRY_CAST({name} AS BIGINT) IS NOT NULL THEN 'integer'
                    WHEN {parse_number(name)} IS NOT NULL THEN 'decimal'
                    ELSE 'text' END AS kind
        FROM movies_raw
    )""" for ordinal, name in enumerate(MOVIE_COLUMNS, start=1))

PREVIEW = f"""
SELECT place, {
    ", ".join(
        f"CASE WHEN length({name}) > 20 THEN left({name}, 17) || '...' ELSE {name} END AS {name}"
        for name in MOVIE_COLUMNS
    )
}
FROM (
    SELECT row_number() OVER (ORDER BY {", ".join(MOVIE_COLUMNS)})::INTEGER AS place, *
    FROM {_WITH_ID}
)
WHERE place <= 5
"""

NULL_COUNTS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) - count({name}) AS null_cnt, count(*) AS total,
           floor(1000 * null_cnt / nullif(total, 0) + 0.5) / 10 AS null_pct
    FROM {_WITH_ID}""" for name in MOVIE_COLUMNS)

NUMERIC_SUMMARY = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(x) AS cnt, {_STATISTICS}
    FROM (SELECT {name} AS x FROM {MOVIES})""" for name in NUMERIC_COLUMNS)

CLEANING_STAGE_COMPARISON = " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, '{name}' AS column_name, count(*) AS total,
           count(*) - count({name}) AS null_cnt, {_STATISTICS}
    FROM (SELECT {name}, {"NULL::DOUBLE" if name == "genres" else value} AS x FROM {source})"""
    for name in ("genres", *NUMERIC_COLUMNS)
    for stage, source, value in (
        ("before", _WITH_ID, parse_number(name)),
        ("after", MOVIES, name),
    )
)

CAST_FAILURES = f"""
SELECT column_name, raw_value, count(*) AS cnt,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM (UNPIVOT {_WITH_ID} ON {", ".join(NUMERIC_COLUMNS)} INTO NAME column_name VALUE raw_value)
WHERE {parse_number("raw_value")} IS NULL
GROUP BY column_name, raw_value
"""

CORRELATIONS = " UNION ALL ".join(f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS cnt,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
           CASE WHEN pearson IS NOT NULL THEN corr(x_rank, y_rank) END AS spearman
    FROM (
        SELECT x, y, rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2 AS x_rank,
                     rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2 AS y_rank
        FROM (SELECT {a} AS x, {b} AS y FROM {MOVIES} WHERE x IS NOT NULL AND y IS NOT NULL)
    )""" for a, b in combinations(NUMERIC_COLUMNS, 2))
