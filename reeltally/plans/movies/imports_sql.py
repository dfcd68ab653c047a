"""DuckDB SQL equivalent of the typed load report."""

from reeltally.functions.fragments_sql import (
    ASCII_WHITESPACE_PATTERN,
    MISSING_MARKERS,
    parse_number,
)
from reeltally.plans.movies.ingest_sql import CSV_RECORDS
from reeltally.sources.tables import MOVIE_COLUMNS

# The three type names happen to sort from narrowest to widest, so max() picks the widest.
TYPES_PER_FILE = f"""
WITH cells AS (
    SELECT file_id, unnest({list(MOVIE_COLUMNS)}) AS column_name,
           unnest([{", ".join(MOVIE_COLUMNS)}]) AS cell
    FROM ({CSV_RECORDS})
), typed AS (
    SELECT *, CASE WHEN cell IS NULL OR cell IN {MISSING_MARKERS} THEN NULL
                   WHEN regexp_full_match(cell, '{ASCII_WHITESPACE_PATTERN}[+-]?[0-9]+{ASCII_WHITESPACE_PATTERN}')
                        AND TRY_CAST(cell AS BIGINT) IS NOT NULL THEN 'bigint'
                   WHEN {parse_number("cell")} IS NOT NULL THEN 'double'
                   ELSE 'string' END AS kind
    FROM cells
)
SELECT file_id, column_name, stored_type, max(kind) AS file_type, count(kind) AS filled_cnt,
       min({parse_number("cell")}) FILTER (stored_type <> 'string') AS min_value,
       max({parse_number("cell")}) FILTER (stored_type <> 'string') AS max_value
FROM (SELECT *, coalesce(max(kind) OVER (PARTITION BY column_name), 'string') AS stored_type
      FROM typed)
GROUP BY file_id, column_name, stored_type
"""
