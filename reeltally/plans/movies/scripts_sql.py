"""DuckDB SQL equivalent of the standard script's unpivoted results."""

from reeltally.plans.movies.charts_sql import STANDARD_REPORTS

STANDARD_SCRIPT_CELLS = f"""
SELECT statement_no, place::BIGINT AS place, column_name,
       CASE column_name WHEN 'genre' THEN genre WHEN 'title' THEN title END AS text_value,
       CASE column_name WHEN 'cnt' THEN cnt WHEN 'year' THEN year
            WHEN 'rating_count' THEN rating_count
            WHEN 'avg_rating' THEN rating WHEN 'rating_score' THEN rating END AS number_value
FROM ({STANDARD_REPORTS})
JOIN (
    SELECT statement_no, report, unnest(names) AS column_name
    FROM (VALUES (1, 'genre', ['genre', 'cnt', 'avg_rating']),
                 (2, 'top', ['title', 'rating_score', 'rating_count', 'year']),
                 (3, 'year', ['year', 'cnt', 'avg_rating']),
                 (4, 'best', ['genre', 'title', 'rating_score'])) AS t(statement_no, report, names)
) USING (report)
"""
