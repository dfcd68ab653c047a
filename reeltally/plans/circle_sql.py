"""DuckDB reference query for ``circle``."""

PI_ESTIMATES = """
SELECT trial_id, count(DISTINCT worker) AS workers,
       count(*) FILTER (isfinite(x) AND isfinite(y)) AS points,
       count(*) FILTER (x * x + y * y <= 1) AS hits,
       4 * hits / nullif(points, 0) AS estimate
FROM sample_points
GROUP BY trial_id
"""
