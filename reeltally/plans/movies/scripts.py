"""Run a SQL script over movie CSV files, cleaning the input once for all statements.

Scripts can query two views: ``movies`` holds the cleaned records, and ``movie_genres`` holds the
same records exploded by genre, including empty genre values.
"""

from __future__ import annotations

import re
import threading
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import NumericType, StructField

from reeltally.operators.ranking import number_presorted_rows
from reeltally.plans.movies.charts import load_views
from reeltally.reporting import print_rows
from reeltally.sources.archive import unpack_movie_files
from reeltally.sources.csv import STANDARD_LAYOUT, Layout

# Ratings from 1 to 10 become integers when scaled by 1e16, so this computes the exact mean,
# rounded half up to two decimal places.
_MEAN_RATING = """
    (sum(cast(cast(rating_score AS decimal(18, 16)) * 1e16BD AS decimal(28, 0))) div count(*)
        + 50000000000000) div 100000000000000 / 100"""

STANDARD_SCRIPT = f"""
-- The ten best-rated genres.
SELECT genre, count(*) AS cnt, {_MEAN_RATING} AS avg_rating
FROM movie_genres WHERE genre != ''
GROUP BY genre ORDER BY avg_rating DESC, genre LIMIT 10;

-- The ten best-rated movies, which all have one of the ten highest ratings.
SELECT DISTINCT title, rating_score, rating_count, year
FROM movies
WHERE rating_score >= (
    SELECT min(rating_score)
    FROM (SELECT DISTINCT rating_score FROM movies ORDER BY rating_score DESC LIMIT 10))
ORDER BY rating_score DESC, rating_count DESC NULLS LAST, title NULLS LAST, year NULLS LAST
LIMIT 10;

-- The first thirty years from 1950 to 2020.
SELECT year, count(*) AS cnt, {_MEAN_RATING} AS avg_rating
FROM movies WHERE year BETWEEN 1950 AND 2020
GROUP BY year ORDER BY year LIMIT 30;

-- Each genre's best movie.
SELECT genre, title, rating_score
FROM (
    SELECT genre, title, rating_score,
        row_number() OVER (PARTITION BY genre ORDER BY rating_score DESC, title NULLS LAST) AS place
    FROM movie_genres WHERE genre != '')
WHERE place = 1 ORDER BY genre;
"""

# The views are session-scoped, so only one script may run at a time.
_VIEWS_LOCK = threading.Lock()

_COMMENT_PATTERN = r"--[^\n]*|/\*.*?\*/"
# Match up to the next semicolon outside comments, raw or regular strings, and quoted identifiers.
_STATEMENT_PATTERN = rf"""(?:{_COMMENT_PATTERN}|\b[rR](?:'[^']*'|"[^"]*")|'(?:\\.|[^'])*+'|"(?:\\.|[^"])*+"
    |`[^`]*`|[^;])+"""


def split_statements(script: str) -> list[str]:
    """Split a SQL script on semicolons, skipping empty and comment-only statements."""
    statements = re.findall(_STATEMENT_PATTERN, script, re.DOTALL | re.VERBOSE)
    return [
        stmt.strip()
        for stmt in statements
        if re.sub(_COMMENT_PATTERN, "", stmt, flags=re.DOTALL).strip()
    ]


def run_script(
    spark: SparkSession,
    input_path: str,
    script: str = STANDARD_SCRIPT,
    layout: Layout = STANDARD_LAYOUT,
    printed_rows: int = 200,
) -> DataFrame:
    """Run the statements in order, print untruncated previews, and return the unpivoted results.

    Each output row is one result cell, identified by ``statement_no``, row number ``place`` (both
    1-based) and ``column_name``. Numeric values go in ``number_value`` and all others in
    ``text_value``. Each result is materialized once, regardless of size, preserving its row order.
    """
    with _VIEWS_LOCK:
        load_views(spark, input_path, layout)
        results = enumerate(map(spark.sql, split_statements(script)), start=1)
        cell_dfs = [
            _print_and_unpivot(statement_no, df, printed_rows)
            for statement_no, df in results
            if df.columns
        ]
    if not cell_dfs:
        raise ValueError("the script has no statement with a result")
    return reduce(DataFrame.union, cell_dfs)


def _print_and_unpivot(
    statement_no: int, result: DataFrame, printed_rows: int
) -> DataFrame:
    # Use positional aliases because result column names are arbitrary and may be duplicated.
    aliases = [f"c{i}" for i in range(len(result.columns))]
    numbered_df = number_presorted_rows(result.toDF(*aliases))
    print(f"Statement {statement_no}")
    print_rows(numbered_df.drop("place").toDF(*result.columns), printed_rows)
    cells = inline(array(*map(_cell_struct, aliases, result.schema)))
    return numbered_df.select(lit(statement_no).alias("statement_no"), "place", cells)


def _cell_struct(name: str, field: StructField) -> Column:
    is_numeric = isinstance(field.dataType, NumericType)
    text_value, number_value = (
        (lit(None), col(name)) if is_numeric else (col(name), lit(None))
    )
    return struct(
        lit(field.name).alias("column_name"),
        text_value.cast("string").alias("text_value"),
        number_value.cast("double").alias("number_value"),
    )


def movie_sql_script_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four standard reports as a SQL script on the files in ``movie_files``."""
    return run_script(spark, unpack_movie_files(spark, data_dir))
