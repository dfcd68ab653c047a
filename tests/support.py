"""Helpers for comparing Spark results with DuckDB and Python, and for injecting job failures."""

import itertools
import math
import os
from contextlib import contextmanager
from datetime import datetime
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from reeltally.sources import folders
from reeltally.sources.tables import SCHEMAS


def run_sql(sql, data_dir):
    """Run DuckDB SQL against the tables in a data directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = os.path.join(data_dir, f"{name}.parquet")
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def read_table_rows(data_dir, name):
    """Read a table's rows as dictionaries."""
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, tuple(map(_sort_key, value))
    if isinstance(value, float):
        return 1, float(f"{value:.7g}")
    if isinstance(value, datetime):
        return 1, value.timestamp()
    return (0, 0) if value is None else (1, value)


def _is_close(left, right):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, (float, int)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, comparing floats to nine significant digits."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _describe_type(data_type):
    if pa.types.is_timestamp(data_type):
        return "timestamp"
    return f"list of {data_type.value_type}" if data_type.num_fields else str(data_type)


def assert_matches_sql(df, sql, data_dir):
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB result."""
    tables = df.toArrow(), run_sql(sql, data_dir)
    actual, expected = (
        [(f.name, _describe_type(f.type)) for f in t.schema] for t in tables
    )
    assert actual == expected, f"got the columns {actual}, expected {expected}"
    assert_same_rows(*([row.values() for row in table.to_pylist()] for table in tables))


def write_files(folder, contents):
    """Write a mapping of file names to text under the folder and return the folder's path."""
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content.encode())
    return str(folder)


def evaluate_expression(spark, expression, values, data_type="string"):
    """Apply a column function to the values and return the results in input order."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(expression("value")).collect()]


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [count for _, count in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@contextmanager
def stopped_before_commit(number=1):
    """Inject a failure just before commit ``number`` (1-based) and expect the block to raise."""
    call_counter = itertools.count(1)
    create_marker = folders.create_marker

    def create_marker_or_fail(spark, path):
        if next(call_counter) == number:
            raise OSError("stopped on purpose")
        create_marker(spark, path)

    with mock.patch.object(folders, "create_marker", create_marker_or_fail):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
