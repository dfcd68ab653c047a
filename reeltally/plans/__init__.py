"""Jobs and reports.

Each module exposes two interfaces: functions that take DataFrames or paths, and named queries that
take ``(spark, data_dir)`` and read tables from a data directory. The companion ``*_sql`` module
defines equivalent DuckDB queries, which the tests use as reference implementations.
"""
