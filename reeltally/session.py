"""SparkSession creation and configuration for the library's jobs."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkConf
from pyspark.sql import SparkSession

# None of these settings affect results, so jobs can also run in any other session.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Number of active contexts using each (session, config key) set by ``default_settings``.
_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_ref_counts_lock = threading.Lock()


def create_session(
    app_name: str = "reeltally",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session, deferring to ``spark-submit`` if ``master`` is omitted."""
    conf = SparkConf().setAppName(app_name)
    conf.setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings that are not already set on the session.

    Concurrent jobs also see these settings, so they must only affect performance. When contexts
    overlap, a setting stays in effect until the last one exits.
    """
    with _ref_counts_lock:
        for key, value in settings.items():
            if (spark, key) in _ref_counts:
                _ref_counts[spark, key] += 1
            elif spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                _ref_counts[spark, key] = 1
        acquired_keys = [key for key in settings if (spark, key) in _ref_counts]
    try:
        yield
    finally:
        with _ref_counts_lock:
            for key in acquired_keys:
                _ref_counts[spark, key] -= 1
                if not _ref_counts[spark, key]:
                    del _ref_counts[spark, key]
                    spark.conf.unset(key)


def get_parallelism(spark: SparkSession) -> int:
    """Return the session's default parallelism."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_single_node(spark: SparkSession) -> bool:
    """Return whether the session has a local master, so all tasks share one local file system."""
    return spark.sparkContext.master.startswith("local")
