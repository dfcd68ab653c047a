"""Run a streaming job against a source table in a data directory."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reeltally.sources.listing import limit_listing_parallelism
from reeltally.sources.scratch import scratch_path
from reeltally.sources.tables import stream_table


@dataclass(frozen=True)
class StreamingJob:
    """A job's source table and the functions that start its query and read its output."""

    source: str
    maintain: Callable[[DataFrame, str, str | None], StreamingQuery]
    read: Callable[[SparkSession, str], DataFrame]

    def run(
        self,
        spark: SparkSession,
        data_dir: str,
        path: str | None = None,
        interval: str | None = None,
    ) -> DataFrame:
        """Stream the source table in ``data_dir`` until the query terminates and return its output.

        Without a ``path`` to resume from, the output starts empty in a scratch directory.
        """
        path = path or scratch_path(spark, f"live-{self.source}")
        with limit_listing_parallelism(spark):
            stream_df = stream_table(spark, data_dir, self.source)
            self.maintain(stream_df, path, interval).awaitTermination()
        return self.read(spark, path)
