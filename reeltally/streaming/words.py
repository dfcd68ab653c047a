"""Running word counts over a stream of documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reeltally.operators.skew import ensure_parallelism
from reeltally.plans.words import count_words
from reeltally.sources.store import Table
from reeltally.streaming.jobs import StreamingJob
from reeltally.streaming.live_table import IncrementalTable


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("word").agg(F.sum("cnt").alias("cnt"))


def _counts_table(spark: SparkSession, path: str) -> IncrementalTable:
    return IncrementalTable(
        Table(spark, path, "word string, cnt bigint"), _sum_counts, key="word"
    )


def maintain_word_counts(
    documents: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains word counts for the documents' ``text`` column.

    Counts are additive, so the vocabulary is stored only in the table, not in executor state.
    """

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return count_words(ensure_parallelism(batch_df), "text")

    counts_table = _counts_table(documents.sparkSession, path)
    return counts_table.follow(documents.select("text"), aggregate_batch, interval)


def word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read the counts written by ``maintain_word_counts``."""
    return _counts_table(spark, path).read()


WORD_COUNTS = StreamingJob("documents", maintain_word_counts, word_counts)


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``documents`` and return the word counts."""
    return WORD_COUNTS.run(spark, data_dir)
