"""Word count jobs. Text is tokenized on whitespace, with no normalization."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, count, desc, explode

from reeltally.functions.text import words
from reeltally.operators.ranking import number_rows, top
from reeltally.operators.sketches import frequent_values
from reeltally.sources.archive import unpack_text_lines
from reeltally.sources.scratch import scratch_path
from reeltally.sources.store import Table
from reeltally.sources.tables import read_table
from reeltally.sources.text import create_lines_df, read_lines

MIN_WORD_SHARE = 0.001


def _frequency_order() -> list[Column]:
    return [desc("cnt"), asc("word")]


def explode_words(texts: DataFrame, text_column: str = "line") -> DataFrame:
    """Explode the text into one row per ``word`` occurrence."""
    return texts.select(explode(words(text_column)).alias("word"))


def count_words(texts: DataFrame, text_column: str = "line") -> DataFrame:
    """Count each word as ``cnt``. Partial aggregation shuffles a frequent word once per task."""
    return (
        explode_words(texts, text_column).groupBy("word").agg(count("*").alias("cnt"))
    )


def top_words(lines: DataFrame, size: int = 10) -> DataFrame:
    """Return the top ``size`` words, ranked by frequency."""
    return top(count_words(lines), _frequency_order(), size)


def run_word_count_job(
    spark: SparkSession, input_path: str, size: int = 10
) -> DataFrame:
    """Return the most frequent words in a text file or a directory of text files."""
    return top_words(read_lines(spark, input_path), size)


def top_words_in_memory(
    spark: SparkSession, lines: Iterable[str], size: int = 10
) -> DataFrame:
    """Return the most frequent words from in-memory lines; useful as a cluster smoke test."""
    return top_words(create_lines_df(spark, lines), size)


def write_word_frequencies(lines: DataFrame, output_path: str) -> DataFrame:
    """Write all words with ``cnt`` and rank ``place``; file name order matches rank order."""
    ranked_df = number_rows(count_words(lines), _frequency_order(), keep_order=True)
    return Table(lines.sparkSession, output_path).replace(ranked_df)


def estimate_frequent_words(
    lines: DataFrame, min_share: float = MIN_WORD_SHARE
) -> DataFrame:
    """Estimate which words make up at least ``min_share`` of the text, using bounded memory."""
    frequent_df = frequent_values(explode_words(lines), "word", min_share)
    return frequent_df.toDF("word", "cnt_estimate", "total_words")


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the word count job on text files unpacked from ``text_lines``."""
    return run_word_count_job(spark, unpack_text_lines(spark, data_dir))


def word_frequency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the count of every word in ``text_lines``, most frequent first."""
    lines_df = read_table(spark, data_dir, "text_lines")
    return write_word_frequencies(lines_df, scratch_path(spark, "word-frequencies"))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts for words that make up at least 0.1% of ``text_lines``."""
    return estimate_frequent_words(read_table(spark, data_dir, "text_lines"))
