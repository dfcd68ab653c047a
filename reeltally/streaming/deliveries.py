"""Jobs that ingest movie CSV files from a landing folder, processing each file exactly once.

A file is processed as it is when first seen, so it must land atomically, by an upload or a rename.
Files are deduplicated by the ``file_id`` in their path, or by the path itself if it has none.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from reeltally.operators.means import PARTIAL_SUM_SCHEMA, add_up, partial_sums
from reeltally.operators.ranking import number_rows
from reeltally.plans.movies.catalog import RECORD_COLUMNS, RECORD_SCHEMA
from reeltally.plans.movies.cleaning import clean_movies, explode_genres
from reeltally.plans.movies.genre_rules import compute_means_from_sums
from reeltally.reporting import log
from reeltally.sources import folders
from reeltally.sources.archive import file_id, write_landing_files, unpack_movie_files
from reeltally.sources.csv import STANDARD_LAYOUT, Layout, read_csv
from reeltally.sources.listing import (
    SOURCE_FILE,
    list_files,
    limit_listing_parallelism,
    stream_file_listing,
)
from reeltally.sources.scratch import scratch_path
from reeltally.sources.store import Table
from reeltally.sources.tables import read_table
from reeltally.streaming.live_table import (
    IncrementalTable,
    for_each_new_batch,
    limit_state_partitions,
)

# Each batch's file paths are collected to the driver, so a larger backlog takes several batches.
FILES_PER_BATCH = 100_000
# Ingested records are compacted into larger files until their part reaches this many bytes.
SETTLED_BYTES = 128 * 2**20


def _read_clean_records(
    spark: SparkSession, uris: list[str], layout: Layout
) -> DataFrame:
    paths = [folders.uri_to_literal_path(uri) for uri in uris]
    return clean_movies(read_csv(spark, paths, layout.for_files(spark, paths)))


def _with_delivery(files: DataFrame) -> DataFrame:
    delivery_key = coalesce(file_id(SOURCE_FILE).cast("string"), SOURCE_FILE)
    return files.select(SOURCE_FILE, delivery_key.alias("delivery"))


def open_ingested_movies(spark: SparkSession, path: str) -> Table:
    """Open the table written by ``maintain_ingested_movies``."""
    return Table(spark, path, f"file_id bigint, {RECORD_SCHEMA}")


def maintain_ingested_movies(
    spark: SparkSession,
    input_path: str,
    path: str,
    interval: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
    *,
    files_per_step: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Append the cleaned records of each CSV file that lands under ``input_path`` to a table.

    The stream contains file paths, and each micro-batch reads its own files. Unlike streaming the
    records directly, this lets a very large file be split across tasks. Small micro-batches are
    compacted as they accumulate, so readers do not have to scan one folder per delivery.
    """
    table = open_ingested_movies(spark, path)
    incremental_table = IncrementalTable(
        table, lambda df: df.hint("rebalance"), settled_bytes=SETTLED_BYTES
    )

    def ingest_batch(files: DataFrame, batch_id: int) -> None:
        uris = [row[SOURCE_FILE] for row in files.collect()]
        movies = _read_clean_records(files.sparkSession, uris, layout)
        incremental_table.add(
            movies.select(file_id(SOURCE_FILE).alias("file_id"), *RECORD_COLUMNS),
            batch_id,
        )

    file_stream = _with_delivery(stream_file_listing(spark, input_path, files_per_step))
    with limit_state_partitions(spark):
        return for_each_new_batch(
            file_stream.dropDuplicates(["delivery"]), table, ingest_batch, interval
        )


def run_ingest(
    spark: SparkSession,
    input_path: str,
    path: str,
    interval: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Run ``maintain_ingested_movies`` until it terminates, and return the stored table."""
    with limit_listing_parallelism(spark):
        maintain_ingested_movies(
            spark, input_path, path, interval, layout
        ).awaitTermination()
    return open_ingested_movies(spark, path).read()


def open_refresh_ledger(spark: SparkSession, path: str) -> IncrementalTable:
    """Open the ledger, which holds each processed ``source_file`` and the partial sums per genre."""
    table = Table(
        spark, path, f"{SOURCE_FILE} string, genre string, {PARTIAL_SUM_SCHEMA}"
    )
    return IncrementalTable(table, add_up)


def refresh_genre_means(
    spark: SparkSession,
    input_path: str,
    path: str,
    layout: Layout = STANDARD_LAYOUT,
    *,
    files_per_step: int = FILES_PER_BATCH,
) -> DataFrame:
    """Aggregate the CSV files that landed since the last refresh, and return the stored means.

    Files are recorded in the ledger in the same commit as their ratings, so an interrupted
    refresh leaves each file either both aggregated and recorded, or neither.
    """
    ledger = open_refresh_ledger(spark, path)
    landed_files = _with_delivery(list_files(spark, input_path))
    while True:
        unprocessed = landed_files.join(
            _with_delivery(ledger.table.read()), "delivery", "left_anti"
        )
        deduplicated = unprocessed.groupBy("delivery").agg(
            F.min(SOURCE_FILE).alias(SOURCE_FILE)
        )
        new_files = deduplicated.select(SOURCE_FILE).limit(files_per_step).toArrow()
        log.info("Counting %d new files", len(new_files))
        if len(new_files):
            movie_genres = explode_genres(
                _read_clean_records(spark, new_files[SOURCE_FILE].to_pylist(), layout)
            )
            totals = partial_sums(movie_genres, ["genre"], "rating_score")
            entries = spark.createDataFrame(new_files).unionByName(
                totals, allowMissingColumns=True
            )
            ledger.add(entries, ledger.table.version() + 1)
        if len(new_files) < files_per_step:
            return compute_means_from_sums(ledger.read())


def stream_movie_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the files in ``movie_files`` into a table of cleaned records and return the table."""
    return run_ingest(
        spark, unpack_movie_files(spark, data_dir), scratch_path(spark, "ingested")
    )


def _in_earlier_half(files: DataFrame) -> Column:
    sort_keys = ["landed_at", "file_id"]
    numbered = number_rows(files.select(*sort_keys), sort_keys)
    median_row = numbered.filter(col("place") == (numbered.count() + 1) // 2)
    return struct(*sort_keys) <= median_row.select(struct(*sort_keys)).scalar()


def genre_rating_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the deliveries in ``movie_files`` and return the stored means after each refresh.

    The first refresh processes the earlier half of the files and the second processes the rest.
    The third finds no new files.
    """
    files = read_table(spark, data_dir, "movie_files")
    landing_path = scratch_path(spark, "landing")
    ledger_path = scratch_path(spark, "genre-ledger")
    is_early, results = _in_earlier_half(files), []
    for refresh_no, file_filter in enumerate([is_early, ~is_early, None], start=1):
        if file_filter is not None:
            write_landing_files(files.filter(file_filter), landing_path)
        means = refresh_genre_means(spark, landing_path, ledger_path)
        results.append(means.select(lit(refresh_no).alias("refresh_no"), "*"))
    return reduce(DataFrame.unionByName, results)
