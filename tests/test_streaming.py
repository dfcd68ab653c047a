"""Test that stored results match a single batch run after micro-batches, restarts and failures."""

import os
import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from reeltally.sources.listing import SOURCE_FILE
from reeltally.sources.store import Table
from reeltally.streaming import (
    deliveries,
    genres,
    genres_sql,
    live_table,
    movies,
    movies_sql,
    training_logs,
    training_logs_sql,
    words,
    words_sql,
)
from tests.odd_tables import CSV_EXPORT, HEADER, MIDNIGHT, build_arrow_table
from tests.support import write_files

JOBS = [
    (genres.GENRE_RANKING, genres_sql.GENRE_CHART),
    (genres.GENRE_TOP_MOVIES, genres_sql.GENRE_LEADERS),
    (movies.LATEST_RECORDS, movies_sql.NEWEST_RECORDS),
    (movies.CURRENT_GENRE_MEANS, movies_sql.CURRENT_GENRE_MEANS),
    (movies.DAILY_TREND, movies_sql.DAILY_TREND),
    (words.WORD_COUNTS, words_sql.WORD_COUNTS),
    (training_logs.EPOCH_PROGRESS, training_logs_sql.EPOCH_PROGRESS),
]


@pytest.fixture(autouse=True)
def early_folds(monkeypatch):
    """Lower the compaction threshold so a few micro-batches cover compaction and a later append."""
    monkeypatch.setattr(live_table, "PARTS_PER_FOLD", 3)


def test_running_query_ingests_new_files(spark, tmp_path):
    landing_dir = write_files(tmp_path / "in", {"1.csv": CSV_EXPORT})
    output_dir = str(tmp_path / "out")
    query = deliveries.maintain_ingested_movies(
        spark, landing_dir, output_dir, interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        write_files(tmp_path, {"2.csv": CSV_EXPORT})
        (tmp_path / "2.csv").rename(tmp_path / "in" / "2.csv")
        # The first call may return based on a directory listing started before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    counts_df = (
        deliveries.open_ingested_movies(spark, output_dir)
        .read()
        .groupBy("file_id")
        .count()
    )
    assert dict(counts_df.collect()) == {1: 7, 2: 7}


def write_landing_files(files, landing_dir):
    return write_files(
        landing_dir, {f"file_id={row['file_id']}.csv": row["content"] for row in files}
    )


def test_deliveries_are_deduplicated_by_file_id_across_paths(spark, tmp_path):
    western_csv = f"{HEADER}\n1,Title,Western,7,,,,,,\n"
    for names, expected_count in (
        (["7.csv", "a/7.csv", "x.csv"], 2),
        (["late/7.csv", "late/x.csv"], 3),
    ):
        landing_dir = write_files(tmp_path / "in", dict.fromkeys(names, western_csv))
        assert (
            deliveries.run_ingest(spark, landing_dir, str(tmp_path / "movies")).count()
            == expected_count
        )
        means_df = deliveries.refresh_genre_means(
            spark, landing_dir, str(tmp_path / "means")
        )
        assert means_df.collect() == [("Western", expected_count, 7.0)]


@pytest.mark.parametrize(("settled_bytes", "parts"), [(2**20, 2), (1, 4)])
def test_ingest_compacts_only_small_parts(
    spark, tmp_path, monkeypatch, settled_bytes, parts
):
    monkeypatch.setattr(deliveries, "SETTLED_BYTES", settled_bytes)
    # One of the four micro-batches contains only a duplicate delivery.
    files = dict.fromkeys(["1.csv", "2.csv", "3.csv", "again/1.csv"], CSV_EXPORT)
    landing_dir = write_files(tmp_path / "in", files)
    output_dir = str(tmp_path / "out")
    deliveries.maintain_ingested_movies(
        spark, landing_dir, output_dir, files_per_step=1
    ).awaitTermination()
    table = deliveries.open_ingested_movies(spark, output_dir)
    assert len(table.parts()) == parts
    assert dict(table.read().groupBy("file_id").count().collect()) == {1: 7, 2: 7, 3: 7}


def test_empty_file_adds_no_rows(spark, tmp_path):
    landing_dir = write_files(tmp_path / "in", {"1.csv": ""})
    assert (
        deliveries.run_ingest(spark, landing_dir, str(tmp_path / "movies")).collect()
        == []
    )
    assert (
        deliveries.refresh_genre_means(
            spark, landing_dir, str(tmp_path / "means")
        ).collect()
        == []
    )


def test_update_retracts_previous_rating_and_genres(spark, tmp_path):
    (tmp_path / "movie_updates.parquet").mkdir()

    def apply_update(update_id, hour, movie_id, genre_names, rating):
        update = (
            update_id,
            MIDNIGHT + timedelta(hours=hour),
            movie_id,
            "T",
            genre_names,
            rating,
            "1",
            "1",
            "1",
        )
        update_path = tmp_path / "movie_updates.parquet" / f"{update_id}.parquet"
        pq.write_table(build_arrow_table("movie_updates", [update]), update_path)
        means_df = movies.CURRENT_GENRE_MEANS.run(
            spark, str(tmp_path), str(tmp_path / "means")
        )
        return sorted(means_df.collect())

    assert apply_update(1, 5, "a", "Drama/War", "8") == [
        ("Drama", 1, 8.0),
        ("War", 1, 8.0),
    ]
    assert apply_update(2, 6, "a", "Drama/Drama", "6.1") == [("Drama", 1, 6.1)]
    assert apply_update(3, 1, "a", "Late", "1") == [("Drama", 1, 6.1)]


def test_refresh_reads_only_new_files(spark, tmp_path):
    landing_dir = write_files(tmp_path / "in", {"1.csv": CSV_EXPORT})
    output_dir = str(tmp_path / "out")
    initial_means = deliveries.refresh_genre_means(
        spark, landing_dir, output_dir
    ).collect()
    western_csv = f"{HEADER}\n1,Title,Western,7,,,,,,\n"
    write_files(tmp_path / "in", {"1.csv": western_csv, "2.csv": western_csv})
    refreshed_means = deliveries.refresh_genre_means(
        spark, landing_dir, output_dir
    ).collect()
    assert set(refreshed_means) == {*initial_means, ("Western", 1, 7.0)}
    processed_df = (
        deliveries.open_refresh_ledger(spark, output_dir)
        .read()
        .select(SOURCE_FILE)
        .dropna()
    )
    assert sorted(os.path.basename(uri) for (uri,) in processed_df.collect()) == [
        "1.csv",
        "2.csv",
    ]


def test_incremental_table_uses_tiered_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(live_table, "PARTS_PER_FOLD", 2)
    table = Table(spark, str(tmp_path), "id long")
    incremental_table = live_table.IncrementalTable(
        table, lambda df: df.groupBy().sum().toDF("id")
    )
    for num_batches in range(1, 11):
        incremental_table.add(spark.range(1, 2), num_batches - 1)
        batches_per_part = [table.read([part]).first().id for part in table.parts()]
        assert batches_per_part == [size for size in (8, 4, 2, 1) if num_batches & size]
        assert incremental_table.read().collect() == [(num_batches,)]
