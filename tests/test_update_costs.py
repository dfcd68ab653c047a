"""Test that small updates to a large table avoid a full rewrite or shuffle."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reeltally.plans.movies import catalog
from reeltally.plans.movies.cleaning import clean_movies
from reeltally.sources.store import Table
from reeltally.sources.tables import stream_table
from reeltally.streaming import live_table, movies, withdrawals

MOVIES, UPDATES = 4000, 5


@pytest.fixture(autouse=True)
def early_folds(monkeypatch, set_conf):
    monkeypatch.setattr(live_table, "PARTS_PER_FOLD", 4)
    set_conf("spark.sql.shuffle.partitions", "2")


def generate_updates(spark, start_id, count, rating):
    return spark.range(start_id, start_id + count, 1, 1).selectExpr(
        "id AS update_id",
        "timestamp_seconds(id) AS fetched_at",
        f"string(id % {MOVIES}) AS movie_id",
        "sha1(string(id)) AS title",
        "'Drama' AS genres",
        *(f"'{rating}' AS {name}" for name in catalog.RECORD_COLUMNS[3:]),
    )


def count_rows_written(path):
    return sum(
        pq.read_metadata(file).num_rows for file in Path(path).glob("0*/*.parquet")
    )


def count_rows_shuffled(df):
    """Execute the DataFrame and sum its shuffle records written. Requires AQE to be disabled."""

    def sum_shuffle_records(node):
        metric = node.metrics().get("shuffleRecordsWritten")
        children = [node.children().apply(i) for i in range(node.children().size())]
        return (metric.get().value() if metric.isDefined() else 0) + sum(
            map(sum_shuffle_records, children)
        )

    assert len(df.collect()) == MOVIES
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def follow(spark, data_dir, start_query):
    """Stream the initial movie load, followed by one update per micro-batch."""
    updates_path = f"{data_dir}/movie_updates.parquet"
    for start_id, count, rating in [
        (0, MOVIES, 5),
        *((MOVIES + i, 1, 9) for i in range(UPDATES)),
    ]:
        generate_updates(spark, start_id, count, rating).write.mode("append").parquet(
            updates_path
        )
    query = start_query(
        stream_table(spark, str(data_dir), "movie_updates", 1), f"{data_dir}/result"
    )
    query.awaitTermination()
    return query


def test_catalog_upsert_avoids_full_rewrite_and_shuffle(spark, tmp_path, set_conf):
    movie_catalog = catalog.create_catalog(
        clean_movies(generate_updates(spark, 0, MOVIES, 5)), str(tmp_path)
    )
    for i in range(UPDATES):
        catalog.merge_updates(
            movie_catalog, clean_movies(generate_updates(spark, MOVIES + i, 1, 9))
        )
    set_conf("spark.sql.adaptive.enabled", "false")
    assert (
        movie_catalog.read().filter("status = 'updated' AND rating_score = 9").count()
        == UPDATES
    )
    assert (
        len(movie_catalog.table.parts()) < UPDATES
        and count_rows_written(tmp_path) < MOVIES + 2 * UPDATES
    )
    assert 0 < count_rows_shuffled(movie_catalog.read()) <= 2 * UPDATES


def test_latest_records_stream_avoids_full_rewrite_and_shuffle(
    spark, tmp_path, set_conf
):
    follow(spark, tmp_path, movies.maintain_newest_records)
    set_conf("spark.sql.adaptive.enabled", "false")
    path = f"{tmp_path}/result"
    assert (
        len(Table(spark, path).parts()) < UPDATES
        and count_rows_written(path) < MOVIES + 2 * UPDATES
    )
    assert 0 < count_rows_shuffled(movies.newest_records(spark, path)) <= 2 * UPDATES


def test_micro_batch_updates_state_only_for_affected_movies(spark, tmp_path):
    query = follow(spark, tmp_path, movies.maintain_current_genre_means)
    state_rows_updated = [
        progress["stateOperators"][0]["numRowsUpdated"]
        for progress in query.recentProgress
    ]
    assert state_rows_updated == [MOVIES] + [1] * UPDATES
    means = movies.current_genre_means(spark, f"{tmp_path}/result").collect()
    assert means == [("Drama", MOVIES, 5 + 4 * UPDATES / MOVIES)]


def test_backlog_updates_state_once_per_bucket(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(withdrawals, "STATE_BUCKETS", 16)
    query = follow(spark, tmp_path, movies.maintain_current_genre_means)
    state_rows_updated = [
        progress["stateOperators"][0]["numRowsUpdated"]
        for progress in query.recentProgress
    ]
    assert state_rows_updated == [16] + [1] * UPDATES
    means = movies.current_genre_means(spark, f"{tmp_path}/result").collect()
    assert means == [("Drama", MOVIES, 5 + 4 * UPDATES / MOVIES)]
