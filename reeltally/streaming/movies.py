"""Tables maintained incrementally from the stream of re-fetched movie records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    try_divide,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from reeltally.functions.numbers import parse_number
from reeltally.operators.means import PARTIAL_SUM_SCHEMA, add_up, partial_sums
from reeltally.plans.movies.catalog import RECORD_COLUMNS, RECORD_SCHEMA, newest_updates
from reeltally.plans.movies.cleaning import (
    RATING_RANGE,
    clean_movies,
    explode_distinct_genres,
)
from reeltally.plans.movies.genre_rules import compute_means_from_sums
from reeltally.sources.store import Table
from reeltally.streaming.jobs import StreamingJob
from reeltally.streaming.live_table import (
    IncrementalTable,
    deduplicate_stream,
    use_rocksdb_state_store,
)
from reeltally.streaming.withdrawals import build_rating_changelog

_SECONDS_PER_DAY = 86_400


def _records_table(spark: SparkSession, path: str) -> IncrementalTable:
    schema = f"{RECORD_SCHEMA}, update_id bigint, fetched_at timestamp"
    return IncrementalTable(Table(spark, path, schema), newest_updates, key="movie_id")


def maintain_newest_records(
    updates: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts the latest valid record for each movie.

    Selecting the latest record is idempotent and order-independent, so the query needs no state
    besides the table.
    """
    records_df = clean_movies(updates).select(
        *RECORD_COLUMNS, "update_id", "fetched_at"
    )
    return _records_table(updates.sparkSession, path).follow(
        records_df, newest_updates, interval
    )


def newest_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the records written by ``maintain_newest_records``."""
    return _records_table(spark, path).read()


def _current_totals_table(spark: SparkSession, path: str) -> IncrementalTable:
    return IncrementalTable(
        Table(spark, path, f"genre string, {PARTIAL_SUM_SCHEMA}"),
        add_up,
        stays_small=True,
    )


def maintain_current_genre_means(
    updates: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains genre means over the latest records, retracting superseded ones.

    Each movie's latest record is in keyed state, so a micro-batch touches only its movies' buckets.
    """

    def aggregate_batch(changelog_df: DataFrame) -> DataFrame:
        return partial_sums(
            explode_distinct_genres(changelog_df), ["genre"], "rating_score", "sign"
        )

    totals_table = _current_totals_table(updates.sparkSession, path)
    with use_rocksdb_state_store(updates.sparkSession):
        return totals_table.follow(
            build_rating_changelog(clean_movies(updates)), aggregate_batch, interval
        )


def current_genre_means(spark: SparkSession, path: str) -> DataFrame:
    """Return each genre's mean rating and movie count from ``maintain_current_genre_means``."""
    means_df = compute_means_from_sums(_current_totals_table(spark, path).read())
    return means_df.withColumnRenamed("cnt", "movies")


def _sum_by_day(rows: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in ("updates", "rejected", "total")]
    return rows.groupBy("fetch_date").agg(*sum_exprs)


def _daily_totals_table(spark: SparkSession, path: str) -> IncrementalTable:
    schema = "fetch_date date, updates bigint, rejected bigint, total double"
    return IncrementalTable(Table(spark, path, schema), _sum_by_day, stays_small=True)


def maintain_daily_trend(
    updates: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the update count, rejected count and mean rating per UTC day.

    Late-arriving updates are applied to the day they were fetched.
    """
    epoch_day = floor(unix_seconds("fetched_at") / _SECONDS_PER_DAY).cast("int")
    rating = parse_number("rating_score")
    is_valid = col("movie_id").isNotNull() & rating.between(*RATING_RANGE)
    messages_df = updates.filter(col("fetched_at").isNotNull()).select(
        "update_id",
        date_from_unix_date(epoch_day).alias("fetch_date"),
        when(is_valid, rating).alias("total"),
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        rejected_flag = col("total").isNull().cast("int")
        return _sum_by_day(
            batch_df.withColumns({"updates": lit(1), "rejected": rejected_flag})
        )

    totals_table = _daily_totals_table(updates.sparkSession, path)
    with use_rocksdb_state_store(updates.sparkSession):
        return totals_table.follow(
            deduplicate_stream(messages_df), aggregate_batch, interval, "update"
        )


def daily_trend(spark: SparkSession, path: str) -> DataFrame:
    """Return daily counts and mean ratings from the totals written by ``maintain_daily_trend``."""
    avg_rating = try_divide("total", col("updates") - col("rejected"))
    return (
        _daily_totals_table(spark, path)
        .read()
        .withColumn("avg_rating", avg_rating)
        .drop("total")
    )


LATEST_RECORDS = StreamingJob("movie_updates", maintain_newest_records, newest_records)
CURRENT_GENRE_MEANS = StreamingJob(
    "movie_updates", maintain_current_genre_means, current_genre_means
)
DAILY_TREND = StreamingJob("movie_updates", maintain_daily_trend, daily_trend)


def stream_movie_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``movie_updates`` and return the latest record for each movie."""
    return LATEST_RECORDS.run(spark, data_dir)


def stream_current_genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``movie_updates`` and return the mean rating per genre over the latest records."""
    return CURRENT_GENRE_MEANS.run(spark, data_dir)


def stream_daily_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``movie_updates`` and return daily counts and mean ratings."""
    return DAILY_TREND.run(spark, data_dir)
