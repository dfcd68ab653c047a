"""Test queries end to end on small synthetic tables against hand-calculated results."""

import math
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from reeltally.queries import named_queries
from reeltally.sources.tables import MOVIE_COLUMNS
from tests.odd_tables import INF, MIDNIGHT, NAN, build_arrow_table
from tests.support import assert_same_rows


@pytest.fixture
def result_of(spark, tmp_path):
    """Return a function that runs a named query on the given tables and collects the result."""

    def run_query(query_name, **tables):
        for table_name, rows in tables.items():
            pq.write_table(
                build_arrow_table(table_name, rows), tmp_path / f"{table_name}.parquet"
            )
        return named_queries()[query_name](spark, str(tmp_path)).collect()

    return run_query


def make_movie_row(rating, genres="a", movie_id="1", **fields):
    fields |= {"movie_id": movie_id, "rating_score": rating, "genres": genres}
    return tuple(fields.get(name) for name in MOVIE_COLUMNS)


def test_country_and_genre_totals_count_each_row_once(result_of):
    rows = [
        make_movie_row("8", "a/b/a", countries="X/Y"),
        make_movie_row("2"),
        make_movie_row("5", "/"),
        make_movie_row("11"),
    ]
    known_countries = [
        (country, genre, 1, 8.0) for country in "XY" for genre in ("a", "b", "")
    ]
    unknown_country = [("Unknown", genre, 1, 2.0) for genre in ("a", "")]
    totals = [("", "a", 2, 5.0), ("", "b", 1, 8.0), ("", "", 2, 5.0)]
    assert_same_rows(
        result_of("country_genre_ratings", movies_raw=rows),
        known_countries + unknown_country + totals,
    )


def test_director_summary_trims_names_and_breaks_ties_by_title(result_of):
    rows = [
        make_movie_row("9", directors=" Ko/Ko /ko", title=None),
        make_movie_row("9", directors="Ko", title="b"),
        make_movie_row("9", directors="Ko", title="B", movie_id="01"),
        make_movie_row("1", directors="Ko/ ", title="A"),
        make_movie_row("5", directors="[]"),
    ]
    expected = [("Ko", 4, 2, 7.0, 9.0, "B"), ("ko", 1, 1, 9.0, 9.0, None)]
    assert_same_rows(result_of("director_rating_summary", movies_raw=rows), expected)


def test_top_words_are_limited_to_ten_per_genre(result_of):
    rows = [
        make_movie_row("5", "a/b/a", summary="z z Z"),
        make_movie_row("5", summary=" ".join("abcdefghij")),
    ]
    tied_words = [
        ("a", rank, word, 1) for rank, word in enumerate("Zabcdefgh", start=2)
    ]
    expected = [("a", 1, "z", 2), *tied_words, ("b", 1, "z", 2), ("b", 2, "Z", 1)]
    assert_same_rows(result_of("genre_top_words", movies_raw=rows), expected)


def test_genre_year_trend_counts_genre_tokens_and_rounds_half_up(result_of):
    rows = [
        make_movie_row("7.1", "a/b/b", year="2020.9"),
        make_movie_row("7.15", year="2020"),
    ]
    rows += [
        make_movie_row("7.124999999999999", year="1950"),
        make_movie_row("5", year="1949.9"),
    ]
    expected = [
        ("a", 2020, 2, 7.13, 0.5),
        ("b", 2020, 2, 7.1, 0.5),
        ("a", 1950, 1, 7.12, 1.0),
    ]
    assert_same_rows(result_of("genre_year_trend", movies_raw=rows), expected)


def test_genre_rule_comparison_covers_all_four_rules(result_of):
    rows = [
        make_movie_row("8", " a/Unknown"),
        make_movie_row("0"),
        make_movie_row("4", None),
    ]
    untrimmed = (" a", 1, 8.0, 1, 8.0)
    unknown = ("Unknown", 2, 6.0, 2, 6.0)
    unrated = ("a", 1, 0.0)
    expected = [
        *((rule, *untrimmed) for rule in ("ranged", "unranged", "known")),
        *((rule, *unknown) for rule in ("ranged", "unranged")),
        *((rule, *unrated, None, None) for rule in ("unranged", "known")),
        ("trimmed", "a", 2, 4.0, None, None),
        ("trimmed", "Unknown", 1, 8.0, 2, 6.0),
    ]
    assert_same_rows(result_of("genre_rule_comparison", movies_raw=rows), expected)


def test_unparseable_text_is_null_only_after_cleaning(result_of):
    rows = [
        make_movie_row("8", None, year="1994.5"),
        make_movie_row("4", year="?"),
        make_movie_row("0", year="2000.5"),
    ]
    actual = result_of(
        "movie_cleaning_before_after",
        movies_raw=[*rows, make_movie_row("5", movie_id=None)],
    )
    expected = [
        ("before", "genres", 3, 1, None, None, None, None),
        ("after", "genres", 2, 0, None, None, None, None),
        ("before", "rating_score", 3, 0, 4.0, 4.0, 0.0, 8.0),
        ("after", "rating_score", 2, 0, 6.0, math.sqrt(8), 4.0, 8.0),
        ("before", "year", 3, 0, 1997.5, math.sqrt(18), 1994.5, 2000.5),
        ("after", "year", 2, 1, 1994.0, None, 1994.0, 1994.0),
    ]
    assert len(actual) == 10
    assert_same_rows(
        [row for row in actual if "count" not in row.column_name], expected
    )


def test_tied_movies_share_rank_and_skip_next_rank(result_of):
    rows = [
        make_movie_row("9", "a/a"),
        make_movie_row("2"),
        make_movie_row("9", movie_id="2"),
        make_movie_row("3", "a/b", "3"),
    ]
    expected = [
        ("a", "1", 9.0, 1, 3, 7.0),
        ("a", "2", 9.0, 1, 3, 7.0),
        ("a", "3", 3.0, 3, 3, 7.0),
    ]
    actual = result_of("movie_rank_in_genre", movies_raw=rows)
    assert_same_rows(actual, [*expected, ("b", "3", 3.0, 1, 1, 3.0)])


def test_duplicate_detection_is_null_safe_and_uses_parsed_values(result_of):
    rows = [
        make_movie_row("8", movie_id="9", year="1994"),
        make_movie_row("8.0", movie_id="10", year="1994.7"),
    ]
    rows += [rows[0], make_movie_row("8", title="A"), make_movie_row("8", title="a")]
    actual = result_of("movie_duplicate_listings", movies_raw=rows)
    assert actual == [(None, 8.0, None, 1994.0, 3, 2, "10")]


@pytest.mark.parametrize("copies", [1, 2])
def test_correlations_handle_ties_extreme_values_and_constant_column(result_of, copies):
    values = [
        ("1", "1e308", "1e15"),
        ("2", "1e308", "1000000000000001"),
        ("6", "-1e308", None),
    ]
    rows = [
        make_movie_row(r, year="2000", rating_count=n, collect_count=c)
        for r, n, c in values
    ]
    actual = result_of("movie_numeric_correlation", movies_raw=rows * copies)
    expected = [
        ("year", "rating_score", 3, None, None),
        ("year", "rating_count", 3, None, None),
        ("year", "collect_count", 2, None, None),
        ("rating_score", "rating_count", 3, -9 / math.sqrt(84), -math.sqrt(0.75)),
        ("rating_score", "collect_count", 2, 1.0, 1.0),
        ("rating_count", "collect_count", 2, None, None),
    ]
    assert_same_rows(
        actual, [(a, b, count * copies, *rest) for a, b, count, *rest in expected]
    )


def test_confusion_matrix_reports_recall_and_precision(result_of):
    def make_scores(*top_digits):
        return [float(digit in top_digits) for digit in range(10)]

    images = [(1, "test", 3, None), (2, "train", 5, None), (3, "test", 11, None)]
    image_scores = [
        (1, make_scores(3)),
        (1, make_scores(3, 7)),
        (1, make_scores(5)),
        (2, make_scores(3)),
        (3, make_scores(3)),
    ]
    image_scores += [(2, [NAN] * 10), (2, [1.0]), (9, make_scores(3))]
    rows = [(i, 7, *row) for i, row in enumerate(image_scores)]
    actual = result_of("score_confusion_matrix", digit_images=images, class_scores=rows)
    expected = [
        (7, 3, 3, 2, 2 / 3, 2 / 3),
        (7, 3, 5, 1, 1 / 3, 1.0),
        (7, 5, 3, 1, 1.0, 1 / 3),
    ]
    assert_same_rows(actual, expected)


def make_batch_loss_row(attempt, shard, batch, loss, seconds=1.0):
    return (
        7,
        1,
        2,
        attempt,
        1,
        shard,
        batch,
        10,
        loss,
        seconds,
        MIDNIGHT + timedelta(hours=batch),
    )


def test_loss_curves_average_over_batches_of_latest_attempt(result_of):
    rows = [
        make_batch_loss_row(1, 0, 0, 99.0),
        make_batch_loss_row(2, 0, 0, 1.0),
        make_batch_loss_row(2, 0, 1, NAN),
    ]
    rows += [
        make_batch_loss_row(2, 1, 0, 2.0, 3.0),
        make_batch_loss_row(2, 1, 1, 6.0),
        make_batch_loss_row(2, 1, 1, 6.0),
    ]
    assert result_of("job_loss_curves", batch_losses=rows) == [
        (7, 1, 2, 3.0, 1.0, 4.0, -2.0)
    ]


def test_straggler_report_computes_wait_time_and_counts_all_ties(result_of):
    timings = [
        (0, 0, 1.0),
        (1, 0, 4.0),
        (0, 1, 2.0),
        (1, 1, 2.0),
        (1, 1, 2.0),
        (0, 2, 6.0),
    ]
    rows = [
        make_batch_loss_row(1, shard, batch, None, seconds)
        for shard, batch, seconds in timings
    ]
    actual = result_of(
        "training_straggler_report",
        batch_losses=[*rows, make_batch_loss_row(1, 1, 2, 0.0, INF)],
    )
    assert sorted(actual) == [(7, 0, 3, 2, 9.0, 3.0, 0.25), (7, 1, 2, 2, 6.0, 0.0, 0.0)]


def test_null_loss_is_not_flagged_as_divergence(result_of):
    rows = [
        make_batch_loss_row(1, 0, 0, 2.0),
        make_batch_loss_row(1, 0, 0, 2.0),
        make_batch_loss_row(1, 1, 3, INF),
        make_batch_loss_row(2, 0, 0, None),
    ]
    first, second = sorted(result_of("stream_epoch_loss", batch_losses=rows))
    assert (first[:7], second[:7]) == (
        (7, 1, 1, 2, 20, 2.0, True),
        (7, 2, 1, 1, 10, None, False),
    )
    assert first.last_logged_at.timestamp() == MIDNIGHT.timestamp() + 3 * 3600


def test_daily_trend_deduplicates_updates_and_groups_by_utc_date(result_of):
    def make_update(update_id, offset_seconds, rating, movie_id="1"):
        fetched_at = (
            None
            if offset_seconds is None
            else MIDNIGHT + timedelta(seconds=offset_seconds)
        )
        return update_id, fetched_at, movie_id, None, None, rating

    rows = [
        make_update(1, 0, "4"),
        make_update(2, 86_399, "8"),
        make_update(2, 86_399, "8"),
        make_update(3, 5, "0"),
    ]
    rows += [make_update(4, -1, "7", movie_id=None), make_update(5, None, "7")]
    expected = [(date(2025, 3, 1), 1, 1, None), (date(2025, 3, 2), 3, 1, 6.0)]
    assert (
        sorted(result_of("stream_daily_rating_trend", movie_updates=rows)) == expected
    )


def test_sample_is_independent_of_scan_partitioning(spark, tmp_path, set_conf):
    movies_table = build_arrow_table(
        "movies_raw", [make_movie_row(str(1 + i % 2)) for i in range(5000)]
    )
    pq.write_table(movies_table, tmp_path / "movies_raw.parquet", row_group_size=100)
    distinct_results = set()
    for max_partition_bytes in (2**30, 2000):
        set_conf("spark.sql.files.maxPartitionBytes", max_partition_bytes)
        (row,) = named_queries()["sampled_genre_ratings"](
            spark, str(tmp_path)
        ).collect()
        distinct_results.add(row[:3])
    assert len(distinct_results) == 1 and 420 < row.sample_cnt < 580
