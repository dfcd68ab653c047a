"""Tests for the output tables and reports of the movie and word jobs, using synthetic movies."""

import logging

import pyarrow.parquet as pq
import pytest

from reeltally.plans import words
from reeltally.plans.movies import (
    catalog,
    charts,
    cleaning,
    genre_rules,
    imports,
    ingest,
    scripts,
)
from reeltally.plans.movies.catalog_sql import MERGED_CATALOG
from reeltally.plans.performance import executor_scaling
from reeltally.sources.csv import Layout
from reeltally.sources.store import Table, read_stored
from reeltally.sources.tables import MOVIE_COLUMNS, read_table
from tests.odd_tables import CSV_EXPORT, HEADER, build_arrow_table
from tests.support import assert_same_rows, write_files


@pytest.fixture
def export(tmp_path):
    return write_files(tmp_path / "in", {"export-5.csv": CSV_EXPORT})


@pytest.fixture
def reports(caplog):
    caplog.set_level(logging.INFO, "reeltally")
    return caplog


def test_cleaning_job_returns_and_logs_reports(spark, export, tmp_path, reports):
    result = cleaning.run_cleaning_job(spark, export, str(tmp_path / "clean"))
    assert tuple(row.column_name for row in result.schema) == MOVIE_COLUMNS
    assert len(result.first_rows) == 5
    assert ("genres", 1, 9, 11.1) in result.missing
    assert result.before[1][:5] == ("rating_score", 9, 0, 8, 49 / 8)
    assert result.summary[1] == (
        "rating_score",
        7,
        pytest.approx(7),
        pytest.approx(2),
        4,
        9,
    )
    assert all(
        title in reports.text for title in ("Schema", "First rows", "Nulls", "Numeric")
    )


def test_cleaning_job_rerun_overwrites_table(spark, export, tmp_path):
    output = (tmp_path / "clean").as_uri()
    cleaning.run_cleaning_job(spark, export, output)
    write_files(tmp_path / "in", {"export-5.csv": f"{HEADER}\n1,Only,,5,,,,,,\n"})
    cleaning.run_cleaning_job(spark, export, output)
    assert read_stored(spark, output).select("title", "genres").collect() == [
        ("Only", "Unknown")
    ]


def test_audit_quarantines_malformed_records(spark, export, tmp_path):
    quarantine_dir = str(tmp_path / "quarantine")
    counts_df = ingest.audit_csv_files(spark, export, quarantine_dir).drop(
        "source_file"
    )
    assert counts_df.collect() == [(5, 10, 1, 1)]
    quarantined_df = read_stored(spark, quarantine_dir).drop("source_file")
    assert quarantined_df.collect() == [(5, "9,Cut short,Drama,8")]


def test_audit_returns_one_row_per_file(spark, tmp_path):
    folder = write_files(
        tmp_path / "in é", {"1.csv": "", "a b 2.csv": HEADER, "[é]3.csv": CSV_EXPORT}
    )
    counts_df = ingest.audit_csv_files(spark, folder, str(tmp_path / "out")).drop(
        "source_file"
    )
    assert sorted(counts_df.collect()) == [(1, 0, 0, 0), (2, 0, 0, 0), (3, 10, 1, 1)]


def test_import_job_unions_exports_with_different_headers(spark, tmp_path, reports):
    files = {
        "a.csv": 'movie_id,title,rating_score,year\n1,"a \\"b\\" \\\\",8,1994.5\n2,Unrated,0,\n',
        "b.csv": "origin,rating_score,movie_id\npartner,6,3\npartner,7,\n",
    }
    folder = write_files(tmp_path / "in", files)
    output = str(tmp_path / "out")
    imports.run_import_job(spark, f"{folder}/a.csv", output)
    result = imports.run_import_job(spark, folder, output)
    stored_df = read_stored(spark, output).select(
        "movie_id", "title", "genres", "year", "origin"
    )
    expected = [
        ("1", 'a "b" \\', "Unknown", 1994.0, None),
        ("3", None, "Unknown", None, "partner"),
    ]
    assert sorted(stored_df.collect()) == expected
    assert result.before[2][:5] == ("rating_score", 4, 0, 4, 5.25) and result.before[0][
        1:3
    ] == (4, 1)
    assert result.after[2] == (
        "rating_score",
        2,
        0,
        2,
        7.0,
        pytest.approx(2**0.5),
        6.0,
        8.0,
    )
    assert "United schema" in reports.text and result.schema[4].column_name == "origin"


def test_typed_load_reports_which_file_widens_column_type(spark, tmp_path, reports):
    files = {"1.csv": "a,b,c,d\n1, 2 ,3,\n-5,4,NA,N/A\n", "2.csv": "a,b,c,d\n7,1e1,x\n"}
    folder = write_files(tmp_path / "in", files)
    output = str(tmp_path / "out")
    report_df = imports.run_typed_load(spark, folder, output, Layout("abcd"))
    assert sorted(report_df.collect()) == [
        (1, "a", "bigint", "bigint", 2, -5.0, 1.0),
        (1, "b", "double", "bigint", 2, 2.0, 4.0),
        (1, "c", "string", "bigint", 1, None, None),
        (1, "d", "string", None, 0, None, None),
        (2, "a", "bigint", "bigint", 1, 7.0, 7.0),
        (2, "b", "double", "double", 1, 10.0, 10.0),
        (2, "c", "string", "string", 1, None, None),
        (2, "d", "string", None, 0, None, None),
    ]
    expected = [
        (1, -5, 4.0, None, None),
        (1, 1, 2.0, "3", None),
        (2, 7, 10.0, "x", None),
    ]
    assert sorted(read_stored(spark, output).collect()) == expected
    assert "Stored 3 records" in reports.text


def test_script_runs_arbitrary_queries_and_prints_untruncated_results(
    spark, export, capsys
):
    script = """
        CREATE OR REPLACE TEMP VIEW good AS SELECT * FROM movies WHERE rating_score > 8; -- a;b
        SELECT movie_id AS place, year AS place FROM good ORDER BY movie_id DESC; /* ; */ ;
        SELECT repeat('it\\'s;', 30) AS `a;b.c`, array(1) AS list, NULL AS nothing"""
    assert scripts.run_script(spark, export, script).collect() == [
        (2, 1, "place", "8", None),
        (2, 1, "place", None, 1980.0),
        (2, 2, "place", "1", None),
        (2, 2, "place", None, 1994.0),
        (3, 1, "a;b.c", "it's;" * 30, None),
        (3, 1, "list", "[1]", None),
        (3, 1, "nothing", None, None),
    ]
    assert "it's;" * 30 in capsys.readouterr().out


@pytest.mark.parametrize(
    ("job", "chart"),
    [
        (
            genre_rules.run_ranged_genre_job,
            {"Drama": 8.33, " War": 8, "War": 6.5, "Unknown": 6.33},
        ),
        (
            genre_rules.run_genre_rating_job,
            {" War": 8, "War": 6.5, "Unknown": 19 / 3, "Drama": 6.25},
        ),
        (genre_rules.run_known_genre_job, {" War": 8, "War": 6.5, "Drama": 6.25}),
        (genre_rules.run_trimmed_genre_job, {"War": 8.5, "Unknown": 8, "Drama": 6.25}),
    ],
)
def test_each_genre_rule_produces_expected_ranking(spark, export, job, chart):
    rows = job(spark, export).collect()
    assert [(row.genre, row.avg_rating) for row in rows] == [
        (genre, pytest.approx(mean)) for genre, mean in chart.items()
    ]


def test_loaded_ratings_are_reused_without_rereading_source_files(
    spark, export, tmp_path
):
    loaded = genre_rules.load_ratings(spark, export)
    assert (loaded.records, loaded.malformed, loaded.with_id, loaded.kept) == (
        10,
        1,
        9,
        8,
    )
    initial_ranking = genre_rules.top_genres(loaded.movies).collect()
    write_files(tmp_path / "in", {"export-5.csv": HEADER})
    assert genre_rules.top_genres(loaded.movies).collect() == initial_ranking


def test_known_genre_job_logs_when_no_records_are_usable(spark, tmp_path, reports):
    folder = write_files(tmp_path, {"1.csv": f"{HEADER}\n1,Unrated\n"})
    assert genre_rules.run_known_genre_job(spark, folder).collect() == []
    assert "10 columns, 1 malformed records, 0 records kept" in reports.text
    assert "No usable record" in reports.text


def test_sql_query_on_views_matches_standard_report(spark, export):
    reports_df = charts.run_analysis_job(spark, export)
    sql_df = spark.sql(
        "SELECT genre, count(*), round(avg(rating_score), 2) FROM movie_genres "
        "WHERE genre != '' GROUP BY genre"
    )
    genres_df = reports_df.filter("report = 'genre'").select("genre", "cnt", "rating")
    assert_same_rows(sql_df.collect(), genres_df.collect())
    assert spark.table("movies").count() == 7


def test_word_counts_match_for_file_and_in_memory_input(spark, tmp_path):
    lines = ["to be or", "", "not  to\tbe", "To"]
    folder = write_files(
        tmp_path, {"a.txt": "\r\n".join(lines[:3]), "more/b.txt": lines[3]}
    )
    expected = [(1, "be", 2), (2, "to", 2), (3, "To", 1)]
    assert words.run_word_count_job(spark, folder, 3).collect() == expected
    assert words.top_words_in_memory(spark, [*lines, None], 3).collect() == expected


@pytest.mark.parametrize("lines", [["\ufeffa", "a"], ["a", "\ufeffa"]])
def test_word_count_preserves_leading_bom_character(spark, tmp_path, lines):
    pq.write_table(
        build_arrow_table("text_lines", enumerate(lines)),
        tmp_path / "text_lines.parquet",
    )
    assert words.word_count_job(spark, str(tmp_path)).collect() == [
        (1, "a", 1),
        (2, "\ufeffa", 1),
    ]


def test_word_frequencies_are_written_in_rank_order(
    spark, medium_dir, tmp_path, uncoalesced
):
    words.write_word_frequencies(
        read_table(spark, medium_dir, "text_lines"), str(tmp_path)
    )
    files = sorted(Table(spark, str(tmp_path)).read().inputFiles())
    ranks = [
        rank for file in files for rank in pq.read_table(file)["place"].to_pylist()
    ]
    assert len(files) > 1
    assert ranks == list(range(1, len(ranks) + 1))


def test_benchmark_times_three_runs_per_task_slot_count(spark, small_dir):
    report_df = executor_scaling.executor_scaling_benchmark(spark, small_dir)
    base, scaled = report_df.orderBy("task_slots").collect()
    slot_counts = base.task_slots, 2 * base.task_slots
    assert [base[:3], scaled[:3]] == [
        (f"task_slots(x{slots})", slots, 3) for slots in slot_counts
    ]
    assert scaled.speedup == pytest.approx(base.avg_seconds / scaled.avg_seconds)
    assert (base.efficiency_pct, scaled.efficiency_pct) == pytest.approx(
        (100, 50 * scaled.speedup)
    )
