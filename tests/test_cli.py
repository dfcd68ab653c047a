"""End-to-end tests of each CLI command's printed or stored output."""

import random
import subprocess
import sys
from pathlib import Path

import pytest

from reeltally.cli import main
from reeltally.sources.tables import SCHEMAS
from tests.odd_tables import CSV_EXPORT, generate_idx_pair
from tests.support import write_files


@pytest.fixture
def export(tmp_path):
    return write_files(tmp_path / "in", {"export-5.csv": CSV_EXPORT})


@pytest.fixture
def run(spark, set_conf, capsys):
    """Run a command in the test Spark session and return its stdout with spaces removed."""
    set_conf("spark.sql.session.timeZone", "UTC")

    def run_command(*args):
        main(list(map(str, args)))
        return capsys.readouterr().out.replace(" ", "")

    return run_command


@pytest.mark.parametrize(
    ("command", "line"),
    [
        (["profile"], "|year|7|1|8|1|0|double|"),
        (["analyse"], "|year|1|NULL|NULL|1980.0|1|9.0|NULL|"),
        (["sql", "SELECT count(*) FROM movie_genres WHERE genre = 'Drama'"], "|3|"),
        (["sql", "SELECT repeat('x', 90)"], f"|{'x' * 90}|"),
        (["sql", "SELECT repeat('x', 90)", "--width", "5"], "|xx...|"),
        (["script"], "|Drama|3|8.33|"),
        (["genres"], "|1|Drama|3|8.33|"),
        (["genres", "--rule", "trimmed"], "|1|War|2|8.5|"),
        (["count-words", "--top", "30"], '|lines"|1|'),
    ],
)
def test_report_commands_print_expected_output(run, export, command, line):
    assert line in run(command[0], export, *command[1:])


@pytest.mark.parametrize(
    ("command", "line"),
    [
        ("audit", "|10|1|1|"),
        ("clean", "|3|Nogenres|Unknown|5.0|"),
        ("unite", "|3|Nogenres|Unknown|5.0|"),
        ("load", "|5|year|double|double|9|1949.0|2020.0|"),
        ("refresh", "|War|2|6.5|"),
        ("follow", "|5|3|Nogenres|Unknown|5.0|"),
    ],
)
def test_write_commands_are_idempotent(run, export, tmp_path, command, line):
    for _ in range(2):
        assert run(command, export, tmp_path / "out").count(line) == 1


@pytest.mark.parametrize(
    ("command", "line"),
    [
        (["genres"], "|1|Noir|1|7.5|"),
        (["sql", "SELECT `run.time`, title, year FROM movies"], '|90|a"b",c|1950.0|'),
        (["audit", "OUT"], "|1|0|0|"),
        (["clean", "OUT"], "|1950.0|90|7.5|"),
        (["refresh", "OUT"], "|Noir|1|7.5|"),
        (["follow", "OUT"], "|Noir|7.5|2.0|3.0|1950.0|"),
    ],
)
def test_commands_support_custom_csv_layout(run, tmp_path, command, line):
    header = (
        "year,run.time,rating_score,title,genres,rating_count,collect_count,movie_id"
    )
    record = r'1950,90,7.5,"a \"b\", c",Noir,2,3,1'
    folder = write_files(tmp_path / "in", {"1.csv": f"{header}\r\n{record}\r\n"})
    extra_args = [arg.replace("OUT", str(tmp_path / "out")) for arg in command[1:]]
    assert line in run(command[0], folder, *extra_args, "--by-header", "--escape", "\\")


def test_merge_upserts_updates_into_cleaned_movies(spark, run, export, tmp_path):
    updates = [
        (1, None, "2", "Second", "War", "7", "1", "1", "1994"),
        (2, None, "new", *"111111"),
    ]
    spark.createDataFrame(updates, SCHEMAS["movie_updates"]).write.parquet(
        str(tmp_path / "feed")
    )
    run("clean", export, tmp_path / "movies")
    for _ in range(2):
        stdout = run(
            "merge", tmp_path / "movies", tmp_path / "feed", tmp_path / "catalog"
        )
        assert all(
            line in stdout for line in ("|kept|6|", "|updated|1|", "|inserted|1|")
        )


def test_versions_lists_current_and_replaced_versions(run, export, tmp_path):
    for _ in range(2):
        run("audit", export, tmp_path / "out")
    current, replaced = run("versions", tmp_path / "out").split()
    assert current.startswith(f"current{tmp_path}/out/00000001")
    assert replaced.startswith(f"replaced{tmp_path}/out/00000000")


def test_count_words_accepts_line_arguments(run):
    assert "|1|b|2|" in run("count-words", "--line", "a b", "--line", "b")


def test_digit_pipeline_runs_end_to_end(spark, run, tmp_path):
    (tmp_path / "in").mkdir()
    for split in ("train", "t10k"):
        images, labels = generate_idx_pair(random.Random(split), 12)
        (tmp_path / "in" / f"{split}-images-idx3-ubyte").write_bytes(images)
        (tmp_path / "in" / f"{split}-labels-idx1-ubyte").write_bytes(labels)
    table_dir = tmp_path / "images"
    scores_dir = tmp_path / "scores"
    assert "|train|12|" in run(
        "ingest-digits", tmp_path / "in", table_dir, tmp_path / "broken"
    )
    assert "|1|1|" in run(
        "train", table_dir, tmp_path / "run", "--epochs", 1, "--workers", 1
    )
    run("score", table_dir, tmp_path / "run" / "weights", "--output", scores_dir)
    assert spark.read.parquet(str(scores_dir)).count() == 24
    assert "|confidence|" in run(
        "train-averaged", table_dir, tmp_path / "mean", "--epochs", 1
    )
    assert "\n|0.5|" in run(
        "train-dense", table_dir, "--epochs", 1, "--compare", 0.01, 0.5
    )
    assert "|cluster(x3)|3|1|" in run("time-training", table_dir, "--epochs", 1)


def test_existing_output_folder_is_not_overwritten(run, export):
    with pytest.raises(Exception, match="already exists"):
        run("count-words", export, "--output", export)
    assert Path(export, "export-5.csv").exists()


def test_benchmark_starts_one_session_per_executor_count(export):
    command = [sys.executable, "-m", "reeltally", "time-genres", export, "--runs", "2"]
    stdout = subprocess.check_output(
        command, cwd=Path(__file__).parents[1], timeout=600
    ).decode()
    assert "#" * 40 in stdout
    assert "|cluster(x2)|2|2|" in stdout.replace(" ", "")
