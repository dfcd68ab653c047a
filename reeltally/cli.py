"""Command-line interface with one subcommand per job. Accepts local, HDFS and object store paths."""

from __future__ import annotations

import logging
from argparse import Action, ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from reeltally.learning.lockstep import Schedule
from reeltally.learning.network import CONVOLUTIONAL, DENSE
from reeltally.learning.weights import load_parameters
from reeltally.operators.profile import infer_types
from reeltally.plans import circle, words
from reeltally.plans.digits import images, scoring, training
from reeltally.plans.movies import (
    catalog,
    charts,
    cleaning,
    genre_rules,
    imports,
    ingest,
    scripts,
)
from reeltally.plans.performance import executor_scaling, run_times, training_scaling
from reeltally.queries import named_queries
from reeltally.reporting import format_bar_chart, log, print_rows
from reeltally.session import create_session
from reeltally.sources import idx
from reeltally.sources.csv import Layout, read_csv
from reeltally.sources.store import Table, read_stored
from reeltally.sources.tables import SCHEMAS
from reeltally.streaming import deliveries
from reeltally.streaming.genres import GENRE_RANKING, GENRE_TOP_MOVIES
from reeltally.streaming.movies import CURRENT_GENRE_MEANS, DAILY_TREND, LATEST_RECORDS
from reeltally.streaming.training_logs import EPOCH_PROGRESS
from reeltally.streaming.words import WORD_COUNTS

Job = Callable[[Namespace], DataFrame | None]

_GENRE_JOBS = {
    "ranged": genre_rules.run_ranged_genre_job,
    "unranged": genre_rules.run_genre_rating_job,
    "known": genre_rules.run_known_genre_job,
    "trimmed": genre_rules.run_trimmed_genre_job,
}
_LIVE_JOBS = {
    "genre-chart": GENRE_RANKING,
    "genre-leaders": GENRE_TOP_MOVIES,
    "newest-records": LATEST_RECORDS,
    "current-genre-means": CURRENT_GENRE_MEANS,
    "daily-trend": DAILY_TREND,
    "word-counts": WORD_COUNTS,
    "epoch-progress": EPOCH_PROGRESS,
}
_NETWORKS = {network.name: network for network in (CONVOLUTIONAL, DENSE)}


def _create_session(args: Namespace) -> SparkSession:
    return create_session(f"reeltally-{args.command}", args.master, dict(args.conf))


def _build_layout(args: Namespace) -> Layout:
    if args.by_header:
        return Layout.from_header(_create_session(args), args.input, args.escape)
    return Layout(escape=args.escape)


def _read_images(args: Namespace) -> DataFrame:
    return images.with_image_ids(read_stored(_create_session(args), args.images))


def _build_schedule(args: Namespace, num_workers: int) -> Schedule:
    return Schedule(
        num_workers, args.epochs, args.batch_size, args.learning_rate, args.seed
    )


def _report_with_chart(runs: DataFrame) -> DataFrame:
    report = run_times.build_scaling_report(runs).drop("bench_id").orderBy("executors")
    print(format_bar_chart({row.config: row.avg_seconds for row in report.collect()}))
    return report


def profile(args: Namespace) -> DataFrame:
    """Profile the values in each CSV column and infer its data type."""
    layout = _build_layout(args)
    records = read_csv(_create_session(args), args.input, layout)
    return infer_types(records, layout.columns).orderBy("ordinal")


def audit(args: Namespace) -> DataFrame:
    """Count records and errors per movie CSV file, and quarantine malformed records."""
    return ingest.audit_csv_files(
        _create_session(args), args.input, args.quarantine, _build_layout(args)
    )


def clean(args: Namespace) -> DataFrame:
    """Profile and clean movie CSV files into a table, overwriting it on rerun."""
    return cleaning.run_cleaning_job(
        _create_session(args), args.input, args.table, _build_layout(args)
    ).movies


def unite(args: Namespace) -> DataFrame:
    """Union movie CSV files by header name into a cleaned table, overwriting it on rerun."""
    return imports.run_import_job(
        _create_session(args), args.input, args.table, args.escape
    ).movies


def load(args: Namespace) -> DataFrame:
    """Load CSV files into a table with an inferred schema, and show each file's types and ranges."""
    return imports.run_typed_load(
        _create_session(args), args.input, args.table, _build_layout(args)
    )


def analyse(args: Namespace) -> DataFrame:
    """Report the top genres, the top movies, the yearly trend and the top movie per genre."""
    return charts.run_analysis_job(
        _create_session(args), args.input, _build_layout(args)
    )


def sql(args: Namespace) -> DataFrame:
    """Clean movie CSV files and run a SQL query against the 'movies' and 'movie_genres' views."""
    spark = _create_session(args)
    charts.load_views(spark, args.input, _build_layout(args))
    return spark.sql(args.text)


def script(args: Namespace) -> DataFrame | None:
    """Clean movie CSV files, run the given or default SQL script, and print each result."""
    sql_text = (
        Path(args.file).read_text("utf-8") if args.file else scripts.STANDARD_SCRIPT
    )
    cells = scripts.run_script(
        _create_session(args), args.input, sql_text, _build_layout(args), args.show
    )
    return cells if args.output else None


def genres(args: Namespace) -> DataFrame:
    """Rank the ten highest-rated genres in movie CSV files."""
    return _GENRE_JOBS[args.rule](
        _create_session(args), args.input, _build_layout(args)
    )


def refresh(args: Namespace) -> DataFrame:
    """Incrementally update the stored genre means from movie CSV files added since the last run."""
    return deliveries.refresh_genre_means(
        _create_session(args), args.input, args.table, _build_layout(args)
    )


def follow(args: Namespace) -> DataFrame:
    """Append cleaned records from incoming movie CSV files to a table, processing each file once."""
    spark = _create_session(args)
    return deliveries.run_ingest(
        spark, args.input, args.table, args.interval, _build_layout(args)
    )


def merge(args: Namespace) -> DataFrame:
    """Merge an update feed into a catalogue, initialised from the cleaned movies on the first run."""
    spark = _create_session(args)
    movie_catalog = catalog.open_catalog(spark, args.catalog)
    if movie_catalog.table.version() < 0:
        catalog.create_catalog(read_stored(spark, args.movies), args.catalog)
    updates = cleaning.clean_movies(read_stored(spark, args.updates))
    return catalog.merge_updates(movie_catalog, updates).groupBy("status").count()


def maintain(args: Namespace) -> DataFrame:
    """Incrementally update a result table as rows arrive in its source table."""
    return _LIVE_JOBS[args.result].run(
        _create_session(args), args.data_dir, args.table, args.interval
    )


def count_words(args: Namespace) -> DataFrame:
    """Rank the most frequent words in text files or in the given lines."""
    if args.line:
        return words.top_words_in_memory(_create_session(args), args.line, args.top)
    return words.run_word_count_job(_create_session(args), args.input, args.top)


def estimate_pi(args: Namespace) -> DataFrame:
    """Estimate pi for each trial in a table of sampled points."""
    return circle.estimate_pi(read_stored(_create_session(args), args.points))


def ingest_digits(args: Namespace) -> DataFrame:
    """Decode a directory of IDX image and label files into a table, and count images per split."""
    pairs = idx.read_idx_pairs(_create_session(args), args.input)
    return (
        images.ingest_pairs(pairs, args.table, args.quarantine)
        .groupBy("split_name")
        .count()
    )


def train(args: Namespace) -> DataFrame:
    """Train the convolutional classifier, resuming from any checkpoint in the run directory."""
    return training.run_cnn_training(
        _read_images(args), args.run, _build_schedule(args, args.workers)
    )


def train_averaged(args: Namespace) -> DataFrame:
    """Train the convolutional classifier with per-epoch parameter averaging, and predict."""
    return training.run_cnn_averaging(
        _read_images(args), args.run, _build_schedule(args, args.workers)
    )


def train_dense(args: Namespace) -> DataFrame:
    """Train the dense classifier with parameter averaging and predict, or compare learning rates."""
    schedule = _build_schedule(args, args.workers)
    if args.compare:
        return training.search_learning_rate(_read_images(args), args.compare, schedule)
    return training.train_and_predict(_read_images(args), schedule)


def score(args: Namespace) -> DataFrame:
    """Predict each image's digit using saved weights."""
    network = _NETWORKS[args.net]
    input_images = _read_images(args)
    parameters = load_parameters(
        read_stored(input_images.sparkSession, args.weights), network
    )
    return scoring.score_images(input_images, network, parameters)


def time_genres(args: Namespace) -> DataFrame:
    """Benchmark the genre ranking job on movie CSV files across executor counts."""
    with _create_session(args):
        layout = _build_layout(args)
    runs = executor_scaling.benchmark_in_new_sessions(
        args.input, args.executors, args.runs, args.master, dict(args.conf), layout
    )
    return _report_with_chart(
        _create_session(args).createDataFrame(runs, SCHEMAS["bench_runs"])
    )


def time_training(args: Namespace) -> DataFrame:
    """Benchmark the classifier's training epochs across worker counts."""
    return _report_with_chart(
        training_scaling.time_training(
            _read_images(args), args.workers, _build_schedule(args, 1)
        )
    )


def scaling(args: Namespace) -> DataFrame:
    """Report mean run time, speed-up and efficiency from a table of benchmark runs."""
    return run_times.build_scaling_report(read_stored(_create_session(args), args.runs))


def versions(args: Namespace) -> None:
    """List a table's current Parquet directories and the superseded ones that can be deleted."""
    table = Table(_create_session(args), args.table)
    for state, paths in (("current", table.parts()), ("replaced", table.superseded())):
        for path in paths:
            print(f"{state:10}{path}")


def query(args: Namespace) -> DataFrame:
    """Run a named query on a directory of input tables."""
    return named_queries()[args.name](_create_session(args), args.data_dir)


def queries(args: Namespace) -> None:
    """List the named queries."""
    for name, query_fn in named_queries().items():
        print(f"{name:30}{query_fn.__doc__.splitlines()[0].replace('``', '')}")


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _add_command(
    subparsers: Action, job: Job, *arguments: str, **choices: Iterable
) -> ArgumentParser:
    """Register a subcommand using the job's name and docstring, and add the common options."""
    name = job.__name__.replace("_", "-")
    description = job.__doc__
    parser = subparsers.add_parser(name, help=description, description=description)
    parser.set_defaults(job=job)
    for argument in arguments:
        parser.add_argument(argument, choices=choices.get(argument))
    parser.add_argument(
        "--master", help="Spark master; by default the one of spark-submit"
    )
    parser.add_argument(
        "--conf", type=_setting, action="append", default=[], metavar="KEY=VALUE"
    )
    parser.add_argument(
        "--show", type=int, default=200, metavar="ROWS", help="rows to print"
    )
    parser.add_argument(
        "--width", type=int, default=0, help="cut printed values to this width"
    )
    parser.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )
    return parser


def _add_interval_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--interval", help="such as '1 minute'; without, it stops when caught up"
    )


def _add_movie_commands(subparsers: Action) -> None:
    def add_csv_command(job: Job, *arguments: str) -> ArgumentParser:
        parser = _add_command(subparsers, job, "input", *arguments)
        parser.add_argument(
            "--by-header", action="store_true", help="name fields after the header"
        )
        parser.add_argument(
            "--escape", default=Layout.escape, help="what precedes a quoted quote"
        )
        return parser

    add_csv_command(profile)
    add_csv_command(audit, "quarantine")
    add_csv_command(clean, "table")
    _add_command(subparsers, unite, "input", "table").add_argument(
        "--escape", default="\\"
    )
    add_csv_command(load, "table")
    add_csv_command(analyse)
    add_csv_command(sql, "text")
    add_csv_command(script).add_argument("file", nargs="?")
    add_csv_command(genres).add_argument(
        "--rule", choices=_GENRE_JOBS, default="ranged"
    )
    add_csv_command(refresh, "table")
    _add_interval_argument(add_csv_command(follow, "table"))
    _add_command(subparsers, merge, "movies", "updates", "catalog")
    benchmark_parser = add_csv_command(time_genres)
    benchmark_parser.add_argument(
        "--runs", type=int, default=executor_scaling.TIMED_RUNS
    )
    benchmark_parser.add_argument(
        "--executors", type=int, nargs="+", default=executor_scaling.EXECUTOR_COUNTS
    )


def _add_schedule_arguments(
    parser: ArgumentParser, defaults: Schedule, **worker_kwargs: object
) -> None:
    parser.add_argument(
        "--workers", type=int, **(worker_kwargs or {"default": defaults.workers})
    )
    parser.add_argument("--epochs", type=int, default=defaults.epochs)
    parser.add_argument("--batch-size", type=int, default=defaults.batch_size)
    parser.add_argument("--learning-rate", type=float, default=defaults.learning_rate)
    parser.add_argument("--seed", type=int, default=defaults.seed)


def _add_digit_commands(subparsers: Action) -> None:
    _add_command(subparsers, ingest_digits, "input", "table", "quarantine")
    for job in (train, train_averaged):
        _add_schedule_arguments(
            _add_command(subparsers, job, "images", "run"), Schedule()
        )
    dense_parser = _add_command(subparsers, train_dense, "images")
    dense_parser.add_argument("--compare", type=float, nargs="+", metavar="RATE")
    _add_schedule_arguments(dense_parser, training.DENSE_SCHEDULE)
    benchmark_parser = _add_command(subparsers, time_training, "images")
    _add_schedule_arguments(
        benchmark_parser, Schedule(), nargs="+", default=training_scaling.WORKER_COUNTS
    )
    score_parser = _add_command(subparsers, score, "images", "weights")
    score_parser.add_argument("--net", choices=_NETWORKS, default=CONVOLUTIONAL.name)


def _add_other_commands(subparsers: Action) -> None:
    word_count_parser = _add_command(subparsers, count_words)
    word_count_parser.add_argument("--top", type=int, default=10)
    input_group = word_count_parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument("input", nargs="?")
    input_group.add_argument("--line", action="append")
    _add_command(subparsers, estimate_pi, "points")
    _add_command(subparsers, scaling, "runs")
    _add_interval_argument(
        _add_command(
            subparsers, maintain, "result", "data_dir", "table", result=_LIVE_JOBS
        )
    )
    _add_command(subparsers, versions, "table")
    _add_command(subparsers, query, "name", "data_dir", name=named_queries())
    _add_command(subparsers, queries)


def build_parser() -> ArgumentParser:
    """Build the argument parser; each subcommand sets the ``job`` to run."""
    parser = ArgumentParser(prog="reeltally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    _add_movie_commands(subparsers)
    _add_digit_commands(subparsers)
    _add_other_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, log its reports, and print its result or write it as Parquet."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    result = args.job(args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        print_rows(result, args.show, args.width)
