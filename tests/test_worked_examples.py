"""Test reports on small inputs against hand-calculated results, independent of any other query."""

import math

from reeltally.plans import circle
from reeltally.plans.digits import evaluation
from reeltally.plans.movies import breakdowns
from reeltally.plans.performance import run_times, training_logs
from reeltally.reporting import format_bar_chart
from reeltally.sources.tables import SCHEMAS
from tests.odd_tables import MIDNIGHT, NAN
from tests.support import assert_same_rows


def create_bench_runs_df(spark, seconds_by_executors):
    rows = [
        (
            1,
            "sort",
            f"cluster(x{executors})" if executors else "local",
            executors,
            run,
            seconds,
            MIDNIGHT,
        )
        for executors, durations in seconds_by_executors.items()
        for run, seconds in enumerate(durations)
    ]
    return spark.createDataFrame(rows + rows[:1], SCHEMAS["bench_runs"])


def test_speedup_and_efficiency(spark):
    runs_df = create_bench_runs_df(
        spark, {1: [5.0, 7.0, None], 2: [4.0], 4: [NAN], None: [12.0]}
    )
    report_df = run_times.build_scaling_report(runs_df).drop("bench_id", "config")
    expected = [
        (1, 2, 6.0, 1.0, 100.0),
        (2, 1, 4.0, 1.5, 75.0),
        (None, 1, 12.0, None, None),
    ]
    assert_same_rows(report_df.collect(), expected)
    comparison_df = run_times.compare_local_with_cluster(runs_df).select(
        "executors", "speedup"
    )
    assert dict(comparison_df.collect()) == {1: 2.0, 2: 3.0}


def test_amdahl_fit_recovers_known_parameters(spark):
    runs_df = create_bench_runs_df(
        spark,
        {executors: [2 + 8 / executors] * executors for executors in (1, 2, 4, 8)},
    )
    assert_same_rows(
        run_times.fit_amdahl(runs_df).collect(), [("sort", 15, 2.0, 8.0, 0.2, 5.0)]
    )


def create_batch_logs_df(spark, rows):
    columns = (
        "job_id",
        "world_size",
        "attempt",
        "shard",
        "batch",
        "batch_size",
        "loss",
        "seconds",
    )
    return spark.createDataFrame(rows, columns).selectExpr(
        "*", "1 AS epoch", "1 AS experiment_id"
    )


def test_batch_size_affects_only_weighted_mean_loss(spark):
    first_attempt = (7, 1, 1, 0, 0, 64, 99.0, 9.0)
    latest_attempt = [(7, 1, 2, 0, 0, 64, 1.0, 0.5), (7, 1, 2, 0, 1, 16, 6.0, 0.25)]
    report_df = training_logs.compute_epoch_losses(
        create_batch_logs_df(spark, [first_attempt, *latest_attempt, *latest_attempt])
    )
    assert report_df.collect() == [(7, 1, 0, 2, 80, 0, 3.5, 2.0, 0.75)]


def test_slowest_worker_determines_step_duration(spark):
    single_worker = (1, 1, 1, 0, 0, 64, 1.0, 1.0)
    two_workers = [(2, 2, 1, 0, 0, 64, 1.0, 1.0), (2, 2, 1, 1, 0, 64, 1.0, 1.25)]
    report_df = training_logs.compare_world_sizes(
        create_batch_logs_df(spark, [single_worker, *two_workers])
    )
    expected = [(1, 1, 1, 64, 1.0, 1.0, 100.0), (1, 2, 1, 128, 1.25, 1.6, 80.0)]
    assert_same_rows(report_df.collect(), expected)


def test_uniform_grid_approximates_pi(spark):
    grid_df = spark.range(1_000_000).selectExpr(
        "1 AS trial_id",
        "id % 4 AS worker",
        "(id % 1000 + 0.5d) / 1000 AS x",
        "(id div 1000 + 0.5d) / 1000 AS y",
    )
    (trial,) = circle.estimate_pi(grid_df).collect()
    assert (trial.workers, trial.points) == (4, 1_000_000)
    assert abs(trial.estimate - math.pi) < 2e-4


def test_loss_and_accuracy_are_stable_for_large_logits(spark):
    uniform = [1000.0] * 10
    confident = [-1000.0] * 9 + [1000.0]
    rows = [
        (1, 1, 0, uniform),
        (2, 1, 9, confident),
        (3, 1, 0, confident),
        (4, 1, 77, confident),
    ]
    images_df = spark.range(10).selectExpr("id AS image_id", "int(id) AS label")
    losses_df = evaluation.model_losses(
        spark.createDataFrame(rows, SCHEMAS["class_scores"]), images_df
    )
    assert_same_rows(losses_df.collect(), [(1, 3, 1, (math.log(10) + 2000) / 3, 2 / 3)])


def test_lift_is_ratio_of_observed_to_expected_cooccurrence(spark):
    rows = [("a/b", 8.0), ("b/a/b", 6.0), ("a", 1.0), ("c", 1.0), ("/", 1.0)]
    pairs_df = breakdowns.genre_pairs(
        spark.createDataFrame(rows, ["genres", "rating_score"])
    )
    assert_same_rows(pairs_df.collect(), [("a", "b", 2, 7.0, 2 * 4 / (3 * 2))])


def test_trend_window_uses_year_range_not_row_offsets(spark):
    rows = [(1949.0, 1.0), (1950.0, 2.0), (1951.0, 5.0), (1951.0, 5.0), (1955.0, 8.0)]
    trend_df = breakdowns.yearly_trend(
        spark.createDataFrame(rows, ["year", "rating_score"])
    )
    expected = [
        (1950, 1, 2.0, None, 2.0),
        (1951, 2, 5.0, 2.0, 4.0),
        (1955, 1, 8.0, None, 6.0),
    ]
    assert_same_rows(trend_df.collect(), expected)


def test_bar_chart_scales_to_max_value():
    assert (
        format_bar_chart({"one": 2.0, "both": 1.0}, 4)
        == "one   ####  2.000 s\nboth  ##    1.000 s"
    )
