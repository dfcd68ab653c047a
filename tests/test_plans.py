"""Physical plan properties that keep the reports fast on large and skewed tables."""

import re

import pytest

from reeltally.queries import named_queries
from tests.support import get_physical_plan

# (max columns read, max shuffles) for each report that needs no Python UDFs.
# An exact mean takes two shuffles; the second moves only a few rows per group.
PLAN_BUDGETS = {
    "movie_clean_rows": (10, 0),
    "movie_drop_incomplete": (10, 0),
    "movie_schema_inference": (10, 1),
    "movie_missing_profile": (10, 1),
    "movie_numeric_summary": (5, 1),
    "movie_cleaning_before_after": (6, 1),
    "approx_column_cardinality": (10, 2),
    "approx_numeric_quantiles": (5, 2),
    "approx_frequent_words": (1, 2),
    "genre_chart": (3, 2),
    "genre_rule_comparison": (3, 3),
    "year_chart": (3, 2),
    "best_movie_per_genre": (4, 1),
    "movie_duplicate_listings": (5, 2),
    "year_rating_trend": (3, 2),
    "genre_year_trend": (4, 3),
    "genre_pair_ratings": (3, 4),
    "country_genre_ratings": (4, 1),
    "director_rating_summary": (4, 2),
    "genre_top_words": (4, 2),
    "sampled_genre_ratings": (3, 1),
    "word_count_job": (1, 1),
    "circle_hit_ratio_job": (4, 2),
    "scaling_report_job": (5, 3),
    "local_cluster_comparison": (6, 4),
    "amdahl_serial_fraction": (6, 2),
    "epoch_loss_report": (8, 3),
    "job_loss_curves": (8, 3),
    "training_speedup": (9, 5),
    "training_straggler_report": (6, 3),
    "score_log_softmax": (2, 0),
}
# Column counts of the ratings scan and the second scan for each ranking of distinct listings.
TWO_PASS_QUERIES = {"movie_chart": [2, 5], "top_movies_per_genre": [3, 6]}


@pytest.fixture
def plan_of(spark, small_dir):
    return lambda name: get_physical_plan(named_queries()[name](spark, small_dir))


@pytest.fixture(autouse=True)
def plans_in_full(set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "10000")


@pytest.mark.parametrize("name", PLAN_BUDGETS)
def test_report_uses_single_pruned_scan_and_reduces_before_shuffle(plan_of, name):
    plan, (max_columns, max_shuffles) = plan_of(name), PLAN_BUDGETS[name]
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    # Exclude the row index, which is generated by the reader rather than stored in the file.
    assert (
        read_schema.count(":") - read_schema.count("_tmp_metadata_row_index")
        <= max_columns
    )
    assert plan.count("Exchange") <= max_shuffles
    assert not re.search("Python|InArrow|Join|Cartesian", plan)
    if max_shuffles:
        first_shuffle_input = plan.rpartition("Exchange")[2].splitlines()[1]
        assert re.search("Aggregate|WindowGroupLimit", first_shuffle_input)


@pytest.mark.parametrize(
    "name", [*PLAN_BUDGETS, *TWO_PASS_QUERIES, "movie_rating_model", "score_model_loss"]
)
def test_codegen_methods_stay_under_jit_size_limit(
    spark, small_dir, set_conf, capsys, name
):
    set_conf("spark.sql.adaptive.enabled", "false")
    named_queries()[name](spark, small_dir).explain("codegen")
    # The JVM interprets larger methods instead of JIT-compiling them, which is several times slower.
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


@pytest.mark.parametrize("name", TWO_PASS_QUERIES)
def test_listings_are_deduplicated_before_shuffle(plan_of, name):
    plan = plan_of(name)
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert (
        sorted(schema.count(":") for schema in read_schemas) == TWO_PASS_QUERIES[name]
    )
    assert re.search(r"Exchange hashpartitioning\(.*title.*\n.*HashAggregate", plan)
    assert not re.search("Python|InArrow|NestedLoop|SortMergeJoin|Cartesian", plan)


def test_movie_id_filter_is_pushed_down(plan_of):
    assert "PushedFilters: [IsNotNull(movie_id)]" in plan_of("genre_chart")


def test_rating_is_parsed_once(plan_of):
    assert plan_of("genre_chart").count("RLIKE") == 1


@pytest.mark.parametrize(
    "name", ["genre_chart", "movie_chart", "year_chart", "word_count_job"]
)
def test_top_n_query_avoids_global_sort(plan_of, name):
    plan = plan_of(name)
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "name", ["movie_overall_ranking", "movie_rank_in_genre", "run_time_summary"]
)
def test_full_table_rankings_and_medians_avoid_window_functions(plan_of, name):
    assert not re.search("Window|SinglePartition", plan_of(name))


@pytest.mark.parametrize("name", ["digit_hidden_features", "digit_dense_scoring"])
def test_images_are_processed_in_arrow_batches_without_shuffle(plan_of, name):
    plan = plan_of(name)
    assert "Arrow" in plan and not re.search("Exchange|BatchEvalPython", plan)


def test_label_join_respects_broadcast_threshold(plan_of, set_conf):
    assert "Broadcast" in plan_of("score_model_loss")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "1")
    assert "Broadcast" not in plan_of("score_model_loss")
