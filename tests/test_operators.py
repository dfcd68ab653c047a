"""Tests comparing the generic operators with brute-force results on skewed keys and values."""

import random
import statistics
from collections import defaultdict
from itertools import groupby

import pytest
from pyspark.sql.functions import expr

from reeltally.operators import distribution, profile, ranking, skew
from reeltally.operators.periods import build_validity_periods
from tests.support import (
    assert_same_rows,
    get_max_partition_fraction,
    get_physical_plan,
)

pytestmark = pytest.mark.usefixtures("uncoalesced")

KEYS = ["hot"] * 12 + ["warm"] * 4 + ["", "a", "b", None]


@pytest.fixture(scope="module")
def pairs():
    rng = random.Random(0)
    common_values = [None, 0.0, -3.5, *[7.0] * 6]
    values = [
        rng.choice([*common_values, rng.random(), rng.random()]) for _ in range(900)
    ]
    rows = [(rng.choice(KEYS), value) for value in values]
    return [*rows, ("single", 1.0), ("void", None), ("two", 1.0), ("two", 2.0)]


@pytest.fixture
def rows(spark, pairs):
    return spark.createDataFrame(pairs, "key string, value double")


def nulls_first(row):
    return [(value is not None, value) for value in row]


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, *rest in pairs:
        groups[key].append(tuple(rest))
    return groups


def test_row_numbers_are_consecutive_in_sort_order(rows, pairs):
    expected = [
        (n, *row) for n, row in enumerate(sorted(pairs, key=nulls_first), start=1)
    ]
    assert (
        ranking.number_rows(rows, ["key", "value"], keep_order=True).collect()
        == expected
    )
    assert (
        ranking.number_rows(rows, ["key", "value"]).orderBy("place").collect()
        == expected
    )
    assert ranking.number_rows(rows.limit(0), ["key"]).collect() == []


def test_top_returns_first_n_sorted_rows(rows, pairs):
    expected = [
        (n, *row) for n, row in enumerate(sorted(pairs, key=nulls_first)[:9], start=1)
    ]
    assert ranking.top(rows, ["key", "value"], 9).collect() == expected


def sort_by_value_desc(pairs):
    sorted_by_key = sorted(set(pairs), key=nulls_first)
    return sorted(sorted_by_key, key=lambda row: nulls_first(row[1:]), reverse=True)


@pytest.mark.parametrize("size", [3, 9, 1000])
def test_top_distinct_ranks_deduplicated_rows(rows, pairs, size):
    expected = [
        (n, *row) for n, row in enumerate(sort_by_value_desc(pairs)[:size], start=1)
    ]
    assert ranking.top_distinct(rows, "value", ["key"], size).collect() == expected


@pytest.mark.parametrize("bars", [2, ranking.MAX_BARS])
def test_top_distinct_per_group_ranks_within_each_group(rows, pairs, monkeypatch, bars):
    monkeypatch.setattr(ranking, "MAX_BARS", bars)
    expected = [
        (key, *entry, rank)
        for key, entries in group_by_key(sort_by_value_desc(pairs)).items()
        for rank, entry in enumerate(entries[:5], start=1)
    ]
    ranked_df = ranking.top_distinct_per_group(rows, ["key"], "value", [], 5)
    assert_same_rows(ranked_df.collect(), expected)


@pytest.mark.parametrize(
    "describe", [distribution.describe_by_counting, distribution.describe_by_sorting]
)
def test_group_statistics_are_exact(rows, pairs, describe):
    def compute_expected_stats(key, entries):
        values = [value for (value,) in entries if value is not None]
        if not values:
            return key, 0, len(entries), None, None, None, None, None
        stddev = statistics.stdev(values) if len(values) > 1 else None
        spread = stddev, min(values), statistics.median(values), max(values)
        return (
            key,
            len(values),
            len(entries) - len(values),
            statistics.mean(values),
            *spread,
        )

    expected = [compute_expected_stats(*group) for group in group_by_key(pairs).items()]
    assert_same_rows(describe(rows, ["key"], "value").collect(), expected)


@pytest.mark.parametrize("hot_rows", [20, 10**6])
@pytest.mark.parametrize("change", [0.0, 0.02, 0.6])
def test_validity_periods_merge_consecutive_equal_values(spark, hot_rows, change):
    rng, events, value = random.Random(1), [], 1
    for sequence in range(600):
        value = rng.choice([1, 2, None]) if rng.random() < change else value
        events.append(
            (rng.choice([*KEYS, f"rare{sequence}"]), sequence // 5, sequence, value)
        )
    expected = []
    for key, history in group_by_key(events).items():
        runs = [list(run) for _, run in groupby(history, lambda event: event[2])]
        end_times = [run[0][0] for run in runs[1:]] + [None]
        for period_number, (run, end_time) in enumerate(zip(runs, end_times), start=1):
            expected.append(
                (key, period_number, run[0][2], run[0][0], end_time, len(run))
            )

    events_df = spark.createDataFrame(
        rng.sample(events * 2, 1200), "k string, t int, s int, v int"
    )
    assert_same_rows(
        build_validity_periods(events_df, "k", "t", "s", "v", hot_rows).collect(),
        expected,
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rows, set_conf, how):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4)], ["key", "n"]
    )
    salted_df = skew.lookup_join(rows, lookup_df, ["key"], how, hot_rows=30)
    assert "_salt" in get_physical_plan(salted_df)
    assert_same_rows(salted_df.collect(), rows.join(lookup_df, "key", how).collect())


def test_salted_join_distributes_hot_key_across_partitions(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = spark.range(0, 40_000, 1, 16).select(
        expr("if(id % 10 = 0, id, 1L) AS id")
    )
    assert get_max_partition_fraction(skewed_df.join(spark.range(40_000), "id")) > 0.9
    joined_df = skew.lookup_join(skewed_df, spark.range(40_000), ["id"], hot_rows=1000)
    assert get_max_partition_fraction(joined_df) < 0.4


def test_salted_join_rejects_full_join_and_mismatched_key_types(spark, rows):
    with pytest.raises(ValueError, match="unmatched"):
        skew.lookup_join(rows, rows, ["key"], "full")
    with pytest.raises(ValueError, match="same types"):
        skew.lookup_join(rows, spark.range(1).toDF("key"), ["key"])


def test_profiling_handles_special_column_names_and_array_types(spark):
    schema = "`a.b` int, `c``` string, l array<int>"
    df = spark.createDataFrame([(1, None, [2]), (None, None, [1])], schema)
    expected = [("a.b", 1, 2, 50.0), ("c`", 2, 2, 100.0), ("l", 0, 2, 0.0)]
    assert profile.missing_profile(df).collect() == expected
    assert profile.preview(df, 1).collect() == [(1, "1", None, "[2]")]
    assert profile.numeric_summary(df, ["a.b"]).collect() == [
        ("a.b", 1, 1.0, None, 1.0, 1.0)
    ]
    assert profile.schema_report(df)[2] == (3, "l", "array<int>", True)


def test_string_columns_are_cast_to_inferred_types(spark):
    raw_rows = [
        ("1", "1", "1", "NA"),
        ("N/A", " 2.5", "x", ""),
        ("-3", "null", "nan", None),
    ]
    df = profile.with_inferred_types(
        spark.createDataFrame(raw_rows, ["a", "b", "c", "d"])
    )
    assert [data_type for _, data_type in df.dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
    ]
    assert df.collect() == [
        (1, 1.0, "1", None),
        (None, 2.5, "x", None),
        (-3, None, None, None),
    ]
