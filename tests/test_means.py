"""Tests for exact means, using ``Fraction`` arithmetic as the reference."""

import math
import random
from fractions import Fraction

import pytest

from reeltally.operators.means import (
    RoundingMode,
    add_up,
    exact_means,
    means_from_partial_sums,
    partial_sums,
)
from reeltally.plans.movies.genre_rules import UNRANGED, top_genres

PRECISION_EDGE_CASES = [
    [1e17, 9.0, -1e17],
    [7.124999999999999],
    [7.125, 7.125, 1e-300, -1e-300, 7.125, 21.375],
    [14.25, -1e-320],
    [14.25, 1e-320],
    [1.7e308, 1.7e308, 1.7e308],
    [1e300, 3e300],
    [1e-30, 3e-30],
    [-0.004, -0.006],
    [-1e40, 0.5, 1e12, 999999999999.999],
    [0.0, -0.0],
    [0.1, -0.1],
    [1 / 3, 2 / 3, 1e-7, -12345678.9],
    *([7.1] * size for size in range(1, 30)),
]


def compute_exact_mean(values):
    return sum(Fraction(str(value)) for value in values) / len(values)


def round_mean(mean, rounding):
    if rounding is RoundingMode.HALF_UP:
        return Fraction(
            math.floor(abs(mean) * 100 + Fraction(1, 2)), 100 if mean > 0 else -100
        )
    return round(mean, 2) if rounding is RoundingMode.HALF_EVEN else mean


def on_a_half(rng):
    mean = Fraction(rng.randrange(-900, 900) * 10 + 5, 1000)
    offsets = [
        Fraction(rng.randrange(999), 10 ** rng.choice([3, 7, 13])) for _ in range(9)
    ]
    return [float(mean + offset) for offset in [*offsets, -sum(offsets)]]


def of_any_scale(rng):
    return [
        float(f"{rng.randint(-(10**9), 10**9)}e{rng.randint(-30, 6)}") for _ in range(7)
    ]


@pytest.mark.parametrize("rounding", RoundingMode)
def test_exact_means_match_fractions_regardless_of_row_order(spark, rounding):
    rng = random.Random(1)
    groups = PRECISION_EDGE_CASES + [
        generate(rng) for generate in (on_a_half, of_any_scale) for _ in range(300)
    ]
    expected = [
        (key, len(group), float(round_mean(compute_exact_mean(group), rounding)))
        for key, group in enumerate(groups)
    ]
    rows = [
        (key, value) for key, group in enumerate(groups) for value in [*group, None]
    ]
    for _ in range(2):
        df = spark.createDataFrame(
            [*rng.sample(rows, len(rows)), (-1, None)], "g int, v double"
        )
        assert sorted(exact_means(df, ["g"], "v", rounding).collect()) == expected


def test_partial_sums_support_exact_retraction(spark):
    rows = [(1, 0.1), (1, 0.2), (1, 1e200), (1, 9.999999999999998), (1, 7.123456789012)]
    df = spark.createDataFrame(rows, "g int, v double")
    retractions_df = partial_sums(df.filter("v > 9 OR v = 0.1"), ["g"], "v", sign="-1")
    sums_df = add_up(partial_sums(df, ["g"], "v").union(retractions_df))
    assert sums_df.count() == 2 and means_from_partial_sums(sums_df, ["g"]).first()[
        :3
    ] == (1, 2, 3.661728394506)


def test_ranking_distinguishes_means_that_round_to_same_double(spark):
    rows = [("a", 7.0), ("b", 7.0), ("b", 7.0), ("b/c", 7.000000000000001)]
    ranked_df = top_genres(
        spark.createDataFrame(rows, ["genres", "rating_score"]), UNRANGED
    )
    assert ranked_df.collect() == [
        (1, "c", 1, 7.000000000000001),
        (2, "b", 3, 7.0),
        (3, "a", 1, 7.0),
    ]
