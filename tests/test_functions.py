"""Tests comparing column expressions with their plain Python equivalents."""

import math
import re
import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, size

from reeltally.functions import lists, numbers, text
from reeltally.functions.pixels import is_digit, is_whole_image
from tests.odd_tables import NON_NUMERIC_STRINGS
from tests.support import evaluate_expression

WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(sys.maxunicode + 1))))
few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def texts(alphabet):
    return st.lists(st.text(alphabet, max_size=7), min_size=100, max_size=200)


def plain_number(value):
    match = re.fullmatch(
        r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", value, re.ASCII
    )
    return float(value) if match and math.isfinite(float(value)) else None


@few_examples
@given(texts("01599.e+- \td\x1f"))
def test_parse_number_accepts_only_finite_ascii_decimals(spark, values):
    assert evaluate_expression(spark, numbers.parse_number, values) == list(
        map(plain_number, values)
    )


def test_parse_number_rejects_strings_a_lenient_cast_accepts(spark):
    assert set(
        evaluate_expression(spark, numbers.parse_number, NON_NUMERIC_STRINGS)
    ) == {None}


def test_integers_must_fit_64_bits(spark):
    values = [" -7\n", "+0012", str(2**63 - 1), str(2**63), "1.0", "1e3"]
    assert evaluate_expression(spark, numbers.parse_integer, values) == [
        -7,
        12,
        2**63 - 1,
        None,
        None,
        None,
    ]


def test_whole_part_truncates_toward_zero_within_int32_range(spark):
    values = [2020.9, -0.5, -1.9, 2**31 - 0.5, 2.0**31, None]
    expected = [2020, 0, -1, 2**31 - 1, None, None]
    assert evaluate_expression(spark, numbers.whole_part, values, "double") == expected


def test_percentage_rounds_half_up_and_is_null_for_zero_denominator(spark):
    df = spark.createDataFrame([(1, 16), (29, 2000), (0, 0)], "part long, whole long")
    percentages = df.select(numbers.percentage(col("part"), col("whole"))).collect()
    assert [pct for (pct,) in percentages] == [6.3, 1.5, None]


@few_examples
@given(texts("ab/\u200b\u180e\U0001f3ac" * 4 + WHITESPACE_CHARS))
def test_whitespace_handling_matches_python_split_and_strip(spark, values):
    values = [
        *values,
        "x".join(WHITESPACE_CHARS),
        f"{WHITESPACE_CHARS}a b{WHITESPACE_CHARS}/{WHITESPACE_CHARS}",
    ]
    names = [
        [token.strip() for token in value.split("/") if token.strip()]
        for value in values
    ]
    assert evaluate_expression(spark, text.words, values) == [
        value.split() for value in values
    ]
    assert evaluate_expression(spark, text.strip, values) == [
        value.strip() for value in values
    ]
    assert evaluate_expression(spark, lists.trimmed_names, values) == names


def test_long_strings_are_processed_without_truncation(spark):
    long_text = " " * 200_000 + "a " * 200_000 + " " * 200_000
    assert evaluate_expression(
        spark, lambda value: size(text.words(value)), [long_text]
    ) == [200_000]
    assert evaluate_expression(spark, lists.trimmed_names, [long_text]) == [
        [long_text.strip()]
    ]
    assert evaluate_expression(spark, numbers.parse_number, ["1" * 200_000 + "x"]) == [
        None
    ]


def test_truncate_text_counts_code_points(spark):
    values = ["\U0001f3ac" * 5, "\U0001f3ac" * 6, None]
    expected = ["\U0001f3ac" * 5, "\U0001f3ac\U0001f3ac...", None]
    assert (
        evaluate_expression(spark, lambda value: text.truncate_text(value, 5), values)
        == expected
    )
    with pytest.raises(ValueError):
        text.truncate_text("value", 3)


def test_null_if_missing_requires_exact_marker_match(spark):
    values = [*text.MISSING_MARKERS, "", None, " NA", "Na", "0"]
    assert (
        evaluate_expression(spark, text.null_if_missing, values)
        == [None] * 20 + values[-3:]
    )


def test_list_functions_handle_empty_and_duplicate_elements(spark):
    assert evaluate_expression(spark, lists.pieces, ["a//a/ b/"]) == [
        ["a", "", "a", " b", ""]
    ]
    assert evaluate_expression(spark, lists.distinct_names, ["a//a/ b/"]) == [
        ["a", " b"]
    ]
    filled = evaluate_expression(spark, lists.or_unknown, [None, "[]", "", " []"])
    assert filled == ["Unknown", "Unknown", "", " []"]


def test_valid_image_requires_784_non_null_pixels(spark):
    valid = [[0] * 784, [-1] * 784, [-1, 300] * 392]
    invalid = [None, [], [0] * 783, [0] * 785, [0] * 783 + [None], [-1] * 783 + [None]]
    results = evaluate_expression(
        spark, is_whole_image, valid + invalid, "array<smallint>"
    )
    assert results == [True] * len(valid) + [False] * len(invalid)
    assert (
        evaluate_expression(spark, is_digit, [0, 9, 10, -1, None], "int")
        == [True] * 2 + [False] * 3
    )
