"""Tests for the quality rule cascade against SQL that applies every rule to every document."""

import os

import duckdb
import pytest

from reeltally.llm import rules
from reeltally.llm.queries import quality_rule_verdicts
from reeltally.llm.rules_sql import RULE_VERDICTS
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_paragraphs,
    make_sentence,
    make_words,
)
from tests.support import assert_same_rows, get_physical_plan

# Synthetic low-quality texts, keyed by the rule each one violates.
LOW_QUALITY_TEXTS = {
    "too_short": make_sentence(49, 0),
    "repeated_phrases": f"{make_sentence(40, 1)} {make_sentence(40, 1)}",
    "odd_word_length": " ".join(word * 4 for word in make_words(60, 2)),
    "many_symbols": "## ".join(make_words(60, 3)),
    "repeated_lines": make_sentence(90, 4) + "\nMenu" * 5,
    "mostly_capitals": make_sentence(60, 5).upper(),
    "few_real_words": " ".join(
        f"{word} {n}" for n, word in enumerate(make_words(40, 6))
    ),
    "mostly_bullets": "\n- ".join(make_paragraphs(20, 7)),
    "trailing_ellipses": "..\n".join(make_paragraphs(6, 8)),
    "placeholder_text": "Lorem ipsum " + make_sentence(60, 9),
}
STEPS_IN_RULE_ORDER = [
    rules.CascadeStep(name, condition) for name, condition in rules.RULES.items()
]


def assert_verdicts_match_sql(spark, data_dir, file_pattern):
    with duckdb.connect() as connection:
        connection.read_parquet(os.path.join(data_dir, file_pattern)).create_view(
            "documents"
        )
        expected = connection.sql(RULE_VERDICTS)
        result = quality_rule_verdicts(spark, data_dir)
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())


def test_quality_rules_query_matches_sql(spark, medium_dir):
    assert_verdicts_match_sql(spark, medium_dir, "documents.parquet")


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_ROWS, *enumerate(LOW_QUALITY_TEXTS.values(), 200)], []]
)
def test_handles_edge_cases_and_empty_input(spark, tmp_path, rows):
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_verdicts_match_sql(spark, str(tmp_path), "documents.parquet/*.parquet")


def test_text_metrics_match_hand_computed_values(spark):
    texts = [
        "a b c x a b c d",
        "a a a a",
        "é😀 <b>\n \né😀 <b>\n \né😀 <b> ",
        "ab c d a bc d",
        None,
    ]
    metrics = rules.compute_text_metrics(
        make_documents_df(spark, enumerate(texts))
    ).select("doc_id", *rules.COUNT_COLUMNS)
    assert sorted(map(tuple, metrics.collect())) == [
        (0, 8, 8, 0, 0, 6),
        (1, 4, 4, 0, 0, 4),
        (2, 6, 15, 6, 1, 6),
        (3, 6, 8, 0, 0, 0),
        (4, 0, 0, 0, 0, 0),
    ]


def test_each_rule_rejects_violating_text_and_keeps_prose(spark):
    docs = make_documents_df(
        spark,
        enumerate([*LOW_QUALITY_TEXTS.values(), "\n".join(make_paragraphs(4, "good"))]),
    )
    rows = rules.apply_rules(docs, STEPS_IN_RULE_ORDER).orderBy("doc_id").collect()
    assert [row.rejected_by for row in rows] == [*LOW_QUALITY_TEXTS, None]
    assert [row.kept for row in rows] == [False] * len(LOW_QUALITY_TEXTS) + [True]


def test_cascade_short_circuits_on_first_rejection(spark):
    cascade = [
        rules.CascadeStep("short", "n_words < 5"),
        rules.CascadeStep("trap", "raise_error(text) IS NULL"),
    ]
    result = rules.apply_rules(make_documents_df(spark, [(1, "few words")]), cascade)
    assert result.first().rejected_by == "short"


def test_orders_rules_by_marginal_rejections_per_second():
    conditions = dict.fromkeys(
        ["slow", "quick", "same_as_quick", "other", "idle"], "true"
    )
    verdicts = [
        ((1, 1, 1, 0, 0), 40),
        ((1, 0, 0, 1, 0), 10),
        ((1, 0, 0, 0, 0), 5),
        ((0,) * 5, 45),
    ]
    steps = rules.order_rules(conditions, [50, 1, 2, 1, 0.5], verdicts)
    assert [step.name for step in steps] == [
        "quick",
        "other",
        "slow",
        "idle",
        "same_as_quick",
    ]
    assert [step.rejects for step in steps] == pytest.approx([0.4, 10 / 60, 0.1, 0, 0])


def test_plan_cascade_orders_rules_by_sampled_selectivity(spark):
    docs = make_documents_df(
        spark, [(n, make_sentence(10 + n % 2, n)) for n in range(400)]
    )
    conditions = {"never": "n_words = NULL", "odd": "n_words = 11"}
    first, second = rules.plan_cascade(docs, conditions, sample_rows=200)
    assert (first.name, second.name) == ("odd", "never") and 0.35 < first.rejects < 0.65


def test_plan_tokenizes_once_without_python_udfs_or_shuffles(spark):
    docs = spark.range(0, 64, 1, 64).selectExpr("id AS doc_id", "string(id) AS text")
    plan = get_physical_plan(
        rules.apply_rules(docs, STEPS_IN_RULE_ORDER[:2]).where("kept")
    )
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "Exchange")
    )
    assert plan.count("explode(array(regexp_extract_all") == 1
