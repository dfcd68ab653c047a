"""Test boosted trees, calibration, and the quality and toxicity classifiers built on them."""

import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reeltally.llm import quality, toxicity
from reeltally.llm.boosting import BoostingParams, fit_boosted_trees, fit_isotonic
from reeltally.llm.examples import sample_labelled_texts
from reeltally.llm.queries import quality_scores, toxicity_scores
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, make_sentence
from tests.support import assert_same_rows, read_table_rows


def make_labels_df(spark, rows):
    labels_df = spark.createDataFrame(list(rows), "doc_id bigint, quality int")
    return labels_df.selectExpr("*", "quality AS toxic", "'extra' AS text")


def collect_scores_by_id(scored_df):
    return [row.score for row in scored_df.orderBy("doc_id").collect()]


def test_boosted_trees_learn_xor_and_match_manual_traversal():
    samples = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((samples[:, 0] > 0.3) ^ (samples[:, 2] > -0.2)).astype(int)
    model = fit_boosted_trees(
        samples[:2000], labels[:2000], BoostingParams(trees=30, feature_share=1)
    )
    probabilities = model.probabilities(samples[2000:])
    assert np.mean((probabilities > 0.5) == labels[2000:]) > 0.97
    for sample, probability in zip(samples[2000:2020], probabilities):
        margin = model.base
        for features, thresholds, leaves in zip(*model[:3]):
            node = 0
            while node < len(features):
                node = 2 * node + (
                    2 if sample[features[node]] > thresholds[node] else 1
                )
            margin += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + np.exp(-margin)))


def test_boosted_trees_handle_empty_and_single_class_input():
    samples = np.ones((20, 3))
    assert fit_boosted_trees(samples[:0], np.zeros(0)).probabilities(samples[:1]) == [
        0.5
    ]
    assert fit_boosted_trees(samples, np.ones(20)).probabilities(samples[:1]) > 0.97


@given(
    st.lists(st.tuples(st.integers(0, 9), st.integers(0, 1)), min_size=1, max_size=40)
)
def test_calibration_matches_isotonic_regression(points):
    def mean_label(low, high):
        return np.mean([label for score, label in points if low <= score <= high])

    scores, labels = np.array(points, float).T
    unique_scores = np.unique(scores)
    expected = [
        max(
            min(mean_label(low, high) for high in unique_scores[i:])
            for low in unique_scores[: i + 1]
        )
        for i in range(len(unique_scores))
    ]
    assert fit_isotonic(scores, labels)(unique_scores) == pytest.approx(expected)


def test_quality_statistics_match_hand_computed_values():
    stats = quality.statistics(["Aé aé aé aé #1.\n\nend\nend".encode(), b""])
    assert {name: values[0] for name, values in stats.items()} == pytest.approx(
        {
            "words": 7,
            "mean_word_length": 17 / 7,
            "longest_word": 3,
            "short_words": 1,
            "real_words": 6 / 7,
            "words_per_line": 7 / 3,
            "punctuated_lines": 1 / 3,
            "letters": 14 / 17,
            "capitals": 1 / 14,
            "digits": 1 / 17,
            "symbols": 1 / 17,
            "marks_per_word": 1 / 7,
            "distinct_words": 3 / 7,
            "commonest_word": 3 / 7,
            "repeated_phrases": 1 / 7,
            "repeated_lines": 1 / 3,
        }
    )
    assert not any(values[1] for values in stats.values())


def test_training_sample_is_bounded_and_deduplicated(spark):
    docs_df = make_documents_df(
        spark, [(n, "copy" if n < 3 else f"text {n}") for n in range(500)]
    )
    edge_case_labels_df = make_labels_df(
        spark, [(0, 1), (1, 0), (2, 0), (3, None), (4, 7), (None, 1), (5, 1), (999, 1)]
    )
    sample_df = sample_labelled_texts(
        docs_df, edge_case_labels_df, "quality", 100, "doc_id", "text"
    )
    assert_same_rows(sample_df.collect(), [("copy", 0), ("text 5", 1)])
    valid_labels_df = make_labels_df(spark, [(n, n % 2) for n in range(3, 500)])
    assert (
        sample_labelled_texts(
            docs_df, valid_labels_df, "quality", 40, "doc_id", "text"
        ).count()
        == 40
    )


def test_quality_model_filters_low_quality_and_handles_edge_cases(spark):
    # Every third document is synthetic low-quality text.
    texts = [
        make_sentence(40 + n, n).replace(" ", "$$$ " if n % 3 == 0 else " ")
        for n in range(90)
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    labels = [(n, int(n % 3 > 0)) for n in range(60)]
    model = quality.fit_quality_model(docs_df, make_labels_df(spark, labels))
    filtered_df = quality.drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        n for n in range(90) if n % 3
    ]
    rows = quality.score_quality(
        make_documents_df(spark, EDGE_CASE_ROWS), model
    ).collect()
    scores = dict(rows)
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    assert scores[0] == scores[1] and scores[100] > 0.5
    assert quality.score_quality(make_documents_df(spark, []), model).collect() == []


@pytest.fixture(scope="module")
def toxicity_model(spark):
    """Fit a model on synthetic toxic text: invented words sharing a stem, and two lexicon insults."""
    toxic_phrases = ["grubnak grubzel", "grubwit grubnak", "idiot moron"]
    texts = [
        f"{make_sentence(60, n)} {toxic_phrases[n % 3] if n % 4 == 0 else ''}"
        for n in range(400)
    ]
    labels_df = make_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(400)])
    return toxicity.fit_toxicity_model(
        make_documents_df(spark, enumerate(texts)), labels_df
    )


def test_detects_learned_unseen_and_obfuscated_toxic_terms(spark, toxicity_model):
    suffixes = ["GRUBNAK grubwit", "grubfoo grubbar", "1d10t m0r0n", ""]
    docs_df = make_documents_df(
        spark, enumerate(f"{make_sentence(60, 'new')} {suffix}" for suffix in suffixes)
    )
    *toxic_scores, clean_score = collect_scores_by_id(
        toxicity.score_toxicity(docs_df, toxicity_model)
    )
    assert min(toxic_scores) > 0.5 and clean_score < 0.1


def test_toxicity_features_match_hand_computed_values(toxicity_model):
    # The insults are synthetic test data.
    features = toxicity_model.features.named(
        [b"YOU are sooo stup1d!!", b"you", b"idiot"]
    )
    first_doc_features = {name: values[0] for name, values in features.items()}
    density_names = [
        "listed_density",
        "second_person_density",
        "aimed_density",
        "shouted_words",
    ]
    assert {
        first_doc_features[name]
        for name in [*density_names, "disguised_hits", "stretched_letters"]
    } == {0.25}
    assert (
        first_doc_features["exclamations"] == 0.5
        and first_doc_features["capitals"] == 3 / 15
    )
    assert features["second_person_proximity"].tolist() == [1 / 3, 0, 0]


def test_score_toxicity_handles_edge_cases_and_empty_input(spark, toxicity_model):
    rows = toxicity.score_toxicity(
        make_documents_df(spark, EDGE_CASE_ROWS), toxicity_model
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score < 0.3 for row in rows
    )
    assert (
        toxicity.score_toxicity(make_documents_df(spark, []), toxicity_model).collect()
        == []
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_fit_handles_edge_cases_and_empty_input(spark, rows):
    train_df = make_documents_df(spark, rows)
    test_df = make_documents_df(spark, [(1, "some text")])
    labels_df = make_labels_df(
        spark, [(doc_id, i % 2) for i, (doc_id, _) in enumerate(rows)]
    )
    [quality_score] = collect_scores_by_id(
        quality.score_quality(test_df, quality.fit_quality_model(train_df, labels_df))
    )
    [toxicity_score] = collect_scores_by_id(
        toxicity.score_toxicity(
            test_df, toxicity.fit_toxicity_model(train_df, labels_df)
        )
    )
    assert (
        (0 <= quality_score <= 1 and 0 <= toxicity_score <= 1)
        if rows
        else (quality_score, toxicity_score) == (0.5, 0.0)
    )


@pytest.mark.parametrize(
    ("query", "label", "fold", "folds", "least_f1"),
    [(quality_scores, "quality", 1, 3, 0.98), (toxicity_scores, "toxic", 2, 4, 0.9)],
)
def test_held_out_f1_exceeds_threshold(
    spark, large_dir, query, label, fold, folds, least_f1
):
    true_labels = {
        row["doc_id"]: row[label] for row in read_table_rows(large_dir, "labels")
    }
    rows = query(spark, large_dir).collect()
    assert len(rows) == len(read_table_rows(large_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % folds == fold) for row in rows
    )
    predictions_and_labels = [
        (r.predicted, true_labels[r.doc_id])
        for r in rows
        if r.held_out and r.doc_id in true_labels
    ]
    assert 2 * predictions_and_labels.count((1, 1)) > least_f1 * sum(
        map(sum, predictions_and_labels)
    )


@pytest.mark.parametrize(
    ("query", "fold", "folds"), [(quality_scores, 1, 3), (toxicity_scores, 2, 4)]
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, small_dir, tmp_path, query, fold, folds
):
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    held_out_expr = f"int(crc32(string(doc_id)) % {folds} = {fold})"
    labels_df = spark.read.parquet(f"{small_dir}/labels.parquet")
    flipped_df = labels_df.selectExpr(
        "doc_id", *(f"{c} ^ {held_out_expr} AS {c}" for c in ("quality", "toxic"))
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert collect_scores_by_id(query(spark, str(tmp_path))) == collect_scores_by_id(
        query(spark, small_dir)
    )
