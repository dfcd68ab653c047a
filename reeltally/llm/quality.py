"""A quality classifier using histogram gradient-boosted trees over document statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from reeltally.functions.columns import ColumnOrName
from reeltally.llm.batches import to_list_array, map_text_batches
from reeltally.llm.boosting import (
    BoostingParams,
    GradientBoostedTrees,
    fit_boosted_trees,
)
from reeltally.llm.characters import (
    CAPITAL,
    DIGIT,
    LETTER,
    PUNCTUATION,
    SPACE,
    SYMBOL,
    RollingHash,
    TextBatch,
    safe_ratio,
    hash_ngrams,
)
from reeltally.llm.documents import select_id_and_text
from reeltally.llm.examples import (
    MAX_TRAINING_ROWS,
    collect_features,
    sample_labelled_texts,
)

THRESHOLD = 0.5


def statistics(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Compute vocabulary-independent statistics over each full text, keyed by feature name."""
    batch = TextBatch(texts)
    hasher = RollingHash(batch.lowered())
    words = batch.runs(~batch.is_kind(SPACE))
    lines = batch.runs(batch.codes != ord("\n"))
    word_hashes = hasher.of(words.starts, words.stops)
    word_lengths = words.stops - words.starts
    n_words = batch.total(words.texts)
    n_lines = batch.total(lines.texts)
    n_nonspace = batch.total(words.texts, word_lengths)
    n_letters = batch.count(batch.is_kind(LETTER))
    word_text_indices, word_counts = batch.tally(words.texts, word_hashes)
    line_text_indices, _ = batch.tally(
        lines.texts, hasher.of(lines.starts, lines.stops)
    )
    starts, trigram_hashes = hash_ngrams(word_hashes, words.texts, 3)
    trigram_text_indices, trigram_counts = batch.tally(
        words.texts[starts], trigram_hashes
    )
    starts_with_letter = batch.kinds[words.starts] & LETTER != 0
    ends_with_punctuation = batch.kinds[lines.stops - 1] == PUNCTUATION
    return {
        "words": n_words,
        "mean_word_length": safe_ratio(n_nonspace, n_words),
        "longest_word": batch.highest(words.texts, word_lengths),
        "short_words": safe_ratio(batch.total(words.texts[word_lengths <= 3]), n_words),
        "real_words": safe_ratio(batch.total(words.texts[starts_with_letter]), n_words),
        "words_per_line": safe_ratio(n_words, n_lines),
        "punctuated_lines": safe_ratio(
            batch.total(lines.texts[ends_with_punctuation]), n_lines
        ),
        "letters": safe_ratio(n_letters, n_nonspace),
        "capitals": safe_ratio(batch.count(batch.is_kind(CAPITAL)), n_letters),
        "digits": safe_ratio(batch.count(batch.is_kind(DIGIT)), n_nonspace),
        "symbols": safe_ratio(batch.count(batch.is_kind(SYMBOL)), n_nonspace),
        "marks_per_word": safe_ratio(batch.count(batch.is_kind(PUNCTUATION)), n_words),
        "distinct_words": safe_ratio(batch.total(word_text_indices), n_words),
        "commonest_word": safe_ratio(
            batch.highest(word_text_indices, word_counts - 1), n_words
        ),
        "repeated_phrases": safe_ratio(
            batch.total(trigram_text_indices, trigram_counts - 1), n_words
        ),
        "repeated_lines": safe_ratio(n_lines - batch.total(line_text_indices), n_lines),
    }


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_training_rows: int = MAX_TRAINING_ROWS,
    boosting_params: BoostingParams = BoostingParams(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> GradientBoostedTrees:
    """Fit the model on a sample of at most ``max_training_rows`` labelled documents.

    Features are computed on the executors, so the texts are not collected to the driver. See
    ``sample_labelled_texts`` for how invalid labels and duplicates are handled. With no valid
    labels, every document scores 0.5.
    """

    def featurise(texts: list[bytes]) -> pa.Array:
        feature_matrix = _extract_features(texts)
        return to_list_array(
            feature_matrix.ravel(), [feature_matrix.shape[1]] * len(feature_matrix)
        )

    examples = sample_labelled_texts(
        docs, labels, label_col, max_training_rows, id_col, text_col
    )
    features = map_text_batches(featurise, "text", "array<double>")
    num_features = len(statistics([b""]))
    feature_matrix, targets, _ = collect_features(
        examples, features, num_features, max_training_rows
    )
    return fit_boosted_trees(feature_matrix, targets, boosting_params)


def quality_score(text: ColumnOrName, model: GradientBoostedTrees) -> Column:
    """Return the probability that a text is high quality.

    The model is only a few kilobytes, so it is shipped in the task closure.
    """
    return map_text_batches(
        lambda texts: pa.array(model.probabilities(_extract_features(texts))),
        text,
        "double",
    )


def score_quality(
    docs: DataFrame,
    model: GradientBoostedTrees,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id`` and the quality ``score`` of its full text, from 0 to 1.

    Null and empty texts are scored with all features set to zero. Duplicate rows are preserved,
    and empty input gives an empty result. No shuffle is required.
    """
    score = quality_score("text", model).alias("score")
    return select_id_and_text(docs, id_col, text_col).select("doc_id", score)


def drop_low_quality(
    docs: DataFrame,
    model: GradientBoostedTrees,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Keep the rows whose quality score (see ``score_quality``) is at least ``threshold``."""
    return docs.filter(quality_score(text_col, model) >= threshold)


def _extract_features(texts: list[bytes]) -> np.ndarray:
    return np.column_stack(list(statistics(texts).values()))
