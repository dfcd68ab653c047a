"""Toxicity scoring using gradient-boosted trees over dense features, with isotonic calibration."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from reeltally.llm.batches import (
    iter_batch_slices,
    to_list_array,
    map_text_batches,
    to_utf8_bytes,
)
from reeltally.llm.boosting import (
    BoostingParams,
    IsotonicCalibrator,
    GradientBoostedTrees,
    fit_boosted_trees,
    fit_isotonic,
)
from reeltally.llm.characters import (
    CAPITAL,
    LETTER,
    PUNCTUATION,
    SYMBOL,
    TextBatch,
    safe_ratio,
)
from reeltally.llm.documents import select_id_and_text
from reeltally.llm.examples import (
    MAX_TRAINING_ROWS,
    collect_features,
    sample_labelled_texts,
)
from reeltally.llm.lexicon import (
    NUM_FOLDS,
    Lexicon,
    HashedWords,
    assign_fold,
    learn_lexicon,
)
from reeltally.operators.skew import ensure_parallelism
from reeltally.sources.scratch import materialise

# Common English insults and profanity; the lexicon for other languages is learned from labels.
INSULTS = tuple(
    "asshole bastard bitch crap dumb fool fuck fucking idiot idiots imbecile jerk loser moron "
    "scum shit stupid".split()
)
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = tuple(
    "you your yours yourself du dich dir dein deine tu toi vous votre tú usted ustedes".split()
)

# A term within this many words of a second-person pronoun is treated as targeting the reader.
PROXIMITY_WINDOW_WORDS = 5
# Minimum strength for a learned term to count towards each density feature.
_STRENGTH_TIERS = {"weak": 0.25, "fair": 0.45, "strong": 0.65, "sure": 0.85}
_DEFAULT_BOOSTING_PARAMS = BoostingParams(trees=60, depth=3, bins=64)


class FeatureExtractor(NamedTuple):
    """Extracts text features using a learned lexicon and hashed lists of insults and pronouns."""

    lexicon: Lexicon
    insults: np.ndarray
    pronouns: np.ndarray

    def named(
        self, texts: list[bytes], held_out_fold: np.ndarray | int = NUM_FOLDS
    ) -> dict[str, np.ndarray]:
        """Return full-text features by name, excluding any ``held_out_fold`` from the lexicon."""
        batch = TextBatch(texts)
        words = HashedWords(batch)
        n_words = batch.total(words.texts)
        is_letter = batch.is_kind(LETTER)
        folds = np.broadcast_to(held_out_fold, len(texts))[words.texts]
        strength = np.max(
            [self.lexicon.strength(terms, folds) for terms in words.terms], axis=0
        )
        is_insult, is_pronoun = (
            np.isin(words.hashes, vocab) for vocab in (self.insults, self.pronouns)
        )
        is_hit = is_insult | (strength >= _STRENGTH_TIERS["fair"])
        proximity = _pronoun_proximity(words.texts, is_hit, is_pronoun)
        is_uppercase = (
            batch.kinds[words.starts + 1] & batch.kinds[words.stops - 1] & CAPITAL != 0
        )
        is_repeated = is_letter & (batch.codes == np.roll(batch.codes, 1))

        def density(mask: np.ndarray) -> np.ndarray:
            return safe_ratio(batch.total(words.texts[mask]), n_words)

        return {
            "listed_density": density(is_insult),
            **{
                f"{tier}_density": density(strength >= threshold)
                for tier, threshold in _STRENGTH_TIERS.items()
            },
            "hit_density": density(is_hit),
            "weighted_density": safe_ratio(
                batch.total(words.texts, (strength**2) ** 2), n_words
            ),
            "strongest_term": batch.highest(words.texts, strength),
            "distinct_hits": batch.total(
                batch.tally(words.texts[is_hit], words.hashes[is_hit])[0]
            ),
            "second_person_density": density(is_pronoun),
            "aimed_density": density(proximity >= 1 / PROXIMITY_WINDOW_WORDS),
            "second_person_proximity": batch.highest(words.texts, proximity),
            "capitals": safe_ratio(
                batch.count(batch.is_kind(CAPITAL)), batch.count(is_letter)
            ),
            "shouted_words": density(is_uppercase),
            "exclamations": safe_ratio(batch.count(batch.codes == ord("!")), n_words),
            "punctuation": safe_ratio(
                batch.count(batch.is_kind(PUNCTUATION | SYMBOL)), n_words
            ),
            "disguised_words": density(words.is_disguised),
            "disguised_hits": density(words.is_disguised & is_hit),
            "stretched_letters": safe_ratio(
                batch.count(is_repeated & np.roll(is_repeated, 1)), n_words
            ),
            "words": n_words,
        }

    def rows(
        self, texts: list[bytes], held_out_fold: np.ndarray | int = NUM_FOLDS
    ) -> np.ndarray:
        """Return the ``named`` features as a matrix with one row per text."""
        return np.column_stack(list(self.named(texts, held_out_fold).values()))


class ToxicityModel(NamedTuple):
    """Feature extractor, trees and calibrator; the lexicon size cap keeps them to a few MB."""

    features: FeatureExtractor
    forest: GradientBoostedTrees
    calibration: IsotonicCalibrator

    def scores(self, texts: list[bytes]) -> pa.Array:
        """Return the calibrated probability that each text is toxic."""
        return pa.array(
            self.calibration(self.forest.probabilities(self.features.rows(texts)))
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    insults: Iterable[str] = INSULTS,
    max_training_rows: int = MAX_TRAINING_ROWS,
    boosting_params: BoostingParams = _DEFAULT_BOOSTING_PARAMS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a model on a sample of at most ``max_training_rows`` labelled documents.

    The lexicon and features are computed in Spark, and only those are collected to the driver. To
    avoid target leakage, the trees are trained on out-of-fold lexicon features and the calibrator
    on out-of-fold predictions. See ``sample_labelled_texts`` for how irregular labels and
    duplicates are handled. Without usable labels, every document scores zero.
    """
    examples = sample_labelled_texts(
        docs, labels, label_col, max_training_rows, id_col, text_col
    )
    examples = ensure_parallelism(materialise(examples, "examples"))
    extractor = FeatureExtractor(
        learn_lexicon(examples), _hashes(insults), _hashes(SECOND_PERSON_PRONOUNS)
    )
    num_features = len(extractor.named([b""]))

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array, folds: pa.Array) -> pa.Array:
        batches = (
            (texts[row_slice].to_pylist(), folds[row_slice].to_numpy())
            for row_slice in iter_batch_slices(texts)
        )
        matrix = np.concatenate([extractor.rows(*batch) for batch in batches])
        return to_list_array(matrix.ravel(), [num_features] * len(matrix))

    features_col = extract_features(to_utf8_bytes("text"), assign_fold("text"))
    features, targets, text_hashes = collect_features(
        examples, features_col, num_features, max_training_rows
    )
    out_of_fold_scores = np.zeros(len(features))
    for fold in range(NUM_FOLDS):
        held_out = text_hashes % NUM_FOLDS == fold
        fold_model = fit_boosted_trees(
            features[~held_out], targets[~held_out], boosting_params
        )
        out_of_fold_scores[held_out] = fold_model.probabilities(features[held_out])
    final_model = fit_boosted_trees(features, targets, boosting_params)
    return ToxicityModel(
        extractor, final_model, fit_isotonic(out_of_fold_scores, targets)
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id`` and a toxicity ``score`` from 0 to 1 for its full text.

    Null and empty texts are scored with all features set to zero. Duplicate rows are preserved, and
    empty input yields empty output. No shuffle is required.
    """
    score = map_text_batches(model.scores, "text", "double").alias("score")
    return select_id_and_text(docs, id_col, text_col).select("doc_id", score)


def _hashes(words: Iterable[str]) -> np.ndarray:
    return HashedWords(TextBatch([" ".join(words).encode()])).hashes


def _pronoun_proximity(
    text_indices: np.ndarray, is_hit: np.ndarray, is_pronoun: np.ndarray
) -> np.ndarray:
    """Return each hit's inverse word distance to the nearest pronoun in its text, else zero."""
    proximity = np.zeros(len(text_indices))
    hits = np.flatnonzero(is_hit)
    pronouns = np.flatnonzero(is_pronoun)
    for offset in (-1, 0) if len(pronouns) else ():
        nearest = pronouns.take(np.searchsorted(pronouns, hits) + offset, mode="clip")
        inverse_distance = (text_indices[nearest] == text_indices[hits]) / np.maximum(
            abs(nearest - hits), 1
        )
        proximity[hits] = np.maximum(proximity[hits], inverse_distance)
    return proximity
