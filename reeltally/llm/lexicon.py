"""A lexicon of words and stems that predict the positive class, learned from labelled texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count_if,
    greatest,
    lit,
    pmod,
    sqrt,
    xxhash64,
)

from reeltally.llm.batches import iter_batch_slices, to_utf8_bytes
from reeltally.llm.characters import (
    DIGIT,
    LETTER,
    RollingHash,
    TextBatch,
    distinct_per_text,
)

# Each text is assigned to one fold, and each fold has a lexicon trained on all the other folds.
NUM_FOLDS = 5
STEM_LENGTHS = (4, 6)
MAX_TERMS = 100_000
# Minimum strength to keep a term, where 0 is the class's base rate and 1 is perfect precision.
MIN_STRENGTH = 0.25

# Characters substituted for letters in obfuscated (leetspeak) words, and the letters they replace.
_LOOKALIKES = "013457@$*"
_LETTERS_MEANT = "oieastas*"
# The z-score for the confidence interval of a term's precision.
_WILSON_Z_SCORE = 2.0
_PREFILTER_BITS = 20


class HashedWords:
    """Hashes of the words in a batch and their stems, after lowercasing and deobfuscation."""

    def __init__(self, batch: TextBatch):
        lowered = batch.lowered()
        replacements = np.zeros(129, np.uint8)
        replacements[list(_LOOKALIKES.encode())] = list(_LETTERS_MEANT.encode())
        lookalikes = np.flatnonzero(replacements.take(batch.codes, mode="clip"))
        lowered[lookalikes] = replacements[batch.codes[lookalikes]]
        in_word = batch.is_kind(LETTER | DIGIT)
        in_word[lookalikes] = True
        self.starts, self.stops, self.texts = batch.runs(in_word)
        hasher = RollingHash(lowered)
        self.hashes = hasher.of(self.starts, self.stops)
        stem_stops = (
            np.minimum(self.stops, self.starts + length) for length in STEM_LENGTHS
        )
        self.terms = [
            self.hashes,
            *(hasher.of(self.starts, stops) for stops in stem_stops),
        ]
        letter_adjacent = lookalikes[
            (batch.kinds[lookalikes - 1] | batch.kinds[lookalikes + 1]) & LETTER != 0
        ]
        self.is_disguised = np.zeros(len(self.starts), bool)
        self.is_disguised[
            np.searchsorted(self.stops, letter_adjacent, side="right")
        ] = True


class Lexicon(NamedTuple):
    """Sorted ``terms`` with a ``strengths`` row per held-out fold and a final row for all data."""

    terms: np.ndarray
    strengths: np.ndarray

    def strength(self, hashes: np.ndarray, held_out_folds: np.ndarray) -> np.ndarray:
        """Look up each word's strength, from 0 to 1, estimated without its held-out fold."""
        prefilter = np.zeros(2**_PREFILTER_BITS, bool)
        prefilter[self.terms >> (64 - _PREFILTER_BITS)] = True
        candidates = np.flatnonzero(
            prefilter[(hashes >> (64 - _PREFILTER_BITS)).view(np.int64)]
        )
        term_indices = np.searchsorted(self.terms, hashes[candidates], side="right") - 1
        is_match = self.terms[term_indices] == hashes[candidates]
        strengths = np.zeros(len(hashes))
        strengths[candidates[is_match]] = self.strengths[
            held_out_folds[candidates[is_match]], term_indices[is_match]
        ]
        return strengths


def assign_fold(text_col: str) -> Column:
    """Assign a fold by hashing the text, so duplicates share a fold."""
    return pmod(xxhash64(text_col), lit(NUM_FOLDS))


def learn_lexicon(examples: DataFrame) -> Lexicon:
    """Learn up to ``MAX_TERMS`` words and stems that best predict ``label`` 1 for a ``text``.

    A term's strength is based on the lower confidence bound of the positive rate among texts that
    contain it, so rare terms score low. Scoring the same texts a term was counted in would
    overestimate its strength (target leakage), so out-of-fold strengths are also computed.
    """

    def extract_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                words = HashedWords(TextBatch(batch["text"][batch_slice].to_pylist()))
                text_indices = np.tile(words.texts, len(words.terms))
                text_indices, terms = distinct_per_text(
                    text_indices, np.concatenate(words.terms)
                )
                term_rows = (
                    batch[batch_slice].select(["fold", "label"]).take(text_indices)
                )
                yield term_rows.append_column("term", pa.array(terms.view(np.int64)))

    base_rate = examples.agg(avg("label")).first()[0] or 0.0
    texts = examples.select(
        assign_fold("text").alias("fold"), "label", to_utf8_bytes("text").alias("text")
    )
    occurrences = texts.mapInArrow(extract_terms, "fold bigint, label int, term bigint")
    training_filters = [
        col("fold") != held_out_fold for held_out_fold in range(NUM_FOLDS + 1)
    ]
    strengths = [
        _term_strength(
            count_if(is_training & (col("label") == 1)),
            count_if(is_training),
            base_rate,
        )
        for is_training in training_filters
    ]
    scored_terms = occurrences.groupBy("term").agg(array(*strengths).alias("strengths"))
    max_strength = array_max("strengths")
    table = (
        scored_terms.filter(max_strength >= MIN_STRENGTH)
        .orderBy(-max_strength, "term")
        .limit(MAX_TERMS)
        .toArrow()
    )
    terms = table["term"].to_numpy().view(np.uint64)
    matrix = (
        table["strengths"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FOLDS + 1)
    )
    order = np.argsort(terms)
    return Lexicon(terms[order], np.where(matrix >= MIN_STRENGTH, matrix, 0)[order].T)


def _term_strength(positives: Column, total: Column, base_rate: float) -> Column:
    """Return the Wilson lower bound of ``positives / total``, mapping [base_rate, 1] to [0, 1]."""
    std_dev = sqrt(
        positives * (total - positives) / greatest(total, lit(1))
        + _WILSON_Z_SCORE**2 / 4
    )
    lower_bound = (positives + _WILSON_Z_SCORE**2 / 2 - _WILSON_Z_SCORE * std_dev) / (
        total + _WILSON_Z_SCORE**2
    )
    return (lower_bound - base_rate) / max(1 - base_rate, 1e-9)
