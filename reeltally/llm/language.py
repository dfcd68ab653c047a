"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reeltally.functions.columns import column
from reeltally.llm.batches import (
    iter_batch_slices,
    map_text_batches,
    cache_per_worker,
    to_utf8_bytes,
)
from reeltally.llm.characters import LETTER, TextBatch
from reeltally.llm.documents import select_id_and_text
from reeltally.operators.skew import ensure_parallelism
from reeltally.sources.scratch import materialise

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 17
SMOOTHING = 0.1
# Cap on the log-probabilities (languages times buckets) that are collected and broadcast: 128 MB.
MAX_WEIGHTS = 2**25

# Fibonacci hashing: an odd multiplier near 2**32 / golden ratio mixes the product's high bits well.
_HASH_MULTIPLIER = 0x9E3779B1


class LanguageModel(NamedTuple):
    """A log-prior and a row of log-probabilities for each of the sorted ``languages``."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    longest_gram: int

    def predict(self, texts: list[bytes]) -> pa.StructArray:
        """Return the most likely language of each text and its posterior probability."""
        labels = np.array([*self.languages, UNDETERMINED], object)
        predictions = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        if self.languages:
            text_indices, log_likelihoods = self._evidence(TextBatch(texts))
            predictions[text_indices] = log_likelihoods.argmax(axis=0)
            scores[text_indices] = 1 / np.exp(
                log_likelihoods - log_likelihoods.max(axis=0)
            ).sum(axis=0)
        fields = [pa.array(labels[predictions], pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

    def _evidence(self, batch: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of texts with letters and their joint log-likelihood per language."""
        bucket_bits = self.log_probabilities.shape[1].bit_length() - 1
        text_indices, buckets = _hash_char_ngrams(batch, self.longest_gram, bucket_bits)
        key_type = np.min_scalar_type(batch.size << bucket_bits)
        keys, counts = np.unique(
            text_indices.astype(key_type) << bucket_bits | buckets, return_counts=True
        )
        rows = (keys >> bucket_bits).astype(np.int64)
        columns = (keys & (2**bucket_bits - 1)).astype(np.int64)
        row_starts, counts = np.flatnonzero(np.diff(rows, prepend=-1)), counts.astype(
            np.float64
        )
        sums = [
            np.add.reduceat(log_probs[columns] * counts, row_starts)
            for log_probs in self.log_probabilities
        ]
        return rows[row_starts], np.array(sums) + self.log_priors[:, None]


def fit_language_model(
    docs: DataFrame,
    max_ngram_length: int = MAX_NGRAM_LENGTH,
    bucket_bits: int = BUCKET_BITS,
    smoothing: float = SMOOTHING,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit the model on all rows with a language and at least one letter, including duplicates.

    N-grams of up to ``max_ngram_length`` characters are extracted from the lowercased text, with
    each run of non-letters collapsed to one space. Counts are pre-aggregated per task, so a task
    shuffles at most one row for each of a language's ``2 ** bucket_bits`` buckets, regardless of
    its row count. With no usable rows, the model has no languages. Raises ValueError if there are
    too many languages to fit in ``MAX_WEIGHTS``.
    """
    if max_ngram_length < 1 or not 1 <= bucket_bits <= 25 or smoothing <= 0:
        raise ValueError(
            "need n-grams of 1 or more, 1 to 25 bucket bits and a positive smoothing"
        )
    num_buckets = 2**bucket_bits

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra cell after a language's buckets holds its document count.
        totals = defaultdict(lambda: np.zeros(num_buckets + 1, np.int64))
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for batch_slice in iter_batch_slices(texts):
                    text_batch = TextBatch(texts[batch_slice].to_pylist())
                    _, buckets = _hash_char_ngrams(
                        text_batch, max_ngram_length, bucket_bits
                    )
                    totals[lang][:-1] += np.bincount(buckets, minlength=num_buckets)
                    totals[lang][-1] += np.count_nonzero(
                        text_batch.count(text_batch.is_kind(LETTER))
                    )
                if len(totals) * num_buckets > MAX_WEIGHTS // 4:
                    yield from _flush_counts(totals)
        yield from _flush_counts(totals)

    labelled = docs.select(
        column(lang_col).cast("string"), to_utf8_bytes(text_col)
    ).toDF("lang", "text")
    partial_counts = ensure_parallelism(labelled.dropna()).mapInArrow(
        count_ngrams, "lang string, cell bigint, n bigint"
    )
    counts = materialise(
        partial_counts.groupBy("lang", "cell").agg(F.sum("n").alias("n")), "n-grams"
    )
    max_languages = MAX_WEIGHTS // num_buckets
    languages = sorted(
        row.lang
        for row in counts.filter(col("cell") == num_buckets).take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages need fewer than {bucket_bits} bucket bits"
        )

    table = counts.toArrow()
    matrix = np.zeros((len(languages), num_buckets + 1), np.float32)
    lang_indices = pc.index_in(
        table["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    matrix[lang_indices, table["cell"].to_numpy()] = table["n"].to_numpy()
    doc_counts = matrix[:, -1]
    ngram_counts = matrix[:, :-1] + np.float32(smoothing)
    log_probabilities = np.log(ngram_counts / ngram_counts.sum(axis=1, keepdims=True))
    log_priors = np.log(doc_counts / doc_counts.sum())
    return LanguageModel(languages, log_priors, log_probabilities, max_ngram_length)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, its full text's ``lang_pred`` and the probability as ``score``.

    Null texts and texts without letters get ``und`` and a score of zero, as do all texts if the
    model has no languages. Ties go to the first language in sorted order. Duplicate rows are
    preserved, and empty input gives an empty result. No shuffle is required.
    """
    get_model = cache_per_worker(docs.sparkSession, LanguageModel, *model)
    prediction = map_text_batches(
        lambda texts: get_model().predict(texts),
        "text",
        "struct<lang_pred: string, score: double>",
    )
    predictions = select_id_and_text(docs, id_col, text_col).select(
        "doc_id", prediction.alias("found")
    )
    return predictions.select("doc_id", "found.*")


def _hash_char_ngrams(
    batch: TextBatch, max_ngram_length: int, bucket_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every n-gram in the batch."""
    is_letter = batch.is_kind(LETTER)
    keep_mask = is_letter | np.roll(is_letter, 1)
    codes = np.where(is_letter, batch.lowered(), np.uint32(ord(" ")))[keep_mask]
    char_to_text = np.repeat(
        np.arange(batch.size, dtype=np.uint32), batch.count(keep_mask)
    )
    text_indices = []
    buckets = []
    hashes = np.zeros(len(codes), np.uint32)
    for offset in range(max_ngram_length):
        last_codes = codes[offset:]
        hashes = (hashes[: len(last_codes)] + last_codes) * np.uint32(_HASH_MULTIPLIER)
        in_same_text = char_to_text[offset:] == char_to_text[: len(last_codes)]
        text_indices.append(char_to_text[offset:][in_same_text])
        buckets.append(hashes[in_same_text] >> (32 - bucket_bits))
    return np.concatenate(text_indices), np.concatenate(buckets)


def _flush_counts(totals: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    while totals:
        lang, counts = totals.popitem()
        cells = np.flatnonzero(counts)
        yield pa.record_batch(
            {"lang": pa.repeat(lang, len(cells)), "cell": cells, "n": counts[cells]}
        )
