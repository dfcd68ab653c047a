"""Bounded sampling of labelled texts for classifier training."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, xxhash64

from reeltally.functions.columns import column
from reeltally.llm.documents import select_id_and_text
from reeltally.sources.scratch import materialise

MAX_TRAINING_ROWS = 40_000


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Sample up to ``max_rows`` labelled ids by hash and return distinct ``text`` with ``label``.

    Null ids and labels other than 0 and 1 are dropped. Duplicate texts are collapsed to one row
    with the majority label, or 1 on a tie. Only the sampled labels are broadcast.
    """
    label = column(label_col).try_cast("double")
    valid_labels = labels.select(
        column(id_col).cast("bigint").alias("doc_id"), label.alias("label")
    )
    valid_labels = valid_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    # Prefilter on the same hash to twice the sample size, so tasks don't each send a full sample.
    id_hash = xxhash64("doc_id")
    candidates = valid_labels.filter(
        id_hash / 2.0**64 + 0.5 <= (2 * max_rows + 100) / max(valid_labels.count(), 1)
    )
    sampled_labels = candidates.orderBy(id_hash, "label").limit(max_rows)
    joined = select_id_and_text(docs, id_col, text_col).join(
        broadcast(sampled_labels), "doc_id"
    )
    majority_label = (avg("label") >= 0.5).cast("int").alias("label")
    return joined.groupBy("text").agg(majority_label)


def collect_features(
    examples: DataFrame, features: Column, num_features: int, max_rows: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect features, labels and text hashes for up to ``max_rows`` examples, ordered by hash."""
    featurised = examples.select(
        features.alias("row"), "label", xxhash64("text").alias("hash")
    )
    table = (
        materialise(featurised, "features").orderBy("hash").limit(max_rows).toArrow()
    )
    feature_matrix = (
        table["row"].combine_chunks().flatten().to_numpy().reshape(-1, num_features)
    )
    return feature_matrix, table["label"].to_numpy(), table["hash"].to_numpy()
