"""Double-precision batch inference on ``digit_images`` with the classifiers in ``net_weights``."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from reeltally.learning.network import CONVOLUTIONAL, DENSE, Network
from reeltally.learning.scoring import classify, hidden_features
from reeltally.learning.weights import load_parameters
from reeltally.operators.skew import ensure_parallelism
from reeltally.plans.digits.images import whole_images
from reeltally.sources.tables import read_table


def stored_parameters(
    spark: SparkSession, data_dir: str, network: Network
) -> np.ndarray:
    """Load the network's parameters from ``net_weights``; raise on missing units or wrong lengths."""
    return load_parameters(read_table(spark, data_dir, "net_weights"), network)


def score_images(
    images: DataFrame, network: Network, parameters: np.ndarray
) -> DataFrame:
    """Return the predicted digit, its probability and the loss for each complete image."""
    inputs = whole_images(images).select("image_id", "label", "pixels")
    predictions = classify(
        ensure_parallelism(inputs) if network is CONVOLUTIONAL else inputs,
        network,
        [parameters],
    )
    return predictions.select("image_id", "predicted", "confidence", "loss")


def digit_hidden_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dense classifier's 128 first-layer ReLU activations for each complete image."""
    images = whole_images(read_table(spark, data_dir, "digit_images")).select(
        "image_id", "pixels"
    )
    return hidden_features(images, DENSE, stored_parameters(spark, data_dir, DENSE))


def digit_dense_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each complete image with the two-layer dense classifier."""
    images = read_table(spark, data_dir, "digit_images")
    return score_images(images, DENSE, stored_parameters(spark, data_dir, DENSE))


def digit_cnn_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each complete image with the convolutional classifier."""
    images = read_table(spark, data_dir, "digit_images")
    return score_images(
        images, CONVOLUTIONAL, stored_parameters(spark, data_dir, CONVOLUTIONAL)
    )
