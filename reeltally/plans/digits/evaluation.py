"""Evaluate digit classifiers from their raw class scores (logits)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, get, posexplode, when

from reeltally.functions.pixels import NUM_CLASSES, is_digit
from reeltally.functions.scores import (
    are_complete,
    log_normaliser,
    log_probability,
    top_class,
    top_score,
)
from reeltally.operators.skew import lookup_join
from reeltally.sources.tables import read_table


def _with_normaliser(scores: DataFrame) -> DataFrame:
    with_max_score = scores.withColumn("top", top_score("scores"))
    return with_max_score.withColumn(
        "normaliser", log_normaliser("scores", "top", NUM_CLASSES)
    )


def _with_labels(scores: DataFrame, images: DataFrame, how: str) -> DataFrame:
    labels = images.filter(is_digit("label")).select("image_id", "label")
    return lookup_join(scores, labels, ["image_id"], how)


def log_probabilities(scores: DataFrame) -> DataFrame:
    """Apply log-softmax to each row with ten finite scores, returning one ``log_prob`` per digit."""
    log_prob = log_probability("score", "top", "normaliser").alias("log_prob")
    return (
        _with_normaliser(scores.filter(are_complete("scores", NUM_CLASSES)))
        .select(
            "score_id",
            "top",
            "normaliser",
            posexplode("scores").alias("digit", "score"),
        )
        .select("score_id", "digit", log_prob)
    )


def model_losses(scores: DataFrame, images: DataFrame) -> DataFrame:
    """Compute each model's mean negative log-likelihood and accuracy against the image labels.

    Rows without ten finite scores or without a labelled image are counted as ``skipped``.
    """
    valid_scores = when(are_complete("scores", NUM_CLASSES), col("scores")).alias(
        "scores"
    )
    labelled = _with_labels(
        scores.select("model_id", "image_id", valid_scores), images, "left"
    )
    row_metrics = _with_normaliser(labelled).select(
        "model_id",
        (0 - log_probability(get("scores", "label"), "top", "normaliser")).alias(
            "loss"
        ),
        (top_class("scores") == col("label")).cast("int").alias("right"),
    )
    return row_metrics.groupBy("model_id").agg(
        count("right").alias("scored"),
        count_if(col("right").isNull()).alias("skipped"),
        avg("loss").alias("mean_loss"),
        avg("right").alias("accuracy"),
    )


def confusion_matrix(scores: DataFrame, images: DataFrame) -> DataFrame:
    """Build each model's confusion matrix, with raw counts and counts normalised by label and by
    prediction. On the diagonal, the normalised values are recall and precision.
    """
    predictions = scores.filter(are_complete("scores", NUM_CLASSES)).select(
        "model_id", "image_id", top_class("scores").alias("predicted")
    )
    grouped = _with_labels(predictions, images, "inner").groupBy(
        "model_id", "label", "predicted"
    )
    share_columns = {
        f"{axis}_share": col("cnt")
        / F.sum("cnt").over(Window.partitionBy("model_id", axis))
        for axis in ("label", "predicted")
    }
    return grouped.agg(count("*").alias("cnt")).withColumns(share_columns)


def score_log_softmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw scores in ``class_scores`` to log-probabilities."""
    return log_probabilities(read_table(spark, data_dir, "class_scores"))


def score_model_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loss and accuracy of each model in ``class_scores``."""
    scores = read_table(spark, data_dir, "class_scores")
    return model_losses(scores, read_table(spark, data_dir, "digit_images"))


def score_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix for each model in ``class_scores``."""
    scores = read_table(spark, data_dir, "class_scores")
    return confusion_matrix(scores, read_table(spark, data_dir, "digit_images"))
