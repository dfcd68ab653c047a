"""Full-batch training: one optimiser step per epoch, using the gradient over all images.

Training is deterministic and all images are weighted equally, so the result does not depend on
the number of workers.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame

from reeltally.learning.inputs import inputs_of, labels_of
from reeltally.learning.network import Network, tally
from reeltally.learning.progress import Progress, TrainedModel
from reeltally.learning.scoring import Evaluation, evaluate
from reeltally.learning.tasks import Batches, blocks, sum_over_tasks
from reeltally.reporting import log
from reeltally.sources.scratch import cached


def mean_gradient(
    images: DataFrame, network: Network, parameters: np.ndarray
) -> tuple[np.ndarray | None, Evaluation]:
    """Return the mean loss gradient (None for empty input) and metrics for the labelled images."""

    def compute_partial_sums(batches: Batches, weights: np.ndarray) -> np.ndarray:
        gradient = np.zeros_like(weights)
        totals = np.zeros(3)
        for block in blocks(batches, network.block):
            labels = labels_of(block)
            scores = network.add_gradient(
                gradient, weights, inputs_of(block, weights.dtype), labels
            )
            totals += tally(scores, labels)
        return np.concatenate([gradient, totals])

    num_tasks = images.rdd.getNumPartitions()
    sums = (
        sum_over_tasks(images, num_tasks, compute_partial_sums, parameters, np.float64)
        if num_tasks
        else np.zeros(3)
    )
    count, total_loss, num_correct = sums[-3:].tolist()
    if count == 0:
        return None, Evaluation()
    return sums[:-3] / count, Evaluation(
        int(count), total_loss / count, num_correct / count
    )


def train_full_batch(
    images: DataFrame,
    network: Network,
    initial_parameters: np.ndarray,
    checkpoint_path: str,
    epochs: int = 5,
    learning_rate: float = 0.01,
) -> TrainedModel:
    """Train up to epoch ``epochs``, resuming from any checkpoint at ``checkpoint_path``.

    The history records ``loss`` and ``accuracy`` after each ``epoch``, where epoch 0 is the initial
    model. It is empty if there are no images.
    """
    settings = {
        "net": network.name,
        "learning_rate": learning_rate,
        "start": zlib.crc32(initial_parameters),
    }
    progress = Progress.resume(
        images.sparkSession, checkpoint_path, settings, initial_parameters
    )
    optimiser = progress.optimiser

    def log_metrics(evaluation: Evaluation) -> dict:
        metrics = {
            "epoch": optimiser.steps,
            "loss": evaluation.loss,
            "accuracy": evaluation.accuracy,
        }
        log.info("Epoch %(epoch)d: loss %(loss).4f, accuracy %(accuracy).4f", metrics)
        return metrics

    with cached(images.select("label", "pixels")) as examples:
        while optimiser.steps < epochs:
            gradient, pre_step_eval = mean_gradient(
                examples, network, optimiser.parameters
            )
            if gradient is None:
                return TrainedModel(optimiser.parameters, [])
            metrics = log_metrics(pre_step_eval)
            optimiser.step(gradient, learning_rate)
            progress.finish_epoch(**metrics)
        (final_eval,) = evaluate(examples, network, [optimiser.parameters])
    history = [*progress.history, log_metrics(final_eval)] if final_eval.images else []
    return TrainedModel(optimiser.parameters, history)
