"""Distributed training with parameter averaging (McDonald, Hall and Mann, 2010).

Each epoch, Spark reshuffles the images into balanced shards, one per worker. Each worker is a task
that runs mini-batch Adam on its shard, and the results are averaged. Workers synchronise once per
epoch regardless of dataset size, so use more workers for larger inputs. Models with different
learning rates can be trained in the same passes, on the same batches.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from reeltally.learning.adam import Adam
from reeltally.learning.inputs import inputs_of, labels_of
from reeltally.learning.lockstep import Schedule
from reeltally.learning.network import Network, tally
from reeltally.learning.progress import TrainedModel
from reeltally.learning.tasks import Batches, blocks, full_blocks, sum_over_tasks
from reeltally.operators.sharding import deal_into_shards
from reeltally.reporting import log
from reeltally.sources.scratch import cached


def train_with_parameter_averaging(
    train_images: DataFrame,
    network: Network,
    schedule: Schedule,
    rates: Sequence[float] = (),
) -> list[TrainedModel]:
    """Train one model per learning rate in ``rates``, defaulting to the schedule's rate.

    Results depend only on the images and the schedule, not on storage layout or cluster size.
    Each model's history records the ``epoch``, number of ``images``, mean training ``loss`` and
    elapsed ``seconds``. Returns an empty list if there are no images.
    """
    rates = rates or [schedule.learning_rate]
    initial_state = Adam.starting_at(network.random_parameters(schedule.seed)).state
    states, histories = np.stack([initial_state] * len(rates)), [[] for _ in rates]
    with cached(train_images.select("image_id", "label", "pixels")) as images:
        count = images.count()
        if count == 0:
            return []
        for epoch in range(1, schedule.epochs + 1):
            start_time = time.perf_counter()
            train_shard = partial(
                _train_local_epoch, network, schedule, rates, epoch, count
            )
            shards = _partition_by_worker(images, schedule, epoch)
            sums = sum_over_tasks(
                shards, schedule.workers, train_shard, states, states.dtype
            )
            states = sums[: states.size].reshape(states.shape) / min(
                schedule.workers, count
            )
            seconds = time.perf_counter() - start_time
            for rate, history, loss in zip(
                rates, histories, sums[states.size :].tolist()
            ):
                history.append(
                    {"epoch": epoch, "images": count, "loss": loss, "seconds": seconds}
                )
                log.info("Rate %g, epoch %d: training loss %.4f", rate, epoch, loss)
            log.info("Epoch %d of %d took %.2f s", epoch, schedule.epochs, seconds)
    log.info(
        "Trained for %.2f s in total",
        sum(metrics["seconds"] for metrics in histories[0]),
    )
    return [
        TrainedModel(Adam(state).parameters, entries)
        for state, entries in zip(states, histories)
    ]


def _partition_by_worker(
    images: DataFrame, schedule: Schedule, epoch: int
) -> DataFrame:
    """Shard the epoch's images into one partition per worker, sorted by slot."""
    assignments = deal_into_shards(
        images, "image_id", schedule.workers, [epoch], schedule.seed
    )
    shards = assignments.filter("NOT padding").repartitionById(
        schedule.workers, "shard"
    )
    return shards.sortWithinPartitions("slot").select("shard", "label", "pixels")


def _train_local_epoch(
    network: Network,
    schedule: Schedule,
    rates: Sequence[float],
    epoch: int,
    count: int,
    batches: Batches,
    shared: np.ndarray,
) -> np.ndarray:
    """Train one epoch on a shard; return optimiser states and partial mean losses (zeros if empty)."""
    local_states = shared.copy()
    losses = np.zeros(len(rates))
    steps_per_epoch = schedule.steps_per_epoch(count)
    optimisers = [Adam(state, (epoch - 1) * steps_per_epoch) for state in local_states]
    for batch in full_blocks(batches, schedule.batch_size):
        for model_index, (optimiser, rate) in enumerate(zip(optimisers, rates)):
            rng = np.random.default_rng(
                [schedule.seed, optimiser.steps, batch["shard"][0].as_py()]
            )
            gradient = np.zeros_like(optimiser.parameters)
            for block in blocks([batch], network.block):
                inputs = inputs_of(block, local_states.dtype)
                labels = labels_of(block)
                scores = network.add_gradient(
                    gradient, optimiser.parameters, inputs, labels, rng
                )
                losses[model_index] += tally(scores, labels)[1]
            optimiser.step(
                gradient / len(batch),
                rate * min(1.0, (optimiser.steps + 1) / steps_per_epoch),
            )
    has_updates = optimisers[0].steps > (epoch - 1) * steps_per_epoch
    return np.concatenate(
        [local_states.ravel() * has_updates, losses / count], dtype=local_states.dtype
    )
