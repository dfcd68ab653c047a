"""The dense classifier implemented as a Spark ML multilayer perceptron, trained with L-BFGS.

Images are partitioned evenly across tasks. Each task sends a full gradient per iteration, so once
all cores are in use, each task is assigned multiple blocks of images. Spark weights all blocks
equally, so partitions are split into evenly sized blocks to avoid overweighting a small remainder.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, col

from reeltally.functions.pixels import NUM_CLASSES, NUM_PIXELS
from reeltally.learning.inputs import standardised
from reeltally.operators.sharding import deal_into_shards
from reeltally.reporting import log
from reeltally.session import get_parallelism

LAYERS = [NUM_PIXELS, 128, NUM_CLASSES]
# Images per task, processed as a single block, while idle cores are available.
IMAGES_PER_TASK = 1024
# This many blocks occupy about 200 MB in Spark's cache.
MAX_BLOCKS_PER_TASK = 32
# Up to this many blocks always get one task each, so small inputs partition the same on any cluster.
_FEW_BLOCKS = 8


def plan_tasks_and_blocks(num_images: int, parallelism: int) -> tuple[int, int]:
    """Return the task count and images per block, given ``parallelism`` concurrent task slots."""
    num_blocks = math.ceil(num_images / IMAGES_PER_TASK)
    parallelism = max(parallelism, _FEW_BLOCKS)
    if num_blocks <= parallelism:
        return num_blocks, IMAGES_PER_TASK
    num_tasks = parallelism * math.ceil(
        num_blocks / (parallelism * MAX_BLOCKS_PER_TASK)
    )
    partition_size = math.ceil(num_images / num_tasks)
    block_sizes = range(IMAGES_PER_TASK, IMAGES_PER_TASK // 2, -1)
    return num_tasks, min(block_sizes, key=lambda size: -partition_size % size)


def fit_perceptron(
    train_images: DataFrame, seed: int = 0
) -> MultilayerPerceptronClassificationModel | None:
    """Fit a model on all labelled images and log its loss history; return None for empty input."""
    num_tasks, block_size = plan_tasks_and_blocks(
        train_images.count(), get_parallelism(train_images.sparkSession)
    )
    if num_tasks == 0:
        return None
    images = train_images.select("image_id", "label", "pixels")
    assignments = deal_into_shards(images, "image_id", num_tasks, [1], seed).filter(
        "NOT padding"
    )
    shards = assignments.repartitionById(num_tasks, "shard").sortWithinPartitions(
        "slot"
    )
    classifier = MultilayerPerceptronClassifier(
        layers=LAYERS, blockSize=block_size, seed=seed
    )
    model = classifier.fit(shards.select("label", _features()))
    for iteration, loss in enumerate(model.summary().objectiveHistory):
        log.info("Iteration %d: training loss %.4f", iteration, loss)
    return model


def predict_digits(
    images: DataFrame, model: MultilayerPerceptronClassificationModel
) -> DataFrame:
    """Return the ID, label, ``predicted`` digit and ``confidence`` per image; images must be complete."""
    return model.transform(images.select("image_id", "label", _features())).select(
        "image_id",
        "label",
        col("prediction").cast("int").alias("predicted"),
        array_max(vector_to_array("probability")).alias("confidence"),
    )


def _features() -> Column:
    return array_to_vector(standardised("pixels")).alias("features")
