"""Read digit images in IDX format, stored as pairs of an image file and a label file.

An image file contains the big-endian 32-bit integers 2051, n, 28 and 28, then 784 bytes per image.
A label file contains 2049 and n, then one byte per image. A DataFrame of pairs has the columns
``file_id``, ``split_name``, ``image_bytes`` and ``label_bytes``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    length,
    lit,
    regexp_replace,
    substr,
    substring,
    when,
    xxhash64,
)

from reeltally.functions.pixels import NUM_PIXELS, IMAGE_SIZE, is_digit
from reeltally.session import get_shuffle_partitions

# Magic number and header length in bytes for each file type.
IMAGE_MAGIC, IMAGE_HEADER = 2051, 16
LABEL_MAGIC, LABEL_HEADER = 2049, 8

# Larger pairs are split into chunks of this many images so they can be decoded in parallel.
IMAGES_PER_CHUNK = 2048

_CHUNK_SCHEMA = (
    "file_id bigint, split_name string, first_no int, greys binary, labels binary"
)
_IMAGE_SCHEMA = (
    "file_id bigint, split_name string, image_no int, label int, pixels array<smallint>"
)


def read_idx_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pair up the files ``<name>-images-idx3-ubyte`` and ``<name>-labels-idx1-ubyte`` in a folder.

    The split is 'train' if the name says so, else 'test'; ``file_id`` is a hash of the name. The
    image files are shuffled only if the label files are too large for Spark to broadcast.
    """

    def read_files(suffix: str, content_column: str) -> DataFrame:
        files = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", f"*{suffix}")
            .load(folder)
        )
        name = regexp_replace("_metadata.file_name", rf"{suffix}\z", "")
        return files.select(name.alias("name"), col("content").alias(content_column))

    images = read_files("-images-idx3-ubyte", "image_bytes")
    labels = read_files("-labels-idx1-ubyte", "label_bytes")
    # Unlike a full outer join, the anti join and the left join can both be broadcast joins.
    unmatched_labels = labels.join(images, "name", "left_anti")
    pairs = images.join(labels, "name", "left").unionByName(
        unmatched_labels, allowMissingColumns=True
    )
    return pairs.select(
        xxhash64("name").alias("file_id"),
        when(col("name").contains("train"), "train")
        .otherwise("test")
        .alias("split_name"),
        "image_bytes",
        "label_bytes",
    )


def _header_integer(content_column: str, position: int) -> Column:
    return conv(F.hex(substring(content_column, 4 * position + 1, 4)), 16, 10).try_cast(
        "bigint"
    )


def declared_image_count() -> Column:
    """Return the image count declared in the header of a pair's image file."""
    return _header_integer("image_bytes", 1)


def validation_error() -> Column:
    """Return a pair's first validation error, or null if it is valid."""
    image_length = length("image_bytes")
    label_length = length("label_bytes")
    count = declared_image_count()
    height = _header_integer("image_bytes", 2)
    width = _header_integer("image_bytes", 3)
    return (
        when(image_length.isNull() | label_length.isNull(), "missing_file")
        .when(
            (image_length < IMAGE_HEADER) | (label_length < LABEL_HEADER),
            "short_header",
        )
        .when(_header_integer("image_bytes", 0) != IMAGE_MAGIC, "not_an_image_file")
        .when(_header_integer("label_bytes", 0) != LABEL_MAGIC, "not_a_label_file")
        .when((height != IMAGE_SIZE) | (width != IMAGE_SIZE), "wrong_image_size")
        .when(_header_integer("label_bytes", 1) != count, "unequal_counts")
        .when(
            image_length != IMAGE_HEADER + NUM_PIXELS * count, "wrong_image_file_length"
        )
        .when(label_length != LABEL_HEADER + count, "wrong_label_file_length")
    )


def decode(
    valid_pairs: DataFrame, images_per_chunk: int | None = IMAGES_PER_CHUNK
) -> DataFrame:
    """Decode pairs into one row per image, numbered from 0 per file; non-digit labels become null.

    Only pairs with more than ``images_per_chunk`` images are shuffled. If there are no such pairs,
    pass None to skip the scan for them.
    """

    def split_into_chunks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                for start in range(0, len(pair["labels"]), images_per_chunk):
                    end = start + images_per_chunk
                    pixels = pair["greys"][start * NUM_PIXELS : end * NUM_PIXELS]
                    labels = pair["labels"]
                    chunk = {
                        **pair,
                        "first_no": start,
                        "greys": pixels,
                        "labels": labels[start:end],
                    }
                    yield pa.RecordBatch.from_pylist([chunk], batch.schema)

    def decode_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["labels"].to_pylist()
            counts = np.array([len(chunk_labels) for chunk_labels in labels], np.int32)
            chunk_indices = np.repeat(np.arange(len(counts)), counts)
            shift = batch["first_no"].to_numpy() - (
                counts.cumsum(dtype=np.int32) - counts
            )
            pixels = np.frombuffer(b"".join(batch["greys"].to_pylist()), np.uint8)
            offsets = np.arange(len(chunk_indices) + 1, dtype=np.int32) * NUM_PIXELS
            yield pa.record_batch(
                {
                    "file_id": batch["file_id"].take(chunk_indices),
                    "split_name": batch["split_name"].take(chunk_indices),
                    "image_no": np.arange(len(chunk_indices), dtype=np.int32)
                    + shift[chunk_indices],
                    "label": np.frombuffer(b"".join(labels), np.uint8).astype(np.int32),
                    "pixels": pa.ListArray.from_arrays(
                        offsets, pixels.astype(np.int16)
                    ),
                }
            )

    chunks = valid_pairs.select(
        "file_id",
        "split_name",
        lit(0).alias("first_no"),
        substr("image_bytes", lit(IMAGE_HEADER + 1)).alias("greys"),
        substr("label_bytes", lit(LABEL_HEADER + 1)).alias("labels"),
    )
    if images_per_chunk is not None:
        is_large = length("labels") > images_per_chunk
        # An explicit partition count stops Spark from coalescing the highly compressed chunks.
        num_partitions = get_shuffle_partitions(valid_pairs.sparkSession)
        large_pair_chunks = chunks.filter(is_large).mapInArrow(
            split_into_chunks, _CHUNK_SCHEMA
        )
        large_pair_chunks = large_pair_chunks.repartition(
            num_partitions, "file_id", "first_no"
        )
        chunks = chunks.filter(~is_large).unionByName(large_pair_chunks)
    label = when(is_digit("label"), col("label")).alias("label")
    return chunks.mapInArrow(decode_chunks, _IMAGE_SCHEMA).select(
        "file_id", "image_no", "split_name", label, "pixels"
    )
