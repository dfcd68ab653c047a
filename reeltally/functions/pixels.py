"""Validation for greyscale handwritten digit images and their labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, array_remove, lit, size

from reeltally.functions.columns import ColumnOrName, column

IMAGE_SIZE = 28
NUM_PIXELS = IMAGE_SIZE * IMAGE_SIZE
NUM_CLASSES = 10


def is_whole_image(pixels: ColumnOrName) -> Column:
    """Check that the array has exactly 784 pixels, all non-null. Never returns null."""
    pixels = column(pixels)
    sentinel = lit(-1).cast("smallint")
    # For an absent value, array_contains returns null exactly when the array contains a null.
    # This supports codegen, whereas exists() would interpret a lambda for every pixel.
    has_sentinel = array_contains(pixels, sentinel)
    null_probe = array_contains(array_remove(pixels, sentinel), sentinel)
    return size(pixels).eqNullSafe(NUM_PIXELS) & (
        has_sentinel.eqNullSafe(False) | null_probe.isNotNull()
    )


def is_digit(label: ColumnOrName) -> Column:
    """Check that the label is between 0 and 9 inclusive. Never returns null."""
    label = column(label)
    return label.isNotNull() & label.between(0, NUM_CLASSES - 1)
