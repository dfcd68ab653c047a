"""Locate and read tokenizer files from local disk or any storage Spark can access."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from reeltally.sources import folders


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path to ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"give the folder that holds {filename}, or set TOKENIZER_DIR")
    return folders.join(directory, filename)


def read_tokenizer_file(spark: SparkSession, path: str) -> bytes:
    """Read a file from local disk, or else through Spark. Executors do not need a local copy."""
    if os.path.isfile(path):
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.load(path, "binaryFile").select("content").first().content)
