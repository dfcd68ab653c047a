"""Store token ids as Parquet list columns, sorted by ``doc_id`` for selective reads.

A store is a directory with two Parquet tables. ``tokens`` has one row per document, with its
``ids``, token count and ``offset`` within its ``part`` (a single file). ``parts`` holds the global
start offset of each part. Because rows are sorted, readers can skip to a document using row group
statistics and page indexes. Counts and offsets can be read without scanning the ids.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    isnull,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)

from reeltally.functions.columns import column
from reeltally.llm.batches import (
    iter_batch_slices,
    to_list_array,
    cache_per_worker,
    to_utf8_bytes,
)
from reeltally.llm.encoders import TextEncoder, WordEncoder
from reeltally.llm.tokenizer_files import read_tokenizer_file
from reeltally.session import default_settings
from reeltally.sources import folders

_TOKENS_SCHEMA = (
    "doc_id bigint, offset bigint, n_tokens bigint, ids array<int>, part int"
)
_PARTS_SCHEMA = "part int, part_start bigint"

_MAX_BATCH_BYTES = 2**22
# The JVM and Python each buffer a full Arrow batch, even though it is processed a slice at a time.
_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(_MAX_BATCH_BYTES)
}


@dataclass(frozen=True)
class StorageOptions:
    """Parquet encoding (``dictionary`` or ``delta``), row group and page sizes, and compression."""

    encoding: str = "dictionary"
    row_group_bytes: int = 32 * 2**20
    page_bytes: int = 2**19
    page_rows: int = 256
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        """Return options for Spark's Parquet writer, which always writes page indexes."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"ids have a dictionary or a delta encoding, not {self.encoding!r}"
            )
        return {
            "compression": self.compression,
            # Parquet v2 delta-encodes integers when dictionary encoding is disabled.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            # Readers never filter pages by token id, so these statistics are not needed.
            "parquet.column.statistics.enabled#ids.list.element": False,
            "parquet.size.statistics.enabled": False,
        }


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_token_id: int,
    storage_options: StorageOptions = StorageOptions(),
    by_words: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize each text in full, append ``eos_token_id`` and write a new store at ``path``.

    The path must not already contain a store. No other special tokens are added. Null or empty text
    yields only the EOS token, duplicate rows are preserved, and empty input yields an empty store.
    Null document ids sort first, and ties are broken by text hash. Texts are shuffled once, by
    range partitioning, before encoding.

    Use ``by_words`` for tokenizers that discard whitespace and encode each word independently of
    other words and punctuation. It gives the same ids several times faster by encoding each word
    only once.
    """
    spark = docs.sparkSession
    tokens_path = folders.join(path, "tokens")
    tokenizer_json = read_tokenizer_file(spark, tokenizer_file).decode()
    if by_words and not TextEncoder(tokenizer_json).ignores_spacing():
        raise ValueError(
            f"{tokenizer_file} encodes white space, so it needs whole texts"
        )
    get_encoder = cache_per_worker(
        spark, WordEncoder if by_words else TextEncoder, tokenizer_json
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_offset = 0
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"], _MAX_BATCH_BYTES):
                ids, counts = get_encoder().encode(batch["text"][row_slice])
                ids = np.insert(ids, np.cumsum(counts), eos_token_id)
                counts = counts + 1
                offsets = next_offset + np.cumsum(counts) - counts
                next_offset = next_offset + len(ids)
                yield pa.record_batch(
                    [
                        batch["doc_id"][row_slice],
                        offsets,
                        counts,
                        to_list_array(ids, counts),
                    ],
                    ["doc_id", "offset", "n_tokens", "ids"],
                )

    texts = docs.select(column(id_col).cast("bigint"), to_utf8_bytes(text_col)).toDF(
        "doc_id", "text"
    )
    sort_keys = "doc_id", xxhash64("text")
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    encoded = sorted_texts.mapInArrow(
        encode_batches, _TOKENS_SCHEMA.removesuffix(", part int")
    )
    encoded = encoded.withColumn("part", spark_partition_id())
    with default_settings(spark, _ARROW_BATCH_CONF):
        encoded.write.options(**storage_options.options()).parquet(tokens_path)

    stored = spark.read.schema(_TOKENS_SCHEMA).parquet(tokens_path)
    sizes = (
        stored.groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
        .toArrow()
        .sort_by("part")
    )
    starts = pc.subtract(pc.cumulative_sum(sizes["size"]), sizes["size"])
    parts = spark.createDataFrame(
        pa.table({"part": sizes["part"], "part_start": starts}), _PARTS_SCHEMA
    )
    parts.coalesce(1).write.parquet(folders.join(path, "parts"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` and column pruning are pushed down to the scan. Only the parts table,
    which has one row per file, is broadcast.
    """
    tokens = spark.read.schema(_TOKENS_SCHEMA).parquet(folders.join(path, "tokens"))
    parts = spark.read.schema(_PARTS_SCHEMA).parquet(folders.join(path, "parts"))
    joined = tokens.join(broadcast(parts), "part")
    return joined.selectExpr(
        "doc_id", "part_start + offset AS start", "n_tokens", "ids"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens at offsets ``[start, stop)`` as rows of ``doc_id``, ``start`` and ``ids``.

    The metadata columns identify the overlapping documents, so only their pages are read.
    """
    doc_end = col("start") + col("n_tokens")
    overlap_start = greatest("start", lit(start))
    overlap_end = least(doc_end, lit(stop))
    overlapping = read_tokens(spark, path).filter(overlap_start < overlap_end)
    min_id, max_id = overlapping.agg(F.min("doc_id"), F.max("doc_id")).first()
    overlapping = overlapping.filter(
        col("doc_id").between(min_id, max_id) | isnull("doc_id")
    )
    sliced_ids = F.slice(
        "ids",
        (overlap_start - col("start") + 1).cast("int"),
        (overlap_end - overlap_start).cast("int"),
    )
    return overlapping.select(
        "doc_id", overlap_start.alias("start"), sliced_ids.alias("ids")
    )
