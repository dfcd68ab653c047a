"""Encode documents as byte-level BPE token ids, decode them, and edit them in encoded form.

The vocabulary is broadcast and no shuffle is needed. Every transformation returns one row per input
row, so duplicates are preserved and empty input produces empty output. Special tokens are not
supported: their string forms are encoded as ordinary text.
"""

from __future__ import annotations

import base64
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

from reeltally.llm.batches import (
    iter_batch_slices,
    to_list_array,
    map_text_batches,
    cache_per_worker,
    to_utf8_bytes,
)
from reeltally.llm.byte_pairs import TOKEN_ID_DTYPE, Vocabulary
from reeltally.llm.documents import select_id_and_text, text_or_empty
from reeltally.llm.tokenizer_files import read_tokenizer_file

Ranks = Mapping[bytes, int]

_MAX_TEXT_OFFSET = 2**31 - 1


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its rank per line."""
    lines = map(bytes.split, read_tokenizer_file(spark, path).splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} lacks a token for some byte, so it cannot encode every text"
        )
    return ranks


@cache
def recent_letters() -> str:
    """Return the letters and digits that are newer than tiktoken's Unicode version.

    tiktoken treats them as punctuation when splitting, so we must do the same to match its ids.
    """
    all_code_points = np.arange(sys.maxunicode + 1, dtype="<u4").tobytes()
    pattern = r"[\p{L}\p{N}]{1,16}"
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    letters = "".join(
        regex.findall(pattern, all_code_points.decode("utf-32-le", "ignore"))
    )
    encoding = tiktoken.Encoding(
        "", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    return "".join(
        sorted(
            set(letters).difference(encoding.decode(encoding.encode_ordinary(letters)))
        )
    )


def encode(
    docs: DataFrame, ranks: Ranks, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode each row's full text, returning ``doc_id`` and token ``ids`` (empty for null text).

    Ties between merges are broken leftmost first. Runtime is linear in text length, regardless of
    word length. Malformed UTF-8 is encoded as the replacement character.
    """
    get_vocabulary = _broadcast_vocabulary(docs.sparkSession, ranks)

    def encode_batch(texts: list[bytes]) -> pa.Array:
        packed = [
            get_vocabulary().encode(text.decode(errors="replace")) for text in texts
        ]
        ids = np.frombuffer(b"".join(packed), TOKEN_ID_DTYPE).astype(np.int32)
        return to_list_array(
            ids, [len(buffer) // TOKEN_ID_DTYPE.itemsize for buffer in packed]
        )

    ids = map_text_batches(encode_batch, "text", "array<int>")
    return select_id_and_text(docs, id_col, text_col).select("doc_id", ids.alias("ids"))


def decode(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and the ``decoded`` bytes.

    ``decoded`` is null if ``ids`` is null or contains a null or out-of-vocabulary id.
    """
    get_vocabulary = _broadcast_vocabulary(encoded.sparkSession, ranks)

    @arrow_udf("binary")
    def decode_batch(rows: pa.Array) -> pa.Array:
        return pa.array(
            [get_vocabulary().decode(_to_token_ids(row)) for row in rows], pa.binary()
        )

    return encoded.select("doc_id", decode_batch("ids").alias("decoded"))


def round_trip(
    docs: DataFrame, ranks: Ranks, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode and decode in one pass, returning ``doc_id``, ``packed_ids`` and ``decoded`` bytes.

    Ids are packed as little-endian unsigned 32-bit integers, the format training jobs read.
    """
    get_vocabulary = _broadcast_vocabulary(docs.sparkSession, ranks)

    def round_trip_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The output is larger than the input text, so yield it in chunks.
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_batch_slices(batch["text"])
        ):
            texts = (
                text.decode(errors="replace") for text in chunk["text"].to_pylist()
            )
            packed = [get_vocabulary().encode(text) for text in texts]
            decoded = [
                get_vocabulary().decode(np.frombuffer(ids, TOKEN_ID_DTYPE))
                for ids in packed
            ]
            columns = {
                "doc_id": chunk["doc_id"],
                "packed_ids": packed,
                "decoded": decoded,
            }
            yield pa.record_batch(columns)

    utf8_docs = select_id_and_text(docs, id_col, text_col).withColumn(
        "text", to_utf8_bytes("text")
    )
    return utf8_docs.mapInArrow(
        round_trip_batches, "doc_id bigint, packed_ids binary, decoded binary"
    )


def apply_edits(edits: DataFrame, ranks: Ranks) -> DataFrame:
    """Return each row's ``doc_id`` and the ``ids`` that ``encode`` would give for its edited text.

    An edit replaces the characters from ``start`` to ``stop`` (zero-based, as in a slice) with
    ``replacement``. A null offset means the end of the text, so two null offsets append; a null
    replacement deletes. Only words touching the edit are re-encoded. The result is null for ids
    that ``decode`` would map to null.
    """
    get_vocabulary = _broadcast_vocabulary(edits.sparkSession, ranks)

    @arrow_udf("array<int>")
    def edit_batch(
        rows: pa.Array, starts: pa.Array, stops: pa.Array, replacements: pa.Array
    ) -> pa.Array:
        edit_args = zip(
            map(_to_token_ids, rows),
            starts.to_pylist(),
            stops.to_pylist(),
            replacements.to_pylist(),
        )
        return pa.array(
            [get_vocabulary().edit(*args) for args in edit_args], pa.list_(pa.int32())
        )

    start, stop = (coalesce(name, lit(_MAX_TEXT_OFFSET)) for name in ("start", "stop"))
    ids = edit_batch("ids", start, stop, text_or_empty("replacement"))
    return edits.select("doc_id", ids.alias("ids"))


def _broadcast_vocabulary(
    spark: SparkSession, ranks: Ranks
) -> Callable[[], Vocabulary]:
    return cache_per_worker(spark, Vocabulary, dict(ranks), recent_letters())


def _to_token_ids(row: pa.ListScalar) -> np.ndarray:
    """Convert a row's ids to a NumPy array, using the invalid id -1 for a null row or element."""
    return row.values.fill_null(-1).to_numpy() if row.is_valid else np.array([-1])
