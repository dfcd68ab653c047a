"""Helpers for selecting document ids and text from a corpus and filtering its rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform, xxhash64

from reeltally.functions.columns import ColumnOrName, column
from reeltally.operators.skew import fits_broadcast, ensure_parallelism
from reeltally.session import get_parallelism

# Number of narrow rows (a few numeric columns) that justifies the overhead of a task and a file.
NARROW_ROWS_PER_TASK = 2_000_000


def text_or_empty(text: ColumnOrName) -> Column:
    """Cast the column to string, replacing nulls with an empty string."""
    return coalesce(column(text).cast("string"), lit(""))


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``doc_id`` and non-null ``text``, with enough partitions to use every core."""
    doc_id = column(id_col).cast("bigint").alias("doc_id")
    return ensure_parallelism(
        docs.select(doc_id, text_or_empty(text_col).alias("text"))
    )


def document_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Build a composite key that distinguishes documents even when ids are null or duplicated.

    Rows with the same id and text are treated as duplicates of one document.
    """
    doc_id = column(id_col).cast("bigint")
    text_hash = xxhash64(text_or_empty(text_col))
    return struct(doc_id.alias("doc_id"), text_hash.alias("text_hash"))


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Append underscores to ``candidate`` until it matches no existing column, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def exclude_documents(
    docs: DataFrame, excluded_keys: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Drop rows whose ``document_key`` is in the single-column DataFrame ``excluded_keys``.

    Spark broadcasts the keys if they are small enough. Otherwise, a shuffle hash join shuffles the
    texts but avoids sorting them.
    """
    key_col = unique_column_name(docs, "doc")
    keys_df = (
        excluded_keys
        if fits_broadcast(excluded_keys)
        else excluded_keys.hint("shuffle_hash")
    )
    return docs.join(
        keys_df.toDF(key_col), document_key(id_col, text_col) == col(key_col), "anti"
    )


def partition_by_row_count(df: DataFrame, estimated_rows: int) -> DataFrame:
    """Coalesce a narrow DataFrame based on its row count, targeting at least one partition per core."""
    return df.coalesce(
        max(get_parallelism(df.sparkSession), estimated_rows // NARROW_ROWS_PER_TASK)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` reads it in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]
