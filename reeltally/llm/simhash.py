"""Near-duplicate detection using SimHash fingerprints and vantage-point trees."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnull,
    least,
    pmod,
    struct,
    xxhash64,
)

from reeltally.functions.columns import ColumnOrName
from reeltally.llm.batches import map_text_batches
from reeltally.llm.components import connected_components
from reeltally.llm.documents import (
    select_id_and_text,
    document_key,
    partition_by_row_count,
    unique_column_name,
    exclude_documents,
)
from reeltally.llm.vantage import build_vp_trees, find_component_roots, route_to_leaves
from reeltally.operators.skew import lookup_join
from reeltally.session import get_shuffle_partitions
from reeltally.sources.scratch import materialise

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42

# Bounds on fingerprints per shard. Within them, shards are sized to match the shuffle partitions.
MIN_SHARD, MAX_SHARD = 2048, 500_000
# The upper tree levels are fitted on a sample, which affects only shard balance.
_SAMPLES_PER_SHARD = 32
MAX_SAMPLE_SIZE = 2_000_000


def fingerprint(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text as a bigint.

    The text is ASCII-lowercased and split on ASCII whitespace. Each shingle of ``shingle_words``
    consecutive words is joined with spaces and hashed with XXH64; a shorter text forms one shingle.
    A bit is set if it is set in more than half of the hashes, so null or blank text yields zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_simhash(text_bytes: bytes) -> int:
        words = text_bytes.lower().split()
        shifted = (
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
        hashes = b"".join(
            map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(SEED))
        )
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
        return int.from_bytes(np.packbits(majority), signed=True)

    return map_text_batches(
        lambda texts: pa.array(map(compute_simhash, texts), pa.int64()), text, "bigint"
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` per row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and the search is exact.
    ``component_id`` is the lowest id in the row's connected component, including its own. Null and
    blank texts are matched like any other, and duplicate rows are preserved. A row with a null id
    gets its component's id (null if the component has none). Empty input yields empty output.
    """
    members = _assign_components(docs, shingle_words, max_distance, id_col, text_col)
    members = members.select("doc.doc_id", "fingerprint", "root")
    components = members.groupBy("root").agg(
        F.min("doc_id").alias("first"), count("*").alias("size")
    )
    components = materialise(components.filter("size > 1").drop("size"), "groups")
    joined = lookup_join(members, components, ["root"], "left")
    return joined.selectExpr(
        "doc_id", "fingerprint", "coalesce(first, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep only the row with the lowest id in each ``find_near_duplicates`` component.

    Null ids sort last, ties are broken by text hash, and exact duplicates are reduced to one row.
    """
    members = _assign_components(docs, shingle_words, max_distance, id_col, text_col)
    doc_counts = members.groupBy("root", "doc").agg(count("*").alias("rows"))
    canonical_doc = F.min(struct(isnull("doc.doc_id"), "doc"))["doc"].alias("first")
    components = (
        members.groupBy("root")
        .agg(canonical_doc, count("*").alias("size"))
        .filter("size > 1")
    )
    duplicates = lookup_join(doc_counts, components, ["root"]).filter(
        "doc != first OR rows > 1"
    )
    duplicates = materialise(
        duplicates.selectExpr("doc", "doc = first AS stays_once"), "surplus"
    )

    unique_docs = exclude_documents(docs, duplicates.select("doc"), id_col, text_col)
    key_col = unique_column_name(docs, "doc")
    canonical_keys = duplicates.filter("stays_once").select(col("doc").alias(key_col))
    if canonical_keys.isEmpty():
        return unique_docs
    canonical_copies = docs.withColumn(key_col, document_key(id_col, text_col)).join(
        canonical_keys, key_col, "semi"
    )
    return unique_docs.union(canonical_copies.dropDuplicates([key_col]).drop(key_col))


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int | None = None,
) -> DataFrame:
    """Map each non-root ``fingerprint`` to ``root``, the lowest one in its connected component.

    Fingerprints are deduplicated first, so exact copies add no cost. The upper tree levels
    partition them into overlapping shards, and one task builds the lower levels for each shard. A
    shard emits at most one edge per fingerprint, regardless of how many pairs it finds.
    """
    if not 0 <= max_distance <= 64:
        raise ValueError("fingerprints differ in 0 to 64 bits")
    spark = fingerprints.sparkSession
    row_count = fingerprints.count()
    distinct = partition_by_row_count(
        fingerprints.select("fingerprint").distinct(), row_count
    )
    distinct = materialise(distinct, "fingerprints")
    shard_size = shard_size or min(
        max(row_count // get_shuffle_partitions(spark), MIN_SHARD), MAX_SHARD
    )
    sample_modulus = max(
        shard_size // _SAMPLES_PER_SHARD, -(-row_count // MAX_SAMPLE_SIZE), 1
    )
    sample = distinct.filter(xxhash64("fingerprint") % sample_modulus == 0).toArrow()
    leaf_size = max(shard_size // sample_modulus, 1)
    trees = spark.sparkContext.broadcast(
        build_vp_trees(_to_fingerprint_array(sample), max_distance, leaf_size)
    )

    def assign_leaves(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, leaves = map(
                np.concatenate,
                zip(
                    *route_to_leaves(
                        trees.value, _to_fingerprint_array(batch), max_distance
                    )
                ),
            )
            block_counts = np.maximum(-(-trees.value["size"][leaves] // leaf_size), 1)
            yield pa.record_batch(
                {
                    "fingerprint": points.view(np.int64),
                    "leaf": leaves,
                    "blocks": block_counts,
                }
            )

    def find_edges(shard: pa.Table) -> pa.Table:
        points = _to_fingerprint_array(shard)
        mask = trees.value["mask"][shard["leaf"][0].as_py()]
        points = np.sort(points.view(np.int64)).view(np.uint64)
        roots = find_component_roots(points, mask, max_distance)
        non_root = points != roots
        return pa.table(
            {"a": points[non_root].view(np.int64), "b": roots[non_root].view(np.int64)}
        )

    routed = distinct.mapInArrow(
        assign_leaves, "fingerprint bigint, leaf int, blocks bigint"
    )
    edges = (
        _salt_oversized_leaves(routed)
        .groupBy("leaf", "cell")
        .applyInArrow(find_edges, "a bigint, b bigint")
    )
    return connected_components(edges, row_count).toDF("fingerprint", "root")


def _salt_oversized_leaves(routed: DataFrame) -> DataFrame:
    """Salt leaves that no vantage point could split into blocks, with one cell per block pair."""
    own_block = pmod(F.hash("fingerprint"), "blocks")
    other_block = col("other")
    cell = least(own_block, other_block) * col("blocks") + greatest(
        own_block, other_block
    )
    block_pairs = routed.withColumn("other", expr("explode(sequence(0, blocks - 1))"))
    block_pairs = block_pairs.filter((own_block != other_block) | (col("blocks") == 1))
    return block_pairs.select("fingerprint", "leaf", cell.alias("cell"))


def _to_fingerprint_array(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's document key (``doc``), ``fingerprint`` and component ``root``."""
    fingerprints = select_id_and_text(docs, id_col, text_col).select(
        document_key().alias("doc"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )
    fingerprints = materialise(fingerprints, "fingerprinted")
    members = lookup_join(
        fingerprints,
        cluster_fingerprints(fingerprints, max_distance),
        ["fingerprint"],
        "left",
    )
    return members.withColumn("root", coalesce("root", "fingerprint"))
