"""Finding documents that hold benchmark items, even reordered, by greedy string tiling.

Tokens are runs of letters and digits in lower case, or single Chinese characters, and a seed is
``min_match`` tokens in a row.

One pass over the texts keeps just the stretches whose seeds pass a Bloom filter of the items'
seeds; no tile can lie elsewhere. Joining the seeds gives the pairs of a document and an item that
share enough to reach the threshold, and each of them is tiled. The texts are never shuffled, and
only the filter, which has a fixed greatest size, is broadcast.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count_distinct,
    explode,
    expr,
    flatten,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from reeltally.llm.batches import to_list_array, map_text_batches
from reeltally.llm.characters import (
    DIGIT,
    IDEOGRAPH,
    LETTER,
    RollingHash,
    TextBatch,
    distinct_per_text,
    hash_ngrams,
)
from reeltally.llm.documents import (
    select_id_and_text,
    document_key,
    partition_by_row_count,
    exclude_documents,
)
from reeltally.llm.tiling import GAP, greedy_string_tiling
from reeltally.operators.skew import lookup_join
from reeltally.sources.scratch import materialise

MIN_MATCH = 4
THRESHOLD = 0.5
# Two common phrases can cover half of a short item by chance, so a leak needs this many tokens.
MIN_COVERED_TOKENS = 10
# Seeds in more items than this are common phrases, which normally do not generate candidate pairs.
COMMON_PHRASE_ITEM_THRESHOLD = 16

_BLOOM_BITS_PER_SEED = 128
# Capped at 2**29 bits (64 MB). Extra false positives enlarge the join but never change the result.
_FILTER_SIZES = range(16, 30)

_ITEM_SCHEMA = "struct<tokens: array<bigint>, seeds: array<bigint>>"
_EXCERPT_SCHEMA = (
    "struct<tokens: array<bigint>, places: array<int>, seeds: array<bigint>>"
)
_TILES_SCHEMA = "array<struct<doc_token: int, item_token: int, length: int>>"
_TILE_ARROW_TYPE = pa.struct(
    dict.fromkeys(("doc_token", "item_token", "length"), pa.int32())
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find (``doc_id``, ``item_id``) pairs whose ``tiles`` cover at least ``threshold`` of the item.

    Tiles must also cover ``MIN_COVERED_TOKENS`` tokens, or all of a shorter item. ``benchmark`` has
    ``item_id`` and ``text`` columns; ``coverage`` is the fraction of item tokens covered. Items with
    identical tokens are deduplicated to the lowest id, and duplicate rows count once. Null texts
    and texts shorter than ``min_match`` tokens never match.
    """
    _, leaks = _match_benchmark(docs, benchmark, min_match, threshold, id_col, text_col)
    return leaks.select("doc.doc_id", "item_id", "coverage", "tiles")


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag, and its top benchmark match, if any.

    The top match is the ``item_id`` with the highest ``coverage`` in ``find_leaks``; ties go to the
    lowest id. Duplicate rows are kept. An empty benchmark flags nothing; empty input gives no rows.
    """
    doc_keys, leaks = _match_benchmark(
        docs, benchmark, min_match, threshold, id_col, text_col
    )
    top_match = F.min(struct(-col("coverage"), "item_id", "coverage")).alias("worst")
    flagged = lookup_join(
        doc_keys, leaks.groupBy("doc").agg(top_match), ["doc"], "left"
    )
    is_contaminated = isnotnull("worst").alias("contaminated")
    return flagged.select(
        "doc.doc_id", is_contaminated, "worst.item_id", "worst.coverage"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows for which ``find_leaks`` reports a match."""
    _, leaks = _match_benchmark(docs, benchmark, min_match, threshold, id_col, text_col)
    return exclude_documents(docs, leaks.select("doc"), id_col, text_col)


def _match_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int,
    threshold: float,
    id_col: str,
    text_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Return every row's ``document_key`` as ``doc``, and the leaks keyed by that column."""
    if min_match < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a match needs a token or more, and the threshold is a positive share"
        )
    items = _prepare_benchmark_items(benchmark, min_match, threshold)
    bloom = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(items))
    excerpt = map_text_batches(
        lambda texts: _extract_excerpts(texts, bloom.value, min_match),
        "text",
        _EXCERPT_SCHEMA,
    )
    keyed_docs = select_id_and_text(docs, id_col, text_col).select(
        document_key().alias("doc"), excerpt.alias("e")
    )
    keyed_docs = materialise(keyed_docs.select("doc", "e.*"), "excerpts")

    @arrow_udf(_TILES_SCHEMA)
    def compute_tiles(
        texts: pa.Array, positions: pa.Array, item_texts: pa.Array
    ) -> pa.Array:
        results = []
        for doc_tokens, doc_positions, item_tokens in zip(texts, positions, item_texts):
            token_arrays = (
                tokens.values.to_numpy().view(np.uint64)
                for tokens in (doc_tokens, item_tokens)
            )
            tiles = greedy_string_tiling(*token_arrays, min_match)
            results.append(
                [(doc_positions[start].as_py(), *rest) for start, *rest in tiles]
            )
        return pa.array(results, pa.list_(_TILE_ARROW_TYPE))

    excerpts = (
        keyed_docs.select("doc", "tokens", "places")
        .filter(F.size("tokens") > 0)
        .distinct()
    )
    pairs = lookup_join(
        _find_candidate_pairs(keyed_docs, items, min_match),
        items.drop("seeds"),
        ["item"],
    )
    pairs = partition_by_row_count(pairs.join(excerpts, "doc"), keyed_docs.count())
    tiled = pairs.withColumn(
        "tiles", compute_tiles.asNondeterministic()("tokens", "places", "item_tokens")
    )
    covered_tokens = aggregate(
        "tiles.length", lit(0), lambda total, length: total + length
    )
    leaks = tiled.filter(covered_tokens >= col("needed")).select(
        "doc",
        "item_id",
        (covered_tokens / F.size("item_tokens")).alias("coverage"),
        "tiles",
    )
    return keyed_docs.select("doc"), materialise(leaks, "leaks")


def _prepare_benchmark_items(
    benchmark: DataFrame, min_match: int, threshold: float
) -> DataFrame:
    """Return deduplicated items with their tokens, ordered seeds and ``needed`` token count."""

    def extract_tokens_and_seeds(texts: list[bytes]) -> pa.Array:
        batch, text_indices, tokens = _tokenize(texts)
        starts, seeds = hash_ngrams(tokens, text_indices, min_match)
        fields = _group_hashes_by_text(
            batch, text_indices, tokens
        ), _group_hashes_by_text(batch, text_indices[starts], seeds)
        return pa.StructArray.from_arrays(fields, ["tokens", "seeds"])

    tokenized = benchmark.select(
        "item_id",
        map_text_batches(extract_tokens_and_seeds, "text", _ITEM_SCHEMA).alias("d"),
    )
    items = tokenized.groupBy("d.tokens", "d.seeds").agg(
        F.min("item_id").alias("item_id")
    )
    threshold_tokens = ceil(F.round(F.size("tokens") * threshold, 9))
    items = items.select(
        xxhash64("tokens").alias("item"),
        "item_id",
        col("tokens").alias("item_tokens"),
        "seeds",
        least(
            greatest(threshold_tokens, lit(MIN_COVERED_TOKENS)), F.size("tokens")
        ).alias("needed"),
    )
    return materialise(partition_by_row_count(items, benchmark.count() * 100), "items")


def _find_candidate_pairs(
    keyed_docs: DataFrame, items: DataFrame, min_match: int
) -> DataFrame:
    """Find the (``doc``, ``item``) pairs whose shared seeds could cover the required token count.

    Common phrases, such as a prompt prefix shared by many items, would pair all those items with
    every document containing the phrase. Unless they alone cover enough of an item to flag a leak,
    they are excluded from the join and assumed to match, which introduces no false negatives.
    """
    seeds = items.select("item", "needed", posexplode("seeds").alias("start", "seed"))
    seed_frequencies = seeds.groupBy("seed").agg(
        count_distinct("item").alias("holders")
    )
    common_seeds = seed_frequencies.filter(
        col("holders") > COMMON_PHRASE_ITEM_THRESHOLD
    )
    seeds = seeds.join(common_seeds, "seed", "left").withColumn(
        "is_stock", isnotnull("holders")
    )
    common_span = when(col("is_stock"), sequence("start", col("start") + min_match - 1))
    per_item = seeds.groupBy("item", "needed").agg(
        F.size(array_distinct(flatten(collect_list(common_span)))).alias("stock"),
        collect_list(struct("seed", "is_stock")).alias("seeds"),
    )
    seed_index = per_item.selectExpr("item", "needed", "stock", "inline(seeds)")
    seed_index = seed_index.filter("NOT is_stock OR stock >= needed").groupBy(
        "seed", "item", expr("needed - if(stock < needed, stock, 0) AS missing")
    )
    seed_index = materialise(
        partition_by_row_count(seed_index.count(), items.count() * 100), "seeds"
    )

    shared_seeds = lookup_join(
        keyed_docs.select("doc", explode("seeds").alias("seed")), seed_index, ["seed"]
    )
    pairs = shared_seeds.groupBy("doc", "item", "missing").agg(
        F.sum("count").alias("seeds")
    )
    return pairs.filter(col("seeds") * min_match >= col("missing")).select(
        "doc", "item"
    )


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a Bloom filter of 64-bit words, setting one bit for each 32-bit half of a seed hash."""
    seeds = items.select(explode("seeds").alias("seed"))
    size_exponent = (seeds.count() * _BLOOM_BITS_PER_SEED).bit_length()
    size = 2 ** min(max(size_exponent, _FILTER_SIZES[0]), _FILTER_SIZES[-1])
    bits = seeds.selectExpr("explode(array(seed, shiftright(seed, 32))) AS bit")
    words = bits.groupBy(expr(f"shiftright(bit & {size - 1}, 6) AS word"))
    words = words.agg(expr("bit_or(shiftleft(1L, int(bit & 63))) AS bits")).toArrow()
    bloom = np.zeros(size // 64, np.int64)
    bloom[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bloom


def _extract_excerpts(
    texts: list[bytes], bloom: np.ndarray, min_match: int
) -> pa.Array:
    """Return each text's seeds that pass the Bloom filter, with their tokens and token positions."""
    batch, text_indices, tokens = _tokenize(texts)
    starts, seeds = hash_ngrams(tokens, text_indices, min_match)
    for shift in (0, 32):
        bits = (seeds.view(np.int64) >> shift) & (64 * len(bloom) - 1)
        is_hit = (bloom[bits >> 6] >> (bits & 63)) & 1 == 1
        starts, seeds = starts[is_hit], seeds[is_hit]
    is_covered = np.zeros(len(tokens), bool)
    is_covered[starts[:, None] + np.arange(min_match)] = True
    excerpt_indices = np.flatnonzero(is_covered | np.roll(is_covered, 1))
    positions = (
        excerpt_indices - np.searchsorted(text_indices, text_indices[excerpt_indices])
    ).astype(np.int32)
    fields = (
        _group_hashes_by_text(
            batch,
            text_indices[excerpt_indices],
            np.where(
                is_covered[excerpt_indices], tokens[excerpt_indices], np.uint64(GAP)
            ),
        ),
        to_list_array(positions, batch.total(text_indices[excerpt_indices])),
        _group_hashes_by_text(batch, *distinct_per_text(text_indices[starts], seeds)),
    )
    return pa.StructArray.from_arrays(fields, ["tokens", "places", "seeds"])


def _tokenize(texts: list[bytes]) -> tuple[TextBatch, np.ndarray, np.ndarray]:
    """Tokenize the texts, returning the batch and each token's text index and hash."""
    batch = TextBatch(texts)
    starts, stops, text_indices = batch.runs(
        batch.is_kind(LETTER | DIGIT), batch.is_kind(IDEOGRAPH)
    )
    return batch, text_indices, RollingHash(batch.lowered()).of(starts, stops)


def _group_hashes_by_text(
    batch: TextBatch, text_indices: np.ndarray, hashes: np.ndarray
) -> pa.ListArray:
    return to_list_array(hashes.view(np.int64), batch.total(text_indices))
