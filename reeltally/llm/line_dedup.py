"""Line-level deduplication: align document pairs and remove blocks seen in an earlier document.

Lines are stripped of surrounding whitespace and compared by hash, and blank lines are skipped.
A sentence, or any line of at least ``MIN_WORDS`` words or ``min_bytes``, is enough to show that two
documents overlap. A fragment, such as a heading or a bracket, is hashed with the following lines,
and again with the preceding lines, until the run includes such a line or reaches ``min_bytes``.
Shorter documents are hashed whole. These hashes are the seeds. For each seed, a document is paired
only with the first document that contains it, and the pair is aligned with patience diff.

Pairs are generated from rare seeds first. A frequent seed is used only where those pairs did not
already cover it, so lines shared by thousands of documents are still removed, with no frequency
cap. Long documents are aligned in overlapping sections, which bounds each pair's cost and size.

Only whole lines are compared and removed: a shared substring of otherwise different lines is kept.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate, batched, pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sequence,
    split,
    struct,
    transform,
    when,
)

from reeltally.functions.columns import column, evaluate_once
from reeltally.llm.batches import map_text_batches
from reeltally.llm.documents import (
    select_id_and_text,
    document_key,
    partition_by_row_count,
    let,
    unique_column_name,
)
from reeltally.llm.patience import find_matching_blocks, extend_match
from reeltally.operators.skew import lookup_join
from reeltally.sources.scratch import materialise

# A non-sentence line with fewer words is a fragment, which alone is not evidence of duplication.
MIN_WORDS = 4
# A common block of at least this size is a duplicate even if it contains only fragments.
MIN_BYTES = 80
# A seed that occurs more often than this is frequent.
RARE_LIMIT = 100
SECTION_LINES = 128
# An estimate, used only to size partitions.
_USUAL_SECTION_LINES = 16

# Chinese and Japanese are written without spaces, so each of their characters counts as a word.
_UNSPACED_SCRIPT_CHARS = "぀-ヿ㐀-鿿"
_WORD_PATTERN = re.compile(
    rf"[{_UNSPACED_SCRIPT_CHARS}]|[^\W_][^\s{_UNSPACED_SCRIPT_CHARS}]*"
)
_SENTENCE_END_PATTERN = re.compile(r"""[.!?…。！？؟।][\s"'“”‘’«»」』)\]]*$""")

# ``lines`` is a flattened array of (hash, weight, line number) triples, one per line.
_SECTIONS_SCHEMA = (
    "array<struct<lines: array<bigint>, "
    "seeds: array<struct<seed: bigint, first_line: int, last_line: int>>>>"
)
_SEED_ARROW_TYPE = pa.struct(
    {"seed": pa.int64(), "first_line": pa.int32(), "last_line": pa.int32()}
)
_SECTIONS_ARROW_TYPE = pa.list_(
    pa.struct({"lines": pa.list_(pa.int64()), "seeds": pa.list_(_SEED_ARROW_TYPE)})
)
_BLOCKS_SCHEMA = "array<struct<first_line: int, last_line: int, source_line: int>>"
_BLOCK_ARROW_TYPE = pa.struct(
    dict.fromkeys(("first_line", "last_line", "source_line"), pa.int32())
)
_PAIRS_PER_BATCH = 500


def find_duplicate_blocks(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    rare_limit: int = RARE_LIMIT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find the blocks of lines that each document shares with a document that has a lower id.

    A fragment-only block counts if it reaches ``min_bytes`` or spans both documents entirely.
    Each row has the document key as ``doc``, the block's zero-based ``first_line`` and
    ``last_line``, and the ``source_id`` and ``source_line`` of the original. Blocks may overlap.
    Every seed found in an earlier document is covered by a block, regardless of ``rare_limit``.
    """
    if min_bytes < 1:
        raise ValueError("a block has at least one byte")

    def split_texts(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [list(_split_sections(text, min_bytes)) for text in texts],
            _SECTIONS_ARROW_TYPE,
        )

    exploded = select_id_and_text(docs, id_col, text_col).select(
        document_key().alias("doc"),
        posexplode(map_text_batches(split_texts, "text", _SECTIONS_SCHEMA)),
    )
    sections = materialise(
        exploded.select(struct("doc", "pos").alias("section"), "col.*"), "lines"
    )
    seeds = sections.select("section", inline("seeds"))
    estimated_rows = sections.count() * _USUAL_SECTION_LINES

    location = struct(
        col("section").alias("source"), col("first_line").alias("source_line")
    )
    first_location = F.min(when(isnotnull("section.doc.doc_id"), location)).alias(
        "first"
    )
    shared_seeds = (
        seeds.groupBy("seed")
        .agg(first_location, count("*").alias("holders"))
        .filter("holders > 1")
    )
    shared_seeds = shared_seeds.select(
        "seed", "first.*", (col("holders") <= rare_limit).alias("is_rare")
    )
    matches = lookup_join(
        seeds,
        materialise(partition_by_row_count(shared_seeds, estimated_rows), "shared"),
        ["seed"],
    )
    matches = matches.filter(
        "source IS NOT NULL AND NOT section.doc.doc_id <=> source.doc.doc_id"
    )
    matches = materialise(
        partition_by_row_count(matches.drop("seed"), estimated_rows), "hits"
    )

    paired_sections = matches.select(
        explode(F.array("section", "source")).alias("section")
    ).distinct()
    lines = (
        sections.join(paired_sections, "section", "semi")
        .select("section", "lines")
        .distinct()
    )
    lines = materialise(partition_by_row_count(lines, estimated_rows), "paired-lines")

    rare_seed_blocks = materialise(
        _align_sections(matches.filter("is_rare"), lines, min_bytes, estimated_rows),
        "blocks",
    )
    covered_ranges = rare_seed_blocks.selectExpr(
        "section AS within", "first_line AS low", "last_line AS high"
    )
    is_covered = expr("section = within AND first_line >= low AND last_line <= high")
    uncovered_matches = matches.filter("NOT is_rare").join(
        covered_ranges, is_covered, "anti"
    )
    blocks = rare_seed_blocks.unionByName(
        _align_sections(uncovered_matches, lines, min_bytes, estimated_rows)
    )
    return blocks.select(
        "section.doc", "first_line", "last_line", "source_id", "source_line"
    )


def deduplicate_lines(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    rare_limit: int = RARE_LIMIT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, its deduplicated ``text`` and a ``removed_lines`` count.

    Blocks from ``find_duplicate_blocks`` are removed and all other lines are unchanged. Null texts
    stay null, and a fully duplicated text becomes empty. Lines repeated only within a document are
    kept. Rows with the same id are never deduplicated against each other, so duplicate rows get
    the same result; rows with a null id sort last. Empty input gives an empty result.
    """
    rows = docs.select(column(id_col).cast("bigint"), column(text_col)).toDF(
        "doc_id", "text"
    )
    annotated, deletions_col = _with_lines_to_delete(
        rows, min_bytes, rare_limit, "doc_id", "text"
    )
    removed_count = (
        coalesce(array_size(deletions_col), lit(0))
        .cast("bigint")
        .alias("removed_lines")
    )
    return annotated.select(
        "doc_id", _remove_lines("text", deletions_col).alias("text"), removed_count
    )


def drop_duplicate_lines(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    rare_limit: int = RARE_LIMIT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate the text column as in ``deduplicate_lines`` and drop rows that become blank."""
    annotated, deletions_col = _with_lines_to_delete(
        docs, min_bytes, rare_limit, id_col, text_col
    )
    cleaned = annotated.withColumn(
        text_col, evaluate_once(_remove_lines(text_col, deletions_col))
    )
    return cleaned.filter(isnull(deletions_col) | column(text_col).rlike(r"\S")).drop(
        deletions_col
    )


def _with_lines_to_delete(
    docs: DataFrame, min_bytes: int, rare_limit: int, id_col: str, text_col: str
) -> tuple[DataFrame, str]:
    """Add a column of line numbers to delete (null if none); return the rows and column name."""
    blocks = find_duplicate_blocks(docs, min_bytes, rare_limit, id_col, text_col)
    lines = blocks.select(
        "doc", explode(sequence("first_line", "last_line")).alias("line")
    )
    edits = materialise(
        lines.groupBy("doc").agg(collect_set("line").alias("lines")), "edits"
    )
    key_col = unique_column_name(docs, "doc")
    deletions_col = unique_column_name(docs, "deleted")
    # Avoid a broadcast join: edits grow with the corpus and are far larger in memory than on disk.
    edits = edits.toDF(key_col, deletions_col).hint("shuffle_hash")
    return (
        docs.join(edits, document_key(id_col, text_col) == col(key_col), "left").drop(
            key_col
        ),
        deletions_col,
    )


def _remove_lines(text_col: str, deletions_col: str) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), F.size(lines) - 1), deletions_col
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    text = column(text_col)
    return when(isnull(deletions_col), text).otherwise(
        let(split(text, "\n"), join_remaining_lines)
    )


def _split_sections(
    text: bytes, min_bytes: int
) -> Iterator[tuple[list[int], list[tuple]]]:
    """Yield a text's lines and seeds by section, extending each section to cover its seeds."""
    stripped = list(map(bytes.strip, text.split(b"\n")))
    line_numbers = [number for number, line in enumerate(stripped) if line]
    lines = list(filter(None, stripped))
    hashes = list(map(_hash, lines))
    weights = [_line_weight(line, min_bytes) for line in lines]
    if lines:
        # Pad the weight so that a whole document can count as a duplicate, however short it is.
        weights[0] += max(min_bytes - sum(weights), 0)
    prefix_sums = list(accumulate(weights, initial=0))
    for start in range(0, len(lines), SECTION_LINES):
        line_indices = range(start, min(start + SECTION_LINES, len(lines)))
        seeds = []
        low = line_indices.start
        high = line_indices.stop
        for run_start, run_stop in dict.fromkeys(
            _find_shortest_runs(line_indices, prefix_sums, min_bytes)
        ):
            seed = (
                hashes[run_start]
                if run_stop == run_start + 1
                else _hash(b"\n".join(lines[run_start:run_stop]))
            )
            seeds.append((seed, line_numbers[run_start], line_numbers[run_stop - 1]))
            low = min(low, run_start)
            high = max(high, run_stop)
        line_records = zip(hashes[low:high], weights[low:high], line_numbers[low:high])
        yield [value for record in line_records for value in record], seeds


def _line_weight(line: bytes, min_bytes: int) -> int:
    """Return the line's size in bytes, raised to at least ``min_bytes`` unless it is a fragment."""
    if len(line) >= min_bytes:
        return len(line)
    text = line.decode(errors="replace")
    is_sentence = _SENTENCE_END_PATTERN.search(text) and any(map(str.isalpha, text))
    return (
        min_bytes
        if is_sentence or len(_WORD_PATTERN.findall(text)) >= MIN_WORDS
        else len(line)
    )


def _find_shortest_runs(
    line_indices: range, prefix_sums: list[int], min_bytes: int
) -> Iterator[tuple[int, int]]:
    """Yield bounds of the shortest runs of weight >= ``min_bytes`` that start or end at each line."""
    for i in line_indices:
        if prefix_sums[i + 1] - prefix_sums[i] >= min_bytes:
            yield i, i + 1
            continue
        if prefix_sums[-1] - prefix_sums[i] >= min_bytes:
            yield i, bisect_left(prefix_sums, prefix_sums[i] + min_bytes, i)
        if prefix_sums[i + 1] >= min_bytes:
            yield bisect_right(prefix_sums, prefix_sums[i + 1] - min_bytes) - 1, i + 1


def _hash(content: bytes) -> int:
    return xxhash.xxh3_64_intdigest(content) - 2**63


def _align_sections(
    matches: DataFrame, lines: DataFrame, min_bytes: int, estimated_rows: int
) -> DataFrame:
    """Align each pair of sections with a matching seed and return their common blocks."""

    @arrow_udf(_BLOCKS_SCHEMA)
    def align_pairs(
        target_lines: pa.Array, source_lines: pa.Array, seeds: pa.Array
    ) -> pa.Array:
        blocks = []
        for start in range(0, len(target_lines), _PAIRS_PER_BATCH):
            slices = (
                array.slice(start, _PAIRS_PER_BATCH)
                for array in (target_lines, source_lines, seeds)
            )
            blocks += [
                _find_common_blocks(*pair, min_bytes)
                for pair in zip(*map(_as_lists, slices))
            ]
        return pa.array(blocks, pa.list_(_BLOCK_ARROW_TYPE))

    seeds = flatten(collect_set(F.array("first_line", "last_line", "source_line")))
    pairs = matches.groupBy("section", "source").agg(seeds.alias("seeds"))
    pairs = lookup_join(pairs, lines.toDF("source", "source_lines"), ["source"])
    pairs = partition_by_row_count(pairs.join(lines, "section"), estimated_rows)
    source_id = col("source.doc.doc_id").alias("source_id")
    return pairs.select(
        "section", source_id, inline(align_pairs("lines", "source_lines", "seeds"))
    )


def _as_lists(rows: pa.ListArray) -> Iterable[list[int]]:
    values = rows.flatten().to_numpy().tolist()
    offsets = rows.offsets.to_numpy()
    return (
        values[start:stop] for start, stop in pairwise((offsets - offsets[0]).tolist())
    )


def _find_common_blocks(
    target_lines: list[int], source_lines: list[int], seeds: list[int], min_bytes: int
) -> list[tuple[int, int, int]]:
    """Return (first line, last line, source line) for aligned blocks of weight >= ``min_bytes``."""
    # Two lines match if both their hashes and their weights are equal.
    left, right = (
        list(zip(side[::3], side[1::3])) for side in (target_lines, source_lines)
    )
    weights = target_lines[1::3]
    line_numbers = target_lines[2::3]
    source_line_numbers = source_lines[2::3]
    blocks = []

    def add_if_large_enough(i: int, j: int, size: int) -> None:
        if sum(weights[i : i + size]) >= min_bytes:
            blocks.append(
                (line_numbers[i], line_numbers[i + size - 1], source_line_numbers[j])
            )

    for block in find_matching_blocks(left, right):
        add_if_large_enough(*block)
    # Alignment preserves line order, so find moved or repeated blocks by extending their seeds.
    for first_line, last_line, source_line in sorted(batched(seeds, 3)):
        if not any(low <= first_line and last_line <= high for low, high, _ in blocks):
            i, j = bisect_left(line_numbers, first_line), bisect_left(
                source_line_numbers, source_line
            )
            add_if_large_enough(*extend_match(left, right, i, j))
    return blocks
