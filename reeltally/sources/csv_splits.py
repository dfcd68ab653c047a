"""Split CSV files that are too large for one task into chunks of complete records.

A task that starts in the middle of a multi-line CSV file cannot tell whether it is inside quotes.
Each split is therefore read as lines in two passes (Ge, Li, Eilebrecht, Chandramouli and Kossmann,
2019). The first pass computes each split's final quote state for both possible initial states;
chaining the results gives the actual initial states. The second pass rejoins the lines within each
split, so only the fragments of records that cross a split boundary are shuffled.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    sort_array,
    struct,
)

# Pickle this module by value, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]
# The file path and the split's start offset in that file.
Split = tuple[str, int]

_SPLIT_STATE_SCHEMA = (
    "file string, start bigint, ends_inside array<boolean>, ends_record array<boolean>, "
    "has_text boolean"
)
_FRAGMENT_SCHEMA = (
    "file string, start bigint, record_start bigint, text binary, opens_file boolean"
)
# Sentinel record_start value for records that do not cross a split boundary.
_COMPLETE_RECORDS_MARKER = -1


def reassemble_records(lines: DataFrame, escape: str) -> DataFrame:
    """Reassemble scanned lines into chunks of complete records: ``file``, ``text``, ``opens_file``."""
    lines = lines.select(
        "_metadata.file_path", "_metadata.file_block_start", col("value").cast("binary")
    )
    # Safe to collect: one row per split, so no more rows than Spark's own list of splits.
    split_states = lines.mapInArrow(
        lambda batches: _compute_split_states(batches, escape), _SPLIT_STATE_SCHEMA
    ).collect()
    broadcast_starts = lines.sparkSession.sparkContext.broadcast(
        _resolve_record_starts(split_states)
    )

    def build_fragments(batches: Batches) -> Iterator[pa.RecordBatch]:
        record_starts, header_starts = broadcast_starts.value
        for (file, start), line_batches in _lines_by_split(batches):
            header_pending = header_starts.get(file) == start
            for record_start, text in _pieces(
                line_batches, start, record_starts.get((file, start)), escape
            ):
                has_header = header_pending and bool(text.strip(b"\r\n"))
                header_pending &= not has_header
                fragment = {
                    "record_start": [record_start],
                    "text": [text],
                    "opens_file": [has_header],
                }
                yield pa.record_batch({"file": [file], "start": [start], **fragment})

    fragments = lines.mapInArrow(build_fragments, _FRAGMENT_SCHEMA).withColumn(
        "text", col("text").cast("string")
    )
    is_complete = col("record_start") == _COMPLETE_RECORDS_MARKER
    sorted_texts = sort_array(collect_list(struct("start", "text")))["text"]
    spanning_records = fragments.filter(~is_complete).groupBy("file", "record_start")
    spanning_records = spanning_records.agg(
        array_join(sorted_texts, "\n"), bool_or("opens_file")
    )
    return (
        fragments.filter(is_complete)
        .drop("start")
        .union(spanning_records)
        .drop("record_start")
    )


def _lines_by_split(batches: Batches) -> Iterator[tuple[Split, Iterator[pa.Array]]]:
    """Group a task's lines by split, yielding each split with one or more batches of lines."""

    def slice_batches() -> Iterator[tuple[Split, pa.Array]]:
        for batch in filter(len, batches):
            files, starts, lines = batch.columns
            is_boundary = pc.or_(
                *(pc.not_equal(key[1:], key[:-1]) for key in (files, starts))
            )
            for first, end in pairwise(
                [0, *(np.flatnonzero(is_boundary) + 1), len(lines)]
            ):
                split = files[first].as_py(), starts[first].as_py()
                yield split, lines[first:end].cast(pa.binary())

    for split, group in groupby(slice_batches(), itemgetter(0)):
        yield split, map(itemgetter(1), group)


def _quote_states_after_lines(
    lines: pa.Array, initial_states: Iterable[bool], escape: str
) -> np.ndarray:
    """Return whether each line ends inside quotes, for each initial quote state."""
    esc = re.escape(escape)
    unquoted = r'(?:[^",\r][^,\r]*)?'
    if escape == '"':
        unclosed = '(?:[^"]|"")*'
        closed = f'{unclosed}"{unquoted}'
    else:
        unclosed = f'(?:[^"{esc}]|{esc}.)*{esc}?'
        closed = rf'(?:[^"{esc}]|{esc}.)*"[^,\r]*'
    opens_quote = rf'(?:(?:"{closed}|{unquoted})[,\r])*"{unclosed}'
    patterns = f"^{opens_quote}$", rf"^(?:{unclosed}|{closed}[,\r]{opens_quote})$"
    transitions = [
        np.asarray(pc.match_substring_regex(lines, pattern)).tolist()
        for pattern in patterns
    ]
    state_sequences = [
        accumulate(
            zip(*transitions),
            lambda state, transition: transition[state],
            initial=bool(initial_state),
        )
        for initial_state in initial_states
    ]
    return np.stack([np.fromiter(states, bool)[1:] for states in state_sequences])


def _compute_split_states(batches: Batches, escape: str) -> Iterator[pa.RecordBatch]:
    """For both initial quote states, compute each split's final state and whether a record ends in it."""
    for (file, start), line_batches in _lines_by_split(batches):
        in_quotes = np.array([False, True])
        ends_record = np.array([False, False])
        has_text = False
        for lines in line_batches:
            states = _quote_states_after_lines(lines, in_quotes, escape)
            in_quotes = states[:, -1]
            ends_record = ends_record | ~states.all(axis=1)
            has_text = (
                has_text or pc.any(pc.match_substring_regex(lines, r"[^\r]")).as_py()
            )
        split_state = {
            "ends_inside": [in_quotes.tolist()],
            "ends_record": [ends_record.tolist()],
        }
        yield pa.record_batch(
            {"file": [file], "start": [start], **split_state, "has_text": [has_text]}
        )


def _resolve_record_starts(
    split_states: Iterable[tuple],
) -> tuple[dict[Split, int], dict[str, int]]:
    """Return the offsets of the splits where each continued record and each file's header start."""
    record_starts, header_starts = {}, {}
    for _, splits in groupby(sorted(split_states), itemgetter(0)):
        in_quotes, record_start = False, 0
        for file, start, ends_in_quotes, ends_record, has_text in splits:
            if has_text:
                header_starts.setdefault(file, start)
            if in_quotes:
                record_starts[file, start] = record_start
            if not in_quotes or ends_record[in_quotes]:
                record_start = start
            in_quotes = ends_in_quotes[in_quotes]
    return record_starts, header_starts


def _pieces(
    line_batches: Iterable[pa.Array], start: int, record_start: int | None, escape: str
) -> Iterator[tuple[int, bytes]]:
    """Yield a split's complete records, and its partial records keyed by their starting split."""
    in_quotes, buffer = record_start is not None, []
    for lines in line_batches:
        (states,) = _quote_states_after_lines(lines, [in_quotes], escape)
        record_ends = len(buffer) + np.flatnonzero(~states) + 1
        buffer = buffer + lines.to_pylist()
        in_quotes = states[-1]
        consumed = 0
        if len(record_ends):
            if record_start is not None:
                yield record_start, b"\n".join(buffer[: record_ends[0]])
                record_start, consumed = None, record_ends[0]
            yield _COMPLETE_RECORDS_MARKER, b"\n".join(
                buffer[consumed : record_ends[-1]]
            )
            del buffer[: record_ends[-1]]
    if buffer:
        yield start if record_start is None else record_start, b"\n".join(buffer)
