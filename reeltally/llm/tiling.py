"""Greedy string tiling of two token sequences with running Karp-Rabin matching (RKR-GST)."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

from reeltally.llm.characters import RollingHash

# Sentinel for tokens omitted from a text. Tiles never cover it.
GAP = 0


class Tile(NamedTuple):
    """A match of ``length`` tokens between a text and an item, with its start position in each."""

    text_start: int
    item_start: int
    length: int


def greedy_string_tiling(
    text: np.ndarray, item: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest match of unmarked tokens, down to a length of ``min_match``.

    Tiles never overlap and may appear in a different order in each sequence. Ties are broken by
    position in the item, then in the text. The longest match length is found by binary search over
    window hashes, so a text that repeats a single token is no more expensive than any other.
    """
    sequences = text_seq, item_seq = _TokenSequence(text), _TokenSequence(item)

    def has_no_match(length: int) -> bool:
        return not np.isin(*(seq.free_windows(length)[1] for seq in sequences)).any()

    tiles, length = [], min(len(text), len(item)) + 1
    while (
        length := bisect_left(range(length), True, min_match, key=has_no_match) - 1
    ) >= min_match:
        (starts, hashes), (item_starts, item_hashes) = (
            seq.free_windows(length) for seq in sequences
        )
        is_shared = np.isin(hashes, item_hashes)
        starts_by_hash = defaultdict(deque)
        for start, window_hash in zip(
            starts[is_shared].tolist(), hashes[is_shared].tolist()
        ):
            starts_by_hash[window_hash].append(start)
        for item_start, window_hash in zip(item_starts.tolist(), item_hashes.tolist()):
            item_span = slice(item_start, item_start + length)
            while starts_by_hash[window_hash] and not item_seq.marked[item_span].any():
                text_span = slice(
                    start := starts_by_hash[window_hash].popleft(), start + length
                )
                if not text_seq.marked[text_span].any() and np.array_equal(
                    text[text_span], item[item_span]
                ):
                    text_seq.marked[text_span] = item_seq.marked[item_span] = True
                    tiles.append(Tile(start, item_start, length))
    return tiles


class _TokenSequence:
    def __init__(self, tokens: np.ndarray):
        self.marked = tokens == GAP
        self._hashes = RollingHash(tokens)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and hash of every window of ``length`` unmarked tokens."""
        marked_prefix_sum = np.concatenate([[0], np.cumsum(self.marked)])
        starts = np.flatnonzero(
            marked_prefix_sum[length:] == marked_prefix_sum[:-length]
        )
        return starts, self._hashes.of(starts, starts + length)
