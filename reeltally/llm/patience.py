"""Patience diff: align two sequences of lines, anchored on lines that occur once in each."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Hashable, Sequence
from typing import NamedTuple

Lines = Sequence[Hashable]


class MatchingBlock(NamedTuple):
    """A run of ``size`` matching lines, starting at positions ``left`` and ``right``."""

    left: int
    right: int
    size: int


def find_matching_blocks(left: Lines, right: Lines) -> list[MatchingBlock]:
    """Return the matching blocks found by patience diff, in order.

    The common prefix and suffix are matched first. Among the remaining lines that are unique on
    each side, the longest common subsequence is matched next, and the gaps are aligned recursively.
    """
    matches = []
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        i, left_stop, j, right_stop = gaps.pop()
        while i < left_stop and j < right_stop and left[i] == right[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while (
            i < left_stop
            and j < right_stop
            and left[left_stop - 1] == right[right_stop - 1]
        ):
            left_stop = left_stop - 1
            right_stop = right_stop - 1
            matches.append((left_stop, right_stop))
        if i == left_stop or j == right_stop:
            continue
        left_unique, right_unique = _unique_lines(left, i, left_stop), _unique_lines(
            right, j, right_stop
        )
        anchors = _longest_increasing_subsequence(
            [
                (index, right_unique[line])
                for line, index in left_unique.items()
                if line in right_unique
            ]
        )
        matches += anchors
        for next_i, next_j in anchors and [*anchors, (left_stop, right_stop)]:
            gaps.append((i, next_i, j, next_j))
            i, j = next_i + 1, next_j + 1
    return _merge_adjacent_matches(sorted(matches))


def extend_match(left: Lines, right: Lines, i: int, j: int) -> MatchingBlock:
    """Return the longest matching block that aligns ``left[i]`` with ``right[j]``."""
    before = after = 0
    while before < min(i, j) and left[i - before - 1] == right[j - before - 1]:
        before += 1
    while (
        i + after < len(left)
        and j + after < len(right)
        and left[i + after] == right[j + after]
    ):
        after += 1
    return MatchingBlock(i - before, j - before, before + after)


def _unique_lines(lines: Lines, start: int, stop: int) -> dict[Hashable, int]:
    positions: dict[Hashable, int] = {}
    for index in range(start, stop):
        positions[lines[index]] = -1 if lines[index] in positions else index
    return {line: index for line, index in positions.items() if index >= 0}


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Find the longest subsequence of pairs with increasing second values, by patience sorting."""
    pile_tops, piles = [], []
    for pair in pairs:
        pile_index = bisect_left(pile_tops, pair[1])
        pile_tops[pile_index : pile_index + 1] = [pair[1]]
        piles[pile_index : pile_index + 1] = [
            (pair, piles[pile_index - 1] if pile_index else None)
        ]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _merge_adjacent_matches(matches: list[tuple[int, int]]) -> list[MatchingBlock]:
    blocks, start = [], 0
    for stop, (i, j) in enumerate(matches, 1):
        if stop == len(matches) or matches[stop] != (i + 1, j + 1):
            blocks.append(MatchingBlock(*matches[start], stop - start))
            start = stop
    return blocks
