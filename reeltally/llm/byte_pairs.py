"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of its own bytes. Of the tokens a prefix could end with, exactly one is therefore compatible with
the last token of the preceding bytes. Storing that token for each prefix gives the encodings of
all prefixes, and allows bytes to be appended without reprocessing earlier ones.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Callable, Iterable, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex

# Pre-tokenizes text into pieces: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Whitespace after non-whitespace always starts a piece, so the two sides encode independently.
_SAFE_SPLIT_PATTERN = r"(?<=\S)\s"

# Ids are packed as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_REMEMBERED = 340_000
_MAX_CACHED_LENGTH = 32
_CHARACTERS_AT_ONCE = 2**20
# Many pieces share a prefix, so encoding resumes from a cached table for the leading bytes.
_HEAD_BYTES = 8


class BoundedCache(dict):
    """A size-limited memoization cache that skips keys longer than ``max_key_length``.

    Eviction is LIFO because frequent keys tend to appear early or be reinserted quickly.
    """

    def __init__(self, function: Callable, max_key_length: int | None = None):
        self._function = function
        self._longest = max_key_length

    def __missing__(self, key):
        if self._longest and len(key) > self._longest:
            return self._function(key)
        if len(self) >= _REMEMBERED:
            for _ in range(_REMEMBERED // 4):
                self.popitem()
        result = self[key] = self._function(key)
        return result


class Vocabulary:
    """A BPE vocabulary in which a token's rank is both its id and its merge priority.

    Letters and digits in ``extra_punctuation`` are treated as punctuation during pre-tokenization.
    """

    def __init__(self, ranks: Mapping[bytes, int], extra_punctuation: str = ""):
        self.ranks = ranks
        self._as_marks, self._masks = frozenset(extra_punctuation), dict.fromkeys(
            map(ord, extra_punctuation), "#"
        )
        self.tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.beginnings = {
            token[:size] for token in ranks for size in range(len(token) + 1)
        }
        self.longest = max(map(len, ranks))
        self.follows = BoundedCache(self._follows)
        self._pieces = BoundedCache(self._encode_piece, _MAX_CACHED_LENGTH)
        self._heads = BoundedCache(
            lambda prefix: tuple(PrefixTable(self).append(prefix).last_tokens)
        )
        self._token_array = pa.array(self.tokens, pa.binary())
        self._token_sizes = np.array([len(token or b"") for token in self.tokens])
        self._split = regex.compile(SPLIT_PATTERN)
        self._next_cut = regex.compile(_SAFE_SPLIT_PATTERN)
        self._last_cut = regex.compile(_SAFE_SPLIT_PATTERN, regex.REVERSE)

    def encode(self, text: str) -> bytes:
        """Encode text as packed token ids."""
        packed, start = [], 0
        while start < len(text):
            boundary = self._next_cut.search(text, start + _CHARACTERS_AT_ONCE)
            stop = boundary.start() if boundary else len(text)
            pieces = self._pieces_of(text[start:stop])
            packed.append(b"".join(map(self._pieces.__getitem__, pieces)))
            start = stop
        return b"".join(packed)

    def decode(self, ids: np.ndarray) -> bytes | None:
        """Decode token ids to bytes, or return None if any id is not in the vocabulary."""
        if not len(ids):
            return b""
        if ids.min() < 0 or ids.max() >= len(self.tokens):
            return None
        tokens = self._token_array.take(ids)
        if tokens.null_count:
            return None
        return tokens.buffers()[2][: tokens.total_values_length].to_pybytes()

    def edit(
        self, ids: np.ndarray, start: int, stop: int, replacement: str
    ) -> np.ndarray | None:
        """Return the ids after ``text[start:stop] = replacement``, re-encoding only nearby words."""
        if (raw := self.decode(ids)) is None:
            return None
        text = raw.decode(errors="replace")
        start, stop, _ = slice(start, stop).indices(len(text))
        before = text[:start]
        after = text[max(start, stop) :]
        left_boundary = self._last_cut.search(before)
        right_boundary = self._next_cut.search(after)
        prefix_end = left_boundary.start() if left_boundary else 0
        suffix_start = right_boundary.start() if right_boundary else len(after)
        byte_offsets = len(before[:prefix_end].encode()), len(raw) - len(
            after[suffix_start:].encode()
        )
        token_start, token_stop = np.searchsorted(
            np.cumsum(self._token_sizes[ids]), byte_offsets, side="right"
        )
        new_ids = np.frombuffer(
            self.encode(before[prefix_end:] + replacement + after[:suffix_start]),
            TOKEN_ID_DTYPE,
        )
        return np.concatenate(
            [ids[:token_start], new_ids.astype(ids.dtype), ids[token_stop:]]
        )

    def _pieces_of(self, text: str) -> list[str]:
        if text.isascii() or self._as_marks.isdisjoint(text):
            return self._split.findall(text, concurrent=False)
        matches = self._split.finditer(text.translate(self._masks))
        return [text[match.start() : match.end()] for match in matches]

    def _encode_piece(self, piece: str) -> bytes:
        raw = piece.encode()
        # A piece found in the vocabulary is one token, even if no merge sequence produces it.
        if raw in self.ranks:
            return struct.pack("<I", self.ranks[raw])
        prefix = raw[:_HEAD_BYTES]
        suffix = raw[_HEAD_BYTES:]
        ids = PrefixTable(self, prefix, self._heads[prefix]).append(suffix).ids()
        return struct.pack(f"<{len(ids)}I", *ids)

    def _follows(self, pair: int) -> bool:
        """Check whether merging by rank reproduces the pair packed as ``first << 32 | second``.

        A first id of -1 marks the start of a piece.
        """
        expected = [
            self.tokens[token_id] for token_id in divmod(pair, 2**32) if token_id >= 0
        ]
        joined = b"".join(expected)
        parts = [joined[index : index + 1] for index in range(len(joined))]
        while len(parts) > 1:
            ranks = [
                self.ranks.get(left + right, math.inf)
                for left, right in pairwise(parts)
            ]
            if (min_rank := min(ranks)) == math.inf:
                break
            index = ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == expected


class PrefixTable:
    """A table of the last token in the encoding of each byte prefix of a piece."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        known: bytes = b"",
        last_tokens: Iterable[int] = (-1,),
    ):
        """Create an empty table, or resume from the ``last_tokens`` of the ``known`` prefix."""
        self._vocabulary = vocabulary
        self._bytes = known
        self.last_tokens = list(last_tokens)

    def append(self, suffix: bytes) -> PrefixTable:
        """Append bytes and compute the last token of each new prefix."""
        vocabulary = self._vocabulary
        last_tokens = self.last_tokens
        get_rank = self._vocabulary.ranks.get
        token_prefixes = vocabulary.beginnings
        is_compatible = vocabulary.follows
        data = self._bytes = self._bytes + suffix
        min_start = max(len(last_tokens) - vocabulary.longest, 0)
        for stop in range(len(last_tokens), len(data) + 1):
            while data[min_start:stop] not in token_prefixes:
                min_start += 1
            for start in range(min_start, stop):
                token_id = get_rank(data[start:stop])
                if (
                    token_id is not None
                    and is_compatible[last_tokens[start] << 32 | token_id]
                ):
                    last_tokens.append(token_id)
                    break
        return self

    def truncate(self, size: int) -> PrefixTable:
        """Truncate to the first ``size`` bytes; their table entries remain valid."""
        self._bytes = self._bytes[:size]
        del self.last_tokens[size + 1 :]
        return self

    def ids(self) -> list[int]:
        """Return the token ids of the full byte sequence by backtracking from the end."""
        ids = []
        stop = len(self._bytes)
        tokens = self._vocabulary.tokens
        while stop:
            ids.append(token_id := self.last_tokens[stop])
            stop -= len(tokens[token_id])
        return ids[::-1]
