"""Represent text batches as character and word arrays for counting and hashing with NumPy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Character class bit flags.
SPACE, LETTER, CAPITAL, DIGIT, PUNCTUATION, SYMBOL, IDEOGRAPH = (
    1 << bit for bit in range(7)
)

# Punctuation used in ordinary prose; any other visible non-alphanumeric character is a symbol.
_PROSE_PUNCTUATION = ".,;:!?'\"()-¡¿«»‘’“”„–—…、。，！？"
# Unicode ranges of CJK ideographs, which are written without spaces.
_IDEOGRAPH_RANGES = (
    (0x3400, 0x4DC0),
    (0x4E00, 0xA000),
    (0xF900, 0xFB00),
    (0x20000, 0x40000),
)

# An odd base (invertible modulo 2**64) and the two SplitMix64 multipliers.
_BASE = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


class RollingHash:
    """Karp-Rabin hashes, modulo 2**64, for arbitrary slices of a numeric sequence."""

    def __init__(self, values: np.ndarray):
        self._powers = np.cumprod(np.full(len(values) + 1, _BASE, np.uint64))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._powers[:-1], out=self._sums[1:])
        self._unshift = np.uint64(pow(_BASE, -len(values), 2**64))

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a well-mixed, position-independent hash of each ``values[start:stop]``."""
        hashes = (self._sums[stops] - self._sums[starts]) * self._powers[-1 - starts]
        hashes *= self._unshift
        hashes = (hashes ^ (hashes >> 30)) * np.uint64(_MIX_1)
        hashes = (hashes ^ (hashes >> 27)) * np.uint64(_MIX_2)
        return hashes ^ (hashes >> 31)


class Spans(NamedTuple):
    """Ordered character spans in a batch, each with the index of the text that contains it."""

    starts: np.ndarray
    stops: np.ndarray
    texts: np.ndarray


class TextBatch:
    """UTF-8 texts stored as one array of code points, with a newline after each text."""

    def __init__(self, texts: list[bytes]):
        decoded = [text.decode(errors="replace") for text in texts]
        self.size = len(decoded)
        self.lengths = np.array([len(text) for text in decoded], np.int64)
        self.bounds = np.concatenate([[0], np.cumsum(self.lengths + 1)])
        joined = "\n".join([*decoded, ""]).encode("utf-32-le")
        self.codes = np.frombuffer(joined, "<u4").astype(np.int64)
        class_table, self._lower = _build_character_tables(self.codes)
        self.kinds = class_table[self.codes]

    def lowered(self) -> np.ndarray:
        """Return the lowercased code points."""
        return self._lower[self.codes]

    def is_kind(self, class_flags: int) -> np.ndarray:
        """Return a mask of the characters in any of the given character classes."""
        return self.kinds & class_flags != 0

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the characters selected by ``mask`` in each text."""
        return np.add.reduceat(mask, self.bounds[:-1], dtype=np.int32)

    def total(self, texts: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
        """Count occurrences of each text index in ``texts``, or sum its ``values`` if given."""
        return np.bincount(texts, values, minlength=self.size)

    def highest(self, texts: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the maximum of ``values`` per text, with a floor of zero."""
        result = np.zeros(self.size, values.dtype)
        np.maximum.at(result, texts, values)
        return result

    def runs(self, mask: np.ndarray, alone: np.ndarray | None = None) -> Spans:
        """Return the maximal runs of characters selected by ``mask``, which must exclude newlines.

        Selected characters that are also flagged in ``alone`` each form their own run.
        """
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        if alone is not None and alone.any():
            split_points = 1 + np.flatnonzero(
                mask[:-1] & mask[1:] & (alone[:-1] | alone[1:])
            )
            edges = np.sort(np.concatenate([edges, split_points, split_points]))
        starts, stops = edges[::2], edges[1::2]
        runs_per_text = np.diff(np.searchsorted(starts, self.bounds))
        return Spans(starts, stops, np.repeat(np.arange(self.size), runs_per_text))

    def tally(
        self, texts: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and count of each distinct (text index, hash) pair."""
        text_bits = self.size.bit_length()
        keys = texts.astype(np.uint64) << (64 - text_bits) | hashes >> text_bits
        unique_keys, counts = np.unique(keys, return_counts=True)
        return (unique_keys >> (64 - text_bits)).astype(np.int64), counts


def hash_ngrams(
    hashes: np.ndarray, texts: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of each word n-gram that lies within a single text."""
    starts = np.flatnonzero(texts[n - 1 :] == texts[: max(len(texts) - n + 1, 0)])
    return starts, RollingHash(hashes).of(starts, starts + n)


def distinct_per_text(
    texts: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate (text index, hash) pairs and return them sorted by text index."""
    order = np.lexsort((hashes, texts))
    texts, hashes = texts[order], hashes[order]
    is_first = np.ones(len(order), bool)
    is_first[1:] = (texts[1:] != texts[:-1]) | (hashes[1:] != hashes[:-1])
    return texts[is_first], hashes[is_first]


def safe_ratio(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return ``counts / totals``, treating a zero total as one so that 0 / 0 gives zero."""
    return counts / np.maximum(totals, 1)


def _build_character_tables(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build character class and lowercase lookup tables, filled only for the given code points."""
    is_present = np.zeros(code_points.max(initial=0) + 1, bool)
    is_present[code_points] = True
    unique_codes = np.flatnonzero(is_present)
    characters = unique_codes.astype("<u4").view("<U1")
    class_flags = (
        SPACE * np.strings.isspace(characters)
        | LETTER * np.strings.isalpha(characters)
        | CAPITAL * np.strings.isupper(characters)
        | DIGIT * np.strings.isdigit(characters)
        | PUNCTUATION * np.isin(unique_codes, list(map(ord, _PROSE_PUNCTUATION)))
    )
    class_flags[class_flags == 0] = SYMBOL
    for start, stop in np.searchsorted(unique_codes, _IDEOGRAPH_RANGES):
        class_flags[start:stop] |= IDEOGRAPH
    class_table = np.zeros(len(is_present), np.uint8)
    lowercase_table = np.zeros(len(is_present), np.uint32)
    class_table[unique_codes], lowercase_table[unique_codes] = class_flags, unique_codes
    is_capital = np.strings.istitle(characters)
    lowercase_table[unique_codes[is_capital]] = [
        ord(letter.lower()[0]) for letter in characters[is_capital].tolist()
    ]
    return class_table, lowercase_table
