"""Batch text encoding with the tokenizers library, either per text or per word."""

from __future__ import annotations

from collections.abc import Callable
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Encoding, Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

_REMEMBERED_WORDS = 690_000
_MAX_CACHED_LENGTH = 32
_WORDS_PER_CALL = 256
# If both probes encode identically, the tokenizer splits on any whitespace, commas and periods.
_SPACING_PROBES = ("One two, 3 four.", " One\ttwo ,\n\n3  four .\r\n")
# Below this code point, normalisation and lowercasing do not depend on neighbouring letters.
_LATIN_CODE_POINT_LIMIT = 0x180


class TextEncoder:
    """Encodes whole texts with a tokenizer."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def ignores_spacing(self) -> bool:
        """Return whether ``WordEncoder`` produces the same token ids with this tokenizer."""
        return len({tuple(self._encoding(probe).ids) for probe in _SPACING_PROBES}) == 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        decoded = (text.decode(errors="replace") for text in texts.to_pylist())
        ids = [np.array(self._encoding(text).ids, np.int32) for text in decoded]
        return np.concatenate(ids), np.array(
            [len(text_ids) for text_ids in ids], np.int64
        )

    def _encoding(self, text: str) -> Encoding:
        return self._tokenizer.encode(text, add_special_tokens=False)


class WordEncoder(TextEncoder):
    """Encodes each distinct word in a batch once and caches the packed token ids of short words."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._plain = _LatinFastPathEncoder(self._tokenizer)
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        split = pc.ascii_split_whitespace(_separate_punctuation(texts))
        words = split.flatten().view(pa.binary()).dictionary_encode()
        packed = self._packed(words.dictionary).take(words.indices)
        _, offsets, ids = packed.buffers()
        offsets = (
            np.frombuffer(offsets, np.int32)[split.offsets.to_numpy()].astype(np.int64)
            // 4
        )
        return np.frombuffer(ids, np.int32, offsets[-1]), np.diff(offsets)

    def _packed(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(zero_copy_only=False)
        packed = np.fromiter(map(self._known.get, words), object, len(words))
        misses = np.flatnonzero(~packed.astype(bool))
        is_fast_path = self._plain.among(distinct_words.take(misses))
        for indices, encode in (
            (misses[is_fast_path], self._plain.encode),
            (misses[~is_fast_path], self._encode_any),
        ):
            for start in range(0, len(indices), _WORDS_PER_CALL):
                batch_indices = indices[start : start + _WORDS_PER_CALL]
                packed[batch_indices] = _encode_word_batch(words[batch_indices], encode)
        cacheable = misses[
            pc.binary_length(distinct_words).to_numpy()[misses] <= _MAX_CACHED_LENGTH
        ]
        self._remember(words[cacheable], packed[cacheable])
        return pa.array(packed, pa.binary())

    def _remember(self, words: np.ndarray, packed: np.ndarray) -> None:
        words = words[: _REMEMBERED_WORDS // 4]
        if len(self._known) + len(words) > _REMEMBERED_WORDS:
            # Evict the newest entries first: frequent words are cached early or reappear soon.
            for _ in range(len(self._known) - _REMEMBERED_WORDS * 3 // 4):
                self._known.popitem()
        self._known.update(zip(words, packed))

    def _encode_any(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Encode words separated by single spaces; return token ids and per-word end offsets."""
        spaces = np.flatnonzero(
            np.frombuffer(text.encode("utf-32-le"), "<u4") == ord(" ")
        )
        encoding = self._encoding(text)
        token_starts = np.fromiter(
            map(itemgetter(0), encoding.offsets), np.int64, len(encoding)
        )
        end_offsets = token_starts.searchsorted(np.append(spaces, len(text)))
        return np.array(encoding.ids, np.int32), end_offsets


class _LatinFastPathEncoder:
    """Passes Latin-letter words directly to a tokenizer's model if it uses an end-of-word suffix.

    Normalisation and pre-tokenization cost twice as much as the merges, but for these words they
    reduce to a per-character mapping, so that mapping is precomputed from the tokenizer. The fast
    path is disabled if it disagrees with the full tokenizer on a probe containing all the letters.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._bare = Tokenizer(tokenizer.model)
        self._bare.pre_tokenizer = WhitespaceSplit()
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocab = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[
            [vocab[token] for token in vocab if suffix and token.endswith(suffix)]
        ] = True

        self._spellings: dict[int, str] = {}
        for letter in filter(str.isalpha, map(chr, range(_LATIN_CODE_POINT_LIMIT))):
            normalised = "".join(
                tokenizer.encode(letter, add_special_tokens=False).tokens
            )
            if suffix and normalised.endswith(suffix) and normalised.count(suffix) == 1:
                self._spellings[ord(letter)] = normalised.removesuffix(suffix)
        letters = "".join(map(chr, self._spellings))
        probe = f"{letters} {letters[::-1]}"
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        is_supported = (
            letters
            and not any(map(str.isalpha, added_tokens))
            and list(self.encode(probe)[0])
            == tokenizer.encode(probe, add_special_tokens=False).ids
        )
        self._pattern = f"^[{letters}]+$" if is_supported else None

    def among(self, words: pa.BinaryArray) -> np.ndarray:
        """Return a boolean mask of the words eligible for the fast path."""
        if self._pattern is None:
            return np.zeros(len(words), bool)
        matches = pc.match_substring_regex(words.view(pa.string()), self._pattern)
        return matches.to_numpy(zero_copy_only=False)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Encode eligible words separated by single spaces; return ids and per-word end offsets."""
        (encoding,) = self._bare.encode_batch_fast([text.translate(self._spellings)])
        ids = np.array(encoding.ids, np.int32)
        return ids, np.flatnonzero(self._ends_word[ids]) + 1


def _encode_word_batch(
    words: np.ndarray, encode: Callable[[str], tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Encode the words as a single text and return each word's token ids packed as bytes."""
    ids, end_offsets = encode(b" ".join(words).decode(errors="replace"))
    buffers = 4 * np.append(0, end_offsets).astype(np.int32), ids
    packed = pa.Array.from_buffers(
        pa.binary(), len(words), [None, *map(pa.py_buffer, buffers)]
    )
    return packed.to_numpy(zero_copy_only=False)


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space before each comma or period that follows an ASCII letter."""
    texts = pa.concat_arrays([texts.cast(pa.binary())])
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1)
    data = np.frombuffer(texts.buffers()[2], np.uint8, offsets[-1])
    positions = np.flatnonzero((data == ord(",")) | (data == ord(".")))
    positions = positions[np.strings.isalpha(data[positions - 1].view("S1"))]
    buffers = (offsets + positions.searchsorted(offsets)).astype(np.int32), np.insert(
        data, positions, 32
    )
    return pa.Array.from_buffers(
        pa.string(), len(texts), [None, *map(pa.py_buffer, buffers)]
    )
