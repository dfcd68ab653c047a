"""Test byte-level BPE for parity with tiktoken and lossless round trips."""

import base64
import hashlib
import itertools

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltally.llm import bpe, byte_pairs
from reeltally.llm.byte_pairs import SPLIT_PATTERN, PrefixTable, Vocabulary
from reeltally.llm.queries import BYTE_RANKS_FILE, byte_pair_digests
from reeltally.llm.tokenizer_files import tokenizer_path
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df
from tests.support import assert_same_rows, read_table_rows

# Libraries disagree on whether recently added Unicode characters are letters.
RECENT_UNICODE_CHARS = "\u088f\U00011de0\U000323b0"
TEXTS = st.text(max_size=60) | st.text(
    f"ab'sl 1.\n\t\xa0é漢{RECENT_UNICODE_CHARS}", max_size=60
)


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


@pytest.fixture(scope="module")
def ranks(spark):
    return bpe.read_ranks(spark, tokenizer_path(BYTE_RANKS_FILE))


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return Vocabulary(ranks, bpe.recent_letters())


@pytest.fixture(scope="module")
def expected(ranks):
    return make_tiktoken_encoding(ranks).encode_ordinary


@settings(deadline=None, max_examples=400)
@given(text=TEXTS)
def test_encode_matches_tiktoken_and_round_trips(vocabulary, expected, text):
    ids = unpack_token_ids(vocabulary.encode(text))
    assert ids == expected(text) and vocabulary.decode(np.array(ids)) == text.encode()


@settings(deadline=None, max_examples=60)
@given(st.data())
def test_encode_matches_tiktoken_for_arbitrary_ranks(data):
    candidate_tokens = [
        bytes(token) for n in (2, 3, 4) for token in itertools.product(b"ab", repeat=n)
    ]
    merged_tokens = data.draw(st.lists(st.sampled_from(candidate_tokens), unique=True))
    ranks = {
        token: rank
        for rank, token in enumerate([bytes([b]) for b in range(256)] + merged_tokens)
    }
    text = data.draw(st.text("ab ", min_size=20, max_size=80))
    assert unpack_token_ids(Vocabulary(ranks).encode(text)) == make_tiktoken_encoding(
        ranks
    ).encode_ordinary(text)


def test_unicode_pretokenization_matches_tiktoken(spark, ranks, expected):
    # After a letter or digit, "'s" is its own pre-token; after punctuation or a symbol, the
    # apostrophe joins the preceding character.
    code_points = [*range(0x80, 0xD800), *range(0xE000, 0x40000, 5)]
    texts = [
        "".join(f"{chr(code_point)}'s" for code_point in chunk)
        for chunk in itertools.batched(code_points, 9000)
    ]
    encoded_df = bpe.encode(make_documents_df(spark, enumerate(texts)), ranks)
    assert dict(encoded_df.collect()) == dict(enumerate(map(expected, texts)))


def test_prefix_table_matches_tiktoken_after_append_and_truncate(vocabulary, expected):
    word = "unbelievablyinternationalisations"
    table = PrefixTable(vocabulary)
    for prefix_length, letter in enumerate(word, 1):
        assert table.append(letter.encode()).ids() == expected(word[:prefix_length])
    assert table.truncate(9).append(b"bilities").ids() == expected(
        word[:9] + "bilities"
    )


@settings(deadline=None, max_examples=400)
@given(text=TEXTS, start=st.integers(0, 60), size=st.integers(0, 9), replacement=TEXTS)
def test_incremental_edit_matches_full_reencode(
    vocabulary, expected, text, start, size, replacement
):
    edited_ids = vocabulary.edit(
        np.array(expected(text), np.int32), start, start + size, replacement
    )
    assert edited_ids.tolist() == expected(
        text[:start] + replacement + text[start + size :]
    )


def test_small_cache_and_window_sizes_do_not_affect_encoding(
    ranks, expected, monkeypatch
):
    monkeypatch.setattr(byte_pairs, "_REMEMBERED", 5)
    monkeypatch.setattr(byte_pairs, "_CHARACTERS_AT_ONCE", 7)
    text = "It's  a\n\n long   way, 1234 miles\t\tor so  " * 3
    assert unpack_token_ids(Vocabulary(ranks).encode(text)) == expected(text)


def test_round_trip_handles_edge_cases_and_empty_input(spark, ranks, expected):
    encoded_df = bpe.encode(make_documents_df(spark, EDGE_CASE_ROWS), ranks)
    assert_same_rows(
        encoded_df.collect(), [(i, expected(text or "")) for i, text in EDGE_CASE_ROWS]
    )
    decoded_rows = [
        (i, bytes(raw)) for i, raw in bpe.decode(encoded_df, ranks).collect()
    ]
    assert_same_rows(
        decoded_rows, [(i, (text or "").encode()) for i, text in EDGE_CASE_ROWS]
    )
    assert bpe.round_trip(make_documents_df(spark, []), ranks).collect() == []


def test_handles_malformed_text_and_token_ids(spark, ranks):
    # Synthetic bytes that are not valid UTF-8.
    malformed_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert bpe.round_trip(malformed_df, ranks).first().decoded == "a�b".encode()
    rows = [(1, None), (2, [5, None]), (3, [10**6]), (4, [-2]), (5, [])]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "doc_id int, ids array<int>"), ranks
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        None,
        None,
        None,
        None,
        b"",
    ]


def test_apply_edits_updates_token_ids(spark, ranks, expected):
    ids = expected("The quick brown fox")
    rows = [(1, ids, 4, 9, "slow"), (2, ids, None, None, "es"), (3, ids, 3, 15, None)]
    schema = "doc_id int, ids array<int>, start int, stop int, replacement string"
    edits_df = spark.createDataFrame([*rows, (4, None, 0, 0, "x")], schema)
    expected_ids = [
        *map(expected, ["The slow brown fox", "The quick brown foxes", "The fox"]),
        None,
    ]
    assert [
        row.ids for row in bpe.apply_edits(edits_df, ranks).collect()
    ] == expected_ids


def test_read_ranks_accepts_uri_and_requires_all_byte_tokens(spark, ranks, tmp_path):
    assert bpe.read_ranks(spark, f"file://{tokenizer_path(BYTE_RANKS_FILE)}") == ranks
    (tmp_path / "few").write_bytes(base64.b64encode(b"a") + b" 0\n")
    with pytest.raises(ValueError, match="lacks a token"):
        bpe.read_ranks(spark, str(tmp_path / "few"))


def test_document_digests_match_tiktoken(spark, medium_dir, expected):
    expected_rows = []
    for doc in read_table_rows(medium_dir, "documents"):
        ids = np.array(expected(doc["text"]), "<u4")
        digests = (
            hashlib.sha256(raw).hexdigest() for raw in (ids, doc["text"].encode())
        )
        expected_rows.append((doc["doc_id"], len(ids), *digests))
    assert_same_rows(byte_pair_digests(spark, medium_dir).collect(), expected_rows)
